"""Decoding hotel messages, the climate means and how hotels match bookings."""

from __future__ import annotations

import pytest

from innsight import operators as ops
from rows import bookings, hotel_doc, messages


def test_decode_keeps_fields_and_rejects_broken_text(spark):
    good = hotel_doc("42", [15.0, 20.0], temps_f=[59.0, 68.0], latitude=1.5)
    truncated = good[:60]  # deliberately cut mid-document for the test
    payloads = [good, truncated, None, "", '{"ID": "7", "name": "Upper"}', "[1, 2]", '"text"',
                '{"id": "8", "avgWeathers": [{"date": "d", "tmp_c": null, "tmp_f": 1}, null]}']
    rows = ops.decode_hotel_messages(messages(spark, payloads)).collect()
    assert len(rows) == len(payloads)
    assert rows[0].id == "42" and rows[0].name == "Hotel 42" and len(rows[0].avgWeathers) == 2
    for r in rows[1:4] + rows[5:7]:
        assert all(v is None for v in r), r
    assert rows[4].id is None and rows[4].name == "Upper"  # field names are case-sensitive
    assert rows[7].id == "8" and rows[7].avgWeathers[0].tmp_c is None and rows[7].avgWeathers[1] is None


def test_climate_means(spark):
    payloads = [
        hotel_doc("1", [15.0, 20.0], temps_f=[59.0, 68.0]),
        hotel_doc("2", []),
        '{"id": "3", "avgWeathers": null}',
        hotel_doc("4", [10.0, None]),
        hotel_doc("5", [20.0, 20.0]),
        "{broken",
    ]
    hotels = ops.hotels_from_messages(messages(spark, payloads))
    celsius = {r.hotel_id: r.avg_weather_celsius for r in ops.hotel_climate(hotels).collect()}
    assert celsius == {"1": 17.5, "2": None, "3": None, "4": None, "5": 20.0, None: None}
    fahrenheit = {r.hotel_id: r.avg_weather_fahrenheit for r in ops.hotel_climate_fahrenheit(hotels).collect()}
    assert fahrenheit["1"] == pytest.approx(63.5)
    cool = [r.hotel_id for r in ops.cool_hotels(ops.hotel_climate(hotels)).collect()]
    assert cool == ["1"]


def test_distinct_hotels_and_conflicts(spark):
    a = hotel_doc("10", [1.0, 2.0])
    b = hotel_doc("10", [2.0, 1.0])  # same readings in another order: a different document
    payloads = [a, a, a, b, hotel_doc("11", [3.0]), None, "{"]
    msgs = messages(spark, payloads)
    hotels = ops.hotels_from_messages(msgs)
    assert hotels.count() == 4  # two versions of 10, one of 11, one all-NULL row
    conflicts = {r.id: r.versions for r in ops.conflicting_hotel_messages(msgs).collect()}
    assert conflicts == {"10": 2}
    totals = spark.createDataFrame([("10", 5), ("12", 1)], "hotel_id string, days_spent bigint")
    joined = ops.attach_hotel_details(totals, hotels)
    assert sorted((r.hotel_id, r.id) for r in joined.collect()) == [("10", "10"), ("10", "10"), ("12", None)]


def test_integer_and_text_matching(spark):
    payloads = [hotel_doc("1", [10.0]), hotel_doc("01", [11.0]), hotel_doc("a", [12.0])]
    msgs = messages(spark, payloads)
    b = bookings(spark, [(1, 1, "2024-01-01", "2024-01-03", 0), (2, 5, "2024-01-01", "2024-01-03", 0)])
    climate = ops.hotel_climate(ops.hotels_from_messages(msgs))
    report = ops.report_no_children(b, climate)
    assert sorted(r.avg_weather_celsius for r in report.collect()) == [10.0, 11.0]
    assert ops.report_with_children(b, climate).count() == 0
    popular = ops.popular_hotels_climate(b, ops.hotels_from_messages(msgs), threshold=0)
    got = sorted((r.hotel_id, r.avg_weather_celsius) for r in popular.collect())
    assert got == [("1", 10.0), ("5", None)]
    unknown = {r.hotel_id: r.bookings for r in ops.unknown_hotel_bookings(b, msgs).collect()}
    assert unknown == {5: 1}
    noncanonical = {r.id: r.as_integer for r in ops.noncanonical_hotel_ids(msgs).collect()}
    assert noncanonical == {"01": 1, "a": None}
    missing = {r.hotel_id for r in ops.popular_hotels_no_details(b, msgs, threshold=0).collect()}
    assert missing == {"5"}


def test_malformed_message_reasons(spark):
    payloads = [None, "{\"id\": \"1\"", '{"ID": "2"}', '{"id": null}', hotel_doc("3"), "[1]"]
    got = {r.offset: r.problem for r in ops.malformed_hotel_messages(messages(spark, payloads)).collect()}
    assert got == {0: "empty", 1: "malformed", 2: "no_id", 3: "no_id", 5: "malformed"}


def test_profile_keeps_unmatched_hotels(spark):
    msgs = messages(spark, [hotel_doc("1", [10.0]), hotel_doc("1", [30.0])])
    b = bookings(spark, [
        (1, 1, "2024-01-01", "2024-01-03", 0),
        (2, 1, "2024-01-01", "2024-01-10", 1),
        (3, 2, "bad", "2024-01-10", 1),
        (4, None, "2024-01-01", "2024-01-10", 1),
    ])
    climate = ops.hotel_climate(ops.hotels_from_messages(msgs))
    rows = ops.hotel_stay_profile(b, climate).collect()
    by_hotel = sorted((r.hotel_id, r.days_spent, r.bookings, r.avg_weather_celsius) for r in rows)
    assert by_hotel == [(1, 11, 2, 10.0), (1, 11, 2, 30.0), (2, None, 1, None)]


def test_weather_coverage_counts_readings_and_span(spark):
    payloads = [
        hotel_doc("1", [10.0, None, 12.0]),
        '{"id": "2", "avgWeathers": []}',
        '{"id": "3", "avgWeathers": null}',
        '{"id": "4", "avgWeathers": [{"date": "2024-05-03", "tmp_c": 1, "tmp_f": 2},'
        ' {"date": "2024-05-01", "tmp_c": 1, "tmp_f": 2}, {"date": "2024-05-03", "tmp_c": 1, "tmp_f": 2}, null]}',
    ]
    hotels = ops.hotels_from_messages(messages(spark, payloads))
    got = {r.hotel_id: tuple(r)[1:] for r in ops.weather_coverage(hotels).collect()}
    assert got["1"] == (3, 1, 3, "2024-05-01", "2024-05-03", 3)
    assert got["2"] == (0, 0, 0, None, None, None)
    assert got["3"] == (0, 0, 0, None, None, None)
    assert got["4"] == (4, 1, 2, "2024-05-01", "2024-05-03", 3)


def test_popular_hotels_on_in_memory_tables(spark):
    from innsight.plans.batch_job import popular_hotels

    b = bookings(spark, [
        (1, 1, "2024-01-01", "2024-01-11", 0),   # 10 nights
        (2, 1, "2024-02-01", "2024-02-06", 1),   # 5 nights -> hotel 1 totals 15
        (3, 2, "2024-01-01", "2024-01-15", 0),   # 14 nights
        (4, 3, "2024-01-01", "2024-01-21", 0),   # 20 nights, not in the feed
        (5, 4, "bad", "2024-01-21", 0),          # NULL total
    ])
    msgs = messages(spark, [hotel_doc("1", [10.0]), hotel_doc("2", [11.0]), hotel_doc("1", [10.0])])
    rows = sorted((r.hotel_id, r.days_spent, r.id) for r in popular_hotels(b, msgs, threshold=15).collect())
    assert rows == [("1", 15, "1"), ("3", 20, None), ("4", None, None)]
