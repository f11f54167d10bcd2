"""Reports on places and on returning guests, on small tables with known results."""

from __future__ import annotations

import datetime as dt
import json

import rows
from innsight import operators as ops
from innsight.schemas import BOOKING_SCHEMA


def hotel(hotel_id: str, country, city, readings=()) -> str:
    return json.dumps({"id": hotel_id, "country": country, "city": city, "avgWeathers": [{"date": d, "tmp_c": c} for d, c in readings]})


def test_destinations_have_unknown_places_of_their_own(spark):
    feed = rows.messages(spark, [hotel("1", "AT", "Graz"), hotel("02", "AT", None), hotel("3", None, None), hotel("1", "AT", "Linz")])
    stays = [
        (1, 1, "2024-01-01", "2024-01-02", 0), (1, 1, "2024-01-01", "2024-01-02", 0), (2, 1, "2024-01-01", "2024-01-04", 0),
        (3, 2, "2024-01-01", "n/a", 0), (4, 3, "2024-01-05", "2024-01-01", 0), (5, 9, "2024-01-01", "2024-01-10", 0),
        (6, None, "2024-01-01", "2024-01-10", 0),
    ]
    found = set(map(tuple, ops.destination_report(rows.bookings(spark, stays), feed).collect()))
    assert found == {
        ("city", "AT", "Linz", 1, 3, 5, "short_stay"), ("city", "AT", None, 1, 1, None, "err_data"),
        ("city", None, None, 2, 3, 14, "standard_extended_stay"),
        ("country", "AT", None, 2, 4, 5, "short_stay"), ("country", None, None, 2, 3, 14, "standard_extended_stay"),
        ("all", None, None, 4, 7, 19, "standard_extended_stay"),
    }
    assert ops.destination_report(rows.bookings(spark, []), feed).isEmpty()


def test_demand_counts_the_bookings_in_the_house_on_nights_with_a_temperature(spark):
    readings = [("2024-01-01", 4.9), ("2024-01-02", 30.0), ("2024-01-02 10:00:00", 5.0), ("2024-01-02", None), ("2024-01-03", -0.1),
                ("2024-01-09", 1e300), ("2024-02-30", 1.0), (None, 1.0)]
    feed = rows.messages(spark, [hotel("7", "FI", "Oulu", readings), hotel("8", None, None, [("2024-01-01", 0.0)]), hotel("9", "FI", "Turku")])
    stays = [
        (1, 7, "2024-01-01", "2024-01-03", 2), (1, 7, "2024-01-02", "2024-01-04", 1), (1, 7, "2024-01-02", "2024-01-03", 0),
        (2, 7, "2023-12-30", "2024-01-02", -1), (3, 7, "2024-01-03", "2024-01-03", 0), (4, 7, "2024-01-01", "2024-01-05", None),
        (5, 5, "2024-01-01", "2024-01-05", 0), (6, None, "2024-01-01", "2024-01-05", 0),
    ]
    found = set(map(tuple, ops.demand_by_temperature(rows.bookings(spark, stays), feed).collect()))
    assert found == {("FI", 0, 1, 2, 0), ("FI", 5, 1, 1, 1), ("FI", -5, 1, 1, 0), ("FI", None, 1, 0, 0), (None, 0, 1, 0, 0)}


def test_retention_counts_each_guest_once_a_month(spark):
    booked = [
        (1, "2023-11-30 23:59:59"), (1, "2023-11-01"), (1, "2024-01-01 00:00:00"), (1, "2024-01-31 10:00:00"), (2, "2024-02-10 08:00:00"),
        (2, "2023-11-05 08:00:00"), (3, "2024-01-05 08:00:00"), (4, "2024-02-30 08:00:00"), (5, None), (None, "2024-01-05 08:00:00"),
    ]
    table = spark.createDataFrame([{"id": i, "user_id": u, "date_time": t} for i, (u, t) in enumerate(booked)], BOOKING_SCHEMA)
    found = {(r.first_month, r.months_later): (r.guests, r.share) for r in ops.guest_retention(table).collect()}
    november, january = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert found == {(november, 0): (2, 1.0), (november, 2): (1, 0.5), (november, 3): (1, 0.5), (january, 0): (1, 1.0)}
