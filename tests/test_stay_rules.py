"""Stay classification, children segments, date parsing and the stay report."""

from __future__ import annotations

from pyspark.sql import functions as F

from innsight import operators as ops
from innsight.functions import booking_date, children_segment, has_children, most_popular_stay, stay_type
from innsight.schemas import STAY_TIE_ORDER
from rows import bookings


def test_stay_type_boundaries(spark):
    nights = [-1, 0, 1, 2, 7, 8, 14, 15, 28, 29, None]
    df = spark.createDataFrame([(n,) for n in nights], "n int")
    got = [r.t for r in df.select(stay_type("n").alias("t")).collect()]
    assert got == [
        "err_data", "err_data", "short_stay", "standard_stay", "standard_stay",
        "standard_extended_stay", "standard_extended_stay", "long_stay", "long_stay", "err_data", "err_data",
    ]


def test_most_popular_stay_ties_follow_fixed_order(spark):
    cases = []
    for i, a in enumerate(STAY_TIE_ORDER):
        for b in STAY_TIE_ORDER[i + 1:]:
            counts = {s: 0 for s in STAY_TIE_ORDER}
            counts[a] = counts[b] = 3
            cases.append((counts, a))
    cases.append(({s: 2 for s in STAY_TIE_ORDER}, "standard_stay"))
    cases.append(({s: 0 for s in STAY_TIE_ORDER}, "standard_stay"))
    cases.append(({"standard_stay": 1, "standard_extended_stay": 0, "long_stay": 0, "short_stay": 0, "err_data": 5},
                  "err_data"))
    cols = list(STAY_TIE_ORDER)
    df = spark.createDataFrame([tuple(c[s] for s in cols) for c, _ in cases], ", ".join(f"{s} bigint" for s in cols))
    got = [r.m for r in df.select(most_popular_stay().alias("m")).collect()]
    assert got == [want for _, want in cases]


def test_children_segments(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (-1,), (None,)], "c int")
    got = df.select(has_children("c").alias("h"), children_segment("c").alias("s")).collect()
    assert [r.h for r in got] == [False, True, True, True, None]
    assert [r.s for r in got] == ["no_children", "with_children", "with_children", "with_children", "unassigned"]


def test_booking_dates_reject_unreal_text(spark):
    texts = ["2021-01-05", "2021-01-05 14:00:00", "", "x", "n/a", "2020-02-30", "0000-00-00", "31/12/2021",
             "2021-1-5", " 2021-01-05", "2021-01-05T10:00:00", "2021-01-05 25:00:00", "2021", None, "2021-01-05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(booking_date("t").alias("d")).collect()]
    import datetime as dt

    day = dt.date(2021, 1, 5)
    assert got == [day, day] + [None] * (len(texts) - 2)


def test_total_skips_null_nights_and_keeps_odd_stays(spark):
    df = bookings(spark, [
        (1, 7, "2024-01-01", "2024-01-04", 0),   # 3
        (2, 7, "2024-01-05", "2024-01-04", 0),   # -1
        (3, 7, "2024-01-01", "2024-02-10", 0),   # 40
        (4, 7, "n/a", "2024-01-04", 0),          # NULL
        (5, 8, "", "", 0),                       # only NULL nights
        (6, None, "2024-01-01", "2024-01-02", 0),
        (6, None, "2024-01-01", "2024-01-02", 0),
    ])
    got = {r.hotel_id: r.days_spent for r in ops.hotel_total_days(df).collect()}
    assert got == {"7": 42, "8": None, None: 2}


def test_popular_split_threshold(spark):
    totals = spark.createDataFrame(
        [("1", 14), ("2", 15), ("3", 16), ("4", None), (None, 3)], "hotel_id string, days_spent bigint"
    )
    unpopular = ops.unpopular_hotels(totals, 15)
    assert sorted(r.hotel_id or "-" for r in unpopular.collect()) == ["-", "1"]
    kept = ops.popular_hotel_totals(totals, 15)
    anti = ops.exclude_hotels(totals, unpopular)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, anti.collect()), key=str)
    assert sorted(r.hotel_id or "-" for r in kept.collect()) == ["-", "2", "3", "4"]


def test_stay_report_counts_and_drops_null_hotels(spark):
    df = bookings(spark, [
        (1, 1, "2024-01-01", "2024-01-02", 0),   # short
        (1, 1, "2024-01-01", "2024-01-02", 0),   # repeated row counts again
        (2, 1, "2024-01-01", "2024-01-04", 0),   # standard
        (3, 2, "2024-01-01", "2024-01-30", 0),   # 29 nights: err
        (4, None, "2024-01-01", "2024-01-02", 0),
    ])
    report = {r.hotel_id: r.asDict() for r in ops.stay_report(ops.booking_stay_types(df)).collect()}
    assert set(report) == {1, 2}
    assert report[1]["short_stay"] == 2 and report[1]["standard_stay"] == 1 and report[1]["err_data"] == 0
    assert report[1]["most_popular_stay"] == "short_stay"
    assert report[2]["err_data"] == 1 and report[2]["most_popular_stay"] == "err_data"


def test_segments_split_and_unassigned(spark):
    df = bookings(spark, [
        (1, 1, "2024-01-01", "2024-01-02", 0),
        (2, 1, "2024-01-01", "2024-01-02", 2),
        (3, 1, "2024-01-01", "2024-01-02", -1),
        (4, 1, "2024-01-01", "2024-01-02", None),
    ])
    assert ops.classified_stays(df, with_children=False).count() == 1
    assert ops.classified_stays(df, with_children=True).count() == 2
    assert [r.id for r in ops.children_unassigned_bookings(df).collect()] == [4]
    mix = {(r.segment, r.stay_type): r.bookings for r in ops.segment_stay_mix(df).collect()}
    assert mix == {("no_children", "short_stay"): 1, ("with_children", "short_stay"): 2,
                   ("unassigned", "short_stay"): 1}


def test_lookup_and_err_data_reasons(spark):
    df = bookings(spark, [
        (1, 1, "2024-01-01", "2024-01-01", 0),   # 0 nights
        (2, 1, "x", "2024-01-01", 0),            # unreadable
        (3, 2, "2024-01-01", "2024-03-01", 0),   # too long
        (4, 3, "2024-01-01", "2024-01-02", 0),   # short
        (5, 4, "2024-01-01", "2024-01-05", 0),   # standard
    ])
    looked = {r.hotel_id: r.most_popular_stay for r in ops.lookup_stay_report(
        ops.stay_report(ops.classified_stays(df, False))).collect()}
    assert looked == {1: "err_data", 2: "err_data", 3: "short_stay"}
    reasons = {r.id: r.problem for r in ops.err_data_bookings(df).collect()}
    assert reasons == {1: "non_positive", 2: "unreadable_date", 3: "too_long"}


def test_duplicate_bookings_rows_and_versions(spark):
    df = bookings(spark, [
        (1, 1, "2024-01-01", "2024-01-02", None),
        (1, 1, "2024-01-01", "2024-01-02", None),   # exact re-send, NULLs equal
        (1, 1, "2024-01-01", "2024-01-03", None),   # corrected re-send
        (2, 1, "2024-01-01", "2024-01-02", 0),
    ])
    got = {r.id: (r.rows, r.versions) for r in ops.duplicate_bookings(df).collect()}
    assert got == {1: (3, 2)}


def test_booking_nights_projection(spark):
    df = bookings(spark, [(9, 12, "2024-01-01 14:00:00", "2024-01-03", 0), (10, None, None, "2024-01-03", 1)])
    got = [tuple(r) for r in ops.booking_nights(df).orderBy("id").collect()]
    assert got == [(9, "12", 2), (10, None, None)]
    assert ops.booking_nights(df).schema.simpleString() == "struct<id:bigint,hotel_id:string,days_spent:bigint>"


def test_children_count_as_text(spark):
    df = spark.createDataFrame([("0",), ("1",), ("2",), ("-1",), (None,), ("x",)], "c string")
    got = df.select(has_children("c").alias("h"), children_segment("c").alias("s")).collect()
    assert [r.h for r in got] == [False, True, True, True, None, None]
    assert [r.s for r in got][:3] == ["no_children", "with_children", "with_children"]


def test_unknown_and_null_labels_count_nowhere(spark):
    stays = spark.createDataFrame(
        [(1, None), (1, "mystery"), (2, "short_stay"), (2, None)], "hotel_id bigint, stay_type string"
    )
    report = {r.hotel_id: tuple(r)[1:] for r in ops.stay_report(stays).collect()}
    assert report == {1: (0, 0, 0, 0, 0, "standard_stay"), 2: (0, 0, 1, 0, 0, "short_stay")}


def test_arrival_kinds(spark):
    processed = bookings(spark, [(1, 1, None, None, 0), (2, 1, None, None, 0)]).withColumn(
        "date_time", F.when(F.col("id") == 1, "2022-01-10 08:00:00").otherwise("2022-01-20 08:00:00"))
    drop = bookings(spark, [(2, 1, None, None, 0), (3, 1, None, None, 0), (4, 2, None, None, 0),
                            (5, 2, None, None, 0)])
    drop = drop.withColumn("date_time", F.when(F.col("id") == 3, "2022-01-05 10:00:00")
                           .when(F.col("id") == 4, "2022-01-25 10:00:00")
                           .when(F.col("id") == 5, "n/a").otherwise("2022-01-20 08:00:00"))
    got = {r.id: (r.kind, r.lag_days) for r in ops.booking_arrival_kinds(drop, processed).collect()}
    assert got == {2: ("resend", None), 3: ("late", 15), 4: ("new", None), 5: ("undated", None)}


def test_arrival_impact_keeps_repeated_rows_apart(spark):
    processed = bookings(spark, [(1, 1, "2024-01-01", "2024-01-03", 0)]).withColumn(
        "date_time", F.lit("2022-01-20 08:00:00"))
    drop = bookings(spark, [
        (1, 1, "2024-01-01", "2024-01-03", 0),   # re-send: 2 nights again
        (7, 1, "2024-02-01", "2024-02-02", 0),   # late, delivered twice
        (7, 1, "2024-02-01", "2024-02-02", 0),
        (8, 1, "2024-03-01", "2024-03-20", 1),   # new
        (9, None, "2024-03-01", "2024-03-20", 1),
    ])
    drop = drop.withColumn("date_time", F.when(F.col("id") == 8, "2022-02-01 00:00:00")
                           .otherwise("2022-01-01 00:00:00"))
    got = {(r.hotel_id, r.kind): (r.bookings, r.days_spent, r.short_stay, r.standard_stay, r.long_stay)
           for r in ops.arrival_impact(drop, processed).collect()}
    assert got == {(1, "resend"): (1, 2, 0, 1, 0), (1, "late"): (2, 2, 2, 0, 0), (1, "new"): (1, 19, 0, 0, 1)}
