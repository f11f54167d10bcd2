"""Inputs that used to be lost or misread: old booking files, text around JSON, missing readings, text counts."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from innsight.functions import decode_hotel
from innsight.operators.bookings import segmented_stays
from innsight.operators.hotels import weather_coverage
from innsight.schemas import BOOKING_SCHEMA, HOTEL_SCHEMA
from innsight.sources import read_bookings_stream


def booking_file(spark, folder, number, days_old):
    row = spark.createDataFrame([(number, *[None] * (len(BOOKING_SCHEMA) - 1))], BOOKING_SCHEMA)
    before = set(folder.glob("*.parquet"))
    row.coalesce(1).write.mode("append").parquet(str(folder))
    when = time.time() - days_old * 86400
    for file in set(folder.glob("*.parquet")) - before:
        os.utime(file, (when, when))


def test_a_stream_takes_files_with_old_dates(spark, scratch):
    source = scratch / "in"
    source.mkdir()

    def drain():
        stream = read_bookings_stream(spark, str(source), "parquet").select("id").writeStream
        stream = stream.option("checkpointLocation", str(scratch / "progress")).trigger(availableNow=True)
        stream.start(str(scratch / "out"), "parquet").awaitTermination()

    booking_file(spark, source, 1, 0)
    drain()
    booking_file(spark, source, 2, 10)
    booking_file(spark, source, 3, 0)
    drain()
    assert sorted(r.id for r in spark.read.parquet(str(scratch / "out")).collect()) == [1, 2, 3]


@pytest.mark.parametrize(("text", "hotel"), [
    ('{"id": "1"}', "1"), (' {"id": "it\'s"} ', "it's"), ('{"id": "1"} x', None), ('{"id": "1"}{"id": "2"}', None),
    ('{"id": "1"}]', None), ('{"id": "1"},0]', None), ('{"id": "1"},5] junk', None), ("{'id': '5'}", None), ('{"id": \'5\'}', None), ('[{"id": "1"}]', None), ('{"id": "1"', None),
])
def test_only_one_complete_object_is_a_hotel(spark, text, hotel):
    found = spark.createDataFrame([(text,)], "value string").select(decode_hotel(F.col("value").cast("binary")).alias("h"))
    assert found.select("h.id").first()[0] == hotel


def test_missing_readings_count_as_none_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        hotels = spark.createDataFrame([tuple([None] * len(HOTEL_SCHEMA))], HOTEL_SCHEMA)
        row = weather_coverage(hotels).first()
        assert (row.readings, row.null_readings, row.distinct_days) == (0, 0, 0)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_an_unreadable_children_count_is_in_no_segment(spark):
    rows = [(1, "x", "2021-01-01", "2021-01-02"), (1, "2", "2021-01-01", "2021-01-02")]
    bookings = spark.createDataFrame(rows, "hotel_id long, srch_children_cnt string, srch_ci string, srch_co string")
    assert [r.with_children for r in segmented_stays(bookings).collect()] == [True]
