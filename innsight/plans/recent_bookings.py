"""Streaming stay report that counts re-sent bookings once and remembers only recent ones.

Telling whether a booking was counted already needs a memory of bookings.  It
is bounded by time: a row booked long before the newest booking of earlier
drops can no longer be checked, so it is set aside in a table of its own
instead of being counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import booking_time, most_popular_stay, nights, stay_type
from innsight.operators.stay_report import REPORT_COLUMNS, stay_counters
from innsight.schemas import BOOKING_COLUMNS, STAY_COLUMNS
from innsight.sources.files import read_bookings_stream
from innsight.streaming.sinks import drain
from innsight.streaming.versions import VersionedTable, combined_rows, merge_each_batch

REMEMBERED_DAYS = 60

SUMMED = [*STAY_COLUMNS, "set_aside"]


def count_recent_bookings(
    spark: SparkSession,
    bookings_path: str,
    table_path: str,
    set_aside_path: str,
    checkpoint: str,
    fmt: str = "avro",
    days: int = REMEMBERED_DAYS,
) -> None:
    """Count one drop: all booking files that are waiting, taken as one batch.

    Rows equal in id, booking time, hotel and stay type count once, across all
    drops.  Rows without a readable booking time, or booked more than ``days``
    days before the newest booking of earlier drops, go to ``set_aside_path``.
    A whole drop is one batch, so the age of its rows is measured against
    earlier drops only and their order has no influence.
    """
    table = VersionedTable(table_path)
    newest = table.read(spark).agg(F.max("newest_booking")).first()[0] if table.latest(spark) else None
    booked = F.col("booked_at")
    # The table keeps booking times as seconds, which no session time zone shifts.
    old = F.lit(False) if newest is None else F.unix_seconds(booked) < newest - days * 86400
    rows = read_bookings_stream(spark, bookings_path, fmt).select(
        "id",
        "hotel_id",
        booking_time("date_time").alias("booked_at"),
        stay_type(nights("srch_ci", "srch_co")).alias("stay_type"),
        F.struct(*BOOKING_COLUMNS).alias("booking"),
    )
    aside = booked.isNull() | F.coalesce(old, F.lit(False))
    # The watermark drops a row as old as itself, hence one second more: exactly the rows set aside are beyond it.
    counted = (
        rows.where(~aside)
        .drop("booking")
        .withWatermark("booked_at", f"{days * 86400 + 1} seconds")
        .dropDuplicates(["id", "booked_at", "hotel_id", "stay_type"])
    )
    late = rows.where(aside & F.col("hotel_id").isNotNull())
    both = counted.select("*", F.lit(None).cast(rows.schema["booking"].dataType).alias("booking")).unionByName(late)

    def write_aside(batch: DataFrame, query: str, batch_id: int) -> None:
        kept = batch.where(F.col("booking").isNotNull()).select("booking.*")
        kept.write.mode("overwrite").parquet(f"{set_aside_path}/query={query}/batch={batch_id}")

    combine = combined_rows(["hotel_id"], **{c: F.sum(c) for c in SUMMED}, newest_booking=F.max("newest_booking"))
    drain(
        merge_each_batch(
            both, table, checkpoint, combine, prepare=counts_per_hotel, write_first=write_aside, starts_anew=True, output_mode="append"
        )
    )


def counts_per_hotel(rows: DataFrame) -> DataFrame:
    """Per hotel: stays of each type among the counted rows, the newest of their booking times, and rows set aside."""
    is_counted = F.col("booking").isNull()
    labelled = rows.withColumn("stay_type", F.when(is_counted, F.col("stay_type")))
    return labelled.groupBy("hotel_id").agg(
        *stay_counters(),
        F.count_if(~is_counted).alias("set_aside"),
        F.max(F.when(is_counted, F.unix_seconds("booked_at"))).alias("newest_booking"),
    )


def read_recent_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Per hotel: stays of each type, the most popular type, and the number of rows set aside."""
    counts = VersionedTable(table_path).read(spark).where(F.col("hotel_id").isNotNull())
    return counts.withColumn("most_popular_stay", most_popular_stay()).select(*REPORT_COLUMNS, "set_aside")


def read_set_aside(spark: SparkSession, table_path: str, set_aside_path: str) -> DataFrame:
    """The booking rows that the query behind the report set aside, with the ``batch`` that held them."""
    query = VersionedTable(table_path).latest(spark).source
    return spark.read.parquet(set_aside_path).where(F.col("query") == query).drop("query")
