"""Streaming job that publishes the stay reports of both segments as complete numbered versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.hotels import climate_from_messages
from innsight.operators.reports import join_climate
from innsight.operators.stay_report import segment_stay_report
from innsight.schemas import COOL_LIMIT_CELSIUS, WITH_CHILDREN
from innsight.sources.files import read_bookings_stream
from innsight.streaming.sinks import drain
from innsight.streaming.versions import VersionedTable, merge_each_batch, newest_rows


def publish_stay_reports(
    spark: SparkSession,
    bookings_path: str,
    hotel_messages: DataFrame,
    reports_path: str,
    counts_path: str,
    checkpoint: str,
    fmt: str = "avro",
    max_files_per_trigger: int | None = None,
    cool_limit: float = COOL_LIMIT_CELSIUS,
) -> int:
    """Count the booking files that are new, publish both reports as the next version and return its number.

    The running counts are kept at ``counts_path``.  Once all waiting files are
    counted, the reports are joined to the hotels and published together at
    ``reports_path``, where every version stays.  A run without new files
    publishes nothing; one that stopped before publishing is made up for by
    the next.
    """
    counts, reports = VersionedTable(counts_path), VersionedTable(reports_path, keep=None)
    bookings = read_bookings_stream(spark, bookings_path, fmt, max_files_per_trigger)
    drain(merge_each_batch(segment_stay_report(bookings), counts, checkpoint, newest_rows(["segment", "hotel_id"])))
    counted, published = counts.latest(spark), reports.latest(spark)
    if counted is None:
        return 0
    if published and (published.source, published.batch) == (counted.source, counted.batch):
        return published.version
    climate = climate_from_messages(hotel_messages, key="hotel_key")
    report = join_climate(counts.read(spark), climate)
    shown = (F.col("segment") == WITH_CHILDREN) | (F.col("avg_weather_celsius") < cool_limit)
    return reports.publish(report.where(shown), counted.source, counted.batch)


def read_published_reports(spark: SparkSession, reports_path: str, versions: list[int] | None = None) -> DataFrame:
    """The published reports with their ``version`` as first column: the given versions, or all."""
    table = VersionedTable(reports_path, keep=None)
    found = versions or [v.version for v in table.versions(spark)]
    parts = [table.read(spark, n).select(F.lit(n).alias("version"), "*") for n in found]
    return reduce(DataFrame.unionByName, parts)
