"""The streaming job: running stay reports per children segment, with climate.

Bookings are read as a file stream; each children segment gets its own
streaming query, checkpoint and output folder.  The per-hotel counters are a
built-in streaming aggregation, joined to the hotel climate read once from
the topic.  After every micro-batch the output folder is replaced by the
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innsight.operators.hotels import climate_from_messages
from innsight.operators.reports import ENRICHED_REPORT_COLUMNS, enriched_stay_report
from innsight.plans.hotel_source import materialize
from innsight.schemas import COOL_LIMIT_CELSIUS, NO_CHILDREN, WITH_CHILDREN
from innsight.sources.files import read_bookings_stream
from innsight.sources.formats import resolve_format
from innsight.streaming.sinks import AVAILABLE_NOW, drain, replace_each_batch

SEGMENTS = (WITH_CHILDREN, NO_CHILDREN)


def pinned_climate(hotel_messages: DataFrame) -> DataFrame:
    """Hotel climate decoded once from a bounded topic read and pinned for the run."""
    return materialize(climate_from_messages(hotel_messages, key="hotel_key"))


def segment_report(bookings: DataFrame, climate: DataFrame, segment: str, cool_limit: float = COOL_LIMIT_CELSIUS) -> DataFrame:
    """Report of one segment: all matching hotels with children, cool hotels only without."""
    if segment == WITH_CHILDREN:
        return enriched_stay_report(bookings, climate, with_children=True)
    if segment == NO_CHILDREN:
        return enriched_stay_report(bookings, climate, with_children=False, cool_limit=cool_limit)
    raise ValueError(f"unknown segment {segment!r}")


def start_segment_report(
    spark: SparkSession,
    bookings_path: str,
    climate: DataFrame,
    segment: str,
    output_path: str,
    checkpoint: str,
    fmt: str = "avro",
    output_mode: str = "complete",
    cool_limit: float = COOL_LIMIT_CELSIUS,
    trigger: dict | None = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming report of one segment, replacing ``output_path`` after each batch.

    ``output_mode="complete"`` rewrites the full report after each batch;
    ``"update"`` writes only the hotels each batch changed, so the folder
    keeps just the last batch's hotels.
    """
    bookings = read_bookings_stream(spark, bookings_path, fmt, max_files_per_trigger)
    report = segment_report(bookings, climate, segment, cool_limit)
    return replace_each_batch(report, output_path, checkpoint, output_mode=output_mode, trigger=trigger)


def start_stay_reports(
    spark: SparkSession,
    bookings_path: str,
    hotel_messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    **options,
) -> dict[str, StreamingQuery]:
    """Start one streaming query per segment writing ``<output_dir>/<segment>``.

    The climate is decoded once from the bounded topic read and shared by
    both queries.  ``options`` are those of :func:`start_segment_report`.
    """
    climate = pinned_climate(hotel_messages)
    return {
        segment: start_segment_report(
            spark,
            bookings_path,
            climate,
            segment,
            f"{output_dir}/{segment}",
            f"{checkpoint_dir}/{segment}",
            **options,
        )
        for segment in SEGMENTS
    }


def run_stay_reports(
    spark: SparkSession,
    bookings_path: str,
    hotel_messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    **options,
) -> dict[str, str]:
    """Process all available booking files for both segments, then stop; returns the output folders."""
    trigger = options.get("trigger", AVAILABLE_NOW)
    queries = start_stay_reports(spark, bookings_path, hotel_messages, output_dir, checkpoint_dir, **options)
    for q in queries.values():
        drain(q, stops_by_itself=bool(trigger and trigger.get("availableNow")))
    return {segment: f"{output_dir}/{segment}" for segment in SEGMENTS}


def read_stay_reports(spark: SparkSession, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Both written reports as one table with a leading ``segment`` column."""
    parts = [
        spark.read.format(resolve_format(fmt))
        .load(f"{output_dir}/{segment}")
        .select(F.lit(segment).alias("segment"), *ENRICHED_REPORT_COLUMNS)
        for segment in SEGMENTS
    ]
    return parts[0].unionByName(parts[1])
