"""Booking file sources: a batch scan by path or glob and a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.schemas import BOOKING_SCHEMA
from innsight.sources.formats import resolve_format


def read_bookings(spark: SparkSession, path: str, fmt: str = "avro") -> DataFrame:
    """Read every booking file under a path or glob, taking the schema from the files."""
    return spark.read.format(resolve_format(fmt)).load(path)


def read_bookings_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "avro",
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Read booking files as an append-only stream with the fixed 20-column schema.

    New files dropped into the folder are picked up by later micro-batches;
    files already recorded in the query's checkpoint are never read again.
    ``max_file_age`` ignores files that are so much older than the newest one
    read; the default takes files of any age, so that restored or copied files
    with old modification times are not lost.  Spark remembers the names of
    files within that age on its driver: for a stream over many millions of
    files, move processed files away or set a shorter age.
    """
    reader = spark.readStream.format(resolve_format(fmt)).schema(BOOKING_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
