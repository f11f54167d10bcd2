"""Batch job: raw booking files to a table of clean bookings and a quarantine of unusable ones.

Both tables are written in one pass and become readable together, as the next
version of one folder.  A repeated run therefore replaces both, and one that
fails changes neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.clean import clean_bookings
from innsight.plans.hotel_source import TopicSource
from innsight.schemas import BOOKING_SCHEMA
from innsight.sources.files import read_bookings
from innsight.streaming.versions import VersionedTable

CLEAN, QUARANTINE = "clean", "quarantine"

CLEAN_SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in BOOKING_SCHEMA), "nights int", "stay_type string",
                          "country string", "city string", "problem string", "part string"])


def clean_bookings_job(spark: SparkSession, bookings_path: str, hotels: TopicSource, output_path: str, fmt: str = "avro") -> None:
    """Write the clean and the quarantined bookings of all files at ``bookings_path`` to ``output_path``."""
    rows = clean_bookings(read_bookings(spark, bookings_path, fmt), hotels.read(spark))
    part = F.when(F.col("problem").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    VersionedTable(output_path).publish(rows.withColumn("part", part), partition_by=["part"])


def read_clean_bookings(spark: SparkSession, output_path: str, part: str = CLEAN) -> DataFrame:
    """The clean bookings that the last run wrote, or with ``part=QUARANTINE`` those set aside and why."""
    return VersionedTable(output_path).read(spark, schema=CLEAN_SCHEMA).where(F.col("part") == part).drop("part")
