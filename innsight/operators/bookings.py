"""Row-level booking transforms: nights, stay labels and children segments.

Each function maps a bookings DataFrame (batch or streaming) to another
without shuffling; filters are written first so they reach the file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import children_segment, has_children, hotel_id_text, nights, stay_nights_conditions, stay_type
from innsight.schemas import STAY_COLUMNS


def with_nights(bookings: DataFrame, column: str = "nights") -> DataFrame:
    """Add the nights stayed as an int column."""
    return bookings.withColumn(column, nights("srch_ci", "srch_co"))


def booking_nights(bookings: DataFrame) -> DataFrame:
    """Each booking's id, hotel id as text and nights: the input to per-hotel totals."""
    return bookings.select(
        F.col("id"),
        hotel_id_text("hotel_id").alias("hotel_id"),
        nights("srch_ci", "srch_co").cast("bigint").alias("days_spent"),
    )


def booking_stay_types(bookings: DataFrame) -> DataFrame:
    """Every booking with its nights and stay label, whatever its children count."""
    n = nights("srch_ci", "srch_co")
    return bookings.select("id", "hotel_id", n.alias("nights"), stay_type(n).alias("stay_type"))


def classified_stays(bookings: DataFrame, with_children: bool) -> DataFrame:
    """Stays of one children segment: one ``(hotel_id, stay_type)`` row per booking.

    ``with_children=True`` keeps searches with a non-zero children count,
    ``False`` keeps a count of exactly zero; a missing count is in neither.
    """
    return bookings.where(has_children("srch_children_cnt") == F.lit(with_children)).select(
        "hotel_id", stay_type(nights("srch_ci", "srch_co")).alias("stay_type")
    )


def segmented_stays(bookings: DataFrame) -> DataFrame:
    """Stays of both segments with a boolean ``with_children``; rows with no children count are dropped."""
    return bookings.where(has_children("srch_children_cnt").isNotNull()).select(
        "hotel_id",
        stay_type(nights("srch_ci", "srch_co")).alias("stay_type"),
        has_children("srch_children_cnt").alias("with_children"),
    )


def segment_stay_mix(bookings: DataFrame) -> DataFrame:
    """Bookings per children segment and stay label, over all hotels.

    Stays are counted per segment straight from their nights (no label built
    per booking), then turned into one row per segment and label that occurs.
    """
    conds = stay_nights_conditions("nights")
    counts = (
        bookings.select(
            children_segment("srch_children_cnt").alias("segment"), nights("srch_ci", "srch_co").alias("nights")
        )
        .groupBy("segment")
        .agg(*[F.count_if(conds[s]).alias(s) for s in STAY_COLUMNS])
    )
    return counts.unpivot("segment", STAY_COLUMNS, "stay_type", "bookings").where(F.col("bookings") > 0)


def children_unassigned_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings in neither children segment because the children count is missing."""
    return bookings.where(F.col("srch_children_cnt").isNull()).select("id", "hotel_id")
