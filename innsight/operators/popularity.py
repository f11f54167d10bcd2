"""Per-hotel night totals and the popular / unpopular split of the batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import hotel_id_text, nights
from innsight.schemas import POPULARITY_THRESHOLD


def hotel_total_days(bookings: DataFrame) -> DataFrame:
    """Total nights booked per hotel, keyed by the hotel id as text.

    Every row counts, repeated deliveries and odd stays included; NULL nights
    are skipped and a hotel with only NULL nights totals NULL.  The sum is
    combined map-side, so a hot hotel costs one row per task in the shuffle.
    Grouping happens on the integer id and only the per-hotel result is
    turned into text (the decimal text of an integer is unique), so no
    string is built per booking.
    """
    totals = (
        bookings.select("hotel_id", nights("srch_ci", "srch_co").cast("bigint").alias("days_spent"))
        .groupBy("hotel_id")
        .agg(F.sum("days_spent").alias("days_spent"))
    )
    return totals.select(hotel_id_text("hotel_id").alias("hotel_id"), "days_spent")


def unpopular_hotels(totals: DataFrame, threshold: int = POPULARITY_THRESHOLD) -> DataFrame:
    """Hotels whose total is strictly below the threshold; NULL totals are not judged."""
    return totals.where(F.col("days_spent") < F.lit(threshold))


def exclude_hotels(totals: DataFrame, excluded: DataFrame) -> DataFrame:
    """Totals minus the hotels listed in ``excluded`` (left anti join on ``hotel_id``)."""
    return totals.join(excluded.select("hotel_id"), on="hotel_id", how="left_anti")


def popular_hotel_totals(totals: DataFrame, threshold: int = POPULARITY_THRESHOLD) -> DataFrame:
    """Totals minus the unpopular hotels, in one pass.

    Equivalent to ``exclude_hotels(totals, unpopular_hotels(totals))``: a NULL
    total and the NULL hotel group survive because an anti join never matches
    them.  As a filter it needs no second scan and no extra shuffle.
    """
    d = F.col("days_spent")
    return totals.where((d >= F.lit(threshold)) | d.isNull() | F.col("hotel_id").isNull())


def attach_hotel_details(totals: DataFrame, hotels: DataFrame, join_key: str = "id") -> DataFrame:
    """Left-join hotel columns to totals where the hotel id text equals ``hotel_id`` exactly.

    Unknown hotels keep NULL details; a hotel sent as several different
    documents yields one row per document.  Spark picks the join strategy
    from the measured sizes (broadcast below ``autoBroadcastJoinThreshold``).
    ``join_key`` names the hotels' id column to join on (see
    ``hotels_from_messages``); any column other than ``id`` is dropped after
    the join.
    """
    joined = totals.join(hotels, totals["hotel_id"] == hotels[join_key], "left")
    return joined.drop(hotels[join_key]) if join_key != "id" else joined
