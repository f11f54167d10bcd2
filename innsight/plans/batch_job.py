"""The batch job: popular hotels with their details and weather.

Totals the nights booked per hotel, removes hotels below the popularity
threshold and attaches every matching hotel document from the hotel topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators.hotels import hotels_from_messages
from innsight.operators.popularity import attach_hotel_details, hotel_total_days, popular_hotel_totals
from innsight.plans.hotel_source import TopicSource
from innsight.schemas import POPULARITY_THRESHOLD
from innsight.sources.files import read_bookings


def popular_hotels(
    bookings: DataFrame, hotel_messages: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Popular hotels with details, from in-memory tables; reads no files or configuration.

    ``bookings`` has the booking columns (only ``hotel_id``, ``srch_ci`` and
    ``srch_co`` are used); ``hotel_messages`` has a binary ``value`` holding a
    JSON hotel document.  Hotels below ``threshold`` nights are dropped; NULL
    totals and the NULL hotel group are kept.  Each kept total is joined to
    every distinct hotel document whose id text equals it.
    """
    totals = popular_hotel_totals(hotel_total_days(bookings), threshold)
    hotels = hotels_from_messages(hotel_messages, join_key="doc_id")
    return attach_hotel_details(totals, hotels, join_key="doc_id")


def popular_hotels_job(
    spark: SparkSession,
    bookings_path: str,
    hotels: TopicSource,
    fmt: str = "avro",
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Run the batch job over booking files (path or glob) and the hotel topic, returning the result."""
    bookings = read_bookings(spark, bookings_path, fmt)
    return popular_hotels(bookings, hotels.read(spark), threshold)
