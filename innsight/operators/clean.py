"""Bookings made ready for analysis: re-sent rows removed, stays classified, unusable rows named."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import nights, stay_type
from innsight.operators.hotel_versions import keyed_current_hotels
from innsight.operators.quality import stay_problem
from innsight.schemas import BOOKING_COLUMNS

UNKNOWN_HOTEL = "unknown_hotel"


def clean_bookings(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct bookings with nights, stay type, the hotel's current country and city, and the row's ``problem``.

    ``problem`` is NULL for a usable row, else why it is not: the reasons of
    ``err_data_bookings``, then ``unknown_hotel``.  Rows that are equal in all
    columns count once; differing versions of a booking all stay.
    """
    n = nights("srch_ci", "srch_co")
    rows = bookings.select(*BOOKING_COLUMNS).distinct()
    places = keyed_current_hotels(messages).select("hotel_key", "country", "city")
    problem = F.coalesce(stay_problem(F.col("nights")), F.when(F.col("hotel_key").isNull(), F.lit(UNKNOWN_HOTEL)))
    return (
        rows.withColumn("nights", n)
        .join(places, F.col("hotel_id") == F.col("hotel_key"), "left")
        .select(*BOOKING_COLUMNS, "nights", stay_type("nights").alias("stay_type"), "country", "city", problem.alias("problem"))
    )
