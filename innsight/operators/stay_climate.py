"""Weather of the days that guests stay, next to the mean over all readings of the hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import booking_date, hotel_id_as_integer, mean_celsius
from innsight.operators.hotels import hotels_from_messages


def climate_by_stay_dates(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Per booking and matching hotel document: mean temperature of the stay and of all readings.

    A reading belongs to a stay when its date is the check-in date or later
    and before the check-out date, so each night counts once.
    ``stay_weather_celsius`` is NULL when there are none, as for unreadable
    dates, or when one of them has no temperature.  Repeated bookings stay;
    bookings of hotels that the feed does not know are left out.

    Reading dates are parsed once per hotel, and the readings of a stay are
    picked from the hotel's array without pairing rows.
    """
    days = F.transform("avgWeathers", lambda r: F.struct(booking_date(r["date"]).alias("day"), r["tmp_c"].alias("tmp_c")))
    hotels = hotels_from_messages(messages, join_key="id_text").select(
        hotel_id_as_integer("id_text").alias("hotel_key"), days.alias("days"), mean_celsius("avgWeathers").alias("avg_weather_celsius")
    )
    stays = bookings.select(
        "id", "hotel_id", "srch_ci", "srch_co", booking_date("srch_ci").alias("check_in"), booking_date("srch_co").alias("check_out")
    )
    inside = F.filter("days", lambda r: (r["day"] >= F.col("check_in")) & (r["day"] < F.col("check_out")))
    return (
        stays.join(hotels, F.col("hotel_id") == F.col("hotel_key"))
        .withColumn("inside", inside)
        .select("id", "hotel_id", "srch_ci", "srch_co", mean_celsius("inside").alias("stay_weather_celsius"), "avg_weather_celsius")
    )
