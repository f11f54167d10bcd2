"""Reports on places: what cities and countries are booked, and how warm it is there.

A hotel lies where its latest document says.  Bookings are reduced to rows per
hotel before they meet the hotels, so the joins and everything after them grow
with the number of hotels, not with bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import booking_date, has_children, most_popular_stay, nights
from innsight.operators.hotel_versions import keyed_current_hotels
from innsight.operators.occupancy import separate_stays
from innsight.operators.stay_report import nights_counters
from innsight.schemas import STAY_COLUMNS

# Width of a temperature band in degrees Celsius.
BAND_CELSIUS = 5


def destination_report(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Hotels, bookings, nights and most popular stay per city, per country and overall.

    ``level`` is ``city``, ``country`` (whose ``city`` is NULL) or ``all``.
    Bookings of unknown hotels, and those without a hotel, count under the
    NULL country and city.  ``nights`` skips unreadable dates; repeated rows
    count again.  Without bookings there are no rows.
    """
    per_hotel = (
        bookings.select("hotel_id", nights("srch_ci", "srch_co").alias("nights"))
        .groupBy("hotel_id")
        .agg(F.count("*").alias("bookings"), F.sum("nights").alias("total"), *nights_counters())
    )
    places = keyed_current_hotels(messages).select("hotel_key", "country", "city")
    levels = (
        per_hotel.join(places, F.col("hotel_id") == F.col("hotel_key"), "left")
        .rollup("country", "city")
        .agg(
            F.grouping_id().alias("left_out"),
            F.count("hotel_id").alias("hotels"),
            F.sum("bookings").alias("bookings"),
            F.sum("total").alias("nights"),
            *[F.sum(s).alias(s) for s in STAY_COLUMNS],
        )
    )
    level = F.when(F.col("left_out") == 0, "city").when(F.col("left_out") == 1, "country").otherwise("all")
    return levels.select(
        level.alias("level"), "country", "city", "hotels", "bookings", "nights", most_popular_stay().alias("most_popular_stay")
    )


def hotel_temperatures(messages: DataFrame) -> DataFrame:
    """One row ``(hotel_id, day, country, tmp_c)`` per hotel and day with a temperature in its latest document.

    Of several readings for a day the last in the document counts.
    """
    readings = keyed_current_hotels(messages).select("hotel_key", "country", F.posexplode("avgWeathers").alias("place", "reading"))
    return (
        readings.select("hotel_key", "country", "place", booking_date("reading.date").alias("day"), "reading.tmp_c")
        .where("day IS NOT NULL AND tmp_c IS NOT NULL")
        .groupBy(F.col("hotel_key").alias("hotel_id"), "day")
        .agg(F.any_value("country").alias("country"), F.max_by("tmp_c", "place").alias("tmp_c"))
    )


def demand_by_temperature(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Per country and temperature band: hotel nights that warm, and the bookings in the house on them.

    ``band`` is the lower end of a band of 5 °C.  ``hotel_nights`` counts every
    night with a temperature, booked or not.  ``with_children`` and
    ``no_children`` add up the different bookings staying on each of these
    nights; a booking sent again counts once a night.

    Arrivals, departures and temperatures of a hotel are put in one sequence of
    days, where a running sum gives the bookings in the house.  Stays are
    therefore never spread into nights, nor joined to temperatures.
    """
    known = bookings.withColumn("children", has_children("srch_children_cnt")).where("children IS NOT NULL")
    changes = F.inline(
        F.array(
            F.struct(F.col("check_in").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("check_out").alias("day"), F.lit(-1).alias("change")),
        )
    )
    moves = (
        separate_stays(known, "children")
        .select("hotel_id", "children", changes)
        .groupBy("hotel_id", "day")
        .agg(
            F.sum(F.when(F.col("children"), F.col("change")).otherwise(0)).alias("with_children"),
            F.sum(F.when(F.col("children"), 0).otherwise(F.col("change"))).alias("no_children"),
        )
    )
    band = F.try_multiply(F.floor(F.col("tmp_c") / BAND_CELSIUS).try_cast("int"), F.lit(BAND_CELSIUS))
    warmth = hotel_temperatures(messages).select("hotel_id", "day", F.struct("country", band.alias("band")).alias("night"))
    until_now = Window.partitionBy("hotel_id").orderBy("day")
    in_house = moves.unionByName(warmth, allowMissingColumns=True).select(
        "night", *[F.coalesce(F.sum(c).over(until_now), F.lit(0)).alias(c) for c in ("with_children", "no_children")]
    )
    return (
        in_house.where("night IS NOT NULL")
        .groupBy("night.country", "night.band")
        .agg(F.count("*").alias("hotel_nights"), F.sum("with_children").alias("with_children"), F.sum("no_children").alias("no_children"))
    )
