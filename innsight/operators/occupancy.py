"""When hotels are occupied: idle periods, peak nights and monthly demand.

A stay of 1 to 28 nights occupies its hotel each night from the check-in day
to the day before check-out.  All reports here reduce the stays of a hotel to
at most a few rows per calendar day before anything is ordered by date, so a
hotel with a large share of all bookings is no more work for one task than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import booking_date, mean_celsius
from innsight.operators.hotel_versions import keyed_current_hotels
from innsight.schemas import LONGEST_STAY


def stay_dates(bookings: DataFrame, *columns: str) -> DataFrame:
    """Stays that occupy a hotel: ``id``, ``hotel_id``, more ``columns``, ``check_in`` and ``check_out`` as dates.

    Rows without a hotel, with unreadable dates or with other than 1 to 28 nights are left out.
    """
    dated = bookings.where(F.col("hotel_id").isNotNull()).select(
        "id", "hotel_id", *columns, booking_date("srch_ci").alias("check_in"), booking_date("srch_co").alias("check_out")
    )
    return dated.where(F.datediff("check_out", "check_in").between(1, LONGEST_STAY))


def occupied_nights(bookings: DataFrame) -> DataFrame:
    """One row ``(hotel_id, night, id)`` per stay and night."""
    each = F.explode(F.sequence("check_in", F.date_sub("check_out", 1)))
    return stay_dates(bookings).select("hotel_id", each.alias("night"), "id")


def night_blocks(bookings: DataFrame) -> DataFrame:
    """The nights of each stay as bits: one row ``(hotel_id, id, block, nights)`` per stay and block of 64 days.

    Blocks are counted from 1970-01-01.  A stay touches at most two of them.
    """
    length = F.datediff("check_out", "check_in")
    stays = stay_dates(bookings).select(
        "hotel_id",
        "id",
        F.unix_date("check_in").alias("day"),
        (F.call_function("shiftleft", F.lit(1).cast("long"), length) - 1).alias("bits"),
        length.alias("length"),
    )
    block, offset = F.shiftright("day", 6), F.col("day").bitwiseAND(63)
    beyond = F.when(offset + F.col("length") > 64, F.call_function("shiftrightunsigned", F.col("bits"), 64 - offset))
    parts = F.inline(
        F.array(
            F.struct(block.alias("block"), F.call_function("shiftleft", F.col("bits"), offset).alias("nights")),
            F.struct((block + 1).alias("block"), beyond.alias("nights")),
        )
    )
    return stays.select("hotel_id", "id", parts).where("nights IS NOT NULL")


def newly_occupied(blocks: DataFrame, earlier: DataFrame) -> DataFrame:
    """Bookings per hotel and night in ``blocks`` that ``earlier`` has not; both are as ``night_blocks`` makes them.

    A booking id counts once per hotel and night however often it occurs.
    Where ``blocks`` is small, ``earlier`` is read but not shuffled.
    """
    keys, none = ["hotel_id", "id", "block"], F.lit(0).cast("long")
    known = earlier.join(blocks.select(*keys), keys, "left_semi")
    both = blocks.select(*keys, "nights", none.alias("before")).union(known.select(*keys, none, "nights"))
    fresh = both.groupBy(*keys).agg(F.bit_or("nights").bitwiseAND(F.bitwise_not(F.bit_or("before"))).alias("nights"))
    days = fresh.where("nights <> 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("day"))
    night = F.date_from_unix_date(F.col("block") * 64 + F.col("day"))
    return days.where(F.getbit("nights", F.col("day")) == 1).groupBy("hotel_id", night.alias("night")).agg(F.count("*").alias("bookings"))


def hotel_idle_periods(bookings: DataFrame) -> DataFrame:
    """Runs of nights between a hotel's first and last booked night that no stay occupies.

    Of the stays that begin on one day only the longest matters.  A gap shows
    where a stay begins after the latest check-out of all earlier ones.
    """
    reach = stay_dates(bookings).groupBy("hotel_id", "check_in").agg(F.max("check_out").alias("check_out"))
    earlier = Window.partitionBy("hotel_id").orderBy("check_in").rowsBetween(Window.unboundedPreceding, -1)
    gaps = reach.withColumn("free_from", F.max("check_out").over(earlier)).where("free_from < check_in")
    return gaps.select(
        "hotel_id",
        F.col("free_from").alias("first_night"),
        F.date_sub("check_in", 1).alias("last_night"),
        F.datediff("check_in", "free_from").alias("nights"),
    )


def separate_stays(bookings: DataFrame, *columns: str) -> DataFrame:
    """Stays cut so that those of one booking id and hotel never overlap, covering the same nights.

    A booking sent again, with the same or other dates, then counts once for
    each night.  Of the versions that begin on one day the longest is kept;
    each later one starts where the earlier ones end.  Versions that differ in
    one of ``columns`` are cut apart from each other.
    """
    keys = ["hotel_id", "id", *columns]
    longest = stay_dates(bookings, *columns).groupBy(*keys, "check_in").agg(F.max("check_out").alias("check_out"))
    earlier = Window.partitionBy(*keys).orderBy("check_in").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("check_in", F.max("check_out").over(earlier))
    return longest.withColumn("check_in", start).where("check_in < check_out")


def hotel_peak_occupancy(bookings: DataFrame) -> DataFrame:
    """Per hotel: the most bookings on one night, the first night with that many and how many nights have it.

    Arrivals and departures are added up per day, and a running sum over the
    days gives the bookings in the house until the next day with a change.
    """
    changes = F.inline(
        F.array(
            F.struct(F.col("check_in").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("check_out").alias("day"), F.lit(-1).alias("change")),
        )
    )
    days = separate_stays(bookings).select("hotel_id", changes).groupBy("hotel_id", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("hotel_id").orderBy("day")
    levels = days.select(
        "hotel_id",
        "day",
        F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("bookings"),
        F.datediff(F.lead("day").over(by_day), "day").alias("nights"),
    )
    per_level = levels.groupBy("hotel_id", "bookings").agg(F.min("day").alias("first_night"), F.sum("nights").alias("nights"))
    top = per_level.groupBy("hotel_id").agg(F.max(F.struct("bookings", "first_night", "nights")).alias("top"))
    return top.select(
        "hotel_id",
        F.col("top.bookings").alias("peak_bookings"),
        "top.first_night",
        F.col("top.nights").cast("int").alias("peak_nights"),
    )


def monthly_nights(bookings: DataFrame) -> DataFrame:
    """Nights booked per hotel and calendar month; repeated rows count again.

    A stay touches at most two months, so it is split in two at the month's
    end instead of into one row per night.
    """
    month, following = F.trunc("check_in", "month"), F.add_months(F.trunc("check_in", "month"), 1)
    parts = F.inline(
        F.array(
            F.struct(month.alias("month"), F.datediff(F.least("check_out", following), "check_in").alias("nights")),
            F.struct(following.alias("month"), F.datediff("check_out", following).alias("nights")),
        )
    )
    return (
        stay_dates(bookings)
        .select("hotel_id", parts)
        .where("nights > 0")
        .groupBy("hotel_id", "month")
        .agg(F.sum("nights").alias("nights"))
    )


def monthly_climate(messages: DataFrame) -> DataFrame:
    """Mean temperature per hotel and calendar month, from the readings in the hotel's latest document.

    NULL when one of the month's readings has no temperature.
    """
    month_of = lambda reading: F.trunc(booking_date(reading["date"]), "month")
    months = F.explode(F.array_distinct(F.transform("avgWeathers", month_of)))
    return (
        keyed_current_hotels(messages)
        .select("hotel_key", "avgWeathers", months.alias("month"))
        .withColumn("readings", F.filter("avgWeathers", lambda r: month_of(r) == F.col("month")))
        .select("hotel_key", "month", mean_celsius("readings").alias("avg_weather_celsius"))
    )


def monthly_hotel_demand(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Per hotel and month: nights booked, rank among the hotels of that month, and the month's mean temperature.

    The rank sorts one row per hotel and month, a number that the hotels bound and the bookings do not.
    """
    nights = monthly_nights(bookings)
    ranked = nights.withColumn("month_rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("nights"))))
    climate = monthly_climate(messages).withColumnRenamed("month", "climate_month")
    same = (F.col("hotel_id") == F.col("hotel_key")) & (F.col("month") == F.col("climate_month"))
    return ranked.join(climate, same, "left").select(
        "hotel_id", "month", "nights", F.col("month_rank").cast("bigint").alias("month_rank"), "avg_weather_celsius"
    )
