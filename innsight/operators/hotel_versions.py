"""Versions of a hotel's document: the current one, and the one that was valid on a given day.

The feed sends a hotel again whenever something changes.  Records are ordered
by timestamp, then partition, offset and topic, so that the order in which
they are read never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import booking_date, decode_hotel, hotel_id_as_integer, mean_celsius, payload_text, utc_date
from innsight.schemas import HOTEL_COLUMNS

VERSION_FIELDS = ["name", "country", "city", "address", "avg_weather_celsius", "valid_from"]

# The first and last date a booking can hold.
FIRST_DATE, LAST_DATE = "0001-01-01", "9999-12-31"


def hotel_records(messages: DataFrame) -> DataFrame:
    """Each record's hotel document as ``hotel`` (NULL when unusable) and its place in time as ``sent``.

    ``hotel`` comes out of an ``explode``, which filters on it cannot pass: they
    would otherwise be evaluated at the scan, where they parse the JSON again.
    """
    usable = F.when(F.is_valid_utf8(payload_text("value")), decode_hotel("value"))
    return messages.select(
        F.explode(F.array(usable)).alias("hotel"), F.struct("timestamp", "partition", "offset", "topic").alias("sent")
    )


def hotel_identity(hotel_id: Column) -> Column:
    """A text that is equal for two ids of one hotel: ids of digits only are compared as numbers."""
    return F.when(hotel_id.rlike(r"\A[0-9]+\z"), F.regexp_replace(hotel_id, r"\A0+(?=[0-9])", "")).otherwise(hotel_id)


def current_hotels(messages: DataFrame) -> DataFrame:
    """One row per hotel: the seven fields of its latest usable document, and when that was sent (``updated_at``)."""
    latest = (
        hotel_records(messages)
        .where(F.col("hotel.id").isNotNull())
        .groupBy(hotel_identity(F.col("hotel.id")).alias("identity"))
        .agg(F.max_by("hotel", "sent").alias("hotel"), F.max("sent").alias("sent"))
    )
    return latest.select(*[F.col("hotel")[c].alias(c) for c in HOTEL_COLUMNS], F.col("sent.timestamp").alias("updated_at"))


def keyed_current_hotels(messages: DataFrame) -> DataFrame:
    """``current_hotels`` whose id is an integer, with that integer as ``hotel_key``, which bookings match on."""
    keyed = current_hotels(messages).withColumn("hotel_key", hotel_id_as_integer("id"))
    return keyed.where(F.col("hotel_key").isNotNull())


def hotel_periods(messages: DataFrame) -> DataFrame:
    """The document of each hotel that is valid from ``first_day`` to ``last_day``, both included.

    A day's last document is valid from that day until the day before the next
    one is sent; the hotel's very first document also covers all earlier days.
    Documents are reduced to a day's first and last before they are ordered, so
    a hotel that is sent all the time costs two rows a day.
    """
    fields = F.struct(
        *[F.col("hotel")[c].alias(c) for c in ("name", "country", "city", "address")],
        mean_celsius(F.col("hotel.avgWeathers")).alias("avg_weather_celsius"),
        F.col("sent.timestamp").alias("valid_from"),
    )
    days = (
        hotel_records(messages)
        .select(hotel_id_as_integer("hotel.id").alias("hotel_key"), utc_date("sent.timestamp").alias("day"), "sent", fields.alias("version"))
        .where(F.col("hotel_key").isNotNull())
        .groupBy("hotel_key", "day")
        .agg(F.min_by("version", "sent").alias("first"), F.max_by("version", "sent").alias("last"))
    )
    by_day = Window.partitionBy("hotel_key").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(LAST_DATE).cast("date"))
    spans = days.select("hotel_key", "day", until.alias("until"), (F.row_number().over(by_day) == 1).alias("opens"), "first", "last")
    valid = F.struct(F.col("day").alias("first_day"), F.col("until").alias("last_day"), F.col("last").alias("version"))
    before = F.struct(
        F.lit(FIRST_DATE).cast("date").alias("first_day"), F.date_sub("day", 1).alias("last_day"), F.col("first").alias("version")
    )
    periods = F.inline(F.when(F.col("opens"), F.array(before, valid)).otherwise(F.array(valid)))
    return spans.select("hotel_key", periods).select("hotel_key", "first_day", "last_day", "version.*")


def bookings_with_hotel_version(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Every booking with the hotel document valid on its check-in day, NULLs where the hotel is unknown.

    Without a readable check-in date it is the hotel's earliest document.  The
    periods of a hotel do not overlap, so each booking meets at most one.
    """
    periods = hotel_periods(messages)
    day = F.coalesce(booking_date("srch_ci"), F.lit(FIRST_DATE).cast("date"))
    valid = (F.col("hotel_id") == F.col("hotel_key")) & day.between(F.col("first_day"), F.col("last_day"))
    return bookings.select("id", "hotel_id", "srch_ci", "srch_co").join(periods, valid, "left").drop("hotel_key", "first_day", "last_day")
