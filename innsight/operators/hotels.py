"""Hotel dimension: decode topic records, remove repeats, derive climate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import decode_hotel, hotel_id_as_integer, mean_celsius, mean_fahrenheit
from innsight.schemas import COOL_LIMIT_CELSIUS, HOTEL_COLUMNS


def decode_hotel_messages(messages: DataFrame) -> DataFrame:
    """One row of seven hotel fields per topic record; undecodable records give all-NULL rows."""
    return messages.select(decode_hotel("value").alias("h")).select(*[F.col("h")[c].alias(c) for c in HOTEL_COLUMNS])


def distinct_hotels(hotels: DataFrame) -> DataFrame:
    """Distinct hotels over all seven fields, reading order included.

    A re-sent identical document collapses; two different documents for one
    id both stay.  All undecodable records collapse into one all-NULL row.
    """
    return hotels.distinct()


def hotels_from_messages(messages: DataFrame, join_key: str | None = None) -> DataFrame:
    """Decoded, de-duplicated hotels from raw topic records.

    With ``join_key`` the id is also returned under that name, tied to the
    number of copies: a join on it keeps the join's NOT NULL filter above
    the de-duplication, so the documents are decoded once.  A count, unlike
    a text value, lets Spark de-duplicate by hashing instead of sorting.
    """
    hotels = decode_hotel_messages(messages)
    if join_key is None:
        return distinct_hotels(hotels)
    counted = hotels.groupBy(*HOTEL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(*HOTEL_COLUMNS, F.when(F.col("copies") > 0, F.col("id")).alias(join_key))


def hotel_climate(hotels: DataFrame) -> DataFrame:
    """Per hotel: id, location and mean Celsius temperature of all its readings."""
    return hotels.select(
        F.col("id").alias("hotel_id"), "country", "city", "address", mean_celsius("avgWeathers").alias("avg_weather_celsius")
    )


def hotel_climate_fahrenheit(hotels: DataFrame) -> DataFrame:
    """Per hotel: id, location and mean of the stored Fahrenheit readings."""
    return hotels.select(
        F.col("id").alias("hotel_id"), "country", "city", "address", mean_fahrenheit("avgWeathers").alias("avg_weather_fahrenheit")
    )


def climate_from_messages(messages: DataFrame, key: str | None = None, text_key: str | None = None) -> DataFrame:
    """Climate of every distinct hotel straight from topic records, decoding each payload once.

    Same rows as ``hotel_climate(hotels_from_messages(messages))``.  The mean
    (and, with ``key``, the id read as an integer; with ``text_key``, the id
    text) is computed while de-duplicating, as a value of the group; filters
    on it therefore stay above the de-duplication instead of being pushed
    below it, where they would parse the JSON a second time.
    """
    derived = {"avg_weather_celsius": mean_celsius("avgWeathers")}
    if key is not None:
        derived[key] = hotel_id_as_integer("id")
    keys = [F.col(key)] if key is not None else []
    if text_key is not None:
        keys.append(F.when(F.col("copies") > 0, F.col("id")).alias(text_key))
    return (
        decode_hotel_messages(messages)
        .groupBy(*HOTEL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), *[F.any_value(expr).alias(name) for name, expr in derived.items()])
        .select(F.col("id").alias("hotel_id"), "country", "city", "address", "avg_weather_celsius", *keys)
    )


def cool_hotels(climate: DataFrame, limit: float = COOL_LIMIT_CELSIUS) -> DataFrame:
    """Hotels with a mean temperature strictly below ``limit``; NULL means are out."""
    return climate.where(F.col("avg_weather_celsius") < F.lit(limit))


def with_integer_key(climate: DataFrame, key: str = "hotel_key") -> DataFrame:
    """Add the hotel id read as an integer, the key booking hotel ids match on."""
    return climate.withColumn(key, hotel_id_as_integer("hotel_id"))


def weather_coverage(hotels: DataFrame) -> DataFrame:
    """Per hotel document: how many readings its mean rests on and which days they span.

    ``readings`` counts array entries (0 for a NULL or empty array),
    ``null_readings`` those with a NULL reading or temperature, and
    ``distinct_days`` the different dates.  ``first_date`` and ``last_date``
    are the earliest and latest dates and ``span_days`` the calendar days
    between them, both ends included.  Computed with array functions on
    each row, so it needs no explode and no shuffle.
    """
    arr = F.col("avgWeathers")
    dates = F.transform(arr, lambda r: r["date"])
    first, last = F.array_min(dates), F.array_max(dates)
    bad = F.filter(arr, lambda r: r.isNull() | r["tmp_c"].isNull() | r["tmp_f"].isNull())
    return hotels.select(
        F.col("id").alias("hotel_id"),
        F.when(arr.isNull(), 0).otherwise(F.size(arr)).alias("readings"),
        F.when(arr.isNull(), 0).otherwise(F.size(bad)).alias("null_readings"),
        F.when(arr.isNull(), 0).otherwise(F.size(F.array_compact(F.array_distinct(dates)))).alias("distinct_days"),
        first.alias("first_date"),
        last.alias("last_date"),
        (F.datediff(last.try_cast("date"), first.try_cast("date")) + 1).alias("span_days"),
    )
