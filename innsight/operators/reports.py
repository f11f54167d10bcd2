"""Stay reports enriched with hotel climate, and combined hotel profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import has_children, most_popular_stay, nights
from innsight.operators.hotels import cool_hotels, hotel_climate, with_integer_key
from innsight.operators.popularity import hotel_total_days, popular_hotel_totals
from innsight.operators.stay_report import REPORT_COLUMNS, booking_stay_report, nights_counters
from innsight.schemas import COOL_LIMIT_CELSIUS, POPULARITY_THRESHOLD, STAY_COLUMNS

CLIMATE_FIELDS = ["country", "city", "address", "avg_weather_celsius"]
ENRICHED_REPORT_COLUMNS = [*REPORT_COLUMNS, *CLIMATE_FIELDS]


def join_climate(report: DataFrame, climate: DataFrame, how: str = "inner") -> DataFrame:
    """Attach climate to a report keyed by an integer ``hotel_id``.

    A hotel matches when its id text, read as an integer (leading zeros
    allowed), equals ``hotel_id``; every matching hotel gives a row.  A
    ``hotel_key`` column already on the climate (see
    ``climate_from_messages``) is used as that integer.  The
    climate side is one narrow row per hotel and does not grow with bookings,
    so Spark can broadcast it when its measured size allows.
    """
    if "hotel_key" not in climate.columns:
        climate = with_integer_key(climate)
    keyed = climate.where(F.col("hotel_key").isNotNull()).select("hotel_key", *CLIMATE_FIELDS)
    joined = report.join(keyed, report["hotel_id"] == keyed["hotel_key"], how)
    return joined.select(*[report[c] for c in report.columns], *[keyed[c] for c in CLIMATE_FIELDS])


def enriched_stay_report(
    bookings: DataFrame,
    climate: DataFrame,
    with_children: bool,
    cool_limit: float | None = None,
) -> DataFrame:
    """Stay report of one children segment joined to the hotels' climate.

    With ``cool_limit`` set, only hotels whose mean temperature is below it
    are joined (the no-children report of the streaming job uses 20 °C).
    """
    segment = bookings.where(has_children("srch_children_cnt") == F.lit(with_children))
    report = booking_stay_report(segment)
    if cool_limit is not None:
        climate = cool_hotels(climate, cool_limit)
    return join_climate(report, climate)


def report_with_children(bookings: DataFrame, climate: DataFrame) -> DataFrame:
    """Stay report for guests with children, joined to every matching hotel's climate."""
    return enriched_stay_report(bookings, climate, with_children=True)


def report_no_children(bookings: DataFrame, climate: DataFrame, cool_limit: float = COOL_LIMIT_CELSIUS) -> DataFrame:
    """Stay report for guests without children, joined only to cool hotels."""
    return enriched_stay_report(bookings, climate, with_children=False, cool_limit=cool_limit)


def hotel_stay_profile(bookings: DataFrame, climate: DataFrame) -> DataFrame:
    """One row per booked hotel and matching hotel: nights, bookings, stay counters, top stay, climate.

    All metrics come from a single aggregation over bookings, so the bookings
    are shuffled once; the climate is joined to the per-hotel result.
    """
    profile = (
        bookings.where(F.col("hotel_id").isNotNull())
        .select("hotel_id", nights("srch_ci", "srch_co").alias("nights"))
        .groupBy("hotel_id")
        .agg(
            F.sum(F.col("nights").cast("bigint")).alias("days_spent"),
            F.count(F.lit(1)).alias("bookings"),
            *nights_counters(),
        )
        .select("hotel_id", "days_spent", "bookings", *STAY_COLUMNS, most_popular_stay().alias("most_popular_stay"))
    )
    return join_climate(profile, climate, how="left")


def popular_hotels_climate(
    bookings: DataFrame, hotels: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Popular hotel totals with location and mean Celsius instead of the raw readings.

    Hotels match by exact id text; unknown hotels keep NULL climate.
    """
    return popular_hotels_climate_from(bookings, hotel_climate(hotels), threshold=threshold, join_key="hotel_id")


def popular_hotels_climate_from(
    bookings: DataFrame,
    climate: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    join_key: str = "hotel_id",
) -> DataFrame:
    """As ``popular_hotels_climate``, from a climate table whose ``join_key`` column holds the id text."""
    totals = popular_hotel_totals(hotel_total_days(bookings), threshold)
    joined = totals.join(climate, totals["hotel_id"] == climate[join_key], "left")
    return joined.select(totals["hotel_id"], totals["days_spent"], *[climate[c] for c in CLIMATE_FIELDS])
