"""Percentiles of stay length, lead time and travel distance per hotel, from summaries that can be merged.

A summary is a KLL quantile sketch: exact for few values, and at most some ten
kilobytes for any number of them.  Its percentiles are values that occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions import booking_date, nights
from innsight.schemas import LONGEST_STAY

# Size of a sketch.  At 1000, ranks are off by about 0.3 % at most in 99 of 100 cases.
SKETCH_SIZE = 1000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def booking_measures(bookings: DataFrame) -> DataFrame:
    """Up to three rows ``(hotel_id, measure, value)`` per booking.

    ``nights`` (1 to 28 only), ``lead_days`` from booking to check-in, and
    ``distance``; NULL values and bookings without a hotel are left out.
    """
    stay = nights("srch_ci", "srch_co")
    values = {
        "nights": F.when(stay.between(1, LONGEST_STAY), stay),
        "lead_days": F.datediff(booking_date("srch_ci"), booking_date("date_time")),
        "distance": F.col("orig_destination_distance"),
    }
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in values.items()])
    return bookings.where(F.col("hotel_id").isNotNull()).select("hotel_id", F.inline(rows)).where(F.col("value").isNotNull())


def summarise_measures(measures: DataFrame) -> DataFrame:
    """One summary per hotel and measure; a hotel's values are summarised where they lie before they are merged."""
    summary = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE))
    return measures.groupBy("hotel_id", "measure").agg(summary.alias("summary"))


def merged_summary(summaries: str) -> Column:
    """Aggregate that merges summaries into one."""
    return F.kll_merge_agg_double(summaries, F.lit(SKETCH_SIZE))


def booking_percentiles(summaries: DataFrame) -> DataFrame:
    """Number of values and percentiles of each summary."""
    points = [F.kll_sketch_get_quantile_double("summary", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()]
    return summaries.select("hotel_id", "measure", F.kll_sketch_get_n_double("summary").alias("bookings"), *points)
