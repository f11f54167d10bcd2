"""The stay report: running stay-type counters per hotel and the most popular stay.

The counters are plain additive aggregates (``count_if`` per label), so
Spark combines them map-side before the shuffle and keeps them as ordinary
streaming aggregation state; one function serves batch and streaming input.

``stay_report`` counts already classified stays.  ``booking_stay_report``
counts raw bookings by their nights directly, which skips building a label
string per booking; both derive from the same night ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import children_segment, has_children, most_popular_stay, nights, stay_nights_conditions
from innsight.schemas import ERR_DATA, SHORT_STAY, STAY_COLUMNS

REPORT_COLUMNS = ["hotel_id", *STAY_COLUMNS, "most_popular_stay"]


def stay_counters(label: str = "stay_type") -> list:
    """One ``count_if`` aggregate per stay label, named after the label."""
    return [F.count_if(F.col(label) == F.lit(s)).alias(s) for s in STAY_COLUMNS]


def nights_counters(nights_column: str = "nights") -> list:
    """One ``count_if`` aggregate per stay label over a nights column, named after the label."""
    conds = stay_nights_conditions(nights_column)
    return [F.count_if(conds[s]).alias(s) for s in STAY_COLUMNS]


def booking_stay_report(bookings: DataFrame, keys: Sequence[str] = ("hotel_id",)) -> DataFrame:
    """Stay report straight from bookings (``srch_ci``, ``srch_co`` and the key columns).

    Same result as ``stay_report`` over the classified stays; NULL hotel ids
    are dropped and repeated rows count again.
    """
    return (
        bookings.where(F.col("hotel_id").isNotNull())
        .select(*keys, nights("srch_ci", "srch_co").alias("nights"))
        .groupBy(*keys)
        .agg(*nights_counters())
        .select(*keys, *STAY_COLUMNS, most_popular_stay().alias("most_popular_stay"))
    )


def stay_report(stays: DataFrame, keys: Sequence[str] = ("hotel_id",)) -> DataFrame:
    """Per key: the number of stays of each type (0 where absent) and the most popular type.

    ``stays`` holds a ``stay_type`` column and the key columns.  Rows with a
    NULL ``hotel_id`` are dropped first.  A row with a NULL or unknown label
    adds to no counter.
    """
    return (
        stays.where(F.col("hotel_id").isNotNull())
        .groupBy(*keys)
        .agg(*stay_counters())
        .select(*keys, *STAY_COLUMNS, most_popular_stay().alias("most_popular_stay"))
    )


def lookup_stay_report(
    report: DataFrame,
    labels: Sequence[str] | None = (ERR_DATA, SHORT_STAY),
    hotel_ids: Sequence[int] | None = None,
    columns: Sequence[str] = ("hotel_id", "most_popular_stay"),
) -> DataFrame:
    """Report rows whose most popular stay is one of ``labels`` and, if given, whose hotel is in ``hotel_ids``.

    Pass ``labels=None`` to look hotels up by id alone.
    """
    cond = F.lit(True)
    if labels is not None:
        cond = cond & F.col("most_popular_stay").isin(*labels)
    if hotel_ids is not None:
        cond = cond & F.col("hotel_id").isin(*hotel_ids)
    return report.where(cond).select(*columns)


def segment_stay_report(bookings: DataFrame) -> DataFrame:
    """Stay report per children segment and hotel, over raw bookings.

    Bookings with no children count belong to neither segment and are
    dropped, as are NULL hotel ids.  One row per ``(segment, hotel_id)``.
    """
    segmented = bookings.where(has_children("srch_children_cnt").isNotNull()).select(
        children_segment("srch_children_cnt").alias("segment"), "hotel_id", "srch_ci", "srch_co"
    )
    return booking_stay_report(segmented, keys=("segment", "hotel_id"))
