"""Stay classification, children segments and the most popular stay.

All are plain column expressions, so the same code serves batch DataFrames and
streaming DataFrames and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.schemas import ERR_DATA, NO_CHILDREN, STAY_NIGHTS, STAY_TIE_ORDER, UNASSIGNED, WITH_CHILDREN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stay_nights_conditions(nights: Column | str) -> dict[str, Column]:
    """For each stay label, the condition its nights meet; ``err_data`` is every other value, NULL included."""
    n = _col(nights)
    conds = {label: n.between(low, high) for label, low, high in STAY_NIGHTS}
    any_range = None
    for c in conds.values():
        any_range = c if any_range is None else any_range | c
    conds[ERR_DATA] = ~F.coalesce(any_range, F.lit(False))
    return conds


def stay_type(nights: Column | str) -> Column:
    """Label a stay by its nights; never NULL (unknown or out-of-range stays are ``err_data``)."""
    expr = None
    for label, cond in stay_nights_conditions(nights).items():
        if label == ERR_DATA:
            continue
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ERR_DATA))


def _children_count(children_cnt: Column | str) -> Column:
    # A count delivered as text ("2") is read as a number; unreadable text counts as missing.
    return _col(children_cnt).try_cast("bigint")


def has_children(children_cnt: Column | str = "srch_children_cnt") -> Column:
    """True when the search had children (any non-zero count, negatives included), NULL when unknown."""
    return _children_count(children_cnt) != 0


def children_segment(children_cnt: Column | str = "srch_children_cnt") -> Column:
    """``with_children``, ``no_children`` or ``unassigned`` (missing count)."""
    c = _children_count(children_cnt)
    return (
        F.when(c.isNull(), F.lit(UNASSIGNED))
        .when(c == 0, F.lit(NO_CHILDREN))
        .otherwise(F.lit(WITH_CHILDREN))
    )


def most_popular_stay(counts: dict[str, Column] | None = None) -> Column:
    """Label of the largest stay counter; ties go to the earliest label in ``STAY_TIE_ORDER``.

    ``counts`` maps each label to its counter column and defaults to columns
    named after the labels.
    """
    cols = {label: (counts or {}).get(label, F.col(label)) for label in STAY_TIE_ORDER}
    top = F.greatest(*cols.values())
    expr = None
    for label in STAY_TIE_ORDER:
        cond = cols[label] == top
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
