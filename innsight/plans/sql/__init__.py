"""Expected-result SQL (DuckDB dialect) stating what each table-folder query returns.

Each ``<query>.sql`` reads views named after the tables (``bookings``,
``booking_arrivals``, ``hotel_messages``) and is used to test the Spark
queries of :mod:`innsight.plans.tables` against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """All expected-result queries by query name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
