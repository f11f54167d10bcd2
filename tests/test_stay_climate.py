"""Temperatures of stays on small rows worked out by hand."""

from __future__ import annotations

import rows
from innsight import operators as ops


def test_readings_of_a_stay_run_from_check_in_to_the_day_before_check_out(spark):
    stays = [
        (1, 7, "2024-05-01", "2024-05-03", 0), (2, 7, "2024-05-01", "2024-05-03 10:00:00", 1),
        (2, 7, "2024-05-01", "2024-05-03 10:00:00", 1), (3, 7, "2024-05-04", "2024-05-06", 0), (4, 7, "2024-06-01", "2024-06-02", 0),
        (5, 7, "2024-05-02", "2024-05-02", 0), (6, None, "2024-05-01", "2024-05-02", 0),
        (7, 7, "n/a", "2024-05-02", 0), (8, 99, "2024-05-01", "2024-05-02", 0), (9, 8, "2024-05-01", "2024-05-02", 0),
    ]
    # Readings from 2024-05-01 on, one a day; hotel 8 has none.
    hotels = [rows.hotel_doc("007", [10.0, 20.0, 40.0, None]), rows.hotel_doc("8"), "{", None]
    found = ops.climate_by_stay_dates(rows.bookings(spark, stays), rows.messages(spark, hotels)).collect()
    assert sorted((r.id, r.stay_weather_celsius, r.avg_weather_celsius) for r in found) == [
        (1, 15.0, None), (2, 15.0, None), (2, 15.0, None), (3, None, None), (4, None, None), (5, None, None), (7, None, None), (9, None, None),
    ]


def test_versions_that_differ_in_which_column_is_missing_are_counted(spark):
    sent = [(1, 7, "2024-05-01", None, 0), (1, 7, None, "2024-05-01", 0), (1, 7, None, "2024-05-01", 0), (2, 7, None, None, 0)]
    assert [tuple(r) for r in ops.duplicate_bookings(rows.bookings(spark, sent)).collect()] == [(1, 3, 2)]
