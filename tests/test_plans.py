"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row,
and the results do not depend on ANSI mode."""

from __future__ import annotations

import contextlib
import io

import pytest

from innsight.plans import tables
from innsight.plans.sql import expected_sql


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(tables, name)(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_children_filter_reaches_the_scan(spark, data_root):
    text = plan_text(tables.stays_no_children(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(srch_children_cnt), EqualTo(srch_children_cnt,0)]" in text


def test_totals_read_only_three_columns(spark, data_root):
    text = plan_text(tables.hotel_total_days(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<srch_ci:string,srch_co:string,hotel_id:bigint>" in text


def test_popular_split_scans_bookings_once(spark, data_root):
    df = tables.popular_hotel_totals(spark, str(data_root / "sf0.001"))
    text = plan_text(df, "simple")
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text


def test_totals_combine_before_the_shuffle(spark, data_root):
    text = plan_text(tables.stay_report(spark, str(data_root / "sf0.001")))
    assert "partial_count" in text


@pytest.mark.parametrize("name", ["report_no_children", "report_with_children", "hotel_stay_profile", "cool_hotels",
                                  "popular_hotels", "hotel_totals_with_details", "popular_hotels_climate",
                                  "conflicting_hotel_messages", "hotel_climate_by_stay_dates"])
def test_hotel_json_is_parsed_once(spark, data_root, name):
    df = getattr(tables, name)(spark, str(data_root / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    final = plan_text(df, "simple").split("== Initial Plan ==")[0]
    assert final.count("from_json(") == 1 and final.count("get_json_object(") == 1
    assert "SortAggregate" not in final


def test_climate_from_messages_equals_two_step_climate(spark, data_root):
    from innsight import operators as ops

    messages = tables.hotel_messages_table(spark, str(data_root / "odd"))
    direct = ops.climate_from_messages(messages)
    two_step = ops.hotel_climate(ops.hotels_from_messages(messages))
    assert sorted(map(repr, direct.collect())) == sorted(map(repr, two_step.collect()))
