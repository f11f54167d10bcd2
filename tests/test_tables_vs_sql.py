"""Every table-folder query equals its expected-result SQL run on DuckDB.

Runs on the smallest scale and on the folder of odd rows (NULL keys, repeated
rows, repeated hotel ids, broken documents).
"""

from __future__ import annotations

import pytest

from innsight.plans import tables
from innsight.plans.sql import expected_sql
from sqlcheck import assert_same_rows

SQL = expected_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, data_root, name, folder):
    tables_dir = data_root / folder
    df = getattr(tables, name)(spark, str(tables_dir))
    assert_same_rows(df, SQL[name], tables_dir)
