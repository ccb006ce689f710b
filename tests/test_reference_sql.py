"""Every job with reference SQL matches it on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from riskforge.plans import runs
from riskforge.plans.oracle import reference_sql

from tests.compare import assert_same, duckdb_result
from tests.conftest import data_folder

ORDERED = {"missing_percent", "numeric_describe", "histogram", "preview"}
SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    expected = duckdb_result(SQL[name], folder)
    assert_same(getattr(runs, name)(spark, folder), expected, ordered=name in ORDERED)
