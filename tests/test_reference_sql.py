"""Every report with reference SQL returns the same rows as DuckDB on the small data sets."""

import pytest

from careledger.plans import queries
from careledger.plans.sql import available, load_sql
from compare import assert_same_rows, data_dir, duckdb_rows

STREAMS = {"claims_expand_stream", "transaction_classify_stream", "cost_line_flags_stream",
           "shift_feed_incremental"}


@pytest.mark.parametrize("name", available())
def test_report_matches_sql_smallest(spark, name):
    base = data_dir("sf0.001")
    cols, rows = duckdb_rows(base, load_sql(name))
    assert_same_rows(getattr(queries, name)(spark, base), cols, rows)


@pytest.mark.parametrize("name", [n for n in available() if n not in STREAMS])
def test_report_matches_sql_odd_rows(spark, name):
    base = data_dir("odd")
    cols, rows = duckdb_rows(base, load_sql(name))
    assert_same_rows(getattr(queries, name)(spark, base), cols, rows)
