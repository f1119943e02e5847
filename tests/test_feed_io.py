"""A feed written as CSV and read back is conformed to feed types; the detail export is ordered."""

import os

from careledger.functions.numbers import parse_bool
from careledger.operators import allocation, feed
from careledger.plans import queries
from compare import data_dir


def test_parse_bool(spark):
    df = spark.createDataFrame([("TRUE",), (" y ",), ("Yes",), ("t",), ("1",), ("0.5",), ("-2",),
                                ("false",), ("0",), ("no",), ("",), (None,), ("nan",), ("x",)],
                               "v string")
    got = [r[0] for r in df.select(parse_bool("v")).collect()]
    assert got == [True] * 7 + [False] * 7


def test_sorted_detail_orders_by_shift_text(spark):
    detail = queries.allocation_detail(spark, data_dir("sf0.001"))
    rows = allocation.sorted_detail(detail).collect()
    keys = [(str(r["shift_id"]), r["GL_account"] if r["GL_account"] is not None else -1, r["Class"])
            for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == detail.count()


def test_missing_measures_count_as_zero(spark):
    # Made-up feed rows as a spreadsheet might hand them back.
    given = spark.createDataFrame([("1", "10.5", None, 3), ("2", "n/a", 4.0, None)],
                                  "shift_id string, revenue string, total_cost double, visit_count long")
    got = [tuple(r) for r in feed.conform_feed(given).select("revenue", "total_cost", "visit_count", "profit").collect()]
    assert got == [(10.5, 0.0, 3.0, 0.0), (0.0, 4.0, 0.0, 0.0)]
