"""Reports give the same rows whether shared tables are recomputed or written once and read back."""

import os
import re
import shutil

import pyarrow.parquet as pq
import pytest

from careledger.plans import queries
from careledger.plans import run as run_module
from compare import TABLES, assert_same_rows, data_dir

MULTI_BRANCH = ["enriched_visits", "visit_cost_allocation", "allocation_detail", "member_margin",
                "cost_reconciliation", "sah_enriched_visits", "workbook_allocation_conserving",
                "helper_hours_allocation", "helper_all_hours_allocation", "community_monthly_margin"]


@pytest.mark.parametrize("name", MULTI_BRANCH)
def test_kept_tables_give_same_rows(spark, monkeypatch, name):
    base = data_dir("odd")
    kept = getattr(queries, name)(spark, base)
    monkeypatch.setattr(run_module.LedgerRun, "_kept", lambda self, name, df: df)
    recomputed = getattr(queries, name)(spark, base)
    # Columns read back from files are all nullable; names and types must agree.
    assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in recomputed.schema]
    assert_same_rows(kept, recomputed.columns, [tuple(r) for r in recomputed.collect()])


@pytest.mark.parametrize("name", ["allocation_status", "priced_visits"])
def test_reports_see_new_files(spark, scratch_dir, name):
    for table in TABLES:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), scratch_dir)
    before = getattr(queries, name)(spark, scratch_dir).count()
    visits = os.path.join(scratch_dir, "visits.parquet")
    half = pq.read_table(visits)
    os.chmod(visits, 0o644)
    pq.write_table(half.slice(0, len(half) // 2), visits)
    assert getattr(queries, name)(spark, scratch_dir).count() < 0.6 * before


def test_reports_scan_only_their_cost_columns(spark):
    plan = queries.run_totals(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "shift_cost_line_amount" in plan and "award_name" not in plan and "helper_region" not in plan


def test_unknown_way_to_keep(spark):
    with pytest.raises(ValueError):
        run_module.LedgerRun(spark, data_dir("sf0.001"), keep="always")


def test_kept_feed_holds_only_what_the_allocation_reads(spark):
    base = data_dir("sf0.001")
    assert set(run_module.LedgerRun(spark, base, keep="files").sah_feed.columns) == {"shift_id", "helper_id", "total_cost"}
    run = run_module.LedgerRun(spark, base, keep="files", feed_columns=run_module.SHIFT_COST)
    assert set(run.feed.columns) == {"shift_id", "total_cost"}
    assert "shift_start" not in run.cost_lines_gl.columns


@pytest.mark.parametrize("name", ["helper_all_hours_allocation", "helper_hours_allocation"])
def test_helper_reports_join_by_shift_only_for_the_feed(spark, name):
    plans = getattr(queries, name)(spark, data_dir("sf0.001"))._jdf.queryExecution()
    assert len(re.findall(r"Join \w+, \(shift_id", plans.optimizedPlan().toString())) == 1
    read = plans.executedPlan().toString()
    assert "membership_uuid" not in read and "rule_name" not in read
