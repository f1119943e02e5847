"""Landing jobs: idempotent merges, counts, contract checks; plan shape of the main reports."""

import os
import re

import pytest

from careledger.operators import ingest, mappings
from careledger.plans import queries
from compare import data_dir


def test_merge_cost_lines_is_idempotent_and_order_safe(spark, scratch_dir):
    base = data_dir("sf0.001")
    raw = spark.read.parquet(os.path.join(base, "shift_costs.parquet"))
    early = raw.filter("shift_updated_at < timestamp'2026-10-01 00:00:00'")
    late = raw.filter("shift_updated_at >= timestamp'2026-10-01 00:00:00'")
    root = os.path.join(scratch_dir, "current_lines")
    ingest.merge_cost_lines(spark, root, early)
    stats = ingest.merge_cost_lines(spark, root, late)
    again = ingest.merge_cost_lines(spark, root, late)
    assert again["lines"] == stats["lines"]
    merged = sorted(tuple(r) for r in ingest.read_current_cost_lines(spark, root).collect())
    once = sorted(tuple(r) for r in ingest.cost_lines_upsert(raw).collect())
    assert merged == once
    # Versions seen by the second merge: the late batch and the current table it replaced.
    key = ["shift_cost_line_id", "shift_updated_at"]
    early_latest = early.groupBy("shift_cost_line_id").agg({"shift_updated_at": "max"}).toDF(*key)
    seen = late.select(*key).unionByName(early_latest).distinct().count()
    assert stats["superseded"] == seen - stats["lines"]
    all_latest = raw.groupBy("shift_cost_line_id").agg({"shift_updated_at": "max"}).toDF(*key)
    seen_again = late.select(*key).unionByName(all_latest).distinct().count()
    assert again["superseded"] == seen_again - again["lines"]


def test_land_visits_counts_and_rerun(spark, scratch_dir):
    base = data_dir("odd")
    raw = spark.read.parquet(os.path.join(base, "visits.parquet"))
    first = ingest.land_visits(spark, raw, scratch_dir)
    second = ingest.land_visits(spark, raw, scratch_dir)
    assert first == second
    clean = spark.read.parquet(os.path.join(scratch_dir, "visits_clean"))
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "visits_quarantine"))
    assert clean.count() == clean.select("visit_id").distinct().count()
    assert first["quarantined"] == quarantine.count()
    assert first["rows_read"] - first["repeated_rows"] == clean.count() + quarantine.count()


def test_mappings_reject_missing_columns(spark):
    bad = spark.createDataFrame([("a",)], "visit_rate string")
    with pytest.raises(ValueError, match="class_name"):
        mappings.class_map_load(bad)
    with pytest.raises(ValueError, match="gl_account"):
        mappings.rule_map_load(spark.createDataFrame([("a",)], "rule_name string"))


def test_first_mapping_row_wins_even_when_null(spark):
    # Made-up mapping rows with repeated keys.
    raw = spark.createDataFrame([("45", None), ("45.0", "Second"), (" Care ", "A"), ("Care", "B"), ("", "X")],
                                "visit_rate string, class_name string")
    got = {r.rate_key: r.class_name for r in mappings.class_map_load(raw).collect()}
    assert got == {"45": None, "Care": "A"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["shift_feed", "priced_visits", "visit_cost_allocation",
                                  "allocation_detail", "workbook_allocation", "claims_export",
                                  "enriched_visits", "member_margin"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark):
    df = queries.vhc_claim_rates(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<claim_id:bigint,visit_id:bigint,service_type:string,copayment_amount:double>" in plan


def test_visits_accept_older_column_spellings(spark):
    base = data_dir("odd")
    original = spark.read.parquet(os.path.join(base, "visits.parquet"))
    renamed = original.withColumnsRenamed({"visit_id": "Visit_ID", "visit_shift_id": "shift_id"})
    cols = ["visit_id", "shift_id", "helper_id", "price"]
    got = sorted(tuple(r) for r in ingest.clean_visits(renamed).select(cols).collect())
    expected = sorted(tuple(r) for r in ingest.clean_visits(original).select(cols).collect())
    assert got == expected


def test_versions_travel_as_plain_rows(spark, capsys):
    rows = [(1, 10, "a", 1), (1, 11, None, 2), (2, 20, "b", None), (None, 30, "c", 1), (None, 31, "d", 3)]
    raw = spark.createDataFrame(rows, "shift_cost_line_id long, shift_id long, rule_name string, shift_updated_at int")
    latest = ingest.latest_versions(raw)
    latest.explain("formatted")
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == [str(len(raw.columns))]
    assert {tuple(r) for r in latest.collect()} == {(1, 11, None, 2), (2, None, None, None), (None, 31, "d", 3)}
