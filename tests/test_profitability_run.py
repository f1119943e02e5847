"""The monthly job: one consistent set, options, absent claim tables and stopped runs."""

import os

import pytest
from pyspark.sql import functions as F

from careledger.operators import allocation, ingest, mappings
from careledger.plans import publish, queries
from careledger.plans.run import LedgerRun
from compare import data_dir

TABLES = ("visits", "shift_costs", "rate_classes", "rule_accounts", "dva_claim_lines", "vhc_claims", "chsp_sessions",
          "invoice_lines")


def landing_without(folder, *absent):
    """A landing folder that links to the small tables but for the absent ones."""
    os.makedirs(folder)
    for name in TABLES:
        if name not in absent:
            os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


def test_published_set_equals_the_reports(spark, scratch_dir, monkeypatch):
    base, root = data_dir("sf0.001"), os.path.join(scratch_dir, "published")
    assert publish.publish_run(spark, base, root) == 1
    manifest = {r.table_name: (r.rows, r.total) for r in publish.read_published(spark, root, "manifest").collect()}
    feed, priced = queries.shift_feed(spark, base), queries.priced_visits(spark, base)
    assert set(manifest) == {"shift_feed", "enriched_visits", "purchases_export"}
    assert manifest["shift_feed"] == (feed.count(), round(feed.agg(F.sum(F.col("revenue").cast("decimal(38,10)"))).first()[0].__float__(), 2))
    assert manifest["enriched_visits"][0] == priced.count()
    assert rows(publish.read_published(spark, root, "shift_feed")) == rows(feed)
    before = rows(publish.read_published(spark, root, "allocation_detail"))
    assert before == rows(queries.allocation_detail(spark, base))

    # A run that stops before its last table leaves the last set in force; the next one gets a number of its own.
    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(publish, "_manifest_row", stop)
        publish.publish_run(spark, base, root)
    assert rows(publish.read_published(spark, root, "allocation_detail")) == before
    assert publish.publish_run(spark, base, root, exclude_zero_revenue=True, billable_only=True) == 3
    assert publish.read_published(spark, root, "enriched_visits").filter("price = 0").count() == 0
    billable = {r.shift_id for r in queries.billable_shift_feed(spark, base).collect()}
    assert {r.shift_id for r in publish.read_published(spark, root, "shift_feed").collect()} == billable


@pytest.mark.parametrize("absent", [("vhc_claims",), ("dva_claim_lines", "vhc_claims", "chsp_sessions")])
def test_schemes_without_claims_keep_exported_prices(spark, scratch_dir, absent):
    base = landing_without(os.path.join(scratch_dir, "landing"), *absent)
    kept = ["vhc"] if len(absent) == 1 else ["dva", "vhc", "chsp"]
    priced = LedgerRun(spark, base).priced
    assert priced.filter(F.col("scheme").isin(kept)).count() > 0
    assert priced.filter(F.col("scheme").isin(kept) & ~F.col("price").eqNullSafe(F.col("original_price"))).count() == 0


def test_explicit_class_group_wins(spark):
    run = LedgerRun(spark, data_dir("sf0.001"))
    marked = run.priced.withColumn("class_group", F.when(F.col("visit_id") % 2 == 0, " own "))
    groups = {r.class_group for r in allocation.allocation_detail(marked, run.cost_lines_gl, run.feed).select("class_group").distinct().collect()}
    plain = {r.class_group for r in allocation.allocation_detail(run.priced, run.cost_lines_gl, run.feed).select("class_group").distinct().collect()}
    assert groups == plain | {"own"}


def test_star_tables_are_published_together(spark, scratch_dir):
    base = data_dir("sf0.001")
    publish.publish_star(spark, base, scratch_dir)
    for name, report in (("shift_fact", queries.star_shift_fact), ("cost_lines", queries.star_cost_line_feed),
                         ("membership_bridge", queries.membership_bridge)):
        assert rows(publish.read_published(spark, scratch_dir, name)) == rows(report(spark, base)), name


def test_enriched_visits_replace_stale_classes_and_hide_working_columns(spark):
    base = data_dir("sf0.001")
    columns = queries.enriched_visits(spark, base).columns
    assert len(set(columns)) == len(columns) and not set(columns) & set(allocation.WORKING_COLUMNS)
    run = LedgerRun(spark, base)
    stale = run.visits.withColumn("class_name", F.lit("stale"))
    assert rows(mappings.visit_classes(stale, run.class_map)) == rows(mappings.visit_classes(run.visits, run.class_map))


def test_whole_visits_are_sent_once(spark):
    plan = queries.enriched_visits(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    nodes = {node.split("\n")[0]: node for node in plan.split("\n\n")}
    assert len([n for name, n in nodes.items() if ") Exchange" in name and "visit_tasks_note" in n]) == 1


def test_figures_meet_repeated_visits_and_one_without_id(spark):
    raw = spark.createDataFrame([(1, "7.0", 5.0, "a"), (1, "7.0", 5.0, "a"), (None, "8", 6.0, "b"), (3, "9", 7.0, "c")],
                                "visit_id bigint, visit_shift_id string, visit_projected_price double, visit_tasks_note string")
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in (
        "helper_id", "membership_uuid", "membership_community_name", "membership_funding_scheme")}
        | {c: F.lit(1.0) for c in ("actual_visit_hours", "projected_visit_hours")})
    figures = spark.createDataFrame([(1, 50.0), (None, 60.0)], "visit_id bigint, price double")
    out = ingest.with_exported_columns(figures, ["price"], raw)
    assert rows(out.select("visit_id", "shift_id", "price", "visit_tasks_note")) == rows(spark.createDataFrame(
        [(1, "7", 50.0, "a"), (None, "8", 60.0, "b")], "visit_id bigint, shift_id string, price double, visit_tasks_note string"))


def test_purchases_are_named_without_a_pass_for_repeated_visits(spark):
    base = data_dir("sf0.001")
    run = LedgerRun(spark, base, keep="files", feed_columns=publish.PUBLISHED_FEED)
    purchases = publish.run_reports(run)["purchases_export"]
    assert "Window" not in purchases._jdf.queryExecution().executedPlan().toString()
    assert rows(purchases) == rows(queries.purchases_export(spark, base))


def test_cost_lines_are_summed_once_for_both_allocation_reports(spark):
    run = LedgerRun(spark, data_dir("sf0.001"), keep="files", feed_columns=publish.PUBLISHED_FEED)
    reports = publish.run_reports(run)
    for name in ("enriched_visits", "allocation_detail"):
        assert "row_cost" not in reports[name]._jdf.queryExecution().executedPlan().toString(), name


def test_visits_meet_a_whole_feed_only_for_their_cost(spark):
    run = LedgerRun(spark, data_dir("sf0.001"), keep="files")
    marked = allocation.with_feed_membership(run.priced, run.feed, whole_feed=True)
    hours = allocation.helper_hours_table(marked)
    assert "Join" not in hours._jdf.queryExecution().executedPlan().toString()
    assert rows(hours) == rows(allocation.helper_hours_table(allocation.with_feed_membership(run.priced, run.feed)))
