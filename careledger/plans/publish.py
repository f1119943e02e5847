"""The monthly profitability job: all reports from one state of the inputs, published together.

A run writes its tables under ``<root>/version=N`` and commits them with a single
marker file at the end. Readers take the latest committed version, so they see
either the whole new set or the whole last one, also if a run stops half-way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.numbers import MONEY, money, round_half_even
from careledger.operators import allocation, feed, star, transactions
from careledger.plans.run import LedgerRun
from careledger.sources.storage import commit_version, committed_versions, next_version

# The column that the manifest totals; the allocation detail is published without a line of its own.
TOTALS = {"shift_feed": "revenue", "enriched_visits": "price", "purchases_export": "total_cost"}

# What the published feed and its limit to billable shifts need.
PUBLISHED_FEED = (*feed.SHIFT_FEED_COLUMNS, "unrounded_revenue", "cost_line_count")


def run_reports(run: LedgerRun, billable_only: bool = False) -> dict[str, DataFrame]:
    """The four reports of a run; ``billable_only`` limits the published feed to billable shifts."""
    billable = feed.billable_shift_feed(run.feed).select("shift_id")
    published = run.feed.join(billable, "shift_id", "left_semi") if billable_only else run.feed
    return {
        "shift_feed": feed.shift_feed(published),
        "enriched_visits": allocation.enriched_visits(run.priced, run.feed, run.cost_lines_gl, run.member_revenue,
                                                      "gl_class", run.settings, run.tables["visits"], run.account_costs,
                                                      whole_feed=True),
        "purchases_export": transactions.purchases_export(run.accounts, run.visit_rows, run.settings),
        "allocation_detail": allocation.allocation_detail(run.priced, run.cost_lines_gl, run.feed, run.settings,
                                                          run.account_costs),
    }


def _manifest_row(table: DataFrame, name: str, column: str) -> DataFrame:
    total = round_half_even(F.coalesce(F.sum(money(column)), F.lit(0).cast(MONEY)), 2)
    return table.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), total.alias("total"))


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], totals: dict[str, str] | None = None) -> int:
    """Write ``tables`` as one new version under ``root`` and commit it when all are complete; returns its number.

    A table ``manifest`` with the rows and total of each table named in ``totals`` is added.
    """
    version = next_version(spark, root)
    target = f"{root}/version={version}"
    rows = []
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}")
        if totals and name in totals:
            rows.append(_manifest_row(spark.read.parquet(f"{target}/{name}"), name, totals[name]))
    if rows:
        reduce(DataFrame.unionByName, rows).coalesce(1).write.parquet(f"{target}/manifest")
    commit_version(spark, root, version)
    return version


def publish_star(spark: SparkSession, base_dir: str, root: str) -> int:
    """Publish the star schema together: shift fact, cost lines and the bridge to client attributes."""
    run = LedgerRun(spark, base_dir)
    return publish_tables(spark, root, {
        "shift_fact": star.star_shift_fact(run.visits, run.cost_lines),
        "cost_lines": star.star_cost_line_feed(run.cost_lines, run.visits),
        "membership_bridge": star.membership_bridge(run.visits_ingested)})


def publish_run(spark: SparkSession, base_dir: str, root: str, settings: config.Settings = config.DEFAULT,
                exclude_zero_revenue: bool = False, billable_only: bool = False) -> int:
    """Run the monthly job over ``base_dir`` and publish its tables and manifest; returns the version.

    Priced visits, cost lines and invoice lines are written once and all reports are made
    from them, so a change of the inputs during the run can't reach only some reports.
    """
    run = LedgerRun(spark, base_dir, settings, keep="files", feed_columns=PUBLISHED_FEED,
                    exclude_zero_revenue=exclude_zero_revenue)
    return publish_tables(spark, root, run_reports(run, billable_only), TOTALS)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (a report or ``manifest``) of the latest published set."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(f"{root}/version={versions[-1]}/{name}")
