"""Home-care-package (SAH and HCP) reporting.

Package clients are invoiced, not claimed, so their visits keep their
projected price. Only visits of clients that appear on invoice lines are
reported; a shift keeps all its cost lines even when it also served other
schemes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.numbers import MONEY, money, round_half_even
from careledger.operators.feed import build_shift_feed
from careledger.operators.joins import attach

PACKAGE_SCHEMES = ("sah", "hcp")

SAH_FEED_COLUMNS = ("shift_id", "helper_id", "revenue", "total_cost", "profit", "margin",
                    "margin_pct", "visit_count", "actual_hours")


def invoiced_members(accounts: DataFrame) -> DataFrame:
    """Distinct non-null client accounts on invoice lines."""
    return accounts.filter(F.col("membership_uuid").isNotNull()).select("membership_uuid").distinct()


def package_visits(visits_ingested: DataFrame, accounts: DataFrame) -> DataFrame:
    """SAH and HCP visits of invoiced clients, at their projected price."""
    pkg = visits_ingested.filter(F.col("scheme").isin(*PACKAGE_SCHEMES))
    return attach(pkg, invoiced_members(accounts), "membership_uuid", "left_semi")


def sah_visits_without_invoices(visits_ingested: DataFrame, accounts: DataFrame) -> DataFrame:
    """SAH and HCP visits whose client has no invoice line (or no account at all)."""
    pkg = visits_ingested.filter(F.col("scheme").isin(*PACKAGE_SCHEMES))
    return attach(pkg, invoiced_members(accounts), "membership_uuid", "left_anti").select(
        "visit_id", "membership_uuid", "scheme", "shift_id", "price")


def sah_feed(pkg_visits: DataFrame, lines_gl: DataFrame) -> DataFrame:
    """The shift feed over package visits, every current line of those shifts kept."""
    return build_shift_feed(pkg_visits, lines_gl)


def helper_share_allocation(visits: DataFrame, feed: DataFrame,
                            settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Each helper's feed cost shared over ``visits`` of that helper by hours, times on-cost.

    The denominator counts every given visit of the helper, in or out of the
    feed, so passing a filtered set of visits makes them absorb the whole cost.
    """
    in_feed = feed.select("shift_id", F.lit(True).alias("_in_feed"))
    helper_cost = (feed.filter(F.col("helper_id").isNotNull()).groupBy("helper_id")
                   .agg(F.sum(money("total_cost")).cast("double").alias("_helper_cost")))
    hours = (visits.filter(F.col("helper_id").isNotNull()).groupBy("helper_id")
             .agg(F.sum(money(F.coalesce(F.col("actual_hours"), F.lit(0.0)))).cast("double")
                  .alias("_helper_hours")))
    per_helper = helper_cost.join(hours, "helper_id", "full_outer")
    v = attach(visits.join(in_feed, "shift_id", "left"), per_helper, "helper_id")
    h = F.coalesce(F.col("actual_hours"), F.lit(0.0))
    hh = F.coalesce(F.col("_helper_hours"), F.lit(0.0))
    ok = F.col("helper_id").isNotNull() & F.coalesce(F.col("_in_feed"), F.lit(False)) & (hh > 0)
    alloc = F.when(ok, F.coalesce(F.col("_helper_cost"), F.lit(0.0)) * h / hh * F.lit(settings.on_cost))
    return v.withColumn("visit_cost_allocated",
                        round_half_even(F.coalesce(alloc, F.lit(0.0)), 2)).drop(
        "_in_feed", "_helper_cost", "_helper_hours")


def sah_cost_export(pkg_visits: DataFrame, feed: DataFrame,
                    settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Allocated wage cost per priced package visit, the monthly package cost export."""
    priced = pkg_visits.filter(F.col("price") != 0)
    out = helper_share_allocation(priced, feed, settings)
    return out.select("membership_uuid", F.col("shift_id").alias("visit_shift_id"), "visit_id",
                      "membership_funding_scheme",
                      F.col("visit_cost_allocated").alias("sah_cost_allocated"))


def write_sah_cost_export(export: DataFrame, out_dir: str) -> None:
    """Write the cost export as CSV with a header and ISO dates."""
    (export.write.mode("overwrite").option("header", True)
     .option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))


def sah_enriched_visits(pkg_visits: DataFrame, feed: DataFrame, member_revenue: DataFrame,
                        community: str = "Central Coast",
                        settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Priced package visits of one community with allocated cost and member revenue.

    The community filter runs before allocation, so the remaining visits
    absorb their helpers' whole feed cost and their members' whole revenue.
    """
    chosen = pkg_visits.filter((F.col("price") != 0)
                               & (F.col("membership_community_name") == F.lit(community)))
    costed = helper_share_allocation(chosen, feed, settings)
    member_hours = (chosen.filter(F.col("membership_uuid").isNotNull()).groupBy("membership_uuid")
                    .agg(F.sum(F.coalesce(F.col("actual_hours"), F.lit(0.0))).alias("_mh")))
    per_member = member_revenue.join(member_hours, "membership_uuid", "full_outer")
    v = attach(costed, per_member, "membership_uuid")
    rev = F.coalesce(F.col("sah_revenue"), F.lit(0.0))
    h = F.coalesce(F.col("actual_hours"), F.lit(0.0))
    share = F.when(F.coalesce(F.col("_mh"), F.lit(0.0)) > 0, rev * h / F.col("_mh")).otherwise(0.0)
    return v.select("visit_id", "membership_uuid", "shift_id", "visit_cost_allocated",
                    round_half_even(rev, 2).alias("sah_revenue"),
                    round_half_even(share, 2).alias("sah_visit_revenue"))


def member_margin(member_revenue: DataFrame, cost_export: DataFrame) -> DataFrame:
    """Package margin per client account: invoiced service revenue against allocated cost."""
    cost = cost_export.groupBy("membership_uuid").agg(
        F.sum(money("sah_cost_allocated")).alias("_cost"), F.count(F.lit(1)).alias("visits"))
    both = member_revenue.join(cost, "membership_uuid", "full_outer")
    zero = F.lit(0).cast(MONEY)
    rev = F.bround(F.coalesce(money("sah_revenue"), zero), 2)
    c = F.coalesce(F.col("_cost"), zero)
    return both.select(
        "membership_uuid", rev.cast("double").alias("revenue"),
        round_half_even(c, 2).alias("cost"),
        F.coalesce(F.col("visits"), F.lit(0).cast("bigint")).alias("visits"),
        round_half_even(rev - c, 2).alias("margin"))
