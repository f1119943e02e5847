"""The shift profitability feed: claim-priced revenue of a shift's visits
against the payroll cost of its current cost lines.

Plan shape: visits are aggregated by shift, cost lines are aggregated by shift
(partial aggregation before the shuffle, so a busy shift costs one row per
task), and the two shift-grain results are joined on their shared
partitioning. Cost lines are not semi-joined to visits first; the left join
from the visit side drops cost-only shifts after aggregation instead, which
avoids shuffling raw lines twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.numbers import (MONEY, money, parse_bool, round_half_even, safe_ratio,
                                         to_number)
from careledger.functions.rules import pay_rule_flags
from careledger.functions.text import strip_ws

FLAG_COLUMNS = (
    "has_vehicle_cost_lines", "has_overtime", "is_weekend", "is_public_holiday",
    "is_afternoon", "is_night", "is_broken_shift", "is_casual_loading",
    "is_minimum_shift_length", "has_allowance", "has_travel_allowance", "has_other_allowance",
)

DESCRIPTOR_COLUMNS = (
    "employee_id", "helper_name", "helper_region", "employee_type",
    "shift_date", "shift_start", "shift_end",
)

SHIFT_FEED_COLUMNS = (
    "shift_id", "helper_id", "revenue", "total_cost", "base_cost_without_allowances_vehicle_cost",
    "allowance_cost_total", "travel_allowance_cost", "other_allowance_cost", "vehicle_cost",
    "profit", "margin", "margin_pct", "visit_count", "projected_hours", "actual_hours",
)


def first_non_null(col: str, order: str) -> F.Column:
    """The first non-null value of ``col`` by ``order`` within a group."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def visits_per_shift(priced: DataFrame) -> DataFrame:
    """Revenue, hours, visit count, first helper and client mix per shift."""
    v = priced.filter(F.col("shift_id").isNotNull())
    aggs = [
        first_non_null("helper_id", "visit_id").alias("helper_id"),
        F.sum(money("price")).alias("_revenue"),
        F.count("visit_id").alias("visit_count"),
        F.sum(money(F.coalesce(F.col("actual_hours"), F.lit(0.0)))).alias("_actual_hours"),
        F.sum(money(F.coalesce(F.col("projected_hours"), F.lit(0.0)))).alias("_projected_hours"),
        F.size(F.collect_set("membership_community_name")).cast("bigint").alias("community_count"),
        F.size(F.collect_set("scheme")).cast("bigint").alias("scheme_count"),
    ]
    if "visit_scheduled_start_time" in priced.columns:
        aggs.append(F.min("visit_scheduled_start_time").alias("first_start"))
    return v.groupBy("shift_id").agg(*aggs)


def costs_per_shift(lines: DataFrame) -> DataFrame:
    """Cost totals, cost categories, pay-rule flags, descriptors and ledger list per shift.

    ``lines`` are current cost lines; when they carry ``gl_account`` the
    shift's distinct accounts are listed too.
    """
    flags = pay_rule_flags("rule_name")
    cost = money("row_cost")
    aggs = [
        F.sum(cost).alias("_total"),
        F.sum(F.when(flags["has_allowance"], cost)).alias("_allowance"),
        F.sum(F.when(flags["has_travel_allowance"], cost)).alias("_travel"),
        F.sum(F.when(flags["has_other_allowance"], cost)).alias("_other"),
        F.sum(F.when(flags["has_vehicle_cost_lines"], cost)).alias("_vehicle"),
        F.count(F.lit(1)).alias("cost_line_count"),
    ]
    aggs += [F.bool_or(expr).alias(name) for name, expr in flags.items()]
    aggs += [first_non_null(c, "shift_cost_line_id").alias(c)
             for c in DESCRIPTOR_COLUMNS if c in lines.columns]
    if "gl_account" in lines.columns:
        gl = F.when(strip_ws("gl_account") != "", F.col("gl_account"))
        aggs.append(F.array_join(F.array_sort(F.collect_set(gl)), ", ").alias("_gl"))
    per_shift = lines.filter(F.col("shift_id").isNotNull()).groupBy("shift_id").agg(*aggs)
    if "gl_account" in lines.columns:
        per_shift = per_shift.withColumn("gl_accounts", F.when(F.col("_gl") != "", F.col("_gl"))).drop("_gl")
    return per_shift


def finish_feed(visits_agg: DataFrame, costs_agg: DataFrame, billable_only: bool = False) -> DataFrame:
    """Join the two shift aggregates and derive profit, margin and rounded figures.

    Every visited shift is kept (cost 0 without lines); with ``billable_only``
    only shifts with positive revenue and at least one cost line remain.
    """
    joined = visits_agg.join(costs_agg, "shift_id", "inner" if billable_only else "left")
    zero = F.lit(0).cast(MONEY)
    total = F.coalesce(F.col("_total"), zero)
    allowance = F.coalesce(F.col("_allowance"), zero)
    vehicle = F.coalesce(F.col("_vehicle"), zero)
    profit = F.col("_revenue") - total
    margin = F.when(F.col("_revenue") > 0, safe_ratio(profit, F.col("_revenue")))
    feed = joined.withColumns({
        "revenue": round_half_even(F.col("_revenue"), 2),
        "total_cost": round_half_even(total, 2),
        "base_cost_without_allowances_vehicle_cost": round_half_even(total - allowance - vehicle, 2),
        "allowance_cost_total": round_half_even(allowance, 2),
        "travel_allowance_cost": round_half_even(F.coalesce(F.col("_travel"), zero), 2),
        "other_allowance_cost": round_half_even(F.coalesce(F.col("_other"), zero), 2),
        "vehicle_cost": round_half_even(vehicle, 2),
        "profit": round_half_even(profit, 2),
        "margin": round_half_even(margin, 6),
        "margin_pct": round_half_even(margin * 100, 2),
        "actual_hours": round_half_even(F.col("_actual_hours"), 6),
        "projected_hours": round_half_even(F.col("_projected_hours"), 6),
        "cost_line_count": F.coalesce(F.col("cost_line_count"), F.lit(0).cast("bigint")),
        "unrounded_revenue": F.col("_revenue"),
    })
    feed = feed.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in FLAG_COLUMNS})
    if billable_only:
        feed = feed.filter(F.col("_revenue") > 0)
    return feed.drop("_total", "_allowance", "_travel", "_other", "_vehicle",
                     "_revenue", "_actual_hours", "_projected_hours")


def build_shift_feed(priced: DataFrame, lines: DataFrame, billable_only: bool = False) -> DataFrame:
    """The full feed: published columns plus flags, descriptors, mix counts and ledger list."""
    return finish_feed(visits_per_shift(priced), costs_per_shift(lines), billable_only)


def shift_feed(feed: DataFrame) -> DataFrame:
    return feed.select(*SHIFT_FEED_COLUMNS)


def shift_feed_flags(feed: DataFrame) -> DataFrame:
    """Per-shift pay-rule flags and the list of ledger accounts of its lines."""
    gl = F.col("gl_accounts") if "gl_accounts" in feed.columns else F.lit(None).cast("string")
    return feed.select("shift_id", *FLAG_COLUMNS, gl.alias("gl_accounts"))


def shift_feed_descriptors(feed: DataFrame) -> DataFrame:
    """Per-shift payroll descriptors and how mixed its clients are."""
    desc = [F.col(c) if c in feed.columns else F.lit(None).cast("string").alias(c)
            for c in DESCRIPTOR_COLUMNS]
    return feed.select(
        "shift_id", *desc,
        "community_count", (F.col("community_count") > 1).alias("has_multiple_community"),
        "scheme_count", (F.col("scheme_count") > 1).alias("has_multiple_scheme"))


def billable_shift_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with positive unrounded revenue and at least one current cost line."""
    return feed.filter((F.col("unrounded_revenue") > 0) & (F.col("cost_line_count") > 0)).select(
        "shift_id", "helper_id", "revenue", "total_cost", "profit", "margin",
        "margin_pct", "visit_count")


def run_totals(feed: DataFrame) -> DataFrame:
    """Headline totals of one feed run."""
    return feed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shift_id").alias("shifts"),
        F.count_distinct("helper_id").alias("helpers"),
        round_half_even(F.coalesce(F.sum(money("revenue")), F.lit(0)), 2).alias("revenue"),
        round_half_even(F.coalesce(F.sum(money("total_cost")), F.lit(0)), 2).alias("total_cost"),
        round_half_even(F.coalesce(F.sum(money("profit")), F.lit(0)), 2).alias("profit"),
    )


def cost_reconciliation(visits: DataFrame, lines: DataFrame, feed: DataFrame) -> DataFrame:
    """One row reconciling payroll cost between current lines and the feed.

    The three inputs are reduced to one partial row each and summed, so no
    cross join is needed to put their figures side by side.
    """
    feed_keys = feed.select("shift_id", F.lit(True).alias("_in_feed"))
    marked = lines.join(feed_keys, "shift_id", "left")
    in_feed = F.coalesce(F.col("_in_feed"), F.lit(False))
    zero = F.lit(0).cast(MONEY)
    line_part = marked.agg(
        F.lit(0).cast("bigint").alias("visits_without_shift"),
        F.count_if(F.col("shift_id").isNull()).alias("lines_without_shift"),
        F.coalesce(F.sum(F.when(in_feed, money("row_cost"))), zero).alias("line_total"),
        zero.alias("feed_total"),
        F.coalesce(F.sum(F.when(~in_feed, money("row_cost"))), zero).alias("excluded_cost"))
    feed_part = feed.agg(
        F.lit(0).cast("bigint").alias("visits_without_shift"),
        F.lit(0).cast("bigint").alias("lines_without_shift"),
        zero.alias("line_total"),
        F.coalesce(F.sum(money("total_cost")), zero).alias("feed_total"),
        zero.alias("excluded_cost"))
    visit_part = visits.agg(
        F.count_if(F.col("shift_id").isNull()).alias("visits_without_shift"),
        F.lit(0).cast("bigint").alias("lines_without_shift"),
        zero.alias("line_total"), zero.alias("feed_total"), zero.alias("excluded_cost"))
    total = line_part.unionByName(feed_part).unionByName(visit_part).agg(
        *[F.sum(c).alias(c) for c in ("visits_without_shift", "lines_without_shift",
                                      "line_total", "feed_total", "excluded_cost")])
    return total.select(
        F.col("visits_without_shift").cast("bigint"),
        F.col("lines_without_shift").cast("bigint"),
        round_half_even("line_total", 2).alias("line_total"),
        round_half_even("feed_total", 2).alias("feed_total"),
        round_half_even(F.col("line_total") - F.col("feed_total"), 2).alias("difference"),
        round_half_even("excluded_cost", 2).alias("excluded_cost"))


def cost_only_shifts(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Shifts with current cost lines but no visit at all, aggregated before the anti join."""
    per_shift = lines.filter(F.col("shift_id").isNotNull()).groupBy("shift_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(money("row_cost")).alias("_total"),
        first_non_null("helper_id", "shift_cost_line_id").alias("helper_id"))
    visited = visits.filter(F.col("shift_id").isNotNull()).select("shift_id")
    return per_shift.join(visited, "shift_id", "left_anti").select(
        "shift_id", "lines", round_half_even("_total", 2).alias("total_cost"), "helper_id")


def helper_monthly_profit(feed: DataFrame) -> DataFrame:
    """Revenue, cost and profit per helper and month of the shift's first visit."""
    grouped = feed.groupBy("helper_id", F.trunc("first_start", "month").alias("month"))
    out = grouped.agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum(money("revenue")).alias("_rev"),
        F.sum(money("total_cost")).alias("_cost"),
        F.sum(money("profit")).alias("_profit"))
    return out.select(
        "helper_id", "month", "shifts",
        round_half_even("_rev", 2).alias("revenue"),
        round_half_even("_cost", 2).alias("total_cost"),
        round_half_even("_profit", 2).alias("profit"),
        round_half_even(F.when(F.col("_rev") > 0, safe_ratio(F.col("_profit"), F.col("_rev"))), 6)
        .alias("margin"))


def community_monthly_margin(priced: DataFrame, feed: DataFrame) -> DataFrame:
    """Revenue, cost and profit per community and month, shift cost shared by hours.

    Visits are first reduced to (shift, community, month) groups; only those
    small groups meet the per-shift totals in the join.
    """
    v = priced.filter(F.col("shift_id").isNotNull())
    groups = v.groupBy("shift_id", "membership_community_name",
                       F.trunc("visit_scheduled_start_time", "month").alias("month")).agg(
        F.sum(money("price")).alias("_rev"),
        F.sum(F.coalesce(F.col("actual_hours"), F.lit(0.0))).alias("_hours"),
        F.count(F.lit(1)).alias("_visits"))
    shifts = v.groupBy("shift_id").agg(
        F.sum(F.coalesce(F.col("actual_hours"), F.lit(0.0))).alias("_shift_hours"),
        F.count(F.lit(1)).alias("_shift_visits"))
    totals = feed.select("shift_id", "total_cost").join(shifts, "shift_id")
    share = F.when(F.col("_shift_hours") != 0, F.col("_hours") / F.col("_shift_hours")).otherwise(
        F.col("_visits") / F.col("_shift_visits"))
    costed = groups.join(totals, "shift_id").withColumn("_cost", money(F.col("total_cost") * share))
    out = costed.groupBy("membership_community_name", "month").agg(
        F.sum("_rev").alias("_rev"), F.sum("_cost").alias("_cost"))
    return out.select(
        "membership_community_name", "month",
        round_half_even("_rev", 2).alias("revenue"),
        round_half_even("_cost", 2).alias("cost"),
        round_half_even(F.col("_rev") - F.col("_cost"), 2).alias("profit"))


# Measures of a feed that default to 0 when a supplied feed lacks them.
FEED_MEASURES = (
    "revenue", "total_cost", "base_cost_without_allowances_vehicle_cost", "allowance_cost_total",
    "travel_allowance_cost", "other_allowance_cost", "vehicle_cost", "profit", "visit_count",
    "projected_hours", "actual_hours",
)


def conform_feed(feed: DataFrame) -> DataFrame:
    """A shift feed supplied from outside (for example read back from CSV) in feed types.

    Text measures become numbers; unreadable, null and absent measures are 0;
    flags are parsed from text (``yes``, ``t``, ``1`` ...) and absent flags are
    false; IDs are trimmed text. A feed without ``margin`` gets the unrounded
    profit over revenue where revenue is positive, as the feed computes it.
    """
    types = dict(feed.dtypes)
    cols = {}
    for c in ("shift_id", "helper_id"):
        if c in types:
            cols[c] = F.when(strip_ws(c) != "", strip_ws(c))
    for c in FEED_MEASURES:
        value = F.lit(None) if c not in types else to_number(c) if types[c] == "string" else F.col(c)
        cols[c] = F.coalesce(value, F.lit(0.0))
    for c in FLAG_COLUMNS:
        if c not in types:
            cols[c] = F.lit(False)
        elif types[c] != "boolean":
            cols[c] = parse_bool(c)
    out = feed.withColumns(cols)
    if "margin" not in out.columns:
        out = out.withColumn("margin", F.when(F.col("revenue") > 0,
                                              safe_ratio(F.col("profit"), F.col("revenue"))))
    elif types["margin"] == "string":
        out = out.withColumn("margin", to_number("margin"))
    return out
