"""Star-schema outputs: shift fact, cost-line feed and shift-to-client bridge.

Unlike the shift feed, the fact keeps shifts that have cost lines but no
visit, and rounds every line to cents before summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.numbers import MONEY, money, round_half_even, safe_ratio
from careledger.functions.text import contains_ci


def _line_flags(lines: DataFrame) -> DataFrame:
    allowance = contains_ci("shift_cost_line_description", "allowance")
    travel = contains_ci("shift_cost_line_description", "travel")
    return lines.withColumns({
        "is_allowance": allowance,
        "is_travel_allowance": allowance & travel,
        "is_other_allowance": allowance & ~travel,
        "_line_cost": F.bround(money("row_cost"), 2),
    })


def shift_helpers(visits: DataFrame) -> DataFrame:
    """Per shift, the helper of its lowest visit ID that has one."""
    v = visits.filter(F.col("shift_id").isNotNull() & F.col("helper_id").isNotNull())
    return v.groupBy("shift_id").agg(F.min_by("helper_id", "visit_id").alias("_visit_helper"))


def star_cost_line_feed(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Each current cost line with its rounded cost, backfilled helper and allowance flags."""
    flagged = _line_flags(lines).join(shift_helpers(visits), "shift_id", "left")
    return flagged.select(
        "shift_cost_line_id", "shift_id",
        F.coalesce(F.col("_visit_helper"), F.col("helper_id")).alias("helper_id"),
        F.col("_line_cost").cast("double").alias("row_cost"),
        "is_allowance", "is_travel_allowance", "is_other_allowance")


def star_shift_fact(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per shift with visits or current cost lines (full outer join of two aggregates)."""
    v = visits.filter(F.col("shift_id").isNotNull()).groupBy("shift_id").agg(
        F.sum(money("price")).alias("_rev"),
        F.count("visit_id").alias("visit_count"),
        F.sum(F.coalesce(F.col("actual_hours"), F.lit(0.0))).alias("actual_hours"))
    flagged = _line_flags(lines.filter(F.col("shift_id").isNotNull()))
    c = flagged.groupBy("shift_id").agg(
        F.sum("_line_cost").alias("_total"),
        F.sum(F.when(F.col("is_allowance"), F.col("_line_cost"))).alias("_allow"),
        F.count(F.lit(1)).alias("cost_line_count"))
    zero = F.lit(0).cast(MONEY)
    fact = v.join(c, "shift_id", "full_outer")
    rev = F.coalesce(F.col("_rev"), zero)
    total = F.coalesce(F.col("_total"), zero)
    allow = F.coalesce(F.col("_allow"), zero)
    profit = rev - total
    return fact.select(
        "shift_id",
        round_half_even(rev, 2).alias("revenue"),
        round_half_even(total, 2).alias("total_cost"),
        round_half_even(allow, 2).alias("allowance_cost_total"),
        round_half_even(total - allow, 2).alias("base_cost"),
        round_half_even(profit, 2).alias("profit"),
        round_half_even(F.when(rev > 0, safe_ratio(profit, rev)), 6).alias("margin"),
        F.coalesce(F.col("visit_count"), F.lit(0).cast("bigint")).alias("visit_count"),
        F.coalesce(F.col("actual_hours"), F.lit(0.0)).alias("actual_hours"),
        F.coalesce(F.col("cost_line_count"), F.lit(0).cast("bigint")).alias("cost_line_count"))


def membership_bridge(visits_ingested: DataFrame) -> DataFrame:
    """Visits, revenue and hours per shift, helper and membership attributes; null keys kept."""
    keys = ["shift_id", "helper_id", "membership_community_name", "scheme", "custom_scheme"]
    out = visits_ingested.groupBy(*keys).agg(
        F.count("visit_id").alias("visits_in_combo"),
        F.sum(money("price")).cast("double").alias("revenue_in_combo"),
        F.sum(money(F.coalesce(F.col("projected_hours"), F.lit(0.0)))).cast("double")
        .alias("projected_hours_in_combo"),
        F.sum(money(F.coalesce(F.col("actual_hours"), F.lit(0.0)))).cast("double")
        .alias("actual_hours_in_combo"))
    return out.withColumnRenamed("custom_scheme", "membership_custom_funding_scheme_name")


def membership_diagnostics(bridge: DataFrame) -> DataFrame:
    """Per shift: bridge rows and how many distinct client attributes and helpers it served."""
    per_shift = bridge.groupBy("shift_id").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.size(F.collect_set("membership_community_name")).cast("bigint").alias("community_count"),
        F.size(F.collect_set("scheme")).cast("bigint").alias("scheme_count"),
        F.size(F.collect_set("membership_custom_funding_scheme_name")).cast("bigint")
        .alias("custom_scheme_count"),
        F.size(F.collect_set("helper_id")).alias("_helpers"))
    return per_shift.select(
        "shift_id", "bridge_rows", "community_count", "scheme_count", "custom_scheme_count",
        (F.col("community_count") > 1).alias("has_multiple_community"),
        (F.col("scheme_count") > 1).alias("has_multiple_scheme"),
        (F.col("custom_scheme_count") > 1).alias("has_multiple_custom_scheme"),
        (F.col("_helpers") > 1).alias("has_multiple_helpers"))

