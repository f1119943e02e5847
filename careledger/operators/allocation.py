"""Wage cost allocation from shifts down to visits and business classes.

Two methods are offered:

* helper hours: each helper's feed cost is spread over that helper's visits by
  hours, times the on-cost;
* shift, ledger account and class: each shift's allocatable cost lines are
  split over its visits. Lines of the general, overtime and public-holiday
  accounts on a shift with aged-care visits are ranked by rate: top-rate lines
  go to aged-care visits and the rest to other visits; every other line is
  split by hours (equal shares when the shift has no hours). The result is
  scaled to the feed's cost for the shift and multiplied by the on-cost.

The split is linear in the cost, so a shift's lines reduce to three pools
(plain, top-rate, other-rate) and visits never meet individual lines: lines
are aggregated by (shift, account, rate), then by shift, and only those small
per-shift rows are joined to the visits. No Python runs and no group is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.numbers import MONEY, money, round_half_even, to_number
from careledger.functions.rules import class_group_digits, is_aged_care
from careledger.functions.text import clean_text
from careledger.operators.ingest import with_exported_columns
from careledger.operators.joins import attach

HELPER_METHOD = "helper_hours_weighted"
GL_CLASS_METHOD = "shift_gl_class_weighted"
# What joins and pricing add to visits for their own use.
WORKING_COLUMNS = ("rate_key", "mapped", "membership_key", "claim_eligible", "claim_matched", "dva_amount", "dva_rows", "vhc_rate", "vhc_copay", "vhc_rows", "chsp_revenue", "chsp_rows")

# What pricing makes of a visit.
PRICE_COLUMNS = ("class_name", "original_price", "price")


def _hours(col: str = "actual_hours") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def feed_shifts(feed: DataFrame) -> DataFrame:
    """Feed shift keys with their rounded cost, marked as present."""
    return feed.select("shift_id", F.col("total_cost").alias("_feed_cost"),
                       F.lit(True).alias("_in_feed"))


def with_feed_membership(visits: DataFrame, feed: DataFrame, whole_feed: bool = False) -> DataFrame:
    """Add ``in_feed`` and ``shift_total_cost`` (0 when the shift is not in the feed).

    A ``whole_feed`` is made from these visits and limited to no part of them, so it has every
    shift that they name. Visits then meet it only where their shift's cost is read.
    """
    shifts = feed_shifts(feed)
    if whole_feed:
        # With one row per shift for sure, Spark leaves out a join that adds nothing to the result.
        shifts = shifts.dropDuplicates(["shift_id"])
    joined = visits.join(shifts, "shift_id", "left")
    return joined.withColumns({
        "in_feed": F.col("shift_id").isNotNull() if whole_feed else F.coalesce(F.col("_in_feed"), F.lit(False)),
        "shift_total_cost": F.coalesce(F.col("_feed_cost"), F.lit(0.0)),
    }).drop("_in_feed", "_feed_cost")


def helper_hours_table(visits: DataFrame, denominator: str = "feed") -> DataFrame:
    """Hours per helper: of visits in the feed (``"feed"``) or of all visits (``"all"``)."""
    v = visits.filter(F.col("helper_id").isNotNull())
    if denominator == "feed":
        v = v.filter(F.col("in_feed"))
    elif denominator != "all":
        raise ValueError("denominator must be 'feed' or 'all'")
    return v.groupBy("helper_id").agg(F.sum(money(_hours())).alias("_helper_hours"))


def helper_cost_table(feed: DataFrame) -> DataFrame:
    """Rounded feed cost per feed helper (every feed shift has visits by construction)."""
    f = feed.filter(F.col("helper_id").isNotNull())
    return f.groupBy("helper_id").agg(F.sum(money("total_cost")).alias("_helper_cost"))


def allocation_status(visits: DataFrame, helper_hours: DataFrame) -> DataFrame:
    """Add ``helper_hours``, ``allocation_ok`` and the one ``allocation_reason``.

    ``visits`` must carry ``in_feed``. Later reasons take priority:
    zero helper hours, then no shift match, then missing helper, then missing shift.
    """
    joined = attach(visits, helper_hours, "helper_id")
    hh = F.coalesce(F.col("_helper_hours"), F.lit(0).cast(MONEY))
    has_helper = F.col("helper_id").isNotNull()
    has_shift = F.col("shift_id").isNotNull()
    reason = (F.when(has_helper & (hh <= 0), F.lit("zero_helper_hours"))
              .when(has_shift & ~F.col("in_feed"), F.lit("no_shift_match"))
              .when(~has_helper, F.lit("missing_helper_id"))
              .when(~has_shift, F.lit("missing_shift_id"))
              .otherwise(F.lit("ok")))
    return joined.withColumns({
        "helper_hours": hh.cast("double"),
        "allocation_ok": has_helper & F.col("in_feed") & (hh > 0),
        "allocation_reason": reason,
    }).drop("_helper_hours")


def helper_hours_allocation(visits: DataFrame, feed: DataFrame, denominator: str = "feed",
                            settings: config.Settings = config.DEFAULT, whole_feed: bool = False) -> DataFrame:
    """Spread each feed helper's cost over the helper's visits by hours, times the on-cost.

    Only the helper the feed names for a shift carries that shift's cost.
    Visits failing ``allocation_ok`` get 0. With ``denominator="all"`` the
    hours of visits outside the feed also count, so less than the whole cost
    may be allocated. ``whole_feed``: see ``with_feed_membership``.
    """
    marked = with_feed_membership(visits, feed, whole_feed)
    status = allocation_status(marked, helper_hours_table(marked, "feed"))
    if denominator == "all":
        all_hours = helper_hours_table(marked, "all").withColumnRenamed("_helper_hours", "_all_hours")
        status = attach(status, all_hours, "helper_id").withColumns({
            "helper_hours": F.coalesce(F.col("_all_hours"), F.lit(0).cast(MONEY)).cast("double"),
        })
        status = status.withColumn(
            "allocation_ok",
            F.col("helper_id").isNotNull() & F.col("in_feed") & (F.col("helper_hours") > 0),
        ).drop("_all_hours")
    costed = attach(status, helper_cost_table(feed), "helper_id")
    cost = F.coalesce(F.col("_helper_cost"), F.lit(0).cast(MONEY)).cast("double")
    share = F.when(F.col("allocation_ok"),
                   cost * (_hours() / F.col("helper_hours")) * F.lit(settings.on_cost))
    return costed.withColumns({
        "helper_cost": round_half_even(cost, 2),
        "visit_cost_allocated": round_half_even(F.coalesce(share, F.lit(0.0)), 2),
        "allocation_method": F.lit(HELPER_METHOD),
    }).drop("_helper_cost")


def helper_cost_from_visits(visits: DataFrame, feed: DataFrame) -> DataFrame:
    """Cost per helper when the feed names no helper: every visiting helper takes the whole shift."""
    pairs = (visits.filter(F.col("helper_id").isNotNull() & F.col("shift_id").isNotNull())
             .select("helper_id", "shift_id").distinct())
    costed = pairs.join(feed.select("shift_id", "total_cost"), "shift_id")
    return costed.groupBy("helper_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        round_half_even(F.sum(money("total_cost")), 2).alias("helper_cost"))


# Shift, ledger account and class ---------------------------------------------

def allocatable_lines(lines_gl: DataFrame, currency_rates: bool = True) -> DataFrame:
    """Lines that allocation can use: a shift, a numeric ledger code and non-zero cost.

    The rate is the parsed currency rate, 0 when missing. With
    ``currency_rates=False`` the rate text is read as a plain number, so a rate
    written ``$39.37`` counts as 0 and every such line ties for the top rate
    (how older exports were allocated; kept to reproduce past journals).
    """
    rate = F.col("rate_value") if currency_rates else to_number("rate")
    return lines_gl.filter(
        F.col("shift_id").isNotNull() & F.col("gl_code").isNotNull() & (F.col("row_cost") != 0)
    ).select("shift_id", F.col("gl_code").alias("gl"),
             F.coalesce(rate, F.lit(0.0)).alias("rate"), "row_cost")


def account_costs(lines: DataFrame) -> DataFrame:
    """Per (shift, account) of allocatable lines: top rate, total, and the cost at the top rate and below.

    Lines are reduced to one row per (shift, account, rate) before they are sent,
    so the top-rate test runs on a handful of rows per shift.
    """
    by_rate = lines.groupBy("shift_id", "gl", "rate").agg(F.sum(money("row_cost")).alias("_c"))
    ranked = by_rate.withColumn("top_rate", F.max("rate").over(Window.partitionBy("shift_id", "gl")))
    at_top = F.abs(F.col("rate") - F.col("top_rate")) <= (1e-6 + 1e-9 * F.abs(F.col("top_rate")))
    return ranked.groupBy("shift_id", "gl").agg(
        F.first("top_rate").alias("top_rate"),
        F.sum("_c").alias("gl_total"),
        F.sum(F.when(at_top, F.col("_c")).otherwise(F.lit(0).cast(MONEY))).alias("_high"),
        F.sum(F.when(~at_top, F.col("_c")).otherwise(F.lit(0).cast(MONEY))).alias("_low"))


def account_pools(costs: DataFrame, shift_stats: DataFrame,
                  settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Per row of ``account_costs``: total, top rate, and the plain, top-rate and other-rate pools."""
    pools = costs.join(shift_stats.select("shift_id", "has_aged"), "shift_id", "left")
    split_by_rate = F.col("gl").isin(*settings.rate_ranked_gl_codes) & F.coalesce(
        F.col("has_aged"), F.lit(False))
    zero = F.lit(0).cast(MONEY)
    return pools.select(
        "shift_id", "gl", "top_rate", "gl_total",
        F.when(split_by_rate, zero).otherwise(F.col("gl_total")).alias("pool_plain"),
        F.when(split_by_rate, F.col("_high")).otherwise(zero).alias("pool_high"),
        F.when(split_by_rate, F.col("_low")).otherwise(zero).alias("pool_low"))


def shift_hour_stats(visits: DataFrame, *more: F.Column) -> DataFrame:
    """Per shift: visit count, hours of all, aged-care and other visits, any aged care, and the aggregates ``more``."""
    aged = F.col("_aged")
    v = visits.filter(F.col("shift_id").isNotNull()).withColumn("_aged", is_aged_care("class_name"))
    return v.groupBy("shift_id").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.sum(_hours()).alias("H"),
        F.sum(F.when(aged, _hours()).otherwise(0.0)).alias("Ha"),
        F.sum(F.when(~aged, _hours()).otherwise(0.0)).alias("Ho"),
        F.bool_or(aged).alias("has_aged"), *more)


def _unit_share(h: F.Column, n: F.Column, aged: F.Column, plain, high, low) -> F.Column:
    """Share of one unit (a visit or a class group) in the three pools of its shift.

    ``h`` and ``n`` are the unit's hours and visit count; the shift figures are
    the columns ``n_visits``, ``H``, ``Ha`` and ``Ho``.
    """
    H, Ha, Ho, N = F.col("H"), F.col("Ha"), F.col("Ho"), F.col("n_visits")

    def split(total):
        return F.when(H > 0, total * h / H).otherwise(total * n / N)

    high_part = F.when(Ha > 0, F.when(aged, high * h / Ha).otherwise(0.0)).otherwise(split(high))
    low_part = (F.when(Ho > 0, F.when(~aged, low * h / Ho).otherwise(0.0))
                .when(Ha > 0, F.when(aged, low * h / Ha).otherwise(0.0))
                .otherwise(split(low)))
    return split(plain) + high_part + low_part


def gl_class_allocation(visits: DataFrame, lines_gl: DataFrame, feed: DataFrame,
                        settings: config.Settings = config.DEFAULT, stats: DataFrame | None = None,
                        costs: DataFrame | None = None) -> DataFrame:
    """Per visit: the shift's allocatable cost split by account rules, scaled to feed cost, with on-cost.

    ``visits`` must carry ``in_feed`` and ``shift_total_cost``. Scaling, first
    case that applies: shift not in the feed, 0; no allocatable lines, feed cost
    by hours; line total L > 0 differing from feed cost F, multiply by F / L;
    L = 0 with F > 0 and hours, equal shares of F; otherwise unscaled.
    ``stats`` are the ``shift_hour_stats`` of the visits and ``costs`` the
    ``account_costs`` of the lines, if they are at hand.
    """
    stats = shift_hour_stats(visits) if stats is None else stats
    costs = account_costs(allocatable_lines(lines_gl, settings.currency_rates)) if costs is None else costs
    in_feed = costs.join(feed.select("shift_id"), "shift_id", "left_semi")
    pools = account_pools(in_feed, stats, settings).groupBy("shift_id").agg(
        F.sum("pool_plain").cast("double").alias("_plain"),
        F.sum("pool_high").cast("double").alias("_high"),
        F.sum("pool_low").cast("double").alias("_low"),
        F.sum("gl_total").cast("double").alias("_L"))
    shift_side = stats.join(pools, "shift_id", "left")
    v = visits.join(shift_side, "shift_id", "left").withColumn(
        "_aged_visit", is_aged_care("class_name"))
    h = _hours()
    pre = _unit_share(h, F.lit(1.0), F.col("_aged_visit"),
                      F.col("_plain"), F.col("_high"), F.col("_low"))
    F_, L, H = F.col("shift_total_cost"), F.col("_L"), F.col("H")
    alloc = (F.when(~F.col("in_feed") | F.col("shift_id").isNull(), F.lit(0.0))
             .when(L.isNull(), F.when((F_ > 0) & (H > 0), F_ * h / H).otherwise(0.0))
             .when((L > 0) & (F.abs(F_ - L) > 1e-6), pre * F_ / L)
             .when((L == 0) & (F_ > 0) & (H > 0), F_ / F.col("n_visits"))
             .otherwise(pre))
    return v.withColumns({
        "visit_cost_allocated": round_half_even(alloc * F.lit(settings.on_cost), 2),
        "allocation_method": F.lit(GL_CLASS_METHOD),
    }).drop("_plain", "_high", "_low", "_L", "n_visits", "H", "Ha", "Ho", "has_aged", "_aged_visit")


def visit_cost_allocation(visits: DataFrame, feed: DataFrame, lines_gl: DataFrame,
                          method: str = "gl_class",
                          settings: config.Settings = config.DEFAULT, per_shift: tuple[F.Column, ...] = (),
                          costs: DataFrame | None = None, hours_from: DataFrame | None = None,
                          whole_feed: bool = False) -> DataFrame:
    """Allocated wage cost per visit with status columns.

    ``method``: ``"gl_class"`` (by account, rate rank and class) or ``"helper"`` (helper hours).
    The visits also get the aggregates ``per_shift`` of their shift. ``costs`` are the
    ``account_costs`` of the lines, if they are at hand. ``hours_from`` are the same visits before
    columns were joined to them, so that sums over visits don't repeat those joins.
    ``whole_feed``: see ``with_feed_membership``.
    """
    source = visits if hours_from is None else hours_from
    if method == "helper":
        if per_shift:
            visits = visits.join(source.groupBy("shift_id").agg(*per_shift), "shift_id", "left")
        return helper_hours_allocation(visits, feed, settings=settings, whole_feed=whole_feed)
    # All that belongs to the shift is joined before the helper's hours, so visits are sent once for it.
    marked = with_feed_membership(visits, feed)
    allocated = gl_class_allocation(marked, lines_gl, feed, settings, shift_hour_stats(source, *per_shift), costs)
    # The hours need no more of the visits than their keys.
    hours = with_feed_membership(source.select("shift_id", "helper_id", "actual_hours"), feed, whole_feed)
    return allocation_status(allocated, helper_hours_table(hours, "feed"))


def allocation_detail(visits: DataFrame, lines_gl: DataFrame, feed: DataFrame,
                      settings: config.Settings = config.DEFAULT, costs: DataFrame | None = None) -> DataFrame:
    """Cost before on-cost per shift, account, class, location and class group.

    Visits are reduced to class groups per shift and lines to pools per
    (shift, account) before the two meet. The scale is the feed cost over the
    line total when that total is positive (feed cost 0 for a shift missing
    from the feed), else 1. ``total_cost`` is the unscaled account total,
    repeated on each of its rows. A row is dropped only when both amounts are 0.
    The class group is the one that visits carry as ``class_group``, else the
    leading digits of the class. ``costs`` are the ``account_costs`` of the lines, if they are at hand.
    """
    loc_col = next((c for c in ("Location", "location", "Helper Region", "helper_region",
                                "membership_community_name") if c in visits.columns), None)
    v = visits.filter(F.col("shift_id").isNotNull()).withColumns({
        "_class": F.coalesce(F.col("class_name"), F.lit("")),
        "_loc": F.coalesce(F.col(loc_col).cast("string"), F.lit("")) if loc_col else F.lit(""),
    })
    own_group = next((clean_text(c) for c in ("class_group", "Class Group") if c in visits.columns), F.lit(None))
    v = v.withColumn("_cg", F.coalesce(own_group, class_group_digits("_class")))
    stats = shift_hour_stats(v)
    units = v.groupBy("shift_id", "_class", "_loc", "_cg").agg(
        F.sum(_hours()).alias("_h"), F.count(F.lit(1)).alias("_n"))
    costs = account_costs(allocatable_lines(lines_gl, settings.currency_rates)) if costs is None else costs
    pools = account_pools(costs, stats, settings)
    line_sum = pools.groupBy("shift_id").agg(F.sum("gl_total").cast("double").alias("_L"))
    feed_cost = feed.select("shift_id", F.col("total_cost").alias("_F"))
    scale_side = line_sum.join(feed_cost, "shift_id", "left").select(
        "shift_id", F.when(F.col("_L") > 0, F.coalesce(F.col("_F"), F.lit(0.0)) / F.col("_L"))
        .otherwise(F.lit(1.0)).alias("_scale"))
    per_gl = pools.join(stats, "shift_id").join(scale_side, "shift_id")
    pairs = per_gl.join(units, "shift_id")
    share = _unit_share(F.col("_h"), F.col("_n"), is_aged_care("_class"),
                        F.col("pool_plain").cast("double"), F.col("pool_high").cast("double"),
                        F.col("pool_low").cast("double"))
    out = pairs.select(
        "shift_id",
        F.col("gl_total").cast("double").alias("_total"),
        (share * F.col("_scale")).alias("_alloc"),
        F.col("_class").alias("Class"), F.col("_loc").alias("Location"),
        F.col("_cg").alias("class_group"), F.col("gl").alias("GL_account"),
        F.col("top_rate").alias("Rate"))
    out = out.filter(~((F.col("_alloc") == 0) & (F.col("_total") == 0)))
    return out.select(
        "shift_id", round_half_even("_total", 2).alias("total_cost"),
        round_half_even("_alloc", 2).alias("allocated_cost"),
        "Class", "Location", "class_group", "GL_account",
        round_half_even("Rate", 2).alias("Rate"))


def class_account_monthly_cost(detail: DataFrame, visits: DataFrame) -> DataFrame:
    """Monthly wage cost per class and ledger account from the allocation detail.

    A shift's month is the month of its earliest scheduled visit start.
    """
    months = (visits.filter(F.col("shift_id").isNotNull()).groupBy("shift_id")
              .agg(F.trunc(F.min("visit_scheduled_start_time"), "month").alias("month")))
    joined = detail.join(months, "shift_id", "left")
    return joined.groupBy("month", "Class", "GL_account").agg(
        round_half_even(F.sum(money("allocated_cost")), 2).alias("allocated_cost"),
        F.count_distinct("shift_id").alias("shifts"))


def enriched_visits(priced: DataFrame, feed: DataFrame, lines_gl: DataFrame,
                    member_revenue: DataFrame | None, method: str = "gl_class",
                    settings: config.Settings = config.DEFAULT, exported: DataFrame | None = None,
                    costs: DataFrame | None = None, whole_feed: bool = False) -> DataFrame:
    """Priced visits with shift totals, allocated cost with on-cost, status and member revenue.

    Figures that only serve pricing, such as claim counts, are left out. With the raw
    visit export as ``exported``, ``priced`` needs only the columns that the figures are
    made from, and the visits get all others at the end. ``costs`` are the
    ``account_costs`` of the lines, if they are at hand. ``whole_feed``: see ``with_feed_membership``.
    """
    from careledger.operators.transactions import spread_member_revenue

    # The member's account has the longest key; visits that have met it carry it no further.
    if member_revenue is not None:
        known = spread_member_revenue(priced, member_revenue)
    else:
        known = priced.withColumns({"sah_revenue": F.lit(None).cast("double"),
                                    "sah_visit_revenue": F.lit(None).cast("double")})
    revenue = F.sum(money("price")).alias("_shift_rev")
    out = visit_cost_allocation(known, feed, lines_gl, method, settings, (revenue,), costs, priced, whole_feed).withColumns({
        "shift_total_revenue": round_half_even(
            F.coalesce(F.col("_shift_rev"), F.lit(0).cast(MONEY)), 2),
        "shift_total_cost": round_half_even("shift_total_cost", 2),
    }).drop("_shift_rev")
    member = [c for c in ("sah_revenue", "member_hours", "sah_visit_revenue") if c in out.columns]
    out = out.select(*(F.col(f"`{c}`") for c in out.columns if c not in member), *member)
    if exported is not None:
        added = [c for c in out.columns if c not in priced.columns or c in PRICE_COLUMNS]
        out = with_exported_columns(out, added, exported)
    return out.drop(*WORKING_COLUMNS)


def sorted_detail(detail: DataFrame) -> DataFrame:
    """The allocation detail in journal order: shift ID as text, account, class, then
    location and class group so the order is total and repeatable.

    A global sort (range-partitioned); use it only for the final export.
    """
    return detail.orderBy(F.col("shift_id").cast("string"), "GL_account", "Class", "Location",
                          "class_group", "Rate", "allocated_cost")
