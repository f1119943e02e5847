"""Claim pricing: visits of DVA, VHC and CHSP clients take their revenue from claims.

All three claim sources are reduced to one row per visit in a single grouped
aggregate (partial aggregation happens before the shuffle), then joined once
to the visits, which are already partitioned by visit ID after de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.numbers import MONEY, money, round_half_even
from careledger.functions.rules import chsp_rate, class_group_prefix, vhc_rate
from careledger.functions.text import clean_id, lower_trim, strip_ws
from careledger.operators.mappings import attach_class, attach_workbook_class

PRICED_VISITS_COLUMNS = (
    "visit_id", "shift_id", "helper_id", "membership_uuid", "scheme", "class_name",
    "original_price", "price", "actual_hours",
)

_CLAIM_SCHEMA = (
    ("visit_id", "bigint"), ("kind", "string"), ("dva_amount", MONEY),
    ("claim_order", "bigint"), ("vhc_rate", "double"), ("vhc_copay", "double"),
    ("chsp_revenue", MONEY),
)


def _claim_rows(df: DataFrame, **values) -> DataFrame:
    cols = []
    for name, dtype in _CLAIM_SCHEMA:
        expr = values.get(name)
        cols.append((expr if expr is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def chsp_session_visit_id(session_id) -> F.Column:
    """Visit named by a CHSP session: the session ID less a final ``_visit_fee``, cleaned."""
    base = F.regexp_replace(strip_ws(session_id), r"_visit_fee$", "")
    return clean_id(base).try_cast("bigint")


def claims_per_visit(dva_expanded: DataFrame | None, vhc: DataFrame | None,
                     chsp: DataFrame | None, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """One row per visit with every claim figure pricing needs.

    DVA: summed charges. VHC: the rate of the lowest claim ID's service code and
    summed co-payments. CHSP: summed rate x minutes / 60 + contribution.
    """
    parts = []
    if dva_expanded is not None:
        parts.append(_claim_rows(
            dva_expanded.filter(F.col("visit_id").isNotNull()),
            visit_id=F.col("visit_id"), kind=F.lit("dva"), dva_amount=F.col("amount")))
    if vhc is not None:
        parts.append(_claim_rows(
            vhc.filter(F.col("visit_id").isNotNull()),
            visit_id=F.col("visit_id"), kind=F.lit("vhc"), claim_order=F.col("claim_id"),
            vhc_rate=vhc_rate("service_type", settings.vhc_rates),
            vhc_copay=F.coalesce(F.col("copayment_amount"), F.lit(0.0))))
    if chsp is not None:
        revenue = (chsp_rate("outlet_id", "service_type_id", settings.chsp_outlet_rates)
                   * F.coalesce(F.col("time_minutes"), F.lit(0.0)) / 60.0
                   + F.coalesce(F.col("client_contribution"), F.lit(0.0)))
        parts.append(_claim_rows(
            chsp.withColumn("_vid", chsp_session_visit_id("session_id"))
            .filter(F.col("_vid").isNotNull()),
            visit_id=F.col("_vid"), kind=F.lit("chsp"), chsp_revenue=money(revenue)))
    if not parts:
        raise ValueError("claims_per_visit needs at least one claim table")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    kind = F.col("kind")
    return rows.groupBy("visit_id").agg(
        F.sum(F.when(kind == "dva", F.col("dva_amount"))).alias("dva_amount"),
        F.count_if(kind == "dva").alias("dva_rows"),
        F.min_by("vhc_rate", F.when(kind == "vhc", F.col("claim_order"))).alias("vhc_rate"),
        F.sum(F.when(kind == "vhc", F.col("vhc_copay"))).alias("vhc_copay"),
        F.count_if(kind == "vhc").alias("vhc_rows"),
        F.sum(F.when(kind == "chsp", F.col("chsp_revenue"))).alias("chsp_revenue"),
        F.count_if(kind == "chsp").alias("chsp_rows"),
    )


def funder_prices() -> dict[str, F.Column]:
    """What each funder's claims make a visit worth, from the columns of ``claims_per_visit``."""
    hours = F.coalesce(F.col("actual_hours"), F.lit(0.0))
    return {
        "dva": F.coalesce(F.col("dva_amount").cast("double"), F.lit(0.0)),
        "vhc": F.coalesce(F.col("vhc_rate") * hours + F.col("vhc_copay"), F.lit(0.0)),
        "chsp": F.coalesce(F.col("chsp_revenue").cast("double"), F.lit(0.0)),
    }


def apply_claim_prices(visits: DataFrame, per_visit: DataFrame,
                       schemes: tuple[str, ...] = ("dva", "vhc", "chsp")) -> DataFrame:
    """Reprice visits of claim-funded schemes; eligible visits without a claim get 0.

    ``schemes`` lists the schemes whose claim table was supplied; the prices of
    any other scheme are left untouched.
    """
    joined = visits.join(per_visit, "visit_id", "left")
    scheme, price = F.col("scheme"), F.col("price")
    eligible = {
        "dva": (scheme == "dva") & F.col("visit_id").isNotNull(),
        "vhc": (scheme == "vhc") & F.col("visit_id").isNotNull() & (price == 0),
        "chsp": (scheme == "chsp") & F.col("visit_id").isNotNull(),
    }
    new_price = funder_prices()
    expr = None
    for s in schemes:
        expr = (F.when(eligible[s], new_price[s]) if expr is None
                else expr.when(eligible[s], new_price[s]))
    priced = joined.withColumns({
        "original_price": price,
        "price": expr.otherwise(price) if expr is not None else price,
        "claim_eligible": F.coalesce(*(F.when(eligible[s], F.lit(True)) for s in schemes),
                                     F.lit(False)),
        "claim_matched": F.coalesce(*(F.when(eligible[s], F.col(f"{s}_rows") > 0)
                                      for s in schemes), F.lit(False)),
    })
    return priced


def price_visits(visits: DataFrame, class_map: DataFrame, per_visit: DataFrame | None,
                 schemes: tuple[str, ...] = ("dva", "vhc", "chsp")) -> DataFrame:
    """Cleaned visits with class, claim price and match flags (all columns kept).

    ``schemes`` are those with a claim table; without any, ``per_visit`` is None
    and all visits keep their exported price.
    """
    classed = attach_class(visits, class_map)
    if per_visit is None:
        price = {"original_price": F.col("price"), "claim_eligible": F.lit(False), "claim_matched": F.lit(False)}
        return classed.withColumns(price)
    return apply_claim_prices(classed, per_visit, schemes)


def priced_visits(priced: DataFrame) -> DataFrame:
    """The priced visit table in its published columns."""
    return priced.select(*PRICED_VISITS_COLUMNS)


def claim_match_stats(priced: DataFrame) -> DataFrame:
    """Eligible, matched and unmatched visits per claim-priced scheme (always three rows)."""
    elig, match = F.col("claim_eligible"), F.col("claim_matched")
    counts = priced.agg(*[
        F.count_if(elig & (F.col("scheme") == s) & cond).alias(f"{s}_{k}")
        for s in ("dva", "vhc", "chsp")
        for k, cond in (("e", F.lit(True)), ("m", match))
    ])
    stacked = counts.select(F.expr(
        "stack(3, 'dva', dva_e, dva_m, 'vhc', vhc_e, vhc_m, 'chsp', chsp_e, chsp_m)"
        " as (scheme, eligible, matched)"))
    return stacked.withColumn("unmatched", F.col("eligible") - F.col("matched"))


def unclaimed_visits(priced: DataFrame) -> DataFrame:
    """Claim-funded visits with no claim row, which pricing sets to zero revenue."""
    return priced.filter(F.col("claim_eligible") & ~F.col("claim_matched")).select(
        "visit_id", "scheme", "shift_id", "membership_uuid", "original_price")


def vhc_claim_rates(vhc: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Per claimed VHC visit: the first claim's service code and rate, co-payments and claims."""
    per_visit = vhc.filter(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.min_by("service_type", "claim_id").alias("_first"),
        F.coalesce(F.sum("copayment_amount"), F.lit(0.0)).alias("copayment"),
        F.count(F.lit(1)).alias("claims"))
    return per_visit.select(
        "visit_id", lower_trim("_first").alias("first_service_type"),
        vhc_rate("_first", settings.vhc_rates).alias("rate"), "copayment", "claims")


def funder_claim_audit(visits: DataFrame, per_visit: DataFrame) -> DataFrame:
    """Claims to withdraw: their visit wasn't completed, has another scheme or is claimed from several funders.

    One row per visit and funder with at least one fault. ``claims`` counts the
    funder's claim rows and ``claimed`` is what they would pay, whatever the
    visit's scheme. Claims that name no visit of the export are left out.
    """
    prices = funder_prices()
    funders = F.filter(F.array(*(F.struct(F.lit(s).alias("funder"), F.col(f"{s}_rows").alias("claims"), p.alias("claimed"))
                                 for s, p in prices.items())), lambda f: f["claims"] > 0)
    claimed = visits.select("visit_id", "visit_status", "scheme", "actual_hours").join(per_visit, "visit_id").select(
        "visit_id", "scheme", (F.size(funders) > 1).alias("several_funders"), F.inline(funders),
        (~F.coalesce(lower_trim("visit_status") == "completed", F.lit(False))).alias("not_completed"))
    other = ~F.col("funder").eqNullSafe(lower_trim("scheme"))
    return claimed.select("visit_id", "funder", "claims", "claimed", "not_completed", other.alias("other_scheme"),
                          "several_funders").filter("not_completed or other_scheme or several_funders")


def visit_revenue(priced: DataFrame, wb_class_map: DataFrame) -> DataFrame:
    """Claim-priced visits with the workbook's class lookup and class group."""
    classed = attach_workbook_class(priced.drop("class_name"), wb_class_map)
    return classed.select(
        "visit_id", "shift_id", "scheme", "price", "actual_hours", "class_name",
        class_group_prefix("class_name").alias("class_group"))


def month_of(ts) -> F.Column:
    """First day of the month (UTC) of a timestamp."""
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def scheme_monthly_revenue(priced: DataFrame) -> DataFrame:
    """Revenue, visits and hours per funding scheme and month after claim pricing."""
    grouped = priced.groupBy("scheme", month_of("visit_scheduled_start_time").alias("month"))
    return grouped.agg(
        F.count("visit_id").alias("visits"),
        round_half_even(F.sum(money("price")), 2).alias("revenue"),
        round_half_even(F.sum(money(F.coalesce(F.col("actual_hours"), F.lit(0.0)))), 6).alias("hours"),
    )
