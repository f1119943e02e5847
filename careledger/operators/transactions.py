"""Invoice lines of home-care-package clients: revenue accounts, member revenue, purchases.

Every line goes to one of three revenue accounts; credit notes count
negative whatever the sign they were exported with. Per-member totals are
grouped aggregates (partial before the shuffle, so the large group residence
account costs one row per task), and spreading a member's revenue over the
member's visits joins those totals back instead of using a window, which
would put the whole hot account in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.numbers import MONEY, money, round_half_even, to_number
from careledger.functions.text import clean_text, lower_trim, strip_ws
from careledger.operators.joins import attach

INVOICE_ACCOUNT_COLUMNS = ("invoice_line_id", "membership_uuid", "revenue_account", "signed_amount")


def revenue_account(service_type, product_name) -> F.Column:
    """Care management by service type; else a blank or zero product is 'Other'; else services."""
    product = strip_ws(product_name)
    blank_or_zero = product.isNull() | (product == "") | F.coalesce(to_number(product) == 0, F.lit(False))
    return (F.when(lower_trim(service_type) == "care management", F.lit(config.REVENUE_CARE_MANAGEMENT))
            .when(blank_or_zero, F.lit(config.REVENUE_OTHER))
            .otherwise(F.lit(config.REVENUE_SERVICES)))


def signed_amount(category, amount) -> F.Column:
    """Minus the absolute amount for a credit note, else plus; a null category is an invoice."""
    credit = F.coalesce(lower_trim(category), F.lit("invoice")) == "credit_note"
    a = F.abs(F.col(amount) if isinstance(amount, str) else amount)
    return F.when(credit, -a).otherwise(a)


def invoice_line_accounts(lines: DataFrame) -> DataFrame:
    """One row per invoice line with its revenue account and signed amount."""
    return lines.select(
        "invoice_line_id",
        clean_text("membership_uuid").alias("membership_uuid"),
        revenue_account("line_sah_service_type", "product_name").alias("revenue_account"),
        signed_amount("invoice_category", "line_net_amount").alias("signed_amount"),
        *[c for c in ("invoice_no", "invoice_date") if c in lines.columns],
    )


def member_revenue(accounts: DataFrame) -> DataFrame:
    """Signed service and care-management revenue per client account, unrounded."""
    rev = accounts.filter(F.col("membership_uuid").isNotNull() & F.col("revenue_account").isin(
        config.REVENUE_SERVICES, config.REVENUE_CARE_MANAGEMENT))
    return rev.groupBy("membership_uuid").agg(
        F.coalesce(F.sum(money("signed_amount")), F.lit(0).cast(MONEY)).cast("double").alias("sah_revenue"))


def member_names(visits: DataFrame) -> DataFrame:
    """First non-blank trimmed member name per client account, by lowest visit ID."""
    named = visits.filter(F.col("membership_uuid").isNotNull()).withColumn(
        "_name", clean_text("membership_name"))
    return named.groupBy("membership_uuid").agg(
        F.min_by("_name", F.when(F.col("_name").isNotNull(), F.col("visit_id"))).alias("membership_name"))


def purchases_export(accounts: DataFrame, visits: DataFrame,
                     settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Per client account: signed total of 'Other' lines and that total net of the package fee."""
    other = accounts.filter(F.col("membership_uuid").isNotNull()
                            & (F.col("revenue_account") == config.REVENUE_OTHER))
    totals = other.groupBy("membership_uuid").agg(
        F.coalesce(F.sum(money("signed_amount")), F.lit(0).cast(MONEY)).cast("double").alias("total_cost"))
    named = totals.join(member_names(visits), "membership_uuid", "left")
    return named.select("membership_uuid", "membership_name", "total_cost",
                        (F.col("total_cost") / F.lit(settings.purchase_divisor)).alias("purchases"))


def spread_member_revenue(visits: DataFrame, revenue: DataFrame,
                          hours_from: DataFrame | None = None,
                          unmatched: str = "null") -> DataFrame:
    """Add ``sah_revenue``, ``member_hours`` and ``sah_visit_revenue`` to visits.

    A member's revenue is shared by hours over the member's visits in
    ``hours_from`` (default: ``visits``). ``unmatched`` sets what a visit of a
    member without revenue gets: ``"null"`` (revenue and share null) or
    ``"zero"`` (both 0).
    """
    source = hours_from if hours_from is not None else visits
    hours = (source.filter(F.col("membership_uuid").isNotNull()).groupBy("membership_uuid")
             .agg(F.sum(money(F.coalesce(F.col("actual_hours"), F.lit(0.0)))).cast("double")
                  .alias("member_hours")))
    # Revenue and hours meet at member grain first, so the visits are joined once.
    per_member = revenue.join(hours, "membership_uuid", "full_outer")
    joined = attach(visits.drop("sah_revenue", "sah_visit_revenue", "member_hours"), per_member,
                    "membership_uuid")
    h = F.coalesce(F.col("actual_hours"), F.lit(0.0))
    mh = F.coalesce(F.col("member_hours"), F.lit(0.0))
    rev = F.col("sah_revenue")
    share = F.when(rev.isNull(), F.lit(None).cast("double")).when(mh > 0, rev * h / mh).otherwise(0.0)
    out = joined.withColumns({
        "member_hours": mh,
        "sah_visit_revenue": round_half_even(share, 2),
        "sah_revenue": round_half_even(rev, 2),
    })
    if unmatched == "zero":
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0))
                               for c in ("sah_revenue", "sah_visit_revenue")})
    return out


def visit_member_revenue(priced: DataFrame, revenue: DataFrame) -> DataFrame:
    """Each priced visit's share of its member's invoiced service revenue."""
    spread = spread_member_revenue(priced, revenue)
    return spread.select("visit_id", "membership_uuid", "sah_revenue", "member_hours", "sah_visit_revenue")
