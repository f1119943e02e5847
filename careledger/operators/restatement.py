"""How closed months changed: figures as they stood at the close against those of today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.numbers import MONEY, money, round_half_even
from careledger.functions.text import strip_ws


def close_of(month: Column, grace_days: int) -> Column:
    """When a month closes: midnight, ``grace_days`` after the first day of the next month."""
    return F.date_add(F.add_months(month, 1), grace_days).cast("timestamp")


def _total(amount: Column, where: Column | None = None) -> Column:
    return F.coalesce(F.sum(money(amount if where is None else F.when(where, amount))), F.lit(0).cast(MONEY))


def month_close_restatement(visits: DataFrame, cost_versions: DataFrame, grace_days: int = 7) -> DataFrame:
    """Revenue, payroll cost and profit per month at its close and now.

    Late visits count from their export on, corrections of a cost line from their
    update on; a correction may move a line to another month. Lines without a
    readable date form a month of their own (null) that never closes.
    """
    month = F.trunc("visit_scheduled_start_time", "month")
    price = F.coalesce(F.col("visit_projected_price"), F.lit(0.0))
    revenue = (visits.select("visit_id", "exported_at", month.alias("month"), price.alias("price")).dropDuplicates(["visit_id"])
               .groupBy("month").agg(_total(F.col("price"), F.col("exported_at") < close_of(F.col("month"), grace_days)).alias("revenue_at_close"),
                                     _total(F.col("price")).alias("revenue_now")))

    day = F.try_to_timestamp(strip_ws("shift_date"), F.lit("d/MM/yyyy"))
    cost = F.coalesce(F.col("shift_cost_line_amount"), F.lit(0.0)) * F.coalesce(F.col("units"), F.lit(0.0))
    versions = cost_versions.select("shift_cost_line_id", "shift_updated_at", F.trunc(day, "month").alias("month"),
                                    cost.alias("cost")).dropDuplicates(["shift_cost_line_id", "shift_updated_at"])
    # A version was in force at a close if it was there and its successor was not.
    successor = F.lead("shift_updated_at").over(Window.partitionBy("shift_cost_line_id").orderBy("shift_updated_at"))
    dated = versions.withColumns({"successor": successor, "close": close_of(F.col("month"), grace_days)})
    in_force = (F.col("shift_updated_at") < F.col("close")) & (F.col("successor").isNull() | (F.col("successor") >= F.col("close")))
    costs = dated.groupBy("month").agg(_total(F.col("cost"), in_force).alias("cost_at_close"),
                                       _total(F.col("cost"), F.col("successor").isNull()).alias("cost_now"))

    # Both sides have a row per month; adding them up also brings the null month together.
    names = ("revenue_at_close", "revenue_now", "cost_at_close", "cost_now")
    months = revenue.unionByName(costs, allowMissingColumns=True).groupBy("month").agg(
        *(F.coalesce(F.sum(c), F.lit(0).cast(MONEY)).alias(c) for c in names))
    change = (F.col("revenue_now") - F.col("cost_now")) - (F.col("revenue_at_close") - F.col("cost_at_close"))
    closes = F.col("month").isNotNull()
    return months.select("month", *(round_half_even(F.when(closes, F.col(c)) if c.endswith("close") else F.col(c), 4).alias(c)
                                    for c in names), round_half_even(F.when(closes, change), 4).alias("profit_change"))
