"""Audit and management reports over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.numbers import money, round_half_even
from careledger.session import work_dir

# Seconds in a day, for fractional day differences between timestamps.
_DAY_SECONDS = 86400.0


def late_visit_exports(visits: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Visits per month of service, and how many reached the export more than a week late."""
    def micros(c: str) -> F.Column:
        return F.unix_micros(F.col(c).cast("timestamp"))

    lag = (micros("exported_at") - micros("visit_scheduled_end_time")) / (_DAY_SECONDS * 1e6)
    v = visits.withColumns({"_lag": lag, "_late": lag > late_after_days,
                            "month": F.trunc("visit_scheduled_start_time", "month")})
    return v.groupBy("month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("_late")).alias("late_visits"),
        F.max("_lag").alias("max_lag_days"),
        round_half_even(F.coalesce(F.sum(F.when(F.col("_late"), money("price"))), F.lit(0)), 2)
        .alias("late_price"))


def mapping_coverage(visit_revenue: DataFrame, wb_lines: DataFrame) -> DataFrame:
    """Rows, and rows left unmapped, for visits (class) and cost lines (ledger account)."""
    v = visit_revenue.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("class_name").isNull()).alias("unmapped"))
    c = wb_lines.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("gl_account").isNull()).alias("unmapped"))
    return (v.select(F.lit("visits").alias("subject"), "rows", "unmapped")
            .unionByName(c.select(F.lit("cost_lines").alias("subject"), "rows", "unmapped")))


def exact_quantiles(values: DataFrame, col: str, probs: tuple[float, ...], buckets: int | None = None) -> list[float | None]:
    """Exact quantiles of ``col`` (linear interpolation between order statistics) without
    bringing the values to one task.

    Values are reduced to (value, count) pairs and dealt by range over ``buckets``
    partitions (default: the session's), written once so that the ranges stay. Their
    counts locate the range and local rank of every order statistic needed; only
    those few ranges are sorted. Returns one value per probability, ``None`` when
    there are no values.
    """
    spark = values.sparkSession
    path = work_dir(spark, "quantiles")
    counted = (values.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_x"))
               .agg(F.count(F.lit(1)).alias("_n")))
    (counted.repartitionByRange(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), "_x")
     .withColumn("_b", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    sizes = sorted((r["_b"], r["_s"]) for r in ranged.groupBy("_b").agg(F.sum("_n").alias("_s")).collect())
    total = sum(size for _, size in sizes)
    if total == 0:
        return [None for _ in probs]
    # Zero-based ranks of the order statistics each probability interpolates between.
    positions = [p * (total - 1) for p in probs]
    ranks = sorted({int(pos // 1) for pos in positions}
                   | {min(int(pos // 1) + 1, total - 1) for pos in positions})
    located = {}
    start = 0
    for b, size in sizes:
        for r in ranks:
            if start <= r < start + size:
                located[r] = (b, r - start)
        start += size
    order = Window.partitionBy("_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    cumulated = (ranged.filter(F.col("_b").isin(sorted({b for b, _ in located.values()})))
                 .withColumn("_upto", F.sum("_n").over(order)))
    hits = F.array(*[F.when((F.col("_b") == b) & (F.col("_upto") - F.col("_n") <= local)
                            & (F.lit(local) < F.col("_upto")), F.lit(r))
                     for r, (b, local) in located.items()])
    picked = (cumulated.select("_x", F.explode(hits).alias("_rank"))
              .filter(F.col("_rank").isNotNull()).collect())
    value_at = {r["_rank"]: r["_x"] for r in picked}
    out = []
    for pos in positions:
        lo = int(pos // 1)
        hi = min(lo + 1, total - 1)
        frac = pos - lo
        out.append(value_at[lo] if hi == lo or frac == 0 else
                   value_at[lo] + frac * (value_at[hi] - value_at[lo]))
    return out


def cost_profile(wb_lines: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the workbook amount.

    Moments are one distributed aggregate; the quartiles come from
    ``exact_quantiles``, which sorts only the few value ranges that hold them.
    """
    amounts = wb_lines.filter(F.col("amount").isNotNull()).select(F.col("amount").alias("x"))
    p25, p50, p75 = exact_quantiles(amounts, "x", (0.25, 0.5, 0.75))
    moments = amounts.agg(
        F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    return moments.select(
        "count", "mean", "std", "min",
        *[F.lit(v).cast("double").alias(name) for name, v in (("p25", p25), ("p50", p50), ("p75", p75))],
        "max")


def cost_profile_approx(wb_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the workbook amount per ledger account, in one pass.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy a quartile's rank error is at most count / 10000.
    """
    amounts = wb_lines.filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    out = amounts.groupBy("gl_account").agg(
        F.count(F.lit(1)).alias("count"), F.min("amount").alias("min"), q.alias("_q"),
        F.max("amount").alias("max"))
    return out.select("gl_account", "count", "min", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def top_gl_accounts(wb_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent ledger accounts among current lines; ties by account text."""
    counts = wb_lines.filter(F.col("gl_account").isNotNull()).groupBy("gl_account").agg(
        F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("gl_account")).limit(k)
    # The window runs over at most k rows after the distributed top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("gl_account")))
    return top.select(rank.cast("int").alias("rank"), "gl_account", "lines")
