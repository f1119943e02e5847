"""Visits of one helper that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.text import clean_id, lower_trim

DAY = 86_400_000_000  # microseconds


def double_booked_visits(visits: DataFrame) -> DataFrame:
    """Completed visits whose helper is on another completed visit at the same time.

    ``overlapping_visits`` counts the others, ``overlapped_minutes`` the time of the
    visit during which at least one of them runs. Visits that only touch don't
    overlap, and one that doesn't end after its start overlaps none.

    A helper's visits are cut at midnight and swept day by day, so the visits of a
    busy helper are spread over many tasks. Two visits are counted on the day on
    which the later one starts; minutes add up over the days.
    """
    start, end = (F.unix_micros(F.col(f"visit_scheduled_{side}_time").cast("timestamp")) for side in ("start", "end"))
    done = (visits.filter(lower_trim("visit_status") == "completed")
            .select("visit_id", clean_id("helper_id").alias("helper_id"), start.alias("start"), end.alias("end"))
            .filter((F.col("helper_id").isNotNull()) & (F.col("end") > F.col("start"))).dropDuplicates(["visit_id"]))
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    pieces = done.withColumn("day", F.explode(days)).select(
        "visit_id", "helper_id", "day", (F.col("start") >= F.col("day") * DAY).alias("begins"),
        F.greatest("start", F.col("day") * DAY).alias("start"), F.least("end", (F.col("day") + 1) * DAY).alias("end"))

    # Per moment at which a piece starts or ends: visits under way after it, visits begun before it and up to it,
    # and how long two or more were under way before it.
    changes = pieces.select("helper_id", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("more"), F.col("begins").cast("int").alias("begun")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("more"), F.lit(0).alias("begun")))).alias("c"))
    moments = changes.groupBy("helper_id", "day", F.col("c.at").alias("at")).agg(
        F.sum("c.more").alias("more"), F.sum("c.begun").alias("begun"))
    order = Window.partitionBy("helper_id", "day").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = moments.withColumns({"active": F.sum("more").over(so_far), "upto": F.sum("begun").over(so_far),
                                 "next": F.lead("at").over(order)})
    busy = F.when(F.col("active") > 1, F.col("next") - F.col("at")).otherwise(0)
    swept = swept.withColumn("busy", busy).withColumn("shared", F.coalesce(
        F.sum("busy").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def moment(name: str) -> DataFrame:
        return swept.select("helper_id", "day", F.col("at").alias(name), F.struct(
            "active", "upto", (F.col("upto") - F.col("begun")).alias("before"), "shared").alias(f"at_{name}"))
    found = pieces.join(moment("start"), ["helper_id", "day", "start"]).join(moment("end"), ["helper_id", "day", "end"])
    # On its first day a visit also meets those already under way; itself is one of them.
    others = F.when(F.col("begins"), F.col("at_start.active") - 1 + F.col("at_end.before") - F.col("at_start.upto")).otherwise(
        F.col("at_end.before"))
    return found.groupBy("visit_id", "helper_id").agg(
        F.sum(others).alias("overlapping_visits"),
        (F.sum(F.col("at_end.shared") - F.col("at_start.shared")) / 60e6).alias("overlapped_minutes")
    ).filter("overlapping_visits > 0")
