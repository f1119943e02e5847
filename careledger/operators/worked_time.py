"""Care time of visits against paid time of shifts, per worker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.text import clean_id, lower_trim, strip_ws
from careledger.operators.bookings import DAY
from careledger.operators.ingest import latest_versions

SHIFT_TIME = "d/MM/yyyy H:mm"


def _periods(df: DataFrame, start: Column, end: Column, kind: str) -> DataFrame:
    """Periods of workers in microseconds; those without a worker or any length are left out."""
    return df.select(clean_id("employee_id").alias("employee_id"), F.unix_micros(start.cast("timestamp")).alias("start"),
                     F.unix_micros(end.cast("timestamp")).alias("end"), *(F.lit(int(kind == k)).alias(k) for k in ("care", "paid"))
                     ).filter("employee_id is not null and end > start")


def paid_time_check(visits: DataFrame, shift_costs: DataFrame) -> DataFrame:
    """Minutes of care and of paid time per worker and month, and how much of each lies outside the other.

    Care time is that of completed visits, paid time that of the shifts of current
    payroll lines. Time covered several times counts once.

    Periods are cut at midnight and swept day by day, so the periods of a busy
    worker are spread over many tasks.
    """
    done = visits.filter(lower_trim("visit_status") == "completed").select(
        "visit_id", "employee_id", "visit_scheduled_start_time", "visit_scheduled_end_time").dropDuplicates(["visit_id"])
    lines = latest_versions(shift_costs.select("shift_cost_line_id", "shift_updated_at", "employee_id", "shift_start", "shift_end"))
    start, end = (F.try_to_timestamp(strip_ws(f"shift_{side}"), F.lit(SHIFT_TIME)) for side in ("start", "end"))
    periods = _periods(done, F.col("visit_scheduled_start_time"), F.col("visit_scheduled_end_time"), "care").unionByName(
        _periods(lines, start, end, "paid").distinct())  # a shift has many lines

    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    pieces = periods.withColumn("day", F.explode(days)).withColumns(
        {"start": F.greatest("start", F.col("day") * DAY), "end": F.least("end", (F.col("day") + 1) * DAY)})
    changes = pieces.select("employee_id", "day", F.inline(F.array(
        F.struct(F.col("start").alias("at"), "care", "paid"),
        F.struct(F.col("end").alias("at"), (-F.col("care")).alias("care"), (-F.col("paid")).alias("paid")))))
    moments = changes.groupBy("employee_id", "day", "at").agg(F.sum("care").alias("care"), F.sum("paid").alias("paid"))
    order = Window.partitionBy("employee_id", "day").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = moments.select("employee_id", "day", (F.lead("at").over(order) - F.col("at")).alias("time"),
                           (F.sum("care").over(so_far) > 0).alias("care"), (F.sum("paid").over(so_far) > 0).alias("paid"))

    def minutes(when: str, name: str) -> Column:
        return (F.coalesce(F.sum(F.when(F.expr(when), F.col("time"))), F.lit(0)) / 60e6).alias(name)
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month").alias("month")
    return swept.groupBy("employee_id", month).agg(
        minutes("care", "care_minutes"), minutes("paid", "paid_minutes"), minutes("care and not paid", "unpaid_minutes"),
        minutes("paid and not care", "idle_minutes"))
