"""Ledger-to-class allocation as the finance workbook computes it.

Seven direct-wage accounts are split over the business classes a shift
served, by each class's share of the shift's visit hours:

* allowance and travel accounts: by hour share on every shift;
* general, overtime and public-holiday wages on shifts serving one class
  group (Phase 1): by hour share;
* the same wages on shifts serving several groups (Phase 2): lines at the
  shift's top rate go to aged-care (group 12) classes and other lines to the
  other classes, renormalised; shifts without group 12 also split every line
  over all classes.

``workbook_allocation`` reproduces the workbook, defects included (a type
with k lines allocates 1/k of its cost; lower-rate lines of shifts without
group 12 are counted twice; wages of zero-hour or visitless shifts vanish).
``conserving_allocation`` is the corrected form that keeps every dollar.

Every step is a grouped aggregate or an equi-join on the shift; the pairs of
lines and classes are bounded by the number of classes of one shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.numbers import money, round_half_even
from careledger.functions.rules import class_group_prefix
from careledger.operators.mappings import attach_workbook_class, attach_workbook_gl

GROUP_12 = "Group 12"
OTHER_GROUPS = "Other groups"

ALLOCATION_COLUMNS = ("shift_id", "total_cost", "allocated_cost", "class_name", "class_group",
                      "gl_account", "amount", "shift_cost_line_id")


def workbook_lines(lines: DataFrame, wb_rules: DataFrame) -> DataFrame:
    """Current lines with the workbook amount ``$`` = rate x units, account and bigint shift."""
    with_gl = attach_workbook_gl(lines, wb_rules)
    return with_gl.select(
        "shift_cost_line_id",
        F.col("shift_id").try_cast("bigint").alias("shift_id"),
        F.col("wb_gl_account").alias("gl_account"),
        "rate_value",
        (F.col("rate_value") * F.col("units")).alias("amount"))


def gl_cost_per_shift(wb_lines: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Workbook cost per shift and wage account; a null shift is its own group."""
    wage = wb_lines.filter(F.col("gl_account").isin(*settings.wage_gl_labels))
    return wage.groupBy("shift_id", "gl_account").agg(
        F.sum(money("amount")).cast("double").alias("total_cost"), F.count(F.lit(1)).alias("lines"))


def workbook_visits(visits: DataFrame, wb_class_map: DataFrame) -> DataFrame:
    """Distinct visits whose shift ID is a whole number, with the workbook class."""
    v = visits.withColumn("_shift", F.col("shift_id").try_cast("bigint")).filter(
        F.col("_shift").isNotNull())
    classed = attach_workbook_class(v.drop("class_name"), wb_class_map)
    return classed.select(F.col("_shift").alias("shift_id"), "visit_id", "class_name", "actual_hours")


def class_hour_shares(wb_visits: DataFrame) -> DataFrame:
    """Each class's share of its shift's hours; null class is its own group, share 0 at 0 hours."""
    per_class = wb_visits.groupBy("shift_id", "class_name").agg(
        F.coalesce(F.sum("actual_hours"), F.lit(0.0)).alias("class_hours"))
    # A shift's rows are one per class, so this window holds a handful of rows.
    shift_hours = F.sum("class_hours").over(Window.partitionBy("shift_id"))
    return per_class.select(
        "shift_id", "class_name", class_group_prefix("class_name").alias("class_group"),
        "class_hours",
        F.when(shift_hours != 0, F.col("class_hours") / shift_hours).otherwise(0.0).alias("share"))


def shift_phase(shares: DataFrame) -> DataFrame:
    """Phase 1 for shifts serving one class group, Phase 2 for several."""
    per_shift = shares.groupBy("shift_id").agg(
        F.size(F.collect_set("class_group")).cast("bigint").alias("groups"),
        F.bool_or(F.col("class_group") == "12").alias("has_group_12"))
    return per_shift.select(
        "shift_id", "groups",
        F.when(F.col("groups") == 1, F.lit("Phase 1")).otherwise(F.lit("Phase 2")).alias("phase"),
        "has_group_12")


def hours_only_gl_allocation(gl_costs: DataFrame, shares: DataFrame,
                             settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Allowance and travel accounts split by hour share; visitless shifts keep their total."""
    rows = gl_costs.filter(F.col("gl_account").isin(*settings.hours_only_gl_labels))
    joined = rows.join(shares.withColumn("_matched", F.lit(True)), "shift_id", "left")
    allocated = F.when(F.col("_matched"), round_half_even(F.col("total_cost") * F.col("share"), 2)) \
        .otherwise(F.col("total_cost"))
    return joined.select("shift_id", "gl_account", "class_name", "class_group", "total_cost",
                         allocated.alias("allocated_cost"))


def single_group_allocation(gl_costs: DataFrame, shares: DataFrame, phases: DataFrame,
                            settings: config.Settings = config.DEFAULT) -> DataFrame:
    """General, overtime and holiday wages of Phase 1 shifts split by hour share."""
    phase1 = phases.filter(F.col("phase") == "Phase 1").select("shift_id")
    rows = (gl_costs.filter(F.col("gl_account").isin(*settings.phased_gl_labels))
            .join(phase1, "shift_id", "left_semi"))
    joined = rows.join(shares, "shift_id")
    return joined.select("shift_id", "gl_account", "class_name", "class_group", "total_cost",
                         round_half_even(F.col("total_cost") * F.col("share"), 2).alias("allocated_cost"))


def top_rate_lines(wb_lines: DataFrame, phases: DataFrame,
                   settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Phased wage lines of Phase 2 shifts tagged as top-rate (group 12) or other lines."""
    phase2 = phases.filter(F.col("phase") == "Phase 2").select("shift_id")
    rows = (wb_lines.filter(F.col("gl_account").isin(*settings.phased_gl_labels))
            .join(phase2, "shift_id", "left_semi"))
    top = rows.groupBy("shift_id", "gl_account").agg(F.max("rate_value").alias("_top"))
    tagged = rows.join(top, ["shift_id", "gl_account"])
    line_type = F.when(F.col("rate_value") == F.col("_top"), F.lit(GROUP_12)).otherwise(F.lit(OTHER_GROUPS))
    return tagged.select("shift_cost_line_id", "shift_id", "gl_account", "rate_value", "amount",
                         line_type.alias("line_type"))


def _side(class_group: F.Column) -> F.Column:
    return F.when(class_group == "12", F.lit(GROUP_12)).otherwise(F.lit(OTHER_GROUPS))


def mixed_group_allocation(ranked: DataFrame, shares: DataFrame) -> DataFrame:
    """Top-rate lines to group-12 classes, other lines to other classes, renormalised.

    D sums the share over every (line, class) pair of the same shift, account
    and line type, so k lines of one type each allocate only 1/k; it is
    computed as k x (share of the matching classes) rather than by expanding
    the pairs first.
    """
    sided = shares.withColumn("line_type", _side(F.col("class_group")))
    side_share = sided.groupBy("shift_id", "line_type").agg(F.sum("share").alias("_side_share"))
    k = ranked.groupBy("shift_id", "gl_account", "line_type").agg(F.count(F.lit(1)).alias("_k"))
    pairs = (ranked.join(k, ["shift_id", "gl_account", "line_type"])
             .join(side_share, ["shift_id", "line_type"])
             .join(sided, ["shift_id", "line_type"]))
    d = F.col("_k") * F.col("_side_share")
    allocated = F.when(d != 0, round_half_even(F.col("amount") * (F.col("share") / d), 2))
    return pairs.select("shift_cost_line_id", "shift_id", "gl_account", "class_name", "class_group",
                        "amount", allocated.alias("allocated_cost"))


def no_priority_allocation(ranked: DataFrame, shares: DataFrame, phases: DataFrame) -> DataFrame:
    """On Phase 2 shifts without group 12, every line split over all classes by hour share."""
    no12 = phases.filter(~F.col("has_group_12")).select("shift_id")
    rows = ranked.join(no12, "shift_id", "left_semi")
    pairs = rows.join(shares, "shift_id")
    return pairs.select("shift_cost_line_id", "shift_id", "gl_account", "class_name", "class_group",
                        "amount", round_half_even(F.col("amount") * F.col("share"), 2).alias("allocated_cost"))


def _conform(df: DataFrame) -> DataFrame:
    cols = []
    types = {"shift_id": "bigint", "total_cost": "double", "allocated_cost": "double",
             "class_name": "string", "class_group": "string", "gl_account": "string",
             "amount": "double", "shift_cost_line_id": "bigint"}
    for c in ALLOCATION_COLUMNS:
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c))
    return df.select(*cols)


class WorkbookStages:
    """The workbook allocation and every intermediate table, built once from shared inputs."""

    def __init__(self, visits: DataFrame, lines: DataFrame, wb_class_map: DataFrame,
                 wb_rules: DataFrame, settings: config.Settings = config.DEFAULT):
        self._build(workbook_lines(lines, wb_rules), workbook_visits(visits, wb_class_map),
                    settings)

    @classmethod
    def from_inputs(cls, wb_lines: DataFrame, wb_visits: DataFrame,
                    settings: config.Settings = config.DEFAULT,
                    gl_costs: DataFrame | None = None, shares: DataFrame | None = None,
                    phases: DataFrame | None = None) -> "WorkbookStages":
        """Stages over prepared workbook lines and visits (for example, tables already written).

        ``gl_costs``, ``shares`` and ``phases`` may be given too, so that later
        stages start from their written form instead of recomputing them.
        """
        stages = cls.__new__(cls)
        stages._build(wb_lines, wb_visits, settings, gl_costs, shares, phases)
        return stages

    def _build(self, wb_lines: DataFrame, wb_visits: DataFrame, settings: config.Settings,
               gl_costs: DataFrame | None = None, shares: DataFrame | None = None,
               phases: DataFrame | None = None) -> None:
        self.settings = settings
        self.lines = wb_lines
        self.visits = wb_visits
        self.gl_costs = gl_costs if gl_costs is not None else gl_cost_per_shift(wb_lines, settings)
        self.shares = shares if shares is not None else class_hour_shares(wb_visits)
        self.phases = phases if phases is not None else shift_phase(self.shares)
        self.hours_only = hours_only_gl_allocation(self.gl_costs, self.shares, settings)
        self.single_group = single_group_allocation(self.gl_costs, self.shares, self.phases, settings)
        self.ranked = top_rate_lines(self.lines, self.phases, settings)
        self.mixed = mixed_group_allocation(self.ranked, self.shares)
        self.no_priority = no_priority_allocation(self.ranked, self.shares, self.phases)

    def allocation(self) -> DataFrame:
        """All four branches appended, duplicates kept, as the workbook does."""
        parts = [self.hours_only, self.single_group, self.mixed, self.no_priority]
        out = _conform(parts[0])
        for p in parts[1:]:
            out = out.unionByName(_conform(p))
        return out

    def stage_tables(self) -> dict[str, DataFrame]:
        """Named intermediate tables published next to the allocation for audit."""
        return {
            "workbook_lines": self.lines,
            "workbook_visits": self.visits,
            "gl_cost_per_shift": self.gl_costs,
            "class_hour_shares": self.shares,
            "shift_phase": self.phases,
            "hours_only_gl_allocation": self.hours_only,
            "single_group_allocation": self.single_group,
            "top_rate_lines": self.ranked,
            "mixed_group_allocation": self.mixed,
            "no_priority_allocation": self.no_priority,
            "workbook_allocation": self.allocation(),
        }


def publish_stage_tables(spark: SparkSession, stages: WorkbookStages, out_dir: str) -> dict[str, str]:
    """Write the allocation and every stage table as its own Parquet dataset under ``out_dir``.

    Tables are written in dependency order and each later stage is built from
    the written files of the stages it reads: the shared inputs are computed
    once, not once per table, and a lost executor only repeats the current
    write instead of the whole lineage. Returns the path of every table.
    """
    paths: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
        return spark.read.parquet(paths[name])

    wb_lines = write("workbook_lines", stages.lines)
    wb_visits = write("workbook_visits", stages.visits)
    base = WorkbookStages.from_inputs(wb_lines, wb_visits, stages.settings)
    gl_costs = write("gl_cost_per_shift", base.gl_costs)
    shares = write("class_hour_shares", base.shares)
    phases = write("shift_phase", base.phases)
    built = WorkbookStages.from_inputs(wb_lines, wb_visits, stages.settings, gl_costs, shares, phases)
    hours_only = write("hours_only_gl_allocation", built.hours_only)
    single_group = write("single_group_allocation", built.single_group)
    ranked = write("top_rate_lines", built.ranked)
    mixed = write("mixed_group_allocation", mixed_group_allocation(ranked, shares))
    no_priority = write("no_priority_allocation", no_priority_allocation(ranked, shares, phases))
    allocation = _conform(hours_only)
    for part in (single_group, mixed, no_priority):
        allocation = allocation.unionByName(_conform(part))
    write("workbook_allocation", allocation)
    return paths


def published_manifest(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Name, path and row count of every published table, counted from the written files."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
             for name, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conserving_allocation(stages: WorkbookStages) -> DataFrame:
    """Ledger-to-class allocation that keeps every dollar.

    Each wage account of each shift is split once. Phased accounts of Phase 2
    shifts: top-rate lines over group-12 classes and other lines over the
    other classes, each renormalised per line; when a side has no hours the
    line falls back to all classes by share. Cost of shifts without visits or
    hours stays whole under a null class. Amounts are rounded to cents at the
    end, so a split can differ from its total by rounding only.
    """
    s = stages.settings
    shares = stages.shares
    shift_hours = shares.groupBy("shift_id").agg(F.sum("class_hours").alias("_H"))
    gl_costs = stages.gl_costs.join(stages.phases.select("shift_id", "phase"), "shift_id", "left")
    phased = F.col("gl_account").isin(*s.phased_gl_labels) & F.coalesce(
        F.col("phase") == "Phase 2", F.lit(False))
    whole = gl_costs.filter(~phased).join(shift_hours, "shift_id", "left")
    with_hours = whole.filter(F.col("_H") > 0).join(shares, "shift_id").select(
        "shift_id", "gl_account", "class_name", "class_group", "total_cost",
        (F.col("total_cost") * F.col("share")).alias("_alloc"))
    kept = whole.filter(~(F.coalesce(F.col("_H"), F.lit(0.0)) > 0)).select(
        "shift_id", "gl_account", F.lit(None).cast("string").alias("class_name"),
        F.lit(None).cast("string").alias("class_group"), "total_cost",
        F.col("total_cost").alias("_alloc"))
    sided = shares.withColumn("line_type", _side(F.col("class_group")))
    side_share = sided.groupBy("shift_id", "line_type").agg(F.sum("share").alias("_side_share"))
    lines = (stages.ranked.join(side_share, ["shift_id", "line_type"], "left")
             .join(shift_hours, "shift_id", "left"))
    side_ok = F.coalesce(F.col("_side_share"), F.lit(0.0)) > 0
    hours_ok = F.coalesce(F.col("_H"), F.lit(0.0)) > 0
    on_side = lines.filter(side_ok).join(sided, ["shift_id", "line_type"]).select(
        "shift_id", "gl_account", "class_name", "class_group",
        F.lit(None).cast("double").alias("total_cost"),
        (F.col("amount") * F.col("share") / F.col("_side_share")).alias("_alloc"))
    fallback = lines.filter(~side_ok & hours_ok).join(shares, "shift_id").select(
        "shift_id", "gl_account", "class_name", "class_group",
        F.lit(None).cast("double").alias("total_cost"),
        (F.col("amount") * F.col("share")).alias("_alloc"))
    unsplit = lines.filter(~side_ok & ~hours_ok).select(
        "shift_id", "gl_account", F.lit(None).cast("string").alias("class_name"),
        F.lit(None).cast("string").alias("class_group"),
        F.lit(None).cast("double").alias("total_cost"), F.col("amount").alias("_alloc"))
    parts = (with_hours.unionByName(kept).unionByName(on_side).unionByName(fallback)
             .unionByName(unsplit))
    summed = parts.groupBy("shift_id", "gl_account", "class_name", "class_group").agg(F.sum("_alloc").alias("_alloc"))
    # Rounding the running total instead of each part hands out every cent once.
    so_far = Window.partitionBy("shift_id", "gl_account").orderBy("class_name", "class_group").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = summed.withColumn("_total", F.sum("_alloc").over(so_far))
    before = F.coalesce("_total", F.lit(0.0)) - F.coalesce("_alloc", F.lit(0.0))
    return running.select("shift_id", "gl_account", "class_name", "class_group", round_half_even(
        round_half_even(F.col("_total"), 2) - round_half_even(F.round(before, 8), 2), 2).alias("allocated_cost"))
