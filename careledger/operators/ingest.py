"""Landing jobs: the visit export and payroll cost-line versions as clean tables.

The visit export repeats rows verbatim; payroll re-sends a cost line whenever
it is corrected. These jobs remove that dirt once, so every report downstream
starts from one row per visit and one current row per cost line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.numbers import parse_currency
from careledger.functions.text import clean_id, clean_text, lower_trim
from careledger.sources.storage import read_latest_version
from careledger.sources.tables import require_columns

VISIT_REQUIRED = ("visit_id", "visit_shift_id", "visit_projected_price")

# Names that older exports give to visit columns.
VISIT_HEADERS = {"shift_id": "visit_shift_id"}

VISITS_INGEST_COLUMNS = (
    "visit_id", "shift_id", "helper_id", "membership_uuid", "membership_community_name",
    "scheme", "visit_rate", "price", "actual_hours", "projected_hours", "exported_at",
)


def first_rows(df: DataFrame, key: str, order: Column) -> DataFrame:
    """The first row of each ``key`` by ``order``, whole.

    Rows travel as they are, and only with the columns that a report uses; an
    aggregate of each column would send a state beside every value.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("_place", place).filter("_place = 1").drop("_place")


def clean_visits(raw: DataFrame) -> DataFrame:
    """One cleaned row per distinct visit, visits without a shift included."""
    # Repeated export rows are identical copies, so any one row per visit_id will do.
    return clean_visit_rows(first_rows(named_visits(raw), "visit_id", F.col("visit_id")))


def named_visits(raw: DataFrame) -> DataFrame:
    """The visit export under its current column names."""
    if "visit_shift_id" not in map(str.lower, raw.columns):
        raw = raw.withColumnsRenamed(VISIT_HEADERS)
    raw = raw.withColumnsRenamed({name: name for name in VISIT_REQUIRED})  # headers may differ in case
    require_columns(raw, VISIT_REQUIRED, "visits")
    return raw


def clean_visit_rows(raw: DataFrame) -> DataFrame:
    """Every row of ``named_visits`` cleaned, repeated rows included.

    IDs are canonicalised, member text trimmed, the funding scheme trimmed and
    lower-cased, a missing price becomes 0 and hours stay nullable. Columns the
    rules do not touch pass through unchanged.
    """
    derived = {
        "shift_id": clean_id("visit_shift_id"),
        "helper_id": clean_id("helper_id"),
        "membership_uuid": clean_text("membership_uuid"),
        "membership_community_name": clean_text("membership_community_name"),
        "scheme": lower_trim("membership_funding_scheme"),
        "price": F.coalesce(F.col("visit_projected_price"), F.lit(0.0)),
        "actual_hours": F.col("actual_visit_hours"),
        "projected_hours": F.col("projected_visit_hours"),
    }
    if "membership_custom_funding_scheme_name" in raw.columns:
        derived["custom_scheme"] = clean_text("membership_custom_funding_scheme_name")
    if "membership_id" in raw.columns:
        derived["membership_key"] = clean_text("membership_id")
    return raw.withColumns(derived)


def with_exported_columns(figures: DataFrame, added: list[str], raw: DataFrame) -> DataFrame:
    """The visits of ``figures`` (one row each): every exported and cleaned column, and those named in ``added``.

    Whole rows, notes included, are sent once: they meet the finished figures by
    visit, and repeated rows are dropped in the same place.
    """
    # As a field, a missing visit ID equals another missing one.
    visit = F.struct("visit_id").alias("_visit")
    joined = named_visits(raw).select("*", visit).join(figures.select(visit, F.struct(*added).alias("_figures")), "_visit")
    cleaned = clean_visit_rows(first_rows(joined, "_visit", F.col("_visit")))
    return cleaned.drop("_visit", *added).select("*", "_figures.*").drop("_figures")


def visits_ingest(raw: DataFrame) -> DataFrame:
    """The clean visit table: one row per visit that names a shift."""
    return clean_visits(raw).filter(F.col("shift_id").isNotNull()).select(*VISITS_INGEST_COLUMNS)


def land_visits(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the clean and quarantined visit tables; overwriting makes a rerun idempotent.

    Returns the counts of rows read, repeated rows removed and visits quarantined.
    """
    cleaned = clean_visits(raw).select(*VISITS_INGEST_COLUMNS)
    (cleaned.filter(F.col("shift_id").isNotNull())
     .write.mode("overwrite").parquet(f"{out_dir}/visits_clean"))
    (cleaned.filter(F.col("shift_id").isNull())
     .write.mode("overwrite").parquet(f"{out_dir}/visits_quarantine"))
    counts = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                     F.count_distinct("visit_id").alias("visits")).first()
    quarantined = spark.read.parquet(f"{out_dir}/visits_quarantine").count()
    return {
        "rows_read": counts["rows_read"],
        "repeated_rows": counts["rows_read"] - counts["visits"],
        "quarantined": quarantined,
    }


COST_LINE_COLUMNS = (
    "shift_cost_line_id", "shift_id", "helper_id", "rule_name", "rate_value", "units",
    "shift_cost_line_amount", "row_cost", "shift_updated_at",
)


def latest_versions(raw: DataFrame) -> DataFrame:
    """The latest version of every cost line; identical repeated rows count once.

    A line whose versions all lack their time keeps its ID alone.
    """
    latest = first_rows(raw, "shift_cost_line_id", F.desc_nulls_last("shift_updated_at"))
    dated = F.col("shift_updated_at").isNotNull()
    return latest.select("shift_cost_line_id", *(
        F.when(dated, F.col(c)).alias(c) for c in raw.columns if c != "shift_cost_line_id"))


def derive_cost_fields(lines: DataFrame) -> DataFrame:
    """Clean IDs, parse the currency rate and compute line cost = amount x units."""
    return lines.withColumns({
        "raw_shift_id": F.col("shift_id"),
        "shift_id": clean_id("shift_id"),
        "helper_id": clean_id("helper_id"),
        "rate_value": parse_currency("rate"),
        "row_cost": F.coalesce(F.col("shift_cost_line_amount"), F.lit(0.0))
        * F.coalesce(F.col("units"), F.lit(0.0)),
    })


def current_cost_lines(raw: DataFrame) -> DataFrame:
    """All columns of each current cost line, with cleaned IDs, rate and line cost."""
    require_columns(raw, ("shift_cost_line_id", "shift_id", "shift_updated_at"), "shift_costs")
    return derive_cost_fields(latest_versions(raw))


def cost_lines_upsert(raw: DataFrame) -> DataFrame:
    """The current cost-line table in its published columns."""
    return current_cost_lines(raw).select(*COST_LINE_COLUMNS)


def merge_cost_lines(spark: SparkSession, table_root: str, batch: DataFrame) -> dict[str, int]:
    """Upsert a batch of raw cost-line rows into the versioned current table.

    The current table lives in ``table_root/version=N``; the merge writes
    version N+1 from the latest version of every line across the old table and
    the batch, so merging a batch twice changes nothing and a stopped merge
    leaves the previous version in force. Returns the number of lines and of
    superseded versions seen.
    """
    previous, version = read_latest_version(spark, table_root)
    incoming = batch.select(*sorted(batch.columns))
    if previous is not None:
        incoming = incoming.unionByName(previous.select(*sorted(batch.columns)))
    # Identical versions (repeats, or a batch merged again) collapse here.
    versions = incoming.dropDuplicates(["shift_cost_line_id", "shift_updated_at"])
    merged = latest_versions(versions)
    target = f"{table_root}/version={version + 1}"
    merged.write.mode("overwrite").parquet(target)
    lines = spark.read.parquet(target).count()
    return {"version": version + 1, "lines": lines,
            "superseded": versions.count() - lines}


def read_current_cost_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """The current cost-line table maintained by ``merge_cost_lines``."""
    latest, _ = read_latest_version(spark, table_root)
    if latest is None:
        raise FileNotFoundError(f"no committed cost-line table under {table_root}")
    return cost_lines_upsert(latest)


def export_duplicates_audit(visits_raw: DataFrame, costs_raw: DataFrame) -> DataFrame:
    """Repeated export rows and superseded cost-line versions per table.

    Each table is grouped once by its key and a hash of the whole row, which gives
    the distinct rows and their multiplicity in one narrow shuffle.
    """
    def whole_row(df: DataFrame) -> F.Column:
        # The hash skips nulls, so it also gets where they are.
        return F.xxhash64(*df.columns, F.array(*(F.isnull(c) for c in df.columns))).alias("_row")

    v = (visits_raw.groupBy("visit_id", whole_row(visits_raw)).agg(F.count(F.lit(1)).alias("_n"))
         .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
              F.count_distinct("visit_id").alias("distinct_keys")))
    visits_row = v.select(
        F.lit("visits").alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
        "distinct_keys", (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.lit(0).cast("bigint").alias("superseded"))
    c = (costs_raw.groupBy("shift_cost_line_id", "shift_updated_at", whole_row(costs_raw)).agg(F.count(F.lit(1)).alias("_n"))
         .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
              F.count_distinct("shift_cost_line_id").alias("distinct_keys"),
              F.count_distinct("shift_cost_line_id", "shift_updated_at").alias("versions")))
    costs_row = c.select(
        F.lit("shift_costs").alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
        "distinct_keys", (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        (F.col("versions") - F.col("distinct_keys")).cast("bigint").alias("superseded"))
    return visits_row.unionByName(costs_row)
