"""DVA claim expansion: one claim line naming several visits becomes one row per visit.

The charge of a multi-visit line is split to the cent so the parts always sum
to the charged amount. The expansion is a generator in the scan's stage: no
shuffle, no Python, and stateless, so the same function serves a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.claims_text import claim_amount_cents, claim_visit_ids, split_cents
from careledger.sources.exports import read_export_csv

CLAIMS_EXPORT_COLUMNS = ("claim_line_id", "position", "visit_id", "amount", "source_file")


def expand_claims(lines: DataFrame, allow_truncated: bool = False,
                  description_col: str = "description",
                  amount_col: str = "charge_amount", ids_as_text: bool = False) -> DataFrame:
    """One row per (claim line, position): the visit named there and its share of the charge.

    A line naming no visit, or whose list ends in ``...`` (unless
    ``allow_truncated``), gives one row with a null visit and the whole amount.
    A line with an unreadable amount gives one row per visit with a null amount.
    ``ids_as_text`` keeps the digits of visit IDs as written, however long they are.
    """
    ids, truncated = claim_visit_ids(F.col(description_col), ids_as_text)
    cents = claim_amount_cents(F.col(amount_col))
    unresolved = (F.size(ids) == 0) | (truncated if not allow_truncated else F.lit(False))
    prepared = lines.withColumns({
        "_ids": F.when(unresolved, F.array(F.lit(None).cast("string" if ids_as_text else "bigint"))).otherwise(ids),
        "_cents": cents,
    })
    exploded = prepared.select("*", F.posexplode("_ids").alias("position", "visit_id"))
    n = F.size("_ids")
    share = split_cents(F.col("_cents"), n, F.col("position"))
    amount = (share.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")
    out = exploded.withColumns({
        "position": F.col("position").cast("int"),
        "amount": amount,
    })
    keep = [c for c in lines.columns if c not in ("position", "visit_id", "amount")]
    named = [c for c in CLAIMS_EXPORT_COLUMNS if c in out.columns]
    return out.select(*named, *[c for c in keep if c not in named])


def claims_export(lines: DataFrame, allow_truncated: bool = False) -> DataFrame:
    """The expanded claim table in its published columns."""
    return expand_claims(lines, allow_truncated).select(*CLAIMS_EXPORT_COLUMNS)


def read_claim_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every monthly claim CSV in ``folder``, either suffix case, with its file name.

    Files are read as text columns aligned by header name; ``source_file`` is
    the file's name.
    """
    return read_export_csv(spark, folder, with_file_name=True)


def write_claims_export(expanded: DataFrame, out_dir: str) -> None:
    """Write the expanded claims partitioned by source file.

    Dynamic partition overwrite replaces only the files present in this run, so
    a rerun after a stop rewrites a file's rows instead of adding them twice.
    """
    (expanded.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(out_dir))


def claim_expansion_stats(expanded: DataFrame) -> DataFrame:
    """Claim lines read and rows written per source file, plus an overall row."""
    per_line = expanded.groupBy("claim_line_id", "source_file").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("visit_id").isNull()).alias("unresolved"))
    stats = per_line.rollup("source_file").agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.sum("rows_out").cast("bigint").alias("rows_out"),
        F.sum("unresolved").cast("bigint").alias("unresolved"))
    # Source files are never null, so the rollup's null key is the overall row.
    return stats.select("source_file", "lines_in", "rows_out", "unresolved")


def orphan_claims(expanded: DataFrame, visits_raw: DataFrame) -> DataFrame:
    """Expanded claim rows naming a visit that the visit export does not hold."""
    known = visits_raw.select("visit_id")
    named = expanded.filter(F.col("visit_id").isNotNull())
    return named.join(known, "visit_id", "left_anti").select(*CLAIMS_EXPORT_COLUMNS)
