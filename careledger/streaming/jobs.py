"""Structured Streaming versions of the stateless jobs, and the incremental shift feed.

Claim expansion, invoice classification and cost-line flagging keep no state,
so they run as plain streaming projections into a Parquet file sink. The
sink and the checkpoint together give exactly-once output: a restarted query
resumes from its last committed batch and never writes a batch twice.

Sources are folders of landed Parquet files; ``max_files_per_trigger`` sets
how many files make one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careledger.functions.rules import pay_rule_flags
from careledger.operators.claims import CLAIMS_EXPORT_COLUMNS, expand_claims
from careledger.operators.transactions import INVOICE_ACCOUNT_COLUMNS, invoice_line_accounts
from careledger.sources.storage import is_dir
from careledger.sources.tables import table_path


def stream_source(spark: SparkSession, base_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed files of table ``name`` under ``base_dir``.

    The table is found where batch reports find it. A single file among other
    tables is picked by a file-name filter.
    """
    path = table_path(spark, base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if not is_dir(spark, path):
        path, single = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", single)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_sink(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                available_now: bool = True, timeout_s: float | None = None) -> StreamingQuery:
    """Append ``stream`` to a Parquet sink with a checkpoint; wait when ``available_now``."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="5 seconds")
    started = query.start()
    if available_now and started.awaitTermination(timeout_s) is False:
        started.stop()
        raise TimeoutError(f"the stream did not finish in {timeout_s} seconds; its sink is incomplete")
    return started


def claims_stream(lines: DataFrame, allow_truncated: bool = False) -> DataFrame:
    """Expanded claims of a stream of raw DVA claim lines (same rules as the batch export)."""
    return expand_claims(lines, allow_truncated).select(*CLAIMS_EXPORT_COLUMNS)


def transactions_stream(lines: DataFrame) -> DataFrame:
    """Revenue account and signed amount of a stream of invoice lines."""
    return invoice_line_accounts(lines).select(*INVOICE_ACCOUNT_COLUMNS)


COST_LINE_FLAG_COLUMNS = {
    "is_allowance": "has_allowance",
    "is_travel_allowance": "has_travel_allowance",
    "is_vehicle": "has_vehicle_cost_lines",
    "is_overtime": "has_overtime",
    "is_weekend": "is_weekend",
    "is_public_holiday": "is_public_holiday",
    "is_night": "is_night",
}


def cost_line_flags_stream(lines: DataFrame) -> DataFrame:
    """Line cost and pay-rule flags of every arriving cost-line row, versions and repeats included."""
    flags = pay_rule_flags("rule_name")
    row_cost = (F.coalesce(F.col("shift_cost_line_amount"), F.lit(0.0))
                * F.coalesce(F.col("units"), F.lit(0.0)))
    return lines.select("shift_cost_line_id", "shift_updated_at", row_cost.alias("row_cost"),
                        *[flags[src].alias(out) for out, src in COST_LINE_FLAG_COLUMNS.items()])
