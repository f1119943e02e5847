"""Reference mappings: visit rate to business class, pay rule to ledger account.

Both are small, fixed-size tables maintained by the finance team. They are
validated, de-duplicated (the first row in stored order wins, even when its
value is null) and joined to the big tables as broadcast lookups once their
size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.rules import gl_code, rate_key
from careledger.functions.text import strip_ws
from careledger.sources.tables import ORD, require_columns, with_ordinal

def _first_per_key(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Keep the first stored row per key, whole, even if its values are null."""
    first = df.groupBy(key).agg(F.min_by(F.struct(*values), ORD).alias("_first"))
    return first.select(key, *[F.col(f"_first.{v}").alias(v) for v in values])


def class_map_load(raw: DataFrame) -> DataFrame:
    """Visit-rate key to class: one row per key, first mapping in stored order wins."""
    require_columns(raw, ("visit_rate", "class_name"), "rate_classes")
    keyed = with_ordinal(raw).withColumn("rate_key", rate_key("visit_rate"))
    keyed = keyed.filter(F.col("rate_key").isNotNull())
    return _first_per_key(keyed, "rate_key", ["class_name"])


def rule_map_load(raw: DataFrame) -> DataFrame:
    """Pay-rule key to ledger account and numeric code, first mapping in stored order wins."""
    require_columns(raw, ("rule_name", "gl_account"), "rule_accounts")
    keyed = with_ordinal(raw).withColumn("rule_key", strip_ws("rule_name"))
    keyed = keyed.filter(F.col("rule_key").isNotNull() & (F.col("rule_key") != ""))
    first = _first_per_key(keyed, "rule_key", ["gl_account"])
    return first.withColumn("gl_code", gl_code("gl_account"))


def attach_class(visits: DataFrame, class_map: DataFrame) -> DataFrame:
    """Set ``rate_key``, ``class_name`` and ``mapped`` of visits by their visit rate; earlier values go."""
    lookup = class_map.withColumn("_mapped", F.lit(True))
    keyed = visits.drop("class_name").withColumn("rate_key", rate_key("visit_rate"))
    joined = keyed.join(lookup, "rate_key", "left")
    return joined.withColumn("mapped", F.coalesce(F.col("_mapped"), F.lit(False))).drop("_mapped")


def visit_classes(visits: DataFrame, class_map: DataFrame) -> DataFrame:
    """Each distinct visit's class, and whether its rate has a mapping row at all."""
    return attach_class(visits, class_map).select(
        "visit_id", "visit_rate", "rate_key", "class_name", "mapped")


def workbook_class_map(raw: DataFrame) -> DataFrame:
    """The finance workbook's class lookup: trimmed text key, null and blank keys equal.

    ``45`` does not match ``45.0`` here, and class ``#N/A`` means no class.
    """
    require_columns(raw, ("visit_rate", "class_name"), "rate_classes")
    keyed = with_ordinal(raw).withColumn("wb_key", F.coalesce(strip_ws("visit_rate"), F.lit("")))
    first = _first_per_key(keyed, "wb_key", ["class_name"])
    return first.withColumn(
        "class_name", F.when(F.col("class_name") != "#N/A", F.col("class_name")))


def attach_workbook_class(visits: DataFrame, wb_map: DataFrame) -> DataFrame:
    """Add the workbook ``class_name`` to visits by trimmed visit-rate text."""
    keyed = visits.withColumn("wb_key", F.coalesce(strip_ws("visit_rate"), F.lit("")))
    return keyed.join(wb_map, "wb_key", "left").drop("wb_key")


def workbook_rule_map(raw: DataFrame) -> DataFrame:
    """The workbook's ledger lookup: rule name matched exactly, nulls equal, first row wins."""
    require_columns(raw, ("rule_name", "gl_account"), "rule_accounts")
    keyed = with_ordinal(raw).withColumn("wb_rule", F.col("rule_name"))
    return _first_per_key(keyed, "wb_rule", ["gl_account"])


def attach_workbook_gl(lines: DataFrame, wb_rules: DataFrame) -> DataFrame:
    """Add the workbook ``gl_account`` to cost lines by exact rule name."""
    lookup = wb_rules.withColumnRenamed("gl_account", "wb_gl_account")
    joined = lines.join(lookup, lines["rule_name"].eqNullSafe(lookup["wb_rule"]), "left")
    return joined.drop("wb_rule")


def attach_gl(lines: DataFrame, rule_map: DataFrame) -> DataFrame:
    """Set ``gl_account`` and ``gl_code`` of cost lines by trimmed rule name; earlier values go."""
    keyed = lines.drop("gl_account", "gl_code").withColumn("rule_key", strip_ws("rule_name"))
    return keyed.join(rule_map, "rule_key", "left")


def cost_line_accounts(lines: DataFrame, rule_map: DataFrame) -> DataFrame:
    """Current cost lines with ledger account, code, and whether allocation can use them."""
    with_gl = attach_gl(lines, rule_map)
    return with_gl.select(
        "shift_cost_line_id", "shift_id", "rule_name", "gl_account", "gl_code",
        "rate_value", "row_cost",
        (F.col("shift_id").isNotNull() & F.col("gl_code").isNotNull()
         & (F.col("row_cost") != 0)).alias("allocatable"))
