"""CRM deal records landed as API response pages, flattened to one table.

Each page body is a JSON object with a ``data`` array of up to 200 deal
records. Pages are parsed with a declared schema (no inference pass over the
data), exploded to one row per record and flattened to ``parent__child``
columns; tag arrays stay whole and are written as JSON text for CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careledger.functions.json_fields import flatten_records

_REF = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.StringType()),
                     T.StructField("email", T.StringType())])

DEAL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("Deal_Name", T.StringType()),
    T.StructField("Owner", _REF),
    T.StructField("Account_Name", T.StructType([T.StructField("name", T.StringType()),
                                                T.StructField("id", T.StringType())])),
    T.StructField("Stage", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Closing_Date", T.StringType()),
    T.StructField("Tag", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                   T.StructField("id", T.StringType())]))),
    T.StructField("$approval", T.StructType([
        T.StructField("delegate", T.BooleanType()), T.StructField("approve", T.BooleanType()),
        T.StructField("reject", T.BooleanType()), T.StructField("resubmit", T.BooleanType())])),
    T.StructField("Description", T.StringType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(DEAL_SCHEMA)),
    T.StructField("info", T.StructType([
        T.StructField("per_page", T.LongType()), T.StructField("page", T.LongType()),
        T.StructField("more_records", T.BooleanType())])),
])


def page_records(pages: DataFrame, fields: list[str] | None = None,
                 schema: T.StructType = PAGE_SCHEMA) -> DataFrame:
    """One row per record across all pages, optionally keeping only ``fields``."""
    parsed = pages.select("page_no", F.from_json("body", schema).alias("_p"))
    records = parsed.select("page_no", F.posexplode("_p.data").alias("record_index", "_r"))
    out = records.select("page_no", "record_index", "_r.*")
    if fields:
        keep = ["id"] + [f for f in fields if f != "id"]
        out = out.select("page_no", "record_index", *[F.col(f"`{f}`") for f in keep])
    return out


def records_export(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Flat deal table: ``id`` first, nested objects as ``parent__child`` columns."""
    records = page_records(pages, fields).drop("page_no", "record_index")
    return flatten_records(records)


def for_csv(flat: DataFrame) -> DataFrame:
    """Arrays as JSON text so that the flat table can be written as CSV."""
    return flat.select(*[F.to_json(F.col(f"`{f.name}`")).alias(f.name)
                         if isinstance(f.dataType, (T.ArrayType, T.MapType)) else F.col(f"`{f.name}`")
                         for f in flat.schema.fields])
