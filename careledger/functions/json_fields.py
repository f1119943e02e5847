"""JSON payload fields: client coordinates and flattened CRM records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careledger.functions.numbers import to_number
from careledger.functions.text import _col

# Coordinates are read as text so that JSON numbers and numeric strings both parse.
PROFILE_SCHEMA = T.StructType([
    T.StructField("profile", T.StructType([
        T.StructField("lonlat", T.StructType([
            T.StructField("latitude", T.StringType()),
            T.StructField("longitude", T.StringType()),
        ])),
    ])),
])


def profile_coordinates(payload: Column | str) -> tuple[Column, Column]:
    """``(latitude, longitude)`` of a profile payload; one bad value nulls both."""
    parsed = F.from_json(_col(payload), PROFILE_SCHEMA, {"mode": "PERMISSIVE"})
    lat = to_number(parsed["profile"]["lonlat"]["latitude"])
    lon = to_number(parsed["profile"]["lonlat"]["longitude"])
    both = lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)


def flatten_columns(schema: T.StructType, prefix: tuple = (), sep: str = "__") -> list[tuple[str, Column]]:
    """``(name, column)`` per leaf of nested structs, named ``parent__child``; arrays stay whole."""
    out: list[tuple[str, Column]] = []
    for fld in schema.fields:
        path = prefix + (fld.name,)
        if isinstance(fld.dataType, T.StructType):
            out.extend(flatten_columns(fld.dataType, path, sep))
        else:
            col = F.col(".".join(f"`{p}`" for p in path))
            out.append((sep.join(path), col))
    return out


def flatten_records(records: DataFrame, id_col: str = "id") -> DataFrame:
    """Flatten nested record objects to ``a__b`` columns, with ``id_col`` first."""
    leaves = flatten_columns(records.schema)
    ordered = [x for x in leaves if x[0] == id_col] + [x for x in leaves if x[0] != id_col]
    return records.select(*[c.alias(n) for n, c in ordered])
