"""Connected components of a graph held as an edge table.

Alternates two star operations (each node links its larger neighbours, then its
smaller ones, to the smallest node it knows) until the edges stop changing.
Every round is joins and minima; no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import stored


def _least(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node with an edge.

    ``edges`` has two columns of one orderable type. Self-links and repeats are
    allowed, rows with a null end are ignored; no edges give no rows.
    """
    a, b = edges.columns
    e = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
               .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(),
               "edges")
    state = _state(e)
    while state[0]:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.filter("v > u").join(_least(both), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _least(large)
        small = (large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        new = stored(small, "edges")
        before, state, e = state, _state(new), new
        if state == before:
            break
    return (e.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
