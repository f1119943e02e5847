"""Joining per-key tables onto visit-grain tables without a hot-key task.

Member, helper and profile tables hold one row per key, but the visit side of
such a join is skewed: one client account (a group residence) holds a large
share of all visits. Joins carry no hints. Spark measures the per-key side: a
small one is broadcast, a large one is shuffled and the partition of a skewed
key is split (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach(big: DataFrame, per_key: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a per-key table derived from large inputs onto ``big``.

    Sides are reduced to one row per key before this join (revenue and hours
    of a member are joined to each other first), so ``big`` meets each key
    once; broadcast or skew splitting is chosen at run time from the measured
    size of ``per_key``.
    """
    return big.join(per_key, on, how)
