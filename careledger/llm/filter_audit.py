"""How quality filters interact: what each removes at its place in every order.

A document is reduced to a mask of the filters that it fails, so the whole table
shrinks to one cell per part and mask (at most 32 for five filters). Who survives
a set of filters is found for all 32 sets by a Gray-code walk: each step switches
one filter on or off, counts up or down in how many active filters each cell
fails, and moves the cells that leave or reach zero. Every order of the filters
is a path through these 32 states; what a step removes is the difference of two.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import UPPER, let, split_words, stored, whole_text

FILTERS = "ABCDE"
NO_ID = 2 ** 63 - 1
_MEASURES = ("n", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Mask of the filters A to D that a text fails.

    A (bit 0): under 100 words. B (1): under 80% of the words are different.
    C (2): over 10% of the characters are capitals A-Z. D (3): a character of ``#$%&*|``.
    """
    def by_words(words: Column) -> Column:
        few = (F.size(words) < 100).cast("int")
        return few + 2 * (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).cast("int")

    length = F.length(text)
    capitals = length - F.length(F.translate(text, UPPER, ""))
    return (let(split_words(text), by_words) + 4 * (100 * capitals.cast("long") > 10 * length).cast("int")
            + 8 * text.rlike("[#$%&*|]").cast("int"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` (language) and ``mask`` of failed filters: documents ``n``, ``good`` and ``toxic`` ones.

    Filter E (bit 4) fails a text that also stands under a smaller ``doc_id``.
    """
    text = whole_text(docs)
    # One row per document, so neither a common text nor a repeated id is a hot key below.
    rows = stored(docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.unhex(F.md5(text)).alias("digest"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text_failures(text).alias("mask"))
        .groupBy("id", "digest", "part", "mask").agg(F.count("*").alias("n")), "failures")
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    judged = rows.join(firsts, ["digest", "id"], "left").join(marks, "id", "left")
    mask = F.col("mask") + F.when(F.col("first"), 0).otherwise(16)
    return judged.groupBy("part", mask.alias("mask")).agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Totals of the rows of ``cells`` (by mask) that fail none of the active filters, for every set of these."""
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)
    kept = np.zeros_like(cells)
    alive, active = cells.sum(axis=0), 0
    kept[0] = alive
    for step in range(1, len(cells)):
        toggled = step & -step
        active ^= toggled
        hit = (masks & toggled) > 0
        if active & toggled:
            alive = alive - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            alive = alive + cells[hit & (failing == 0)].sum(axis=0)
        kept[active] = alive
    return kept


def order_report(cells: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """A row per order of the filters and step; ``cells`` has the measures (columns) of each mask (row)."""
    kept = survivors(cells)
    orders = np.array(list(itertools.permutations(range(len(filters)))))
    after = np.cumsum(1 << orders, axis=1)
    before, which = (after - (1 << orders)).ravel(), orders.ravel()
    after = after.ravel()
    removed = kept[before] - kept[after]
    masks = np.arange(len(cells))
    fails = np.array([cells[masks >> f & 1 == 1, 0].sum() for f in range(len(filters))])
    credit = np.array([removed[which == f, 0].sum() for f in range(len(filters))])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), math.factorial(len(filters))),
        "kept": kept[after, 0], "removed": removed[:, 0], "redundant": fails[which] - removed[:, 0],
        "unique_fails": cells[1 << which, 0], "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
        "shapley": credit[which]})


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, found in zip(batch["part"], batch["cells"]):
            cells = np.zeros((1 << len(FILTERS), len(_MEASURES)), np.int64)
            for cell in found:
                cells[cell["mask"]] = [cell[m] for m in _MEASURES]
            report = order_report(cells)
            report.insert(0, "part", part)
            yield report


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``part``, order of the five filters and step: what the step keeps, removes and loses.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``, ``quality`` and ``toxic``;
    other columns are ignored. A null text counts as empty and a null language as the
    part ``''``. Repeated rows all count and aren't copies of each other; rows without
    a ``doc_id`` come after all others and have no labels; repeated labels count if
    any says so. An empty table has no part and gives no rows.
    """
    cells = failure_cells(docs, labels)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *_MEASURES)).alias("cells"))  # 32 at most
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return parts.mapInPandas(_report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))
