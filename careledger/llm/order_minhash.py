"""Order MinHash: document fingerprints that follow the edit distance.

The elements of a text are its k-mers, each numbered by how often it has
occurred before. For each of ``SLOTS`` random orders the ``PICKS`` smallest
elements are taken, put back into the order of the text, and hashed together.
Two texts share a slot if the same k-mers come in the same order in both, so
moved passages lower the likeness, unlike with plain MinHash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import whole_text

KMER = 8
SLOTS = 64  # a likeness of 0.25 has a standard error of 0.054
PICKS = 2
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_ORDERS = np.random.default_rng(20).integers(0, 1 << 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)
_AT_ONCE = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def _elements(text: str) -> np.ndarray:
    """A hash for each k-mer and its occurrence number, in the order of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    width = 1
    hashes = codes
    while width < KMER:  # from pairs to runs of four and eight
        power = np.uint64(pow(_BASE, width, 1 << 64))
        hashes = hashes[:-width] * power + hashes[width:] if len(hashes) > width else hashes.sum(keepdims=True) * power
        width *= 2
    hashes = _mixed(hashes)
    # Sorting by hash and place at once brings repeats together in text order.
    bits = np.uint64(len(hashes).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    places, kmers = (order & low).astype(np.int64), order & ~low
    first = np.r_[True, kmers[1:] != kmers[:-1]]
    if first.all():
        return hashes
    ranks = np.arange(len(kmers))
    number = np.empty(len(kmers), np.uint64)
    number[places] = ranks - np.maximum.accumulate(np.where(first, ranks, 0))
    return np.where(number > 0, _mixed(hashes + number * np.uint64(_BASE)), hashes)


def signature(text: str | None) -> np.ndarray:
    """One 32-bit value per slot; all zero for an empty text."""
    if not text:
        return np.zeros(SLOTS, np.uint32)
    found = _elements(text)
    picks = min(PICKS, len(found))
    places, values = np.empty((SLOTS, 0), np.int64), np.empty((SLOTS, 0), np.uint64)
    rows = np.arange(SLOTS)[:, None]
    for at in range(0, len(found), _AT_ONCE):  # bounds the memory of a very long text
        part = found[at:at + _AT_ONCE] * _ORDERS[:, None]
        for _ in range(min(picks, part.shape[1])):
            least = part.argmin(axis=1)[:, None]
            places, values = np.hstack([places, least + at]), np.hstack([values, part[rows, least]])
            part[rows, least] = np.uint64(2 ** 64 - 1)
    chosen = np.argsort(values, axis=1, kind="stable")[:, :picks]
    places = np.sort(places[rows, chosen], axis=1)
    out = np.zeros(SLOTS, np.uint64)
    for column in range(picks):
        out = _mixed(out * np.uint64(31) + found[places[:, column]])
    return np.maximum(out >> np.uint64(32), 1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots."""
    return float(np.mean(a == b))


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``other`` (or all)."""
    cut = len(text) // 3
    return text[:len(text) - cut] + other[:cut]


def neighbours(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt into parts by ``doc_id``, each sorted in descending order.

    Adds ``_part`` and ``_extra``. The first row of each part also comes, marked as extra,
    at the end of the part before it, so every row but the last is followed by its next one.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = parts or 4 * tasks  # several small parts a task even out
    key = F.coalesce("doc_id", F.lit(-2 ** 63))
    cuts = docs.select(F.percentile_approx(key, [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    part = F.lit(len(cuts)) - F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c >= key)) if cuts else F.lit(0)
    part = F.lit(len(cuts)) - part if cuts else part
    dealt = docs.withColumn("_part", part)
    tops = {r["_part"]: r["top"] for r in dealt.groupBy("_part").agg(F.max(key).alias("top")).collect()}
    order = sorted(tops)
    # Extra copies: the top row of each part for the part before; the very first row also closes the last part.
    follow = F.create_map(*(F.lit(x) for i, p in enumerate(order) for x in (tops[p], order[i - 1]))) if order else None
    target = F.get(F.array(follow[key]), F.lit(0)) if order else F.lit(None).cast("int")
    copies = F.array_compact(F.array(F.struct(F.col("_part").alias("part"), F.lit(False).alias("extra")),
                                     F.when(target.isNotNull(), F.struct(target.alias("part"), F.lit(True).alias("extra")))))
    out = dealt.withColumn("_copy", F.explode(copies)).withColumns(
        {"_part": F.col("_copy.part"), "_extra": F.col("_copy.extra")}).drop("_copy")
    return out.repartition(tasks, "_part").sortWithinPartitions(
        "_part", "_extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None  # the row before, which waits for its next document
    for batch in batches:
        out = []
        for doc_id, text, part, extra in zip(batch["doc_id"], batch["text"], batch["_part"], batch["_extra"]):
            mark = signature(text)
            if held is not None and held[2] == part and not held[4]:
                before, old, _, old_mark, _ = held
                changed = edited(old, text)
                changed_mark = signature(changed)
                out.append((before, old, changed, old_mark.tobytes(), changed_mark.tobytes(),
                            likeness(old_mark, changed_mark), likeness(old_mark, mark)))
            held = (doc_id, text, part, mark, extra)
        yield pd.DataFrame(out, columns=["doc_id", "text", "edited", "mark", "edited_mark", "near_edited", "near_next"]
                           ).astype({"doc_id": "Int64"})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    The next document has the next smaller ``doc_id``; after the last comes the
    first. Documents without a ``doc_id`` come last, equal ids in a fixed order
    of their texts. A null text is empty, and a document alone follows itself.
    """
    rows = neighbours(docs.select(F.col("doc_id").cast("long"), whole_text(docs).alias("text")))
    return rows.mapInPandas(_compare, "doc_id long, text string, edited string, mark binary, edited_mark binary, "
                                      "near_edited double, near_next double")
