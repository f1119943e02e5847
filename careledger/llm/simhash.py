"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A fingerprint has one bit per bit of the shingle hash: 1 if set in over half of
the document's shingles. To find all fingerprints within ``max_bits`` of each
other, the bit positions are dealt into parts. If part i may differ in t_i bits
and the (t_i + 1) sum to ``max_bits + 1``, two fingerprints within the limit
are within t_i in at least one part. Which bits go together follows from their
correlation, and the thresholds from the number of candidate pairs expected,
both taken from counts over all fingerprints. Each part yields keys under which
close fingerprints meet; those that meet are compared.

Exact copies share a fingerprint and are searched as one row. Within a key a
spanning set of links is returned, never all pairs: a fingerprint that is
already linked isn't compared again.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.components import connected_components
from careledger.llm.tables import LOWER, UPPER, stored, whole_text

BITS = 64
HASH_SEED = 42
# Keys with up to so many fingerprints are compared together, larger ones one key at a time.
SMALL_GROUP = 16
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; 0 if it has no word.

    Shingles are runs of ``shingle_words`` words joined by a space, repeats
    included, A-Z in lower case; a shorter text is one shingle.
    """
    words = _WORD.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda a, n: a + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest, seed = xxhash.xxh64_digest, HASH_SEED
    hashes = b"".join([digest(line[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1:])]
                      or [digest(line, seed)])
    n = len(hashes) // 8
    table = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 255 << 8):  # bounds the memory of a very long text
        bits = np.unpackbits(table[at:at + (255 << 8)], axis=1).view(np.uint64)
        # Up to 255 shingles add up within the bytes of eight 64-bit numbers.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp``, the fingerprint as a signed 64-bit number, one row per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(fps.view(np.int64))],
                                             ["doc_id", "text_hash", "fp"])

    text = whole_text(docs)
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
            .mapInArrow(run, "doc_id long, text_hash long, fp long"))


# How to search -------------------------------------------------------------
def bit_counts(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Rows of ``fps`` and, for each two bits, how many rows have both set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy(np.int64)).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        if n:
            yield pd.DataFrame({"k": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n).astype(np.int64)})

    rows = fps.select("fp").mapInPandas(run, "k int, n long").groupBy("k").agg(F.sum("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for k, n in rows:
        flat[k] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def _bits(fps: np.ndarray) -> np.ndarray:
    """One row of 64 bits per fingerprint; column j is the bit of value 2**j."""
    return np.unpackbits(np.ascontiguousarray(fps).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bit positions in ``parts`` groups of nearly equal size, correlated bits together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    near = np.abs((both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(near, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        rest = sorted(left)
        group = [max(rest, key=lambda j: near[j, rest].sum())]
        left.discard(group[0])
        for _ in range((len(rest) - 1) // (parts - k)):
            group.append(max(sorted(left), key=lambda j: near[j, group].sum()))
            left.discard(group[-1])
        groups.append(group)
    return groups


def close_share(n: int, both: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Expected share of pairs that differ in at most 0, 1 ... ``most`` bits of a group.

    Bits are taken as a chain: each depends on the one before as the counts say.
    """
    p = np.diag(both) / max(n, 1)
    agree = p ** 2 + (1 - p) ** 2
    state = np.zeros((2, most + 1))  # last bit equal or not, bits that differ so far
    state[1, 0] = agree[group[0]]
    state[0, 1:2] = 1 - agree[group[0]]
    for i, j in itertools.pairwise(group):
        pij = both[i, j] / max(n, 1)
        cells = np.array([pij, p[i] - pij, p[j] - pij, 1 - p[i] - p[j] + pij])
        same = float((cells ** 2).sum())
        stay = min(1.0, same / max(agree[i], 1e-12))
        turn = min(1.0, max(0.0, agree[j] - same) / max(1 - agree[i], 1e-12))
        equal = state[1] * stay + state[0] * turn
        other = state[1] * (1 - stay) + state[0] * (1 - turn)
        state = np.stack([np.concatenate([[0], other[:-1]]), equal])
    return np.cumsum(state.sum(axis=0))


def plan_search(n: int, both: np.ndarray, max_bits: int,
                key_cost: float = 1.0, pair_cost: float = 0.002) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, at the least expected cost.

    ``key_cost`` is the work of dealing out one key, ``pair_cost`` that of
    comparing two fingerprints. Parts left out have threshold -1.
    """
    best, plan = float("inf"), []
    for parts in range(min(2, max_bits + 1), max_bits + 3):
        groups = group_bits(n, both, parts)
        costs = []
        for g in groups:
            share = close_share(n, both, g, max_bits)
            keys = [math.comb(len(g), t) for t in range(min(max_bits + 1, len(g)))]
            costs.append([0.0] + [max(n, 1) * k * key_cost + share[t] * n * n / 2 * pair_cost
                                  for t, k in enumerate(keys)])
        # reached[s]: least cost so far with the (t + 1) summing to s, and the choices
        reached: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for cost in costs:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for s, (c, chosen) in reached.items():
                for t1, more in enumerate(cost):
                    if s + t1 <= max_bits + 1 and c + more < step.get(s + t1, (float("inf"),))[0]:
                        step[s + t1] = (c + more, (*chosen, t1 - 1))
            reached = step
        cost, chosen = reached[max_bits + 1]
        if cost < best:
            best, plan = cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]
    return plan


def key_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """The bit masks under which close fingerprints agree: each part without any t of its bits."""
    masks = []
    for group, t in plan:
        for out in itertools.combinations(group, t):
            masks.append(sum(1 << j for j in group if j not in out))
    return masks


# Probing and verifying -----------------------------------------------------
def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (positions) that join all values connected by steps of at most ``max_bits`` bits."""
    links, left = [], np.arange(len(values))
    if len(values) <= 4096:  # most have no partner, which one comparison of all shows
        left = np.flatnonzero((np.bitwise_count(values[:, None] ^ values) <= max_bits).sum(axis=1) > 1)
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
            found = left[near]
            links += [(at, x) for x in found]
            front += list(found)
            left = left[~near]
    return links


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among the rows of each key; the rows arrive sorted by ``mask`` and ``key``."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        rows = pd.concat([x for x in (rest, batch) if x is not None]) if rest is not None or batch is not None else None
        if rows is None or not len(rows):
            continue
        mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
        fps = rows["fp"].to_numpy(np.int64).view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        if batch is not None:  # the last key may go on in the next batch
            rest = rows.iloc[starts[-1]:]
            fps, starts = fps[:starts[-1]], starts[:-1]
        if not len(starts):
            continue
        sizes = np.diff(np.r_[starts, len(fps)])
        u, v = [fps[:0]], [fps[:0]]
        # Small groups: compare each row with the one k places on, all groups at once.
        small = np.repeat(sizes <= SMALL_GROUP, sizes)
        group = np.repeat(np.arange(len(sizes)), sizes)
        for k in range(1, min(SMALL_GROUP, sizes.max())):
            near = (small[:-k] & (group[k:] == group[:-k])
                    & (np.bitwise_count(fps[k:] ^ fps[:-k]) <= max_bits))
            u.append(fps[:-k][near])
            v.append(fps[k:][near])
        for at in np.flatnonzero(sizes > SMALL_GROUP):
            own = fps[starts[at]:starts[at] + sizes[at]]
            pairs = np.array(spanning_links(own, max_bits), np.int64).reshape(-1, 2)
            u.append(own[pairs[:, 0]])
            v.append(own[pairs[:, 1]])
        yield pd.DataFrame({"u": np.concatenate(u).view(np.int64), "v": np.concatenate(v).view(np.int64)})


def near_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect all distinct ``fp`` within ``max_bits`` bits of each other."""
    n, both = bit_counts(fps)
    masks = key_masks(plan_search(n, both, max_bits))
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fps.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in signed)))
                       .alias("mask", "key"))
    return linked_under_keys(keyed, max_bits)


def linked_under_keys(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect all ``fp`` within ``max_bits`` bits that share a ``key`` of one ``mask``."""
    dealt = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return dealt.mapInPandas(lambda it: _links(it, max_bits), "u long, v long").distinct()


def _with_least(marked: DataFrame, place: Column, max_bits: int) -> DataFrame:
    """``marked`` with ``least``, the smallest ``place`` among the documents of each row's near-duplicate group."""
    distinct = stored(marked.groupBy("fp").agg(F.min(place).alias("first")), "fingerprints")
    parts = connected_components(near_fingerprints(distinct, max_bits))
    named = (distinct.join(parts, distinct["fp"] == parts["node"])
             .select("fp", "component", "first"))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    linked = named.join(least, "component").select("fp", "least")
    classes = (distinct.join(linked, "fp", "left")
               .select("fp", F.coalesce("least", "first").alias("least")))
    return marked.join(classes, "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links. A
    null text counts as empty, empty texts share fingerprint 0, repeated rows
    each give a row, and a null ``doc_id`` never names a component that has
    another. An empty table gives no rows; other columns are ignored.
    """
    marked = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    return _with_least(marked, F.col("doc_id"), max_bits).select("doc_id", "fp", F.col("least").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each near-duplicate group.

    A document is a ``doc_id`` with its text: different texts stay even if they
    share an id or have none. Within a group those without an id come last.
    """
    marked = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    extra = _with_least(marked, place, max_bits).filter(~place.eqNullSafe(F.col("least"))).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("extra")).distinct()
    # The row travels as one value, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own"), F.xxhash64(whole_text(docs)).alias("hash"))
    left = rows.join(extra, (F.col("hash") == F.col("extra")) & F.col("own").eqNullSafe(F.col("id")), "left_anti")
    return left.dropDuplicates(["own", "hash"]).select("row.*")
