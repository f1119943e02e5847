"""Documents that share nearly all their word n-grams, by a vertically partitioned join.

All n-grams stand in one global order, rare ones first, and that order is cut into
``FRAGMENTS``. A document becomes one short list per fragment. For two documents
the overlap is counted fragment by fragment, each join on its own, and the sum of
the counts decides whether they are linked; so no task holds whole documents.

Which documents are compared follows in two steps, neither of which pairs up all
members of a group:

1. Equal sets are one set. Each set meets ``LEADERS`` random ones under each of
   ``BANDS`` keys made of its least n-grams in random orders. This joins large
   groups of near copies with a few comparisons per member.
2. Two similar sets share an n-gram among the first few of the global order
   (prefix filtering). So whoever shares one, but isn't in one group yet, is
   compared if size and position leave room for the overlap. This step finds
   every link between groups that the first one missed.

Each set also has ``BITS`` bits, one flipped by each of its n-grams. Two sets
differ in at least as many n-grams as their bits do, so most pairs that aren't
similar are left out before any n-gram is fetched.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.components import connected_components
from careledger.llm.hashing import mixed, run_hashes
from careledger.llm.tables import LOWER, UPPER, stored, whole_text

FRAGMENTS = 8
BANDS, ROWS = 8, 3
# So many sets under each key are compared with all others there.
LEADERS = 8
BITS = 512
# The order needs to know only roughly how frequent an n-gram is: they are counted in hashed slots, about so many
# n-grams to a slot, but no more than 2**22 slots.
PER_SLOT, LEAST_SLOTS, MOST_SLOTS = 64, 16, 22
# Documents under one n-gram are compared in cells of so many.
CELL = 1000
_PIECE = 1 << 16
_CHARS_AT_ONCE, _TEXTS_AT_ONCE = 1 << 20, 2000
_FOLD = np.uint64(0x9E3779B97F4A7C15)
_ORDERS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
# One more than each byte, so that a zero byte counts; white space becomes 0.
_SIGNS = np.array([0 if b == 32 or 9 <= b <= 13 else min(b + 1, 255) for b in bytes.maketrans(UPPER.encode(), LOWER.encode())],
                  np.uint8)


def ngram_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted, distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    signs = _SIGNS[np.frombuffer(b" ".join(texts), np.uint8)]
    inside = np.r_[False, signs > 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = run_hashes(signs, starts, ends)
    cuts = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
    runs = words[:max(len(words) - size + 1, 0)].copy()
    for k in range(1, size):
        runs = runs * _FOLD + words[k:k + len(runs)]
    runs, sets = mixed(runs), []
    for a, b in zip(cuts, cuts[1:]):
        if 0 < b - a < size:
            whole = np.uint64(b - a)
            for word in words[a:b].tolist():
                whole = np.uint64((int(whole) * int(_FOLD) + word) % (1 << 64))
            sets.append(mixed(np.array([whole], np.uint64)))
        else:
            own = np.sort(runs[a:max(b - size + 1, a)])
            sets.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return sets


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    """Many short texts or one long one at a time."""
    at = 0
    while at < len(texts):
        to, size = at + 1, len(texts[at])
        while to < len(texts) and size < _CHARS_AT_ONCE and to < at + _TEXTS_AT_ONCE:
            size += len(texts[to])
            to += 1
        yield slice(at, to)
        at = to


class NgramOrder:
    """The global order: n-grams in rarely used slots first, then by hash."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has the n-grams seen per slot; a slot is what the first bits of the hash say."""
        self._shift = np.uint64(64 - (len(counts).bit_length() - 1))
        self._classes = np.ceil(np.log2(counts + 1.0)).astype(np.uint8)
        # Within a class hashes are spread evenly, so the classes' totals tell where to cut.
        totals = np.bincount(self._classes, counts, minlength=64)
        wanted = totals.sum() * np.arange(1, FRAGMENTS) / FRAGMENTS
        ends = np.cumsum(totals)
        at = np.minimum(np.searchsorted(ends, wanted), 63)
        share = (wanted - (ends - totals)[at]) / np.maximum(totals[at], 1)
        self.cuts = (at.astype(np.uint64) << np.uint64(58)) + (np.clip(share, 0, 0.999) * 2.0 ** 58).astype(np.uint64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The places of distinct hashes in the order, sorted."""
        classes = self._classes[(hashes >> self._shift).astype(np.int64)].astype(np.uint64)
        return np.sort(classes << np.uint64(58) | hashes >> np.uint64(6))


# Reading texts -------------------------------------------------------------
def _scan(batches: Iterator[pa.RecordBatch], size: int, slots: int) -> Iterator[pa.RecordBatch]:
    """A row per text with its set's size, digest and band keys; then the counts per slot, in pieces."""
    names = ["row", "doc_id", "n", "digest", "bands", "bits", "piece", "counts"]
    shift, counts, seen, waiting = np.uint64(64 - (slots.bit_length() - 1)), np.zeros(slots, np.int64), [], 0
    for batch in batches:
        texts, sizes, digests = batch["text"].to_pylist(), [], []
        bands, bits = np.zeros((len(texts), BANDS), np.uint64), np.zeros((len(texts), BITS // 64), np.uint64)
        for part in _chunks(texts):
            sets = ngram_sets(texts[part], size)
            own, digested = np.array([len(s) for s in sets]), [xxhash.xxh3_128_digest(s) for s in sets]
            if own.any():
                joined, filled = np.concatenate(sets), np.flatnonzero(own)
                starts = (np.cumsum(own) - own)[filled]
                least = np.stack([np.minimum.reduceat(joined * order, starts) for order in _ORDERS], axis=1)
                keys = least.reshape(-1, BANDS, ROWS) @ _ORDERS[:ROWS] + np.arange(BANDS, dtype=np.uint64)
                bands[len(sizes) + filled] = mixed(keys)
                flips = np.repeat(np.arange(len(own)) * BITS, own) + (joined % np.uint64(BITS)).astype(np.int64)
                odd = np.bincount(flips, minlength=len(own) * BITS).reshape(-1, BITS) & 1
                bits[len(sizes):len(sizes) + len(own)] = np.packbits(odd.astype(np.uint8), axis=1).view(np.uint64)
                seen.append((joined >> shift).astype(np.int32))
                waiting += len(joined)
            sizes += own.tolist()
            digests += digested
            if waiting > slots:
                counts += np.bincount(np.concatenate(seen), minlength=slots)
                seen, waiting = [], 0
        keys, marks = (pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.view(np.int64).ravel())
                       for x in (bands, bits))
        none = pa.nulls(len(texts))
        yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(
            digests, pa.binary()), keys, marks, none.cast(pa.int32()), none.cast(pa.binary())], names)
    if seen:
        counts += np.bincount(np.concatenate(seen), minlength=slots)
    pieces = np.flatnonzero(counts.reshape(-1, _PIECE).any(axis=1))
    number, numbers = pa.nulls(len(pieces), pa.int64()), pa.nulls(len(pieces), pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([
        number, number, number, pa.nulls(len(pieces), pa.binary()), numbers, numbers, pa.array(pieces, pa.int32()),
        pa.array([zlib.compress(counts[p * _PIECE:(p + 1) * _PIECE].astype(np.uint32), 1) for p in pieces], pa.binary())], names)


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each piece."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist()):
            sums[piece] = sums.get(piece, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                     ["piece", "counts"])


def _read_sets(wanted: DataFrame, texts: DataFrame, size: int, order: NgramOrder, schema: str, emit) -> DataFrame:
    """``emit(rows, places)`` for the texts of ``wanted`` (``row`` and numbers), in batches; ``places`` per text."""
    shared = texts.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["text"].to_pylist()
            for part in _chunks(rows):
                own = batch.slice(part.start, part.stop - part.start)
                yield emit(own, [shared.value.places(s) for s in ngram_sets(rows[part], size)])
    return texts.join(wanted, "row").mapInArrow(run, schema)


def _fragments(rows: pa.RecordBatch, places: list[np.ndarray], cuts: np.ndarray) -> pa.RecordBatch:
    """The places of each text in each fragment of the order."""
    ids, at = np.repeat(rows["set"].to_numpy(), FRAGMENTS), np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(places))
    sizes = np.concatenate([np.diff(np.r_[0, np.searchsorted(p, cuts), len(p)]) for p in places])
    values = np.concatenate(places).view(np.int64)
    lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)
    used = pa.array(sizes > 0)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at), lists], ["set", "fragment", "places"]).filter(used)


def _prefixes(rows: pa.RecordBatch, places: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """The first places of each text: similar sets share one of them."""
    sizes = np.array([len(p) for p in places])
    first = sizes - -(-percent * sizes // 100) + 1
    at = np.concatenate([np.arange(k, dtype=np.int32) for k in first])
    columns = [np.repeat(c, first) for c in (rows["set"].to_numpy(), rows["team"].to_numpy(), sizes)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([p[:k] for p, k in zip(places, first)]).view(np.int64)),
                                       *map(pa.array, columns), pa.array(at)], ["key", "set", "team", "n", "at"])


# Comparing -----------------------------------------------------------------
def linked_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, order: NgramOrder, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``, ``team_a``, ``team_b``) of sets whose overlap is ``percent`` of their union."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    total = F.col("n_a") + F.col("n_b")
    flipped = sum(F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(BITS // 64))
    pairs = stored(pairs.filter((100 + percent) * flipped <= (100 - percent) * total).drop("bits_a", "bits_b"), "pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    parts = stored(_read_sets(sets.join(used, "set").select("row", "set"), texts, size, order,
                              "set long, fragment int, places array<long>", lambda rows, places: _fragments(rows, places, order.cuts))
                   .dropDuplicates(["set", "fragment"]), "fragments")
    # A set that many are compared with comes last, so the others' lists travel once.
    left = pairs.select("a", "b").join(parts.withColumnsRenamed({"set": "b", "places": "_b"}), "b")
    both = left.join(parts.withColumnsRenamed({"set": "a", "places": "_a"}), ["a", "fragment"])
    counts = both.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("_a", "_b"))).alias("shared"))
    return stored(pairs.join(counts, ["a", "b"]).filter((100 + percent) * F.col("shared") >= percent * total)
                  .select("a", "b", "team_a", "team_b"), "links")


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, so that no group is cut between two batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            start = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
            rest = batch.iloc[start:]
            if start:
                yield batch.iloc[:start]
    if rest is not None:
        yield rest


def _candidates(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs of different teams under one place that may overlap enough."""
    for rows in _whole_groups(batches, ["key", "cell_a", "cell_b"]):
        place, a, b, own, ids, team, n, at = (rows[c].to_numpy() for c in (
            "key", "cell_a", "cell_b", "cell", "set", "team", "n", "at"))
        new = np.r_[True, (place[1:] != place[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
        ends = np.r_[np.flatnonzero(new)[1:], len(rows)][np.cumsum(new) - 1]
        bits = np.stack(rows["bits"].to_list()).view(np.uint64)
        i, found = np.arange(len(rows)), [np.zeros((4, 0), np.int64)]
        for k in range(1, len(rows)):
            i = i[i + k < ends[i]]
            if not len(i):
                break
            j = i + k
            room = np.minimum(n[i] - at[i], n[j] - at[j])
            near = ((team[i] != team[j]) & ((100 + percent) * room >= percent * (n[i] + n[j]))
                    & ((a[i] == b[i]) | (own[i] != own[j])))
            x, y = i[near], j[near]
            flipped = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * flipped <= (100 - percent) * (n[x] + n[y])
            x, y = x[near], y[near]
            x, y = np.where(ids[x] < ids[y], x, y), np.where(ids[x] < ids[y], y, x)
            found.append(np.stack([ids[x], ids[y], team[x], team[y]]))
        yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b", "team_a", "team_b"]).drop_duplicates()


def star_pairs(keyed: DataFrame) -> DataFrame:
    """Pairs of each ``set`` with up to ``LEADERS`` random ones under each ``key``; keys with the same sets choose the same."""
    heads = keyed.groupBy("key").agg(F.count("*").alias("sets"), F.array(*(
        F.min(F.struct(F.xxhash64("set", F.lit(k)), "set"))["set"] for k in range(LEADERS))).alias("heads"))
    return (keyed.join(heads.filter("sets > 1"), "key").select(F.explode("heads").alias("a"), F.col("set").alias("b"))
            .filter("a != b").distinct().withColumns({"team_a": F.col("a"), "team_b": F.col("b")}))


def cross_pairs(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different teams that share a key of their ``prefixes`` and may be similar."""
    live = prefixes.groupBy("key").agg(F.count("*").alias("sets"), F.min("team").alias("x"), F.max("team").alias("y"))
    live = stored(live.filter("x != y").select("key", F.ceil(F.col("sets") / CELL).alias("cells")), "common_keys")
    # Every two cells of a common key meet in one task.
    dealt = (prefixes.join(live, "key").join(sets.select("set", "bits"), "set").withColumn("cell", F.pmod(F.xxhash64("set"), "cells"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .withColumns({"cell_a": F.least("cell", "other"), "cell_b": F.greatest("cell", "other")})
             .repartition("key", "cell_a", "cell_b").sortWithinPartitions("key", "cell_a", "cell_b"))
    return dealt.mapInPandas(lambda it: _candidates(it, percent), "a long, b long, team_a long, team_b long").distinct()


def _merged(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with each ``team`` replaced by the smallest one reachable over ``links``."""
    parts = connected_components(links.select("team_a", "team_b")).withColumnsRenamed({"node": "team", "component": "_team"})
    return rows.join(parts, "team", "left").withColumn("team", F.coalesce("_team", "team")).drop("_team")


def similar_documents(docs: DataFrame, ngram: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` (different n-grams) and ``component_id`` of every document.

    Two documents are linked if their common n-grams are at least ``percent`` of
    all their n-grams; ``component_id`` is the smallest ``doc_id`` reachable. Words
    are separated by white space, A-Z counts as lower case, and a text under
    ``ngram`` words is one n-gram. Null and empty texts have none and stay alone.
    Repeated rows each give a row; a null ``doc_id`` names a component only if no
    member has another. Other columns are ignored, an empty table gives no rows.
    """
    text = whole_text(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("row"), text.cast("binary").alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    slots = 1 << min(max((total // 6 // PER_SLOT).bit_length(), LEAST_SLOTS), MOST_SLOTS)
    scanned = stored(texts.mapInArrow(lambda batches: _scan(batches, ngram, slots), "row long, doc_id long, n long, "
                                      "digest binary, bands array<long>, bits array<long>, piece int, counts binary"), "scanned")
    counts = np.zeros(slots, np.int64)
    pieces = scanned.filter("piece is not null").select("piece", "counts").repartition("piece")
    for piece, found in pieces.mapInArrow(_total, "piece int, counts binary").collect():  # 2**22 numbers at most
        counts[piece * _PIECE:(piece + 1) * _PIECE] = np.frombuffer(found, np.int64)
    order = NgramOrder(counts)

    marked = scanned.filter("piece is null").drop("piece", "counts")
    sets = stored(marked.groupBy("digest").agg(
        F.first("n").alias("n"), F.min("doc_id").alias("first"), F.min("row").alias("row"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
        .withColumn("set", F.monotonically_increasing_id()), "sets")
    # A smaller set can only be similar to an equal one.
    able = sets.filter(F.floor(100 * F.col("n") / percent) > F.col("n")).withColumn("team", F.col("set"))

    def linked(pairs: DataFrame) -> DataFrame:
        return linked_pairs(pairs, sets, texts, ngram, order, percent)
    stars = star_pairs(able.select("set", F.explode("bands").alias("key")))
    teams = stored(_merged(able.select("row", "set", "team"), linked(stars)), "teams")

    prefixes = stored(_read_sets(teams, texts, ngram, order, "key long, set long, team long, n long, at int",
                                 lambda rows, places: _prefixes(rows, places, percent)), "prefixes")
    links = linked(cross_pairs(prefixes, sets, percent))
    joined = sets.select("digest", "set", "first").join(teams.select("set", "team"), "set", "left").withColumn(
        "team", F.coalesce("team", "set"))
    joined = stored(_merged(joined, links).withColumnRenamed("team", "component"), "components")
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "component").select("digest", "component_id")
    return marked.join(named, "digest").select("doc_id", F.col("n").alias("n_shingles"), F.when(
        F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
