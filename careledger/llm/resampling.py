"""Importance resampling: draw the documents that look most like a target corpus.

Features are all runs of one to three words, hashed by CRC-32 into ``BUCKETS``
buckets. What a bucket is worth follows from its counts in the documents and in
the target texts; a document is worth the sum over its features, and Gumbel noise
made from its id turns the highest scores into a weighted draw without replacement.

Most running text repeats a small vocabulary. The CRCs of the ``FREQUENT_WORDS``
words and ``FREQUENT_PAIRS`` pairs seen most often are computed once and sent to
all tasks; a CRC can be continued, so longer runs go on from these states. All
other features are hashed where they stand. Both ways give the same buckets, so
the totals are exact whichever words the tables hold.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import LOWER, UPPER, stored, whole_text

BUCKETS = 10_000
FREQUENT_WORDS, FREQUENT_PAIRS = 1 << 12, 1 << 14
LEAST_WORDS, PERCENT, SEED = 20, 5, 42
_PAIR_SLOTS = 1 << 18
_CHARS_AT_ONCE = 1 << 20
_ALL = 0xFFFFFFFF

# Lower-case letters, digits and all bytes from 128 stay; everything else separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes.maketrans(UPPER.encode(), LOWER.encode()))
_CRC_TABLE = np.array([crc32(bytes([b]), _ALL) ^ _ALL for b in range(256)], np.uint32)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def _with_space(crcs: np.ndarray) -> np.ndarray:
    """CRCs of the same bytes followed by a space."""
    state = ~crcs
    return ~(_CRC_TABLE[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8)))


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


@dataclass
class Vocabulary:
    """CRCs of frequent words and word pairs; a pair that shares its slot with another is left out."""

    ids: dict[bytes, int]
    crcs: np.ndarray
    pair_codes: np.ndarray
    pair_crcs: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], pairs: list[tuple[bytes, bytes]]) -> Vocabulary:
        ids = {w: i for i, w in enumerate(words)}
        known = [(a, b) for a, b in pairs if a in ids and b in ids]
        codes = np.array([ids[a] * FREQUENT_WORDS + ids[b] for a, b in known], np.int64)
        held, crcs = np.full(_PAIR_SLOTS, -1, np.int64), np.zeros(_PAIR_SLOTS, np.uint32)
        held[_slot(codes)] = codes
        crcs[_slot(codes)] = [crc32(a + b" " + b) for a, b in known]
        # Where two pairs met, the last one's code and CRC were both written last.
        return cls(ids, np.array([*map(crc32, words), 0], np.uint32), held, crcs)


def feature_buckets(texts: list[bytes], known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the number of the text that each belongs to, and the words per text."""
    found = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in found], np.int64)
    words = list(itertools.chain.from_iterable(found))
    owner = np.repeat(np.arange(len(texts)), sizes)
    ids = np.fromiter(map(known.ids.get, words, itertools.repeat(-1)), np.int64, len(words))

    one = known.crcs[ids]
    tail = ids < 0
    one[tail] = np.fromiter(map(crc32, itertools.compress(words, tail)), np.uint32)

    codes = np.where(tail[:-1] | tail[1:], -2, ids[:-1] * FREQUENT_WORDS + ids[1:])
    slots = _slot(codes)
    two = known.pair_crcs[slots]
    tail = known.pair_codes[slots] != codes
    starts = _with_space(one[:-1][tail]).tolist()
    two[tail] = np.fromiter(map(crc32, itertools.compress(words[1:], tail), starts), np.uint32)

    three = np.fromiter(map(crc32, words[2:], _with_space(two[:-1]).tolist()), np.uint32)
    inside2, inside3 = owner[1:] == owner[:-1], owner[2:] == owner[:-2]
    crcs = np.concatenate([one, two[inside2], three[inside3]])
    return crcs % BUCKETS, np.concatenate([owner, owner[1:][inside2], owner[2:][inside3]]), sizes


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    """Many short texts or one long one at a time."""
    at = 0
    while at < len(texts):
        to, size = at + 1, len(texts[at])
        while to < len(texts) and size < _CHARS_AT_ONCE:
            size += len(texts[to])
            to += 1
        yield slice(at, to)
        at = to


def vocabulary(texts: DataFrame) -> Vocabulary:
    """The frequent words and pairs of all ``texts``.

    Each task reports what makes up at least one in ``FREQUENT_WORDS`` words (or
    pairs) of a stretch of its texts. Whatever is that frequent overall is so in
    some stretch, and no stretch reports more than that many.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["text"].to_pylist()
            for part in _chunks(rows):
                words, pairs = Counter(), Counter()
                for text in rows[part]:
                    own = words_of(text)
                    words.update(own)
                    pairs.update(zip(own, own[1:]))
                least = max(2, words.total() / FREQUENT_WORDS)
                found = [(w, None, n) for w, n in words.items() if n >= least]
                found += [(*p, n) for p, n in pairs.items() if n >= least]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    columns, (pa.binary(), pa.binary(), pa.int64()))], ["a", "b", "n"])

    counts = stored(texts.mapInArrow(count, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n")),
                    "frequent_words")

    def most(rows: DataFrame, size: int) -> list:
        return rows.orderBy(F.desc("n"), "a", "b").limit(size).collect()
    return Vocabulary.of([bytes(r.a) for r in most(counts.filter("b is null"), FREQUENT_WORDS)],
                         [(bytes(r.a), bytes(r.b)) for r in most(counts.filter("b is not null"), FREQUENT_PAIRS)])


def bucket_totals(texts: DataFrame, known: Vocabulary) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            rows = batch["text"].to_pylist()
            for part in _chunks(rows):
                totals += np.bincount(feature_buckets(rows[part], shared.value)[0], minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds: 1000 times the log ratio of its smoothed shares, rounded down."""
    s, t = int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(b + 1) * (s + BUCKETS) / (float(a + 1) * (t + BUCKETS))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def _texts(table: DataFrame) -> DataFrame:
    return table.select(whole_text(table).cast("binary").alias("text"))


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    known = vocabulary(_texts(docs))
    gains = bucket_gains(bucket_totals(_texts(docs), known), bucket_totals(_texts(target), known))
    shared = docs.sparkSession.sparkContext.broadcast((known, gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, worth = shared.value
        for batch in batches:
            rows, found = batch["text"].to_pylist(), [np.zeros((3, 0), np.int64)]
            for part in _chunks(rows):
                buckets, owner, sizes = feature_buckets(rows[part], vocabulary)
                weights = np.bincount(owner, worth[buckets], len(sizes)).astype(np.int64)
                found.append(np.stack([sizes, np.bincount(owner, minlength=len(sizes)), weights]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, np.concatenate(found, axis=1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), whole_text(docs).cast("binary").alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))


def resample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` if it is drawn.

    Of the documents with ``LEAST_WORDS`` words, ``PERCENT`` percent (rounded down) are
    drawn: the highest scores, ties to the smaller ``doc_id``. A null text counts
    as empty; a null ``doc_id`` loses ties and is named by nothing in the noise;
    repeated rows each count. Only ``doc_id`` and ``text`` are read. An empty
    table gives no rows, an empty target makes common features worth less.
    """
    scored = stored(score_documents(docs, target), "scores").withColumn("long", F.col("n_words") >= LEAST_WORDS)
    drawn = scored.filter("long").count() * PERCENT // 100
    # Ranges of the order go to one task each; a row's place is its place there after all earlier ranges.
    order = [F.desc("long"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "ranked")
    part, within = F.shiftrightunsigned("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("part")).count().toPandas().sort_values("part")  # a row per task
    sizes["before"] = sizes["count"].cumsum() - sizes["count"]
    before = docs.sparkSession.createDataFrame(pd.DataFrame(sizes[["part", "before"]]), "part long, before long")
    rank = F.col("before") + within + 1
    return placed.withColumn("part", part).join(F.broadcast(before), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
