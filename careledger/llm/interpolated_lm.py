"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: how often it
followed in the training documents, how often it occurs at all, and an equal
share. The weights of the mixture depend on how frequent the context is and are
learned by expectation-maximisation on a held-out fifth of the training data.

Every word and every pair of words has a count of its own. Documents are dealt
into blocks; each block sends its different words and pairs, as 64-bit hashes, to
``SLOTS`` groups that add them up and send the totals back. So no table of all
pairs has to fit anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.hashing import mixed, run_hashes
from careledger.llm.tables import stored, whole_text

# Characters of a block, on average, and the groups that hashes are counted in.
BLOCK = 1 << 23
SLOTS = 1 << 11
# What a document serves for: to be scored only, for the counts, or for the weights and then for the counts.
TEST, REST, HELD = range(3)
END = np.uint64(0)
_ROUNDS = 40
_STEPS = 8  # estimates within an eighth of an octave count as one when weights are learned
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_SIGNS = np.arange(1, 257, dtype=np.uint16)
_SIGNS[65:91] += 32  # A-Z
_SIGNS[[9, 10, 11, 12, 13, 32, 255]] = 0  # 255 is in no text and stands for its end


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Even hashes of the words of all texts, each text closed by ``END``, and where each text begins."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    closed = offsets[1:] - offsets[0]
    signs = _SIGNS[np.insert(data, closed, 255)]
    inside = np.r_[False, signs > 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.maximum(run_hashes(signs, starts, ends), np.uint64(2)) & ~np.uint64(1)
    before = np.searchsorted(starts, closed + np.arange(len(texts)))
    return np.insert(hashes, before, END), np.r_[0, before[:-1] + np.arange(1, len(texts))]


def with_pairs(words: np.ndarray) -> np.ndarray:
    """The words, then an odd hash of each with the one before it; the end of a text stands before the next."""
    return np.r_[words, mixed(np.roll(words, 1) * _PAIR + words) | np.uint64(1)]


def estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total: int, words: int) -> np.ndarray:
    """The three estimates (rows) from the counts of pairs, of their first and of their second words."""
    even = np.full(len(word), 1 / words)
    overall = word / total if total else even
    return np.stack([np.where(context > 0, pair / np.maximum(context, 1), overall), overall, even])


def buckets_of(context: np.ndarray) -> np.ndarray:
    """Contexts of about the same frequency share their weights."""
    return np.log2(context + 1.0).astype(np.int64) // 2


def learn_weights(buckets: np.ndarray, parts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the three estimates per bucket; ``n`` held-out words had the estimates ``parts`` (columns)."""
    weights = np.full((32, 3), 1 / 3)
    for bucket in range(32):
        own = buckets == bucket
        if not own.any():
            weights[bucket] = weights[max(bucket - 1, 0)]
            continue
        for _ in range(_ROUNDS):
            shares = weights[bucket][:, None] * parts[:, own]
            weights[bucket] = (shares / shares.sum(axis=0) * n[own]).sum(axis=1) / n[own].sum()
        # A little of each estimate stays, so that nothing is impossible.
        weights[bucket] = 0.9999 * weights[bucket] + 0.0001 / 3
    return weights


def learn_mixture(rest: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Log10 probabilities of words (columns) per context (rows) from two small tables of pair counts.

    The weights come from ``held`` given the estimates of ``rest``; the estimates
    of the result use both.
    """
    def parts(counts: np.ndarray, row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context = counts.sum(axis=1)[row]
        return buckets_of(context), estimates(counts[row, word], context, counts.sum(axis=0)[word], counts.sum(), counts.shape[1])

    row, word = np.nonzero(held)
    weights = learn_weights(*parts(rest, row, word), held[row, word])
    buckets, found = parts(rest + held, *(i.ravel() for i in np.indices(rest.shape)))
    return np.log10((weights[buckets].T * found).sum(axis=0)).reshape(rest.shape)


def _count(group: pa.Table) -> pa.Table:
    """The different words and pairs of a block, a row for each slot, and how often it has them if it counts."""
    keys, n = np.unique(with_pairs(words_of(group["text"].combine_chunks())[0]), return_counts=True)
    slots = (keys >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)
    used, starts = np.unique(slots, return_index=True)
    cuts, block = np.r_[starts, len(keys)].astype(np.int32), group["block"][0].as_py()
    return pa.table({"slot": used.astype(np.int32), "block": np.full(len(used), block),
                     "keys": pa.ListArray.from_arrays(cuts, keys.view(np.int64)),
                     "n": pa.ListArray.from_arrays(cuts * (block % 3 != TEST), n.astype(np.int32))})


def _add_up(group: pa.Table) -> pa.Table:
    """The counts of a slot's words and pairs in all training documents, in the order in which the blocks sent them.

    ``rest`` leaves out the documents for the weights and goes to their blocks only.
    """
    sent = group["keys"].combine_chunks()
    sizes, roles = sent.value_lengths().to_numpy(), group["block"].to_numpy() % 3
    role = np.repeat(roles, sizes)
    n = np.zeros(len(role), np.int64)
    n[role != TEST] = group["n"].combine_chunks().flatten().to_numpy()
    keys, at = np.unique(sent.flatten().to_numpy(), return_inverse=True)
    rest, held = (np.bincount(at, np.where(role == r, n, 0), len(keys)).astype(np.int64) for r in (REST, HELD))
    both, words = rest + held, keys % 2 == 0
    cuts, held_cuts = (np.r_[0, np.cumsum(s)].astype(np.int32) for s in (sizes, sizes * (roles == HELD)))
    sums = {"tokens": both[words].sum(), "rest_tokens": rest[words].sum(), "words": (both[words] > 0).sum()}
    first = np.arange(len(group)) == 0  # sums of the slot stand in one row
    return pa.table({"slot": group["slot"], "block": group["block"], "n": pa.ListArray.from_arrays(cuts, both[at]),
                     "rest": pa.ListArray.from_arrays(held_cuts, rest[at[role == HELD]])} | {k: np.where(first, v, 0) for k, v in sums.items()})


def _looked_up(docs: pa.Table, counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each pair, its first and its second word in a block, and where each text begins."""
    words, starts = words_of(docs["text"].combine_chunks())
    found = counts.sort_by("slot")["n"].combine_chunks().flatten().to_numpy()
    n = found[np.unique(with_pairs(words), return_inverse=True)[1]]
    word, pair = n[:len(words)], n[len(words):]
    return pair, np.roll(word, 1), word, starts


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all documents, learned from those that are not held out.

    A document is held out if the CRC-32 of its ``doc_id`` as text leaves 1 when
    divided by 5. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known``, ``train_tokens``, ``base_score`` (smoothed single-word
    frequencies) and ``score``. A null text is empty and scores its end alone; a
    null ``doc_id`` counts as an empty id; repeated rows each get a row. With
    nothing to learn from, all words are equally likely.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))
    role = F.when(fold == 1, TEST).when(fold == 2, HELD).otherwise(REST)
    rows = docs.select(F.col("doc_id").cast("long"), role.alias("role"), whole_text(docs).alias("text"))
    # Three fifths of the documents are for the counts, a fifth each for the weights and the test.
    fifth = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) / 5 / BLOCK
    blocks = F.when(F.col("role") == REST, int(3 * fifth) + 1).otherwise(int(fifth) + 1)
    rows = rows.select("doc_id", "text", (3 * F.pmod(F.xxhash64("doc_id", "text"), blocks) + F.col("role")).alias("block"))

    sent = rows.select("block", "text").groupBy("block").applyInArrow(_count, "slot int, block long, keys array<long>, n array<int>")
    counts = stored(sent.groupBy("slot").applyInArrow(
        _add_up, "slot int, block long, n array<long>, rest array<long>, tokens long, rest_tokens long, words long"), "counts")
    total, rest_total, distinct = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("rest_tokens"), F.sum("words")).first())

    def compare(held: pa.Table, found: pa.Table) -> pa.Table:
        """How many words of a block had which estimates."""
        pair, context, word, _ = _looked_up(held, found)
        parts = estimates(pair, context, word, rest_total, distinct + 1)[:2]
        levels = np.round(_STEPS * np.log2(np.maximum(parts, 2.0 ** -100))).astype(np.int64)
        cells, n = np.unique(np.stack([buckets_of(context), *levels]), axis=1, return_counts=True)
        return pa.table(dict(zip(("bucket", "after", "overall", "n"), [*cells, n])))

    def held_only(df: DataFrame) -> DataFrame:
        return df.filter(F.col("block") % 3 == HELD)

    cells = (held_only(rows).select("block", "text").groupBy("block")
             .cogroup(held_only(counts).select("block", "slot", F.col("rest").alias("n")).groupBy("block"))
             .applyInArrow(compare, "bucket long, after long, overall long, n long")
             .groupBy("bucket", "after", "overall").agg(F.sum("n").alias("n")).toPandas())
    parts = np.stack([*(2.0 ** (cells[c].to_numpy(float) / _STEPS) for c in ("after", "overall")), np.full(len(cells), 1 / (distinct + 1))])
    weights = learn_weights(cells["bucket"].to_numpy(), parts, cells["n"].to_numpy())

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        pair, context, word, starts = _looked_up(own, found)
        mixture = (weights[buckets_of(context)].T * estimates(pair, context, word, total, distinct + 1)).sum(axis=0)
        base = np.log10((word + 0.5) / (total + 0.5 * (distinct + 1)))
        return pa.table({
            "doc_id": own["doc_id"], "held_out": own["block"].to_numpy() % 3 == TEST, "n_tokens": np.diff(np.r_[starts, len(word)]),
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": np.full(len(own), total),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(mixture), starts)})

    return rows.groupBy("block").cogroup(counts.select("block", "slot", "n").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
