"""Fuzzy removal of repeated lines across documents.

Lines are compared as sequences of normalised words (lower case, without
ASCII punctuation). Equal sequences are one line. Different ones are candidates if
they share a sample of their words and their SimHash fingerprints are near, and
duplicates if the edit similarity of their texts confirms it. Of each group
connected that way the first occurrence stays, by ``doc_id`` and line number.

A fifth of the words replaced turns 12 of the 64 bits of a fingerprint on average,
and up to 24, too many to search by blocks of equal bits. So each line has
``SAMPLES`` keys, each made of the ``TAKEN`` words that come first in as many random
orders. Lines that share most words share a key almost surely, others hardly ever.

Only hashes travel for most lines; texts are fetched for candidates alone. Under
each key all lines are compared with the first ``LEADERS`` ones, which joins large
groups of near copies with a few comparisons per line. Lines of larger groups that
are still apart then meet all others there with their texts, in cells of ``CELL``.
Only lines whose texts are confirmed as similar are connected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.components import connected_components
from careledger.llm.hashing import mixed, run_hashes
from careledger.llm.tables import let, stored, whole_text

MAX_BITS = 24
SAMPLES, TAKEN = 12, 3
# Words that occur more often than this come later in the random orders, by their share in all texts.
COMMON = 1024
LEADERS = 4
CELL = 500
# The pairs under one key are checked by up to so many tasks.
SPREAD = 16
# So many pairs of texts are compared at a time, by as many blocks of 64 characters as needed. Unlike texts are
# expected to differ in the first share of these, the few others in the second.
PAIRS_AT_ONCE, UNLIKE = 4096, (0.6, 0.4)
BLOCKS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)
# Fewer pairs than this, if of more than one block, are compared faster one by one.
FEW = 12
CHARS_AT_ONCE = 1 << 18
ROWS_AT_ONCE = 100_000
# Hashed groups of documents by which those without a candidate are left out early.
SLOTS = 1 << 18


def _letters() -> np.ndarray:
    """What each byte of a lower-case UTF-8 text counts as: itself in a word, a separator, or 0 for nothing."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    for c in b"abcdefghijklmnopqrstuvwxyz0123456789":
        table[c] = c
    table[list(b" \t\v\f\r")] = _SPACE
    table[_BREAK] = _BREAK
    return table


_SPACE, _BREAK = 32, 10
_LETTERS = _letters()
_NOTHING = np.flatnonzero(_LETTERS == 0).astype(np.uint8).tobytes()


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the normalised words of a text and the number of the line each is in."""
    signs = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_LETTERS.tobytes(), _NOTHING), np.uint8)
    inside = np.r_[False, signs > _SPACE, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    firsts = np.searchsorted(starts, np.flatnonzero(signs == _BREAK))
    lines = np.repeat(np.arange(len(firsts) + 1), np.diff(firsts, prepend=0, append=len(starts)))
    return run_hashes(signs, starts, ends), lines


def line_fingerprints(words: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """SimHash of each line over its different words; ``lines`` tells the line of each word, from 0 without gaps.

    Repeats don't count, or all long lines of a language would look alike.
    """
    keys = np.sort(lines.astype(np.uint64) << np.uint64(44) | words >> np.uint64(20))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    lines = (keys >> np.uint64(44)).astype(np.int64)
    bits = np.unpackbits(mixed(keys << np.uint64(20)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Up to 255 words add up within the bytes of eight 64-bit numbers.
    starts = np.flatnonzero(np.r_[True, lines[1:] != lines[:-1]])
    cuts = np.union1d(starts, np.arange(0, len(bits), 255))
    ones = np.add.reduceat(bits.view(np.uint64), cuts, axis=0).view(np.uint8)
    ones = np.add.reduceat(ones, np.searchsorted(cuts, starts), axis=0, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(lines)])
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


_ORDERS = mixed(np.arange(1, SAMPLES * TAKEN + 1, dtype=np.uint64)) | np.uint64(1)


def line_samples(words: np.ndarray, starts: np.ndarray, delays: np.ndarray) -> np.ndarray:
    """``SAMPLES`` keys (columns) of each line; its words begin at ``starts``, ``delays`` is from ``word_delays``."""
    late = delays[(words >> np.uint64(48)).astype(np.int64)]
    keys = np.zeros((len(starts), SAMPLES), np.uint64)
    places = np.empty_like(words)
    for k, order in enumerate(_ORDERS):
        # The upper bits of the product become those of a number from 1 to 2.
        np.multiply(words, order, out=places)
        np.right_shift(places, np.uint64(12), out=places)
        np.bitwise_or(places, np.uint64(1023 << 52), out=places)
        own = places.view(np.float64)
        own -= 1
        own *= late
        first = np.minimum.reduceat(own, starts)
        keys[:, k // TAKEN] = mixed(keys[:, k // TAKEN] + first.view(np.uint64))
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Where to cut ``texts``: many short ones or one long one at a time."""
    at = 0
    while at < len(texts):
        to, size = at + 1, len(texts[at])
        while to < len(texts) and size < CHARS_AT_ONCE:
            size += len(texts[to])
            to += 1
        yield at, to
        at = to


def word_delays(texts: DataFrame) -> np.ndarray:
    """How much later words come in the random orders, by the first 16 bits of their hashes.

    This only keeps lines apart that share nothing but frequent words. The words of
    all texts are counted. Those that occur up to ``COMMON`` times aren't delayed, or a
    small corpus would put the words that near copies share behind all others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << 16, np.int64)
        for batch in batches:
            own = batch["text"].to_pylist()
            for at, to in _portions(own):
                n += np.bincount((word_hashes("\n".join(own[at:to]))[0] >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
        slots = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n[slots])], ["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    shares = np.zeros(1 << 16)
    shares[found["slot"].to_numpy(np.int64)] = np.maximum(found["n"] - COMMON, 0) / max(found["n"].sum(), 1)
    return np.sqrt(np.maximum(shares / 2e-5, 1))


def _scan(batches: Iterator[pa.RecordBatch], delays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each line with a word: whose it is, its number, the hash of its words, its fingerprint and samples."""
    names = ["row", "doc_id", "line", "h", "fp", "samples"]
    for batch in batches:
        texts = batch["text"].to_pylist()
        for begin, to in _portions(texts):
            words, lines = word_hashes("\n".join(texts[begin:to]))
            first = np.cumsum([0, *(t.count("\n") + 1 for t in texts[begin:to - 1])])
            if not len(words):
                continue
            new = np.r_[True, lines[1:] != lines[:-1]]
            starts = np.flatnonzero(new)
            raw, cuts = words.tobytes(), [*(8 * starts).tolist(), 8 * len(words)]
            keys = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in itertools.pairwise(cuts)]
            owner = np.searchsorted(first, lines[starts], side="right") - 1
            own = pa.array(begin + owner)
            samples = pa.ListArray.from_arrays(np.arange(0, SAMPLES * len(starts) + 1, SAMPLES, dtype=np.int32),
                                               line_samples(words, starts, delays).ravel())
            yield pa.RecordBatch.from_arrays([
                batch["row"].take(own), batch["doc_id"].take(own),
                pa.array((lines[starts] - first[owner]).astype(np.int32)), pa.array(keys, pa.binary()),
                pa.array(line_fingerprints(words, np.cumsum(new) - 1).view(np.int64)), samples], names)


def _shared(a: str, b: str) -> int:
    """Length of the common start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str, most: float = float("inf")) -> float:
    """Levenshtein distance, all rows of a column at once in the bits of an integer; infinite if it is above ``most``."""
    start = _shared(a, b)
    a, b = a[start:][::-1], b[start:][::-1]
    start = _shared(a, b)
    a, b = a[start:], b[start:]
    if not a or not b:
        return len(a) + len(b) if len(a) + len(b) <= most else float("inf")
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    most_inside = most + abs(len(a) - len(b))
    up, down, distance = full, 0, len(a)
    for j, c in enumerate(b):
        # Distances never fall along a diagonal, and leaving it costs as much as it can save but for the lengths' difference.
        if not j % 32 and j <= len(a):
            inside = (1 << j) - 1
            if j + (up & inside).bit_count() - (down & inside).bit_count() > most_inside:
                return float("inf")
        same = places.get(c, 0)
        cross = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(cross | up) & full, up & cross
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        same |= down
        up, down = fall | ~(same | rise) & full, rise & same
    return distance if distance <= most else float("inf")


def few_edits(a: str, b: str, most: float) -> bool:
    """Whether ``most`` edits surely turn ``a`` into ``b``; finds most near copies, at a fraction of the cost of their distance.

    After each difference both texts go on at the nearest place where a few characters of ``a`` come back in ``b``.
    """
    i = j = 0
    while most >= 0:
        size = 32
        while a[i:i + size] == b[j:j + size] and i + size <= len(a):
            i, j, size = i + size, j + size, 2 * size
        same = _shared(a[i:i + size], b[j:j + size])
        i, j = i + same, j + same
        skip, cost, to = 0, int(most) + 1, None
        while skip < cost and i + skip + 8 <= len(a):
            at = b.find(a[i + skip:i + skip + 8], j, j + cost + 7)
            if at >= 0:
                cost, to = max(skip, at - j), (i + skip, at)
            skip += 2
        if to is None:
            return max(len(a) - i, len(b) - j) - _shared(a[i:][::-1], b[j:][::-1]) <= most
        most -= cost
        i, j = to
    return False


def similar(a: str, b: str, least: float) -> bool:
    """Whether 1 - distance / longer length reaches ``least``."""
    longer = max(len(a), len(b))
    most = (1 - least) * longer + 1e-9
    return min(len(a), len(b)) >= longer - most and (few_edits(a, b, most) or edit_distance(a, b, most) <= most)


def _larger(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at least ``ROWS_AT_ONCE``, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= ROWS_AT_ONCE:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _with_leaders(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Near pairs ``a``, ``b`` of each line and the first ones under its key; the rows arrive sorted by ``key``.

    Members of groups too large for that to be all pairs follow as rows with ``b`` null.
    """
    first = None  # of the last group: its first lines, and whether they were reported as members
    for batch in _larger(batches):
        old = 0 if first is None else len(first)
        rows = batch.assign(told=False) if first is None else pd.concat([first, batch.assign(told=False)], ignore_index=True)
        if not len(rows):
            continue
        key, ids, fps = rows["key"].to_numpy(), rows["id"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
        new = np.r_[True, key[1:] != key[:-1]]
        starts = np.flatnonzero(new)
        start = starts[np.cumsum(new) - 1]
        place, found = np.arange(len(rows)) - start, [np.zeros((3, 0), np.int64)]
        for k in range(LEADERS):
            i = np.flatnonzero((place > k) & (np.arange(len(rows)) >= old))
            lead = start[i] + k
            near = np.bitwise_count(fps[i] ^ fps[lead]) <= max_bits
            found.append(np.stack([ids[lead[near]], ids[i[near]], key[i[near]]]))
        large = np.diff(np.r_[starts, len(rows)])[np.cumsum(new) - 1] > LEADERS + 1
        member = large & ~rows["told"].to_numpy(bool)
        pairs = pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b", "key"]).drop_duplicates(["a", "b"])
        yield pd.concat([pairs.astype({"b": "Int64"}), pd.DataFrame({"a": ids[member], "b": pd.array([None] * int(member.sum()), "Int64"),
                                                                    "key": key[member]})])
        first = rows.iloc[starts[-1]:starts[-1] + LEADERS + 2].assign(told=bool(large[-1]))


def least_distances(a: list[str], b: list[str], blocks: int) -> np.ndarray:
    """What the Levenshtein distance of each two texts is at least, by their first 64 * ``blocks`` characters; they must have so many.

    Each number holds 64 rows of a column for one pair. A block is one column behind the block above it, whose carry it needs.
    From where the edits leave these characters, they take at least as many steps as the rests differ in length.
    """
    size, n = 64 * blocks, len(a)
    signs = np.frombuffer("".join([t[:size] for t in a + b]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.zeros(int(signs.max()) + 1, np.int64)
    kinds[signs] = 1
    # Of more than 256 characters some count as the same, which never makes texts less alike.
    kinds = (np.cumsum(kinds) - 1) % 256
    places = np.zeros((kinds.max() + 1) * blocks * n, np.uint64)
    own, other = (kinds * blocks * n)[signs].reshape(2, n, blocks, 64)
    at = np.arange(blocks * n).reshape(blocks, n)
    np.add.at(places, (own + at.T[:, :, None]).ravel(), np.tile(np.uint64(1) << np.arange(64, dtype=np.uint64), blocks * n))
    other = np.ascontiguousarray(other.reshape(n, size).T[::-1])
    up, down = np.full((blocks, n), 2 ** 64 - 1, np.uint64), np.zeros((blocks, n), np.uint64)
    more, less = np.zeros((2, blocks + 1, n), np.uint64)
    more[0] = 1
    one, top = np.uint64(1), np.uint64(63)
    bottom = np.empty((size, n), np.int8)
    for step in range(size + blocks - 1):
        low, high = max(0, step - size + 1), min(blocks, step + 1)
        u, d = up[low:high], down[low:high]
        same = places.take(other[size - 1 - step + low:size - 1 - step + high] + at[low:high])
        kept = same | d
        same |= less[low:high]
        cross = same & u
        cross += u
        cross ^= u
        cross |= same
        rise, fall = d | ~(cross | u), u & cross
        carry = rise >> top, fall >> top
        rise <<= one
        rise |= more[low:high]
        fall <<= one
        fall |= less[low:high]
        more[low + 1:high + 1], less[low + 1:high + 1] = carry
        np.bitwise_or(fall, ~(kept | rise), out=u)
        np.bitwise_and(rise, kept, out=d)
        if high == blocks:
            np.subtract(more[blocks], less[blocks], out=bottom[step - blocks + 1], casting="unsafe")
    right = [np.unpackbits(np.ascontiguousarray(x.T).view(np.uint8), axis=1, bitorder="little").reshape(n, size).T.view(np.int8)
             for x in (up, down)]
    longer = np.array([len(x) - len(y) for x, y in zip(a, b)], np.int32)
    back = np.arange(size - 1, -1, -1, dtype=np.int32)[:, None]
    return np.minimum((size + np.cumsum(bottom, axis=0, dtype=np.int32) + np.abs(longer - back)).min(axis=0),
                      (size + np.cumsum(right[0] - right[1], axis=0, dtype=np.int32) + np.abs(longer + back)).min(axis=0))


def may_be_similar(a: list[str], b: list[str], least: float) -> np.ndarray:
    """Whether the starts of each two texts are near enough for similar texts. Very long texts and a few others always are."""
    sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)]).reshape(-1, 2)
    most = (1 - least) * sizes.max(axis=1) + 1e-9
    # Short texts are filled up, which adds the difference of their lengths at most.
    filled = most + np.where(sizes.min(axis=1) < 64, np.abs(sizes[:, 0] - sizes[:, 1]), 0)
    maybe, there = np.ones(len(a), bool), np.searchsorted(BLOCKS, np.maximum(sizes.min(axis=1) // 64, 1), side="right") - 1
    for share in UNLIKE:
        wanted = np.searchsorted(BLOCKS, most / (64 * share))
        rank = np.where(maybe & (wanted < len(BLOCKS)), np.minimum(wanted, there), -1)
        for k, blocks in enumerate(BLOCKS):
            own = np.flatnonzero(rank == k)
            if len(own) < (FEW if blocks > 1 else 1):
                continue
            for part in np.array_split(own, -(-len(own) * blocks // 4096)):
                maybe[part] = least_distances([a[i].ljust(64) for i in part], [b[i].ljust(64) for i in part], blocks) <= filled[part]
    return maybe


class _Groups:
    """Connects numbers and tells which are connected; may forget, which only costs work."""

    def __init__(self):
        self._parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self._parent
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    def connect(self, u: int, v: int) -> None:
        if len(self._parent) > 1 << 20:
            self._parent.clear()
        self._parent[max(u, v)] = min(u, v)


def _new_links(a: list[int], b: list[int], text_a: list[str], text_b: list[str], groups: _Groups, least: float) -> Iterator[int]:
    """Places of the pairs ``a``, ``b`` that have similar texts and aren't connected by ``groups`` yet; connects them."""
    for at in range(0, len(a), PAIRS_AT_ONCE):
        left = []
        for i in range(at, min(at + PAIRS_AT_ONCE, len(a))):
            if (u := groups.find(a[i])) != (v := groups.find(b[i])):
                if few_edits(text_a[i], text_b[i], (1 - least) * max(len(text_a[i]), len(text_b[i])) + 1e-9):
                    groups.connect(u, v)
                    yield i
                else:
                    left.append(i)
        left = [i for i in left if groups.find(a[i]) != groups.find(b[i])]
        for i in itertools.compress(left, may_be_similar([text_a[i] for i in left], [text_b[i] for i in left], least)):
            if (u := groups.find(a[i])) != (v := groups.find(b[i])) and similar(text_a[i], text_b[i], least):
                groups.connect(u, v)
                yield i


def _check(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """The pairs of similar texts, less those that others already connect."""
    groups = _Groups()
    for batch in batches:
        yield batch[["a", "b"]].iloc[list(_new_links(*(batch[c].tolist() for c in ("a", "b", "text_a", "text_b")), groups, least))]


def _linked(pairs: list[np.ndarray], ids: np.ndarray, team: np.ndarray, texts: np.ndarray, groups: _Groups, least: float) -> list[tuple]:
    """The ids of those ``pairs`` of places that have similar texts, less those whose teams are connected already."""
    i, j = np.concatenate(pairs, axis=1)
    links = _new_links(team[i].tolist(), team[j].tolist(), texts[i].tolist(), texts[j].tolist(), groups, least)
    return [(ids[i[k]], ids[j[k]]) for k in links]


def _in_cells(batches: Iterator[pd.DataFrame], max_bits: int, least: float) -> Iterator[pd.DataFrame]:
    """Similar lines of different teams in two cells, less those that others connect; rows arrive sorted by key and cells.

    Lines that share several keys are compared under the first one only.
    """
    rest, groups = None, _Groups()
    for batch in itertools.chain(batches, [None]):
        rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        key, one, two, cell, ids, team, fps = (rows[c].to_numpy() for c in ("key", "cell_a", "cell_b", "cell", "id", "team", "fp"))
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        rest = None if batch is None else rows.iloc[starts[-1]:]  # the last group may go on in the next batch
        texts, samples, found = rows["text"].to_numpy(), np.stack(rows["samples"].to_numpy()).astype(np.int64), []
        sizes = np.array([len(t) for t in texts])
        pairs, waiting = [np.zeros((2, 0), np.int64)], 0
        for a, b in itertools.pairwise([*starts, len(rows)] if batch is None else starts):
            left, right = a + np.flatnonzero(cell[a:b] == one[a]), a + np.flatnonzero(cell[a:b] == two[a])
            for at in range(0, len(left), 256):
                x, y = left[at:at + 256, None], right[None]
                near = (np.bitwise_count(fps[x].view(np.uint64) ^ fps[y].view(np.uint64)) <= max_bits) & (team[x] != team[y])
                near &= np.minimum(sizes[x], sizes[y]) >= least * np.maximum(sizes[x], sizes[y]) - 1e-9
                if one[a] == two[a]:
                    near &= ids[x] < ids[y]
                i, j = np.nonzero(near)
                i, j = left[at + i], right[j]
                first = (samples[i] == samples[j]).argmax(axis=1)
                own = (first << 32 ^ samples[i, first]) == key[a]
                pairs.append(np.stack([i[own], j[own]]))
                waiting += int(own.sum())
                if waiting >= PAIRS_AT_ONCE:
                    found += _linked(pairs, ids, team, texts, groups, least)
                    pairs, waiting = pairs[:1], 0
        found += _linked(pairs, ids, team, texts, groups, least)
        yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _texts_of(used: DataFrame, distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """``id`` and ``text``, in lower case with single spaces, of the lines ``used`` (``id``)."""
    wanted = stored(distinct.join(used, "id").groupBy(F.col("first.row").alias("row")).agg(
        F.collect_list(F.struct("id", F.col("first.line").alias("line"))).alias("wanted")), "wanted")
    slots = F.broadcast(wanted.select(F.pmod("row", F.lit(SLOTS)).alias("slot")).distinct())  # at most SLOTS numbers
    likely = texts.select("row", "text").join(slots, F.pmod("row", F.lit(SLOTS)) == F.col("slot"), "left_semi")
    found = let(F.split("text", "\n", -1), lambda x: F.transform("wanted", lambda w: F.struct(
        w["id"].alias("id"), F.get(x, w["line"]).alias("text"))))
    text = F.regexp_replace(F.lower("text"), r"\s{2,}|[\t\x0B\f\r]", " ")
    return stored(wanted.join(likely, "row").select(F.inline(found)).select("id", text.alias("text")).dropDuplicates(["id"]), "texts")


def _similar_pairs(pairs: DataFrame, distinct: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs that connect what those ``pairs`` (``a``, ``b``, ``key``) connect that reach the edit similarity ``least``."""
    pairs = stored(pairs.groupBy("a", "b").agg(F.min("key").alias("key")), "pairs")
    own = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), distinct, texts)
    both = (pairs.join(own.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
            .join(own.withColumnsRenamed({"id": "a", "text": "text_a"}), "a"))
    near = F.least(F.length("text_a"), F.length("text_b")) >= least * F.greatest(F.length("text_a"), F.length("text_b")) - 1e-9
    # Comparing takes long for its few bytes, so it gets all tasks. Pairs under one key often connect each other.
    dealt = both.filter(near).repartition(_tasks(pairs), "key", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    return stored(dealt.select("a", "b", "text_a", "text_b").mapInPandas(lambda it: _check(it, least), "a long, b long"), "links")


def _similar_members(members: DataFrame, distinct: DataFrame, texts: DataFrame, max_bits: int, least: float) -> DataFrame:
    """Pairs that connect similar lines of different teams under one key; ``members`` has ``id``, ``key`` and ``team``.

    The lines meet with their texts, so only similar pairs leave a task, however many are compared.
    """
    apart = members.groupBy("key").agg(F.count("*").alias("n"), F.min("team").alias("x"), F.max("team").alias("y")).filter("x != y")
    members = stored(members.join(apart.select("key", F.ceil(F.col("n") / CELL).alias("cells")), "key"), "members")
    own = _texts_of(members.select("id").distinct(), distinct, texts)
    cells = (members.join(distinct.select("id", "fp", "samples"), "id").join(own, "id")
             .withColumn("cell", F.pmod(F.xxhash64("id"), "cells"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .withColumns({"cell_a": F.least("cell", "other"), "cell_b": F.greatest("cell", "other")})
             .select("id", "key", "team", "fp", "samples", "text", "cell", "cell_a", "cell_b")
             .repartition(_tasks(members), "key", "cell_a", "cell_b").sortWithinPartitions("key", "cell_a", "cell_b"))
    return stored(cells.mapInPandas(lambda it: _in_cells(it, max_bits, least), "a long, b long"), "links")


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeated_lines(docs: DataFrame, max_bits: int = MAX_BITS, least: float = 0.8) -> DataFrame:
    """The lines to remove: ``row`` (key of the document's row) and ``drops``, their numbers from 0."""
    texts = _keyed(docs)
    delays = word_delays(texts)
    lines = stored(texts.mapInArrow(lambda batches: _scan(batches, delays),
                                    "row long, doc_id long, line int, h binary, fp long, samples array<int>"), "lines")
    place = F.struct(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc_id"), "row", "line")
    distinct = stored(lines.groupBy("h").agg(F.min("fp").alias("fp"), F.count("*").alias("n"), F.min(place).alias("first"),
                                             F.first("samples").alias("samples")).withColumn("id", F.monotonically_increasing_id()), "lines")

    # The number of the sample is part of the key. Lines stand in one random order under all keys.
    keyed = (distinct.select("id", "fp", F.posexplode("samples").alias("mask", "sample"))
             .select("id", "fp", F.shiftleft(F.col("mask").cast("long"), 32).bitwiseXOR(F.col("sample").cast("long")).alias("key")))
    dealt = keyed.repartition("key").sortWithinPartitions("key", F.xxhash64("id"))
    met = stored(dealt.mapInPandas(lambda it: _with_leaders(it, max_bits), "a long, b long, key long"), "candidates")
    links = _similar_pairs(met.filter("b is not null"), distinct, texts, least)

    # Members of large groups that aren't connected yet.
    teams = connected_components(links)
    members = (met.filter("b is null").select(F.col("a").alias("id"), "key").join(teams, F.col("id") == F.col("node"), "left")
               .select("id", "key", F.coalesce("component", "id").alias("team")))
    rest = _similar_members(members, distinct, texts, max_bits, least)

    # One class per connected group; the first occurrence of its lines stays.
    classes = connected_components(teams.toDF("a", "b").unionByName(rest))
    joined = distinct.join(classes, distinct["id"] == classes["node"], "left").select(
        "h", "n", "first", "component", F.col("component").isNotNull().alias("linked"))
    linked = joined.filter("linked")
    keepers = linked.groupBy("component").agg(F.min("first").alias("keeper"))
    repeats = linked.join(keepers, "component").select("h", "keeper").unionByName(
        joined.filter("not linked and n > 1").select("h", F.col("first").alias("keeper")))
    extra = lines.join(repeats, "h").filter((F.col("row") != F.col("keeper.row")) | (F.col("line") != F.col("keeper.line")))
    return extra.groupBy("row").agg(F.collect_set("line").alias("drops"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, whole ``text`` and ``row``, a key of both."""
    return docs.select(F.col("doc_id").cast("long"), whole_text(docs).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))


def dedup_lines(docs: DataFrame, max_bits: int = MAX_BITS, least: float = 0.8) -> DataFrame:
    """``docs`` without repeated lines; ``n_removed`` is added, other columns stay.

    ``n_chars`` follows the new text if the table has it. Lines without a letter
    or digit always stay. A null text becomes empty, empty texts stay, rows that
    repeat both ``doc_id`` and text count as one and keep the same lines, and
    documents without a ``doc_id`` come last in the order of occurrences.
    """
    drops = repeated_lines(docs, max_bits, least)
    # The row travels as one value, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("long"), whole_text(docs)).alias("row"))
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    kept = let(F.split(text, "\n", -1), lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("drops")), lambda i: F.get(x, i)), "\n"))
    out = rows.join(drops, "row", "left").select(
        "doc", F.when(F.col("drops").isNull(), text).otherwise(kept).alias("text"),
        F.coalesce(F.size("drops"), F.lit(0)).alias("n_removed"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns if c != "n_removed"), "n_removed")
