"""Packing tokenised documents into windows of a fixed length.

A document longer than a window is first cut into full windows and a rest. The
pieces are packed by best-fit decreasing: longest first, each into the open
window with the least room that still takes it, found by a segment tree over
the remaining capacities. Pieces are dealt evenly over groups of about
``GROUP`` and each group is packed in its own task, so the work grows with the
input; every group leaves only its last windows partly filled.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import RecentWords, stored, whole_text

WINDOW = 4096
GROUP = 5_000
END_ID = 2
CACHED_WORDS = 500_000
# str.split() takes these for white space, the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


# Letters whose lower case depends on their place or has two characters.
_SPECIAL_CASE = "\u03a3\u0130"
# The signs that stand for bytes above the ASCII letters in byte-level vocabularies:
# printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordTokens:
    """Token ids of whole texts from a tokenizer that never joins text across white space.

    Each different word is encoded once and kept while in use; the ids of a text
    are those of its words. The tokenizer must ignore case and split letters from
    punctuation, so most words are found under their lower-case letters.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known = RecentWords(self._word, CACHED_WORDS)

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        if not word.isalpha():
            # Letters and one mark after them are separate tokens.
            return self._known[word[:-1]] + self._known[word[-1]] if word[:-1].isalpha() else self._encode(word)
        low = word.lower()
        if low != word and not any(c in word for c in _SPECIAL_CASE):
            return self._known[low]
        if not word.isascii():
            if any(c in word for c in _SPECIAL_CASE) or not is_normalized("NFC", word):
                return self._encode(word)
            word = word.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return array("I", [t.id for t in self._model.tokenize(word)]).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(c in text for c in _SEPARATORS):
            return self._encode(text)
        known = self._known
        return b"".join([known[w] for w in text.split()])


_TOKENS: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The token ids of each document and ``end_id``, cut into pieces of at most ``window``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit). A null text is empty and gives ``end_id`` alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _TOKENS.get(tokenizer_file) or _TOKENS.setdefault(tokenizer_file, WordTokens(tokenizer_file))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # token ids take more room than the texts
                part = batch.slice(at, 500)
                owner, start, pieces, total = [], [], [], []
                for i, text in enumerate(part["text"]):
                    ids = tokens.ids(text.as_py()) + end
                    for b in range(0, len(ids), 4 * window):
                        owner.append(i)
                        start.append(b // 4)
                        pieces.append(ids[b:b + 4 * window])
                        total.append(len(ids) // 4)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                    pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(total, pa.int64()),
                    pa.array(pieces, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), whole_text(docs).alias("text")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary")


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, number: int) -> None:
        self._open[room].append(number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the tightest window that takes ``length``."""
        count, at = self._count, self._leaves + length
        if not count[at]:
            while at > 1 and (at & 1 or not count[at + 1]):  # up to the first filled subtree on the right
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if count[2 * at] else 2 * at + 1
        room = at - self._leaves
        self._change(room, -1)
        return room, self._open[room].pop()

    def _change(self, room: int, by: int) -> None:
        at = self._leaves + room
        while at:
            self._count[at] += by
            at >>= 1


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset for each piece; ``lengths`` must be in decreasing order."""
    windows, number, offset = OpenWindows(window), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i, length in enumerate(lengths.tolist()):
        room, at = windows.take(length) or (window, used)
        used += at == used
        number[i], offset[i] = at, window - room
        if room > length:
            windows.add(room - length, at)
    return number, offset


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``window``) with ``sequence_id`` and ``offset``.

    Every piece lies in one window, windows have no gaps from offset 0 on. All
    other columns are carried along. No pieces give no rows.
    """
    held = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, round(held.count() / GROUP))
    dealt = held.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = held.schema.add("sequence_id", "long").add("offset", "long")

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", ascending=False, kind="stable")
        number, offset = best_fit(rows["length"].to_numpy(), window)
        return rows.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + number, offset=offset)

    return dealt.groupBy("_group").applyInPandas(run, schema)
