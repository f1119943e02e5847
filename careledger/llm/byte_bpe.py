"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of a piece exactly if no merge would join
two neighbours across their border. The transducer reads a piece byte by byte
and finds for each place the one token that ends the encoding up to there.
Since a token may start anywhere, the automaton behind it is the vocabulary's
trie with all its open paths followed at once. It is made deterministic while
it runs: a state is a set of open trie nodes, built when first met. A token is
emitted once all open paths go back to it, which takes a bounded lookahead.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import RecentWords, whole_text

# Splits a text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_BORDERS = 300_000
CACHED_WORDS = 400_000
CACHED_PIECES = 150_000
LOOKAHEAD = 1024
_ROOT = 0
_NEVER = 1 << 62
# A space with white space on both sides, or before it at the end, belongs to a longer piece.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes pieces with the merges that a table of ranks implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._by_rank = {r: t for t, r in ranks.items()}
        self._longest = max(map(len, ranks))
        self._next: dict[int, int] = {}  # trie: node << 8 | byte to node
        self._token: dict[int, int] = {}  # token that ends at a node
        self._left: dict[int, tuple] = {}  # parts at the left edge of a token, and the merge that ends each
        self._right: dict[int, tuple] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            self._add(token, rank)
        self._borders: dict[int, bool] = {}
        self._states = [(_ROOT,)]  # open trie nodes, the longest path first
        self._ends: list[tuple] = [()]  # (length, id) of the tokens that end in a state
        self._numbers = {(_ROOT,): 0}
        self._steps: dict[int, int] = {}

    def _add(self, token: bytes, rank: int) -> None:
        left = right = ()
        if len(token) > 1:
            parts = self._merge(token, rank)
            if len(parts) != 2:
                return  # no merge leads to it: it only stands for a whole piece
            a, b = parts
            left = tuple((p, min(end, rank)) for p, end in self._left[a])
            right = tuple((p, min(end, rank)) for p, end in self._right[b])
        self._left[rank] = ((rank, _NEVER), *left)
        self._right[rank] = ((rank, _NEVER), *right)
        node = _ROOT
        for byte in token:
            node = self._next.setdefault(node << 8 | byte, len(self._next) + 1)
        self._token[node] = rank

    def _merge(self, piece: bytes, below: int) -> list[int]:
        """Plain BPE with the merges ranked under ``below``."""
        parts, ranks = [piece[i:i + 1] for i in range(len(piece))], self.ranks
        while len(parts) > 1:
            rank, i = min((ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    def _border(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart: no merge across the border comes before those beside it."""
        name, ranks, apart = self._by_rank, self.ranks, True
        for p, p_end in self._right[a]:
            for q, q_end in self._left[b]:
                # At equal rank the merge further left goes first.
                rank = ranks.get(name[p] + name[q], _NEVER)
                apart &= not (rank < p_end and rank <= q_end and rank < _NEVER)
        if len(self._borders) >= MAX_BORDERS:
            self._borders.clear()
        self._borders[a << 32 | b] = apart
        return apart

    def _step(self, key: int) -> int:
        """Follow one byte from all open nodes of a state."""
        byte = key & 255
        opened = [self._next.get(node << 8 | byte) for node in self._states[key >> 8]]
        new = (*(n for n in opened if n is not None), _ROOT)
        number = self._numbers.setdefault(new, len(self._states))
        if number == len(self._states):
            self._states.append(new)
            self._ends.append(tuple((len(self._by_rank[t]), t) for n in new if (t := self._token.get(n)) is not None))
        self._steps[key] = number
        return number

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        steps, ends, borders = self._steps, self._ends, self._borders
        out, last, sizes, state = [], [-1], [0], 0  # the token that ends at each place, and its length
        for byte in piece:
            key = state << 8 | byte
            state = steps.get(key)
            if state is None:
                state = self._step(key)
            for size, token in ends[state]:
                before = last[-size]
                if before < 0:
                    break
                apart = borders.get(before << 32 | token)
                if self._border(before, token) if apart is None else apart:
                    break
            last.append(token)
            sizes.append(size)
            if len(last) > LOOKAHEAD:
                keep = self._agreed(sizes)
                out += self._back(last, sizes, keep)
                last, sizes = last[keep:], [0, *sizes[keep + 1:]]
        return out + self._back(last, sizes, len(last) - 1)

    def _agreed(self, sizes: list[int]) -> int:
        """The last place that the encodings up to every place a token may still start from share."""
        open_from = set(range(len(sizes) - self._longest, len(sizes)))
        while len(open_from) > 1:
            place = max(open_from)
            open_from.remove(place)
            open_from.add(place - sizes[place])
        return open_from.pop()

    @staticmethod
    def _back(last: list[int], sizes: list[int], place: int) -> list[int]:
        """The tokens up to a place, read from its end."""
        found = []
        while sizes[place]:
            found.append(last[place])
            place -= sizes[place]
        return found[::-1]


class Utf8Stream:
    """Text of a stream of bytes, character by character as they are complete.

    The state is the bytes of an unfinished character, at most three.
    """

    def __init__(self) -> None:
        self._open = b""

    def feed(self, data: bytes) -> str:
        """The characters that ``data`` completes."""
        data = self._open + data
        end = len(data)
        for back in range(1, min(3, end) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a first byte tells how many belong to the character
                end -= back * (back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4))
            if byte < 0x80 or byte >= 0xC0:
                break
        self._open = data[end:]
        return data[:end].decode("utf-8", "replace")

    def close(self) -> str:
        """What a broken last character gives."""
        return self._open.decode("utf-8", "replace")


class ByteBpe:
    """Encodes and decodes whole texts."""

    def __init__(self, path: str, pieces: str = PIECES):
        ranks = read_ranks(path)
        self._machine = MergeTransducer(ranks)
        self._bytes = {r: t for t, r in ranks.items()}.__getitem__
        self._split = regex.compile(pieces).findall
        self._pieces = RecentWords(self._piece, CACHED_PIECES)
        self._words = RecentWords(self._word, CACHED_WORDS)

    def _piece(self, piece: str) -> bytes:
        return array("i", self._machine.encode(piece.encode("utf-8", "replace"))).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a space and a word; letters, and one common mark after them, need no splitting."""
        if word.isalpha():
            return self._piece(" " + word)
        if word[-1:] in (".", ",", "!", "?", ";", ":") and word[:-1].isalpha():
            return self._words[word[:-1]] + self._pieces[word[-1]]
        return self._encode(" " + word)

    def _encode(self, text: str) -> bytes:
        known = self._pieces
        return b"".join([known[p] for p in self._split(text)])

    def encode(self, text: str) -> array:
        """The token ids of a text."""
        ids = array("i")
        if _INNER_SPACE.search(text):
            ids.frombytes(self._encode(text))
        else:  # no piece goes on across a space, so whole words can be looked up
            first, *rest = text.split(" ")
            known = self._words
            ids.frombytes(self._encode(first) + b"".join([known[w] for w in rest]))
        return ids

    def decode(self, ids: array) -> str:
        """The text of token ids, a block at a time."""
        stream = Utf8Stream()
        return "".join([stream.feed(b"".join(map(self._bytes, ids[at:at + 4096])))
                        for at in range(0, len(ids), 4096)]) + stream.close()


_CODERS: dict[str, ByteBpe] = {}


def encode_documents(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole text; with ``decoded`` also the text they give back.

    A null text counts as empty and has no ids; each repeated row gives a row;
    other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _CODERS.get(rank_file) or _CODERS.setdefault(rank_file, ByteBpe(rank_file))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # ids take more room than the texts
                part = batch.slice(at, 500)
                ids = [coder.encode(t.as_py()) for t in part["text"]]
                offsets = pa.array([0, *_sums(map(len, ids))], pa.int32())
                values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
                columns = {"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(offsets, values)}
                if decoded:
                    columns["decoded"] = pa.array([coder.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), whole_text(docs).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>" + ", decoded string" * decoded)


def _sums(sizes: Iterable[int]) -> Iterator[int]:
    total = 0
    for n in sizes:
        total += n
        yield total
