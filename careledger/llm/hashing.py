"""Hashes of all words of a text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_CHUNK = 1 << 16
_UP, _DOWN = _powers(_BASE, _CHUNK + 1), _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(signs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``signs[start:end]`` of bytes; the runs are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # a hash is a sum over the word's bytes, taken from sums over many words
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + _CHUNK, side="right")))
        part = signs[begin:ends[to - 1]].astype(np.uint64)
        up, down = (_UP, _DOWN) if len(part) <= _CHUNK else (
            _powers(_BASE, len(part) + 1), _powers(pow(_BASE, -1, 1 << 64), len(part) + 1))
        sums = np.r_[np.uint64(0), np.cumsum(part * up[:len(part)])]
        s, e = starts[at:to] - begin, ends[at:to] - begin
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mixed(out)
