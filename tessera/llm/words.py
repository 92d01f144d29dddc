"""Vectorised words of Arrow text batches.

Texts are handled as one run of UTF-8 bytes.  Words are runs without ASCII
white space (never part of a multi-byte character) and are known by a 64-bit
hash: with a random number per byte value and powers of an odd constant, the
hash of any word is a difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[_SPACE] = 0
CHUNK_BYTES = 1 << 19


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _steps(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of the odd constant and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            n = max(n, CHUNK_BYTES)
            self.up, self.down = (_steps(base, n) for base in (_ODD, pow(_ODD, -1, 1 << 64)))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of texts ``first`` to ``first + len(bounds) - 2`` of a batch."""

    first: int
    data: np.ndarray  # bytes, lower-cased A to Z
    raw: np.ndarray  # bytes as they came
    starts: np.ndarray  # of words, in ``data``
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    text_bounds: np.ndarray  # bytes of text i, likewise


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of a string array, half a megabyte of text at a time (a
    longer text comes alone).  Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        raw = body[offsets[at]: offsets[to]]
        data = _LOWER[raw]
        bounds = offsets[at: to + 1] - offsets[at]
        word = ~_SPACE[data]
        before = np.concatenate([[False], word[:-1]])
        before[bounds[:-1][bounds[:-1] < len(data)]] = False  # a text's first byte starts a word
        starts = np.flatnonzero(word & ~before)
        after = np.concatenate([~word[1:], [True]]) if len(data) else word
        after[bounds[1:][bounds[1:] > 0] - 1] = True
        ends = np.flatnonzero(word & after) + 1
        up, down = _POWERS.to(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)])
        hashes = mixed((sums[ends] - sums[starts]) * down[starts])
        yield Words(at, data, raw, starts, ends, hashes, np.searchsorted(starts, bounds), bounds)
        at = to


def shingles_of(words: Words, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words;
    a shorter text is one run, and a text without words has none."""
    h, n = words.hashes, len(words.hashes)
    rolled = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled += h[k: k + len(rolled)] * np.uint64((2 * k * _ODD + 0xD1B54A32D192ED03) % (1 << 64))
    rolled = mixed(rolled)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= width:
            run = np.sort(rolled[a: b - width + 1])
            yield run[np.concatenate([[True], run[1:] != run[:-1]])]
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = mixed(short ^ h[k: k + 1])
            yield short
        else:
            yield h[:0]
