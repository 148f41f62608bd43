"""Words and their 64-bit hashes for whole Arrow columns of text, with numpy only.

A word is a run of bytes other than the six ASCII blanks.  Hashes come from
running sums over the UTF-8 bytes, so no Python object is made per word: a
megabyte takes about ten milliseconds.  The letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 1 << 19
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character that is no letter or digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
#: What each byte counts in a hash; in ``_BYTES``, A-Z count as a-z.
EXACT_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES = EXACT_BYTES.copy()
_BYTES[65:91] = _BYTES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_FACTOR, _STEP), _powers(_INVERSE, _STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    raw: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def shingles(self, i: int, size: int = 5) -> np.ndarray:
        """Sorted distinct hashes of all runs of ``size`` words of text ``i``; a shorter text is one run."""
        words = self.hashes[self.first[i] : self.first[i + 1]]
        return np.unique(runs(words, min(size, len(words)))) if len(words) else words


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` successive words."""
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_FACTOR) + words[k : k + n]
        out ^= out >> np.uint64(29)
    return mix(out)


def slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes of text each, or one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)
    at, total = 0, np.cumsum(sizes)
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + most, "right")))
        yield at, to
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a string column (null: none), and where each starts and the last one ends."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    bounds = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = column.buffers()[2] if n else None
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def words_of(column: pa.Array, blank: np.ndarray = _BLANK) -> Words:
    """Splits every text of a string column (null: no words) at ``blank`` bytes and hashes the words."""
    raw, bounds = text_bytes(column)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~blank[raw]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    starts[bounds] |= inside[1:][bounds]
    ends[bounds] |= inside[:-1][bounds]
    starts, ends = np.flatnonzero(starts[:-1]), np.flatnonzero(ends)
    return Words(raw, bounds, starts, ends, hashes(raw, starts, ends), np.searchsorted(starts, bounds))


def hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTES) -> np.ndarray:
    """A 64-bit hash for each stretch of ``raw``; ``values`` says what a byte counts."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + _STEP, "right"))
        if to == at:  # one word longer than a step
            out[at] = _long(values[raw[low : ends[at]]])
            at += 1
            continue
        part = raw[low : ends[to - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _UP[: len(part)], out=total[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((total[b] - total[a]) * _DOWN[a] + (b - a).astype(np.uint64))
        at = to
    return out


def _long(word: np.ndarray) -> np.uint64:
    parts = [np.sum(word[k : k + _STEP] * _UP[: len(word[k : k + _STEP])]) for k in range(0, len(word), _STEP)]
    return runs(np.array(parts, np.uint64), len(parts))[0]


_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def grams(words: Words, size: int, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the ``size`` bytes from each position on, and how many of them each text has.

    Position ``i`` of text ``t`` stands at ``text_starts[t] + i``.  The last ``size - 1``
    positions reach into the next text and don't count.  ``letters_only`` reads every ASCII
    character that is no letter as a blank.
    """
    table = _LOWER.copy()
    if letters_only:
        table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    low = table[words.raw]
    out = np.full(len(low), size, np.uint32)
    for k in range(size):
        out[: len(low) - k] = out[: len(low) - k] * np.uint32(0x01000193) ^ low[k:]
    out = (out ^ (out >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return out ^ (out >> np.uint32(16)), np.maximum(np.diff(words.text_starts) - size + 1, 0)
