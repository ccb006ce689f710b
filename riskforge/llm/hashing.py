"""Hashes of words and word n-grams, for whole Arrow batches of texts at once.

A word is a run of bytes other than ASCII white space.  Hashes have 64 bits and
are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is taken whole.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_POWERS = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = np.multiply.accumulate(np.full(max(n, SLICE_BYTES), base, np.uint64))
    return _POWERS[base][:n]


def word_hashes(texts: pa.Array, fold: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of the texts, slice by slice.

    Yields the first text's place, the hashes of all words of some texts, and an
    array with where each text's words begin and, last, their number.  ``fold``
    treats A-Z as a-z.  Null texts have no words.
    """
    for first, hashes, _, bounds in sized_words(texts, fold):
        yield first, hashes, bounds


def sized_words(texts: pa.Array, fold: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As :func:`word_hashes`, with each word's length in bytes after the hashes."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.null_count:
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        yield first, *_hash(data[offsets[first]:offsets[last]], bounds, _FOLDED if fold else _EXACT)
        first = last


def _hash(raw: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    word = ~_WHITE[raw]
    inside = bounds[(bounds > 0) & (bounds < len(raw))]
    before = np.concatenate(([False], word[:-1]))
    before[inside] = False  # a text's first word is a word of its own
    after = np.concatenate((word[1:], [False]))
    after[inside - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    # A word's value is the sum of its bytes' values times growing powers, moved back to the first power.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(raw))[starts])
    return hashes, ends - starts, np.searchsorted(starts, bounds)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` values; empty if there are fewer."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    weight = int(_BASE)
    for j in range(size):
        weight = (weight * 0x5851F42D4C957F2D + 0x14057B7EF767814F) % (1 << 64) | 1
        out += hashes[j:j + n] * np.uint64(weight)
    return mix(out)


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's ``long``."""
    return hashes.view(np.int64)
