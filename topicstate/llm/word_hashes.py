"""Vectorised 64-bit hashes of words and word shingles, straight from Arrow buffers.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; ASCII capitals count as lower case.  Words never
cross a row.  The hash of a word is a polynomial over its bytes, taken from one
running sum over many rows, so no Python string is made.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

WINDOW = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit numbers for a seed."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _ODD)


def _powers(base: int) -> np.ndarray:
    table = np.full(WINDOW + 1, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_BASE = 0xD6E8FEB86659FD93
_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64))
_BYTE_VALUES = random_words(256, 1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows and the offsets that separate them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more entry than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first] = inside[first]
    ends[last] = inside[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each row's first word (one more entry than rows)."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_bounds(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = int(np.searchsorted(ends, begin + WINDOW, "right"))
        if to == at:  # one word longer than the window
            word = data[begin : ends[at]].tobytes().lower()
            hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        part = data[begin : ends[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
        first, last = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = (sums[last] - sums[first]) * _INVERSES[first]
        at = to
    return mix(hashes), rows


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``size`` words.

    A row with fewer words has its whole sequence as the only shingle; a row
    without words has none.
    """
    words, rows = word_hashes(texts)
    weights = random_words(size + 1, 2) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    sets = []
    for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        count = end - begin
        if count >= size:
            sets.append(np.unique(runs[begin : end - size + 1]))
        elif count:
            parts = np.append(words[begin:end] * weights[:count], weights[size : size + 1] * np.uint64(count))
            sets.append(mix(parts.sum(keepdims=True, dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
