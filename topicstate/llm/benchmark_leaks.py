"""Benchmark passages inside documents, also slightly changed ones.

Every benchmark text is cut into overlapping windows.  By the q-gram lemma a
window of length n that lies in a document with at most e edits shares at least
n - q + 1 - q * e of its q-grams with it, all near one diagonal (text place minus
window place).  So documents are searched in three steps, each far rarer than
the one before: places with enough benchmark q-grams close together, q-grams
counted per window in overlapping bands of diagonals, and banded alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicstate.llm.word_hashes import random_words, text_bytes

#: Bytes of a q-gram, of a window and between windows; edits allowed per byte; shared q-grams needed at least.
#: A quote as long as a window begins at most half a step from one, which costs half the allowed edits.
Q, WINDOW, STEP, EDITS, LEAST = 10, 100, 8, 0.08, 8
#: Benchmark texts with fewer bytes than the first are too common to prove a leak; those with fewer than the second
#: are searched for as they are, as whole words.
SHORTEST, EXACT = 20, 40
#: Benchmark bytes that tasks search for at once; more take further passes.
BLOCK = 2_000_000
#: Rows of a batch handled at once.
PIECE = 256
#: Stretches aligned at once.
ALIGNED = 1 << 14
FILTER_BITS = 22

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[9, 10, 11, 12, 13]] = 32
_VALUES = random_words(256, 9)
_WEIGHTS = random_words(Q, 10) | np.uint64(1)


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 text with white space as spaces and capitals of ASCII and Latin-1 in lower case."""
    result = _FOLDED[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    result[accented[data[accented] < 0x9F]] |= 0x20
    return result


class Windows(NamedTuple):
    """Windows of benchmark texts, and their q-grams in sorted order with window and place."""

    items: np.ndarray
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    window_of: np.ndarray
    place_of: np.ndarray
    known: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    values, result = _VALUES[data], np.zeros(max(0, len(data) - Q + 1), np.uint64)
    for k in range(Q):
        result += values[k : k + len(result)] * _WEIGHTS[k]
    return result >> np.uint64(16)


def build_windows(items: list[tuple[int, str]]) -> Windows:
    """Cut texts into windows; the last window of a text ends with it."""
    owners, texts = [], []
    for item, text in items:
        data = folded(np.frombuffer(" ".join(text.split()).encode(), np.uint8))
        if len(data) >= SHORTEST:
            starts = sorted({*range(0, max(1, len(data) - WINDOW), STEP), max(0, len(data) - WINDOW)})
            texts += [data[s : s + WINDOW] for s in starts]
            owners += [item] * len(starts)
    sizes = np.array([len(t) for t in texts], np.int64)
    edits = np.where(sizes < EXACT, 0, np.minimum((sizes * EDITS).astype(np.int64), (sizes - Q + 1 - LEAST) // Q))
    grams = np.concatenate([_grams(t) for t in texts] or [np.zeros(0, np.uint64)])
    counts = np.maximum(sizes - Q + 1, 0)
    window_of = np.repeat(np.arange(len(texts)), counts)
    place_of = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.argsort(grams, kind="stable")
    known = np.zeros(1 << FILTER_BITS, bool)
    known[grams & np.uint64((1 << FILTER_BITS) - 1)] = True
    return Windows(np.array(owners, np.int64), texts, edits, sizes - Q + 1 - Q * edits, grams[order], window_of[order], place_of[order], known)


def aligned_edits(windows: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each window into a part of its stretch.

    Stretches are as long as a window plus the width of a band of diagonals;
    only alignments inside the band are looked at, for all stretches at once.
    """
    width = stretches.shape[1] - windows.shape[1] + 1
    steps = np.arange(width)
    costs = np.zeros((len(stretches), width), np.int32)
    for place in range(windows.shape[1]):
        changed = costs + (stretches[:, place : place + width] != windows[:, place, None])
        changed[:, :-1] = np.minimum(changed[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(changed - steps, axis=1) + steps
    return costs.min(axis=1)


def _dense_places(found: np.ndarray, least: int) -> np.ndarray:
    """Places whose neighbourhood of one window holds at least ``least`` places."""
    reach = int(WINDOW * (1 + EDITS))
    ahead = np.searchsorted(found, found + reach) - np.arange(len(found))
    starts = np.flatnonzero(ahead >= least)
    covered = np.zeros(len(found) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + ahead[starts], -1)
    return found[covered.cumsum()[:-1] > 0]


def _holds_words(stretch: np.ndarray, words: np.ndarray) -> bool:
    """Whether the words lie in the stretch, and not inside longer words."""
    return re.search(rb"(?<![0-9a-z])%s(?![0-9a-z])" % re.escape(words.tobytes()), stretch.tobytes()) is not None


def find_leaks(texts: pa.Array, windows: Windows) -> list[tuple[int, int, int, int]]:
    """Row, item, place in bytes and edits of each benchmark item found in the texts, the best window of each."""
    data, offsets = text_bytes(texts)
    if not len(windows.grams) or len(data) < Q:
        return []
    data = folded(data)
    grams = _grams(data)
    found = np.flatnonzero(windows.known[grams & np.uint64((1 << FILTER_BITS) - 1)])
    least = int(windows.needed.min())
    found = _dense_places(found, least)
    low, high = (np.searchsorted(windows.grams, grams[found], side) for side in ("left", "right"))
    found, low, counts = found[high > low], low[high > low], (high - low)[high > low]
    if not len(found):
        return []
    entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    window, diagonal = windows.window_of[entry], np.repeat(found, counts) - windows.place_of[entry]
    size = int(windows.edits.max()) + 1
    band = diagonal // size
    keys = np.concatenate((band * len(windows.items) + window, (band - 1) * len(windows.items) + window))
    keys, shared = np.unique(keys, return_counts=True)
    band, window = np.divmod(keys, len(windows.items))
    enough = shared >= windows.needed[window]
    band, window = band[enough], window[enough]

    best: dict[tuple[int, int], tuple[int, int]] = {}
    lengths = np.array([len(t) for t in windows.texts])[window]
    for length in np.unique(lengths).tolist():
        alike = np.flatnonzero(lengths == length)
        for at in range(0, len(alike), ALIGNED):
            part = alike[at : at + ALIGNED]
            begins, own = band[part] * size - size, window[part]
            middle = np.clip(begins + size + length // 2, 0, len(data) - 1)
            rows = np.searchsorted(offsets, middle, "right") - 1
            places = begins[:, None] + np.arange(length + 4 * size)
            inside = (places >= offsets[rows][:, None]) & (places < offsets[rows + 1][:, None])
            stretches = np.where(inside, data[np.clip(places, 0, len(data) - 1)], 0)
            edits = aligned_edits(np.stack([windows.texts[w] for w in own.tolist()]), stretches)
            for k in np.flatnonzero(edits <= windows.edits[own]).tolist():
                if length < EXACT and not _holds_words(stretches[k], windows.texts[own[k]]):
                    continue
                row, item = int(rows[k]), int(windows.items[own[k]])
                hit = (int(edits[k]), max(0, int(begins[k] + size - offsets[row])))
                best[row, item] = min(hit, best.get((row, item), hit))
    return [(row, item, place, edits) for (row, item), (edits, place) in sorted(best.items())]


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Windows]:
    """The benchmark in blocks that every task can hold."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_column).cast("long"), text_column).dropna().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1].encode())
        if size >= BLOCK:
            yield build_windows(block)
            block, size = [], 0
    yield build_windows(block)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``place`` (about, in bytes) and ``edits``.

    A window of 100 bytes (or a whole shorter item) with up to 8 edits is a
    leak; capitals and the kind of white space don't count.  Items under 40
    bytes must be there without edits, as whole words.  Items under 20 bytes,
    without id or without text are not searched for.  Null and empty
    texts hold no leak; repeated rows are found as often.  Whole numbers serve
    as ids.
    """
    def search(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PIECE):
                piece = batch.slice(at, PIECE)
                hits = np.array(find_leaks(piece["text"], windows), np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([piece["id"].take(pa.array(hits[:, 0])), *(pa.array(c) for c in hits[:, 1:].T)],
                                                 names=["id", "item", "place", "edits"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = None
    for windows in _blocks(benchmark, item_column, item_text_column):
        part = rows.mapInArrow(lambda batches, w=windows: search(batches, w), "id long, item long, place long, edits long")
        found = part if found is None else found.union(part)
    return found.toDF(id_column, item_column, "place", "edits")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, all columns as they are; see ``benchmark_leaks``."""
    def clean(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PIECE):
                piece = batch.slice(at, PIECE)
                keep = np.ones(piece.num_rows, bool)
                keep[[row for row, *_ in find_leaks(piece[text_column], windows)]] = False
                yield piece.filter(pa.array(keep))

    for windows in _blocks(benchmark, "item_id", "text"):
        docs = docs.mapInArrow(lambda batches, w=windows: clean(batches, w), docs.schema)
    return docs


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
