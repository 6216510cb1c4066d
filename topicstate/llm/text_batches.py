"""Arrow batches that hold a bounded amount of text, and the distinct words in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicstate.llm.word_hashes import word_bounds

#: Bytes of text handled at once; a longer text comes alone.
TEXT_BYTES = 4 << 20


def text_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``most`` bytes of ``column`` or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def coded_words(plain: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and each word's index among them, its start, and its text's row.

    ``plain`` holds the bytes of all texts, words apart by white space, and
    ``offsets`` where each text begins and ends.
    """
    starts, ends, rows = word_bounds(plain, offsets)
    edges = np.zeros(len(plain) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    letters = plain[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), starts, np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
