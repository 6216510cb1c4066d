"""Fingerprints that follow edit distance: Order MinHash.

Every run of two words is numbered by its occurrence, so repeats count.  Each of
64 hash functions picks the two smallest of them, puts them back into text order
and hashes the tuple (Marçais et al., "Locality-sensitive hashing for the edit
distance", 2019).  Moved passages change the order and so the fingerprint, which
plain MinHash doesn't see.  The share of equal tuples tells how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicstate.llm.word_hashes import mix, random_words, word_hashes

RUN, TUPLES = 2, 64
#: Rows handled at once, and rows of one task, about.
PIECE, TASK_ROWS = 256, 4000

_FACTORS = (random_words(TUPLES, 6) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_TERMS = (random_words(TUPLES, 7) >> np.uint64(32)).astype(np.uint32)[:, None]
_WEIGHTS = random_words(RUN + 1, 8) | np.uint64(1)
_HIGH = np.uint32(0xFFFFFFFF)


def _occurrences(runs: np.ndarray) -> np.ndarray:
    """How often each value came before."""
    order = np.argsort(runs, kind="stable")
    new = np.flatnonzero(np.concatenate(([True], runs[order][1:] != runs[order][:-1])))
    counts = np.arange(len(runs)) - np.repeat(new, np.diff(np.append(new, len(runs))))
    result = np.empty(len(runs), np.uint64)
    result[order] = counts
    return result


def _smallest_two(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each hash function's two smallest values, and the larger of the two."""
    pairs = []
    for at in range(0, len(values), 8192):
        hashed = _FACTORS * values[at : at + 8192] + _TERMS
        lines = np.arange(TUPLES)
        first = hashed.argmin(axis=1)
        low = hashed[lines, first]
        hashed[lines, first] = _HIGH
        second = hashed.argmin(axis=1) if hashed.shape[1] > 1 else first
        pairs += [(low, first + at), (hashed[lines, second], second + at)]
    if len(pairs) == 2:
        return pairs[0][1], pairs[1][1]
    scores, places = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
    best = np.argsort(scores, axis=0, kind="stable")[:2]
    return tuple(np.take_along_axis(places, best, axis=0))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 64 numbers for each text.

    A text of one word has that word as its only run; one without words has zeros.
    """
    words, rows = word_hashes(texts)
    result = np.zeros((len(texts), TUPLES), np.uint32)
    for k, (begin, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
        own = words[begin:end]
        if not len(own):
            continue
        runs = own[:-1] * _WEIGHTS[0] + own[1:] * _WEIGHTS[1] if len(own) >= RUN else own * _WEIGHTS[2]
        runs = mix(mix(runs) + _occurrences(runs))
        first, second = _smallest_two((runs >> np.uint64(32)).astype(np.uint32))
        tuples = runs[np.minimum(first, second)] * _WEIGHTS[0] + runs[np.maximum(first, second)] * _WEIGHTS[1]
        result[k] = (mix(tuples) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return result


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal tuples, row by row: 1 for equal texts, about 0 for unrelated ones."""
    return (one == other).mean(axis=1)


def order_fingerprints(docs: DataFrame, text_column: str = "text", fingerprint_column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each row's whole text as a string of 512 hex digits.

    Null and blank texts get zeros.  A column that has the new name is replaced.
    """
    kept = [c for c in docs.columns if c != fingerprint_column]

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        array = pa.array(texts, pa.string(), from_pandas=True)
        parts = [fingerprints(array.slice(at, PIECE)) for at in range(0, len(array), PIECE)]
        return pd.Series([row.astype(">u4").tobytes().hex() for part in parts for row in part], dtype=object)

    return docs.select(*(F.col(f"`{c}`") for c in kept), fingerprint(F.col(f"`{text_column}`")).alias(fingerprint_column))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``text`` sorted by falling id in ranges, each ended by the row that follows it.

    Those rows are copies, marked ``copy``; the last range is followed by the
    first.  Only ids are read to plan the ranges, and one text per range is
    stored twice.
    """
    ids = docs.select("id")
    wanted = -(-ids.count() // TASK_ROWS)
    cuts = ids.approxQuantile("id", [k / wanted for k in range(1, wanted)], 0.1 / wanted) if wanted > 1 else []
    bounds = -np.unique(np.array(cuts, np.int64))[::-1]

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, -values.to_numpy()).astype(np.int32))

    heads = ids.select("id", range_of("id").alias("range")).groupBy("range").agg(F.max("id").alias("id")).collect()
    heads = sorted((row["range"], row["id"]) for row in heads)
    firsts = np.array([-i for _, i in heads], np.int64)
    before = np.array([heads[k - 1][0] for k in range(len(heads))], np.int32)

    @F.pandas_udf("array<int>")
    def ranges_of(values: pd.Series) -> pd.Series:
        falling = -values.to_numpy()
        own = np.searchsorted(bounds, falling).astype(np.int32)
        at = np.searchsorted(firsts, falling).clip(max=len(firsts) - 1)
        return pd.Series([[r] if firsts[k] != i else [r, before[k]] for r, k, i in zip(own, at, falling)])

    rows = docs.select("*", F.posexplode(ranges_of("id")).alias("copy", "range"))
    return rows.repartitionById(max(len(heads), 1), F.col("range")).sortWithinPartitions("range", "copy", F.desc("id"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited text and the next one; a row waits until the next has come."""
    def results(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        ids, texts = zip(*rows)
        edited = [t[: len(t) - len(t) // 2] + following[: len(t) // 2] for t, following in zip(texts, texts[1:])]
        own, other = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
        name = lambda row: row.astype(">u4").tobytes().hex()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
             pa.array([name(r) for r in own[:-1]]), pa.array([name(r) for r in other]),
             pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))],
            names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    rows: list[tuple[int, str]] = []
    ended = False
    for batch in batches:
        for number, text, copy in zip(*(batch[c].to_pylist() for c in ("id", "text", "copy"))):
            if ended and copy:  # repeated ids can bring more than one copy
                continue
            rows.append((number, text))
            ended = bool(copy)
            if ended or len(rows) > PIECE:
                if len(rows) > 1:
                    yield results(rows)
                rows = [] if ended else rows[-1:]


def compare_with_half_replaced(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints react to a large edit: the second half of each text gives way to the next text's beginning.

    The last floor(n / 2) of n code points are replaced by as many first ones of
    the next row by falling id (after the last row, the first), or by all it has.
    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    likeness of the row's fingerprint to that of its edited text
    (``near_edited``) and of the next row (``near_next``).  Null texts count as
    empty.  Ids must be whole numbers; rows without one come last, those with
    equal ids in any order.
    """
    lowest = F.lit(-(2**63) + 1)
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), lowest).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    compared = _with_next(rows).select("id", "text", "copy").mapInArrow(
        _compared, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double")
    return compared.withColumn("id", F.nullif("id", lowest)).withColumnRenamed("id", id_column)


def document_order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts."""
    return compare_with_half_replaced(spark.read.parquet(f"{folder}/documents.parquet"))
