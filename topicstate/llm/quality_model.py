"""Text quality by a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so have a few pairs of
features.  Shallow trees on one feature (or pair) at a time, boosted in turns,
are added up in the tables.  So a text's score is a sum of table entries, and the
tables show what it rests on (Lou et al., "Accurate Intelligible Models with
Pairwise Interactions", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicstate.llm.word_hashes import text_bytes, word_bounds, word_hashes

#: What the columns of the feature table hold; shares lie between 0 and 1.
FEATURES = ("log_words", "word_length", "capitals", "digits", "symbols", "stops", "new_lines", "distinct_words", "top_word",
            "repeated_words", "distinct_runs", "short_words")
#: Bins of a feature alone, and in a pair.
BINS, PAIR_BINS = 32, 8
#: Rows handled at once.
PIECE = 512

_KINDS = np.zeros(256, np.uint8)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"]] = 3
_KINDS[[ord("."), ord(",")]] = 4
_KINDS[10] = 5


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text, taken from the whole text; texts without words have zeros."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_bounds(data, offsets)
    words, _ = word_hashes(texts)
    result = np.zeros((len(texts), len(FEATURES)))
    counts, sizes = np.diff(rows), np.maximum(np.diff(offsets), 1)
    for kind in range(1, 6):
        places = np.flatnonzero(_KINDS[data] == kind)
        result[:, kind + 1] = np.diff(np.searchsorted(places, offsets)) / (np.maximum(counts, 1) if kind > 3 else sizes)
    lengths = np.concatenate(([0], np.cumsum(ends - starts)))
    result[:, 1] = np.diff(lengths[rows]) / np.maximum(counts, 1)
    short = np.concatenate(([0], np.cumsum(ends - starts <= 3)))
    result[:, 11] = np.diff(short[rows]) / np.maximum(counts, 1)
    for k, (begin, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
        own = words[begin:end]
        if len(own):
            in_order = np.sort(own)
            new = np.flatnonzero(in_order[1:] != in_order[:-1]) + 1
            longest = np.diff(np.concatenate(([0], new, [len(own)]))).max()
            runs = np.sort(own[:-2] * np.uint64(3) + own[1:-1] * np.uint64(5) + own[2:] * np.uint64(7)) if len(own) > 2 else own[:1]
            result[k, 7:11] = ((len(new) + 1) / len(own), longest / len(own), (own[1:] == own[:-1]).sum() / len(own),
                               (1 + (runs[1:] != runs[:-1]).sum()) / len(runs))
    result[:, 0] = np.log1p(counts)
    result[counts == 0] = 0
    return result


class QualityModel(NamedTuple):
    """Bin edges, a table per feature, and pairs of features with their tables."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, f], "right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """Leaf values over ordered bins: cut where it helps most until there are enough leaves."""
    cuts, value = [0, len(gradient)], np.zeros(len(gradient))
    gain = lambda g, w: g * g / (w + 1)
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for begin, end in zip(cuts, cuts[1:]):
            g, w = np.cumsum(gradient[begin:end]), np.cumsum(weight[begin:end])
            better = np.where((w >= least) & (w[-1] - w >= least), gain(g, w) + gain(g[-1] - g, w[-1] - w) - gain(g[-1], w[-1]), 0)[:-1]
            if len(better) and better.max() > best[0]:
                best = (better.max(), begin + int(better.argmax()) + 1)
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    for begin, end in zip(cuts, cuts[1:]):
        value[begin:end] = gradient[begin:end].sum() / (weight[begin:end].sum() + 1)
    return value


def _corner(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cross of one cut per feature, as its gain and its four values over the grid."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1], s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    gains = sum(a * a / (b + 1) for a, b in zip(parts(g), parts(w)))
    at = np.unravel_index(gains.argmax(), gains.shape)
    low, high = slice(None, at[0] + 1), slice(at[0] + 1, None)
    left, right = slice(None, at[1] + 1), slice(at[1] + 1, None)
    value = np.zeros(gradient.shape)
    for part in ((low, left), (low, right), (high, left), (high, right)):
        value[part] = gradient[part].sum() / (weight[part].sum() + 1)
    return float(gains[at]), value


def fit_quality(features: np.ndarray, good: np.ndarray, rounds: int = 120, rate: float = 0.15, pairs: int = 6) -> QualityModel:
    """Learn the tables from labelled rows; with only one label the model gives that label's smoothed share."""
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    count = features.shape[1]
    edges = [np.unique(np.quantile(features[:, f], np.arange(1, BINS) / BINS)) if len(good) else np.zeros(0) for f in range(count)]
    model = QualityModel(base, edges, np.zeros((count, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(good)) < 2:
        return model
    bins = model.bins(features)
    coarse = bins * PAIR_BINS // BINS
    total, least = np.full(len(good), base), 2.0

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        expected = 1 / (1 + np.exp(-total))
        return good - expected, expected * (1 - expected)

    for _ in range(rounds):
        for f in range(count):
            gradient, weight = slopes()
            step = rate * _tree(np.bincount(bins[:, f], gradient, BINS), np.bincount(bins[:, f], weight, BINS), 3, least)
            model.tables[f] += step
            total += step[bins[:, f]]

    def grid(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        cells = coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]]
        return _corner(*(np.bincount(cells, s, PAIR_BINS**2).reshape(PAIR_BINS, -1) for s in slopes()))

    chosen = sorted(combinations(range(count), 2), key=lambda p: -grid(p)[0])[:pairs]
    tables = np.zeros((len(chosen), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 4):
        for k, pair in enumerate(chosen):
            step = rate * grid(pair)[1]
            tables[k] += step
            total += step[coarse[:, pair[0]], coarse[:, pair[1]]]
    return model._replace(pairs=chosen, pair_tables=tables)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            yield batch.slice(at, PIECE)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Fit the model on documents with a ``quality`` label of 0 or 1, joined by ``doc_id``.

    At most ``most`` labels are used, drawn by a hash of the id; with fewer all
    are.  Labels without id, without value or without document are left out.
    """
    drawn = (labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("quality").cast("double").alias("good"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [piece["good"], *(pa.array(c) for c in text_features(piece["text"]).T)], names=["good", *FEATURES])

    table = rows.mapInArrow(features, ", ".join(f"{c} double" for c in ("good", *FEATURES))).toPandas()
    table = table.sort_values(list(table.columns)).to_numpy()  # the same rows give the same model in any order
    return fit_quality(table[:, 1:], table[:, 0])


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that each row's whole text is good; null and blank texts get the score of no words.

    A column that has the new name is replaced, all others stay.
    """
    kept = [c for c in docs.columns if c != score_column]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        array = pa.array(texts, pa.string(), from_pandas=True)
        parts = [model.score(text_features(array.slice(at, PIECE))) for at in range(0, len(array), PIECE)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.select(*(F.col(f"`{c}`") for c in kept), score(F.col(f"`{text_column}`")).alias(score_column))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row's label is kept back for testing: one in five, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()))
    scored = score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
