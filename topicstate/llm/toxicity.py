"""Toxicity learned from confirmed toxic texts and any other text, without clean examples.

Few texts are ever confirmed as toxic, and almost none as clean.  So the model
learns from the confirmed ones and from a draw of all text, of which a known
share, the class prior, is toxic too.  The risk of calling clean text toxic is
then the risk over all text less the toxic share's part of it; kept from
falling below zero, it can't be overfitted (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).

A text is seen as the shares of its words that begin with certain letters or
are certain words, so inflected forms count together and long texts are judged
like short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from topicstate.llm.staging import Staging
from topicstate.llm.text_batches import coded_words, text_batches
from topicstate.llm.word_hashes import text_bytes, word_hashes

#: Lengths of word beginnings in bytes; a whole word is a trait, too.
BEGINNINGS = range(3, 9)
#: Words added to a text's length, so that one bad word in a short text weighs less.
SMOOTHING = 50
#: Shares of words are learned as per cent, so that all weights are of like size.
PER_CENT = np.float32(100)

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = ord(" ")


class _Words(NamedTuple):
    """Traits of the distinct words (0: none), and each word's index among them and text."""

    traits: np.ndarray
    word: np.ndarray
    row: np.ndarray
    lengths: np.ndarray  # words of each text

    @classmethod
    def of(cls, texts: pa.Array) -> _Words:
        data, offsets = text_bytes(texts)
        distinct, word, _, row = coded_words(_PLAIN[data], offsets)
        lowered = pc.utf8_lower(distinct)
        letters, bounds = text_bytes(lowered)
        sizes = np.diff(bounds)
        padded = np.concatenate((letters, np.zeros(8, np.uint8)))
        first = np.stack([np.where(sizes > k, padded[bounds[:-1] + k], 0) for k in range(8)], axis=1).astype(np.uint8)
        first = np.ascontiguousarray(first).view("<u8").reshape(-1)
        traits = [np.where(sizes >= k, first & np.uint64(2 ** (8 * k) - 1), 0) for k in BEGINNINGS]
        whole = word_hashes(lowered)[0] if len(distinct) else first
        return cls(np.stack([*traits, whole], axis=1).view(np.int64), word, row, np.bincount(row, minlength=len(texts)))


class ToxicityModel(NamedTuple):
    """Weights of the traits that matter, in order of the traits, and the score of a text without them."""

    base: float
    traits: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        words = _Words.of(texts)
        weights = np.append(self.weights, 0)[_places(self.traits, words.traits)].sum(axis=1)
        total = np.bincount(words.row, weights[words.word], len(texts)) / (words.lengths + SMOOTHING)
        return 1 / (1 + np.exp(-self.base - total))


def _places(known: np.ndarray, traits: np.ndarray) -> np.ndarray:
    """Index of each trait among the sorted known ones; their number if it isn't there."""
    if not len(known):
        return np.zeros(traits.shape, np.int64)
    at = np.minimum(np.searchsorted(known, traits), len(known) - 1)
    return np.where(known[at] == traits, at, len(known))


def fit_risk(toxic: np.ndarray, any_text: np.ndarray, prior: float, steps: int = 200, rate: float = 0.1, decay: float = 1e-4,
             members: int = 3, seed: int = 0) -> np.ndarray:
    """Weights (the last one for the base) that minimise the non-negative risk with logistic loss.

    Rows are texts, columns traits; ``prior`` is the toxic share of ``any_text``.
    Several classifiers, each on its own half of the rows, are averaged.
    """
    rng = np.random.default_rng(seed)
    result = np.zeros(toxic.shape[1] + 1)
    chance = lambda margin: 1 / (1 + np.exp(-margin))
    for _ in range(members):
        halves = [x[rng.permutation(len(x))[: -(-len(x) // 2)]] for x in (toxic, any_text)]
        good, other = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in halves)
        weights, mean, square = np.zeros(good.shape[1]), 0.0, 0.0
        weights[-1] = np.log(prior / (1 - prior))
        for step in range(1, steps + 1):
            on_toxic, on_any = good @ weights, other @ weights
            clean_risk = np.logaddexp(0, on_any).mean() - prior * np.logaddexp(0, on_toxic).mean()
            clean = chance(on_any) @ other / len(other) - prior * (chance(on_toxic) @ good) / len(good)
            found = -prior * (chance(-on_toxic) @ good) / len(good)
            slope = found + clean if clean_risk >= 0 else -clean
            slope[:-1] += decay * weights[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        result += weights / members
    return result


def _trait_counts(sample: DataFrame) -> DataFrame:
    """In how many confirmed and other texts of the sample each ``trait`` occurs."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            words = _Words.of(batch["text"])
            order = np.unique(words.row * np.int64(len(words.traits) + 1) + words.word)
            row, word = np.divmod(order, len(words.traits) + 1)
            pairs = np.unique(np.stack([np.repeat(row, words.traits.shape[1]), words.traits[word].reshape(-1)], axis=1), axis=0)
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs[:, 0]]
            for kind in (True, False):
                traits, texts = np.unique(pairs[toxic == kind, 1], return_counts=True)
                nothing = np.zeros(len(traits), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in ((traits, texts, nothing) if kind else (traits, nothing, texts))],
                                                 names=["trait", "in_toxic", "in_any"])

    counted = sample.mapInArrow(tally, "trait long, in_toxic long, in_any long").filter("trait != 0")
    return counted.groupBy("trait").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_any").alias("in_any"))


def _trait_shares(sample: DataFrame, traits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows for the confirmed and for the other texts: the share of their words that has each trait."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            words = _Words.of(batch["text"])
            places = _places(traits, words.traits)[words.word]
            word, column = np.nonzero(places < len(traits))
            cells, counts = np.unique(words.row[word] * len(traits) + places[word, column], return_counts=True)
            row, trait = np.divmod(cells, max(len(traits), 1))
            values, bounds = counts / (words.lengths[row] + SMOOTHING), pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.ListArray.from_arrays(bounds, pa.array(trait.astype(np.int32))),
                                              pa.ListArray.from_arrays(bounds, pa.array(values))], names=["toxic", "traits", "shares"])

    table = sample.mapInArrow(share, "toxic boolean, traits array<int>, shares array<double>").toArrow()
    sides = []
    for kind in (True, False):
        rows = table.filter(pc.equal(table["toxic"], kind))
        filled = np.zeros((len(rows), len(traits)), np.float32)
        for name in rows.column_names[1:]:
            rows = rows.set_column(rows.column_names.index(name), name, rows[name].combine_chunks())
        place = pc.list_parent_indices(rows["traits"]).to_numpy()
        filled[place, pc.list_flatten(rows["traits"]).to_numpy()] = pc.list_flatten(rows["shares"]).to_numpy()
        sides.append(filled[np.lexsort(filled.T)])  # the same texts give the same model in any order
    return sides[0], sides[1]


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_any: int = 12_000, most_traits: int = 600) -> ToxicityModel:
    """Fit the model on documents labelled ``toxic`` = 1 and on a draw of all documents.

    ``doc_id`` joins both tables.  Labels of 0 serve only to estimate the toxic
    share of all text.  At most ``most_toxic`` confirmed and ``most_any`` other
    texts are used, drawn by a hash of the id; with fewer all are.  The traits
    are the ``most_traits`` that set the confirmed texts apart best.  Labels
    without id, value or document are left out; without a confirmed text, or a
    trait that sets them apart, every text gets the smoothed share of toxic labels.
    """
    drawn = lambda rows, most: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    judged, found = labels.filter("doc_id is not null and toxic in (0, 1)").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (found + 1) / (judged + 2)
    confirmed = drawn(labels.filter("doc_id is not null and toxic = 1").select("doc_id").distinct(), most_toxic)
    others = drawn(docs.filter("doc_id is not null").select("doc_id"), most_any).distinct()
    ids = confirmed.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    sample = Staging(docs.sparkSession, "toxicity").write(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("toxic", "text"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    same_for_all = ToxicityModel(float(np.log(prior / (1 - prior))), np.zeros(0, np.int64), np.zeros(0))
    if len(sizes) < 2:
        return same_for_all
    share, usual = F.col("in_toxic") / sizes[True], (F.col("in_any") + 1) / sizes[False]
    telling = (_trait_counts(sample).filter((F.col("in_toxic") >= max(2, sizes[True] // 200)) & (share > 1.5 * usual))
               .orderBy(F.desc(share * F.log(share / usual)), "trait").limit(most_traits))
    traits = np.sort(np.array([r.trait for r in telling.select("trait").collect()], np.int64))
    if not len(traits):
        return same_for_all
    toxic, any_text = _trait_shares(sample, traits)
    weights = fit_risk(toxic * PER_CENT, any_text * PER_CENT, prior)
    return ToxicityModel(float(weights[-1]), traits, weights[:-1] * float(PER_CENT))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add the probability that each row's whole text is toxic; null and blank texts get that of no words.

    A column that has the new name is replaced, all others stay.
    """
    kept = [c for c in docs.columns if c != score_column]
    names = [f"_{k}" for k in range(len(kept))]
    given = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)), F.col(f"`{text_column}`").alias("_text"))
    schema = StructType([*given.drop("_text").schema, StructField("_score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(model.score(batch["_text"]))], names=schema.names)

    return given.mapInArrow(score, schema).toDF(*kept, score_column)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row's label is kept back for testing: one in four, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()))
    scored = score_toxicity(docs, model, score_column="score").select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
