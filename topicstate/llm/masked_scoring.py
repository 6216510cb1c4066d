"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side, never from
itself.  The sum of the logarithms of these conditional probabilities is the
text's pseudo-log-likelihood; per word, it tells fluent text from noise.

A word's class is predicted in two steps, first its branch and then the class in
that branch, which takes far fewer sums than comparing all classes (Goodman,
"Classes for Fast Maximum Entropy Training", 2001).

All words are counted.  Common words have a class of their own, the rest fall into
groups by hash; the more different words there are, the more classes.  A grouped
word's probability is that of its group times its share of the group's occurrences.
Every task trains the network in numpy on its own documents, masking each word
once, and the results are averaged by tree, weighted by positions.  Rounds use
different documents, so after the last every word of the corpus has been predicted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicstate.llm.staging import Staging
from topicstate.llm.word_hashes import random_words, word_hashes

#: Fewest classes, and numbers of a hidden state.
CLASSES, WIDTH = 256, 24
#: Tasks hold the counts of words that are more than one in so many; those of rarer words are joined.
HELD = 1 << 22
#: Places around the predicted word.
AROUND = (-2, -1, 1, 2)
#: Rounds of averaging.
ROUNDS = 2
#: Positions computed at once, rows handled at once, and models added up by one task.
CHUNK, PIECE, FAN = 4096, 256, 64


def class_count(vocabulary: int) -> int:
    """Classes for so many different words, a square number; a quarter of them are groups."""
    return max(CLASSES, math.isqrt(math.isqrt(vocabulary) // 4) ** 2)


class Network(NamedTuple):
    """Inputs per place and class (the last class is "no word"), and outputs with biases for branches and for the classes in each."""

    inputs: np.ndarray
    branches: np.ndarray
    branch_bias: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        """Small fixed weights, and biases that give each class its frequency.  The number of classes is a square."""
        classes, size = len(counts), math.isqrt(len(counts))
        draw = lambda shape, seed: ((random_words(math.prod(shape), seed) >> np.uint64(40)).astype(np.float32) / 2**24 - 0.5).reshape(shape) * 0.2
        own = (np.asarray(counts, float) + 1).reshape(size, size)
        return cls(draw((len(AROUND), classes + 1, WIDTH), 11), draw((WIDTH, size), 13), np.log(own.sum(axis=1) / own.sum()).astype(np.float32),
                   draw((size, WIDTH, size), 12), np.log(own / own.sum(axis=1, keepdims=True)).astype(np.float32))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.inputs[k][around[k]] for k in range(len(AROUND))))

    def _by_branch(self, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]], np.ndarray]:
        """An order that puts words of a branch together, where each branch lies in it, and the words' classes in their branches."""
        branch, place = np.divmod(words, len(self.bias))
        order = np.argsort(branch.astype(np.uint16), kind="stable")
        edges = np.searchsorted(branch[order], np.arange(len(self.bias) + 1)).tolist()
        return order, [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], place[order]

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Of each word, given the classes around it (one line per place)."""
        result = np.empty(len(words))

        def chosen(scores: np.ndarray, classes: np.ndarray) -> np.ndarray:
            own = scores[np.arange(len(scores)), classes]
            return own - np.log(np.exp(scores, out=scores).sum(axis=1))

        for at in range(0, len(words), CHUNK):
            order, parts, place = self._by_branch(words[at : at + CHUNK])
            hidden = self.hidden(around[:, at : at + CHUNK][:, order])
            logs = chosen(hidden @ self.branches + self.branch_bias, words[at : at + CHUNK][order] // len(self.bias))
            for branch, part in parts:
                logs[part] += chosen(hidden[part] @ self.outputs[branch] + self.bias[branch], place[part])
            result[at + order] = logs
        return result

    def train(self, around: np.ndarray, words: np.ndarray, squares: Network, rate: float = 0.05) -> None:
        """One step of Adagrad on a batch; ``squares`` remembers how far each weight has moved."""
        order, parts, place = self._by_branch(words)
        around, hidden = around[:, order], self.hidden(around[:, order])

        def mistakes(scores: np.ndarray, classes: np.ndarray) -> np.ndarray:
            wrong = np.exp(scores, out=scores)
            wrong /= wrong.sum(axis=1, keepdims=True) * len(words)
            wrong[np.arange(len(classes)), classes] -= np.float32(1 / len(words))
            return wrong

        wrong = mistakes(hidden @ self.branches + self.branch_bias, words[order] // len(self.bias))
        slopes = Network(np.zeros_like(self.inputs), hidden.T @ wrong, wrong.sum(axis=0), np.zeros_like(self.outputs), np.zeros_like(self.bias))
        back = wrong @ self.branches.T
        for branch, part in parts:
            wrong = mistakes(hidden[part] @ self.outputs[branch] + self.bias[branch], place[part])
            slopes.outputs[branch], slopes.bias[branch] = hidden[part].T @ wrong, wrong.sum(axis=0)
            back[part] += wrong @ self.outputs[branch].T
        back *= 1 - hidden**2
        for k in range(len(AROUND)):
            order = np.argsort(around[k].astype(np.uint16 if self.bias.size < 1 << 16 else np.int64), kind="stable")
            classes = around[k][order]
            firsts = np.flatnonzero(np.diff(classes, prepend=-1))
            slopes.inputs[k][classes[firsts]] = np.add.reduceat(back[order], firsts)
        for weights, slope, square in zip(self, slopes, squares):
            square += slope**2
            weights -= rate * slope / np.sqrt(square + 1e-8)

    def packed(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self]).astype(np.float64)

    def unpacked(self, values: np.ndarray) -> Network:
        parts = np.split(values.astype(np.float32), np.cumsum([w.size for w in self])[:-1])
        return Network(*(p.reshape(w.shape) for p, w in zip(parts, self)))


def word_classes(texts: pa.Array, common: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each word, classes around it, index of each row's first word, and the words' hashes.

    ``common`` holds the sorted hashes of the words with a class of their own.
    The last quarter of the classes are groups.
    """
    hashes, rows = word_hashes(texts)
    groups = classes // 4
    place = np.searchsorted(common, hashes)
    found = np.append(common, np.uint64(0))[place] == hashes
    group = ((hashes >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
    words = np.where(found & (place < len(common)), place, classes - groups + group)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    around = np.full((len(AROUND), len(words)), classes)
    for k, step in enumerate(AROUND):
        at, to = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        around[k][at] = np.where(row[at] == row[to], words[to], classes)
    return words, around, rows, hashes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            yield batch.slice(at, PIECE)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(word_hashes(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])


def _trained(batches: Iterator[pa.RecordBatch], network: Network, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The weights after this task's documents, times the positions it has learned from."""
    network = network.unpacked(network.packed())
    squares, learned = Network(*(np.zeros_like(w) for w in network)), 0
    waiting, kept = [], 0

    def learn() -> None:
        nonlocal learned, waiting, kept
        around, words = (np.concatenate(parts, axis=-1) for parts in zip(*waiting))
        for at in range(0, len(words), CHUNK):
            network.train(around[:, at : at + CHUNK], words[at : at + CHUNK], squares)
        learned, waiting, kept = learned + len(words), [], 0

    for piece in _pieces(batches):
        words, around, *_ = word_classes(piece["text"], common, network.bias.size)
        waiting.append((around, words))
        kept += len(words)
        if kept >= CHUNK:
            learn()
    if kept:
        learn()
    if learned:
        yield pa.RecordBatch.from_pydict({"positions": [learned], "weights": [network.packed() * learned]},
                                         pa.schema([("positions", pa.int64()), ("weights", pa.list_(pa.float64()))]))


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    positions, weights = 0, None
    for batch in batches:
        for number, values in zip(batch["positions"].to_pylist(), batch["weights"]):
            values = values.values.to_numpy()
            positions, weights = positions + number, values.copy() if weights is None else weights + values
    if positions:
        yield pa.RecordBatch.from_pydict({"positions": [positions], "weights": [weights]},
                                         pa.schema([("positions", pa.int64()), ("weights", pa.list_(pa.float64()))]))


class Scorer(NamedTuple):
    """A trained network, the hashes of its common words, and how often each word occurs.

    ``totals`` has the occurrences of each group, ``held`` the sorted hashes of
    frequent words and ``held_counts`` their counts; ``counts`` has all ``vocabulary`` words.
    """

    network: Network
    common: np.ndarray
    totals: np.ndarray
    held: np.ndarray
    held_counts: np.ndarray
    counts: DataFrame
    vocabulary: int


def learn_words(docs: DataFrame, text_column: str = "text") -> Scorer:
    """Count the words of all texts and train the network on all of them.

    Null and blank texts teach nothing; without any word the scorer knows only
    that all classes are equally likely.
    """
    staging = Staging(docs.sparkSession, "masked-scoring")
    texts = docs.select(F.col(f"`{text_column}`").alias("text"))
    schema = "positions long, weights array<double>"
    counts = staging.write(texts.mapInArrow(_counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")))
    vocabulary, occurrences = counts.agg(F.count("word"), F.coalesce(F.sum("count"), F.lit(0))).first()
    classes = class_count(vocabulary)
    groups = classes // 4
    hashes = lambda table: table["word"].to_numpy(np.int64).view(np.uint64)

    top = counts.orderBy(F.desc("count"), "word").limit(classes - groups).toPandas()
    common = np.sort(hashes(top))
    start = np.zeros(classes)
    start[np.searchsorted(common, hashes(top))] = top["count"]
    group = F.shiftrightunsigned("word", 32) % groups
    totals = np.zeros(groups)
    for row in counts.groupBy(group.alias("group")).agg(F.sum("count").alias("count")).collect():
        totals[row["group"]] = row["count"]
    np.subtract.at(totals, ((hashes(top) >> np.uint64(32)) % np.uint64(groups)).astype(np.int64), top["count"].to_numpy(np.float64))
    start[classes - groups :] = totals
    held = counts.filter(F.col("count") > occurrences / HELD).toPandas()
    order = np.argsort(hashes(held))

    network = Network.start(start)
    for turn in range(ROUNDS):
        own = texts.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        models = staging.write(own.mapInArrow(lambda b, n=network: _trained(b, n, common), schema))
        left = models.count()
        while left > 1:
            left = -(-left // FAN)
            models = staging.write(models.repartition(left).mapInArrow(_added, schema))
        total = models.first()
        if total:
            network = network.unpacked(np.array(total["weights"]) / total["positions"])
    return Scorer(network, common, totals, hashes(held)[order], held["count"].to_numpy(np.float64)[order], counts, vocabulary)


def score_words(docs: DataFrame, scorer: Scorer, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_words``, ``log_probability`` (sum over all words) and ``mean_log_probability`` of each row.

    The whole text counts.  Null and blank texts have a sum of 0 and no mean.
    Words that the scorer has never seen share one occurrence in each group; each
    gets the part it would have if there were as many of them as known words.
    """
    network, common, totals, held, held_counts, counts, vocabulary = scorer
    held_logs, group_logs, classes = np.log(held_counts), np.log(totals + 1), network.bias.size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for piece in _pieces(batches):
            words, around, rows, hashes = word_classes(piece["text"], common, classes)
            logs = network.log_probabilities(around, words)
            grouped = np.flatnonzero(words >= classes - len(totals))
            place = np.searchsorted(held, hashes[grouped])
            known = np.append(held, np.uint64(0))[place] == hashes[grouped]
            known &= place < len(held)
            logs[grouped] -= group_logs[words[grouped] - (classes - len(totals))]
            logs[grouped[known]] += held_logs[place[known]]
            rare = grouped[~known]
            sums = np.concatenate(([0.0], np.cumsum(logs)))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, rows), pa.int32()), pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + piece.num_rows)), piece["id"], pa.array(np.diff(rows)),
                                              pa.array(np.diff(sums[rows])), lists], names=["row", "id", "n_words", "part", "rare"])
            row += piece.num_rows

    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    schema = rows.select(F.lit(0).cast("long").alias("row"), "id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("part"),
                         F.array(F.lit(0).cast("long")).alias("rare")).schema
    parts = Staging(docs.sparkSession, "word-scores").write(rows.mapInArrow(scored, schema))
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    logs = rare.groupBy("row").agg(F.sum(F.coalesce(F.ln("count"), F.lit(-math.log(vocabulary + 1)))).alias("logs"))
    scores = parts.join(logs, "row", "left").select(
        F.col("id").alias(id_column), "n_words", (F.col("part") + F.coalesce("logs", F.lit(0.0))).alias("log_probability"))
    return scores.withColumn("mean_log_probability", F.try_divide("log_probability", "n_words"))


def document_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of all documents under a network trained on them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_words(docs, learn_words(docs))
