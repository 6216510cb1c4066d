"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, folder) and works on all documents that the stage
before has kept.  ``run`` writes every stage's result below the shared checkpoint
folder and reads it again, so a lost executor never costs finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicstate.llm.benchmark_leaks import without_leaks
from topicstate.llm.near_duplicates import without_near_duplicates
from topicstate.llm.piece_encoding import encode_pieces, model_path
from topicstate.llm.quality_model import learn_quality, score_quality
from topicstate.llm.staging import Staging

#: Documents with a lower probability to be good are dropped.
LEAST_QUALITY = 0.3


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model, learned from the labels, doesn't reject."""
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs, model, score_column="_quality")
    return scored.filter(scored["_quality"] >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles, similarity 0.8."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def add_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, and whether they decode to its text again."""
    encoded = encode_pieces(docs, model_path())
    same = encoded["decoded"].eqNullSafe(encoded["text"])
    return encoded.withColumn("exact", same).drop("decoded")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", add_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, folder))
    return docs
