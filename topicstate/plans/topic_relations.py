"""How topics relate: one-to-one partners in another run, and a tree of ever broader themes.

Distances between topics come from Spark joins over shared words.  What is
gathered per pair of runs or per bundle is only its square table of distances,
whose size depends on the number of topics and not on the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicstate.operators.assignment import cheapest_matching
from topicstate.plans.bundles import averaged_topic_token_weights
from topicstate.plans.runs import topic_distances_between_runs
from topicstate.sources.warehouse import StateWarehouse


def _square(table: pd.DataFrame, a: str, b: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted topics of both columns and the distances between them as a matrix."""
    first, row = np.unique(table[a], return_inverse=True)
    second, column = np.unique(table[b], return_inverse=True)
    matrix = np.zeros((len(first), len(second)))
    matrix[row, column] = table["distance"]
    return first, second, matrix


def one_to_one_topic_matching(wh: StateWarehouse) -> DataFrame:
    """Pair the topics of every two runs one to one, with the least sum of distances.

    Topics of the larger run that stay alone have no partner, so snapshots of
    both runs can be merged without two topics of a run under one label."""

    def match(table: pd.DataFrame) -> pd.DataFrame:
        topics, others, distances = _square(table, "topic_a", "topic_b")
        partner = cheapest_matching(distances)
        alone = partner < 0
        found = np.where(alone, np.nan, distances[np.arange(len(topics)), partner])
        return pd.DataFrame({
            "run_a": table["run_a"].iloc[0], "run_b": table["run_b"].iloc[0], "topic_a": topics,
            "topic_b": pd.Series(others[partner], dtype="Int32").mask(alone),
            "distance": pd.Series(found, dtype="Float64").mask(alone), "total_distance": np.nansum(found)})

    return topic_distances_between_runs(wh).groupBy("run_a", "run_b").applyInPandas(
        match, "run_a long, run_b long, topic_a int, topic_b int, distance double, total_distance double")


def topic_distances_within_bundles(wh: StateWarehouse) -> DataFrame:
    """Jensen-Shannon divergence in bits between every two topics of a bundle, the lower topic first."""
    weights = averaged_topic_token_weights(wh)
    one = weights.select("bundle_id", F.col("topic_id").alias("topic_a"), "token_id", F.col("weight").alias("p"))
    two = weights.select("bundle_id", F.col("topic_id").alias("topic_b"), "token_id", F.col("weight").alias("q"))
    # words that only one topic has add half their weight; shared ones add a term that falls short of that
    both = F.col("p") + F.col("q")
    saved = (both - F.col("p") * F.log2(2 * F.col("p") / both) - F.col("q") * F.log2(2 * F.col("q") / both)) / 2
    shared = (one.join(two, ["bundle_id", "token_id"]).where("topic_a < topic_b")
              .groupBy("bundle_id", "topic_a", "topic_b").agg(F.sum(saved).alias("saved")))
    topics = weights.select("bundle_id", F.col("topic_id").alias("topic_a")).distinct()
    pairs = topics.join(topics.withColumnRenamed("topic_a", "topic_b"), "bundle_id").where("topic_a < topic_b")
    distance = F.greatest(1 - F.coalesce("saved", F.lit(0.0)), F.lit(0.0))
    return pairs.join(shared, ["bundle_id", "topic_a", "topic_b"], "left").select("bundle_id", "topic_a", "topic_b", distance.alias("distance"))


def join_nearest_groups(distances: np.ndarray) -> list[tuple[list[int], list[int], float]]:
    """Join the two groups with the least mean distance until one is left, from a table that is filled above its diagonal.

    Means are compared rounded to 9 decimals; of equally near pairs the first
    one in order of the groups' lowest members is joined."""
    count = len(distances)
    sums = np.triu(distances, 1)
    sums += sums.T
    sizes, groups = np.ones(count), {k: [k] for k in range(count)}
    means = np.where(np.tri(count, dtype=bool), np.inf, np.round(sums, 9))
    steps, last = [], 0.0
    while len(groups) > 1:
        a, b = divmod(int(means.argmin()), count)
        last = max(last, sums[a, b] / (sizes[a] * sizes[b]))  # rounding could make it fall in the last digits
        steps.append((groups[a], groups[b], last))
        groups[a] = sorted(groups[a] + groups.pop(b))
        sizes[a] += sizes[b]
        sums[a] += sums[b]
        sums[:, a] = sums[a]
        means[b], means[:, b] = np.inf, np.inf
        left = np.array([k for k in groups if k != a], int)
        means[np.minimum(left, a), np.maximum(left, a)] = np.round(sums[a, left] / (sizes[a] * sizes[left]), 9)
    return steps


def topic_tree(wh: StateWarehouse) -> DataFrame:
    """Each bundle's topics joined step by step into ever broader themes."""

    def build(table: pd.DataFrame) -> pd.DataFrame:
        topics = np.union1d(table["topic_a"], table["topic_b"])
        matrix = np.zeros((len(topics),) * 2)
        matrix[np.searchsorted(topics, table["topic_a"]), np.searchsorted(topics, table["topic_b"])] = table["distance"]
        steps = join_nearest_groups(matrix)
        named = lambda side: [topics[step[side]].tolist() for step in steps]
        return pd.DataFrame({"bundle_id": table["bundle_id"].iloc[0], "step": range(1, len(steps) + 1), "left_topics": named(0),
                             "right_topics": named(1), "distance": [step[2] for step in steps]})

    return topic_distances_within_bundles(wh).groupBy("bundle_id").applyInPandas(
        build, "bundle_id long, step int, left_topics array<int>, right_topics array<int>, distance double")
