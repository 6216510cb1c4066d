"""Counts and conditional weights of id pairs within one snapshot file.

A state table has one row per token occurrence.  For a key pair ``(a, b)``
(any two of document, topic and token id) the count ``n(a, b)`` is the number
of rows with the pair, and the conditional weight is ``n(a, b) / n(a)``: the
share of ``a``'s rows that have ``b``.  Rows with a null key are dropped
before counting, pairs that never occur have no row and nothing is smoothed.

Every function keeps the leading ``group`` columns (``file_id`` for one file,
``bundle_id``/``position`` for bundles) as part of the key, so all files are
handled by one plan.

Normalising needs the total per ``a``.  How it is joined back depends on how
many rows one ``a`` holds in the count table:

* ``"window"``: a window partitioned by ``a``; right when ``a`` has few
  members (a document or token spreads over at most ``n_topics`` topics).
* ``"broadcast"``: totals aggregated map-side and broadcast; right when ``a``
  is a topic, since one topic can hold a third of all rows and a window would
  put it in one task, while the totals table is tiny.
* ``"join"``: totals joined back by shuffle; adaptive execution splits a hot
  key.  For documents against tokens, where one document can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicstate.operators.sizing import broadcast_bounded

# Canonical names of the state columns used as keys.
CANONICAL = {"doc": "document_id", "topic": "topic_id", "typeindex": "token_id", "type": "token"}


def canonical_columns(state: DataFrame) -> DataFrame:
    """Rename ``doc``, ``topic``, ``typeindex`` and ``type`` to ``document_id``,
    ``topic_id``, ``token_id`` and ``token``; other columns stay."""
    return state.withColumnsRenamed({k: v for k, v in CANONICAL.items() if k in state.columns})


def pair_counts(state: DataFrame, keys: list[str], group: list[str] | tuple = ("file_id",),
                count_col: str = "n") -> DataFrame:
    """Rows per ``group + keys``, null keys dropped first.  Aggregated map-side
    before the shuffle, so a hot key costs one row per map task."""
    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
    return (state.where(present)
            .groupBy(*group, *keys)
            .agg(F.count(F.lit(1)).alias(count_col)))


def group_totals(counts: DataFrame, group: list[str], count_col: str = "n", total_col: str = "total") -> DataFrame:
    """Sum of counts per group (partial aggregation; tiny for topic groups)."""
    return counts.groupBy(*group).agg(F.sum(count_col).alias(total_col))


def normalise(counts: DataFrame, group: list[str], count_col: str = "n", weight_col: str = "weight",
              method: str = "window", totals_bound: int | None = None) -> DataFrame:
    """Add ``weight = count / total count of the group`` and drop the count."""
    if method == "window":
        total = F.sum(count_col).over(Window.partitionBy(*group))
        out = counts.withColumn(weight_col, F.col(count_col) / total)
    else:
        totals = group_totals(counts, group, count_col, "_total")
        if method == "broadcast":
            totals = broadcast_bounded(totals, totals_bound)
        out = counts.join(totals, list(group), "inner").withColumn(weight_col, F.col(count_col) / F.col("_total"))
        out = out.drop("_total")
    return out.drop(count_col)


def conditional_weights(state: DataFrame, a: str, b: str, group=("file_id",), method: str = "window",
                        totals_bound: int | None = None) -> DataFrame:
    """``n(a, b) / n(a)`` per group, for canonical key columns ``a`` and ``b``."""
    counts = pair_counts(state, [a, b], group)
    return normalise(counts, [*group, a], method=method, totals_bound=totals_bound)


def prune_weights(weights: DataFrame, min_weight: float = 0.001, weight_col: str = "weight") -> DataFrame:
    """Drop negligible weights (keeps a weight exactly equal to ``min_weight``).
    The rest is not rescaled."""
    return weights.where(F.col(weight_col) >= F.lit(min_weight))
