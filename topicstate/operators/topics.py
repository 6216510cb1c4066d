"""Per-topic rankings of words.

A topic's word distribution has as many rows as the vocabulary, and there are
few topics, so ranking inside a window partitioned by topic would put a whole
vocabulary in one task.  ``top_ranked`` relies on Spark's window group limit:
for ``row_number() <= k`` with k up to ``spark.sql.optimizer.
windowGroupLimitThreshold`` (1000 by default) every map task keeps only its
local top k per topic before the shuffle.  For a larger k every group is first
ranked in ``PARTS`` parts by as many tasks.  Ties always go to the lower id, so
rankings are total and reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rankings longer than this get no window group limit from Spark, so groups are ranked in parts first.
LONG_RANKING, PARTS = 1000, 64


def check_limit(n: int, name: str = "n_tokens") -> int:
    if n is None or int(n) < 0:
        raise ValueError(f"{name} must be 0 or more, got {n!r}")
    return int(n)


def top_ranked(df: DataFrame, group_cols: list[str], order: list[Column], limit: int,
               rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..limit within each group by ``order`` (a total order)."""
    if limit > LONG_RANKING:
        part = F.pmod(F.xxhash64(*(c for c in df.columns if c not in group_cols)), F.lit(PARTS))
        in_part = Window.partitionBy(*group_cols, "_part").orderBy(*order)
        df = df.withColumn("_part", part).withColumn("_place", F.row_number().over(in_part)).where(F.col("_place") <= limit).drop("_part", "_place")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= F.lit(limit))


def rank_by_weight(weights: DataFrame, group_cols: list[str], limit: int, id_col: str = "token_id",
                   weight_col: str = "weight") -> DataFrame:
    """Heaviest first; equal weights go to the lower id."""
    return top_ranked(weights, group_cols, [F.col(weight_col).desc(), F.col(id_col).asc()], limit)


def joined_tokens(ranked_spelled: DataFrame, group_cols: list[str], rank_col: str = "rank",
                  token_col: str = "token") -> DataFrame:
    """Spellings joined by single spaces in rank order; a missing spelling keeps
    its slot as an empty string."""
    items = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(token_col).alias("t"))))
    return ranked_spelled.groupBy(*group_cols).agg(
        F.array_join(F.transform(items, lambda x: F.coalesce(x["t"], F.lit(""))), " ").alias("tokens"))


def top_tokens(weights: DataFrame, spellings: DataFrame, group_cols: list[str], n_tokens: int = 500,
               id_col: str = "token_id") -> DataFrame:
    """One row per group (e.g. bundle and topic) present in ``weights``: its
    ``n_tokens`` heaviest ids spelled and joined, and the constant ``alpha``.

    ``spellings`` has ``group_cols[:-1] + [id_col, "token"]``: the spelling
    scope is the group without the topic."""
    n_tokens = check_limit(n_tokens)
    scope = list(group_cols[:-1])
    if n_tokens == 0:
        groups = weights.select(*group_cols).distinct()
        return groups.select(*group_cols, F.lit("").alias("tokens"), F.lit(0.0).alias("alpha"))
    ranked = rank_by_weight(weights, group_cols, n_tokens, id_col)
    spelled = ranked.join(spellings.select(*scope, id_col, "token"), [*scope, id_col], "left")
    text = joined_tokens(spelled, group_cols)
    return text.select(*group_cols, "tokens", F.lit(0.0).alias("alpha"))


def entropy(weights: DataFrame, group_cols: list[str], weight_col: str = "weight",
            count_name: str = "tokens") -> DataFrame:
    """``-sum w ln w`` per group and the number of weights (aggregated map-side)."""
    return weights.groupBy(*group_cols).agg(
        (F.lit(0.0) - F.sum(F.col(weight_col) * F.log(F.col(weight_col)))).alias("entropy"),
        F.count(F.lit(1)).alias(count_name))
