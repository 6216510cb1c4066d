"""Merging the snapshots of a bundle.

A bundle is an ordered list of snapshot files (positions); a file listed twice
counts twice and ``S`` is the number of positions.  Three merges disagree on
purpose and all are kept:

* **averaged**: ``sum_s w_s(a, b) / sum_s sum_b w_s(a, b)``, which for
  normalised weights is their mean over the positions that have ``a``;
* **pooled**: ``sum_s n_s(a, b) / sum_s n_s(a)``, counts pooled first, so
  larger snapshots weigh more;
* **mean count**: ``sum_s n_s(a, b) / S``, the sufficient statistics, where a
  position without the pair (or without any rows) counts as zero.

Inputs are per-file tables (``file_id`` plus keys); they are expanded to
positions by a broadcast join with the bundle list, which is small.  Sums of
weights are folded in position order so the result does not depend on how the
data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicstate.operators.sizing import broadcast_bounded
from topicstate.operators.weights import normalise


def ordered_sum(order_col: str, value_col: str) -> Column:
    """Sum of ``value_col`` over a group, added in ``order_col`` order.

    Used where a group holds one value per bundle position (at most ``S``), so
    the list is small; fixing the order makes the floating-point sum exact to
    the bit on any partitioning."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))))
    return F.aggregate(items, F.lit(0.0).cast("double"), lambda acc, x: acc + x["v"])


def expand_to_positions(per_file: DataFrame, positions: DataFrame) -> DataFrame:
    """Repeat each per-file row for every bundle position listing its file."""
    return per_file.join(positions, "file_id", "inner")


def averaged_weights(file_weights: DataFrame, positions: DataFrame, a: str, b: str,
                     method: str = "window", presence_bound: int | None = None) -> DataFrame:
    """Weights of ``(a, b)`` summed over a bundle's positions, whatever their
    numbers, and divided by the sum over all ``b`` of the same ``a``.

    For weights that sum to 1 in every snapshot this is their mean over the
    positions having ``a``; pruned or unnormalised tables are rescaled.  Totals
    are added as decimals and rounded to 12 places, so they depend neither on the
    order of rows nor on rounding, and equal weights stay equal.
    ``method="window"`` takes them within the same partitioning (for
    documents), ``method="broadcast"`` from a small table with a row per ``a``
    (for topics, whose groups are huge)."""
    return averaged_positions(expand_to_positions(file_weights, positions), a, b, method, presence_bound)


def averaged_positions(pw: DataFrame, a: str, b: str, method: str = "window", presence_bound: int | None = None) -> DataFrame:
    """``averaged_weights`` for weights that are already given per bundle position."""
    merged = pw.groupBy("bundle_id", a, b).agg(ordered_sum("position", "weight").alias("_s"))
    total = F.sum(F.col("_s").cast("decimal(38,18)"))
    if method == "window":
        merged = merged.withColumn("_t", F.round(total.over(Window.partitionBy("bundle_id", a)), 12))
    else:
        merged = merged.join(broadcast_bounded(merged.groupBy("bundle_id", a).agg(F.round(total, 12).alias("_t")), presence_bound),
                             ["bundle_id", a], "inner")
    return merged.select("bundle_id", a, b, (F.col("_s") / F.col("_t").cast("double")).alias("weight"))


def merge_weight_tables(tables: DataFrame, a: str, b: str, group: tuple[str, ...] = (),
                        totals_bound: int | None = None) -> DataFrame:
    """Merge stacked weight tables of any origin and scale into one distribution per ``a``.

    ``tables`` holds the rows of all tables, one below the other.  A pair's
    weights are added up and divided by all weights of its ``a``, so pruned or
    unnormalised tables still give shares that sum to 1, and a table that kept
    more of ``a`` counts more.  The share is null where the total is 0."""
    merged = tables.groupBy(*group, a, b).agg(F.sum("weight").alias("_s"))
    totals = broadcast_bounded(merged.groupBy(*group, a).agg(F.sum("_s").alias("_t")), totals_bound)
    share = F.col("_s") / F.nullif("_t", F.lit(0.0))
    return merged.join(totals, [*group, a], "inner").select(*group, a, b, share.alias("weight"))


def summed_counts(file_counts: DataFrame, positions: DataFrame, a: str, b: str, count_col: str = "n") -> DataFrame:
    """Counts of ``(a, b)`` summed over a bundle's positions."""
    pc = expand_to_positions(file_counts, positions)
    return pc.groupBy("bundle_id", a, b).agg(F.sum(count_col).alias(count_col))


def pooled_weights(file_counts: DataFrame, positions: DataFrame, a: str, b: str, method: str = "window",
                   totals_bound: int | None = None) -> DataFrame:
    """Counts pooled over positions, then normalised per ``(bundle, a)``."""
    pooled = summed_counts(file_counts, positions, a, b)
    return normalise(pooled, ["bundle_id", a], method=method, totals_bound=totals_bound).select(
        "bundle_id", a, b, "weight")


def mean_counts(file_counts: DataFrame, positions: DataFrame, bundle_sizes: DataFrame, a: str, b: str,
                sizes_bound: int | None = None) -> DataFrame:
    """``n_z``: the pair's counts summed over all positions, divided by ``S``."""
    summed = summed_counts(file_counts, positions, a, b)
    sizes = broadcast_bounded(bundle_sizes, sizes_bound)
    return summed.join(sizes, "bundle_id", "inner").select(
        "bundle_id", a, b, (F.col("n") / F.col("S")).alias("n_z"))
