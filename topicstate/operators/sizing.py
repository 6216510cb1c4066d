"""When to broadcast a join side, and how many tasks share a large table.

A broadcast copies a table to every executor, so it is only safe for a table
whose size is bounded by something known before the job runs: a dimension
table such as ``state_files`` (counted, which is cheap), or an aggregate whose
row count is bounded by such a table (per-file topic totals are at most the
sum of the runs' topic counts).  Anything else is left to Spark: adaptive
execution measures the real size at run time, converts small sides to
broadcasts and splits skewed partitions of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count hinted as a broadcast.  Broadcast sides here are narrow
# (a few ids and a number), so this stays far below executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_bounded(df: DataFrame, row_bound: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``row_bound``, a proven upper bound on the rows of
    ``df``, is within ``limit``; otherwise return ``df`` unchanged."""
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(df)
    return df


def broadcast_dimension(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a small dimension table after counting it.

    Only for tables that are small by design (files, runs, bundles): counting
    them is a cheap job, and a table over the limit is joined by shuffle."""
    return broadcast_bounded(df, df.count(), limit)


# Rows of a large table that one task removes copies from.
TASK_ROWS = 1_000_000


def task_count(rows: int | None, task_rows: int = TASK_ROWS) -> int | None:
    """How many tasks share a table of ``rows`` rows; None, for the session's setting, if it is small or unknown."""
    return -(-rows // task_rows) if rows is not None and rows > 2 * task_rows else None


def distinct_by_key(df: DataFrame, key: list[str], rows: int | None, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` without copies of rows, for a table of ``rows`` rows (None: unknown) where few rows share a ``key``.

    Such rows can't be combined before the shuffle.  They are dealt by key to
    tasks of about ``task_rows`` rows, so a task's memory doesn't grow with the table."""
    if tasks := task_count(rows, task_rows):
        df = df.repartition(tasks, *key)
    return df.distinct()
