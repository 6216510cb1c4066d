"""Connected components by alternating large-star and small-star steps.

Both steps replace links by links to the smallest known neighbour and keep the
components as they are (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014).  When nothing changes, every node links to the smallest node of
its component.  The smallest neighbours are written before they are joined: then
both sides of the join come straight from a shuffle, and Spark splits the links of
a hub over tasks.  No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicstate.llm.staging import Staging


def _large_star(links: DataFrame, staging: Staging) -> tuple[DataFrame, DataFrame]:
    """The new links, and the written table that they read."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    low = staging.write(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct(), low


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.toDF("a", "b")).distinct()


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node`` and ``component`` for every node of the links in columns ``a`` and ``b`` (long).

    ``component`` is the smallest node that can be reached.  Links with a null
    end and links of a node to itself say nothing and are ignored; repeated
    links count once.  Without links the result is empty.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    table, before = staging.write(links), None
    while True:
        now = table.select(state).first()[0]
        if now == before or now[0] == 0:
            break
        before, last = now, table
        starred, low = _large_star(table, staging)
        table = staging.write(_small_star(starred))
        staging.drop(last, low)
    return table.toDF("node", "component").union(table.select("b", "b").distinct())
