"""Fixed phrases of a topic: series of its words that stand together more often than by chance.

The state is first reduced to different stretches, series of neighbouring tokens
of one topic, with their counts; most are short and come again and again.  Two
words can only join where their pair is frequent enough, so stretches are cut at
all other places, and only what is left between the cuts is counted in full.
Both tables are written once, as several steps read them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicstate.sources.tables import written_once
from topicstate.sources.warehouse import StateWarehouse

TOPIC = ["file_id", "topic_id"]


def topic_stretches(wh: StateWarehouse) -> DataFrame:
    """Different ``ids`` series of neighbouring tokens with one topic, as long as they go, and how often each occurs (``n``).

    A document position that a file holds twice, or with a null, ends a stretch."""
    by_pos = Window.partitionBy("file_id", "doc").orderBy("pos")
    rows = wh.state("doc", "pos", "typeindex", "topic").where("doc is not null and pos is not null")
    again = F.coalesce(F.lag("pos").over(by_pos) == F.col("pos"), F.lit(False)) | F.coalesce(F.lead("pos").over(by_pos) == F.col("pos"), F.lit(False))
    single = rows.withColumn("again", again).where("not again and typeindex is not null and topic is not null")
    goes_on = (F.lag("pos").over(by_pos) == F.col("pos") - 1) & (F.lag("topic").over(by_pos) == F.col("topic"))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    numbered = single.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(by_pos))
    series = F.transform(F.array_sort(F.collect_list(F.struct("pos", "typeindex"))), lambda x: x["typeindex"])
    return (numbered.groupBy("file_id", "doc", "stretch", F.col("topic").alias("topic_id")).agg(series.alias("ids"))
            .groupBy(*TOPIC, "ids").agg(F.count("*").alias("n")))


def _parts_between_cuts(stretches: DataFrame, least: float) -> DataFrame:
    """Stretches cut between words whose pair occurs fewer than ``least`` times in the topic."""
    long = stretches.where(F.size("ids") > 1)
    pairs = long.select("*", F.posexplode(F.expr("transform(sequence(1, size(ids) - 1), i -> slice(ids, i, 2))")).alias("at", "pair"))
    frequent = pairs.groupBy(*TOPIC, "pair").agg(F.sum("n").alias("_f")).where(F.col("_f") >= least)
    marked = pairs.join(frequent, [*TOPIC, "pair"], "left").groupBy(*TOPIC, "ids", "n").agg(
        F.array_sort(F.collect_list(F.when(F.col("_f").isNull(), F.col("at") + 1))).alias("cuts"))
    edges = F.concat(F.array(F.lit(0)), "cuts", F.array(F.size("ids")))
    parts = F.expr("transform(sequence(1, size(edges) - 1), k -> slice(ids, edges[k - 1] + 1, edges[k] - edges[k - 1]))")
    cut = marked.withColumn("edges", edges).select(*TOPIC, F.explode(parts).alias("ids"), "n")
    return stretches.where(F.size("ids") == 1).union(cut).groupBy(*TOPIC, "ids").agg(F.sum("n").alias("n"))


def joined_lengths(size: int, counts: dict[tuple[int, int], int], total: int, min_score: float) -> list[int]:
    """Lengths of the parts that a series of single words ends up in.

    ``counts`` has the frequency of every series that could be a part, by its
    start and length.  The two neighbours with the highest score are joined, the
    first ones if several have it, until none reaches ``min_score``."""
    parts = [(k, 1) for k in range(size)]
    while len(parts) > 1:
        scores = []
        for (start, length), (after, more) in zip(parts, parts[1:]):
            both = counts.get((start, length + more))
            chance = counts[start, length] * counts[after, more] / total if both else 0
            scores.append(round((both - chance) / math.sqrt(both), 9) if both else -math.inf)
        best = max(scores)
        if best < min_score:
            break
        at = scores.index(best)
        parts[at : at + 2] = [(parts[at][0], parts[at][1] + parts[at + 1][1])]
    return [length for _, length in parts]


def topic_phrases(wh: StateWarehouse, min_score: float = 5.0) -> DataFrame:
    """Each topic's phrases and single words per snapshot file, with how often each is left after joining.

    Two neighbours join if they occur together often enough beyond chance: their
    count less the expected one, over the root of the count, is ``min_score`` at least."""
    if min_score <= 0:
        raise ValueError(f"min_score must be above 0, got {min_score!r}")
    least = min_score**2 * (1 - 1e-9)  # a pair's score is at most the root of its count
    stretches = written_once(topic_stretches(wh), "topic-stretches")
    parts = written_once(_parts_between_cuts(stretches, least), "stretch-parts")
    total = parts.groupBy(*TOPIC).agg(F.sum(F.col("n") * F.size("ids")).alias("total"))
    starts = parts.select("*", F.explode(F.sequence(F.lit(1), F.size("ids"))).alias("start"))
    series = (starts.select("*", F.explode(F.expr("sequence(1, size(ids) - start + 1)")).alias("length"))
              .withColumn("series", F.slice("ids", F.col("start"), F.col("length"))))
    counts = series.groupBy(*TOPIC, "series").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    known = (series.where(F.size("ids") > 1).join(counts, [*TOPIC, "series"]).groupBy(*TOPIC, "ids", "n")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"), F.collect_list("f").alias("counts")))

    @F.pandas_udf("array<int>")
    def lengths(size: pd.Series, starts: pd.Series, lengths: pd.Series, counts: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([joined_lengths(s, dict(zip(zip((a - 1).tolist(), b.tolist()), c.tolist())), t, min_score)
                          for s, a, b, c, t in zip(size, starts, lengths, counts, total)], dtype=object)

    joined = known.join(F.broadcast(total) if wh.topic_slots < 1_000_000 else total, TOPIC).withColumn(
        "sizes", lengths(F.size("ids"), "starts", "lengths", "counts", "total"))
    left = F.expr("""transform(sequence(1, size(sizes)),
                     k -> slice(ids, aggregate(slice(sizes, 1, k - 1), 0, (sum, v) -> sum + v) + 1, sizes[k - 1]))""")
    phrases = joined.select(*TOPIC, F.explode(left).alias("ids"), "n").union(parts.where(F.size("ids") == 1).select(*TOPIC, "ids", "n"))
    return (phrases.groupBy(*TOPIC, "ids").agg(F.sum("n").alias("n"))
            .select(*TOPIC, F.array_join(F.col("ids").cast("array<string>"), " ").alias("token_ids"), F.size("ids").alias("words"), "n"))
