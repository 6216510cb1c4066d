"""Which draws of a sampler run to merge, and how much they tell about each topic.

All lists here hold one number per snapshot file of a run, so they stay small
however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicstate.plans.files import topic_sizes_per_file
from topicstate.plans.runs import file_runs, snapshot_log_likelihood
from topicstate.sources.warehouse import StateWarehouse

#: Correlations below this end the sum over ever more distant draws.
LEAST_CORRELATION = 1e-9


def kept_draws(wh: StateWarehouse) -> DataFrame:
    """Files of each run after its burn-in, numbered by ``draw`` from 0; ``draws`` is their number.

    Burn-in is the part, below half of the run, without which the mean log
    likelihood per token has the least estimated error."""
    in_order = Window.partitionBy("run_id").orderBy("iteration", "file_id")
    rest = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    files = (snapshot_log_likelihood(wh).join(file_runs(wh), "file_id")
             .select("run_id", "file_id", (F.row_number().over(in_order) - 1).alias("before"), F.count("*").over(rest).alias("left"),
                     (F.var_pop("per_token").over(rest) / F.count("*").over(rest)).alias("error")))
    begins = (files.where("before < left").groupBy("run_id")  # fewer files before than from here on
              .agg(F.min(F.struct("error", "before", F.col("file_id").alias("first_file_id"), F.col("left").alias("draws"))).alias("cut")))
    return (files.join(wh.files_broadcast(begins), "run_id").where("before >= cut.before")
            .select("run_id", "file_id", (F.col("before") - F.col("cut.before")).alias("draw"), "cut.first_file_id",
                    F.col("cut.draws").cast("int").alias("draws")))


def run_convergence_report(wh: StateWarehouse) -> DataFrame:
    """Per run and topic: the first draw to keep, the topic's mean share, and how precise that is.

    Draws that follow each other are alike, so they count as fewer,
    ``effective_draws``; ``error`` is the standard error of the mean that follows."""
    wh = wh.staged("doc", "typeindex", "topic")
    shares = topic_sizes_per_file(wh).join(wh.files_broadcast(kept_draws(wh)), "file_id")
    topics = shares.groupBy("run_id", "topic_id", "first_file_id", "draws").agg(
        F.map_from_entries(F.collect_list(F.struct("draw", "share"))).alias("found"))
    values = topics.withColumn("y", F.expr("transform(sequence(0, draws - 1), k -> coalesce(try_element_at(found, k), 0D))"))
    spread = (values.withColumn("share", F.expr("aggregate(y, 0D, (sum, v) -> sum + v) / draws"))
              .withColumn("off", F.expr("transform(y, v -> v - share)"))
              .withColumn("squares", F.expr("aggregate(off, 0D, (sum, v) -> sum + v * v)"))
              .withColumn("constant", F.array_min("y") == F.array_max("y")))
    apart = F.expr("""transform(if(draws > 1, sequence(1, draws - 1), array()),
                      k -> aggregate(sequence(0, draws - 1 - k), 0D, (sum, i) -> sum + off[i] * off[i + k]) / nullif(squares, 0))""")
    # the sum goes on while ``open``
    total = F.expr(f"""aggregate(apart, named_struct('sum', 0D, 'open', true),
                       (s, r) -> if(s.open and r >= {LEAST_CORRELATION}, named_struct('sum', s.sum + r, 'open', true),
                                    named_struct('sum', s.sum, 'open', false)), s -> s.sum)""")
    counted = spread.withColumn("apart", apart).withColumn(
        "effective_draws", F.when(~F.col("constant"), F.col("draws") / (1 + 2 * total)))
    error = (F.when(F.col("draws") == 1, None).when(F.col("constant"), 0.0)
             .otherwise(F.sqrt(F.col("squares") / (F.col("draws") - 1) / F.col("effective_draws"))))
    return counted.select("run_id", "topic_id", "first_file_id", "draws", "share", "effective_draws", error.alias("error"))
