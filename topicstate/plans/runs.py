"""Run-level diagnostics: coverage, consistency and convergence of a sampler run.

Snapshot files of one run should describe the same corpus, so documents,
positions and tokens line up across them, while topic assignments settle as
the sampler converges.  Per-run file lists are small tables derived from
``state_files`` and broadcast; all measures over state rows are aggregations
keyed by run and document or position, never by run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicstate.functions.special import log_gamma
from topicstate.operators import weights as W
from topicstate.operators.sizing import broadcast_bounded
from topicstate.sources.state_sql import with_file_state
from topicstate.sources.warehouse import StateWarehouse


def file_runs(wh: StateWarehouse) -> DataFrame:
    """(file_id, run_id, iteration) of every snapshot file, broadcastable."""
    return wh.files_broadcast(wh.state_files.select("file_id", "run_id", "iteration"))


def files_with_rows(wh: StateWarehouse) -> DataFrame:
    """Files whose state has at least one row (bounded by the file list)."""
    loaded = wh.loaded_file_ids
    parsed = wh.ingested.select("file_id").distinct()
    return loaded.unionByName(parsed).distinct()


def consecutive_files(wh: StateWarehouse) -> DataFrame:
    """Per run, each file with state rows paired with the next one by
    (iteration, file_id).  A small table: one row per file."""
    files = files_with_rows(wh).join(file_runs(wh), "file_id", "inner")
    order = Window.partitionBy("run_id").orderBy("iteration", "file_id")
    return (files.withColumn("next_file_id", F.lead("file_id").over(order))
            .where(F.col("next_file_id").isNotNull())
            .select("run_id", "file_id", "next_file_id"))


def run_summary(wh: StateWarehouse) -> DataFrame:
    """Files, rows, documents, token ids and topics in use per run.

    Each distinct count is its own two-step aggregation (distinct per run and
    value, then count), all over one shared scan of the file state."""
    state = wh.state("doc", "typeindex", "topic").join(file_runs(wh).select("file_id", "run_id"), "file_id", "inner")

    def distinct_count(column: str, name: str) -> DataFrame:
        return (state.where(F.col(column).isNotNull()).select("run_id", column).distinct()
                .groupBy("run_id").agg(F.count(F.lit(1)).alias(name)))

    files = wh.state_files.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"))
    with_rows = (files_with_rows(wh).join(file_runs(wh), "file_id")
                 .groupBy("run_id").agg(F.count(F.lit(1)).alias("files_with_rows")))
    rows = state.groupBy("run_id").agg(F.count(F.lit(1)).alias("state_rows"))
    parts = [files, with_rows, rows, distinct_count("doc", "documents"), distinct_count("typeindex", "token_ids"),
             distinct_count("topic", "topics_used")]
    out = wh.runs.select("run_id", "n_topics")
    for part in parts:
        out = out.join(broadcast_bounded(part, wh.file_count), "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("run_id", *[F.coalesce(c, zero).alias(c) for c in
                                  ("files", "files_with_rows", "state_rows", "documents", "token_ids",
                                   "topics_used")], "n_topics")


def run_document_coverage(wh: StateWarehouse) -> DataFrame:
    """Documents missing from some of their run's files that have rows."""
    run_files = files_with_rows(wh).join(file_runs(wh), "file_id", "inner")
    per_run = wh.files_broadcast(run_files.groupBy("run_id").agg(
        F.array_sort(F.collect_list("file_id")).alias("_run_files")))
    docs = (wh.state("doc").where(F.col("doc").isNotNull()).select("file_id", "doc").distinct()
            .join(file_runs(wh).select("file_id", "run_id"), "file_id", "inner")
            .groupBy("run_id", "doc").agg(F.collect_set("file_id").alias("_files")))
    return (docs.join(per_run, "run_id", "inner")
            .where(F.size("_files") < F.size("_run_files"))
            .select("run_id", "doc", F.size("_files").alias("files_with_doc"),
                    F.size("_run_files").alias("files_in_run"),
                    F.array_sort(F.array_except("_run_files", "_files")).alias("missing_file_ids")))


def run_position_mismatches(wh: StateWarehouse) -> DataFrame:
    """(doc, pos) positions of a run whose files disagree on the token id, or
    where one file holds the position on two lines."""
    state = (wh.state("doc", "pos", "typeindex")
             .where(F.col("doc").isNotNull() & F.col("pos").isNotNull() & F.col("typeindex").isNotNull())
             .join(file_runs(wh).select("file_id", "run_id"), "file_id", "inner"))
    grouped = state.groupBy("run_id", "doc", "pos").agg(
        F.array_sort(F.collect_set("typeindex")).alias("token_ids"),
        F.size(F.collect_set("file_id")).alias("files"),
        F.count(F.lit(1)).alias("_rows"))
    return (grouped.where((F.size("token_ids") >= 2) | (F.col("_rows") > F.col("files")))
            .select("run_id", "doc", "pos", "token_ids", "files"))


def single_positions(wh: StateWarehouse) -> DataFrame:
    """(file, doc, pos) held on exactly one line, with its topic."""
    state = wh.state("doc", "pos", "topic").where(
        F.col("doc").isNotNull() & F.col("pos").isNotNull() & F.col("topic").isNotNull())
    return (state.groupBy("file_id", "doc", "pos")
            .agg(F.count(F.lit(1)).alias("_lines"), F.first("topic").alias("topic"))
            .where(F.col("_lines") == 1).drop("_lines"))


def topic_assignment_churn(wh: StateWarehouse) -> DataFrame:
    """Share of shared token positions whose topic changed between consecutive
    snapshots of a run."""
    pairs = wh.files_broadcast(consecutive_files(wh))
    positions = single_positions(wh)
    first = positions.join(pairs, "file_id", "inner")
    second = positions.select(F.col("file_id").alias("next_file_id"), "doc", "pos",
                              F.col("topic").alias("_next_topic"))
    shared = (first.join(second, ["next_file_id", "doc", "pos"], "inner")
              .groupBy("run_id", "file_id", "next_file_id")
              .agg(F.count(F.lit(1)).alias("shared"),
                   F.sum(F.when(F.col("topic") != F.col("_next_topic"), 1).otherwise(0)).cast("long")
                   .alias("changed")))
    zero = F.lit(0).cast("long")
    out = pairs.join(shared, ["run_id", "file_id", "next_file_id"], "left")
    return out.select("run_id", "file_id", "next_file_id", F.coalesce("shared", zero).alias("shared"),
                      F.coalesce("changed", zero).alias("changed"),
                      F.when(F.coalesce("shared", zero) > 0, F.col("changed") / F.col("shared")).alias("churn"))


def file_topic_token_weights(wh: StateWarehouse) -> DataFrame:
    return W.conditional_weights(W.canonical_columns(wh.state("topic", "typeindex")), "topic_id", "token_id",
                                 method="broadcast",
                                 totals_bound=wh.topic_slots)


def snapshot_weight_drift(wh: StateWarehouse) -> DataFrame:
    """Total variation distance of each topic's word distribution between
    consecutive snapshots of a run (1 when the topic is in one file only)."""
    pairs = wh.files_broadcast(consecutive_files(wh))
    weights = file_topic_token_weights(wh)
    keys = ["run_id", "file_id", "next_file_id", "topic_id", "token_id"]
    w1 = weights.join(pairs, "file_id", "inner").select(*keys, F.col("weight").alias("_w1"))
    w2 = (weights.withColumnRenamed("file_id", "next_file_id").join(pairs, "next_file_id", "inner")
          .select(*keys, F.col("weight").alias("_w2")))
    joined = w1.join(w2, keys, "full_outer")
    return (joined.groupBy("run_id", "file_id", "next_file_id", "topic_id")
            .agg((F.lit(0.5) * F.sum(F.abs(F.coalesce("_w1", F.lit(0.0)) - F.coalesce("_w2", F.lit(0.0)))))
                 .alias("_tv"),
                 F.count("_w1").alias("_n1"), F.count("_w2").alias("_n2"))
            .select("run_id", "file_id", "next_file_id", "topic_id",
                    F.when((F.col("_n1") == 0) | (F.col("_n2") == 0), F.lit(1.0)).otherwise(F.col("_tv"))
                    .alias("distance")))


def snapshot_log_likelihood(wh: StateWarehouse) -> DataFrame:
    """Collapsed log likelihood of each snapshot's assignments under its run's
    symmetric Dirichlet priors (document-topic and topic-word parts)."""
    state = wh.state("doc", "typeindex", "topic").where(
        F.col("doc").isNotNull() & F.col("typeindex").isNotNull() & F.col("topic").isNotNull())
    params = wh.files_broadcast(
        wh.state_files.join(wh.runs, "run_id", "left").select(
            "file_id", F.col("alpha_sum").alias("_alpha_sum"),
            (F.col("alpha_sum") / F.col("n_topics")).alias("_alpha"), F.col("beta").alias("_beta")))
    alpha_sum, alpha, beta = F.col("_alpha_sum"), F.col("_alpha"), F.col("_beta")
    n_dk = state.groupBy("file_id", "doc", "topic").agg(F.count(F.lit(1)).alias("_n")).join(params, "file_id")
    docs = (n_dk.groupBy("file_id", "doc", "_alpha_sum")
            .agg(F.sum("_n").alias("_nd"), F.sum(log_gamma(alpha + F.col("_n")) - log_gamma(alpha)).alias("_s"))
            .select("file_id", (log_gamma(alpha_sum) - log_gamma(alpha_sum + F.col("_nd")) + F.col("_s"))
                    .alias("_doc_ll"), "_nd"))
    doc_part = docs.groupBy("file_id").agg(F.sum("_doc_ll").alias("_doc_part"), F.sum("_nd").alias("tokens"))
    vocab = state.select("file_id", "typeindex").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("_V"))
    n_kw = (state.groupBy("file_id", "topic", "typeindex").agg(F.count(F.lit(1)).alias("_n"))
            .join(params, "file_id"))
    topics = (n_kw.groupBy("file_id", "topic", "_beta")
              .agg(F.sum("_n").alias("_nk"), F.sum(log_gamma(beta + F.col("_n")) - log_gamma(beta)).alias("_s"))
              .join(wh.files_broadcast(vocab), "file_id"))
    vb = F.col("_V") * beta
    topic_part = (topics.select("file_id", (log_gamma(vb) - log_gamma(vb + F.col("_nk")) + F.col("_s")).alias("_t"))
                  .groupBy("file_id").agg(F.sum("_t").alias("_topic_part")))
    return (doc_part.join(wh.files_broadcast(topic_part), "file_id")
            .select("file_id", "tokens", (F.col("_doc_part") + F.col("_topic_part")).alias("log_likelihood"))
            .withColumn("per_token", F.col("log_likelihood") / F.col("tokens")))


def late_loaded_rows(wh: StateWarehouse, max_delay_hours: float = 24.0) -> DataFrame:
    """Loaded rows stored more than ``max_delay_hours`` after their file was written."""
    written = wh.files_broadcast(wh.state_files.where(F.col("written_at").isNotNull())
                                 .select("file_id", "written_at"))
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("written_at")
    return (wh.loaded_rows("loaded_at").join(written, "file_id", "inner")
            .where(delay_us > F.lit(int(max_delay_hours * 3600 * 1_000_000)))
            .select("file_id", "line_no", "loaded_at", F.floor(delay_us / F.lit(1_000_000)).cast("long")
                    .alias("delay_seconds")))


def _file_pairs(files: DataFrame) -> DataFrame:
    """(file_a, file_b) with file_a < file_b over a small file list."""
    a = files.select(F.col("file_id").alias("file_a"))
    b = files.select(F.col("file_id").alias("file_b"))
    return a.join(b, F.col("file_a") < F.col("file_b"))


def topic_similarity_across_files(wh: StateWarehouse) -> DataFrame:
    """Jensen-Shannon divergence (bits) between every topic of one file and
    every topic of another.

    Only tokens shared by both topics need a join: with ``S_p`` and ``S_q`` the
    weight the two topics put on shared tokens,
    ``JS = (1 - S_p)/2 + (1 - S_q)/2 + 1/2 sum_shared [p log2(2p/(p+q)) + q log2(2q/(p+q))]``.
    The token join fans out at most (topics of file a) x (topics of file b)
    per token, which is the size of the result itself."""
    weights = file_topic_token_weights(wh)
    files = files_with_rows(wh)
    pairs = broadcast_bounded(_file_pairs(files), wh.file_count ** 2)
    pa = weights.select(F.col("file_id").alias("file_a"), F.col("topic_id").alias("topic_a"), "token_id",
                        F.col("weight").alias("_p"))
    qb = weights.select(F.col("file_id").alias("file_b"), F.col("topic_id").alias("topic_b"), "token_id",
                        F.col("weight").alias("_q"))
    m = F.col("_p") + F.col("_q")
    term = (F.col("_p") * F.log2(F.lit(2.0) * F.col("_p") / m) + F.col("_q") * F.log2(F.lit(2.0) * F.col("_q") / m))
    shared = (pa.join(pairs, "file_a").join(qb, ["file_b", "token_id"])
              .groupBy("file_a", "file_b", "topic_a", "topic_b")
              .agg(F.sum("_p").alias("_sp"), F.sum("_q").alias("_sq"), F.sum(term).alias("_t")))
    topics = weights.select("file_id", "topic_id").distinct()
    ta = topics.select(F.col("file_id").alias("file_a"), F.col("topic_id").alias("topic_a"))
    tb = topics.select(F.col("file_id").alias("file_b"), F.col("topic_id").alias("topic_b"))
    grid = ta.join(pairs, "file_a").join(tb, "file_b")
    out = grid.join(shared, ["file_a", "file_b", "topic_a", "topic_b"], "left")
    js = F.lit(0.5) * ((F.lit(1.0) - F.coalesce("_sp", F.lit(0.0))) + (F.lit(1.0) - F.coalesce("_sq", F.lit(0.0)))
                       + F.coalesce("_t", F.lit(0.0)))
    return out.select("file_a", "file_b", "topic_a", "topic_b",
                      F.least(F.greatest(js, F.lit(0.0)), F.lit(1.0)).alias("js"))


def topic_correlation(wh: StateWarehouse) -> DataFrame:
    """Pearson correlation between topics' weights over a file's documents,
    absent weights counting as 0.

    Sums of products come from a join of the document-topic table with itself
    on (file, document): at most n_topics^2 rows per document."""
    weights = W.conditional_weights(W.canonical_columns(wh.state("doc", "topic")), "document_id", "topic_id",
                                    method="window")
    n_docs = wh.files_broadcast(weights.groupBy("file_id").agg(F.count_distinct("document_id").alias("_N")))
    sums = weights.groupBy("file_id", "topic_id").agg(F.sum("weight").alias("_s"),
                                                      F.sum(F.col("weight") * F.col("weight")).alias("_ss"))
    a = weights.select("file_id", "document_id", F.col("topic_id").alias("topic_a"), F.col("weight").alias("_wa"))
    b = weights.select("file_id", "document_id", F.col("topic_id").alias("topic_b"), F.col("weight").alias("_wb"))
    cross = (a.join(b, ["file_id", "document_id"]).where(F.col("topic_a") < F.col("topic_b"))
             .groupBy("file_id", "topic_a", "topic_b").agg(F.sum(F.col("_wa") * F.col("_wb")).alias("_sab")))
    sa = sums.select("file_id", F.col("topic_id").alias("topic_a"), F.col("_s").alias("_sa"),
                     F.col("_ss").alias("_ssa"))
    sb = sums.select("file_id", F.col("topic_id").alias("topic_b"), F.col("_s").alias("_sb"),
                     F.col("_ss").alias("_ssb"))
    grid = sa.join(sb, "file_id").where(F.col("topic_a") < F.col("topic_b"))
    out = (grid.join(cross, ["file_id", "topic_a", "topic_b"], "left").join(n_docs, "file_id"))
    n = F.col("_N")
    cov = n * F.coalesce("_sab", F.lit(0.0)) - F.col("_sa") * F.col("_sb")
    var_a = n * F.col("_ssa") - F.col("_sa") * F.col("_sa")
    var_b = n * F.col("_ssb") - F.col("_sb") * F.col("_sb")
    tiny = F.lit(1e-12)
    degenerate = (var_a <= tiny * n * F.col("_ssa")) | (var_b <= tiny * n * F.col("_ssb"))
    corr = F.when(degenerate, F.lit(None).cast("double")).otherwise(cov / F.sqrt(var_a * var_b))
    return out.select("file_id", "topic_a", "topic_b", corr.alias("correlation"))


def topic_distances_between_runs(wh: StateWarehouse) -> DataFrame:
    """Jensen-Shannon divergence in bits between all topics of every two runs, the lower run first.

    A run's topic-word distribution pools the counts of all its files with
    rows.  The divergence is computed on shared tokens as in
    ``topic_similarity_across_files``."""
    runs = file_runs(wh).select("file_id", "run_id")
    counts = W.pair_counts(W.canonical_columns(wh.state("topic", "typeindex")).join(runs, "file_id"), ["topic_id", "token_id"],
                           group=["run_id"])
    weights = W.normalise(counts, ["run_id", "topic_id"], method="broadcast", totals_bound=wh.topic_slots)
    run_ids = weights.select(F.col("run_id").alias("file_id")).distinct()
    pairs = broadcast_bounded(_file_pairs(run_ids), wh.file_count ** 2).select(F.col("file_a").alias("run_a"),
                                                            F.col("file_b").alias("run_b"))
    pa = weights.select(F.col("run_id").alias("run_a"), F.col("topic_id").alias("topic_a"), "token_id",
                        F.col("weight").alias("_p"))
    qb = weights.select(F.col("run_id").alias("run_b"), F.col("topic_id").alias("topic_b"), "token_id",
                        F.col("weight").alias("_q"))
    m = F.col("_p") + F.col("_q")
    term = (F.col("_p") * F.log2(F.lit(2.0) * F.col("_p") / m) + F.col("_q") * F.log2(F.lit(2.0) * F.col("_q") / m))
    shared = (pa.join(pairs, "run_a").join(qb, ["run_b", "token_id"])
              .groupBy("run_a", "run_b", "topic_a", "topic_b")
              .agg(F.sum("_p").alias("_sp"), F.sum("_q").alias("_sq"), F.sum(term).alias("_t")))
    topics = weights.select("run_id", "topic_id").distinct()
    ta = topics.select(F.col("run_id").alias("run_a"), F.col("topic_id").alias("topic_a"))
    tb = topics.select(F.col("run_id").alias("run_b"), F.col("topic_id").alias("topic_b"))
    grid = ta.join(pairs, "run_a").join(tb, "run_b").join(shared, ["run_a", "run_b", "topic_a", "topic_b"], "left")
    js = F.lit(0.5) * ((F.lit(1.0) - F.coalesce("_sp", F.lit(0.0))) + (F.lit(1.0) - F.coalesce("_sq", F.lit(0.0)))
                       + F.coalesce("_t", F.lit(0.0)))
    return grid.select("run_a", "topic_a", "run_b", "topic_b",
                       F.least(F.greatest(js, F.lit(0.0)), F.lit(1.0)).alias("distance"))


def topic_alignment_across_runs(wh: StateWarehouse) -> DataFrame:
    """For every two runs, in both directions, each topic of the first run
    matched to the topic of the second run with the closest word distribution.

    ``mutual`` marks matches that are also the best match in the other
    direction, the pairs safe to combine."""
    scored = topic_distances_between_runs(wh).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_back"))
    turned = lambda x, y: F.when(F.col("_back"), F.col(y)).otherwise(F.col(x)).alias(x)
    scored = scored.select(turned("run_a", "run_b"), turned("topic_a", "topic_b"), turned("run_b", "run_a"),
                           turned("topic_b", "topic_a"), "distance")
    best_b = Window.partitionBy("run_a", "run_b", "topic_a").orderBy("distance", "topic_b")
    best_a = Window.partitionBy("run_a", "run_b", "topic_b").orderBy("distance", "topic_a")
    ranked = (scored.withColumn("_ra", F.row_number().over(best_b))
              .withColumn("_rb", F.row_number().over(best_a)))
    return (ranked.where(F.col("_ra") == 1)
            .select("run_a", "topic_a", "run_b", "topic_b", "distance", (F.col("_rb") == 1).alias("mutual")))


# -- DuckDB statements over the same tables ---------------------

_RUN_CTES = """
, fr AS (SELECT file_id, run_id, iteration FROM state_files),
with_rows AS (SELECT DISTINCT file_id FROM file_state),
rs AS (SELECT s.*, fr.run_id FROM file_state s JOIN fr USING (file_id)),
consecutive AS (
  SELECT * FROM (
    SELECT fr.run_id, fr.file_id,
           lead(fr.file_id) OVER (PARTITION BY fr.run_id ORDER BY fr.iteration, fr.file_id) AS next_file_id
    FROM fr JOIN with_rows USING (file_id)
  ) WHERE next_file_id IS NOT NULL
)"""

RUN_SUMMARY_SQL = with_file_state(_RUN_CTES + """
SELECT r.run_id,
       (SELECT count(*) FROM state_files f WHERE f.run_id = r.run_id) AS files,
       (SELECT count(*) FROM fr JOIN with_rows USING (file_id) WHERE fr.run_id = r.run_id) AS files_with_rows,
       (SELECT count(*) FROM rs WHERE rs.run_id = r.run_id) AS state_rows,
       (SELECT count(DISTINCT doc) FROM rs WHERE rs.run_id = r.run_id) AS documents,
       (SELECT count(DISTINCT typeindex) FROM rs WHERE rs.run_id = r.run_id) AS token_ids,
       (SELECT count(DISTINCT topic) FROM rs WHERE rs.run_id = r.run_id) AS topics_used,
       r.n_topics
FROM runs r""")

RUN_DOCUMENT_COVERAGE_SQL = with_file_state(_RUN_CTES + """
, run_files AS (
  SELECT run_id, list_sort(list(file_id)) AS fl FROM fr JOIN with_rows USING (file_id) GROUP BY run_id
), docs AS (
  SELECT run_id, doc, list_distinct(list(file_id)) AS dl FROM rs WHERE doc IS NOT NULL GROUP BY run_id, doc
)
SELECT run_id, doc, len(dl)::INTEGER AS files_with_doc, len(fl)::INTEGER AS files_in_run,
       list_sort(list_filter(fl, lambda x: NOT list_contains(dl, x))) AS missing_file_ids
FROM docs JOIN run_files USING (run_id) WHERE len(dl) < len(fl)""")

RUN_POSITION_MISMATCHES_SQL = with_file_state(_RUN_CTES + """
SELECT run_id, doc, pos, token_ids, files FROM (
  SELECT run_id, doc, pos, list_sort(list_distinct(list(typeindex))) AS token_ids,
         count(DISTINCT file_id)::INTEGER AS files, count(*) AS n
  FROM rs WHERE doc IS NOT NULL AND pos IS NOT NULL AND typeindex IS NOT NULL GROUP BY run_id, doc, pos
) WHERE len(token_ids) >= 2 OR n > files""")

TOPIC_ASSIGNMENT_CHURN_SQL = with_file_state(_RUN_CTES + """
, single AS (
  SELECT file_id, doc, pos, any_value(topic) AS topic FROM file_state
  WHERE doc IS NOT NULL AND pos IS NOT NULL AND topic IS NOT NULL
  GROUP BY file_id, doc, pos HAVING count(*) = 1
), cmp AS (
  SELECT c.run_id, c.file_id, c.next_file_id, count(*) AS shared,
         count(*) FILTER (WHERE a.topic <> b.topic) AS changed
  FROM consecutive c JOIN single a ON a.file_id = c.file_id
  JOIN single b ON b.file_id = c.next_file_id AND b.doc = a.doc AND b.pos = a.pos
  GROUP BY ALL
)
SELECT c.run_id, c.file_id, c.next_file_id, coalesce(shared, 0) AS shared, coalesce(changed, 0) AS changed,
       CASE WHEN coalesce(shared, 0) > 0 THEN changed / shared END AS churn
FROM consecutive c LEFT JOIN cmp USING (run_id, file_id, next_file_id)""")

_FILE_WEIGHTS_CTE = """
, fw AS (
  SELECT file_id, topic AS topic_id, typeindex AS token_id,
         count(*) / sum(count(*)) OVER (PARTITION BY file_id, topic) AS weight
  FROM file_state WHERE topic IS NOT NULL AND typeindex IS NOT NULL GROUP BY file_id, topic, typeindex
)"""

SNAPSHOT_WEIGHT_DRIFT_SQL = with_file_state(_RUN_CTES + _FILE_WEIGHTS_CTE + """
, a AS (SELECT c.run_id, c.file_id, c.next_file_id, w.topic_id, w.token_id, w.weight
        FROM consecutive c JOIN fw w ON w.file_id = c.file_id),
b AS (SELECT c.run_id, c.file_id, c.next_file_id, w.topic_id, w.token_id, w.weight
      FROM consecutive c JOIN fw w ON w.file_id = c.next_file_id)
SELECT run_id, file_id, next_file_id, topic_id,
       CASE WHEN count(a.weight) = 0 OR count(b.weight) = 0 THEN 1.0
            ELSE 0.5 * sum(abs(coalesce(a.weight, 0) - coalesce(b.weight, 0))) END AS distance
FROM a FULL OUTER JOIN b USING (run_id, file_id, next_file_id, topic_id, token_id)
GROUP BY run_id, file_id, next_file_id, topic_id""")

LATE_LOADED_ROWS_SQL = """
SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.loaded_at,
       floor((epoch_us(t.loaded_at) - epoch_us(f.written_at)) / 1000000)::BIGINT AS delay_seconds
FROM state_tokens t JOIN state_files f USING (file_id)
WHERE f.written_at IS NOT NULL AND t.loaded_at > f.written_at + INTERVAL 24 HOUR"""

TOPIC_SIMILARITY_ACROSS_FILES_SQL = with_file_state(_FILE_WEIGHTS_CTE + """
, files AS (SELECT DISTINCT file_id FROM file_state),
topics AS (SELECT DISTINCT file_id, topic_id FROM fw),
grid AS (
  SELECT a.file_id AS file_a, b.file_id AS file_b, a.topic_id AS topic_a, b.topic_id AS topic_b
  FROM topics a JOIN topics b ON a.file_id < b.file_id
)
SELECT g.file_a, g.file_b, g.topic_a, g.topic_b,
       least(greatest(0.5 * (
         (SELECT sum(CASE WHEN p.weight > 0 THEN p.weight * log2(2 * p.weight / (p.weight + coalesce(q.weight, 0))) ELSE 0 END)
          FROM fw p LEFT JOIN fw q ON q.file_id = g.file_b AND q.topic_id = g.topic_b AND q.token_id = p.token_id
          WHERE p.file_id = g.file_a AND p.topic_id = g.topic_a)
         + (SELECT sum(CASE WHEN q.weight > 0 THEN q.weight * log2(2 * q.weight / (q.weight + coalesce(p.weight, 0))) ELSE 0 END)
          FROM fw q LEFT JOIN fw p ON p.file_id = g.file_a AND p.topic_id = g.topic_a AND p.token_id = q.token_id
          WHERE q.file_id = g.file_b AND q.topic_id = g.topic_b)), 0), 1) AS js
FROM grid g""")

TOPIC_CORRELATION_SQL = with_file_state("""
, w AS (
  SELECT file_id, doc AS document_id, topic AS topic_id,
         count(*) / sum(count(*)) OVER (PARTITION BY file_id, doc) AS weight
  FROM file_state WHERE doc IS NOT NULL AND topic IS NOT NULL GROUP BY file_id, doc, topic
), docs AS (SELECT DISTINCT file_id, document_id FROM w),
topics AS (SELECT DISTINCT file_id, topic_id FROM w),
dense AS (
  SELECT d.file_id, d.document_id, t.topic_id, coalesce(w.weight, 0) AS weight
  FROM docs d JOIN topics t USING (file_id) LEFT JOIN w USING (file_id, document_id, topic_id)
)
SELECT a.file_id, a.topic_id AS topic_a, b.topic_id AS topic_b,
       CASE WHEN var_pop(a.weight) <= 1e-15 OR var_pop(b.weight) <= 1e-15 THEN NULL
            ELSE corr(a.weight, b.weight) END AS correlation
FROM dense a JOIN dense b ON a.file_id = b.file_id AND a.document_id = b.document_id AND a.topic_id < b.topic_id
GROUP BY a.file_id, a.topic_id, b.topic_id""")
