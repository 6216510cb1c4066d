"""Bundle-level tables: merged weights, counts, dictionary and topic summaries.

A bundle is an ordered list of snapshot files (``bundle_inputs``).  Per-file
counts are computed once per file and expanded to positions by a broadcast
join with the small bundle list, so a file used by several bundles, or twice
in one, is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicstate.operators import combine as C
from topicstate.operators import vocabulary as V
from topicstate.operators import weights as W
from topicstate.operators.ordering import combined_lead, dense_index
from topicstate.operators.sizing import broadcast_bounded
from topicstate.operators.topics import check_limit, entropy, rank_by_weight, top_ranked, top_tokens
from topicstate.session import scratch_path
from topicstate.sources.state_sql import with_file_state
from topicstate.sources.tsv import unique_folder_name
from topicstate.sources.warehouse import StateWarehouse

DOC_TOPIC = ("document_id", "topic_id")
TOPIC_TOKEN = ("topic_id", "token_id")


SOURCE_COLUMN = {"document_id": "doc", "topic_id": "topic", "token_id": "typeindex"}


def file_counts(wh: StateWarehouse, a: str, b: str) -> DataFrame:
    """Per-file pair counts on canonical columns."""
    return W.pair_counts(W.canonical_columns(wh.state(SOURCE_COLUMN[a], SOURCE_COLUMN[b])), [a, b])


def file_weights_from_counts(wh: StateWarehouse, counts: DataFrame, a: str) -> DataFrame:
    if a == "topic_id":
        return W.normalise(counts, ["file_id", a], method="broadcast", totals_bound=wh.topic_slots)
    return W.normalise(counts, ["file_id", a], method="window")


def bundle_topic_bound(wh: StateWarehouse) -> int:
    """Bound on (bundle, topic) pairs: positions times the largest topic count."""
    return wh.position_count * max(wh.max_topics, 1)


def bundle_state(wh: StateWarehouse) -> DataFrame:
    """The state rows of each bundle position, with canonical column names."""
    state = wh.state("doc", "typeindex", "type", "topic").select("file_id", "line_no", F.col("doc").alias("document_id"),
                                 F.col("typeindex").alias("token_id"), F.col("type").alias("token"),
                                 F.col("topic").alias("topic_id"))
    return state.join(wh.positions_broadcast(), "file_id", "inner").select(
        "bundle_id", F.col("position").cast("int").alias("snapshot"), "file_id", "line_no", "document_id",
        "token_id", "token", "topic_id")


def averaged_from_counts(wh: StateWarehouse, counts: DataFrame, a: str, b: str) -> DataFrame:
    weights = file_weights_from_counts(wh, counts, a)
    if a == "topic_id":
        return C.averaged_weights(weights, wh.positions_broadcast(), a, b, method="broadcast",
                                  presence_bound=bundle_topic_bound(wh))
    return C.averaged_weights(weights, wh.positions_broadcast(), a, b, method="window")


def averaged_document_topic_weights(wh: StateWarehouse) -> DataFrame:
    return averaged_from_counts(wh, file_counts(wh, *DOC_TOPIC), *DOC_TOPIC)


def averaged_topic_token_weights(wh: StateWarehouse) -> DataFrame:
    return averaged_from_counts(wh, file_counts(wh, *TOPIC_TOKEN), *TOPIC_TOKEN)


def mean_from_counts(wh: StateWarehouse, counts: DataFrame, a: str, b: str) -> DataFrame:
    return C.mean_counts(counts, wh.positions_broadcast(), wh.bundle_sizes, a, b, sizes_bound=wh.position_count)


def mean_document_topic_counts(wh: StateWarehouse) -> DataFrame:
    return mean_from_counts(wh, file_counts(wh, *DOC_TOPIC), *DOC_TOPIC)


def mean_topic_token_counts(wh: StateWarehouse) -> DataFrame:
    return mean_from_counts(wh, file_counts(wh, *TOPIC_TOKEN), *TOPIC_TOKEN)


def pooled_from_counts(wh: StateWarehouse, counts: DataFrame, a: str, b: str) -> DataFrame:
    if a == "topic_id":
        return C.pooled_weights(counts, wh.positions_broadcast(), a, b, method="broadcast",
                                totals_bound=bundle_topic_bound(wh))
    return C.pooled_weights(counts, wh.positions_broadcast(), a, b, method="window")


def pooled_document_topic_weights(wh: StateWarehouse) -> DataFrame:
    return pooled_from_counts(wh, file_counts(wh, *DOC_TOPIC), *DOC_TOPIC)


def pooled_topic_token_weights(wh: StateWarehouse) -> DataFrame:
    return pooled_from_counts(wh, file_counts(wh, *TOPIC_TOKEN), *TOPIC_TOKEN)


def bundle_dictionary(wh: StateWarehouse) -> DataFrame:
    spellings = V.first_lines(wh.state("typeindex", "type"))
    return V.bundle_dictionary(spellings.join(wh.positions_broadcast(), "file_id", "inner"))


def top_tokens_from(weights: DataFrame, dictionary: DataFrame, n_tokens: int) -> DataFrame:
    return top_tokens(weights, dictionary.select("bundle_id", "token_id", "token"), ["bundle_id", "topic_id"],
                      n_tokens)


def top_tokens_per_topic(wh: StateWarehouse, n_tokens: int = 500) -> DataFrame:
    """Each bundle topic's heaviest words by averaged weight, spelled by the bundle dictionary."""
    return top_tokens_from(averaged_topic_token_weights(wh), bundle_dictionary(wh), n_tokens)


def pruned_averaged_topic_token_weights(wh: StateWarehouse, min_weight: float = 0.001) -> DataFrame:
    """Averaged topic weights without negligible words, with the share kept per topic.
    The kept share is a per-topic sum, broadcast back."""
    kept = W.prune_weights(averaged_topic_token_weights(wh), min_weight)
    shares = broadcast_bounded(kept.groupBy("bundle_id", "topic_id").agg(F.sum("weight").alias("kept_share")),
                               bundle_topic_bound(wh))
    return kept.join(shares, ["bundle_id", "topic_id"], "inner").select(
        "bundle_id", "topic_id", "token_id", "weight", "kept_share")


def indexed_weights(wh: StateWarehouse, weights: DataFrame, a: str, b: str) -> DataFrame:
    """Weights or counts with a 0-based row number per bundle in (a, b) order.
    A topic with a large vocabulary is numbered by several tasks."""
    indexed = dense_index(weights.withColumn("_lead", combined_lead(F.col(a), F.col(b))), ["bundle_id"], ["_lead", a, b],
                          "row_index", groups_bound=wh.position_count)
    return indexed.select("bundle_id", "row_index", *[c for c in weights.columns if c != "bundle_id"])


def indexed_weight_export(wh: StateWarehouse) -> DataFrame:
    return indexed_weights(wh, averaged_document_topic_weights(wh), *DOC_TOPIC)


def merge_method_comparison(wh: StateWarehouse) -> DataFrame:
    """Averaged, pooled and mean-count merges of topic-token rows side by side.

    The three share one per-file count table; they have the same keys, so
    they are joined on the full key."""
    counts = file_counts(wh, *TOPIC_TOKEN)
    keys = ["bundle_id", *TOPIC_TOKEN]
    averaged = averaged_from_counts(wh, counts, *TOPIC_TOKEN).withColumnRenamed("weight", "averaged")
    pooled = pooled_from_counts(wh, counts, *TOPIC_TOKEN).withColumnRenamed("weight", "pooled")
    mean = mean_from_counts(wh, counts, *TOPIC_TOKEN)
    return (averaged.join(pooled, keys, "inner").join(mean, keys, "inner")
            .select(*keys, "averaged", "pooled", "n_z", (F.col("averaged") - F.col("pooled")).alias("difference")))


# -- summaries of the averaged weights -------------------------------------


def topic_prevalence(wh: StateWarehouse) -> DataFrame:
    """Average share of each topic over the bundle's documents."""
    weights = averaged_document_topic_weights(wh)
    per_topic = weights.groupBy("bundle_id", "topic_id").agg(F.sum("weight").alias("_sum"),
                                                             F.count(F.lit(1)).alias("documents"))
    docs = broadcast_bounded(weights.groupBy("bundle_id").agg(F.count_distinct("document_id").alias("_docs")),
                             wh.position_count)
    return per_topic.join(docs, "bundle_id").select(
        "bundle_id", "topic_id", (F.col("_sum") / F.col("_docs")).alias("prevalence"), "documents")


def dominant_topic_per_document(wh: StateWarehouse) -> DataFrame:
    """Heaviest topic per document (lowest topic id on ties) and the runner-up weight."""
    weights = averaged_document_topic_weights(wh)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("nw"), F.col("topic_id").alias("t"),
                                                    F.col("weight").alias("w"))))
    return (weights.groupBy("bundle_id", "document_id").agg(ordered.alias("_o"))
            .select("bundle_id", "document_id",
                    F.col("_o")[0]["t"].alias("topic_id"), F.col("_o")[0]["w"].alias("weight"),
                    F.coalesce(F.try_element_at("_o", F.lit(2))["w"], F.lit(0.0)).alias("runner_up_weight")))


def top_documents_per_topic(wh: StateWarehouse, n_docs: int = 20) -> DataFrame:
    """Documents carrying each topic most strongly (window group limit keeps the
    per-topic shuffle to n_docs rows per map task)."""
    n_docs = check_limit(n_docs, "n_docs")
    weights = averaged_document_topic_weights(wh)
    ranked = rank_by_weight(weights, ["bundle_id", "topic_id"], n_docs, id_col="document_id")
    return ranked.select("bundle_id", "topic_id", "rank", "document_id", "weight")


def topic_word_entropy(wh: StateWarehouse) -> DataFrame:
    return entropy(averaged_topic_token_weights(wh), ["bundle_id", "topic_id"], count_name="tokens")


def document_topic_entropy(wh: StateWarehouse) -> DataFrame:
    return entropy(averaged_document_topic_weights(wh), ["bundle_id", "document_id"], count_name="topics")


def topic_token_relevance(wh: StateWarehouse, lam: float = 0.6, n_tokens: int = 30) -> DataFrame:
    """Words ranked by ``lambda ln(phi) + (1 - lambda) ln(phi / p)``, where ``p``
    is the token's pooled share of the bundle's rows."""
    n_tokens = check_limit(n_tokens)
    counts = file_counts(wh, *TOPIC_TOKEN)
    phi = averaged_from_counts(wh, counts, *TOPIC_TOKEN)
    token_rows = (C.expand_to_positions(counts, wh.positions_broadcast())
                  .groupBy("bundle_id", "token_id").agg(F.sum("n").alias("_rows")))
    bundle_rows = broadcast_bounded(token_rows.groupBy("bundle_id").agg(F.sum("_rows").alias("_all")),
                                    wh.position_count)
    p = token_rows.join(bundle_rows, "bundle_id").select("bundle_id", "token_id",
                                                         (F.col("_rows") / F.col("_all")).alias("_p"))
    scored = phi.join(p, ["bundle_id", "token_id"], "inner").withColumn(
        "relevance", F.lit(lam) * F.log("weight") + F.lit(1.0 - lam) * F.log(F.col("weight") / F.col("_p")))
    ranked = top_ranked(scored, ["bundle_id", "topic_id"], [F.col("relevance").desc(), F.col("token_id").asc()],
                        n_tokens)
    spelled = ranked.join(bundle_dictionary(wh).select("bundle_id", "token_id", "token"),
                          ["bundle_id", "token_id"], "left")
    return spelled.select("bundle_id", "topic_id", "rank", "token_id", "token", "relevance")


def top_token_sets(wh: StateWarehouse, n_top: int) -> DataFrame:
    """Each bundle topic's first ``n_top`` token ids as ranked for top words."""
    return rank_by_weight(averaged_topic_token_weights(wh), ["bundle_id", "topic_id"], n_top)


def stopword_candidates(wh: StateWarehouse, n_top: int = 50, min_share: float = 0.5) -> DataFrame:
    """Token ids in the top ``n_top`` of at least ``min_share`` of a bundle's topics."""
    n_top = check_limit(n_top, "n_top")
    weights = averaged_topic_token_weights(wh)
    topics = broadcast_bounded(weights.groupBy("bundle_id").agg(F.count_distinct("topic_id").alias("_topics")),
                               wh.position_count)
    top = rank_by_weight(weights, ["bundle_id", "topic_id"], n_top)
    listed = top.groupBy("bundle_id", "token_id").agg(F.count(F.lit(1)).alias("topics"))
    return (listed.join(topics, "bundle_id")
            .withColumn("topic_share", F.col("topics") / F.col("_topics"))
            .where(F.col("topic_share") >= F.lit(min_share))
            .select("bundle_id", "token_id", "topics", "topic_share"))


def topic_top_word_overlap(wh: StateWarehouse, n_top: int = 20) -> DataFrame:
    """Shared top words and Jaccard index for every topic pair of a bundle.

    Pairs are found through the shared token ids (a self-join of the small
    top-word table on (bundle, token)); pairs sharing nothing come from the
    topic list, which has at most n_topics rows per bundle position."""
    n_top = check_limit(n_top, "n_top")
    top = top_token_sets(wh, n_top).select("bundle_id", "topic_id", "token_id")
    sizes = top.groupBy("bundle_id", "topic_id").agg(F.count(F.lit(1)).alias("_size"))
    all_topics = averaged_topic_token_weights(wh).select("bundle_id", "topic_id").distinct()
    all_topics = all_topics.join(sizes, ["bundle_id", "topic_id"], "left").fillna(0, ["_size"])
    a = all_topics.select("bundle_id", F.col("topic_id").alias("topic_a"), F.col("_size").alias("_size_a"))
    b = all_topics.select("bundle_id", F.col("topic_id").alias("topic_b"), F.col("_size").alias("_size_b"))
    pairs = a.join(b, "bundle_id").where(F.col("topic_a") < F.col("topic_b"))
    ta = top.select("bundle_id", F.col("topic_id").alias("topic_a"), "token_id")
    tb = top.select("bundle_id", F.col("topic_id").alias("topic_b"), "token_id")
    shared = (ta.join(tb, ["bundle_id", "token_id"]).where(F.col("topic_a") < F.col("topic_b"))
              .groupBy("bundle_id", "topic_a", "topic_b").agg(F.count(F.lit(1)).alias("_shared")))
    out = pairs.join(shared, ["bundle_id", "topic_a", "topic_b"], "left").fillna(0, ["_shared"])
    union = F.col("_size_a") + F.col("_size_b") - F.col("_shared")
    return out.select("bundle_id", "topic_a", "topic_b", F.col("_shared").cast("int").alias("shared"),
                      F.when(union > 0, F.col("_shared") / union).otherwise(F.lit(0.0)).alias("jaccard"))


def topic_coherence_npmi(wh: StateWarehouse, n_words: int = 10) -> DataFrame:
    """Mean NPMI over pairs of each topic's top words, from document co-occurrence.

    No pairs of documents or of a document's words are formed.  Top words are
    brought together by document, each once, before they meet the topics that
    they are top words of; so a (document, topic) gets the set of the topic's
    top-word ranks it contains without another shuffle;
    documents with the same set are counted together, and the word and pair
    document frequencies are read off that small (topic, set, count) table."""
    n_words = check_limit(n_words, "n_words")
    folder = scratch_path(wh.spark, unique_folder_name("top-words"))
    top_token_sets(wh, max(n_words, 1)).select("bundle_id", "topic_id", "token_id", "rank").write.parquet(folder)
    ranked = wh.spark.read.parquet(folder)
    top = ranked.where(F.col("rank") <= n_words)
    files = broadcast_bounded(wh.positions.select("bundle_id", "file_id").distinct(), wh.position_count)
    state = (wh.state("doc", "typeindex").join(files, "file_id")
             .where(F.col("doc").isNotNull())
             .select("bundle_id", F.col("doc").alias("document_id"), F.col("typeindex").alias("token_id")))
    n_docs = broadcast_bounded(state.groupBy("bundle_id").agg(F.count_distinct("document_id").alias("_N")),
                               wh.position_count)
    top_bound = bundle_topic_bound(wh) * max(n_words, 1)
    top_words = broadcast_bounded(top.select("bundle_id", "token_id").distinct(), top_bound)
    used = state.join(top_words, ["bundle_id", "token_id"], "left_semi").repartition("bundle_id", "document_id").distinct()
    present = (used.join(broadcast_bounded(top, top_bound), ["bundle_id", "token_id"], "inner")
               .groupBy("bundle_id", "document_id", "topic_id")
               .agg(F.array_sort(F.collect_set("rank")).alias("_ranks")))
    patterns = present.groupBy("bundle_id", "topic_id", "_ranks").agg(F.count(F.lit(1)).alias("_docs"))
    ra = top.select("bundle_id", "topic_id", F.col("rank").alias("_p"))
    rb = top.select("bundle_id", "topic_id", F.col("rank").alias("_q"))
    word_pairs = ra.join(rb, ["bundle_id", "topic_id"]).where(F.col("_p") < F.col("_q"))
    counted = word_pairs.join(patterns, ["bundle_id", "topic_id"], "left")
    has_p = F.coalesce(F.array_contains("_ranks", F.col("_p")), F.lit(False))
    has_q = F.coalesce(F.array_contains("_ranks", F.col("_q")), F.lit(False))
    docs = F.coalesce(F.col("_docs"), F.lit(0))
    freq = (counted.groupBy("bundle_id", "topic_id", "_p", "_q")
            .agg(F.sum(F.when(has_p, docs).otherwise(0)).alias("_di"),
                 F.sum(F.when(has_q, docs).otherwise(0)).alias("_dj"),
                 F.sum(F.when(has_p & has_q, docs).otherwise(0)).alias("_dij"))
            .join(n_docs, "bundle_id"))
    pij = F.col("_dij") / F.col("_N")
    pi = F.col("_di") / F.col("_N")
    pj = F.col("_dj") / F.col("_N")
    npmi = (F.when(F.col("_dij") == 0, F.lit(-1.0))
            .when(F.col("_dij") == F.col("_N"), F.lit(1.0))
            .otherwise(F.log(pij / (pi * pj)) / (-F.log(pij))))
    per_topic = freq.groupBy("bundle_id", "topic_id").agg(F.avg(npmi).alias("coherence"),
                                                           F.count(F.lit(1)).cast("int").alias("pairs"))
    topics = ranked.select("bundle_id", "topic_id").distinct()
    return (topics.join(per_topic, ["bundle_id", "topic_id"], "left")
            .select("bundle_id", "topic_id", "coherence", F.coalesce("pairs", F.lit(0)).alias("pairs")))


# -- DuckDB statements over the same tables ---------------------


def _counts_cte(a: str, a_name: str, b: str, b_name: str) -> str:
    return f"""
, counts AS (
  SELECT file_id, {a} AS {a_name}, {b} AS {b_name}, count(*) AS n FROM file_state
  WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL
), pc AS (
  SELECT p.bundle_id, p.position, c.* FROM counts c JOIN positions p USING (file_id)
)"""


def _averaged_ctes(a: str, a_name: str, b: str, b_name: str) -> str:
    return _counts_cte(a, a_name, b, b_name) + f"""
, pw AS (
  SELECT bundle_id, position, {a_name}, {b_name},
         n / sum(n) OVER (PARTITION BY bundle_id, position, {a_name}) AS weight
  FROM pc
), present AS (
  SELECT bundle_id, {a_name}, count(DISTINCT position) AS m FROM pw GROUP BY ALL
), averaged AS (
  SELECT bundle_id, {a_name}, {b_name},
         list_reduce(list(weight ORDER BY position), lambda x, y: x + y) / any_value(m) AS weight
  FROM pw JOIN present USING (bundle_id, {a_name}) GROUP BY bundle_id, {a_name}, {b_name}
)"""


def _pooled_ctes(a_name: str, b_name: str) -> str:
    return f"""
, pooled AS (
  SELECT bundle_id, {a_name}, {b_name},
         sum(n) / sum(sum(n)) OVER (PARTITION BY bundle_id, {a_name}) AS weight
  FROM pc GROUP BY bundle_id, {a_name}, {b_name}
)"""


def _mean_ctes(a_name: str, b_name: str) -> str:
    return f"""
, sizes AS (SELECT bundle_id, count(*) AS S FROM positions GROUP BY ALL)
, mean AS (
  SELECT bundle_id, {a_name}, {b_name}, sum(n) / any_value(S) AS n_z
  FROM pc JOIN sizes USING (bundle_id) GROUP BY bundle_id, {a_name}, {b_name}
)"""


DOC_TOPIC_SQL_ARGS = ("doc", "document_id", "topic", "topic_id")
TOPIC_TOKEN_SQL_ARGS = ("topic", "topic_id", "typeindex", "token_id")

AVERAGED_DOCUMENT_TOPIC_WEIGHTS_SQL = with_file_state(
    _averaged_ctes(*DOC_TOPIC_SQL_ARGS) + " SELECT * FROM averaged")
AVERAGED_TOPIC_TOKEN_WEIGHTS_SQL = with_file_state(
    _averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + " SELECT * FROM averaged")
POOLED_DOCUMENT_TOPIC_WEIGHTS_SQL = with_file_state(
    _counts_cte(*DOC_TOPIC_SQL_ARGS) + _pooled_ctes("document_id", "topic_id") + " SELECT * FROM pooled")
POOLED_TOPIC_TOKEN_WEIGHTS_SQL = with_file_state(
    _counts_cte(*TOPIC_TOKEN_SQL_ARGS) + _pooled_ctes("topic_id", "token_id") + " SELECT * FROM pooled")
MEAN_DOCUMENT_TOPIC_COUNTS_SQL = with_file_state(
    _counts_cte(*DOC_TOPIC_SQL_ARGS) + _mean_ctes("document_id", "topic_id") + " SELECT * FROM mean")
MEAN_TOPIC_TOKEN_COUNTS_SQL = with_file_state(
    _counts_cte(*TOPIC_TOKEN_SQL_ARGS) + _mean_ctes("topic_id", "token_id") + " SELECT * FROM mean")

BUNDLE_STATE_SQL = with_file_state("""
SELECT bundle_id, position::INTEGER AS snapshot, file_id, line_no, doc AS document_id, typeindex AS token_id,
       type AS token, topic AS topic_id
FROM bundle_state""")

DICTIONARY_CTES = """
, dictionary AS (
  SELECT bundle_id, typeindex AS token_id,
         arg_min(type, (position, line_no)) FILTER (WHERE type IS NOT NULL) AS token, 0::INTEGER AS dfs
  FROM bundle_state WHERE typeindex IS NOT NULL GROUP BY bundle_id, typeindex
)"""
BUNDLE_DICTIONARY_SQL = with_file_state(DICTIONARY_CTES + " SELECT * FROM dictionary")

TOP_TOKENS_PER_TOPIC_SQL = with_file_state(_averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + DICTIONARY_CTES + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bundle_id, topic_id ORDER BY weight DESC, token_id) AS r
  FROM averaged
)
SELECT bundle_id, topic_id, string_agg(coalesce(token, ''), ' ' ORDER BY r) AS tokens, 0.0::DOUBLE AS alpha
FROM ranked LEFT JOIN dictionary USING (bundle_id, token_id) WHERE r <= 500 GROUP BY bundle_id, topic_id""")

PRUNED_AVERAGED_TOPIC_TOKEN_WEIGHTS_SQL = with_file_state(_averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + """
SELECT bundle_id, topic_id, token_id, weight,
       sum(weight) OVER (PARTITION BY bundle_id, topic_id) AS kept_share
FROM averaged WHERE weight >= 0.001""")

INDEXED_WEIGHT_EXPORT_SQL = with_file_state(_averaged_ctes(*DOC_TOPIC_SQL_ARGS) + """
SELECT bundle_id, row_number() OVER (PARTITION BY bundle_id ORDER BY document_id, topic_id) - 1 AS row_index,
       document_id, topic_id, weight
FROM averaged""")

MERGE_METHOD_COMPARISON_SQL = with_file_state(
    _averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + _pooled_ctes("topic_id", "token_id")
    + _mean_ctes("topic_id", "token_id") + """
SELECT a.bundle_id, a.topic_id, a.token_id, a.weight AS averaged, p.weight AS pooled, m.n_z,
       a.weight - p.weight AS difference
FROM averaged a JOIN pooled p USING (bundle_id, topic_id, token_id) JOIN mean m USING (bundle_id, topic_id, token_id)""")

TOPIC_PREVALENCE_SQL = with_file_state(_averaged_ctes(*DOC_TOPIC_SQL_ARGS) + """
SELECT bundle_id, topic_id,
       sum(weight) / any_value(d.docs) AS prevalence, count(*) AS documents
FROM averaged JOIN (SELECT bundle_id, count(DISTINCT document_id) AS docs FROM averaged GROUP BY ALL) d
  USING (bundle_id)
GROUP BY bundle_id, topic_id""")

DOMINANT_TOPIC_PER_DOCUMENT_SQL = with_file_state(_averaged_ctes(*DOC_TOPIC_SQL_ARGS) + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY bundle_id, document_id ORDER BY weight DESC, topic_id) AS k
  FROM averaged
)
SELECT bundle_id, document_id, any_value(topic_id) FILTER (WHERE k = 1) AS topic_id,
       any_value(weight) FILTER (WHERE k = 1) AS weight,
       coalesce(any_value(weight) FILTER (WHERE k = 2), 0.0) AS runner_up_weight
FROM r GROUP BY bundle_id, document_id""")

TOP_DOCUMENTS_PER_TOPIC_SQL = with_file_state(_averaged_ctes(*DOC_TOPIC_SQL_ARGS) + """
SELECT * FROM (
  SELECT bundle_id, topic_id,
         row_number() OVER (PARTITION BY bundle_id, topic_id ORDER BY weight DESC, document_id)::INTEGER AS rank,
         document_id, weight
  FROM averaged
) WHERE rank <= 20""")

TOPIC_WORD_ENTROPY_SQL = with_file_state(_averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + """
SELECT bundle_id, topic_id, -sum(weight * ln(weight)) AS entropy, count(*) AS tokens
FROM averaged GROUP BY ALL""")

DOCUMENT_TOPIC_ENTROPY_SQL = with_file_state(_averaged_ctes(*DOC_TOPIC_SQL_ARGS) + """
SELECT bundle_id, document_id, -sum(weight * ln(weight)) AS entropy, count(*) AS topics
FROM averaged GROUP BY ALL""")

TOPIC_TOKEN_RELEVANCE_SQL = with_file_state(_averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + DICTIONARY_CTES + """
, p AS (
  SELECT bundle_id, token_id, sum(n) / sum(sum(n)) OVER (PARTITION BY bundle_id) AS p FROM pc
  GROUP BY bundle_id, token_id
), scored AS (
  SELECT bundle_id, topic_id, token_id, 0.6 * ln(weight) + 0.4 * ln(weight / p) AS relevance
  FROM averaged JOIN p USING (bundle_id, token_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bundle_id, topic_id ORDER BY relevance DESC, token_id)::INTEGER AS rank
  FROM scored
)
SELECT bundle_id, topic_id, rank, token_id, token, relevance
FROM ranked LEFT JOIN dictionary USING (bundle_id, token_id) WHERE rank <= 30""")

STOPWORD_CANDIDATES_SQL = with_file_state(_averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bundle_id, topic_id ORDER BY weight DESC, token_id) AS r FROM averaged
), topics AS (SELECT bundle_id, count(DISTINCT topic_id) AS k FROM averaged GROUP BY ALL)
SELECT * FROM (
  SELECT bundle_id, token_id, count(*) AS topics, count(*) / any_value(k) AS topic_share
  FROM ranked JOIN topics USING (bundle_id) WHERE r <= 50 GROUP BY bundle_id, token_id
) WHERE topic_share >= 0.5""")

TOPIC_TOP_WORD_OVERLAP_SQL = with_file_state(_averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bundle_id, topic_id ORDER BY weight DESC, token_id) AS r FROM averaged
), sets AS (
  SELECT bundle_id, topic_id, list(token_id) FILTER (WHERE r <= 20) AS s FROM ranked GROUP BY ALL
)
SELECT a.bundle_id, a.topic_id AS topic_a, b.topic_id AS topic_b,
       len(list_intersect(a.s, b.s))::INTEGER AS shared,
       CASE WHEN len(list_distinct(list_concat(a.s, b.s))) = 0 THEN 0.0
            ELSE len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) END AS jaccard
FROM sets a JOIN sets b ON a.bundle_id = b.bundle_id AND a.topic_id < b.topic_id""")

TOPIC_COHERENCE_NPMI_SQL = with_file_state(_averaged_ctes(*TOPIC_TOKEN_SQL_ARGS) + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bundle_id, topic_id ORDER BY weight DESC, token_id) AS r FROM averaged
), top AS (SELECT bundle_id, topic_id, token_id FROM ranked WHERE r <= 10),
docs AS (
  SELECT DISTINCT bundle_id, doc AS document_id, typeindex AS token_id FROM bundle_state
  WHERE doc IS NOT NULL AND typeindex IS NOT NULL
), n AS (
  SELECT bundle_id, count(DISTINCT doc) AS N FROM bundle_state WHERE doc IS NOT NULL GROUP BY ALL
), d1 AS (SELECT bundle_id, token_id, count(*) AS d FROM docs GROUP BY ALL),
pairs AS (
  SELECT a.bundle_id, a.topic_id, a.token_id AS i, b.token_id AS j
  FROM top a JOIN top b ON a.bundle_id = b.bundle_id AND a.topic_id = b.topic_id AND a.token_id < b.token_id
), d2 AS (
  SELECT p.bundle_id, p.topic_id, p.i, p.j,
         (SELECT count(*) FROM docs x JOIN docs y ON x.bundle_id = y.bundle_id AND x.document_id = y.document_id
          WHERE x.bundle_id = p.bundle_id AND x.token_id = p.i AND y.token_id = p.j) AS dij
  FROM pairs p
), scored AS (
  SELECT d2.bundle_id, d2.topic_id,
         CASE WHEN dij = 0 THEN -1.0 WHEN dij = n.N THEN 1.0
              ELSE ln((dij / n.N) / ((di.d / n.N) * (dj.d / n.N))) / -ln(dij / n.N) END AS npmi
  FROM d2 JOIN n USING (bundle_id)
  JOIN d1 di ON di.bundle_id = d2.bundle_id AND di.token_id = d2.i
  JOIN d1 dj ON dj.bundle_id = d2.bundle_id AND dj.token_id = d2.j
), topics AS (SELECT DISTINCT bundle_id, topic_id FROM averaged)
SELECT t.bundle_id, t.topic_id, avg(s.npmi) AS coherence, count(s.npmi)::INTEGER AS pairs
FROM topics t LEFT JOIN scored s USING (bundle_id, topic_id) GROUP BY t.bundle_id, t.topic_id""")
