"""Per-snapshot-file statistics.

Every function takes a ``StateWarehouse`` and returns a lazy DataFrame with
``file_id`` leading its key.  A file's state is its loaded rows, or its parsed
lines while none are loaded (see ``StateWarehouse.state``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicstate.operators import vocabulary as V
from topicstate.operators import weights as W
from topicstate.operators.topics import top_tokens
from topicstate.sources.state_sql import with_file_state
from topicstate.sources.warehouse import StateWarehouse


def canonical_state(wh: StateWarehouse, *columns: str) -> DataFrame:
    """File state with the given state columns, renamed to canonical names."""
    return W.canonical_columns(wh.state(*columns))


def document_topic_counts(wh: StateWarehouse) -> DataFrame:
    """Tokens per (file, document, topic)."""
    return W.pair_counts(canonical_state(wh, "doc", "topic"), ["document_id", "topic_id"])


def topic_token_counts(wh: StateWarehouse) -> DataFrame:
    """Occurrences per (file, topic, token id)."""
    return W.pair_counts(canonical_state(wh, "topic", "typeindex"), ["topic_id", "token_id"])


def _by_document_word(wh: StateWarehouse) -> DataFrame:
    state = canonical_state(wh, "doc", "typeindex").where("document_id is not null and token_id is not null")
    return wh.dealt(state, "file_id", "document_id", "token_id")


def document_token_counts(wh: StateWarehouse) -> DataFrame:
    """Bag of words: occurrences per (file, document, token id)."""
    return W.pair_counts(_by_document_word(wh), ["document_id", "token_id"])


def document_topic_weights(wh: StateWarehouse) -> DataFrame:
    """Each document's topic mix per file.  A document has at most n_topics
    rows, so a window per document is bounded."""
    return W.conditional_weights(canonical_state(wh, "doc", "topic"), "document_id", "topic_id", method="window")


def topic_token_weights(wh: StateWarehouse) -> DataFrame:
    """Each topic's word distribution per file; topic totals are broadcast."""
    return W.conditional_weights(canonical_state(wh, "topic", "typeindex"), "topic_id", "token_id", method="broadcast",
                                 totals_bound=wh.topic_slots)


def token_topic_weights(wh: StateWarehouse) -> DataFrame:
    """Each token id's spread over topics per file (at most n_topics rows per id)."""
    return W.conditional_weights(canonical_state(wh, "topic", "typeindex"), "token_id", "topic_id", method="window")


def document_token_weights(wh: StateWarehouse) -> DataFrame:
    """Term frequencies per file.  Document totals are joined by shuffle, so a
    very long document is split by adaptive skew handling."""
    return W.conditional_weights(_by_document_word(wh), "document_id", "token_id", method="join")


def pruned_document_topic_weights(wh: StateWarehouse, min_weight: float = 0.001) -> DataFrame:
    return W.prune_weights(document_topic_weights(wh), min_weight)


def pruned_topic_type_weights(wh: StateWarehouse, min_weight: float = 0.001) -> DataFrame:
    """Topic word distributions over file-local type ids, pruned, not rescaled.

    Rows are counted per topic and type first; type ids are joined to the counts."""
    counts = (wh.state("type", "topic").where(F.col("type").isNotNull())
              .groupBy("file_id", F.col("type").alias("token"), F.col("topic").alias("topic_id"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no")))
    types = V.file_types(counts.withColumnRenamed("token", "type"), wh.file_count).select("file_id", "token", "type_id")
    weights = W.normalise(counts.where(F.col("topic_id").isNotNull()), ["file_id", "topic_id"], method="broadcast",
                          totals_bound=wh.topic_slots)
    return W.prune_weights(weights, min_weight).join(types, ["file_id", "token"]).select("file_id", "topic_id", "type_id", "weight")


def encode_tokens(wh: StateWarehouse) -> DataFrame:
    return V.encode_tokens(wh.state("type"), wh.file_count)


def file_vocabulary(wh: StateWarehouse) -> DataFrame:
    return V.file_types(wh.state("type"), wh.file_count).select("file_id", "type_id", "token")


def top_tokens_per_file(wh: StateWarehouse, n_tokens: int = 500) -> DataFrame:
    """Each topic's heaviest words within one file, spelled as the file first spells them."""
    weights = topic_token_weights(wh)
    spellings = V.file_spellings(wh.state("typeindex", "type")).withColumnRenamed("typeindex", "token_id")
    return top_tokens(weights, spellings, ["file_id", "topic_id"], n_tokens)


def token_spelling_conflicts(wh: StateWarehouse) -> DataFrame:
    return V.spelling_conflicts(wh.state("typeindex", "type"))


def document_lengths(wh: StateWarehouse) -> DataFrame:
    """Tokens, distinct topics and largest position per (file, document)."""
    return (wh.state("doc", "pos", "topic").where(F.col("doc").isNotNull())
            .groupBy("file_id", "doc")
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.count_distinct("topic").alias("topics"),
                 F.max("pos").alias("max_pos")))


def topic_sizes_per_file(wh: StateWarehouse) -> DataFrame:
    """Tokens per topic and the topic's share of the file; file totals are a
    tiny broadcast table."""
    counts = W.pair_counts(canonical_state(wh, "topic"), ["topic_id"], count_col="tokens")
    totals = wh.files_broadcast(counts.groupBy("file_id").agg(F.sum("tokens").alias("_all")))
    return counts.join(totals, "file_id").select("file_id", "topic_id", "tokens",
                                                 (F.col("tokens") / F.col("_all")).alias("share"))


def token_document_frequency(wh: StateWarehouse) -> DataFrame:
    """Documents containing each token id per file, and its occurrences.

    Counted in two map-side-combined steps (per document, then per token) so
    a frequent token is never gathered in one task."""
    return (document_token_counts(wh).groupBy("file_id", "token_id")
            .agg(F.count(F.lit(1)).alias("dfs"), F.sum("n").alias("occurrences")))


def deduplicate_state_tokens(wh: StateWarehouse) -> DataFrame:
    """``state_tokens`` with each (file_id, line_no) once."""
    return wh.loaded


# -- DuckDB statements over the same tables ---------------------

def _pair_count_sql(a: str, a_name: str, b: str, b_name: str) -> str:
    return with_file_state(
        f"SELECT file_id, {a} AS {a_name}, {b} AS {b_name}, count(*) AS n FROM file_state "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL")


def _pair_weight_sql(a: str, a_name: str, b: str, b_name: str) -> str:
    return with_file_state(
        f"SELECT file_id, {a} AS {a_name}, {b} AS {b_name}, "
        f"count(*) / sum(count(*)) OVER (PARTITION BY file_id, {a}) AS weight FROM file_state "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY file_id, {a}, {b}")


DOCUMENT_TOPIC_COUNTS_SQL = _pair_count_sql("doc", "document_id", "topic", "topic_id")
TOPIC_TOKEN_COUNTS_SQL = _pair_count_sql("topic", "topic_id", "typeindex", "token_id")
DOCUMENT_TOKEN_COUNTS_SQL = _pair_count_sql("doc", "document_id", "typeindex", "token_id")
DOCUMENT_TOPIC_WEIGHTS_SQL = _pair_weight_sql("doc", "document_id", "topic", "topic_id")
TOPIC_TOKEN_WEIGHTS_SQL = _pair_weight_sql("topic", "topic_id", "typeindex", "token_id")
TOKEN_TOPIC_WEIGHTS_SQL = _pair_weight_sql("typeindex", "token_id", "topic", "topic_id")
DOCUMENT_TOKEN_WEIGHTS_SQL = _pair_weight_sql("doc", "document_id", "typeindex", "token_id")
PRUNED_DOCUMENT_TOPIC_WEIGHTS_SQL = (
    "SELECT * FROM (" + DOCUMENT_TOPIC_WEIGHTS_SQL + ") WHERE weight >= 0.001")

FILE_TYPES_SQL_CTES = """
, first_lines AS (
  SELECT file_id, type AS token, min(line_no) AS first_line FROM file_state WHERE type IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT file_id, token, row_number() OVER (PARTITION BY file_id ORDER BY first_line) - 1 AS type_id
  FROM first_lines
), encoded AS (
  SELECT s.file_id, s.line_no, s.type AS token, n.type_id, s.topic
  FROM file_state s JOIN numbered n ON s.file_id = n.file_id AND s.type = n.token
)
"""
ENCODE_TOKENS_SQL = with_file_state(FILE_TYPES_SQL_CTES + "SELECT file_id, line_no, token, type_id FROM encoded")
FILE_VOCABULARY_SQL = with_file_state(FILE_TYPES_SQL_CTES + "SELECT file_id, type_id, token FROM numbered")
PRUNED_TOPIC_TYPE_WEIGHTS_SQL = with_file_state(FILE_TYPES_SQL_CTES + """
SELECT * FROM (
  SELECT file_id, topic AS topic_id, type_id,
         count(*) / sum(count(*)) OVER (PARTITION BY file_id, topic) AS weight
  FROM encoded WHERE topic IS NOT NULL GROUP BY file_id, topic, type_id
) WHERE weight >= 0.001""")

TOP_TOKENS_PER_FILE_SQL = with_file_state("""
, w AS (
  SELECT file_id, topic AS topic_id, typeindex AS token_id,
         count(*) / sum(count(*)) OVER (PARTITION BY file_id, topic) AS weight
  FROM file_state WHERE topic IS NOT NULL AND typeindex IS NOT NULL GROUP BY file_id, topic, typeindex
), spelled AS (
  SELECT file_id, typeindex AS token_id, arg_min(type, line_no) FILTER (WHERE type IS NOT NULL) AS token
  FROM file_state WHERE typeindex IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, topic_id ORDER BY weight DESC, token_id) AS r FROM w
)
SELECT file_id, topic_id, string_agg(coalesce(token, ''), ' ' ORDER BY r) AS tokens, 0.0::DOUBLE AS alpha
FROM ranked LEFT JOIN spelled USING (file_id, token_id) WHERE r <= 500 GROUP BY file_id, topic_id""")

TOKEN_SPELLING_CONFLICTS_SQL = with_file_state("""
, s AS (SELECT * FROM file_state WHERE typeindex IS NOT NULL AND type IS NOT NULL),
multi AS (SELECT typeindex FROM s GROUP BY typeindex HAVING count(DISTINCT type) >= 2)
SELECT typeindex AS token_id, type AS token, count(*) AS rows, count(DISTINCT file_id) AS files,
       min({'f': file_id, 'l': line_no})['f'] AS first_file_id,
       min({'f': file_id, 'l': line_no})['l'] AS first_line_no
FROM s WHERE typeindex IN (SELECT typeindex FROM multi) GROUP BY typeindex, type""")

DOCUMENT_LENGTHS_SQL = with_file_state("""
SELECT file_id, doc, count(*) AS tokens, count(DISTINCT topic) AS topics, max(pos) AS max_pos
FROM file_state WHERE doc IS NOT NULL GROUP BY ALL""")

TOPIC_SIZES_PER_FILE_SQL = with_file_state("""
SELECT file_id, topic AS topic_id, count(*) AS tokens,
       count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM file_state WHERE topic IS NOT NULL GROUP BY file_id, topic""")

TOKEN_DOCUMENT_FREQUENCY_SQL = with_file_state("""
SELECT file_id, typeindex AS token_id, count(DISTINCT doc) AS dfs, count(*) AS occurrences
FROM file_state WHERE doc IS NOT NULL AND typeindex IS NOT NULL GROUP BY ALL""")

DEDUPLICATE_STATE_TOKENS_SQL = """
SELECT DISTINCT ON (file_id, line_no) file_id, line_no, doc, source, pos, typeindex, type, topic, loaded_at
FROM state_tokens"""
