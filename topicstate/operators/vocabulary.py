"""Token spellings, dictionaries and dense type ids.

Spellings are compared and kept byte for byte: case, Unicode form and tokens
such as ``NA``, ``null`` or ``007`` are never changed.  "First" always means
the least of an explicit order (bundle position then line number, or file id
then line number), never physical row order, so results are the same on any
partitioning.  First-spelling lookups are ``min_by`` aggregations, which are
combined map-side: a token id holding a tenth of all rows costs one row per
map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicstate.operators.ordering import dense_index


def first_spelling(state: DataFrame, key_cols: list[str], order_cols: list[str], token_col: str = "type",
                   out_col: str = "token") -> DataFrame:
    """Per key, the token of the least row by ``order_cols`` among rows whose
    token is not null (null when every token of the key is null)."""
    order = F.when(F.col(token_col).isNotNull(), F.struct(*order_cols))
    return state.groupBy(*key_cols).agg(F.min_by(token_col, order).alias(out_col))


def first_lines(file_state: DataFrame) -> DataFrame:
    """Per file, the different spellings of each token id with the first line of each.

    These are far fewer rows than the state has, and they hold all that decides which spelling comes first."""
    return (file_state.where(F.col("typeindex").isNotNull()).groupBy("file_id", "typeindex", "type")
            .agg(F.min("line_no").alias("line_no")))


def dictionary_rows(spellings: DataFrame, key_cols: list[str], id_col: str = "typeindex") -> DataFrame:
    """Dictionary layout: keys, ``token_id``, ``token`` and the constant ``dfs = 0``."""
    return spellings.select(*key_cols, F.col(id_col).alias("token_id"), "token", F.lit(0).cast("int").alias("dfs"))


def bundle_dictionary(bundle_state: DataFrame) -> DataFrame:
    """One spelling per (bundle, token id): the first met in (position, line_no) order."""
    state = bundle_state.where(F.col("typeindex").isNotNull())
    spellings = first_spelling(state, ["bundle_id", "typeindex"], ["position", "line_no"])
    return dictionary_rows(spellings, ["bundle_id"])


def global_first_spellings(file_state: DataFrame) -> DataFrame:
    """One spelling per token id over all files: the first by (file_id, line_no)."""
    return first_spelling(first_lines(file_state), ["typeindex"], ["file_id", "line_no"])


def dictionary_additions(dictionary: DataFrame, file_state: DataFrame) -> DataFrame:
    """Token ids in use but missing from ``dictionary``, with their first spelling."""
    candidates = dictionary_rows(global_first_spellings(file_state), [])
    return candidates.join(dictionary.select("token_id"), "token_id", "left_anti")


def upsert_dictionary(dictionary: DataFrame, file_state: DataFrame) -> DataFrame:
    """The stored dictionary unchanged plus the ids it lacks.  Applying it to
    its own output adds nothing."""
    kept = dictionary.select("token_id", "token", F.col("dfs").cast("int").alias("dfs"))
    return kept.unionByName(dictionary_additions(dictionary, file_state))


def file_spellings(file_state: DataFrame) -> DataFrame:
    """Per (file, token id), the spelling of its least line with a non-null type."""
    return first_spelling(first_lines(file_state), ["file_id", "typeindex"], ["line_no"])


def file_types(file_state: DataFrame, files_bound: int | None = None) -> DataFrame:
    """Each file's distinct type strings with dense ids in order of first line.

    Returns ``file_id, token, first_line, type_id``."""
    first = (file_state.where(F.col("type").isNotNull())
             .groupBy("file_id", F.col("type").alias("token"))
             .agg(F.min("line_no").alias("first_line")))
    return dense_index(first, ["file_id"], ["first_line"], "type_id", groups_bound=files_bound)


def encode_tokens(file_state: DataFrame, files_bound: int | None = None) -> DataFrame:
    """Every state row with a type, with its file-local dense ``type_id``.

    Ignores ``typeindex``: one id spelled two ways gets two type ids."""
    types = file_types(file_state, files_bound).select("file_id", "token", "type_id")
    rows = file_state.where(F.col("type").isNotNull()).select("file_id", "line_no", F.col("type").alias("token"))
    return rows.join(types, ["file_id", "token"], "inner").select("file_id", "line_no", "token", "type_id")


def spelling_conflicts(file_state: DataFrame) -> DataFrame:
    """(token id, spelling) pairs for ids with two or more spellings, with how
    often and where each spelling occurs."""
    state = file_state.where(F.col("typeindex").isNotNull() & F.col("type").isNotNull())
    per_file = (state.groupBy("typeindex", "type", "file_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.min("line_no").alias("_first_line")))
    per_spelling = (per_file.groupBy("typeindex", "type")
                    .agg(F.sum("_rows").alias("rows"),
                         F.count(F.lit(1)).alias("files"),
                         F.min(F.struct("file_id", "_first_line")).alias("_first")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("typeindex"))
    return (per_spelling.withColumn("_spellings", spellings)
            .where(F.col("_spellings") >= 2)
            .select(F.col("typeindex").alias("token_id"), F.col("type").alias("token"),
                    F.col("rows").cast("long").alias("rows"), F.col("files").cast("long").alias("files"),
                    F.col("_first.file_id").alias("first_file_id"),
                    F.col("_first._first_line").alias("first_line_no")))
