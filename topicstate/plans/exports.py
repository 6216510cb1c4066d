"""Export jobs: bundles as tab-separated tables, pooled exports, and the
stored dictionary and count tables that are kept current as files land.

A bundle export reads the file state once: the projection it needs is
written to a staging folder inside the job's own output folder, which also
cuts the lineage, and every table is computed from it.  Tables are written
partitioned by bundle and then moved into one folder per bundle; a bundle is
reported only after all its tables are in place and its ``_SUCCESS`` marker
is written.  Each run writes into a fresh folder, so nothing earlier is
overwritten or removed.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from topicstate.operators import vocabulary as V
from topicstate.operators import weights as W
from topicstate.operators.ordering import combined_lead, dense_index
from topicstate.operators.sizing import broadcast_bounded, task_count
from topicstate.plans import bundles as B
from topicstate.session import scratch_path
from topicstate.sources import storage
from topicstate.sources.snapshots import scan_stored_files
from topicstate.sources.state_sql import with_file_state
from topicstate.sources.tsv import read_tsv, unique_folder_name, write_tsv
from topicstate.sources.warehouse import StateWarehouse

STANDARD_TABLES = ("document_topic_weights", "topic_type_weights", "dictionary", "top_types_per_topic")
EXTENDED_TABLES = STANDARD_TABLES + ("document_topic_sufficient_statistics", "topic_type_sufficient_statistics")
POOLED_TABLES = ("doc_topic_weights", "topic_token_weights")

DICTIONARY_SCHEMA = StructType([StructField("token_id", LongType()), StructField("token", StringType()),
                                StructField("dfs", IntegerType())])
RESULT_COLUMNS = "bundle_id bigint, table_name string, rows bigint"


def readable_bundles(wh: StateWarehouse) -> DataFrame:
    """Bundles whose every position names a known file that may be read."""
    files = wh.files_broadcast(wh.rules.select("file_id", "accepted"))
    return (wh.positions.join(files, "file_id", "left")
            .groupBy("bundle_id")
            .agg(F.min(F.coalesce("accepted", F.lit(False)).cast("int")).alias("_ok"))
            .where(F.col("_ok") == 1).select("bundle_id"))


def _bundle_ids(wh: StateWarehouse) -> list[int]:
    """Ids of the bundles to export (a list bounded by ``bundle_inputs``)."""
    if wh.position_count == 0:
        raise ValueError("bundle_inputs lists no files: nothing to export")
    ids = sorted(r.bundle_id for r in readable_bundles(wh).collect())
    if not ids:
        raise ValueError("no bundle has only known, readable input files")
    return ids


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: computed once, lineage cut."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class _ExportState:
    """A warehouse view whose file state is read from a staged copy."""

    def __init__(self, wh: StateWarehouse, staged_state: DataFrame, positions: DataFrame):
        self._wh = wh
        self.file_state = staged_state
        self.positions = positions

    def __getattr__(self, name):
        return getattr(self._wh, name)

    def positions_broadcast(self) -> DataFrame:
        return broadcast_bounded(self.positions, self._wh.position_count)

    def state(self, *columns: str) -> DataFrame:
        return self.file_state.select("file_id", "line_no", *columns)

    def bundle_state(self, *columns: str) -> DataFrame:
        return self.state(*columns).join(self.positions_broadcast(), "file_id", "inner")


def _row_index_first(df: DataFrame) -> DataFrame:
    """Rename the row index to the unnamed leading column of an exported table."""
    return df.withColumnRenamed("row_index", "")


WEIGHT_TABLES = ("document_topic_weights", "topic_type_weights")
COUNT_TABLES = ("document_topic_sufficient_statistics", "topic_type_sufficient_statistics")


def bundle_tables(view, names: tuple[str, ...], n_tokens: int = 500) -> dict[str, DataFrame]:
    """The named bundle tables, computed from staged per-file counts.  Only
    the inputs the named tables need are computed; inputs used by several
    tables are staged once."""
    staging = view.staging
    canonical = W.canonical_columns(view.file_state)
    cache: dict[str, DataFrame] = {}

    def staged(key, build):
        if key not in cache:
            cache[key] = _materialise(build(), f"{staging}/{key}")
        return cache[key]

    def dt_counts():
        return staged("document_topic_counts", lambda: W.pair_counts(canonical, list(B.DOC_TOPIC)))

    def tt_counts():
        return staged("topic_token_counts", lambda: W.pair_counts(canonical, list(B.TOPIC_TOKEN)))

    def tt():
        return staged("topic_type_weights", lambda: B.averaged_from_counts(view, tt_counts(), *B.TOPIC_TOKEN))

    def dictionary():
        state = view.file_state.select("file_id", "line_no", "typeindex", "type")
        return staged("dictionary", lambda: V.bundle_dictionary(V.first_lines(state).join(view.positions_broadcast(), "file_id")))

    builders = {
        "document_topic_weights": lambda: _row_index_first(B.indexed_weights(
            view, staged("merged_document_topic", lambda: B.averaged_from_counts(view, dt_counts(), *B.DOC_TOPIC)), *B.DOC_TOPIC)),
        "topic_type_weights": lambda: _row_index_first(B.indexed_weights(view, tt(), *B.TOPIC_TOKEN)),
        "dictionary": dictionary,
        "top_types_per_topic": lambda: B.top_tokens_from(tt(), dictionary(), n_tokens),
        "document_topic_sufficient_statistics": lambda: _row_index_first(B.indexed_weights(
            view, staged("mean_document_topic", lambda: B.mean_from_counts(view, dt_counts(), *B.DOC_TOPIC)), *B.DOC_TOPIC)),
        "topic_type_sufficient_statistics": lambda: _row_index_first(B.indexed_weights(
            view, staged("mean_topic_token", lambda: B.mean_from_counts(view, tt_counts(), *B.TOPIC_TOKEN)), *B.TOPIC_TOKEN)),
    }
    unknown = set(names) - set(builders)
    if unknown:
        raise ValueError(f"unknown bundle tables: {sorted(unknown)}")
    return {name: builders[name]() for name in names}


def export_bundles(wh: StateWarehouse, target: str, extended: bool = False, n_tokens: int = 500,
                   tables: tuple[str, ...] | None = None) -> DataFrame:
    """Write every readable bundle's tables below a fresh folder in ``target``
    and return (bundle_id, table_name, rows) for the bundles completed.

    ``tables`` picks a subset (default: the standard four, or all six when
    ``extended``); ``WEIGHT_TABLES`` alone are the averaged weight export and
    ``COUNT_TABLES`` alone the sufficient statistics export."""
    spark = wh.spark
    ids = _bundle_ids(wh)
    run_dir = f"{target.rstrip('/')}/{unique_folder_name('bundles')}"
    staging = f"{run_dir}/_staging"
    positions = wh.positions.where(F.col("bundle_id").isin(ids))
    used_files = wh.files_broadcast(positions.select("file_id").distinct())
    staged = _materialise(
        wh.state("doc", "topic", "typeindex", "type").join(used_files, "file_id", "left_semi"),
        f"{staging}/state")
    view = _ExportState(wh, staged, positions)
    view.staging = staging
    names = tables or (EXTENDED_TABLES if extended else STANDARD_TABLES)
    tables = bundle_tables(view, tuple(names), n_tokens)

    counts: dict[tuple[int, str], int] = {}
    for name, table in tables.items():
        stored = _materialise(table, f"{staging}/tables/{name}")
        for row in stored.groupBy("bundle_id").count().collect():
            counts[(row["bundle_id"], name)] = row["count"]
        write_tsv(stored, f"{staging}/text/{name}", compression="gzip", partition_by=["bundle_id"])

    done = []
    for bundle_id in ids:
        bundle_dir = f"{run_dir}/bundle_id={bundle_id}"
        for name, table in tables.items():
            source = f"{staging}/text/{name}/bundle_id={bundle_id}"
            if storage.exists(spark, source):
                storage.move(spark, source, f"{bundle_dir}/{name}")
            else:
                empty = spark.createDataFrame([], table.drop("bundle_id").schema)
                write_tsv(empty.coalesce(1), f"{bundle_dir}/{name}", compression="gzip")
        storage.write_marker(spark, f"{bundle_dir}/_SUCCESS")
        done.extend((bundle_id, name, counts.get((bundle_id, name), 0)) for name in tables)
    storage.remove_own_folder(spark, staging)
    return spark.createDataFrame(done, RESULT_COLUMNS)


def export_pooled(wh: StateWarehouse, target: str) -> DataFrame:
    """Write pooled weights as plain tab-separated tables, one partition per
    bundle; a bundle's earlier output is replaced (dynamic partition
    overwrite), other bundles' output is left alone."""
    spark = wh.spark
    ids = _bundle_ids(wh)
    tables = {
        "doc_topic_weights": B.pooled_document_topic_weights(wh),
        "topic_token_weights": B.pooled_topic_token_weights(wh),
    }
    done = []
    for name, table in tables.items():
        table = table.where(F.col("bundle_id").isin(ids))
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(sep="\t", header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                  ignoreTrailingWhiteSpace="false")
         .partitionBy("bundle_id").csv(f"{target.rstrip('/')}/{name}"))
        counts = {r["bundle_id"]: r["count"] for r in
                  spark.read.option("header", "true").option("sep", "\t").csv(f"{target.rstrip('/')}/{name}")
                  .where(F.col("bundle_id").isin(ids)).groupBy("bundle_id").count().collect()}
        done.extend((b, name, counts.get(b, 0)) for b in ids)
    return spark.createDataFrame(done, RESULT_COLUMNS)


def dictionary_tsv_roundtrip(wh: StateWarehouse, target: str) -> DataFrame:
    """Write each bundle's dictionary as gzip tab-separated text (one folder
    per bundle) and read it back."""
    spark = wh.spark
    folder = f"{target.rstrip('/')}/{unique_folder_name('dictionaries')}"
    write_tsv(B.bundle_dictionary(wh), folder, compression="gzip", partition_by=["bundle_id"])
    schema = StructType(DICTIONARY_SCHEMA.fields + [StructField("bundle_id", LongType())])
    return read_tsv(spark, folder, schema).select("bundle_id", "token_id", "token", "dfs")


def ordered_dictionary(wh: StateWarehouse, target: str) -> DataFrame:
    """Write each bundle's dictionary in order of first appearance and read it back.

    One folder per bundle; its part files, by name, hold the rows in order.
    ``row_index`` counts them from 0."""
    folder = f"{target.rstrip('/')}/{unique_folder_name('ordered-dictionaries')}"
    rows = wh.state("typeindex", "type").join(wh.positions_broadcast(), "file_id").where("typeindex is not null")
    place = F.struct("position", "line_no")
    entries = rows.groupBy("bundle_id", F.col("typeindex").alias("token_id")).agg(
        F.min_by("type", F.when(F.col("type").isNotNull(), place)).alias("token"), F.min(place).alias("_first"))
    lead = combined_lead(F.col("_first.position"), F.col("_first.line_no"))
    entries = _materialise(entries.withColumn("_lead", lead), f"{folder}/_entries")
    indexed = dense_index(entries, ["bundle_id"], ["_lead", "_first"], "row_index", groups_bound=wh.position_count)
    ordered = (indexed.select("bundle_id", "row_index", "token_id", "token", F.lit(0).alias("dfs"))
               .repartitionByRange("bundle_id", "row_index").sortWithinPartitions("bundle_id", "row_index"))
    write_tsv(ordered, f"{folder}/dictionary", partition_by=["bundle_id"])
    schema = StructType([StructField("row_index", LongType()), *DICTIONARY_SCHEMA.fields, StructField("bundle_id", LongType())])
    return read_tsv(wh.spark, f"{folder}/dictionary", schema).select("bundle_id", "row_index", "token_id", "token", "dfs")


SNAPSHOT_HEADER = "#doc source pos typeindex type topic"


def export_state_files(wh: StateWarehouse, target: str) -> DataFrame:
    """Write file states as snapshot text in the sampler's layout, and return the lines.

    ``text/file_id=N`` holds one snapshot; its gzip part files, by name, are its
    text in order.  ``left_out`` lists rows that the layout can't hold, with the
    reason.  A null source is written as ``NA``.

    Rows are put in order once: the text and the numbers of the lines both follow from that."""
    folder = f"{target.rstrip('/')}/{unique_folder_name('snapshots')}"
    unfit = lambda c: (F.col(c) == "") | F.col(c).rlike("[ \\t\\r\\n]")
    reason = (F.when(F.col("type").isNull(), "no type").when(F.col("topic").isNull(), "no topic")
              .when(unfit("type"), "type empty or with white space").when(unfit("source"), "source empty or with white space"))
    line = F.concat_ws(" ", "doc", F.coalesce("source", F.lit("NA")), "pos", "typeindex", "type", "topic")
    # every file that may have rows gets a header before its first line
    headers = wh.state_file_ids().select("file_id", F.lit(-(1 << 63)).alias("line_no"), F.lit(None).cast("string").alias("reason"),
                                         F.lit(SNAPSHOT_HEADER).alias("line"))
    rows = wh.file_state.select("file_id", "line_no", reason.alias("reason"), line.alias("line")).union(headers)
    stored_rows = [wh.row_count("state_tokens"), wh.row_count("state_lines")]
    tasks = None if None in stored_rows else task_count(sum(stored_rows))
    dealt = rows.repartitionByRange(*([tasks] if tasks else []), "file_id", "line_no")
    ordered = (dealt.sortWithinPartitions("file_id", F.col("reason").isNotNull(), "line_no")
               .withColumn("_at", F.monotonically_increasing_id()).persist(StorageLevel.DISK_ONLY))
    stored = _materialise(ordered, f"{folder}/_rows")
    stored.where("reason is not null").select("file_id", "line_no", "reason").write.parquet(f"{folder}/left_out")

    # _at counts the rows of a task: a file's lines there have numbers without gaps
    kept = stored.where("reason is null")
    sizes = kept.groupBy("file_id", F.shiftright("_at", 33).alias("_task")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    by_file = Window.partitionBy("file_id")
    before = F.coalesce(F.sum("_n").over(by_file.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = _materialise(sizes.select("file_id", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(by_file).alias("_lines"))
                          .where("_lines > 1"), f"{folder}/_places")  # a header alone is no snapshot
    (ordered.where("reason is null").join(F.broadcast(places.select("file_id").distinct()), "file_id", "left_semi")
     .sortWithinPartitions("file_id", "_at").select("file_id", "line")
     .write.partitionBy("file_id").options(lineSep="\n", compression="gzip").text(f"{folder}/text"))
    ordered.unpersist()
    return (kept.withColumn("_task", F.shiftright("_at", 33)).join(F.broadcast(places), ["file_id", "_task"])
            .select("file_id", (F.col("_at") + F.col("_shift")).alias("line_index"), "line"))


# -- stored tables kept current --------------------------------------------


def dictionary_upsert(wh: StateWarehouse) -> DataFrame:
    """The stored dictionary extended with token ids now in use."""
    return V.upsert_dictionary(wh.table("token_dictionary"), wh.state("typeindex", "type"))


def upsert_dictionary_table(wh: StateWarehouse, table_path: str) -> int:
    """Merge new token ids into the dictionary stored at ``table_path``
    (seeded from ``token_dictionary`` when empty).  Existing rows are never
    rewritten; only missing ids are appended, so a rerun adds nothing.
    Returns the number of ids added."""
    spark = wh.spark
    if not storage.exists(spark, table_path):
        wh.table("token_dictionary").select("token_id", "token", F.col("dfs").cast("int")).write.parquet(table_path)
    stored = spark.read.parquet(table_path)
    scratch = scratch_path(spark, unique_folder_name("dictionary-additions"))
    additions = _materialise(V.dictionary_additions(stored, wh.state("typeindex", "type")), scratch)
    added = additions.count()
    if added:
        additions.write.mode("append").parquet(table_path)
    storage.remove_own_folder(spark, scratch)
    return added


def accepted_files(wh: StateWarehouse) -> DataFrame:
    return wh.files_broadcast(wh.rules.where(F.col("accepted")).select("file_id", "run_id"))


def sufficient_statistics(wh: StateWarehouse) -> DataFrame:
    """Per run, topic-token counts summed over its accepted files, the number
    of accepted files (with rows or not) and the mean count."""
    files = accepted_files(wh)
    per_run = broadcast_bounded(files.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("files")),
                                wh.file_count)
    state = W.canonical_columns(wh.state("topic", "typeindex")).join(files, "file_id", "inner")
    counts = W.pair_counts(state, list(B.TOPIC_TOKEN), group=["run_id"], count_col="n_sum")
    return (counts.join(per_run, "run_id")
            .select("run_id", "topic_id", "token_id", "n_sum", "files",
                    (F.col("n_sum") / F.col("files")).alias("n_z")))


def apply_landed_files(wh: StateWarehouse, store: str) -> DataFrame:
    """Bring the running totals kept at ``store`` up to date and return them.

    The store keeps topic-token counts per file, with the number of rows they
    were taken from.  Files whose row count has changed since, because they are
    new or rows landed late, are counted again; all others are taken over.  Each
    run writes a new version ``v=<n>``, finished by a ``_SUCCESS`` marker; what a
    stopped run left behind is passed over, so running again is always safe."""
    spark = wh.spark
    found = {int(d.split("=")[1]): d for d in storage.list_dirs(spark, store) if d.startswith("v=")}
    finished = [n for n, d in found.items() if storage.exists(spark, f"{store}/{d}/_SUCCESS")]
    files = accepted_files(wh)
    state = W.canonical_columns(wh.state("topic", "typeindex"))
    rows = (files.join(state.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")), "file_id", "left")
            .select("file_id", "run_id", F.coalesce("rows", F.lit(0)).alias("rows")))
    version = max(found, default=-1) + 1
    counts = None
    changed = files.select("file_id")
    if finished:
        last = f"{store}/v={max(finished)}"
        same = rows.join(spark.read.parquet(f"{last}/applied"), ["file_id", "run_id", "rows"], "left_semi").select("file_id")
        changed = files.join(same, "file_id", "left_anti").select("file_id")
        counts = spark.read.parquet(f"{last}/counts").join(wh.files_broadcast(same), "file_id", "left_semi")
    landed = W.pair_counts(state.join(wh.files_broadcast(changed), "file_id", "left_semi"), list(B.TOPIC_TOKEN),
                           group=["file_id"], count_col="n")
    target = f"{store}/v={version}"
    rows.write.parquet(f"{target}/applied")
    (landed if counts is None else counts.unionByName(landed)).write.parquet(f"{target}/counts")
    storage.write_marker(spark, f"{target}/_SUCCESS")

    applied = wh.files_broadcast(spark.read.parquet(f"{target}/applied"))
    per_run = broadcast_bounded(applied.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("files")), wh.file_count)
    return (spark.read.parquet(f"{target}/counts").join(applied.select("file_id", "run_id"), "file_id")
            .groupBy("run_id", "topic_id", "token_id").agg(F.sum("n").alias("n_sum")).join(per_run, "run_id")
            .select("run_id", "topic_id", "token_id", "n_sum", "files", (F.col("n_sum") / F.col("files")).alias("n_z")))


# -- jobs over a folder, writing below the shared checkpoint folder ---------


def bundle_standard(wh: StateWarehouse) -> DataFrame:
    return export_bundles(wh, scratch_path(wh.spark, "bundle_exports"), extended=False)


def bundle_extended(wh: StateWarehouse) -> DataFrame:
    return export_bundles(wh, scratch_path(wh.spark, "bundle_exports"), extended=True)


def combined_weight_tables(wh: StateWarehouse, target: str) -> DataFrame:
    """Only the averaged document-topic and topic-token weight tables."""
    return export_bundles(wh, target, tables=WEIGHT_TABLES)


def sufficient_statistics_tables(wh: StateWarehouse, target: str) -> DataFrame:
    """Only the mean-count (sufficient statistics) tables."""
    return export_bundles(wh, target, tables=COUNT_TABLES)


def averaged_weight_export(wh: StateWarehouse) -> DataFrame:
    return combined_weight_tables(wh, scratch_path(wh.spark, "bundle_exports"))


def sufficient_statistics_export(wh: StateWarehouse) -> DataFrame:
    return sufficient_statistics_tables(wh, scratch_path(wh.spark, "bundle_exports"))


def export_pooled_tables(wh: StateWarehouse) -> DataFrame:
    """Pooled tables below a place of their own for each warehouse folder, as bundle ids repeat in other folders."""
    place = hashlib.sha256(wh.folder.rstrip("/").encode()).hexdigest()[:16] if wh.folder else unique_folder_name("tables")
    return export_pooled(wh, scratch_path(wh.spark, "pooled_exports", place))


def dictionary_roundtrip(wh: StateWarehouse) -> DataFrame:
    return dictionary_tsv_roundtrip(wh, scratch_path(wh.spark, "dictionary_exports"))


def ordered_dictionary_export(wh: StateWarehouse) -> DataFrame:
    return ordered_dictionary(wh, scratch_path(wh.spark, "dictionary_exports"))


def state_file_export(wh: StateWarehouse) -> DataFrame:
    return export_state_files(wh, scratch_path(wh.spark, "snapshot_exports"))


def snapshot_file_scan(wh: StateWarehouse) -> DataFrame:
    """Numbered lines of all stored snapshot files; the refused ones are listed in ``refused`` beside the files."""
    folder = scratch_path(wh.spark, unique_folder_name("stored-snapshots"))
    lines, refused = scan_stored_files(wh.table("stored_snapshots"), f"{folder}/files")
    refused.write.parquet(f"{folder}/refused")
    return lines


def stored_dictionary_upsert(wh: StateWarehouse, store: str | None = None) -> DataFrame:
    """Bring the dictionary stored at ``store`` up to date and return it; without ``store`` a new one is begun."""
    path = store or scratch_path(wh.spark, unique_folder_name("dictionary"))
    upsert_dictionary_table(wh, path)
    return wh.spark.read.parquet(path)


def stored_sufficient_statistics(wh: StateWarehouse, store: str | None = None) -> DataFrame:
    """Bring the running totals at ``store`` up to date and return them; without ``store`` new ones are begun."""
    return apply_landed_files(wh, store or scratch_path(wh.spark, unique_folder_name("sufficient-statistics")))


# -- DuckDB statements over the same tables ---------------------

DICTIONARY_UPSERT_SQL = with_file_state("""
SELECT token_id, token, dfs FROM token_dictionary
UNION ALL
SELECT typeindex AS token_id, arg_min(type, (file_id, line_no)) FILTER (WHERE type IS NOT NULL) AS token,
       0 AS dfs
FROM file_state WHERE typeindex IS NOT NULL AND typeindex NOT IN (SELECT token_id FROM token_dictionary)
GROUP BY typeindex""")

SUFFICIENT_STATISTICS_UPSERT_SQL = with_file_state("""
, acc AS (SELECT file_id, run_id FROM rules WHERE accepted),
per_run AS (SELECT run_id, count(*) AS files FROM acc GROUP BY ALL)
SELECT run_id, topic AS topic_id, typeindex AS token_id, count(*) AS n_sum, any_value(files)::INTEGER AS files,
       count(*) / any_value(files) AS n_z
FROM file_state JOIN acc USING (file_id) JOIN per_run USING (run_id)
WHERE topic IS NOT NULL AND typeindex IS NOT NULL GROUP BY run_id, topic, typeindex""")

ORDERED_DICTIONARY_SQL = with_file_state("""
, entries AS (
  SELECT bundle_id, typeindex AS token_id, min((position, line_no)) AS first_place,
         arg_min(type, (position, line_no)) FILTER (WHERE type IS NOT NULL) AS token
  FROM bundle_state GROUP BY ALL
)
SELECT bundle_id, row_number() OVER (PARTITION BY bundle_id ORDER BY first_place) - 1 AS row_index, token_id, token,
       0::INTEGER AS dfs
FROM entries""")

STATE_FILE_EXPORT_SQL = with_file_state(r"""
, kept AS (
  SELECT *, coalesce(source, 'NA') AS named FROM file_state
  WHERE type IS NOT NULL AND topic IS NOT NULL AND NOT regexp_matches(type, '^$|[ \t\r\n]')
    AND NOT regexp_matches(coalesce(source, 'NA'), '^$|[ \t\r\n]')
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_index,
       doc || ' ' || named || ' ' || pos || ' ' || typeindex || ' ' || type || ' ' || topic AS line FROM kept
UNION ALL
SELECT DISTINCT file_id, 0, '#doc source pos typeindex type topic' FROM kept""")
