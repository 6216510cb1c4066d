"""Streaming aggregates over the load stream of ``state_tokens``.

The loader appends rows in ``loaded_at`` order; a row it stored twice has two
identical copies, possibly in different micro-batches.  Copies are removed
with streaming deduplication on (file_id, line_no, loaded_at): the copies
share ``loaded_at``, so keying on it lets the watermark expire the
deduplication state instead of keeping every key forever.

Results are kept current in a store folder through ``foreachBatch``:
complete-mode results are written as one snapshot per batch (small tables:
files x topics), update-mode results add their changed keys, the newest of
which count.  Writes are named by batch id, so a re-run batch
replaces its own output, and the checkpoint lets a restarted query resume
without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicstate.streaming.ingest import stored_batches, write_batch

# Rows load up to 20 days late; the keys of copies are remembered for longer,
# so that no late row counts as expired.
DEFAULT_DEDUP_DELAY = "30 days"


def without_copies(rows: DataFrame, delay: str = DEFAULT_DEDUP_DELAY) -> DataFrame:
    """Drop the second copy of a loaded row, across micro-batches."""
    return rows.withWatermark("loaded_at", delay).dropDuplicates(["file_id", "line_no", "loaded_at"])


def topic_counts(rows: DataFrame, delay: str = DEFAULT_DEDUP_DELAY) -> DataFrame:
    """Distinct loaded rows per (file, topic)."""
    return (without_copies(rows, delay).where(F.col("topic").isNotNull())
            .groupBy("file_id", F.col("topic").alias("topic_id")).agg(F.count(F.lit(1)).alias("tokens")))


def watermarked_topic_counts(rows: DataFrame, window: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    """Rows per topic and ``loaded_at`` window; rows arriving behind the
    watermark (``delay`` behind the latest load time seen) are dropped."""
    return (rows.withWatermark("loaded_at", delay)
            .where(F.col("topic").isNotNull())
            .groupBy(F.window("loaded_at", window).alias("w"), F.col("topic").alias("topic_id"))
            .agg(F.count(F.lit(1)).alias("tokens"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic_id",
                    "tokens"))


def token_spellings(rows: DataFrame) -> DataFrame:
    """Per token id, the spelling of its least (file_id, line_no) row with a
    type; a later-arriving smaller row replaces it."""
    order = F.when(F.col("type").isNotNull(), F.struct("file_id", "line_no"))
    return (rows.where(F.col("typeindex").isNotNull())
            .groupBy(F.col("typeindex").alias("token_id"))
            .agg(F.min_by("type", order).alias("token"))
            .select("token_id", "token", F.lit(0).cast("int").alias("dfs")))


LOADED_KEYS_SCHEMA = "file_id long, line_no long, loaded_at timestamp"


class HourlyLoadSink:
    """Stores which rows each batch loaded, and when.

    A batch only adds its own keys.  Copies are recognised when the stored keys
    are counted, not by stream state that expires, so a row counts once however
    late it or its copy comes."""

    def __init__(self, store: str):
        self.store = store.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("file_id", "line_no", "loaded_at"), f"{self.store}/keys", batch_id, by_file=True)


def hourly_load_counts(spark: SparkSession, store: str) -> DataFrame:
    """Distinct rows per file and whole UTC hour of ``loaded_at`` that an ``HourlyLoadSink`` has stored so far."""
    keys = stored_batches(spark, f"{store.rstrip('/')}/keys", LOADED_KEYS_SCHEMA)
    first = keys.groupBy("file_id", "line_no").agg(F.min(F.struct("batch_id", "loaded_at")).alias("_first"))
    return (first.groupBy("file_id", F.window("_first.loaded_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("rows"))
            .select("file_id", F.col("w.start").alias("window_start"), "rows"))


class SnapshotSink:
    """Writes each batch's complete result as ``<store>/batch_id=<n>``."""

    def __init__(self, store: str):
        self.store = store.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.store}/batch_id={batch_id}")


class UpsertSink:
    """Adds each batch's updated keys to the stored table as ``<store>/batch_id=<n>``.

    A key's newest row replaces its older ones when the table is read with
    ``latest``, so a batch costs what it changes, not what is stored."""

    def __init__(self, store: str, key: list[str]):
        self.store = store.rstrip("/")
        self.key = key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.store}/batch_id={batch_id}")


def latest(spark: SparkSession, store: str, key: list[str] | None = None) -> DataFrame:
    """The current rows of a streamed result: those of the newest batch, or with ``key`` the newest of each key."""
    table = spark.read.parquet(store)
    if key:
        columns = [c for c in table.columns if c != "batch_id"]
        newest = table.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
        return newest.select("_row.*")
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).drop("batch_id")


#: Keys of copies are kept for weeks: on disk, with bounded memory, and saved as changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start(result: DataFrame, sink, mode: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = result.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # a query takes over the session's settings when it starts
    conf = result.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
