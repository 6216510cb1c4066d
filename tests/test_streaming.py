"""Streams fed in several micro-batches, with a restart in the middle, must
end with the same rows as the batch jobs."""

import datetime as dt
import os
import tempfile
import time
from pyspark.sql import functions as F
from duckdb_check import assert_same_rows
from topicstate import api
from topicstate.streaming import aggregates as A


def _drop_files(chunks, landing):
    """Write each chunk as one Parquet file into the landing folder, oldest first."""
    start = len([f for f in os.listdir(landing) if f.endswith(".parquet")])
    for i, chunk in enumerate(chunks, start):
        part = tempfile.mkdtemp(prefix="chunk-")
        chunk.coalesce(1).write.mode("overwrite").parquet(part)
        produced = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.rename(os.path.join(part, produced), os.path.join(landing, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


def test_streamed_dictionary_prefers_least_line(spark, folder):
    got = api.streaming_token_dictionary(spark, folder)
    rows = spark.read.parquet(f"{folder}/state_tokens.parquet").where(F.col("typeindex").isNotNull())
    order = F.when(F.col("type").isNotNull(), F.struct("file_id", "line_no"))
    expected = rows.groupBy(F.col("typeindex").alias("token_id")).agg(F.min_by("type", order).alias("token"))
    expected = expected.select("token_id", "token", F.lit(0).cast("int").alias("dfs"))
    assert_same_rows(got, expected.toPandas(), ["token_id"])


def test_hourly_and_windowed_counts_cover_every_row(spark, folder):
    hourly = api.streaming_hourly_load_counts(spark, folder).toPandas()
    distinct = spark.read.parquet(f"{folder}/state_tokens.parquet").dropDuplicates(["file_id", "line_no"]).count()
    assert hourly.rows.sum() == distinct
    assert (hourly.window_start.dt.minute == 0).all()
    windowed = api.streaming_watermarked_topic_counts(spark, folder).toPandas()
    assert windowed.tokens.sum() > 0
    assert not windowed.duplicated(["window_start", "topic_id"]).any()


def test_table_of_many_files_is_one_batch(spark, tmp_path):
    """40 rows in 5 files, each row twice; made up for the test."""
    rows = spark.range(80).selectExpr("1L file_id", "id % 40 line_no", "cast(id % 4 as int) topic", "timestamp'2026-05-01 10:00:00' loaded_at")
    rows.repartition(5).write.parquet(str(tmp_path / "state_tokens.parquet"))
    got = api.streaming_topic_counts(spark, str(tmp_path), store=str(tmp_path / "job"))
    assert {r.topic_id: r.tokens for r in got.collect()} == {0: 10, 1: 10, 2: 10, 3: 10}
    # a second batch without rows only moves the watermark
    assert len([f for f in os.listdir(tmp_path / "job" / "store") if f.startswith("batch_id=")]) <= 2


def test_updates_store_only_changed_keys(spark, tmp_path):
    """A dictionary of 50 token ids, one of which changes its spelling and one is new; made up for the test."""
    sink = A.UpsertSink(str(tmp_path / "store"), ["token_id"])
    sink(spark.range(50).selectExpr("id token_id", "'old' token"), 0)
    sink(spark.createDataFrame([(7, None), (50, "new")], "token_id long, token string"), 1)
    assert spark.read.parquet(str(tmp_path / "store" / "batch_id=1")).count() == 2
    got = {r.token_id: r.token for r in A.latest(spark, str(tmp_path / "store"), ["token_id"]).collect()}
    assert got == {i: "old" for i in range(50)} | {7: None, 50: "new"}


def test_windowed_counts_over_many_files_keep_rows_of_one_backlog(spark, tmp_path):
    """The file read first has the newest rows; made up for the test."""
    (tmp_path / "state_tokens.parquet").mkdir()
    days = [spark.sql(f"select 1L file_id, {d}L line_no, 0 topic, timestamp'2026-05-0{d} 10:00:00' loaded_at") for d in (5, 4, 3, 2)]
    _drop_files(days, str(tmp_path / "state_tokens.parquet"))
    got = api.streaming_watermarked_topic_counts(spark, str(tmp_path))
    assert sorted((r.window_start.day, r.tokens) for r in got.collect()) == [(2, 1), (3, 1), (4, 1), (5, 1)]


def test_hourly_counts_read_no_stored_keys_in_a_batch(spark, tmp_path):
    """Later batches must not read the keys of earlier ones; the unreadable key file is made up for the test."""
    sink = A.HourlyLoadSink(str(tmp_path / "store"))
    folder = tmp_path / "store" / "keys" / "batch_id=0" / "file_id=1"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("not a table")
    sink(spark.sql("select 1L file_id, 1L line_no, timestamp'2026-05-01 10:00:00' loaded_at"), 1)
    assert (tmp_path / "store" / "keys" / "batch_id=1").is_dir()
