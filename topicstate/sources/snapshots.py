"""Reading snapshot text files straight from storage.

The sampler writes one text file per draw (plain, gzip or bzip2).  Files are
read with Spark's text source, split on ``\\n`` only so that a stray carriage
return stays part of its line.  Line numbers are restored from each line's
split start (``_metadata.file_block_start``) and its position within the
split (``monotonically_increasing_id`` taken directly above the scan), then
numbered densely per file without gathering a file in one task.

A list of files becomes a ``StateWarehouse`` of one bundle whose positions are
the list order (a file given twice is read twice), so every query and export
runs on files exactly as on stored tables.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicstate.operators.ordering import dense_index
from topicstate.operators.sizing import broadcast_bounded
from topicstate.sources import storage
from topicstate.sources.warehouse import StateWarehouse

CODECS = {".gz": "gzip", ".gzip": "gzip", ".bz2": "bzip2"}
NO_TOPIC_LIMIT = 2 ** 31 - 1


def codec_of(path: str) -> str:
    name = posixpath.basename(path.rstrip("/"))
    for suffix, codec in CODECS.items():
        if name.endswith(suffix):
            return codec
    return "zip" if name.endswith(".zip") else "none"


def check_readable(path: str) -> None:
    """Refuse what Spark would read wrongly or skip silently: zip archives and
    names starting with '_' or '.'."""
    name = posixpath.basename(path.rstrip("/"))
    if codec_of(path) == "zip":
        raise ValueError(f"zip archives cannot be read: {path}")
    if name.startswith("_") or name.startswith("."):
        raise ValueError(f"Spark skips files whose name starts with '_' or '.': {path}")


def placed_lines(scan: DataFrame, key: Column, name: str) -> DataFrame:
    """Lines of a text scan with their file, named by ``key``, and their place in it.

    ``_at`` grows with the place in the file also where a compressed file is one
    single block, so that numbering a long file is split over tasks."""
    placed = scan.select(key.alias(name), F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    in_task = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) / F.lit(float(1 << 33))
    return placed.withColumn("_at", F.col("_block") + in_task)


def number_lines(placed: DataFrame, name: str, files_bound: int | None = None) -> DataFrame:
    """Placed lines with ``line_no`` 0, 1, 2, ... in each file."""
    numbered = dense_index(placed, [name], ["_at", "_block", "_row"], "line_no", groups_bound=files_bound)
    return numbered.select(name, "line_no", "line")


def refusal(path: Column) -> Column:
    """Why a stored file isn't read (null if it is)."""
    return (F.when(F.lower(path).endswith(".zip"), "zip archive")
            .when(path.rlike("(^|/)_"), "path part starting with an underscore"))


def _place_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, root = FileSystem.from_uri(folder)
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            with system.open_output_stream(f"{root}/{name.as_py()}", compression=None) as out:
                out.write(content.as_buffer())
        yield batch.select(["name"])


def scan_stored_files(stored: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Put stored files (``stored_id, path, content``) into ``folder`` and read them as text.

    ``folder`` must be new, a URI or an absolute path on storage that all machines
    share.  Returns the numbered lines (``stored_id, line_no, line``) and the
    refused files (``stored_id, path, reason``).  The path's extension, in any
    case, tells the compression."""
    spark = stored.sparkSession
    suffix = F.regexp_extract(F.lower("path"), r"(\.gz|\.bz2)$", 1)
    name = F.concat(F.col("stored_id").cast("string"), F.when(suffix == "", ".txt").otherwise(suffix))
    storage.write_marker(spark, f"{folder}/_files")
    readable = stored.where(refusal(F.col("path")).isNull() & F.col("content").isNotNull())
    placed = readable.select(name.alias("name"), "content").mapInArrow(
        lambda batches: _place_files(batches, folder), "name string").agg(F.count("name")).first()[0]
    scan = spark.read.option("lineSep", "\n").text(folder)
    stored_id = F.regexp_extract("_metadata.file_name", r"^(-?\d+)", 1).cast("long")
    refused = stored.select("stored_id", "path", refusal(F.col("path")).alias("reason")).where("reason is not null")
    return number_lines(placed_lines(scan, stored_id, "stored_id"), "stored_id", placed), refused


def read_snapshot_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_id, line_no, line, received_at) for the files in ``paths``;
    ``file_id`` is the 0-based position in the list.

    One scan reads all files, each of them once.  A path listed twice gives its
    lines twice.  Folders and patterns are refused: a snapshot is one file."""
    if not paths:
        raise ValueError("no snapshot files given")
    for path in paths:
        check_readable(path)
    listed, names = zip(*(storage.full_names(spark, path) for path in paths))
    scan = spark.read.option("lineSep", "\n").text(list(dict(zip(names, paths)).values()))
    other = set(listed) ^ set(scan.inputFiles())
    if other:
        raise ValueError(f"not single files: {sorted(other)[:5]}")
    files = spark.createDataFrame(list(zip(names, range(len(paths)))), "_name string, file_id long")
    placed = placed_lines(scan, F.col("_metadata.file_path"), "_name").join(broadcast_bounded(files, len(paths)), "_name")
    return number_lines(placed, "file_id", len(paths)).withColumn("received_at", F.lit(None).cast("timestamp"))


def warehouse_from_files(spark: SparkSession, paths: list[str], n_topics: int | None = None) -> StateWarehouse:
    """A warehouse holding the given snapshot files as one bundle (bundle 0)."""
    lines = read_snapshot_lines(spark, paths)
    files = spark.createDataFrame(
        [(i, 0, i, p, codec_of(p), None) for i, p in enumerate(paths)],
        "file_id bigint, run_id bigint, iteration int, path string, codec string, written_at timestamp")
    runs = spark.createDataFrame(
        [(0, "files", int(n_topics or NO_TOPIC_LIMIT), 0.0, 0.0, 0, None, None)],
        "run_id bigint, corpus string, n_topics int, alpha_sum double, beta double, n_iterations int, "
        "started_at timestamp, notes string")
    bundle = spark.createDataFrame([(0, i, i) for i in range(len(paths))],
                                   "bundle_id bigint, position int, file_id bigint")
    empty_tokens = spark.createDataFrame(
        [], "file_id bigint, line_no bigint, doc bigint, source string, pos bigint, typeindex bigint, type string, "
            "topic int, loaded_at timestamp")
    empty_dictionary = spark.createDataFrame([], "token_id bigint, token string, dfs int")
    return StateWarehouse.from_frames(spark, {
        "state_lines": lines, "state_files": files, "runs": runs, "bundle_inputs": bundle,
        "state_tokens": empty_tokens, "token_dictionary": empty_dictionary})
