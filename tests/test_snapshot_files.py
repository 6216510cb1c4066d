"""Snapshot text files read straight from storage give the same results as
the same lines stored in a table."""

import bz2
import functools
import gzip
import os
import tempfile
from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from topicstate.plans import bundles, exports
from topicstate.sources import snapshots
from topicstate.sources.snapshots import read_snapshot_lines, warehouse_from_files
from warehouse_builder import HEADER, Z0, Z1, Z2


def _write(folder, name, lines, opener=open):
    path = os.path.join(folder, name)
    with opener(path, "wt", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")
    return path


@pytest.fixture(scope="module")
def snapshot_paths():
    folder = tempfile.mkdtemp(prefix="snapshots-")
    return [_write(folder, "z_0.csv", Z0), _write(folder, "z_1.csv.gz", Z1, gzip.open),
            _write(folder, "z_2.csv.bz2", Z2, bz2.open)]


def test_files_give_golden_merges(spark, snapshot_paths):
    wh = warehouse_from_files(spark, snapshot_paths)
    got = {(r.document_id, r.topic_id): r.weight for r in bundles.averaged_document_topic_weights(wh).collect()}
    assert abs(got[(0, 0)] - float(Fr(2, 3))) < 1e-12 and abs(got[(2, 2)] - 1.0) < 1e-12
    tops = {r.topic_id: r.tokens for r in bundles.top_tokens_per_topic(wh).collect()}
    assert tops == {0: "tax law sea", 1: "war law tax", 2: "sea"}


def test_line_order_survives_split_files(spark):
    folder = tempfile.mkdtemp(prefix="snapshots-")
    # a made-up long snapshot, so the file spans many input splits
    lines = [HEADER] + [f"{i // 50} NA {i % 50} {i % 97} w{i % 97} {i % 5}" for i in range(60000)]
    path = _write(folder, "big.csv", lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = read_snapshot_lines(spark, [path])
        assert read.rdd.getNumPartitions() >= 1
        got = read.orderBy("line_no").select("line").toPandas()["line"].tolist()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == lines


def test_one_scan_reads_all_files(spark):
    """Names that need escaping, a file listed twice and an empty file; folders are refused."""
    folder = tempfile.mkdtemp(prefix="snapshots-")
    paths = [_write(folder, "draw é 1%20.csv", ["a", "b"]), _write(folder, "draw 2.csv.gz", ["c", "", "d"], gzip.open)]
    paths += [f"file://{paths[0]}", os.path.join(folder, "none.csv")]
    open(paths[-1], "w").close()
    lines = read_snapshot_lines(spark, paths)
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted((r.file_id, r.line_no, r.line) for r in lines.collect()) == [
        (0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (1, 1, ""), (1, 2, "d"), (2, 0, "a"), (2, 1, "b")]
    with pytest.raises(ValueError):
        read_snapshot_lines(spark, [folder])


def test_long_compressed_file_is_numbered_in_parts(spark, monkeypatch):
    """Small buckets stand for a file too long for one task."""
    monkeypatch.setattr(snapshots, "dense_index", functools.partial(snapshots.dense_index, bucket_rows=700))
    folder = tempfile.mkdtemp(prefix="snapshots-")
    lines = [f"line {i}" for i in range(5000)]
    read = read_snapshot_lines(spark, [_write(folder, "long.csv.gz", lines, gzip.open)])
    assert "_bucket" in read._jdf.queryExecution().optimizedPlan().toString()
    assert [r.line for r in read.orderBy("line_no").collect()] == lines


def test_carriage_return_stays_in_its_line(spark):
    folder = tempfile.mkdtemp(prefix="snapshots-")
    path = _write(folder, "cr.csv", [HEADER, "0 NA 0 1 a 0\r", "0 NA 1 1 a 0"])
    wh = warehouse_from_files(spark, [path])
    reasons = {r.line_no: r.reason for r in wh.quarantined.collect()}
    assert reasons == {1: "bad_integer"}


def test_refuses_zip_and_hidden_names(spark):
    with pytest.raises(ValueError):
        read_snapshot_lines(spark, ["/data/state.zip"])
    with pytest.raises(ValueError):
        read_snapshot_lines(spark, ["/data/_x.csv"])
    with pytest.raises(ValueError):
        read_snapshot_lines(spark, [])


def test_bundle_export_from_files(spark, snapshot_paths, tmp_path):
    wh = warehouse_from_files(spark, snapshot_paths)
    written = {r.table_name: r.rows for r in exports.export_bundles(wh, str(tmp_path), extended=True).collect()}
    assert written == {"document_topic_weights": 4, "topic_type_weights": 7, "dictionary": 4,
                       "top_types_per_topic": 3, "document_topic_sufficient_statistics": 4,
                       "topic_type_sufficient_statistics": 7}
    run_dir = [d for d in os.listdir(tmp_path) if d.startswith("bundles-")][0]
    bundle_dir = os.path.join(tmp_path, run_dir, "bundle_id=0")
    assert sorted(f for f in os.listdir(bundle_dir) if not f.startswith(".")) == sorted(list(written) + ["_SUCCESS"])
    table_dir = os.path.join(bundle_dir, "topic_type_weights")
    part = [f for f in os.listdir(table_dir) if f.endswith(".csv.gz")][0]
    with gzip.open(os.path.join(table_dir, part), "rt", encoding="utf-8") as handle:
        content = handle.read().splitlines()
    assert content[0] == "\ttopic_id\ttoken_id\tweight"
    assert [line.split("\t")[0] for line in content[1:]] == [str(i) for i in range(7)]


def test_partial_exports(spark, snapshot_paths, tmp_path):
    wh = warehouse_from_files(spark, snapshot_paths)
    weights = {r.table_name: r.rows for r in exports.combined_weight_tables(wh, str(tmp_path / "w")).collect()}
    assert weights == {"document_topic_weights": 4, "topic_type_weights": 7}
    counts = {r.table_name: r.rows for r in exports.sufficient_statistics_tables(wh, str(tmp_path / "c")).collect()}
    assert counts == {"document_topic_sufficient_statistics": 4, "topic_type_sufficient_statistics": 7}
