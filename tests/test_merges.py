"""Merges of weights of different origin, and exports that keep an order."""

import bz2
import gzip

import pandas as pd
import pytest

from duckdb_check import assert_same_rows
from topicstate import api
from topicstate.operators.combine import merge_weight_tables
from topicstate.sources.snapshots import scan_stored_files
from topicstate.sources.warehouse import StateWarehouse


def test_weight_tables_of_a_caller(spark):
    tables = spark.createDataFrame([(0, 1, 3.0), (0, 2, 1.0), (0, 1, 4.0), (1, 5, 0.0)], "topic_id int, token_id long, weight double")
    got = {(r.topic_id, r.token_id): r.weight for r in merge_weight_tables(tables, "topic_id", "token_id").collect()}
    assert got == {(0, 1): 0.875, (0, 2): 0.125, (1, 5): None}


def test_aligned_weights_follow_the_labels(spark, folder):
    got = api.aligned_bundle_weights(spark, folder).toPandas()
    counts = api.topic_token_counts(spark, folder).toPandas()
    count = next(c for c in counts.columns if c not in ("file_id", "topic_id", "token_id"))
    labels = {(r.run_a, r.run_b, r.topic_a): r.topic_b for r in api.topic_alignment_across_runs(spark, folder).collect()}
    wh = StateWarehouse(spark, folder)
    run = {r.file_id: r.run_id for r in wh.state_files.collect()}
    tables = dict(list(counts.groupby("file_id")))
    expected = []
    for bundle, listed in wh.positions.toPandas().sort_values("position").groupby("bundle_id"):
        files = [f for f in listed["file_id"] if f in tables]
        parts = []
        for position, f in enumerate(files):
            table = tables[f].copy()
            if run[f] != run[files[0]]:
                table["topic_id"] = [labels[run[f], run[files[0]], t] for t in table["topic_id"]]
            table = table.groupby(["topic_id", "token_id"], as_index=False)[count].sum()
            table["weight"] = table[count] / table.groupby("topic_id")[count].transform("sum")
            parts.append(table.assign(position=position))
        if parts:
            stacked = pd.concat(parts)
            having = stacked.groupby("topic_id")["position"].nunique()
            merged = stacked.groupby(["topic_id", "token_id"], as_index=False)["weight"].sum()
            merged["weight"] /= merged["topic_id"].map(having)
            expected.append(merged.assign(bundle_id=bundle))
    expected = pd.concat(expected)[["bundle_id", "topic_id", "token_id", "weight"]]
    assert_same_rows(got, expected, ["bundle_id", "topic_id", "token_id"])


def test_stored_files_give_their_lines(spark, folder, tmp_path):
    rows = [(r.stored_id, r.path, bytes(r.content)) for r in StateWarehouse(spark, folder).table("stored_snapshots").collect()]
    # made-up files: members one after another, upper-case extensions, repeated paths
    rows += [(100, "a/x.GZ", gzip.compress(b"one\n\ntwo") + gzip.compress(b" more\r\nlast")), (101, "a/x.GZ", gzip.compress(b"")),
             (102, "b.BZ2", bz2.compress("ü \n".encode())), (103, "b/c.ZIP", b"PK"), (104, "_b/c.gz", b""), (105, "n_o", b"\n\n")]
    stored = spark.createDataFrame(rows, "stored_id long, path string, content binary")
    lines, refused = scan_stored_files(stored, f"{tmp_path}/files")
    expected = {}
    for stored_id, path, content in rows:
        if path.lower().endswith(".zip") or any(p.startswith("_") for p in path.split("/")):
            continue
        plain = {"gz": gzip.decompress, "z2": bz2.decompress}.get(path.lower()[-2:], bytes)(content).decode()
        for i, line in enumerate(plain.removesuffix("\n").split("\n") if plain else []):
            expected[stored_id, i] = line
    assert {(r.stored_id, r.line_no): r.line for r in lines.collect()} == expected
    assert {103, 104} <= {r.stored_id for r in refused.collect()}
