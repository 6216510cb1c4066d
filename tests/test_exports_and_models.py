"""Exports read back against the queries they write; neighbours against a
brute force; models by their defining properties."""

import glob
import gzip
import os

import numpy as np
import pandas as pd

from duckdb_check import assert_same_rows, run_duckdb
from topicstate import api
from topicstate.plans import bundles as PB
from topicstate.plans import exports as PE
from topicstate.session import checkpoint_dir, scratch_path
from topicstate.sources.warehouse import StateWarehouse
from warehouse_builder import Z0, Z1, write_folder


def _read_table(folder):
    frames = []
    for part in sorted(glob.glob(os.path.join(folder, "*.csv.gz"))):
        with gzip.open(part, "rt", encoding="utf-8") as handle:
            frames.append(pd.read_csv(handle, sep="\t", keep_default_na=False, dtype=str))
    return pd.concat(frames, ignore_index=True)


def test_bundle_extended_writes_what_the_queries_return(spark, folder, tmp_path):
    wh = StateWarehouse(spark, folder)
    written = PE.export_bundles(wh, str(tmp_path), extended=True).toPandas()
    assert set(written.table_name) == set(PE.EXTENDED_TABLES)
    run_dir = glob.glob(os.path.join(tmp_path, "bundles-*"))[0]
    averaged = api.averaged_topic_token_weights(spark, folder).toPandas()
    dictionary = api.bundle_dictionary(spark, folder).toPandas()
    for bundle_id in written.bundle_id.unique():
        bundle_dir = os.path.join(run_dir, f"bundle_id={bundle_id}")
        assert os.path.exists(os.path.join(bundle_dir, "_SUCCESS"))
        weights = _read_table(os.path.join(bundle_dir, "topic_type_weights"))
        expected = averaged[averaged.bundle_id == bundle_id].sort_values(["topic_id", "token_id"])
        assert list(weights.columns) == ["Unnamed: 0", "topic_id", "token_id", "weight"]
        weights = weights.rename(columns={"Unnamed: 0": ""})
        weights = weights.astype({"": int, "topic_id": int, "token_id": int, "weight": float}).sort_values("")
        assert weights[""].tolist() == list(range(len(expected)))
        assert weights.topic_id.tolist() == expected.topic_id.tolist()
        assert weights.token_id.tolist() == expected.token_id.tolist()
        assert np.allclose(weights.weight.to_numpy(), expected.weight.to_numpy(), rtol=1e-15)
        words = _read_table(os.path.join(bundle_dir, "dictionary"))
        assert len(words) == (dictionary.bundle_id == bundle_id).sum()
        rows = written[(written.bundle_id == bundle_id) & (written.table_name == "topic_type_weights")].rows
        assert rows.iloc[0] == len(expected)


def test_pooled_exports_of_two_folders_stay_apart(spark):
    """Both folders have a bundle 1; exporting one of them again replaces only its own text."""
    snapshots = [write_folder({1: (z, "none", "a")}, {1: [1]}) for z in (Z0, Z1)]
    texts = lambda: sorted(tuple(sorted(glob.glob(f"{d}/topic_token_weights/bundle_id=1/*.csv")))
                           for d in glob.glob(scratch_path(spark, "pooled_exports", "*").removeprefix("file:")))
    before = set(texts())
    for snapshot in snapshots:
        api.export_pooled(spark, snapshot)
    first = [t for t in texts() if t not in before]
    assert len(first) == 2
    api.export_pooled(spark, snapshots[0])
    again = [t for t in texts() if t not in before]
    assert len(again) == 2 and len(set(first) & set(again)) == 1
    found = []
    for files in again:
        lines = [line for file in files for line in open(file, encoding="utf-8").read().splitlines()]
        assert lines[0] == "topic_id\ttoken_id\tweight"
        found.append(sorted((int(a), int(b), float(w)) for a, b, w in (x.split("\t") for x in lines if not x.startswith("topic_id"))))
    expected = [sorted((r.topic_id, r.token_id, r.weight) for r in api.pooled_topic_token_weights(spark, s).collect()) for s in snapshots]
    assert sorted(found) == sorted(expected)


def test_pooled_export_counts(spark, folder):
    written = api.export_pooled(spark, folder).toPandas()
    pooled = api.pooled_document_topic_weights(spark, folder).toPandas()
    for bundle_id, count in pooled.groupby("bundle_id").size().items():
        got = written[(written.bundle_id == bundle_id) & (written.table_name == "doc_topic_weights")].rows
        assert got.iloc[0] == count
    assert checkpoint_dir(spark)


def test_dictionary_round_trip(spark, folder):
    assert_same_rows(api.dictionary_tsv_roundtrip(spark, folder), run_duckdb(folder, PB.BUNDLE_DICTIONARY_SQL),
                     ["bundle_id", "token_id"])


def test_stored_upserts(spark, folder):
    assert_same_rows(api.dictionary_upsert(spark, folder), run_duckdb(folder, PE.DICTIONARY_UPSERT_SQL),
                     ["token_id"])
    assert_same_rows(api.sufficient_statistics_upsert(spark, folder),
                     run_duckdb(folder, PE.SUFFICIENT_STATISTICS_UPSERT_SQL), ["run_id", "topic_id", "token_id"])


def test_fold_in_gives_distributions(spark, folder):
    got = api.fold_in_document_topics(spark, folder).toPandas()
    assert not got.empty
    sums = got.groupby(["bundle_id", "file_id", "document_id"]).weight.sum()
    assert np.allclose(sums, 1.0)
    listed = spark.read.parquet(f"{folder}/bundle_inputs.parquet").toPandas()
    pairs = set(map(tuple, listed[["bundle_id", "file_id"]].to_numpy()))
    assert not any((b, f) in pairs for b, f in got[["bundle_id", "file_id"]].drop_duplicates().to_numpy())


def test_landed_totals_follow_late_rows_and_survive_a_stop(spark, tmp_path):
    """A file that lands after its header, rows that land late, and a run that stopped halfway."""
    from topicstate.plans import exports
    from topicstate.sources import storage
    from topicstate.sources.warehouse import StateWarehouse
    from warehouse_builder import HEADER, Z0, Z1, write_folder

    store = str(tmp_path / "totals")
    columns = ["run_id", "topic_id", "token_id", "n_sum", "files"]
    for first, second in (([*Z0[:4]], [HEADER]), (Z0, Z1[:3]), (Z0, Z1), (Z0, Z1)):
        wh = StateWarehouse(spark, write_folder({1: (first, "none", "a"), 2: (second, "none", "b")}, {1: [1, 2]}))
        got = exports.apply_landed_files(wh, store).select(columns).collect()
        assert sorted(got) == sorted(exports.sufficient_statistics(wh).select(columns).collect())
        unfinished = f"{store}/v={max(int(d[2:]) for d in storage.list_dirs(spark, store)) + 1}/counts"
        spark.range(3).write.parquet(unfinished)
