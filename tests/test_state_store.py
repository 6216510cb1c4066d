"""The stored state table: merged in steps, after late lines and stopped merges."""

import pytest
from pyspark.sql import functions as F
from topicstate import api
from topicstate.sources.state_store import StateStore
from topicstate.sources.warehouse import StateWarehouse
from warehouse_builder import HEADER, T0, Z0, Z1, write_folder

LOADED = {"file_id": 1, "line_no": 1, "doc": 0, "source": None, "pos": 0, "typeindex": 0, "type": "tax", "topic": 0,
          "loaded_at": T0}


def test_merges_follow_late_lines_and_survive_a_stop(spark, tmp_path):
    """Lines before their header, a malformed line, loaded rows and copies; all made up for the test."""
    path = str(tmp_path / "state")
    steps = [(Z0[:4], Z1[1:3], 1), ([*Z0, "bad"], Z1[1:3], 1), ([*Z0, "bad"], Z1, 0), ([*Z0, "bad"], Z1, 0)]
    written = []
    for first, second, start in steps:
        wh = StateWarehouse(spark, write_folder({1: (first, "none", "a"), 2: (second, "none", "b", start)}, {1: [1, 2]},
                                                loaded=[LOADED, LOADED]))
        store = StateStore(spark, path)
        written.append(store.merge(wh))
        assert sorted(store.parsed_lines().collect()) == sorted(wh.ingested.collect())
        assert sorted(store.refused_lines().collect()) == sorted(wh.quarantined.collect())
        keys = [(r.file_id, r.line_no) for r in store.state().collect()]
        assert sorted(keys) == sorted({(1, 1)} | {(r.file_id, r.line_no) for r in wh.ingested.collect()})
        _, number = store._merges()
        for name in ("files", "loaded"):  # what a stopped merge leaves
            spark.read.parquet(f"{path}/{name}/merge=0").write.parquet(f"{path}/{name}/merge={number}")
    assert written == [2, 1, 1, 0]
    with pytest.raises(ValueError):
        StateStore(spark, str(tmp_path / "none")).state()


def test_lines_that_land_before_their_file_is_listed(spark, tmp_path):
    """The file becomes known later, and then its run gets fewer topics; no line is new either time."""
    folder = write_folder({1: (Z0, "none", "a"), 2: (Z1, "none", "b")}, {1: [1, 2]})
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("state_tokens", "state_lines", "state_files", "runs", "bundle_inputs")}
    path, counts = str(tmp_path / "state"), []
    for changed in ({"state_files": tables["state_files"].filter("file_id = 1")}, {},
                    {"runs": tables["runs"].withColumn("n_topics", F.lit(1))}):
        wh = StateWarehouse.from_frames(spark, tables | changed)
        for store in (StateStore(spark, path), StateStore(spark, str(tmp_path / f"fresh-{len(counts)}"))):
            store.merge(wh)
            counts.append(sorted(store.state().collect()))
        assert counts[-1] == counts[-2]
    assert len(counts[0]) < len(counts[2]) > len(counts[4]) > 0


def test_header_only_and_empty_tables(spark):
    assert api.ingest_state_lines(spark, write_folder({1: ([HEADER], "none", "a")}, {1: [1]})).count() == 0
    assert api.ingest_state_lines(spark, write_folder({}, {})).count() == 0


def test_stores_are_kept_between_calls(spark, folder, tmp_path):
    for job, name in ((api.dictionary_upsert, "d"), (api.sufficient_statistics_upsert, "s"), (api.streaming_topic_counts, "t")):
        first = sorted(job(spark, folder, store=f"{tmp_path}/{name}").collect(), key=str)
        assert first and first == sorted(job(spark, folder, store=f"{tmp_path}/{name}").collect(), key=str)
