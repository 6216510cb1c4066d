"""What keeps time and memory of a task in bounds as snapshots grow."""

import gzip
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from topicstate import api
from topicstate.operators import vocabulary as V
from topicstate.operators.sizing import distinct_by_key
from topicstate.plans import exports
from topicstate.sources.warehouse import StateWarehouse


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_larger_tables_lose_their_copies_in_more_tasks(spark):
    rows = spark.createDataFrame([(1, n % 50, "a") for n in range(100)], "file_id long, line_no long, type string")
    key = ["file_id", "line_no"]
    parts = [distinct_by_key(rows, key, 100, task_rows=size).rdd.getNumPartitions() for size in (10, 5)]
    assert parts == [10, 20]
    for known in (None, 100):
        assert sorted(r.line_no for r in distinct_by_key(rows, key, known, task_rows=10).collect()) == list(range(50))


@pytest.mark.parametrize("query", ["deduplicate_state_tokens", "document_token_counts", "document_token_weights",
                                   "token_document_frequency"])
def test_loaded_rows_are_dealt_by_line(spark, folder, monkeypatch, query):
    monkeypatch.setattr(StateWarehouse, "row_count", lambda wh, name: 5_000_000)
    assert "RepartitionByExpression [file_id" in plan_of(getattr(api, query)(spark, folder))


@pytest.mark.parametrize("query", ["document_token_counts", "document_token_weights", "token_document_frequency"])
def test_larger_tables_count_the_words_of_documents_in_more_tasks(spark, folder, monkeypatch, query):
    for rows, tasks in ((5_000_000, 10), (50_000_000, 100)):
        monkeypatch.setattr(StateWarehouse, "row_count", lambda wh, name: rows)
        dealt = re.findall(r"RepartitionByExpression \[file_id[^,]*, document_id[^,]*, token_id[^]]*\], (\d+)", plan_of(getattr(api, query)(spark, folder)))
        assert set(dealt) == {str(tasks)}


def test_lines_are_split_once(spark, folder):
    assert plan_of(StateWarehouse(spark, folder).ingested).count("split(line") == 2  # headers and data lines


def test_first_lines_hold_each_spelling_once(spark):
    state = spark.createDataFrame([(1, 5, 7, "b"), (1, 3, 7, "a"), (1, 9, 7, "a"), (1, 1, 7, None), (1, 2, None, "c")],
                                  "file_id long, line_no long, typeindex long, type string")
    assert {(r.type, r.line_no) for r in V.first_lines(state).collect()} == {("a", 3), ("b", 5), (None, 1)}
    assert [tuple(r) for r in V.file_spellings(state).collect()] == [(1, 7, "a")]


@pytest.mark.parametrize("query", ["topic_words_by_year", "run_convergence_report", "aligned_bundle_weights",
                                   "snapshot_influence", "consensus_state"])
def test_states_are_worked_out_once(spark, folder, monkeypatch, query):
    calls, state = [], StateWarehouse.state
    monkeypatch.setattr(StateWarehouse, "state", lambda wh, *columns: calls.append(columns) or state(wh, *columns))
    getattr(api, query)(spark, folder)
    assert len(calls) == 1


def test_snapshot_text_of_many_tasks_is_in_order(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "task_count", lambda rows: 13)
    lines = exports.export_state_files(StateWarehouse(spark, folder), str(tmp_path)).orderBy("file_id", "line_index").collect()
    want = {}
    for r in lines:
        want.setdefault(r.file_id, []).append(r.line)
        assert r.line_index == len(want[r.file_id]) - 1
    texts = {int(d.name.split("=")[1]): "".join(gzip.open(p, "rt", newline="\n").read() for p in sorted(d.glob("part-*.gz")))
             for d in Path(tmp_path).glob("*/text/file_id=*")}
    assert texts == {file_id: "\n".join(own) + "\n" for file_id, own in want.items()}
    assert len(list(Path(tmp_path).glob("*/text/*/*.gz"))) > len(want)


def test_phrases_work_out_stretches_once(spark, folder):
    assert not [f for f in api.topic_phrases(spark, folder).inputFiles() if "state_tokens" in f or "state_lines" in f]
