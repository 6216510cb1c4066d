"""Phrases within topics against a plain recount of every series."""

import math
import random
from collections import Counter, defaultdict

import pytest

from duckdb_check import run_duckdb
from folders import data_folder
from topicstate import api
from topicstate.sources.state_sql import with_file_state
from warehouse_builder import HEADER, write_folder


def expected(folder, min_score):
    rows = run_duckdb(folder, with_file_state("SELECT file_id, doc, pos, typeindex, topic FROM file_state WHERE doc IS NOT NULL AND pos IS NOT NULL"))
    held = Counter(zip(rows.file_id, rows.doc, rows.pos))
    stretches, last = defaultdict(list), None
    for r in rows.dropna().sort_values(["file_id", "doc", "pos"]).itertuples():
        if held[r.file_id, r.doc, r.pos] > 1:
            continue
        if last != (r.file_id, r.doc, r.pos - 1, r.topic):
            stretches[r.file_id, int(r.topic)].append([])
        stretches[r.file_id, int(r.topic)][-1].append(int(r.typeindex))
        last = (r.file_id, r.doc, r.pos, r.topic)
    result = {}
    for (file_id, topic), own in stretches.items():
        f = Counter(tuple(s[i:j]) for s in own for i in range(len(s)) for j in range(i + 1, len(s) + 1))
        total = sum(map(len, own))
        for s in own:
            parts = [(w,) for w in s]
            while len(parts) > 1:
                score = lambda p, q: round((f[p + q] - f[p] * f[q] / total) / math.sqrt(f[p + q]), 9)
                scores = [score(p, q) for p, q in zip(parts, parts[1:])]
                if max(scores) < min_score:
                    break
                at = scores.index(max(scores))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            for p in parts:
                key = (file_id, topic, " ".join(map(str, p)), len(p))
                result[key] = result.get(key, 0) + 1
    return result


@pytest.mark.parametrize("scale, min_score", [("odd", 2.0), ("sf0.01", 5.0)])
def test_equals_a_recount_of_every_series(spark, scale, min_score):
    folder = data_folder(scale)
    got = {tuple(r)[:4]: r.n for r in api.topic_phrases(spark, folder, min_score=min_score).collect()}
    assert got == expected(folder, min_score)


def test_finds_a_fixed_phrase(spark):
    """Made-up documents: words 1 2 3 always follow each other, the others come in any order."""
    rng = random.Random(5)
    lines = [HEADER]
    for doc in range(60):
        words = [w for _ in range(6) for w in (rng.choices(range(10, 40), k=3) + [1, 2, 3] * (rng.random() < 0.5))]
        lines += [f"{doc} NA {pos} {w} w{w} {pos // 40}" for pos, w in enumerate(words)]
    folder = write_folder({1: (lines, "none", "a")}, {1: [1]})
    got = {tuple(r)[:4]: r.n for r in api.topic_phrases(spark, folder).collect()}
    assert got == expected(folder, 5.0) and got[1, 0, "1 2 3", 3] > 100 and {k[2] for k in got if k[3] > 1} == {"1 2 3"}
