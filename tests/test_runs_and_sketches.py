"""Run diagnostics against DuckDB statements; sketches and the log
likelihood against brute-force computations on the same rows."""

import math

import numpy as np

import pytest

from duckdb_check import assert_same_rows, run_duckdb
from topicstate import api
from topicstate.plans import runs as PR
from topicstate.sources.state_sql import with_file_state

CASES = [
    ("run_summary", PR.RUN_SUMMARY_SQL, ["run_id"]),
    ("run_document_coverage", PR.RUN_DOCUMENT_COVERAGE_SQL, ["run_id", "doc"]),
    ("run_position_mismatches", PR.RUN_POSITION_MISMATCHES_SQL, ["run_id", "doc", "pos"]),
    ("topic_assignment_churn", PR.TOPIC_ASSIGNMENT_CHURN_SQL, ["run_id", "file_id"]),
    ("snapshot_weight_drift", PR.SNAPSHOT_WEIGHT_DRIFT_SQL, ["run_id", "file_id", "topic_id"]),
    ("late_loaded_rows", PR.LATE_LOADED_ROWS_SQL, ["file_id", "line_no"]),
    ("topic_similarity_across_files", PR.TOPIC_SIMILARITY_ACROSS_FILES_SQL,
     ["file_a", "file_b", "topic_a", "topic_b"]),
    ("topic_correlation", PR.TOPIC_CORRELATION_SQL, ["file_id", "topic_a", "topic_b"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, folder, name, sql, key):
    assert_same_rows(getattr(api, name)(spark, folder), run_duckdb(folder, sql), key)


def test_log_likelihood_matches_brute_force(spark, folder):
    rows = run_duckdb(folder, with_file_state(
        "SELECT s.file_id, doc, typeindex, topic, r.alpha_sum, r.beta, r.n_topics FROM file_state s "
        "JOIN state_files f USING (file_id) JOIN runs r USING (run_id) "
        "WHERE doc IS NOT NULL AND typeindex IS NOT NULL AND topic IS NOT NULL"))
    expected = {}
    for fid, g in rows.groupby("file_id"):
        big_a, k, b = g.alpha_sum.iloc[0], g.n_topics.iloc[0], g.beta.iloc[0]
        a, v = big_a / k, g.typeindex.nunique()
        ll = 0.0
        for _, gd in g.groupby("doc"):
            ll += math.lgamma(big_a) - math.lgamma(big_a + len(gd))
            ll += sum(math.lgamma(a + n) - math.lgamma(a) for n in gd.topic.value_counts())
        for _, gk in g.groupby("topic"):
            ll += math.lgamma(v * b) - math.lgamma(v * b + len(gk))
            ll += sum(math.lgamma(b + n) - math.lgamma(b) for n in gk.typeindex.value_counts())
        expected[fid] = (len(g), ll)
    got = api.snapshot_log_likelihood(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        tokens, ll = expected[r.file_id]
        assert r.tokens == tokens
        assert math.isclose(r.log_likelihood, ll, rel_tol=1e-11)
        assert math.isclose(r.per_token, ll / tokens, rel_tol=1e-11)


def run_topic_distances(folder):
    """Jensen-Shannon divergence in bits between all topics of different runs, in both directions."""
    counts = run_duckdb(folder, with_file_state(
        "SELECT run_id, topic, typeindex, count(*) AS n FROM file_state JOIN state_files USING (file_id) "
        "WHERE topic IS NOT NULL AND typeindex IS NOT NULL GROUP BY ALL"))
    size = counts.typeindex.max() + 1
    topics = {}
    for (run, topic), g in counts.groupby(["run_id", "topic"]):
        topics[run, topic] = np.bincount(g.typeindex, g.n, size) / g.n.sum()
    part = lambda p, m: np.sum(p[p > 0] * np.log2(p[p > 0] / m[p > 0]))
    distance = lambda p, q: max(0.0, (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return {(a, b): distance(p, q) for a, p in topics.items() for b, q in topics.items() if a[0] != b[0]}


def test_alignment_finds_the_closest_topic(spark, folder):
    distances = run_topic_distances(folder)
    out = api.topic_alignment_across_runs(spark, folder).collect()
    assert len(out) == len({(a, b[0]) for a, b in distances})
    closest = lambda a, run: min(d for (x, y), d in distances.items() if x == a and y[0] == run)
    for r in out:
        found = distances[(r.run_a, r.topic_a), (r.run_b, r.topic_b)]
        assert math.isclose(r.distance, found, abs_tol=1e-9)
        assert math.isclose(found, closest((r.run_a, r.topic_a), r.run_b), abs_tol=1e-9)
        if r.mutual:
            assert math.isclose(found, closest((r.run_b, r.topic_b), r.run_a), abs_tol=1e-9)


def test_distinct_tokens_within_bounds(spark, folder):
    exact = run_duckdb(folder, with_file_state(
        "SELECT file_id, topic AS topic_id, count(DISTINCT typeindex) AS n FROM file_state "
        "WHERE topic IS NOT NULL AND typeindex IS NOT NULL GROUP BY ALL"))
    got = api.approx_distinct_tokens_per_topic(spark, folder).toPandas()
    m = exact.merge(got, on=["file_id", "topic_id"], how="outer")
    assert len(m) == len(exact) == len(got)
    small = m[m.n < 100]
    assert (small.n == small.distinct_tokens).all()
    assert (abs(m.distinct_tokens - m.n) <= 0.05 * m.n).all()


def test_heavy_tokens(spark, folder):
    got = api.approx_heavy_tokens(spark, folder).toPandas()
    exact = run_duckdb(folder, """
        WITH d AS (SELECT DISTINCT ON (file_id, line_no) * FROM state_tokens WHERE typeindex IS NOT NULL)
        SELECT typeindex AS token_id, count(*) / (SELECT count(*) FROM d) AS share FROM d GROUP BY 1""")
    shares = dict(zip(exact.token_id, exact.share))
    must = {t for t, s in shares.items() if s >= 0.005}
    assert must <= set(got.token_id)
    for t, s in zip(got.token_id, got.share):
        assert shares[t] >= 0.0025
        assert abs(s - shares[t]) <= 0.001


def test_length_quantiles_rank_error(spark, folder):
    got = api.approx_document_length_quantiles(spark, folder).toPandas()
    lengths = run_duckdb(folder, with_file_state(
        "SELECT file_id, doc, count(*) AS n FROM file_state WHERE doc IS NOT NULL GROUP BY ALL"))
    assert set(got.file_id) == set(lengths.file_id)
    for fid, g in lengths.groupby("file_id"):
        values = sorted(g.n)
        row = got[got.file_id == fid].iloc[0]
        assert row.documents == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target, tol = math.ceil(q * len(values)), max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(r - target) <= tol for r in ranks), (fid, col)
