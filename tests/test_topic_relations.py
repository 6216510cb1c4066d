"""Matching, topic trees and convergence against brute force."""

import itertools
import math

import numpy as np
import pytest

from topicstate import api
from topicstate.operators.assignment import cheapest_matching
from topicstate.plans.topic_relations import join_nearest_groups


@pytest.mark.parametrize("rows, columns", [(1, 1), (1, 5), (5, 1), (4, 4), (7, 5), (5, 7), (0, 3), (3, 0)])
def test_cheapest_matching_equals_trying_all(rows, columns):
    rng = np.random.default_rng(rows * 10 + columns)
    for costs in (rng.random((rows, columns)), rng.integers(0, 3, (rows, columns)) / 2, np.zeros((rows, columns))):
        partner = cheapest_matching(costs)
        used = partner[partner >= 0]
        assert len(used) == len(set(used)) == min(rows, columns)
        wide = costs if rows <= columns else costs.T
        least = min(sum(wide[i, k] for i, k in enumerate(p)) for p in itertools.permutations(range(wide.shape[1]), wide.shape[0]))
        assert math.isclose(sum(costs[i, k] for i, k in enumerate(partner) if k >= 0), least, abs_tol=1e-9)


def naive_tree(distances):
    groups, steps = [[k] for k in range(len(distances))], []
    mean = lambda a, b: np.mean([distances[min(i, k), max(i, k)] for i in a for k in b])
    while len(groups) > 1:
        groups.sort()
        _, a, b = min((round(mean(a, b), 9), a, b) for a, b in itertools.combinations(groups, 2))
        steps.append((a, b, mean(a, b)))
        groups = [g for g in groups if g not in (a, b)] + [sorted(a + b)]
    return steps


def test_tree_equals_a_naive_one():
    rng = np.random.default_rng(3)
    for distances in (rng.random((9, 9)), rng.integers(1, 4, (10, 10)) / 4, np.zeros((1, 1))):
        found, expected = join_nearest_groups(distances), naive_tree(distances)
        assert [s[:2] for s in found] == [s[:2] for s in expected]
        assert np.allclose([s[2] for s in found], [s[2] for s in expected], atol=1e-9)


def test_matching_of_runs(spark, folder):
    from test_runs_and_sketches import run_topic_distances
    distances, out = run_topic_distances(folder), api.one_to_one_topic_matching(spark, folder).toPandas()
    topics = {run: {t for (r, t), _ in distances if r == run} for run in {a[0] for a, _ in distances}}
    assert len(out.groupby(["run_a", "run_b"])) == len(topics) * (len(topics) - 1) // 2
    for (a, b), pairs in out.groupby(["run_a", "run_b"]):
        assert a < b and set(pairs.topic_a) == topics[a] and len(pairs) == len(topics[a])
        matched = pairs.dropna()
        assert len(matched) == matched.topic_b.nunique() == min(len(topics[a]), len(topics[b]))
        found = [distances[(a, x), (b, y)] for x, y in zip(matched.topic_a, matched.topic_b)]
        assert np.allclose(found, matched.distance, atol=1e-9) and np.allclose(sum(found), pairs.total_distance)


def test_tree_of_bundles(spark, folder):
    weights = api.averaged_topic_token_weights(spark, folder).toPandas()
    out = api.topic_tree(spark, folder).toPandas()
    for bundle, own in weights.groupby("bundle_id"):
        table = own.pivot(index="topic_id", columns="token_id", values="weight").fillna(0)
        topics, p = table.index.to_numpy(), table.to_numpy()
        part = lambda a, m: np.sum(a[a > 0] * np.log2(a[a > 0] / m[a > 0]))
        distances = np.array([[(part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2 for b in p] for a in p])
        steps = out[out.bundle_id == bundle].sort_values("step")
        expected = naive_tree(distances)
        assert [(list(a), list(b)) for a, b in zip(steps.left_topics, steps.right_topics)] == \
            [(topics[a].tolist(), topics[b].tolist()) for a, b, _ in expected]
        assert np.allclose(steps.distance, [s[2] for s in expected], atol=1e-9) and steps.distance.is_monotonic_increasing


def test_convergence_equals_trying_every_cut(spark, folder):
    files = spark.read.parquet(f"{folder}/state_files.parquet").toPandas()
    level = api.snapshot_log_likelihood(spark, folder).toPandas().merge(files, on="file_id").sort_values(["iteration", "file_id"])
    sizes = api.topic_sizes_per_file(spark, folder).toPandas()
    expected = {}
    for run, own in level.groupby("run_id"):
        x = own.per_token.to_numpy()
        cut = min((d for d in range(len(x)) if 2 * d < len(x)), key=lambda d: (np.var(x[d:]) / (len(x) - d), d))
        kept = own.file_id.to_numpy()[cut:]
        for topic in set(sizes[sizes.file_id.isin(kept)].topic_id):
            share = sizes[sizes.topic_id == topic].set_index("file_id").share
            y = np.array([share.get(f, 0.0) for f in kept])
            off, effective, error = y - y.mean(), None, 0.0
            if y.min() < y.max():
                total = sum(itertools.takewhile(lambda r: r >= 1e-9, (off[:-k] @ off[k:] / (off @ off) for k in range(1, len(y)))))
                effective = len(y) / (1 + 2 * total)
                error = math.sqrt(off @ off / (len(y) - 1) / effective)
            expected[run, topic] = (kept[0], len(kept), y.mean(), effective, None if len(y) == 1 else error)
    got = {(r.run_id, r.topic_id): tuple(r)[2:] for r in api.run_convergence_report(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert all(a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12) for a, b in zip(got[key], values)), key
