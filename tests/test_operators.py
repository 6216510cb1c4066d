"""Operators on small frames built here: dense numbering, weights, merges and
the line splitters, checked against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from topicstate.functions import parsing as P
from topicstate.operators import combine as C
from topicstate.operators import weights as W
from topicstate.operators.topics import rank_by_weight


def test_long_rankings_equal_sorting(spark):
    rng = random.Random(8)
    rows = [(g, k, rng.randrange(50) / 50) for g in (1, 2) for k in range(3000 if g == 1 else 4)]
    ranked = rank_by_weight(spark.createDataFrame(rows, "topic_id int, token_id long, weight double"), ["topic_id"], 1500)
    assert ranked.columns == ["topic_id", "token_id", "weight", "rank"]
    for g in (1, 2):
        expected = sorted((-w, k) for t, k, w in rows if t == g)[:1500]
        assert [(-r.weight, r.token_id) for r in ranked.where(F.col("topic_id") == g).orderBy("rank").collect()] == expected


def test_weights_sum_to_one_and_methods_agree(spark):
    rng = random.Random(3)
    rows = [(f, rng.randrange(30), rng.randrange(4)) for f in (1, 2) for _ in range(2000)]
    state = spark.createDataFrame(rows + [(1, None, 1), (2, 3, None)], "file_id long, d long, t int")
    results = {}
    for method in ("window", "join", "broadcast"):
        w = W.conditional_weights(state, "d", "t", method=method, totals_bound=100).collect()
        results[method] = {(r.file_id, r.d, r.t): r.weight for r in w}
    assert results["window"].keys() == results["join"].keys() == results["broadcast"].keys()
    for key, value in results["window"].items():
        assert abs(value - results["join"][key]) < 1e-15 and abs(value - results["broadcast"][key]) < 1e-15
    sums = {}
    for (f, d, _), v in results["window"].items():
        sums[(f, d)] = sums.get((f, d), 0) + v
    assert all(abs(s - 1) < 1e-12 for s in sums.values())


def test_merges_do_not_depend_on_partitioning(spark):
    rng = random.Random(9)
    weights = spark.createDataFrame(
        [(f, a, b, rng.random()) for f in range(4) for a in range(5) for b in range(6)],
        "file_id long, a long, b long, weight double")
    positions = spark.createDataFrame([(1, 0, 0), (1, 1, 1), (1, 2, 1), (1, 3, 3), (2, 0, 2)],
                                      "bundle_id long, position int, file_id long")
    one = C.averaged_weights(weights.coalesce(1), positions, "a", "b").collect()
    many = C.averaged_weights(weights.repartition(13), positions, "a", "b").collect()
    listed = C.averaged_weights(weights.repartition(5), positions, "a", "b").collect()
    as_dict = lambda rows: {(r.bundle_id, r.a, r.b): r.weight for r in rows}
    assert as_dict(one) == as_dict(many) == as_dict(listed)


@pytest.mark.parametrize("places", [[1, 2], [0, 7], list(range(3, 75))])
@pytest.mark.parametrize("method", ["window", "broadcast"])
def test_merge_follows_actual_positions(spark, places, method):
    """Positions that don't start at 0, with gaps, and many of them; weights that don't sum to 1."""
    weights = {(0, "x"): 3.0, (0, "y"): 1.0, (1, "x"): 0.5}
    table = spark.createDataFrame([(f, 1, b, w) for (f, b), w in weights.items()], "file_id long, a long, b string, weight double")
    listed = [(1, p, k % 2) for k, p in enumerate(places)]
    positions = spark.createDataFrame(listed, "bundle_id long, position int, file_id long")
    sums = {b: sum(weights.get((f, b), 0.0) for _, _, f in listed) for b in "xy"}
    got = {r.b: r.weight for r in C.averaged_weights(table, positions, "a", "b", method=method).collect()}
    assert got == pytest.approx({b: s / sum(sums.values()) for b, s in sums.items()})


@pytest.mark.parametrize("line,expected", [
    ('0 NA 1 5 "new york" 3', ["0", "NA", "1", "5", "new york", "3"]),
    ('0 NA 1 5 "a""b" 3', ["0", "NA", "1", "5", 'a"b', "3"]),
    ('0 NA 1 5 "quo 3', ["0", "NA", "1", "5", '"quo 3']),
    ("0 NA 1 5 a 3", ["0", "NA", "1", "5", "a", "3"]),
    ("0  NA", ["0", "", "NA"]),
    ('0 NA 1 5 "" 3', ["0", "NA", "1", "5", "", "3"]),
    ('0 NA 1 5 x" 3', ["0", "NA", "1", "5", 'x"', "3"]),
    ('0 NA 1 5 "x"\r', ["0", "NA", "1", "5", '"x"\r']),
])
def test_quoted_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(P.split_quoted(F.col("line")).alias("f")).first().f
    assert got == expected


def test_whitespace_split_and_integers(spark):
    df = spark.createDataFrame([(" 0\t NA  1 5 a 3 \r",)], "line string")
    assert df.select(P.split_whitespace_runs(F.col("line"))).first()[0] == ["0", "NA", "1", "5", "a", "3"]
    values = ["7", "-3", "+4", "007", "5\r", " 5", "x", "", "99999999999999999999"]
    ints = spark.createDataFrame([(v,) for v in values], "v string").select(P.parse_long(F.col("v")).alias("n"))
    assert [r.n for r in ints.collect()] == [7, -3, 4, 7, None, None, None, None, None]
