"""Three tiny snapshots worked out by hand, and the edge cases around them."""

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from topicstate import api
from warehouse_builder import HEADER, Z0, Z1, golden_folder, write_folder


def rows(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def close(a, b):
    return abs(float(a) - float(b)) < 1e-12


@pytest.fixture(scope="module")
def golden():
    return golden_folder()


def test_three_merges_differ_as_expected(spark, golden):
    averaged = rows(api.averaged_document_topic_weights(spark, golden), "document_id", "topic_id")
    pooled = rows(api.pooled_document_topic_weights(spark, golden), "document_id", "topic_id")
    mean = rows(api.mean_document_topic_counts(spark, golden), "document_id", "topic_id")
    expected = {(0, 0): (Fr(2, 3), Fr(3, 5), 2), (0, 1): (Fr(1, 3), Fr(2, 5), Fr(4, 3)),
                (1, 1): (1, 1, Fr(4, 3)), (2, 2): (1, 1, Fr(1, 3))}
    assert set(averaged) == set(pooled) == set(mean) == set(expected)
    for key, (avg, pool, n_z) in expected.items():
        assert close(averaged[key].weight, avg)
        assert close(pooled[key].weight, pool)
        assert close(mean[key].n_z, n_z)


def test_topic_token_merges(spark, golden):
    averaged = rows(api.averaged_topic_token_weights(spark, golden), "topic_id", "token_id")
    pooled = rows(api.pooled_topic_token_weights(spark, golden), "topic_id", "token_id")
    mean = rows(api.mean_topic_token_counts(spark, golden), "topic_id", "token_id")
    expected = {(0, 0): (Fr(5, 9), Fr(1, 2), 1), (0, 1): (Fr(5, 18), Fr(1, 3), Fr(2, 3)),
                (0, 3): (Fr(1, 6), Fr(1, 6), Fr(1, 3)), (1, 0): (Fr(1, 10), Fr(1, 8), Fr(1, 3)),
                (1, 1): (Fr(11, 30), Fr(3, 8), 1), (1, 2): (Fr(8, 15), Fr(1, 2), Fr(4, 3)),
                (2, 3): (1, 1, Fr(1, 3))}
    assert set(averaged) == set(expected)
    for key, (avg, pool, n_z) in expected.items():
        assert close(averaged[key].weight, avg)
        assert close(pooled[key].weight, pool)
        assert close(mean[key].n_z, n_z)


def test_dictionary_first_spelling_wins(spark, golden):
    got = {r.token_id: r.token for r in api.bundle_dictionary(spark, golden).collect()}
    assert got == {0: "tax", 1: "law", 2: "war", 3: "sea"}
    reversed_folder = golden_folder(order=(2, 1, 0))
    got = {r.token_id: r.token for r in api.bundle_dictionary(spark, reversed_folder).collect()}
    assert got[1] == "LAW"


def test_top_words_with_ties(spark, golden):
    got = {r.topic_id: r.tokens for r in api.top_tokens_per_topic(spark, golden).collect()}
    assert got == {0: "tax law sea", 1: "war law tax", 2: "sea"}
    single = golden_folder(bundles={1: [1]})
    got = {r.topic_id: r.tokens for r in api.top_tokens_per_topic(spark, single).collect()}
    assert got[1] == "law war tax"


def test_n_tokens_limits(spark, golden):
    from topicstate.plans import bundles
    from topicstate.sources.warehouse import StateWarehouse
    wh = StateWarehouse(spark, golden)
    got = {r.topic_id: r.tokens for r in bundles.top_tokens_per_topic(wh, n_tokens=2).collect()}
    assert got[0] == "tax law"
    got = {r.topic_id: r.tokens for r in bundles.top_tokens_per_topic(wh, n_tokens=0).collect()}
    assert got == {0: "", 1: "", 2: ""}
    with pytest.raises(ValueError):
        bundles.top_tokens_per_topic(wh, n_tokens=-1)


def test_missing_spelling_keeps_its_slot(spark):
    from topicstate.operators.topics import top_tokens
    weights = spark.createDataFrame([(1, 0, 0, 0.5), (1, 0, 1, 0.3), (1, 0, 3, 0.2)],
                                    "bundle_id long, topic_id int, token_id long, weight double")
    spellings = spark.createDataFrame([(1, 0, "tax"), (1, 3, "sea")], "bundle_id long, token_id long, token string")
    got = top_tokens(weights, spellings, ["bundle_id", "topic_id"], 500).first()
    assert got.tokens == "tax  sea"
    assert got.alpha == 0.0


def test_encoding_ignores_token_ids(spark, golden):
    encoded = api.encode_tokens(spark, golden).where(F.col("file_id") == 2).orderBy("line_no").collect()
    assert [r.type_id for r in encoded] == [0, 1, 1]


def test_file_listed_twice_counts_twice(spark):
    folder = golden_folder(bundles={1: [0, 0, 1]})
    got = rows(api.averaged_document_topic_weights(spark, folder), "document_id", "topic_id")
    assert close(got[(0, 0)].weight, Fr(7, 12))


def test_header_only_file_halves_mean_counts(spark):
    folder = golden_folder(extra_files={3: ([HEADER], "none", "runs/toy/empty")}, bundles={1: [0, 3], 2: [0]})
    weights = rows(api.averaged_document_topic_weights(spark, folder), "bundle_id", "document_id", "topic_id")
    mean = rows(api.mean_document_topic_counts(spark, folder), "bundle_id", "document_id", "topic_id")
    for (b, d, t), r in weights.items():
        if b == 1:
            assert close(r.weight, weights[(2, d, t)].weight)
            assert close(mean[(1, d, t)].n_z * 2, mean[(2, d, t)].n_z)


def test_awkward_tokens_survive(spark):
    # made-up lines with tokens that look like nulls, numbers, comments or escapes
    tokens = ['"quo', "null", "NA", "007", "#tag", "a\\b", "år", "None", "nan"]
    text = [HEADER] + [f"0 NA {i} {i} {t} 0" for i, t in enumerate(tokens)]
    folder = write_folder({0: (text, "gzip", "runs/x/s.gz")}, {1: [0]}, n_topics=1)
    got = {r.token_id: r.token for r in api.bundle_dictionary(spark, folder).collect()}
    assert got == dict(enumerate(tokens))
    back = {r.token_id: r.token for r in api.dictionary_tsv_roundtrip(spark, folder).collect()}
    assert back == dict(enumerate(tokens))


def test_reordered_header_and_comment_lines(spark):
    swapped = ["#doc source pos type typeindex topic", "#alpha : 0.5 0.5", "#beta : 0.1", "0 NA 0 tax 0 0",
               "0 NA 1 law 1 1"]
    folder = write_folder({0: (swapped, "none", "runs/x/s")}, {1: [0]}, n_topics=2)
    got = sorted((r.typeindex, r.type) for r in api.ingest_state_lines(spark, folder).collect())
    assert got == [(0, "tax"), (1, "law")]
    assert api.quarantine_state_lines(spark, folder).count() == 0
    by_position = {r.line_no: (r.token_id, r.token) for r in api.scan_token_columns(spark, folder).collect()}
    assert by_position == {3: (None, "0"), 4: (None, "1")}


def test_line_rules_in_order(spark):
    # made-up malformed lines, one per rule
    text = [HEADER, "0 NA 0 1 a 0", "0  NA 1 1 a 0", "0 NA 2 1 a", "0 NA 3  a 0", "0 NA 4 1 a 0\r",
            "0 NA 5 x a 0", "0 NA 6 1 a 7", "0 NA 7 1 a -1", " ", "", "0\tNA\t8\t1\ta\t0",
            "0 NA 9 99999999999999999999 a 0", '0 NA 10 1 "new york" 0']
    folder = write_folder({0: (text, "none", "runs/x/s")}, {1: [0]}, n_topics=3)
    reasons = {r.line_no: r.reason for r in api.quarantine_state_lines(spark, folder).collect()}
    assert reasons == {2: "field_count", 3: "field_count", 4: "empty_field", 5: "bad_integer", 6: "bad_integer",
                       7: "topic_out_of_range", 8: "topic_out_of_range", 11: "field_count", 12: "bad_integer",
                       13: "field_count"}
    assert [r.line_no for r in api.ingest_state_lines(spark, folder).collect()] == [1]
    spaced = sorted(r.line_no for r in api.scan_state_whitespace(spark, folder).collect())
    assert spaced == [1, 2, 5, 11]
    quoted = {r.line_no: r.token_id for r in api.scan_state_quoted(spark, folder).collect()}
    assert quoted == {1: 1, 13: 1}
    failures = {r.file_id: (r.first_bad_line_no, r.reason) for r in api.strict_scan_failures(spark, folder).collect()}
    assert failures == {0: (2, "field_count")}
    assert api.scan_state_strict(spark, folder).count() == 0


def test_refused_files_and_missing_header(spark):
    files = {0: (Z0, "zip", "runs/x/z.zip"), 1: (Z1, "none", "runs/_partial/z"), 2: (Z0[1:], "none", "runs/x/h", 1)}
    folder = write_folder(files, {1: [0], 2: [1], 3: [2]})
    assert api.ingest_state_lines(spark, folder).count() == 0
    reasons = {r.reason for r in api.quarantine_state_lines(spark, folder).collect()}
    assert reasons == {"no_header"}
    audit = {r.file_id: r for r in api.state_file_audit(spark, folder).collect()}
    assert not audit[0].accepted and not audit[1].accepted and audit[2].accepted
    assert not audit[2].has_header
    with pytest.raises(ValueError):
        api.bundle_standard(spark, write_folder({0: (Z0, "zip", "runs/x/z.zip")}, {1: [0]}))


def test_null_keys_dropped_before_counting(spark):
    loaded = [{"file_id": 0, "line_no": i + 1, "doc": 0, "source": "NA", "pos": i, "typeindex": i,
               "type": "w", "topic": topic, "loaded_at": None} for i, topic in enumerate([0, 0, None, 1])]
    folder = write_folder({0: ([HEADER], "none", "runs/x/s")}, {1: [0]}, loaded=loaded)
    got = {r.topic_id: r.weight for r in api.document_topic_weights(spark, folder).collect()}
    assert set(got) == {0, 1} and close(got[0], Fr(2, 3)) and close(got[1], Fr(1, 3))
