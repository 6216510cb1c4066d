"""Results on a small folder of tables, compared column by column with plain
Python.  All texts are made up for the tests."""

import hashlib
import random
import zlib

import pytest
import sentencepiece

import corpus_pipeline
from topicstate.llm import near_duplicates, piece_encoding, quality_model, stratified_shards, toxicity

RNG = random.Random(12)
WORDS = ["".join(RNG.choices("abcdeinorst", k=RNG.randint(2, 8))) for _ in range(500)]
GOOD, COPIES, LEAKING = range(0, 200), {300: 5, 301: 5, 302: 9}, (310, 311)


def prose(words):
    return " ".join(RNG.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts():
    question = prose(30)
    rows = {k: prose(RNG.randint(40, 150)) for k in GOOD}
    rows |= {k: " ".join([RNG.choice(WORDS)] * 50) + f" {k}" for k in range(200, 260)}
    rows |= {k: rows[of] for k, of in COPIES.items()} | {k: f"{prose(60)} {question} {prose(20)}" for k in LEAKING}
    return rows | {400: None, 401: "", 402: " \n", -1: question}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "en", "ab"[k % 2]) for k, t in texts.items() if k >= 0]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, texts[-1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(k, int(k < 200), int(k >= 200)) for k in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def given(texts):
    return {k: t or "" for k, t in texts.items() if k >= 0}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_digests(spark, tables, given):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.model_path())
    got = {tuple(r) for r in piece_encoding.document_piece_digests(spark, tables).collect()}
    ids = {k: library.encode(t) for k, t in given.items()}
    assert got == {(k, len(i), sha256(",".join(map(str, i))), sha256(library.decode(i))) for k, i in ids.items()}


def test_shards(spark, tables, given):
    rows = stratified_shards.document_shards(spark, tables).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        (k, len(t.encode()) + 8, zlib.crc32(t.encode()), "rows", None) for k, t in given.items()}
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(24)]
    assert all(slots == list(range(len(slots))) for slots in sizes) and sum(map(len, sizes)) == len(given)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_near_duplicates(spark, tables, given):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.document_near_duplicates(spark, tables).collect()}
    assert {k: got[k] for k in [*COPIES, 5, 9, 400, 401, 402]} == {k: (of, False) for k, of in COPIES.items()} | {
        k: (k, True) for k in (5, 9, 400, 401, 402)}
    assert got.keys() == given.keys()


@pytest.mark.parametrize("score, parts, kept_back, good", [(quality_model.document_quality, 5, 0, True), (toxicity.document_toxicity, 4, 2, False)])
def test_learned_labels(spark, tables, given, score, parts, kept_back, good):
    rows = score(spark, tables).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {(k, zlib.crc32(str(k).encode()) % parts == kept_back) for k in given}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    if good:
        assert all(r.predicted == (r.doc_id < 200) for r in rows if r.held_out and r.doc_id < 260)


def test_pipeline_keeps_what_is_clean(spark, tables, given):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.model_path())
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(GOOD) <= got.keys() and not got.keys() & {*range(200, 260), *COPIES, *LEAKING}
    assert all(r.token_ids == library.encode(r.text or "") and r.exact for k, r in got.items() if k in GOOD)
