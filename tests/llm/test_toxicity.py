"""Toxicity learned from confirmed and unlabelled texts.  All texts and insults are made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from topicstate.llm import toxicity as TX

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdeinorst", k=RNG.randint(2, 9))) for _ in range(500)]
INSULTS = ["Grumfel", "grumfels", "grumfelig,", "Žlobák", "žlobáci"]


def prose(words, insults=0):
    text = RNG.choices(WORDS, k=words)
    for _ in range(insults):
        text.insert(RNG.randrange(len(text) + 1), RNG.choice(INSULTS))
    return " ".join(text)


@pytest.fixture(scope="module")
def texts():
    """One in eight texts is toxic, short and long ones alike; the first six are odd."""
    lengths = [RNG.choice([20, 60, 200, 1500]) for _ in range(800)]
    return [None, "", " \n.,", "x" * 200_000, "grumfel", "grum"] + [prose(n, (2 + n // 50) * (k % 8 == 0)) for k, n in enumerate(lengths)]


@pytest.fixture(scope="module")
def tables(spark, texts):
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, toxicity string").repartition(4)
    labels = [(k, int((k - 6) % 8 == 0)) for k in range(6, len(texts)) if RNG.random() < 0.6]
    return docs, spark.createDataFrame([*labels, (None, 1), (7, None), (9999, 1)], "doc_id long, toxic int")


def test_finds_held_out_toxic_texts(tables, texts):
    docs, labels = tables
    model = TX.learn_toxicity(docs, labels.filter("doc_id is null or doc_id < 406"))
    rows = TX.score_toxicity(docs, model)
    assert rows.columns == ["doc_id", "text", "toxicity"]
    scores = {r.doc_id: r.toxicity for r in rows.collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] < 0.3
    held_out = {k: (k - 6) % 8 == 0 for k in range(406, len(texts))}
    assert np.mean([(scores[k] >= 0.3) == bad for k, bad in held_out.items()]) > 0.97
    assert model.score(pa.array([texts[9], texts[14]])).tolist() == pytest.approx([scores[9], scores[14]])


def test_scores_equal_a_plain_sum_over_words(tables, texts):
    model = TX.learn_toxicity(*tables)
    weights = dict(zip(model.traits.tolist(), model.weights.tolist()))
    for text in (texts[6], texts[7], texts[14]):
        words = re.findall(r"[^\W_]+", text)
        total = 0.0
        for word in words:
            letters = word.lower().encode()
            total += sum(weights.get(int.from_bytes(letters[:k], "little", signed=k == 8), 0) for k in TX.BEGINNINGS if len(letters) >= k)
            total += weights.get(int(TX.word_hashes(pa.array([word.lower()]))[0].view(np.int64)[0]), 0)
        expected = 1 / (1 + np.exp(-model.base - total / (len(words) + TX.SMOOTHING)))
        assert model.score(pa.array([text]))[0] == pytest.approx(expected)


def test_risk_recovers_the_class_prior():
    """Two traits, one toxic; the draw of all texts holds the toxic share unmarked."""
    rng = np.random.default_rng(1)
    toxic = np.stack([rng.normal(2, 0.5, 400), rng.normal(0, 1, 400)], axis=1)
    clean = np.stack([rng.normal(0, 0.5, 1600), rng.normal(0, 1, 1600)], axis=1)
    weights = TX.fit_risk(toxic[:200], np.vstack([toxic[200:], clean[:800]]), prior=0.2)
    called = lambda x: (x @ weights[:-1] + weights[-1] > 0).mean()
    assert called(toxic) > 0.9 and called(clean[800:]) < 0.05


def test_without_confirmed_texts_or_rows(spark, tables):
    docs, labels = tables
    none = TX.learn_toxicity(docs, labels.filter("toxic = 0"))
    assert {round(r.toxicity, 9) for r in TX.score_toxicity(docs, none).collect()} == {round(1 / (labels.filter("toxic = 0").count() + 2), 9)}
    assert TX.score_toxicity(docs.limit(0), TX.learn_toxicity(docs.limit(0), labels.limit(0))).count() == 0
    clean = TX.learn_toxicity(docs.filter("text is null or doc_id < 3"), labels)
    assert TX.score_toxicity(docs, clean).count() == docs.count()
