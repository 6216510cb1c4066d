"""Phrases against a count of every n-gram in plain Python.  All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from topicstate.llm import phrase_mining as PM

RNG = random.Random(13)
VOCABULARY = ["the", "of", "new", "york", "city", "Hall", "état", "日本", "x", "and", "so", "on", "forth"]
FIXED = ["new york city hall", "and so on and so forth", "the the the", "État Major", "new York"]


def prose(pieces):
    parts = []
    for _ in range(pieces):
        parts.append(" ".join(RNG.choice(FIXED) if RNG.random() < 0.3 else RNG.choice(VOCABULARY) for _ in range(RNG.randint(0, 7))))
        parts.append(RNG.choice([". ", ", ", "\n", " \t", "; ", "!?", "\r\n", "\x85", "\xa0"]))
    return "".join(parts)


def expected(rows, longest, least, share, top):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * inside[p] < share * a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    same = prose(6)
    return [(None, "en"), ("", None), (" \n", "en"), ("word", "en"), ("w" * 100_000, "en"), *[(same, "en")] * 5, (prose(2000), "en"),
            *((prose(RNG.randint(1, 30)), RNG.choice(["en", "en", "fr", None, "und", ""])) for _ in range(120))]


@pytest.mark.parametrize("longest, least, share, top", [(5, 10, 100, 2000), (5, 3, 60, 25), (2, 5, 100, 2000), (3, 10_000, 100, 10)])
def test_matches_counting_every_ngram(spark, rows, longest, least, share, top):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(4)
    got = PM.mine_phrases(docs, longest=longest, least=least, share=share, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, longest, least, share, top)


def test_a_full_bitmap_changes_no_result(spark, rows, monkeypatch):
    """With 64 bits nearly all pairs pass, as they would in a corpus with very many frequent pairs."""
    monkeypatch.setattr(PM, "_pair_bitmap", lambda pairs: np.full(8, 255, np.uint8))
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, PM.mine_phrases(docs, least=10).collect())) == expected(rows, 5, 10, 100, 2000)


def test_empty_table(spark):
    assert PM.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
