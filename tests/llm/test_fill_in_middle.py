"""Fill-in-the-middle texts against plain Python.  All texts are made up for the test."""

import hashlib
import random
import re

import pytest

from topicstate.llm import fill_in_middle as FM

RNG = random.Random(12)
ODD = [None, "", " ", "\n\t ", "one", " one", "one ", "a <P> b", "a<S>", "<M", "<M>", "x < P> <", "é 日本 😀 \x85 \x00 end",
       "w" * 200_000, "a b  c\r\nd\x0b\x0ce\x1ff", "<" * 7 + " <S <P" * 5]


def prose(count):
    return "".join(RNG.choice([" ", " ", "\n", "  "]) + RNG.choice(["ab", "c<", "déf", "S>", "long-word.", "日"]) for _ in range(count))


def expected(doc_id, text):
    """(units, form, prefix characters, middle characters, output) by loops and slices."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(h[k] % (len(units) + 1) for k in (0, 1))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate([*ODD, *ODD, *ODD, *(prose(RNG.randint(1, 60)) for _ in range(150)), prose(40_000)]))


def test_matches_plain_python_and_restores(spark, texts):
    rows = [(i, t, "old", 1.5) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, `a.b` double").repartition(3)
    made = FM.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "a.b", *FM.ADDED]
    got = {r.doc_id: r for r in FM.restore_texts(made).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        row = got[i]
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(i, text), i
        assert row.restored == (text or "") and row.text == text and row["a.b"] == 1.5
    assert {r.form for r in got.values()} == {"plain", "spm", "psm"}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (3, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = FM.restore_texts(FM.fill_in_middle(docs, rate=100)).collect()
    assert len(got) == 4 and got[0] == got[1] and all(r.restored == r.text and r.form != "plain" for r in got)
    assert FM.restore_texts(FM.fill_in_middle(docs.limit(0))).count() == 0


def test_registered_digests(spark, texts, tmp_path):
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in FM.document_middle_filling(spark, str(tmp_path)).collect():
        *plan, output = expected(row.doc_id, texts[row.doc_id])
        assert list(row) == [row.doc_id, *plan, sha(output), sha(texts[row.doc_id] or "")]
