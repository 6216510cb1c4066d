"""Operators for training data on small tables built here.  All texts are made
up for the tests, odd ones included: nulls, blanks, one-word and very long
texts, ties and repeated rows."""

import glob
import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from topicstate.llm import benchmark_leaks as BL
from topicstate.llm import masked_scoring as MS
from topicstate.llm import near_duplicates as ND
from topicstate.llm import order_minhash as OM
from topicstate.llm import piece_encoding as PE
from topicstate.llm import quality_model as QM
from topicstate.llm import stratified_shards as SS
from topicstate.llm import training_order as TO
from topicstate.llm import url_filter as UF
from topicstate.llm.components import connected_components
from topicstate.llm.main_text import extract_main_text, main_text
from topicstate.llm.staging import Staging

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdeinorst", k=RNG.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, source string, score double, shard string"


def prose(words, rng=RNG):
    return " ".join(rng.choices(WORDS, k=words))


def changed(text, words, rng=RNG):
    parts = text.split()
    for at in rng.sample(range(len(parts)), words):
        parts[at] = rng.choice(WORDS)
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    base, other = prose(200), prose(150)
    rows = [None, "", " \n\t ", "word", "Word", "x" * 300_000, base, base, base.upper(), *(changed(base, k) for k in range(1, 12)),
            other, changed(other, 1), prose(30_000), "é 日本 😀 ▁ \x00", *(prose(60) for _ in range(20))]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that operators add themselves."""
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, 1.5, "old") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for part in words for w in part.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("tile", [512, 4])
def test_near_duplicates_match_brute_force(docs, texts, tile, monkeypatch):
    monkeypatch.setattr(ND, "TILE", tile)  # small tiles: clusters are cut, as only very large ones are else
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: r for r in ND.near_duplicates(docs, words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_document_of_each_group_stays(spark, docs, empty):
    kept = ND.without_near_duplicates(docs.union(docs.filter("doc_id in (3, 20)")).union(
        spark.createDataFrame([(None, "word", "a", 1.0, "old")], SCHEMA)))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {None, 0, 1, 2, 3, 6} <= set(ids) and not {4, 7, 8} & set(ids)
    assert ND.without_near_duplicates(empty).count() == 0


def test_different_texts_with_one_id_stay(spark):
    one, other = prose(80), prose(80)
    rows = [(1, one), (1, other), (1, other), (2, changed(one, 1)), (3, prose(80)), (3, None)]
    kept = ND.without_near_duplicates(spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, _key string")).collect()
    assert kept[0].asDict().keys() == {"doc_id", "text", "_key"}
    texts = [(r.doc_id, r.text) for r in kept]
    assert len(texts) == 4 and {(1, other), (3, None), rows[4]} <= set(texts) and ((1, one) in texts) != (rows[3] in texts)


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 180)] + [(7, 7), (None, 3), (100, 101)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 180)}


def test_pieces_equal_the_library(docs, texts, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=PE.model_path())
    got = {r.doc_id: r for r in PE.encode_pieces(docs, PE.model_path(), ids_column="shard").collect()}
    for i, text in texts.items():
        assert got[i].shard == library.encode(text or "")
        assert got[i].decoded == library.decode(got[i].shard)
    assert PE.encode_pieces(empty, PE.model_path()).count() == 0
    codec = PE.PieceCodec(PE.Vocabulary.load(PE.model_path()))
    odd = [231, 158, 3 + 0xE2, 3 + 0x96, 300, 3 + 0xFF]
    assert codec.decode(np.array(odd, np.int32)).count("�") == library.decode(odd).count("�")


def test_order_fingerprints(docs, texts, empty):
    got = {r.doc_id: r for r in OM.compare_with_half_replaced(docs).collect()}
    falling = sorted(texts, reverse=True)
    for k, i in enumerate(falling):
        text, following = texts[i] or "", texts[falling[(k + 1) % len(falling)]] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[6].fingerprint == got[7].fingerprint and got[6].near_edited > got[6].near_next - 1
    assert OM.compare_with_half_replaced(empty).count() == 0
    text = prose(300)
    moved = " ".join(text.split()[150:] + text.split()[:150])
    marks = OM.fingerprints(pa.array([text, changed(text, 5), moved, prose(300)]))
    near = OM.likeness(marks[:1].repeat(3, axis=0), marks[1:])
    assert near[0] > near[1] > near[2] and near[0] > 0.6  # small edits, a moved half, another text


def test_shards_match_the_mixture(docs, empty):
    rows = SS.stratified_shards(docs.select("doc_id", "source", "shard"), 5).collect()
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(5)}
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    for source in ("a", "b", None):
        counts = [sum(r.source == source for r in own) for own in by_shard.values()]
        assert max(counts) - min(counts) <= 2
    assert SS.stratified_shards(empty, 5).count() == 0


def test_quality_model_learns_held_out_junk(spark, docs, empty):
    rng = random.Random(8)
    good = [prose(rng.randint(20, 200), rng) for _ in range(300)]
    bad = [" ".join([rng.choice(WORDS)] * 50) if k % 2 else prose(50, rng).replace(" ", "### ") for k in range(100)]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(400)] + [(None, 1), (5000, 0)], "doc_id long, quality int")
    model = QM.learn_quality(table, labels.filter(~QM.held_out()))
    scored = QM.score_quality(table, model).filter(QM.held_out()).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 300) for r in scored)
    odd = QM.score_quality(docs, model)
    assert odd.columns.count("score") == 1 and odd.filter("score between 0 and 1").count() == docs.count()
    assert QM.score_quality(empty, QM.learn_quality(empty, labels)).count() == 0


def test_fluent_text_scores_above_shuffled(spark, docs, empty):
    rng = random.Random(2)
    phrases = [prose(6, rng) for _ in range(12)]
    fluent = [" ".join(rng.choices(phrases, k=40)) for _ in range(300)]
    scorer = MS.learn_words(spark.createDataFrame([(t,) for t in fluent], "text string"))
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in fluent[:30]]
    rows = spark.createDataFrame(list(enumerate(fluent[:30] + mixed)), "doc_id long, text string")
    means = {r.doc_id: r.mean_log_probability for r in MS.score_words(rows, scorer).collect()}
    assert all(means[k] > means[k + 30] for k in range(30))
    odd = {r.doc_id: r for r in MS.score_words(docs, scorer).collect()}
    assert odd[0].log_probability == 0 and odd[0].mean_log_probability is None and odd[3].n_words == 1
    assert MS.score_words(empty, MS.learn_words(empty)).count() == 0


def test_each_word_has_its_own_probability(spark, monkeypatch):
    rng = random.Random(8)
    scorer = MS.learn_words(spark.createDataFrame([(prose(100, rng),) for _ in range(200)], "text string"))
    words = sorted(set(WORDS)) + ["neverseen"]
    rows = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    got = {r.doc_id: r.log_probability for r in MS.score_words(rows, scorer).collect()}
    unseen = got.pop(len(words) - 1)
    assert 0.9 < sum(map(np.exp, got.values())) <= 1 + 1e-6 and unseen < min(got.values())
    monkeypatch.setattr(MS, "HELD", 1)
    joined = MS.score_words(rows, MS.learn_words(spark.createDataFrame([(" ".join(words[:-1]),)], "text string")))
    assert sum(np.exp(r.log_probability) for r in joined.filter(F.col("doc_id") < len(words) - 1).collect()) <= 1 + 1e-6
    assert MS.class_count(100) < MS.class_count(10**7) < MS.class_count(10**9)


def test_training_order_reads_back(docs, texts, empty, tmp_path, monkeypatch):
    monkeypatch.setattr(TO, "SHARD", 300)
    rows = TO.write_training_order(docs, f"{tmp_path}/out", key=3).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    files = {int(p.split("shard=")[1].split("/")[0]): open(p, "rb").read() for p in glob.glob(f"{tmp_path}/out/shard=*/part*")}
    found = {}
    for r in rows:
        record = files[r.shard][r.record * TO.stride() : (r.record + 1) * TO.stride()]
        assert struct.unpack(">qIH", record[:14]) == (r.doc_id, r.part, r.n_tokens)
        found[r.doc_id, r.part] = record[14 : 14 + r.n_tokens]
    for i, text in texts.items():
        data = (text or "").encode()
        assert b"".join(found[i, k] for k in range(-(-len(data) // TO.LENGTH))) == data
    assert TO.write_training_order(empty, f"{tmp_path}/none").count() == 0


def test_token_ids_read_back(spark, docs, texts, tmp_path):
    pieces = PE.encode_pieces(docs, PE.model_path(), ids_column="ids").select("doc_id", "ids").cache()
    for width, kind in ((2, ">u2"), (4, ">u4")):
        rows = TO.write_training_order(pieces, f"{tmp_path}/{width}", token_column="ids", id_bytes=width).collect()
        files = {int(p.split("shard=")[1].split("/")[0]): open(p, "rb").read() for p in glob.glob(f"{tmp_path}/{width}/shard=*/part*")}
        found = {i: [] for i in texts}
        for r in sorted(rows, key=lambda r: (r.doc_id, r.part)):
            record = files[r.shard][r.record * TO.stride(width) : (r.record + 1) * TO.stride(width)]
            assert struct.unpack(">qIH", record[:14]) == (r.doc_id, r.part, r.n_tokens)
            found[r.doc_id] += np.frombuffer(record[14 : 14 + r.n_tokens * width], kind).tolist()
        assert found == {r.doc_id: r.ids for r in pieces.collect()}
    odd = spark.createDataFrame([(1, None), (2, []), (3, [None, 7])], "doc_id long, ids array<long>")
    assert [(r.doc_id, r.n_tokens) for r in TO.write_training_order(odd, f"{tmp_path}/odd", token_column="ids").collect()] == [(3, 2)]
    with pytest.raises(Exception, match="don't fit into 2 bytes"):
        TO.write_training_order(spark.createDataFrame([(1, [70_000])], odd.schema), f"{tmp_path}/wide", token_column="ids", id_bytes=2)


def test_short_benchmark_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(0, "Which sea is the saltiest"), (1, "the red fox")], "item_id long, text string")
    rows = ["Tell me: which sea is the saltiest?", "which sea is the saltiest", "which sea is the saltiests", "which sea was the saltiest",
            "a sandwhich sea is the saltiest", "the red fox", "one sandwhich sea is the saltiest, but which sea is the saltiest"]
    found = BL.benchmark_leaks(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 0), (6, 0)]


def test_benchmark_passages_are_found(spark, docs, empty):
    rng = random.Random(6)
    items = [prose(40, rng), prose(25, rng), "yes", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [f"{prose(90, rng)} {items[0]} {prose(5, rng)}", items[0].upper().replace(" ", "\n"), f"{prose(9, rng)} {changed(items[1], 1, rng)}",
            prose(500, rng), "yes", None, items[0][:60]]
    table = spark.createDataFrame([(k, t, "a", 1.0, "old") for k, t in enumerate(rows)], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in BL.benchmark_leaks(table, benchmark).collect()} == {(0, 0), (1, 0), (2, 1)}
    assert sorted(r.doc_id for r in BL.without_leaks(table, benchmark).collect()) == [3, 4, 5, 6]
    assert BL.benchmark_leaks(docs, benchmark.limit(0)).count() == 0 and BL.without_leaks(empty, benchmark).count() == 0


def test_quotes_are_found_wherever_they_begin(spark):
    rng = random.Random(7)
    item = prose(70, rng)
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    rows = [(k, f"{prose(30, rng)} {item[k : k + 100]} {prose(30, rng)}") for k in range(0, len(item) - 100, 3)]
    found = BL.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(r.doc_id for r in found) == [k for k, _ in rows]


def test_wrappers_named_after_their_parts_keep_the_article():
    article = "<p>One, two, three, four</p><p>Five, six, seven</p>"
    for name in ("site has-sidebar", "page sidebar", "header-fixed"):
        page = f'<body><div class="{name}"><div>{article}</div><div class="sidebar"><p>Other news</p></div></div><div><p>End</p></div>'
        assert main_text(page) == "One, two, three, four Five, six, seven"
    assert main_text(f'<div>{article}</div><div class="comments">{article * 5}</div>') == "One, two, three, four Five, six, seven"


def test_articles_in_odd_layouts_stay_whole():
    """Pages without an article element, made up for the test; menus, comments and forms beside the text still go."""
    long = "<p>First, a long paragraph, with commas, and much to say about it.</p><p>Then, another one, as long, and as full.</p>"
    text = "First, a long paragraph, with commas, and much to say about it. Then, another one, as long, and as full."
    menu, remarks = '<div class="menu"><a href="/">Home</a></div>', f'<div class="comments">{long * 4}</div>'
    for page in (f'<body><form action="x">{menu}<div>{long}</div>{remarks}<input name="q"></form></body>',
                 f'<body><div class="comments-open"><h1>Title</h1><div>{long}</div>{remarks}</div><footer>End</footer></body>',
                 f'<body><div class="consent-given">{menu}<div>{long}</div></div></body>',
                 f'<body><header>Site, of, many, words</header><div>{long}</div><form>Subscribe, now, please</form>{remarks}</body>'):
        assert main_text(page).removeprefix("Title ") == text, page
    assert main_text(f"<div><div>{long}</div><div><div>{long * 2}</div></div></div>") == " ".join([text] * 3)
    assert main_text(f"<div><div>Short opening.</div><div>{long * 2}</div><div>The end.</div></div>") == f"Short opening. {text} {text} The end."
    assert main_text(f'<div><div><a href="/a">More, on this</a></div><div>{long}</div></div>') == text


def test_main_text(spark):
    page = """<html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body class="no-sidebar"><header>Site</header>
      <div class="menu"><a href="/">Home</a></div><div id="main"><h1>Ti&amp;tle</h1><p>One, <b>t</b>wo,
      three<p>Four&nbsp;five<br>six<div class="ad">Buy!</div></div><div class="comments"><p>So, so, so, so true</p></div><footer>End</footer>"""
    rows = spark.createDataFrame([(0, page, "u"), (1, None, "u"), (2, "", "u"), (3, "<p", "u")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert got == {0: "Ti&tle One, two, three Four five six", 1: "", 2: "", 3: "<p"}
    assert main_text("<div>" * 3000 + "deep, text") == "deep, text"


def test_training_predicts_every_word_once(spark, docs, texts):
    """The network's probabilities equal a plain loop over words, and its training covers all of them."""
    batch = next(docs.select("text").coalesce(1).toArrow().combine_chunks().to_batches().__iter__())
    words, around, rows, hashes = MS.word_classes(batch["text"], np.sort(np.unique(MS.word_hashes(batch["text"])[0])[:200]), 324)
    assert len(words) == sum(len((t or "").split()) for t in texts.values()) == rows[-1]
    start = MS.Network.start(np.bincount(words, minlength=324))
    (learned,) = MS._trained(iter([batch]), start, np.sort(np.unique(hashes)[:200]))
    assert learned["positions"].to_pylist() == [len(words)]
    network = start.unpacked(learned["weights"][0].values.to_numpy() / len(words))
    got = network.log_probabilities(around[:, :50], words[:50])
    for k in range(50):
        hidden = np.tanh(sum(network.inputs[place][around[place, k]].astype(float) for place in range(4)))
        share = lambda scores, own: scores[own] - np.log(np.sum(np.exp(scores)))
        branch, place = divmod(int(words[k]), 18)
        expected = share(hidden @ network.branches + network.branch_bias, branch) + share(
            hidden @ network.outputs[branch] + network.bias[branch], place)
        assert got[k] == pytest.approx(expected, abs=1e-4)


def test_addresses(spark):
    counts = spark.createDataFrame([("cheap", 30), ("pills", 20), ("the", 500), ("best", 40)], "word string, count long")
    names = spark.createDataFrame([("cheappills",), ("thebest",), ("xq",)], "name string")
    assert {r.name: r.words for r in UF.split_names(names, counts).collect()} == {
        "cheappills": ["cheap", "pills"], "thebest": ["the", "best"], "xq": ["x", "q"]}
    urls = [None, "", "no address", "http://A.Example.org/es/1?x", "http://b.net", "http://bestcasino.net/play", "https://news.net/a/b#c",
            "http://news.com/de/x", "http://x.org?p", *(f"http://news{k}.net/a/{k}" for k in range(9))]
    rows = spark.createDataFrame([(k, u, "<title>the best news</title>", "old") for k, u in enumerate(urls)],
                                 "page_id long, url string, html string, rule string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in UF.judge_addresses(rows, rules).collect()}
    assert len(got) == len(urls) and got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[3] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[7][2:] == ("com/de/", "block")
    assert got[5] == ("bestcasino.net", "/play", None, "block") and got[6] == ("news.net", "/a/b", None, "allow")
    assert got[8] == ("x.org", "", None, "allow")
    assert UF.judge_addresses(rows.limit(0), rules).filter(F.lit(True)).count() == 0
    clashing = UF.judge_addresses(rows.withColumn("host_score", F.lit("given")), rules).collect()
    assert {(r.page_id, r.host_score, r.verdict) for r in clashing} == {(k, "given", v[3]) for k, v in got.items()}


def test_hosts_are_judged_by_what_their_pages_say(spark):
    """No name holds a listed word; the last two hosts have no page text and weren't seen before."""
    speech = "<title>lucky spin</title><script>'spam'</script><p>Poker, slots and the casino jackpot</p>"
    news = "<title>daily news</title><p>The casino on the hill is closed</p>"
    rows = [(f"http://luckyspin{k}.net/spin/{k}", speech) for k in range(20)] + [(f"http://dailynews{k}.net/story/{k}", news) for k in range(60)]
    rows += [("http://spinlucky.net/spin", None), ("http://newsdaily.net/story", None)]
    pages = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in UF.judge_addresses(pages, []).collect()}
    assert got == {k: "block" if k < 20 or k == 80 else "allow" for k in range(82)}
