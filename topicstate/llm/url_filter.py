"""Allow or block web pages by their addresses alone.

Written rules decide first.  For all other addresses, names in the host that run
words together ("cheappills") are split into the likeliest words (Viterbi search
over word frequencies), and multinomial naive Bayes scores the words of host and
path.  Word frequencies come from the titles of all pages.  Its examples are the
pages themselves: hosts with an unwanted word in their name, and hosts most of whose
pages speak of unwanted things, are examples to block, all others to allow.  So
hosts are also blocked for words that no list holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from topicstate.llm.staging import Staging

#: Words in host names of betting, drug, adult, spam, advertising and malware sites.
UNWANTED = ("ads", "adserver", "adult", "bet", "bets", "betting", "casino", "crack", "escort", "gambling", "jackpot", "keygen",
            "lottery", "malware", "payday", "phishing", "pills", "poker", "porn", "porno", "sex", "slots", "spam", "tracker",
            "viagra", "warez", "xxx")
#: Longest word that splitting looks for (no part of a host name is longer), how many occurrences an unwanted word
#: counts beside those in titles, and how many different unwanted words make a page's text unwanted.
LONGEST, KNOWN, SPOKEN = 63, 50, 2
#: Counters of naive Bayes; tokens that share one are counted together.
SLOTS = 1 << 16


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address: what follows "://" up to "/", "?", "#", and from there up to "?" or "#"."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else null.

    ``rules`` are (verdict, "host/path"): a rule fits its host and all below it
    if the path begins with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for word, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, word).otherwise(verdict)
    return rule, verdict


@F.pandas_udf(ArrayType(StringType()))
def _likeliest_words(names: pd.Series, found: pd.Series) -> pd.Series:
    """Split each name by the words found in it, rows of ``start``, ``word`` and ``cost``; other letters cost most."""
    def split(name: str, words: Sequence) -> list[str]:
        starts: dict[int, list[tuple[str, float]]] = {}
        for w in [] if words is None else words:
            starts.setdefault(w["start"], []).append((w["word"], w["cost"]))
        best, last = [0.0] + [math.inf] * len(name), [""] * (len(name) + 1)
        for at in range(len(name)):
            for word, cost in [*starts.get(at, ()), (name[at], 25.0)]:
                if best[at] + cost < best[at + len(word)]:
                    best[at + len(word)], last[at + len(word)] = best[at] + cost, word
        at, result = len(name), []
        while at:
            result.append(last[at])
            at -= len(last[at])
        return result[::-1]

    return pd.Series([split(n, f) for n, f in zip(names, found)])


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the likeliest ``words`` to each distinct ``name``, given ``word`` and ``count``.

    Only parts of names that are words are joined, so the word list may be of
    any size.  A name without known words falls into single letters.
    """
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.char_length("name") - F.col("start")))
    parts = (names.filter("name != ''").select("name", F.explode(F.sequence(F.lit(0), F.char_length("name") - 1)).alias("start"))
             .select("name", "start", F.explode(lengths).alias("length"))
             .select("name", "start", F.substring("name", F.col("start") + 1, F.col("length")).alias("word")))
    cost = F.log(F.lit(float(total))) - F.log("count")
    found = (parts.join(counts, "word").groupBy("name")
             .agg(F.collect_list(F.struct("start", "word", cost.alias("cost"))).alias("found")))
    return names.join(found, "name", "left").select("name", _likeliest_words("name", "found").alias("words"))


def _tokens(text: Column) -> Column:
    """Runs of letters and digits in lower case; a run of digits only stands for any number."""
    runs = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.transform(runs, lambda t: F.regexp_replace(t, r"^\d+$", "0"))


def speaks_of(html: Column, unwanted: Sequence[str]) -> Column:
    """Whether the text of a page, markup and scripts left out, holds several of the unwanted words."""
    text = F.regexp_replace(F.lower(F.coalesce(html, F.lit(""))), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return F.size(F.array_intersect(F.split(text, r"[^\p{L}]+"), F.array(*map(F.lit, unwanted)))) >= SPOKEN


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]], url_column: str = "url", html_column: str = "html",
                    unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` (log odds to block) and ``verdict`` to each row.

    Addresses that are null or have no "://" have an empty host and path and are
    judged by the prior alone.  With no host to block among the examples, only rules
    block.  Columns with these names are replaced, all others and all rows stay.
    """
    spark, staging = pages.sparkSession, Staging(pages.sparkSession, "addresses")
    added = ("host", "path", "rule", "block_score", "verdict")
    host, path = address_parts(F.col(f"`{url_column}`"))
    title = F.regexp_extract(F.coalesce(F.col(f"`{html_column}`"), F.lit("")), r"(?is)<title[^>]*>([^<]*)", 1)
    known = spark.createDataFrame([(w, KNOWN) for w in unwanted], "word string, count long")
    counts = (pages.select(F.explode(_tokens(title)).alias("word")).groupBy("word").count().union(known)
              .groupBy("word").agg(F.sum("count").alias("count")))

    speaks = speaks_of(F.col(f"`{html_column}`"), unwanted).cast("long")
    ways = staging.write(pages.select(host.alias("host"), _tokens(path).alias("path_tokens"), speaks.alias("speaks"))
                         .groupBy("host", "path_tokens").agg(F.count(F.lit(1)).alias("count"), F.sum("speaks").alias("speaks")))
    hosts = (ways.groupBy("host").agg((2 * F.sum("speaks") > F.sum("count")).alias("speaks"))
             .withColumn("names", _tokens(F.col("host"))))
    names = split_names(hosts.select(F.explode("names").alias("name")).distinct(), counts)
    hosts = (hosts.select("host", "speaks", F.explode_outer("names").alias("name")).join(names, "name", "left")
             .groupBy("host", "speaks").agg(F.flatten(F.collect_list(F.coalesce("words", F.array().cast("array<string>")))).alias("words")))
    hosts = staging.write(hosts.withColumn("bad", F.col("speaks") | F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))).drop("speaks"))

    slot = lambda t: F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int")
    tokens = F.concat("words", F.transform("path_tokens", lambda t: F.concat(F.lit("/"), t)))
    examples = ways.join(hosts, "host").select("bad", "count", F.explode(F.transform(tokens, slot)).alias("slot"))
    seen = examples.groupBy("slot", "bad").agg(F.sum("count").alias("count")).toPandas()  # two rows a slot at most
    sums = np.zeros((2, SLOTS))
    sums[seen["bad"].astype(int), seen["slot"]] = seen["count"]
    size = {r["bad"]: r["n"] for r in ways.join(hosts, "host").groupBy("bad").agg(F.sum("count").alias("n")).collect()}
    logs = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + np.count_nonzero(sums.sum(axis=0)) + 1))
    odds = logs[1] - logs[0]
    prior = math.log((size.get(True, 0) + 1) / (size.get(False, 0) + 1)) if size.get(True) else -math.inf

    @F.pandas_udf("double")
    def score(slots: pd.Series) -> pd.Series:
        return slots.map(lambda s: float(odds[s].sum()) if s is not None and len(s) else 0.0)

    of_host = "host_score"
    while of_host in pages.columns:
        of_host += "_"
    hosts = hosts.select("host", score(F.transform("words", slot)).alias(of_host))
    judged = pages.drop(*added).select("*", host.alias("host"), path.alias("path")).join(hosts, "host", "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    slots = F.transform(_tokens(F.col("path")), lambda t: slot(F.concat(F.lit("/"), t)))
    judged = judged.withColumn("rule", rule).withColumn("block_score", F.lit(prior) + F.col(of_host) + score(slots))
    judged = judged.withColumn("verdict", F.coalesce(verdict, F.when(F.col("block_score") > 0, "block").otherwise("allow")))
    return judged.select(*(F.col(f"`{c}`") for c in pages.columns if c not in added), *added)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages, by a few rules and else by their words."""
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return judge_addresses(pages, rules).drop("html")
