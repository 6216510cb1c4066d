"""Fixed phrases of a corpus: words that stand together far more often than by chance.

Every place of a text begins one window of the longest length, its word and the
words that follow as columns, padded where a piece of text ends.  Only these
windows are counted.  A shorter phrase's count is the sum over all windows that
begin with it, which one ROLLUP gives for all lengths at once.

Two things keep this small and whole at any corpus size.  Words and pairs of
neighbours are counted first.  A phrase can only be frequent if all its pairs
are, so a window ends where a rare pair begins; rare pairs are recognised by a
bitmap of bounded size that may let some pass but never holds back a frequent
one.  And words are 64-bit hashes in the windows, with a salt under which no
frequent word shares its hash with another word of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicstate.llm.staging import Staging
from topicstate.llm.text_batches import coded_words, text_batches
from topicstate.llm.word_hashes import mix, text_bytes

#: Phrases don't reach over these characters.
BREAKS = ".,;:!?\n\v\f\r"
#: The language of rows that name none.
NO_LANGUAGE = "und"
#: The pair bitmap has 2**16 to 2**28 bits (32 MB), 16 for each frequent pair or more while they fit.
LEAST_BITS, MOST_BITS = 16, 28

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] = _PLAIN[97:123]
_PLAIN[[ord(c) for c in BREAKS]] = ord("\n")
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Words(NamedTuple):
    """The words of some texts in order, each as an index into the distinct ones."""

    languages: pa.Array  # distinct
    language: np.ndarray  # of each word
    distinct: pa.Array
    word: np.ndarray
    joined: np.ndarray  # whether the next word follows in the same piece; one entry less than words

    @classmethod
    def of(cls, texts: pa.Array, languages: pa.Array) -> _Words:
        data, offsets = text_bytes(texts)
        plain = _PLAIN[data]
        distinct, word, starts, row = coded_words(plain, offsets)
        piece = np.searchsorted(np.flatnonzero(plain == ord("\n")), starts)
        spoken = languages.dictionary_encode()
        return cls(spoken.dictionary, spoken.indices.to_numpy()[row], distinct, word, (piece[1:] == piece[:-1]) & (row[1:] == row[:-1]))

    def hashes(self, salt: str) -> np.ndarray:
        """Every word's hash, the same as that of ``_word_hash``."""
        distinct = [xxhash.xxh64_intdigest(salt + w, 42) for w in self.distinct.to_pylist()]
        return np.array(distinct, np.uint64)[self.word]

    def pairs(self) -> np.ndarray:
        """A number for every word with the next one and their language."""
        words = self.hashes("")
        spoken = np.array([xxhash.xxh64_intdigest(x) for x in self.languages.to_pylist()], np.uint64)[self.language]
        return mix(words[:-1] * _LEFT + words[1:] * _RIGHT + spoken[:-1]).view(np.int64)


def _word_hash(word: Column, salt: str) -> Column:
    return F.xxhash64(F.concat(F.lit(salt), word))


def _each(docs: DataFrame, work: Callable[[_Words], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            words = _Words.of(batch["text"], batch["lang"])
            if len(words.word):
                yield from work(words)

    return docs.mapInArrow(run, schema)


def _word_and_pair_counts(docs: DataFrame, least: int) -> DataFrame:
    """All words by language (``lang``, ``word``), and the numbers of frequent pairs (``pair``), with their counts ``n``."""

    def tally(words: _Words) -> Iterator[pa.RecordBatch]:
        names = ["lang", "word", "pair", "n"]
        keys, sizes = np.unique(words.language.astype(np.int64) * len(words.distinct) + words.word, return_counts=True)
        language, word = np.divmod(keys, len(words.distinct))
        yield pa.RecordBatch.from_arrays([words.languages.take(pa.array(language)).cast(pa.string()), words.distinct.take(pa.array(word)).cast(pa.string()),
                                          pa.nulls(len(keys), pa.int64()), pa.array(sizes)], names=names)
        pairs, sizes = np.unique(words.pairs()[words.joined], return_counts=True)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(len(pairs), pa.string())] * 2, pa.array(pairs), pa.array(sizes)], names=names)

    counted = _each(docs, tally, "lang string, word string, pair long, n long")
    return counted.groupBy("lang", "word", "pair").agg(F.sum("n").alias("n")).filter(F.col("word").isNotNull() | (F.col("n") >= least))


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for all given pairs, at the last digits of their numbers."""
    size = 1 << min(max((16 * pairs.count()).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.col("pair").bitwiseAND(F.lit(size - 1)) + 1
    parts = pairs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(size // 8, np.uint8)
    for part, bits in parts.collect():  # 4 kB each
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _safe_salt(words: DataFrame, least: int) -> str:
    """A salt under which no frequent word has the hash of another word, or 0, which stands for no word."""
    spelled = words.groupBy("word").agg(F.max("n").alias("n"))
    for salt in map(str, count()):
        hashed = spelled.groupBy(_word_hash(F.col("word"), salt).alias("hash")).agg(F.count("*").alias("words"), F.max("n").alias("n"))
        if hashed.filter((F.col("n") >= least) & ((F.col("words") > 1) | (F.col("hash") == 0))).isEmpty():
            return salt


def _windows(docs: DataFrame, bitmap: np.ndarray, salt: str, columns: list[str]) -> DataFrame:
    """Windows of two words or more with their counts, as hashes, padded with 0."""

    def lead(words: _Words) -> Iterator[pa.RecordBatch]:
        hashes = words.hashes(salt).view(np.int64)
        pairs = words.pairs() & (len(bitmap) * 8 - 1)
        goes_on = np.append(words.joined & (bitmap[pairs >> 3] >> (pairs & 7) & 1).astype(bool), False)
        at = np.flatnonzero(goes_on)
        leads, whole = [hashes[at]], np.ones(len(at), bool)
        for k in range(1, len(columns)):
            before = np.minimum(at + k - 1, len(hashes) - 1)
            whole = whole & goes_on[before]
            leads.append(np.where(whole, hashes[np.minimum(before + 1, len(hashes) - 1)], 0))
        table = pa.table([words.languages.take(pa.array(words.language[at])).cast(pa.string()), *leads], names=["lang", *columns])
        yield from table.group_by(table.column_names).aggregate([([], "count_all")]).rename_columns([*table.column_names, "n"]).to_batches()

    return _each(docs, lead, f"lang string, {', '.join(f'{c} long' for c in columns)}, n long")


def _phrase_counts(windows: DataFrame, columns: list[str], least: int) -> DataFrame:
    """Phrases of two words or more that occur ``least`` times: ``lang``, ``words`` (hashes) and ``f``."""
    first, later = columns[:2], columns[2:]
    rolled = f", ROLLUP ({', '.join(later)})" if later else ""
    sums = windows.sparkSession.sql(
        f"SELECT lang, {', '.join(columns)}, sum(n) AS f FROM {{windows}} GROUP BY lang, {', '.join(first)}{rolled} HAVING sum(n) >= {least}",
        windows=windows)
    for column in later:  # what ends in padding is counted by the shorter prefix
        sums = sums.filter(F.col(column).isNull() | (F.col(column) != 0))
    return sums.select("lang", F.array_compact(F.array(*columns)).alias("words"), "f")


def mine_phrases(docs: DataFrame, text_column: str = "text", language_column: str = "lang", longest: int = 5, least: int = 100,
                 share: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur at least ``least`` times.

    A phrase of count ``a`` is cut in two, with counts ``l`` and ``r``, where that
    makes its score, floor(1000 a n / (l r)), lowest (of equal cuts at the first);
    ``n`` counts all words of the language.  Phrases are left out if ``share`` per
    cent of their occurrences or more lie in one longer phrase.  ``rank`` goes by
    score, count and spelling.  A-Z count as lower case; words end at spaces and
    tabs, phrases also at ``BREAKS``.  Null texts have no words, rows without a
    language are one of their own, repeated rows count each; a table without
    frequent phrases gives no rows.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "phrases")
    texts = docs.select(F.col(f"`{text_column}`").alias("text"), F.coalesce(F.col(f"`{language_column}`"), F.lit(NO_LANGUAGE)).alias("lang"))
    counted = staging.write(_word_and_pair_counts(texts, least))
    words = counted.filter("word is not null").select("lang", "word", "n")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    salt = _safe_salt(words, least)
    frequent = words.filter(F.col("n") >= least).select("lang", "word", _word_hash(F.col("word"), salt).alias("hash"), F.col("n").alias("f"))

    columns = [f"w{k + 1}" for k in range(longest)]
    bitmap = _pair_bitmap(counted.filter("pair is not null"))
    phrases = staging.write(_phrase_counts(_windows(texts, bitmap, salt, columns), columns, least))

    parts = phrases.union(frequent.select("lang", F.array("hash"), "f"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = (cuts.withColumnRenamed("f", "a").join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang"))
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")
    scored = (cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "n", "cut.score", "cut.l", "cut.r"))

    lengths = phrases.filter(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = lengths.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    outer = inner.groupBy("lang", F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("f").alias("longer"))
    alone = scored.join(outer, ["lang", "words"], "left").filter(f"longer is null or 100 * longer < {share} * a").drop("longer")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = alone.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top).drop("rank")
    spelled = (leading.select("*", F.posexplode("words").alias("at", "hash")).join(frequent.drop("f"), ["lang", "hash"])
               .groupBy("lang", "words", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .withColumn("phrase", F.array_join("spelled.word", " ")))
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents of a folder."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang"))
