"""Near-duplicate documents by MinHash, with exact confirmation.

1. Every document becomes its set of word shingles, a digest of that set and
   128 minima of universal hash functions, cut into 32 bands of four.
2. Documents with the same digest have the same set; one of them stands for all.
3. Documents that share a band are candidates.  Links to the first document of
   each band value form candidate clusters (alternating large-star and
   small-star), so no pairs are listed.  At similarity 0.8 a pair misses all
   bands with probability (1 - 0.8**4)**32, about 5e-8.
4. Clusters are compared in tiles of bounded size: signatures first, then full
   sets.  A tile returns the links of a spanning forest, never all pairs.  In a
   cluster larger than a tile, its most central documents are compared with
   all others, and then whatever is not yet in the main component with all.
5. Components of the confirmed links are the groups of near-duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicstate.llm.components import connected_components
from topicstate.llm.staging import Staging
from topicstate.llm.word_hashes import mix, random_words, shingle_sets

BANDS, ROWS = 32, 4
#: Most documents of one tile, and rows of a batch handled at once.
TILE, PIECE = 512, 256
#: Share of equal minima below which a pair at the threshold lies with probability under 1e-7.
SLACK = 0.2

_FACTORS = (random_words(BANDS * ROWS, 3) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_TERMS = (random_words(BANDS * ROWS, 4) >> np.uint64(32)).astype(np.uint32)[:, None]
_BAND_FACTORS = random_words(BANDS * ROWS, 5).reshape(BANDS, ROWS) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of all hash functions over a set that isn't empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = [(_FACTORS * values[at : at + 4096] + _TERMS).min(axis=1) for at in range(0, len(values), 4096)]
    return minima[0] if len(minima) == 1 else np.min(minima, axis=0)


def _summaries(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            piece = batch.slice(at, PIECE)
            sets = shingle_sets(piece["text"], words)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            minima = np.array([signature(s) if len(s) else np.zeros(BANDS * ROWS, np.uint32) for s in sets])
            bands = (minima.reshape(-1, BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
            bands = pa.array(mix(bands).view(np.int64).ravel())
            bounds = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.ListArray.from_arrays(bounds, bands)], names=["id", "n_shingles", "set_a", "set_b", "bands"])


def _members(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            piece = batch.slice(at, PIECE)
            sets = shingle_sets(piece["text"], words)
            yield pa.RecordBatch.from_arrays(
                [piece["id"], piece["cluster"], piece["chunks"], piece["central"],
                 pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() for s in sets], pa.binary())],
                names=["id", "cluster", "chunks", "central", "shingles", "minima"])


def confirmed_links(sets: list[np.ndarray], minima: np.ndarray, percent: int, queries: int) -> list[tuple[int, int]]:
    """Links that join what is similar: the first ``queries`` sets are compared with all.

    Two sets are similar if ``percent`` of their union lies in both.  A pair
    that earlier links already join isn't compared again.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes.ravel(), np.cumsum(sizes)[:-1])
    marked = np.zeros(len(codes), bool)
    group, links = np.arange(len(sets)), []
    least = (percent / 100 - SLACK) * minima.shape[1]
    for i in range(queries):
        fits = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        other = np.flatnonzero(fits)
        if not len(other):
            continue
        other = other[(minima[other] == minima[i]).sum(axis=1) >= least]
        marked[parts[i]] = True
        for j in other.tolist():
            if group[j] != group[i]:
                shared = int(np.count_nonzero(marked[parts[j]]))
                if 100 * shared >= percent * int(sizes[i] + sizes[j] - shared):
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        marked[parts[i]] = False
    return links


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile, those to compare with all others first; one tile is held at a time."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        ids = [r[0] for r in rows]
        found = confirmed_links([np.frombuffer(r[2], np.uint64) for r in rows],
                                np.frombuffer(b"".join(r[3] for r in rows), np.uint32).reshape(len(rows), -1),
                                percent, sum(not r[1] for r in rows))
        return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()),
                                           pa.array([ids[j] for _, j in found], pa.int64())], names=["a", "b"])

    tile, rows = None, []
    for batch in batches:
        for key, *row in zip(*(batch[c].to_pylist() for c in ("tile", "id", "passive", "shingles", "minima"))):
            if key != tile and rows:
                yield links(rows)
                rows = []
            tile = key
            rows.append(row)
    if rows:
        yield links(rows)


def _compare(tiles: DataFrame, percent: int) -> DataFrame:
    """Confirmed links of the tiles: rows of ``tile``, ``id``, ``passive``, ``shingles`` and ``minima``."""
    return (tiles.select("tile", "id", "passive", "shingles", "minima").repartition("tile")
            .sortWithinPartitions("tile", "passive", "id")
            .mapInArrow(lambda batches: _compared(batches, percent), "a long, b long"))


def _central_first(members: DataFrame) -> DataFrame:
    """Tiles of the first comparison: whole small clusters, and chunks of large ones with their central documents."""
    chunk = F.when(F.col("chunks") == 1, F.array(F.lit(0))).when(
        F.col("central"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), "chunks").cast("int")))
    return (members.withColumn("chunk", F.explode(chunk))
            .withColumn("tile", F.struct("cluster", "chunk"))
            .withColumn("passive", (F.col("chunks") > 1) & ~F.col("central")))


def _rest_to_all(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles of the second comparison, for large clusters: what is outside a cluster's main group against all of it."""
    large = members.filter("chunks > 1").join(groups.toDF("id", "group"), "id", "left")
    large = large.withColumn("group", F.coalesce("group", "id"))
    sizes = large.groupBy("cluster", "group").count()
    main = sizes.groupBy("cluster").agg(F.max(F.struct("count", "group")).alias("main"), F.sum("count").alias("all"))
    main = main.select("cluster", F.col("main.group").alias("main"),
                       F.ceil((F.col("all") - F.col("main.count")) / TILE).cast("int").alias("blocks"))
    large = large.join(main, "cluster").filter("blocks > 0")
    place = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    queries = large.filter("group != main").select(
        "*", place("blocks").alias("block"), F.explode(every("chunks")).alias("chunk"), F.lit(False).alias("passive"))
    others = large.select("*", F.explode(every("blocks")).alias("block"), place("chunks").alias("chunk"), F.lit(True).alias("passive"))
    return queries.unionByName(others).withColumn("tile", F.struct("cluster", "block", "chunk"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles share ``percent`` of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id that links reach, its own included) and
    ``kept`` (whether that is the row's own id).  Other columns of ``docs`` are
    not looked at.  A text with fewer words is one shingle; a null, empty or
    blank text has none and is linked with nothing.  A row without id is linked
    with nothing, has no component and is kept.  Ids must be whole numbers; rows
    that repeat an id are returned as often.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    summary = staging.write(texts.mapInArrow(
        lambda batches: _summaries(batches, words),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>"))

    filled = summary.filter("id is not null and n_shingles > 0")
    classes = staging.write(filled.groupBy("set_a", "set_b").agg(F.min("id").alias("head")))
    banded = (filled.join(classes.select(F.col("head").alias("id")), "id", "left_semi")
              .select("id", F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    candidates = staging.write(banded.join(shared, "band").groupBy("id", "first").agg(F.sum("size").alias("weight")))
    clusters = connected_components(candidates.select(F.col("id").alias("a"), F.col("first").alias("b")), staging)

    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("chunks"))
    members = clusters.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("cluster"), "chunks")
    weights = candidates.groupBy("id").agg(F.sum("weight").alias("weight"))
    order = Window.partitionBy("cluster").orderBy(F.desc("weight"), "id")
    central = (members.filter("chunks > 1").join(weights, "id").withColumn("place", F.row_number().over(order))
               .filter(F.col("place") <= TILE).select("id", F.lit(True).alias("central")))
    members = members.join(central, "id", "left").withColumn("central", F.coalesce("central", F.lit(False)))
    members = staging.write(texts.join(members, "id").mapInArrow(
        lambda batches: _members(batches, words),
        "id long, cluster long, chunks int, central boolean, shingles binary, minima binary"))

    links = staging.write(_compare(_central_first(members), percent))
    groups = connected_components(links, staging)
    if not members.filter("chunks > 1").isEmpty():
        more = _compare(_rest_to_all(members, groups), percent)
        groups = connected_components(links.union(more), staging)

    classes = classes.join(groups.toDF("head", "group"), "head", "left").select(
        "set_a", "set_b", F.coalesce("group", "head").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("id"))
    return (summary.drop("bands").join(classes, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), component))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _keyed(docs: DataFrame, id_column: str, text_column: str, key: str) -> DataFrame:
    """Add a ``key`` that tells rows apart which share an id but not their text.

    It is the id itself, but for ids that come with several texts: there it is a
    hash of both.  Among 10 billion rows, a million such hashes meet another
    row's key with a probability of one in 2,000.
    """
    text = F.xxhash64(F.col(f"`{text_column}`"))
    keyed = docs.withColumn(key, F.col(f"`{id_column}`").cast("long"))
    shared = (keyed.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(text).alias("least"), F.max(text).alias("most"))
              .filter("least != most").select(key, F.lit(True).alias(f"{key}s")))
    if shared.isEmpty():
        return keyed
    return keyed.join(shared, key, "left").withColumn(key, F.when(F.col(f"{key}s"), F.xxhash64(key, text)).otherwise(F.col(key)))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                            percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they are.

    Of rows that repeat an id and its text, one stays; different texts that share
    an id are different documents.  Rows without id stay.
    """
    key = "_key"
    while {key, f"{key}s"} & set(docs.columns):
        key += "_"
    keyed = _keyed(docs, id_column, text_column, key)
    dropped = near_duplicates(keyed, key, text_column, words, percent).filter("not kept").select(key)
    named = keyed.filter(F.col(key).isNotNull()).join(dropped, key, "left_anti").dropDuplicates([key])
    return named.select(docs.columns).union(docs.filter(F.col(id_column).isNull()))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
