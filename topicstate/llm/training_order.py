"""Write token ids or texts as fixed-size training sequences in a shuffled, resumable order.

Each row's tokens are cut into sequences of up to 512.  Tokens are the ids of an
array column, 2 or 4 bytes each, or else the bytes of a text.  A keyed Feistel network
permutes the numbers of all possible sequences; walking its cycles keeps results
inside a range that is no power of two.  So each sequence finds its place in the
training order alone, without a sort of the whole.  Places are cut into ranges,
one per shard.  Counts per range, taken from text lengths, close the gaps: slots
run from 0 without holes.

A shard is one file of records of equal size in slot order, so a reader resumes
at any slot by seeking.  A record holds the document id (8 bytes), the number of
the sequence in its row (4), the count of its tokens (2), the tokens padded with
zeros, and a newline; numbers are big-endian.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from topicstate.llm.staging import Staging
from topicstate.llm.word_hashes import mix, text_bytes

#: Tokens of a sequence, and sequences of a shard, about.
LENGTH, SHARD = 512, 65_536
#: Each shard has its own task, up to this many; beyond, a task writes several, one after another.
TASKS = 50_000
#: Ids are told apart up to this range; beyond, some share their places and are ordered by id.
IDS = 1 << 40
ROUNDS = 4
#: Texts handled at once, and records handed on at once, about.
PIECE, BATCH = 256, 4096


def stride(width: int = 1) -> int:
    """Bytes of a record whose tokens have ``width`` bytes each."""
    return 8 + 4 + 2 + LENGTH * width + 1


class Order(NamedTuple):
    """A permutation of the numbers below ``size``, and what makes a sequence's number."""

    key: int
    low: int
    longest: int
    size: int
    shards: int

    def places(self, ids: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The place of each sequence in the training order, before gaps are closed."""
        return self.permuted((ids - self.low) % IDS * self.longest + parts)

    def permuted(self, numbers: np.ndarray) -> np.ndarray:
        half = np.uint64(max(1, -(-(self.size - 1).bit_length() // 2)))
        mask, values = (np.uint64(1) << half) - np.uint64(1), numbers.astype(np.uint64)
        outside = np.ones(len(values), bool)
        while outside.any():
            left, right = values[outside] >> half, values[outside] & mask
            for k in range(ROUNDS):
                salt = np.uint64((self.key * ROUNDS + k) % (1 << 64))
                left, right = right, left ^ (mix(right + mix(np.array([salt]))) & mask)
            values[outside] = left << half | right
            outside = values >= self.size
        return values.astype(np.int64)

    @property
    def width(self) -> int:
        """Places of one shard."""
        return -(-self.size // self.shards)

    def shard(self) -> Column:
        """The shard of a ``place``."""
        return F.expr(f"place div {self.width}L").cast("int")


def _packed(places: np.ndarray, records: np.ndarray, width: int) -> pa.RecordBatch:
    """Records that go to the same shard, compressed together; each follows its place."""
    shards = places // width
    order = np.argsort(shards, kind="stable")
    rows = np.hstack((places.astype(np.int64).view(np.uint8).reshape(-1, 8), records))[order]
    shards, firsts = np.unique(shards[order], return_index=True)
    codec = pa.Codec("zstd")
    blocks = [codec.compress(np.ascontiguousarray(part), asbytes=True) for part in np.split(rows, firsts[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(shards, pa.int32()), pa.array(np.diff(np.append(firsts, len(rows))), pa.int32()), pa.array(blocks, pa.binary())],
        names=["shard", "count", "block"])


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The records of all blocks, small blocks joined into batches."""
    codec, line = pa.Codec("zstd"), 8 + stride(width) - 1
    waiting, held = [], 0
    for batch in batches:
        for shard, count, block in zip(*(batch[c] for c in ("shard", "count", "block"))):
            number = count.as_py()
            rows = np.frombuffer(codec.decompress(block.as_buffer(), number * line), np.uint8).reshape(number, line)
            places = np.ascontiguousarray(rows[:, :8]).view(np.int64).ravel()
            waiting.append(pa.RecordBatch.from_arrays([pa.repeat(shard, number), pa.array(places), _binary(rows[:, 8:])],
                                                      names=["shard", "place", "record"]))
            held += number
            if held * width >= BATCH:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, held = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as an Arrow column."""
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(rows))])


def _token_bytes(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists as big-endian bytes, and where each list begins and the last one ends."""
    ids = lists.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 8 * width:
        raise ValueError(f"token ids from {ids.min()} to {ids.max()} don't fit into {width} bytes")
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return ids.astype(f">u{width}").view(np.uint8), np.concatenate(([0], sizes.cumsum() * width))


def _records(batches: Iterator[pa.RecordBatch], order: Order, width: int) -> Iterator[pa.RecordBatch]:
    full = LENGTH * width
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            piece = batch.slice(at, PIECE)
            data, offsets = text_bytes(piece["tokens"]) if width == 1 else _token_bytes(piece["tokens"], width)
            sizes = np.diff(offsets)
            counts = -(-sizes // full)
            rows = np.repeat(np.arange(piece.num_rows), counts)
            parts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            filled = np.minimum(sizes[rows] - parts * full, full)
            records = np.zeros((len(rows), stride(width) - 1), np.uint8)
            ids = piece["id"].to_numpy()[rows]
            for column, values in ((0, ids.astype(">i8")), (8, parts.astype(">u4")), (12, (filled // width).astype(">u2"))):
                records[:, column : column + values.itemsize] = values.view(np.uint8).reshape(-1, values.itemsize)
            for k, (begin, size) in enumerate(zip((offsets[rows] + parts * full).tolist(), filled.tolist())):
                records[k, 14 : 14 + size] = data[begin : begin + size]
            yield _packed(order.places(ids, parts), records, order.width)


def write_training_order(docs: DataFrame, path: str, key: int = 0, id_column: str = "doc_id", token_column: str = "text",
                         id_bytes: int = 4) -> DataFrame:
    """Write the tokens of all rows below ``path`` and return one row per sequence, with its slot.

    ``token_column`` holds arrays of token ids, stored in ``id_bytes`` (2 or 4)
    each, or texts, whose bytes are tokens.  Ids that need more bytes raise an
    error; a null id is stored as 0.

    Writes ``path``/shard=N, one folder with one file each.  Returns the id,
    ``part`` (0, 1, ... in the row), ``n_tokens``, ``slot`` (0, 1, ... over all),
    ``shard`` and ``record`` (0, 1, ... in the shard).  The same rows and ``key``
    give the same order whatever the partitioning.  Nulls and empty values have no
    sequence.  A row without id is written with the lowest id of the table, and
    repeated rows are written as often.  ``path`` must not exist.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(token_column).alias("tokens"))
    arrays = isinstance(rows.schema["tokens"].dataType, ArrayType)
    width, size = (id_bytes, F.size("tokens")) if arrays else (1, F.octet_length("tokens"))
    sizes = rows.select("id", F.when(F.col("tokens").isNull(), 0).otherwise(size).alias("size"))
    count = F.ceil(F.col("size") / LENGTH).cast("int")
    low, high, longest, total = sizes.agg(
        *(F.coalesce(f, F.lit(0)) for f in (F.min("id"), F.max("id"), F.max(count), F.sum(count)))).first()
    longest = max(longest, 1)
    order = Order(key, low, longest, min(high - low + 1, IDS) * longest, -(-max(total, 1) // SHARD))

    @F.pandas_udf("long")
    def place(ids: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series(order.places(ids.to_numpy(), parts.to_numpy()))

    named = F.coalesce("id", F.lit(low))
    blocks = rows.select(named.alias("id"), "tokens").mapInArrow(
        lambda batches: _records(batches, order, width), "shard int, count int, block binary")
    (blocks.repartitionById(min(order.shards, TASKS), F.col("shard"))
     .mapInArrow(lambda batches: _unpacked(batches, width), "shard int, place long, record binary")
     .sortWithinPartitions("shard", "place", "record")
     .select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\n").text(path))

    sequences = (sizes.filter("size > 0").select(named.alias("id"), "size", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
                 .select("id", "part", F.least(F.lit(LENGTH), F.col("size") - F.col("part") * LENGTH).alias("n_tokens"),
                         place("id", F.col("part").cast("long")).alias("place")).withColumn("shard", order.shard()))
    firsts = sequences.groupBy("shard").count()
    firsts = firsts.select("shard", (F.sum("count").over(Window.orderBy("shard")) - F.col("count")).alias("first"))
    # as the records sort: their bytes begin with the id, and those of negative ids come last
    in_shard = Window.partitionBy("shard").orderBy("place", F.col("id") < 0, "id", "part", "n_tokens")
    return (sequences.withColumn("record", F.row_number().over(in_shard) - 1).join(F.broadcast(firsts), "shard")
            .select(F.col("id").alias(id_column), "part", "n_tokens", (F.col("first") + F.col("record")).alias("slot"), "shard", "record"))


def document_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in training order to the shared folder and return where each sequence went."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return write_training_order(docs, f"{Staging(spark, 'training-shards').path}/shards")
