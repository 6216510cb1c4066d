"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

A model trained on such texts learns to write what belongs between a given
beginning and a given end (Bavarian et al., "Efficient Training of Language
Models to Fill in the Middle", 2022).  Texts are cut between units, a word with
the white space before it, so no word is torn.  Each batch goes through a chain
of Arrow functions: units as lists, flattened with the row that each belongs to,
numbered, filtered by their part, and joined again; no text is handled in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from topicstate.llm.text_batches import text_batches

UNIT = r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+"
#: Stands before every unit or part while texts are split; no UTF-8 text holds this byte.
_EDGE = b"\xff"
#: Columns that ``fill_in_middle`` adds.
ADDED = ("n_units", "form", "prefix_chars", "middle_chars", "output")


class Marks(NamedTuple):
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _binary(texts: pa.Array) -> pa.Array:
    return pc.fill_null(texts.cast(pa.large_binary()), b"")


def _remainder(numbers: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, divisors), divisors))


def _parts(lists: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Each row's text up to ``first`` units, from there to ``second``, and the rest.

    The lists begin with an empty entry, so the first unit has number 1.
    """
    parents = pc.list_parent_indices(lists)
    units = pc.list_flatten(lists)
    ordinals = pc.subtract(pa.array(np.arange(len(units))), lists.offsets.cast(pa.int64()).take(parents))
    after_first, after_second = (pc.greater(ordinals, cut.take(parents)) for cut in (first, second))
    roles = (pc.invert(after_first), pc.and_not(after_first, after_second), after_second)
    last = pc.subtract(pc.list_value_length(lists).cast(pa.int64()), 1)
    sizes = (pc.add(first, 1), pc.subtract(second, first), pc.subtract(last, second))
    joined = []
    for role, size in zip(roles, sizes):
        offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(size)])
        part = pa.LargeListArray.from_arrays(offsets, units.filter(role))
        joined.append(pc.binary_join(part, pa.scalar(b"", pa.large_binary())))
    return joined


def _rearranged(batch: pa.RecordBatch, marks: Marks, rate: int, suffix_first: int) -> list[pa.Array]:
    texts = _binary(batch["_text"])
    lists = pc.split_pattern(pc.replace_substring_regex(texts, UNIT, _EDGE + b"\\0"), _EDGE)
    counts = pc.subtract(pc.list_value_length(lists).cast(pa.int64()), 1)
    taken = pc.and_(pc.greater(counts, 0), pc.less(_remainder(batch["_h3"], pa.scalar(100, pa.int64())), rate))
    for mark in marks:
        taken = pc.and_not(taken, pc.match_substring(texts, mark.encode()))
    chosen = batch.filter(taken)
    units = pc.add(counts.filter(taken), 1)
    cuts = [_remainder(chosen[h], units) for h in ("_h1", "_h2")]
    prefix, middle, suffix = _parts(lists.filter(taken), pc.min_element_wise(*cuts), pc.max_element_wise(*cuts))
    before = [pa.scalar(m.encode(), pa.large_binary()) for m in marks]
    ahead = pc.less(_remainder(chosen["_h4"], pa.scalar(100, pa.int64())), suffix_first)
    none = pa.scalar(b"", pa.large_binary())
    output = pc.if_else(ahead,
                        pc.binary_join_element_wise(before[1], suffix, before[0], prefix, before[2], middle, none),
                        pc.binary_join_element_wise(before[0], prefix, before[1], suffix, before[2], middle, none))
    length = lambda part: pc.utf8_length(part.cast(pa.large_string())).cast(pa.int64())
    spread = lambda values, rest: pc.replace_with_mask(rest, taken, values)
    nothing = pa.nulls(len(texts), pa.int64())
    return [counts, spread(pc.if_else(ahead, "spm", "psm"), pa.repeat("plain", len(texts))),
            spread(length(prefix), nothing), spread(length(middle), nothing), spread(output, texts).cast(pa.string())]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", marks: Marks = Marks(), seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add each row's rearranged whole text as ``output``, and how it was cut.

    ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent of
    those as suffix, prefix, middle (form ``spm``), the others as prefix, suffix,
    middle (``psm``).  The rest stays as it is (``plain``), and so do empty texts
    and texts that hold a mark.  ``seed`` and the id decide, so a document comes
    out the same in every run; rows without an id share one draw.  ``n_units``
    counts units; ``prefix_chars`` and ``middle_chars`` are code points, null for
    plain texts.  Null texts count as empty.  Columns that already have these
    names are replaced; all others stay, and rows are neither dropped nor merged.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    names = [f"_{k}" for k in range(len(kept))]
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(draw, 8 * k + 1, 8), 16, 10).cast("long").alias(f"_h{k + 1}") for k in range(4)]
    given = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)), F.col(f"`{text_column}`").alias("_text"), *numbers)
    types = dict.fromkeys(ADDED, LongType()) | {"form": StringType(), "output": StringType()}
    schema = StructType([*given.select(names).schema, *(StructField(f"_{c}", t) for c, t in types.items())])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *_rearranged(batch, marks, rate, suffix_first)],
                                             names=schema.names)

    return given.mapInArrow(rearrange, schema).toDF(*kept, *ADDED)


def restore_texts(rows: DataFrame, marks: Marks = Marks(), restored_column: str = "restored") -> DataFrame:
    """Add the text that each ``output`` was made from, by its marks and its ``form`` alone.

    A null output gives an empty text.  A column with the new name is replaced.
    """
    kept = [c for c in rows.columns if c != restored_column]
    names = [f"_{k}" for k in range(len(kept))]
    given = rows.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)), F.col("output").alias("_output"), F.col("form").alias("_form"))
    schema = StructType([*given.select(names).schema, StructField("_text", StringType())])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "_output"):
            texts = _binary(batch["_output"])
            moved = pc.fill_null(pc.is_in(batch["_form"], pa.array(["spm", "psm"], batch["_form"].type)), False)
            marked = texts.filter(moved)
            for mark in marks:
                marked = pc.replace_substring(marked, mark.encode(), _EDGE)
            parts = pc.split_pattern(marked, _EDGE)
            one, two, three = (pc.list_element(parts, k) for k in (1, 2, 3))
            ahead = pc.equal(batch["_form"].filter(moved), "spm")
            none = pa.scalar(b"", pa.large_binary())
            whole = pc.binary_join_element_wise(pc.if_else(ahead, two, one), three, pc.if_else(ahead, one, two), none)
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pc.replace_with_mask(texts, moved, whole).cast(pa.string())],
                                             names=schema.names)

    return given.mapInArrow(restore, schema).toDF(*kept, restored_column)


def document_middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the one restored from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs).drop("text").withColumn("output_sha256", F.sha2("output", 256))
    return restore_texts(made).select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                                      F.sha2("restored", 256).alias("restored_sha256"))
