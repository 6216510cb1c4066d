"""Shards that all hold the same mixture of sources, by proportional interleaving.

Every source is shuffled by a seeded hash and its rows get their fractional
rank, (rank - 1/2) / rows of the source.  Sorted by that fraction, any stretch of
rows holds every source in proportion, so equal cuts make shards that match the
whole.  Ranks and positions are counted in buckets of bounded size plus running
offsets, so neither a large source nor the whole table is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicstate.llm.staging import Staging

#: Rows that one task ranks, about.
BUCKET_ROWS = 100_000


def _numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, by ``_bucket`` and then ``order``; ``_total`` is the group's size."""
    sizes = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket")
    offsets = sizes.select(*group, "_bucket", (F.sum("_size").over(before) - F.col("_size")).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy(*group)).alias("_total"))
    place = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return (rows.withColumn("_place", place).join(offsets, [*group, "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_place") - 1).drop("_offset", "_place", "_bucket"))


def stratified_shards(rows: DataFrame, shards: int, source_column: str = "source", key_columns: tuple[str, ...] = ("doc_id",),
                      seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most, and every shard holds each source in
    proportion.  ``key_columns`` tell rows apart; they and ``seed`` fix the
    order, whatever the partitioning.  Rows without a source are a source of
    their own; rows equal in all keys are placed in any order among themselves.
    An empty table stays empty.  All columns stay but ``shard`` and ``slot``,
    which are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    buckets = -(-max(total, 1) // BUCKET_ROWS)
    keys = [F.col(f"`{c}`") for c in key_columns]
    drawn = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"),
                        F.coalesce(F.concat(F.lit("="), F.col(f"`{source_column}`").cast("string")), F.lit("")).alias("_source"),
                        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1).alias("_draw"), F.struct(*keys).alias("_key"))
    drawn = drawn.withColumn("_bucket", F.least(F.floor(F.col("_draw") / 2.0**63 * buckets), F.lit(buckets - 1)))
    ranked = _numbered(drawn, ["_source"], ["_draw", "_key"], "_rank")
    ranked = Staging(rows.sparkSession, "shards").write(ranked)

    odd = F.col("_rank") * 2 + 1
    spread = ranked.withColumn("_bucket", F.expr(f"(_rank * 2 + 1) * {buckets} div (_total * 2)")).withColumn("_all", F.lit(0))
    spread = spread.withColumn("_fraction", odd / (F.col("_total") * 2)).drop("_total")
    placed = _numbered(spread, ["_all"], ["_fraction", "_source", "_draw", "_key"], "_at")
    shard = F.expr(f"((_at + 1) * {shards} - 1) div {max(total, 1)}")
    return placed.select("_row.*", shard.cast("int").alias("shard"),
                         (F.col("_at") - F.expr(f"(((_at + 1) * {shards} - 1) div {max(total, 1)}) * {total} div {shards}")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts and the same mixture of sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    placed = stratified_shards(rows, 24, key_columns=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
