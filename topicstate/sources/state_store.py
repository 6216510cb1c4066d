"""The state table: every line of every snapshot file once, parsed and kept.

``merge`` brings a stored table up to date with the loaded rows and the raw
lines that have landed; reading it afterwards needs no parsing and no removal of
copies.  The folder holds four tables, each split by the merge that wrote it:

* ``loaded``: loaded rows without copies;
* ``parsed``: valid lines, with ``known`` for those that are loaded already and
  so add nothing;
* ``refused``: invalid lines with the first rule they break;
* ``files``: the merge (``part``) that holds each file, and its rows, lines and
  ``rules`` (a digest of what decides how its lines are read) at that time.

A merge handles only files whose rows, lines or rules have changed since they
were written, and writes those anew: lines that land before their file is listed
are taken in once it is.  Its last act is a marker; what a stopped
merge left behind is never read, so running again neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicstate.operators.sizing import broadcast_bounded
from topicstate.sources import lines as L
from topicstate.sources import storage
from topicstate.sources.warehouse import StateWarehouse

KEY = ["file_id", "line_no"]


class StateStore:
    """The state table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _merges(self) -> tuple[int | None, int]:
        """Number of the last finished merge, and the next free one."""
        number = lambda folder: [int(d.split("=")[1]) for d in storage.list_dirs(self.spark, folder) if d.startswith("merge=")]
        begun = number(f"{self.path}/files")
        done = [n for n in begun if storage.exists(self.spark, f"{self.path}/done-{n}")]
        return max(done, default=None), max(begun, default=-1) + 1

    def _table(self, name: str) -> DataFrame:
        """Rows of all files, each from the merge that wrote the file last."""
        last, _ = self._merges()
        if last is None:
            raise ValueError(f"no finished merge at {self.path}")
        files = self.spark.read.parquet(f"{self.path}/files/merge={last}").select("file_id", F.col("part").alias("merge"))
        return (self.spark.read.parquet(f"{self.path}/{name}")
                .join(broadcast_bounded(files, files.count()), ["file_id", "merge"], "left_semi").drop("merge"))

    def merge(self, wh: StateWarehouse) -> int:
        """Merge what has landed in the warehouse's tables; returns the number of files written."""
        last, number = self._merges()
        target = lambda name: f"{self.path}/{name}/merge={number}"
        one, none = F.lit(1).alias("rows"), F.lit(0).alias("rows")
        landed = (wh.state_tokens.select("file_id", one, F.lit(0).alias("lines"))
                  .union(wh.table("state_lines").select("file_id", none, F.lit(1).alias("lines")))
                  .groupBy("file_id").agg(F.sum("rows").alias("rows"), F.sum("lines").alias("lines")))
        rules = wh.files_broadcast(wh.rules.select("file_id", F.xxhash64(*(c for c in wh.rules.columns if c != "file_id")).alias("rules")))
        landed = landed.join(rules, "file_id", "left").withColumn("rules", F.coalesce("rules", F.lit(0)))
        files = landed.withColumn("part", F.lit(number))
        if last is not None:
            before = self.spark.read.parquet(f"{self.path}/files/merge={last}")
            if "rules" not in before.columns:  # written before rules were kept: take all files in again
                before = before.withColumn("rules", F.lit(None).cast("long"))
            files = (landed.join(before, ["file_id", "rows", "lines", "rules"], "left")
                     .withColumn("part", F.coalesce("part", F.lit(number))))
        files.write.parquet(target("files"))
        files = self.spark.read.parquet(target("files"))
        changed = files.where(F.col("part") == number).select("file_id")
        count = changed.count()
        if not count and last is not None:
            return 0
        changed = broadcast_bounded(changed, count)

        columns = [c for c in L.STATE_COLUMNS if c not in KEY]
        wh.loaded_rows(*columns).join(changed, "file_id", "left_semi").write.parquet(target("loaded"))
        raw = L.distinct_lines(wh.table("state_lines").join(changed, "file_id", "left_semi"), wh.row_count("state_lines"))
        classified = L.classify_lines(raw, wh.rules, wh.file_count)
        both = broadcast_bounded(files.where("rows > 0 and lines > 0").select("file_id"), files.count())
        keys = self.spark.read.parquet(target("loaded")).select(*KEY).join(both, "file_id", "left_semi")
        (L.valid_rows(classified).join(keys.withColumn("_known", F.lit(True)), KEY, "left")
         .select(*L.STATE_COLUMNS, F.coalesce("_known", F.lit(False)).alias("known")).write.parquet(target("parsed")))
        L.rejected_rows(classified).write.parquet(target("refused"))
        storage.write_marker(self.spark, f"{self.path}/done-{number}")
        return count

    def state(self) -> DataFrame:
        """All rows, one per line of a file."""
        return self._table("loaded").unionByName(self._table("parsed").where("not known").drop("known"))

    def parsed_lines(self) -> DataFrame:
        """All valid lines, loaded already or not."""
        return self._table("parsed").drop("known")

    def refused_lines(self) -> DataFrame:
        """All invalid lines with the first rule they break."""
        return self._table("refused")


class StoredStateWarehouse(StateWarehouse):
    """Tables of a folder whose states are read from a state table instead of being worked out each time."""

    def __init__(self, spark: SparkSession, folder: str, store: str):
        super().__init__(spark, folder)
        self.store = StateStore(spark, store)

    def state(self, *columns: str) -> DataFrame:
        return self.store.state().select(*[c for c in L.STATE_COLUMNS if c in KEY or c in columns])

    def state_file_ids(self) -> DataFrame:
        return self.store.state().select("file_id").distinct()

    def staged(self, *columns: str) -> StateWarehouse:
        return self
