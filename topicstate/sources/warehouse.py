"""One folder of sampler-state tables and the views derived from it.

``StateWarehouse`` reads the stored tables lazily and builds the derived
relations most jobs share:

* ``lines``: raw lines, one per (file_id, line_no).
* ``rules``: per-file header positions, run topic count and acceptance.
* ``ingested`` / ``quarantined``: parsed valid lines and rejected lines.
* ``loaded_rows(...)``: ``state_tokens`` without the copies the loader
  stored twice, projected to the columns a job needs.
* ``state(...)``: the state of every file (its loaded rows, or, for a file
  with none loaded yet, its parsed lines), projected likewise.
* ``positions``: the bundle lists (bundle_id, position, file_id).

All of them are lazy DataFrame plans; nothing is collected.  Only the row
counts of the small dimension tables are computed eagerly, to bound the size
of what is broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicstate.operators.sizing import broadcast_bounded, distinct_by_key, task_count
from topicstate.session import scratch_path
from topicstate.sources import lines as L
from topicstate.sources import storage
from topicstate.sources.tables import read_table, table_path
from topicstate.sources.tsv import unique_folder_name

# Small statistics of the dimension tables (row counts, topic slots), kept per
# folder and reused while the tables are unchanged.
_DIMENSION_STATS: dict[tuple, dict[str, int]] = {}
DIMENSION_TABLES = ("state_files", "runs", "bundle_inputs")
# Row counts of stored tables, kept likewise.
_ROW_COUNTS: dict[tuple, int] = {}


class StateWarehouse:
    """The sampler-state tables stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str | None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.tables = tables or {}

    @classmethod
    def from_frames(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "StateWarehouse":
        """A warehouse over DataFrames instead of a folder (e.g. snapshot files read directly)."""
        return cls(spark, None, tables)

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.folder, name)

    def row_count(self, name: str) -> int | None:
        """Rows of a stored table, which Parquet files tell without being read; None for a DataFrame."""
        if name in self.tables:
            return None
        path = table_path(self.folder, name)
        key = (path, storage.signature(self.spark, path))
        if key not in _ROW_COUNTS:
            _ROW_COUNTS[key] = self.table(name).count()
        return _ROW_COUNTS[key]

    # -- dimension tables -------------------------------------------------

    @cached_property
    def state_files(self) -> DataFrame:
        return self.table("state_files")

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("runs")

    @cached_property
    def _dimension_stats(self) -> dict[str, int]:
        """Row counts and topic bounds of the small tables, computed in one
        pass and cached per folder while the stored tables are unchanged."""
        key = None
        if self.folder is not None and not self.tables:
            key = (self.folder,) + tuple(storage.signature(self.spark, table_path(self.folder, t))
                                         for t in DIMENSION_TABLES)
            if key in _DIMENSION_STATS:
                return _DIMENSION_STATS[key]
        files = self.state_files.join(self.runs.select("run_id", "n_topics"), "run_id", "left")
        row = files.agg(F.count(F.lit(1)).alias("files"),
                        F.sum(F.coalesce(F.col("n_topics"), F.lit(0)).cast("long")).alias("slots")).first()
        stats = {"file_count": int(row["files"]), "topic_slots": int(row["slots"] or 0),
                 "max_topics": int(self.runs.agg(F.max("n_topics")).first()[0] or 0),
                 "position_count": self.table("bundle_inputs").count()}
        if key is not None:
            _DIMENSION_STATS[key] = stats
        return stats

    @property
    def file_count(self) -> int:
        """Rows of ``state_files``: the bound for every per-file table."""
        return self._dimension_stats["file_count"]

    @property
    def topic_slots(self) -> int:
        """Sum over files of their run's topic count: a bound on the number of
        (file, topic) pairs, used to broadcast per-topic totals."""
        return self._dimension_stats["topic_slots"]

    @property
    def max_topics(self) -> int:
        return self._dimension_stats["max_topics"]

    @cached_property
    def positions(self) -> DataFrame:
        """Bundle lists: one row per (bundle_id, position) with its file."""
        return self.table("bundle_inputs").select("bundle_id", "position", "file_id")


    @property
    def position_count(self) -> int:
        return self._dimension_stats["position_count"]

    @cached_property
    def bundle_sizes(self) -> DataFrame:
        """S per bundle: its number of positions, files with no rows included."""
        return self.positions.groupBy("bundle_id").agg(F.count(F.lit(1)).cast("int").alias("S"))

    def positions_broadcast(self) -> DataFrame:
        return broadcast_bounded(self.positions, self.position_count)

    def files_broadcast(self, df: DataFrame) -> DataFrame:
        """Broadcast a table with at most one row per snapshot file."""
        return broadcast_bounded(df, self.file_count)

    # -- raw lines --------------------------------------------------------

    @cached_property
    def lines(self) -> DataFrame:
        return L.distinct_lines(self.table("state_lines"), self.row_count("state_lines"))

    @cached_property
    def rules(self) -> DataFrame:
        headers = L.file_headers(self.lines)
        return L.file_rules(self.state_files, self.runs, headers)

    def classify(self, split: str = "single", **options) -> DataFrame:
        return L.classify_lines(self.lines, self.rules, self.file_count, split=split, **options)

    @cached_property
    def ingested(self) -> DataFrame:
        return L.valid_rows(self.classify())

    @cached_property
    def quarantined(self) -> DataFrame:
        return L.rejected_rows(self.classify())

    # -- loaded state -----------------------------------------------------

    @cached_property
    def state_tokens(self) -> DataFrame:
        return self.table("state_tokens")

    def loaded_rows(self, *columns: str) -> DataFrame:
        """``state_tokens`` with one row per (file_id, line_no), projected to
        ``columns``.  Copies of a row are identical, so a plain ``distinct``
        of the projection removes them: a hash aggregation that shuffles only
        the columns asked for."""
        return distinct_by_key(self.state_tokens.select("file_id", "line_no", *columns), ["file_id", "line_no"],
                               self.row_count("state_tokens"))

    @cached_property
    def loaded(self) -> DataFrame:
        """All of ``state_tokens`` without the copies the loader stored twice."""
        return self.loaded_rows(*[c for c in self.state_tokens.columns if c not in ("file_id", "line_no")])

    @cached_property
    def loaded_file_ids(self) -> DataFrame:
        """Known files with at least one loaded row (at most one row per file)."""
        known = self.files_broadcast(self.state_files.select("file_id"))
        return self.state_tokens.select("file_id").join(known, "file_id", "left_semi").distinct()

    def state(self, *columns: str) -> DataFrame:
        """The state rows of every file, one per (file_id, line_no), with
        ``file_id``, ``line_no`` and the state columns asked for.

        A file's loaded rows when it has any, else its parsed valid lines.  The
        choice is made per file by a broadcast anti-join on the loaded file
        ids, applied to the raw lines before they are parsed."""
        wanted = [c for c in L.STATE_COLUMNS if c in ("file_id", "line_no") or c in columns]
        loaded = self.loaded_rows(*wanted[2:])
        raw = self.table("state_lines").join(self.files_broadcast(self.loaded_file_ids), "file_id", "left_anti")
        pending_lines = L.distinct_lines(raw, self.row_count("state_lines"))
        parsed = L.valid_rows(L.classify_lines(pending_lines, self.rules, self.file_count)).select(*wanted)
        return loaded.unionByName(parsed)

    def dealt(self, state: DataFrame, *key: str) -> DataFrame:
        """``state`` dealt to tasks by ``key``, more tasks for larger tables, to group it by a key that few rows share.

        Such rows can hardly be combined before a shuffle, so a task's memory would grow with the table."""
        rows = [self.row_count(name) for name in ("state_tokens", "state_lines")]
        tasks = None if None in rows else task_count(sum(rows))
        return state.repartition(tasks, *key) if tasks else state

    def state_file_ids(self) -> DataFrame:
        """Every file that may have state rows, once."""
        return self.state_files.select("file_id").union(self.state_tokens.select("file_id")).distinct()

    def staged(self, *columns: str) -> "StateWarehouse":
        """This warehouse with the given state columns written to the checkpoint folder, for jobs
        that read the state several times: lines are parsed and copies removed only once."""
        folder = scratch_path(self.spark, unique_folder_name("staged-state"))
        rows = self.state(*columns)
        rows.write.parquet(folder)
        return StagedStateWarehouse(self, self.spark.read.schema(rows.schema).parquet(folder))

    @cached_property
    def file_state(self) -> DataFrame:
        """``state`` with every state column."""
        return self.state(*L.STATE_COLUMNS)

    def bundle_state(self, *columns: str) -> DataFrame:
        """File state stacked per bundle position (a file listed twice appears twice)."""
        return self.state(*columns).join(self.positions_broadcast(), "file_id", "inner")


class StagedStateWarehouse(StateWarehouse):
    """The tables of another warehouse with its state as ``rows``."""

    def __init__(self, wh: StateWarehouse, rows: DataFrame):
        super().__init__(wh.spark, wh.folder, wh.tables)
        self.rows = rows

    def state(self, *columns: str) -> DataFrame:
        return self.rows.select("file_id", "line_no", *(c for c in L.STATE_COLUMNS[2:] if c in columns))

    def state_file_ids(self) -> DataFrame:
        return self.rows.select("file_id").distinct()

    def staged(self, *columns: str) -> StateWarehouse:
        return self
