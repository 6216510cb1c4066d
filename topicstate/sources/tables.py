"""The stored tables of a sampler-state warehouse folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``:

* ``state_tokens``: parsed snapshot rows, one per token occurrence (largest).
* ``state_lines``: raw snapshot lines still to load.
* ``state_files``: one row per snapshot file, with its run and codec.
* ``runs``: one row per sampler run, with its priors and topic count.
* ``bundle_inputs``: ordered file lists exported together as one bundle.
* ``token_dictionary``: a dictionary exported earlier and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicstate.session import scratch_path
from topicstate.sources.tsv import unique_folder_name

TABLE_NAMES = ("state_tokens", "state_lines", "state_files", "runs", "bundle_inputs", "token_dictionary")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the checkpoint folder and read from there, for jobs that use it several times."""
    path = scratch_path(df.sparkSession, unique_folder_name(name))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
