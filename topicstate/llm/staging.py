"""Tables that a job writes between its steps.

They lie in a new folder below ``spark.checkpoint.dir``, which all machines
share, so a lost executor costs only its running tasks, never finished steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from topicstate.session import ensure_local_checkpoint_dir
from topicstate.sources.storage import remove_own_folder


class Staging:
    """The folder of one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{ensure_local_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._count = 0

    def write(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as Parquet and return it as read back, without its lineage."""
        self._count += 1
        path = f"{self.path}/{self._count}"
        frame.write.parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        table._staged_at = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables of this run that nothing reads any more."""
        for table in tables:
            remove_own_folder(self.spark, table._staged_at)
