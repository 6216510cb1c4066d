"""Spark session settings for sampler-state jobs.

The jobs are plain DataFrame plans, so any session works.  ``build_session``
only gathers the settings they are tuned for: adaptive execution (runtime
coalescing and skew-join splitting), UTC timestamps, no web UI, and a shuffle
partition count sized for the cluster rather than Spark's default of 200.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "topicstate",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is left to the launcher when None (spark-submit on a cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep progress write below it, so that a restarted
    job, or a job that lost executors, finds what was written.  The setting is
    read from the session; it is an error to run such a job without it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    return folder


def ensure_local_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder in use.  A session on a single machine that has none
    gets a fresh temporary one; on a cluster the folder must be set."""
    if not spark.sparkContext.master.startswith("local"):
        return checkpoint_dir(spark)
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="topicstate-ckpt-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), *parts])
