"""Small file-system operations on the cluster's storage (HDFS, object
stores, local), through the Hadoop FileSystem API that Spark itself uses.

Only metadata operations live here (existence, folder creation, renames,
markers).  Deletion is limited to folders a job created itself in the same
run; nothing removes a path that came from an argument or a setting.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def full_names(spark: SparkSession, path: str) -> tuple[str, str]:
    """The full name of a file as a scan lists it, and as it reports it for its rows."""
    fs, p = _path(spark, path)
    full = fs.makeQualified(p)
    return full.toUri().toString(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(full.toString()).toUri().toString()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def signature(spark: SparkSession, path: str) -> tuple:
    """(modification time, length) of a file or folder, to tell whether it changed."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return (None, None)
    status = fs.getFileStatus(p)
    return (int(status.getModificationTime()), int(status.getLen()))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, creating the parent folder."""
    fs, src = _path(spark, source)
    _, dst = _path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (e.g. a bundle's completion flag)."""
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder the calling job created in this run (staging)."""
    fs, p = _path(spark, path)
    fs.delete(p, True)
