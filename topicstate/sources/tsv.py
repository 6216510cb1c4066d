"""Tab-separated text tables: the bundle export format.

Written with a header line, fields quoted only when they hold a tab, a quote
or a line break, quotes escaped by doubling, and no trimming, so tokens such
as ``"quo``, `` lead``, ``007`` or ``a\\b`` survive byte for byte.  A null is
written as an empty field and an empty string as ``""``; the reader maps
these back to null and the empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Read-side stand-in for a quoted empty field, so it is not taken for null.
_EMPTY_MARK = "\u0000empty\u0000"

WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_tsv(df: DataFrame, path: str, compression: str | None = "gzip", partition_by: list[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as tab-separated text (gzip by default).

    A table without string columns is written with a plain empty field for
    an empty value, so an unnamed leading index column gets an empty header
    cell rather than ``""``."""
    options = dict(WRITE_OPTIONS)
    if not any(isinstance(f.dataType, StringType) for f in df.schema.fields):
        options["emptyValue"] = ""
    writer = df.write.mode(mode).options(**options)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tab-separated text written by ``write_tsv`` with a known schema."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    restored = [F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]
    return df.select(*restored)


def unique_folder_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
