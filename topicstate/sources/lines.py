"""Parsing raw snapshot lines (``state_lines``) into typed state rows.

Each snapshot file arrives as numbered text lines.  Line 0 is the header that
names the six fields in the file's own order; ``#`` lines and blank lines are
not data.  A data line is checked in a fixed order and either becomes a state
row or is quarantined with the first rule it breaks:

``no_header``  the file has no usable header line,
``field_count``  not exactly six fields,
``empty_field``  a field is empty,
``bad_integer``  ``#doc``, ``pos``, ``typeindex`` or ``topic`` is not a base-10
integer within range of its type,
``topic_out_of_range``  the topic is not within ``0 .. n_topics - 1`` of the run.

Three readers share these rules and differ only in how a line is split: on each
single space (the default; quotes are literal), on runs of whitespace, or on
spaces outside double quotes.  Everything is a DataFrame plan: the per-file
header and run facts form a table bounded by ``state_files`` that is broadcast
to the line scan, so no shuffle is keyed by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicstate.functions import parsing as P
from topicstate.operators.sizing import broadcast_bounded, distinct_by_key

STATE_COLUMNS = ("file_id", "line_no", "doc", "source", "pos", "typeindex", "type", "topic")

SPLITTERS = {
    "single": P.split_single_spaces,
    "whitespace": P.split_whitespace_runs,
    "quoted": P.split_quoted,
}

REASONS = ("no_header", "field_count", "empty_field", "bad_integer", "topic_out_of_range")


def distinct_lines(state_lines: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per (file_id, line_no).  A line received again repeats its
    text, so a hash ``distinct`` of (file_id, line_no, line) removes the
    copies without sorting the lines.  ``rows`` is the number of lines, if known."""
    return distinct_by_key(state_lines.select("file_id", "line_no", "line"), ["file_id", "line_no"], rows)


def _position_column(name: str) -> str:
    return "at_" + P.FIELD_COLUMNS[name]


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file with a line 0: whether it is a usable header and the 1-based
    position of each named field in it."""
    header = lines.where(F.col("line_no") == 0).select("file_id", P.split_single_spaces(F.col("line")).alias("h"))
    positions = [F.array_position("h", F.lit(name)).cast("int").alias(_position_column(name))
                 for name in P.HEADER_FIELDS]
    usable = (F.size("h") == len(P.HEADER_FIELDS))
    for name in P.HEADER_FIELDS:
        usable = usable & (F.array_position("h", F.lit(name)) > 0)
    return header.select("file_id", usable.alias("has_header"), *positions)


def file_rules(state_files: DataFrame, runs: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per snapshot file: run, topic count, whether it may be read, and
    its header positions (null positions when it has no usable header)."""
    files = state_files.select("file_id", "run_id", "codec", "path")
    rules = (files
             .join(runs.select("run_id", "n_topics"), "run_id", "left")
             .join(headers, "file_id", "left"))
    positions = []
    for name in P.HEADER_FIELDS:
        column = _position_column(name)
        positions.append(F.when(F.col("has_header"), F.col(column)).alias(column))
    return rules.select(
        "file_id", "run_id", "n_topics",
        P.file_is_accepted(F.col("codec"), F.col("path")).alias("accepted"),
        F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
        *positions)


def data_line_filter(line_no: Column, line: Column) -> Column:
    """Data lines: not the header (line 0), not a '#' line, not blank."""
    return (line_no != 0) & ~P.is_comment(line) & ~P.is_blank(line)


def classify_lines(lines: DataFrame, rules: DataFrame, rules_bound: int | None,
                   split: str = "single", integer_fields=("#doc", "pos", "typeindex", "topic"),
                   check_empty: bool = True, check_topic_range: bool = True) -> DataFrame:
    """Parse every data line of known files and name the first rule it breaks.

    ``lines`` has one row per (file_id, line_no).  Returns the state columns,
    the raw ``line``, ``reason`` (null for a valid line) and ``accepted``.

    Lines are split, and fields parsed, as the only element of an exploded array.
    Otherwise Spark would repeat both wherever a column or filter uses the result.
    """
    data = lines.where(data_line_filter(F.col("line_no"), F.col("line")))
    joined = data.join(broadcast_bounded(rules, rules_bound), "file_id", "inner")
    joined = joined.select("*", F.explode(F.array(SPLITTERS[split](F.col("line")))).alias("_fields"))
    text = {name: P.field_at(F.col("_fields"), F.col(_position_column(name))) for name in P.HEADER_FIELDS}
    integers = {"#doc": P.parse_long, "pos": P.parse_long, "typeindex": P.parse_long, "topic": P.parse_int}
    joined = joined.select("*", F.inline(F.array(F.struct(
        *(parse(text[name]).alias(P.FIELD_COLUMNS[name]) for name, parse in integers.items())))))
    parsed = {name: F.col(P.FIELD_COLUMNS[name]) for name in integers}
    bad_integer = F.lit(False)
    for name in integer_fields:
        bad_integer = bad_integer | parsed[name].isNull()
    reason = F.when(~F.col("has_header"), F.lit("no_header")).when(
        F.size("_fields") != len(P.HEADER_FIELDS), F.lit("field_count"))
    if check_empty:
        reason = reason.when(F.array_contains("_fields", F.lit("")), F.lit("empty_field"))
    reason = reason.when(bad_integer, F.lit("bad_integer"))
    if check_topic_range:
        reason = reason.when(~F.coalesce(parsed["topic"].between(F.lit(0), F.col("n_topics") - 1), F.lit(False)),
                             F.lit("topic_out_of_range"))
    return joined.select(
        "file_id", "line_no", "line",
        parsed["#doc"].alias("doc"),
        text["source"].alias("source"),
        parsed["pos"].alias("pos"),
        parsed["typeindex"].alias("typeindex"),
        text["type"].alias("type"),
        parsed["topic"].alias("topic"),
        reason.alias("reason"),
        "accepted",
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed state rows of valid lines of files that may be read."""
    return classified.where(F.col("accepted") & F.col("reason").isNull()).select(*STATE_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Invalid lines of readable files with the first rule they break."""
    return classified.where(F.col("accepted") & F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason")


def strict_failures(classified: DataFrame) -> DataFrame:
    """Files that fail a strict read: the first malformed data line of each file
    (a missing header counts as malformed).  One row per failed file; the
    aggregation is partial per map task, so a large file is no hot spot."""
    bad = classified.where(F.col("reason").isNotNull())
    return (bad.groupBy("file_id")
            .agg(F.min_by(F.struct("line_no", "reason"), "line_no").alias("first"))
            .select("file_id", F.col("first.line_no").alias("first_bad_line_no"),
                    F.col("first.reason").alias("reason")))
