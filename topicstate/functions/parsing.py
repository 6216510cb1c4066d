"""Column expressions for reading snapshot text lines.

A snapshot line is ``#doc source pos typeindex type topic`` separated by single
spaces.  Every expression here is a built-in Spark expression, so parsing runs
inside whole-stage code generation on the executors.

Java regular expressions are used with ``\\A`` and ``\\z`` rather than ``^`` and
``$``: ``$`` also matches before a trailing carriage return, which would let
``"5\\r"`` pass as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a snapshot header line, in the order the sampler writes them.
HEADER_FIELDS = ("#doc", "source", "pos", "typeindex", "type", "topic")

# Output column for each header field.
FIELD_COLUMNS = {"#doc": "doc", "source": "source", "pos": "pos",
                 "typeindex": "typeindex", "type": "type", "topic": "topic"}

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
BLANK_PATTERN = r"\A[ \t\n\x0B\f\r]*\z"
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
EDGE_WHITESPACE = r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"

# One field of a line with double-quote quoting: a closed quoted field (ending
# at a quote followed by a space or the end), an unclosed quote taking the rest
# of the line, or a run of non-space characters.  Each match after the first
# consumes the single space in front of it.
QUOTED_FIELD_PATTERN = r'(?s)(?:\A| )("(?:.*?)"(?= |\z)|".*|[^ ]*)'


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of ASCII whitespace."""
    return line.rlike(BLANK_PATTERN)


def is_comment(line: Column) -> Column:
    """True for lines starting with '#': the header and ``#alpha``/``#beta`` lines."""
    return line.startswith("#")


def split_single_spaces(line: Column) -> Column:
    """Fields split on each single space; repeated spaces give empty fields."""
    return F.split(line, " ", -1)


def split_whitespace_runs(line: Column) -> Column:
    """Fields split on runs of whitespace, ignoring leading and trailing whitespace."""
    return F.split(F.regexp_replace(line, EDGE_WHITESPACE, ""), WHITESPACE_RUN, -1)


def split_quoted(line: Column) -> Column:
    """Fields split on single spaces outside double quotes.

    A closed quoted field loses its quotes and a doubled quote inside stands
    for one.  An unclosed quote keeps the rest of the line as one field.
    """
    raw = F.regexp_extract_all(line, F.lit(QUOTED_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def parse_long(text: Column) -> Column:
    """A base-10 integer within 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """A base-10 integer within 32 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def field_at(fields: Column, position: Column) -> Column:
    """The field at a 1-based position, null when the position is null or out of range."""
    return F.try_element_at(fields, position)


def path_is_refused(path: Column) -> Column:
    """True when a '/'-separated part of the path starts with '_'."""
    return F.exists(F.split(path, "/", -1), lambda part: part.startswith("_"))


READABLE_CODECS = ("gzip", "bzip2", "none")


def file_is_accepted(codec: Column, path: Column) -> Column:
    """A snapshot file may be read when its codec is readable and no path part starts with '_'."""
    return codec.isin(*READABLE_CODECS) & ~path_is_refused(path)
