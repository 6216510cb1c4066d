"""Running a DuckDB statement and comparing it with a Spark result."""

import math

import duckdb
import pandas as pd

from topicstate.sources.tables import TABLE_NAMES, table_path


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return [_norm(v) for v in value.tolist()]
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo is not None else value
    return value


def _equal(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected: pd.DataFrame, key: list[str], tol: float = 1e-9):
    """Compare a Spark DataFrame with expected rows by key, floats within ``tol``."""
    got = actual.toPandas() if not isinstance(actual, pd.DataFrame) else actual
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    rows_got = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    assert len(rows_got) == len(got), "duplicate keys in result"
    mismatches = []
    for row in expected.to_dict("records"):
        k = tuple(_norm(row[c]) for c in key)
        other = rows_got.get(k)
        if other is None:
            mismatches.append(("missing", k))
            continue
        for column in expected.columns:
            if not _equal(_norm(other[column]), _norm(row[column]), tol):
                mismatches.append((k, column, other[column], row[column]))
                break
        if len(mismatches) > 10:
            break
    assert not mismatches, mismatches[:10]
