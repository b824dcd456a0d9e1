"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

import math

import duckdb
import pandas as pd

TABLES = ["txn_history", "csv_lines", "txn_messages", "prediction_store", "model_terms"]


class Expected:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(folder: str, sql: str) -> Expected:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return Expected(list(rel.columns), rel.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if not hasattr(v, "hour"):
            return v.isoformat()
        try:
            v = pd.Timestamp(v)
            if v.tzinfo is not None:
                v = v.tz_convert("UTC").tz_localize(None)
            return v.isoformat()
        except Exception:
            return str(v)
    if isinstance(v, bool):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def _rows(raw):
    rows = [tuple(_norm(x) for x in r) for r in raw]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) if not isinstance(x, (int, float)) else (False, "num", f"{x:+030.12f}") for x in r))


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: Expected, rel: float = 1e-9, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    assert len(got) == len(expected.rows), f"{len(got)} rows, expected {len(expected.rows)}"
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        e = [tuple(_norm(x) for x in r) for r in expected.rows]
    else:
        g, e = _rows(got), _rows(expected.rows)
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
