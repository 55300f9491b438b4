"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v if not isinstance(v, float) else round(v, 6))) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return a == b
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols):
    rel = con.sql(sql)
    got_cols = [c for c in rel.columns]
    data = rel.fetchall()
    idx = [got_cols.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in data]


def assert_matches(df, sql: str, folder: str, key: list[str] | None = None, rel=1e-9, abs_tol=1e-6):
    """Spark rows equal the SQL rows as multisets; floats compared with a tolerance."""
    cols, got = rows_of_spark(df)
    con = duckdb_for(folder)
    want = rows_of_sql(con, sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    if key:
        kidx = [cols.index(k) for k in key]
        def order(r):
            return tuple((r[i] is None, str(r[i])) for i in kidx)
    else:
        order = _key
    got_sorted = sorted(got, key=order)
    want_sorted = sorted(want, key=order)
    for g, w in zip(got_sorted, want_sorted):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_tol), f"column {c}: spark {a!r} vs sql {b!r}\n  spark row {g}\n  sql row   {w}"
