"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ratings", "movies", "user_factors", "movie_factors", "mail_corpus", "inbox", "digit_files",
          "developer_lines", "candidates", "applicants", "grade_names")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-9) -> None:
    """Assert the Spark result equals the SQL result as a multiset, columns by name."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols = spark_df.columns
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_rows = res.fetchall()
    missing = set(cols) - set(names)
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in exp_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"row mismatch:\n spark {g}\n sql   {e}"
