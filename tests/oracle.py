"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("offers", "profiles", "account_events", "feature_roles", "landing_files")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, drop=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    return [names[i] for i in keep], [tuple(norm(r[i]) for i in keep) for r in res.fetchall()]


def assert_same(df, con, sql, drop=(), ordered=False):
    scols, srows = spark_rows(df, drop)
    dcols, drows = duck_rows(con, sql, drop)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if ordered:
        assert srows == drows, _diff(srows, drows)
    else:
        assert Counter(srows) == Counter(drows), _diff(srows, drows)


def _diff(a, b):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
