"""Compare a Spark job's result with its check SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np

TABLES = ("persons", "users", "users_ext", "access_groups", "groups_ext", "zones", "users_groups",
          "users_zones", "staging", "requests", "evaluation")


def duck(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, sql: str, root: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (column names too); else a message."""
    cols, drows = duck(sql, root)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a = Counter(rows_of(spark_df))
    b = Counter(tuple(_norm(x) for x in r) for r in drows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows differ: spark {sum(a.values())} sql {sum(b.values())}\n"
            f"  only spark: {only_a}\n  only sql: {only_b}")
