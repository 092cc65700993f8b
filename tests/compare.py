"""Multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["feed_pages", "silver_posts", "silver_users", "curated_posts", "curated_users",
          "post_labels", "run_log"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 9)
    except Exception:
        pass
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    from collections import Counter
    ca = Counter(tuple(_norm(x) for x in r) for r in a)
    cb = Counter(tuple(_norm(x) for x in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, (f"spark rows={sum(ca.values())} duckdb rows={sum(cb.values())}\n"
                   f"only in spark: {only_a}\nonly in duckdb: {only_b}")
