"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("page", "linktarget", "pagelinks", "redirect", "link_changes", "ns_names")

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int((v - _EPOCH).total_seconds() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records, columns=None) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
    a, b = rows_of(s_rows), rows_of(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:limit]
        only_d = list((b - a).elements())[:limit]
        problems.append(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}; "
            f"only in spark {only_s}; only in sql {only_d}"
        )
    return "; ".join(problems)
