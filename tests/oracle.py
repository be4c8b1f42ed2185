"""Comparing a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

TABLES = ("yellow_trips", "green_trips", "zone_lookup", "zone_feed", "run_events", "steward_actions", "table_history")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, sql: str, tables_dir: str, rel: float = 1e-9, ignore: Iterable[str] = ()) -> None:
    """Same column names and the same multiset of rows (floats within ``rel``)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n sql   {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in set(ignore)]
    s_rows = sorted((tuple(r[i] for i in keep) for r in s_rows), key=_sort_key)
    d_rows = sorted((tuple(_norm(r[i]) for i in keep) for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} sql {len(d_rows)}"
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} sql {bad[0][1]}"
