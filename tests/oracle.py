"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("persons", "extract_lines", "codebook_vars", "samples", "relationships", "occupations", "price_index")


def _connect(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = _connect(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duckdb_result(sql: str, tables_dir: str):
    return _connect(tables_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, want = duckdb_rows(sql, tables_dir)
    want_rows = [tuple(_norm(v) for v in r) for r in want]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    g, w = got_rows, want_rows
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
