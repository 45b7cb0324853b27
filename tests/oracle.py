"""Helpers comparing a DataFrame with DuckDB SQL over the same tables."""

import glob
import math
import os

import duckdb


def duck(table_dir: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    got = rows_of(df.collect())
    assert df.columns == cols
    assert len(got) == len(expected)
    if got != expected:
        have = set(got)
        missing = [r for r in expected if r not in have]
        raise AssertionError(f"rows expected but not produced: {missing[:3]}")
