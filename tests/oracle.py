"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def duck_rows(sf_dir: str, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in duck(sf_dir).execute(sql).fetchall()]


def assert_same(df, sql: str, sf_dir: str, ordered_by: int | None = None):
    got = spark_rows(df)
    want = duck_rows(sf_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    diff_got = Counter(got) - Counter(want)
    diff_want = Counter(want) - Counter(got)
    assert not diff_got and not diff_want, (
        f"unexpected {list(diff_got.items())[:5]} missing {list(diff_want.items())[:5]}"
    )
    if ordered_by is not None:
        keys = [r[ordered_by] for r in got]
        assert keys == [r[ordered_by] for r in want] or keys == sorted(keys, reverse=True) or keys == sorted(keys)
