"""Compare a Spark result with DuckDB running equivalent SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is not None and not v.utcoffset() else v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d
    else:
        missing = Counter(d) - Counter(s)
        extra = Counter(s) - Counter(d)
        assert not missing and not extra, {"missing": list(missing.items())[:5], "extra": list(extra.items())[:5]}
    return len(s)
