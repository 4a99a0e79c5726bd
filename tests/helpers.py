"""Comparing Spark results with DuckDB SQL or plain Python rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ("view_messages", "view_archive", "view_counts", "view_draws", "option_lists", "metric_samples")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch microseconds, so no time zone is involved."""
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema.fields]
    return [tuple(r) for r in df.select(cols).collect()]


def _micros(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    return v


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(_micros(v) for v in row) for row in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def same_multiset(got: list[tuple], want: list[tuple]) -> bool:
    return Counter(tuple(_norm(v) for v in r) for r in got) == Counter(tuple(_norm(v) for v in r) for r in want)


def close_rows(got: list[tuple], want: list[tuple], key_len: int, rel: float = 1e-9) -> None:
    """Asserts equal keys and values within a relative tolerance."""
    g = {r[:key_len]: r[key_len:] for r in got}
    w = {r[:key_len]: r[key_len:] for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), (sorted(set(g) - set(w))[:3], sorted(set(w) - set(g))[:3])
    for k, vals in w.items():
        for a, b in zip(g[k], vals):
            if isinstance(b, float) or isinstance(a, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (k, a, b)
            else:
                assert a == b, (k, a, b)
