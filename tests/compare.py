"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "access_lines", "ip_lookup_lines", "net_blocks", "net_blocks_v6", "geo_locations",
    "article_lines", "prose_lines", "count_shards",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return tuple(v) if isinstance(v, list) else v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), rows_of(df.collect())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
