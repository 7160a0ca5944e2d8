"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("change_log", "metric_topic", "metric_thresholds", "threshold_polls", "hosts")


def duck(base: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [_norm(tuple(r)) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    proj = []
    for n, t in zip(names, types):
        q = '"' + n + '"'
        proj.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    return [_norm(tuple(r)) for r in con.sql(f"SELECT {', '.join(proj)} FROM ({sql})").fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when the two row lists are equal as multisets, else a short report."""
    a, b = collections.Counter(left), collections.Counter(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows {len(left)} vs {len(right)}; only in first: {only_a}; only in second: {only_b}")
