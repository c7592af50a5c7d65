"""Compare a Spark result with the DuckDB reference SQL of the same query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

from kerbside.plans.sql import reference_sql

TABLES = ["station_feed", "complaint_feed", "vehicle_specs", "api_responses", "fetch_requests", "recalls"]


def norm(v):
    if v is None or isinstance(v, (bool, str, dt.date, dt.datetime)):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6)
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def reference_rows(tables_dir: str, name: str):
    con = duck(tables_dir)
    rel = con.sql(reference_sql(name))
    return rel.columns, rel.fetchall()


def diff(spark_df, tables_dir: str, name: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, ref = reference_rows(tables_dir, name)
    got = spark_df.collect()
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a = Counter(norm(tuple(r)) for r in got)
    b = Counter(norm(tuple(r)) for r in ref)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"rows spark={len(got)} sql={len(ref)}\nonly spark: {only_a}\nonly sql: {only_b}"
