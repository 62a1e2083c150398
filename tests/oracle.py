"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("topic_records", "partition_offsets", "stream_progress", "ingest_jobs", "landed_files")


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BLOB": "binary",
    "TIMESTAMP": "timestamp",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE[]": "array<double>",
}


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Column (name, DuckDB type) pairs and rows of ``sql`` over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [(d[0], str(d[1])) for d in cur.description], cur.fetchall()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(item) for item in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame and the DuckDB statement give the same columns, types and multiset of rows."""
    described, expected = duckdb_result(tables_dir, sql)
    want_schema = [(name, SPARK_TYPE.get(kind, kind)) for name, kind in described]
    got_schema = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got_schema == want_schema, (got_schema, want_schema)
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
