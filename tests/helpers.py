"""Helpers shared by the tests: test databases, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Row

TABLES = (
    "mon_hosts",
    "mon_items",
    "mon_applications",
    "mon_items_applications",
    "mon_triggers",
    "mon_events",
    "mon_problems",
    "mon_sessions",
    "mon_history_uint",
    "mon_history_text",
    "mon_mib_nodes",
    "mon_traps",
    "mon_auditlog",
    "mon_auditlog_details",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def database(name: str) -> str:
    """Folder of one copy of the monitoring tables: sf0.001, sf0.01, sf0.1 or odd."""
    if name == "odd":
        path = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    else:
        path = data_root() / name
    return str(path)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if path.is_dir() else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((canon(k), canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    rel = con.sql(sql)
    return Counter(tuple(canon(v) for v in r) for r in rel.fetchall())


def assert_same_rows(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, sql {sum(want.values())}; missing {missing}; extra {extra}"
        )
