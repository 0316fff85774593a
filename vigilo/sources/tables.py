"""Reading monitoring tables.

A *database* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Readers return lazy DataFrames; projection and
filters given here reach the Parquet scan (``PushedFilters`` /
``ReadSchema`` in the plan).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.sources.store import glob_paths

HOSTS = "mon_hosts"
ITEMS = "mon_items"
APPLICATIONS = "mon_applications"
ITEMS_APPLICATIONS = "mon_items_applications"
TRIGGERS = "mon_triggers"
EVENTS = "mon_events"
PROBLEMS = "mon_problems"
SESSIONS = "mon_sessions"
HISTORY_UINT = "mon_history_uint"
HISTORY_TEXT = "mon_history_text"
MIB_NODES = "mon_mib_nodes"
TRAPS = "mon_traps"
AUDITLOG = "mon_auditlog"
AUDITLOG_DETAILS = "mon_auditlog_details"

# The ten tables that make up one monitoring database, in dump order.
DATABASE_TABLES = (
    HOSTS,
    ITEMS,
    APPLICATIONS,
    ITEMS_APPLICATIONS,
    TRIGGERS,
    EVENTS,
    PROBLEMS,
    SESSIONS,
    HISTORY_UINT,
    HISTORY_TEXT,
)
# Raw and aggregated time-series tables; everything else is configuration.
SAMPLE_TABLES = (HISTORY_UINT, HISTORY_TEXT)
RAW_NUMERIC_TABLES = (HISTORY_UINT,)
CONFIG_TABLES = tuple(t for t in DATABASE_TABLES if t not in SAMPLE_TABLES)

# Value type codes of items and the sample table holding each.
VALUE_TYPE_FLOAT, VALUE_TYPE_STR, VALUE_TYPE_LOG, VALUE_TYPE_UINT, VALUE_TYPE_TEXT = 0, 1, 2, 3, 4
SAMPLE_TABLE_VALUE_TYPE = {HISTORY_UINT: VALUE_TYPE_UINT, HISTORY_TEXT: VALUE_TYPE_TEXT}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the database at ``root``."""
    return spark.read.parquet(table_path(root, table))


def read_tables(spark: SparkSession, root: str, tables: Iterable[str] = DATABASE_TABLES) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in tables}


def scan_table(
    spark: SparkSession,
    root: str,
    table: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read ``table`` with a projection and a filter that Spark pushes into the scan."""
    df = read_table(spark, root, table)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def fleet_databases(spark: SparkSession, fleet_root: str, db_pattern: str = r"^z[0-9][0-9]$") -> list[tuple[str, str, str]]:
    """``(server, db, folder)`` of every database whose name matches, with or without rows."""
    found = []
    for folder in glob_paths(spark, f"{fleet_root.rstrip('/')}/server=*/db=*"):
        server, db = (part.split("=", 1)[1] for part in folder.split("/")[-2:])
        if re.search(db_pattern, db):
            found.append((server, db, folder))
    return found


def scan_fleet(
    spark: SparkSession,
    fleet_root: str,
    table: str,
    db_pattern: str = r"^z[0-9][0-9]$",
) -> DataFrame:
    """Read one table from every matching database on every server.

    ``fleet_root`` holds ``server=<name>/db=<name>/<table>.parquet``.  The
    glob reads all databases in one scan, so Spark lists and plans the files
    in parallel; ``server`` and ``db`` come from the path and databases whose
    name does not match ``db_pattern`` are skipped by a filter on them.
    Columns missing in some databases read as null.
    """
    paths = f"{fleet_root.rstrip('/')}/server=*/db=*/{table}.parquet"
    df = (
        spark.read.option("mergeSchema", "true")
        .option("basePath", fleet_root)
        .parquet(paths)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    df = df.withColumn("server", F.regexp_extract("_path", r"/server=([^/]+)/", 1)).withColumn(
        "db", F.regexp_extract("_path", r"/db=([^/]+)/", 1)
    )
    return df.where(F.col("db").rlike(db_pattern)).drop("_path")
