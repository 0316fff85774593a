"""Partition, retention and compaction jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.jobs.common import (
    COMPACT_MIN_AGE,
    EVENTS_KEEP_MONTHS,
    HISTORY_KEEP_DAYS,
    RUN_NOW,
    RUN_TZ,
    table,
    write_and_read,
)
from vigilo.operators import housekeeping as hk
from vigilo.operators import retention as rt
from vigilo.sources.store import RunStore, path_exists
from vigilo.sources.tables import (
    CONFIG_TABLES,
    EVENTS,
    HISTORY_TEXT,
    HISTORY_UINT,
    ITEMS,
    SESSIONS,
    table_path,
)

log = logging.getLogger(__name__)


def _partitioned(spark: SparkSession, root: str, name: str, period: str, store: RunStore) -> DataFrame:
    source = table(spark, root, name)
    path = rt.write_partitioned(store, source, store.path("db", f"{name}.parquet"), period, RUN_TZ)
    back = spark.read.parquet(path)
    part, bound = rt.partition_columns(F.col("clock"), period, RUN_TZ)
    return back.withColumn("bound", bound).select(*source.columns, "part", "bound")


def assign_partition_daily(spark: SparkSession, root: str) -> DataFrame:
    """Unsigned samples written as local-day partitions, with name and bound per row."""
    return _partitioned(spark, root, HISTORY_UINT, "day", RunStore(spark, "partition-daily"))


def assign_partition_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Text samples written as local-week partitions (weeks start on Monday)."""
    return _partitioned(spark, root, HISTORY_TEXT, "week", RunStore(spark, "partition-weekly"))


def assign_partition_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Events written as local-month partitions, placed by their own clock."""
    return _partitioned(spark, root, EVENTS, "month", RunStore(spark, "partition-monthly"))


_LOCAL_DATE = "CAST(timezone('Europe/Riga', to_timestamp(clock)) AS DATE)"
_NEXT_MIDNIGHT = "epoch(timezone('Europe/Riga', CAST({d} AS TIMESTAMP)))::BIGINT"

DAILY_PARTITIONS_SQL = f"""
SELECT *, 'p' || strftime({_LOCAL_DATE}, '%Y_%m_%d') AS part,
       {_NEXT_MIDNIGHT.format(d=_LOCAL_DATE + " + INTERVAL 1 DAY")} AS bound
FROM mon_history_uint
"""
_MONDAY = f"({_LOCAL_DATE} - CAST(isodow({_LOCAL_DATE}) - 1 AS INTEGER))"
WEEKLY_PARTITIONS_SQL = f"""
SELECT *, 'p' || strftime({_MONDAY}, '%Y_%m') || '_w' || lpad(CAST((dayofyear({_MONDAY}) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS part,
       {_NEXT_MIDNIGHT.format(d=_MONDAY + " + INTERVAL 7 DAY")} AS bound
FROM mon_history_text
"""
_MONTH = f"date_trunc('month', {_LOCAL_DATE})"
MONTHLY_PARTITIONS_SQL = f"""
SELECT *, 'p' || strftime({_MONTH}, '%Y_%m') AS part,
       {_NEXT_MIDNIGHT.format(d=_MONTH + " + INTERVAL 1 MONTH")} AS bound
FROM mon_events
"""


def partition_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Daily partitions of both sample tables with exact row counts.

    The partition of each row follows from its clock, so the catalogue is
    one map-side-combined count per table and day, without rewriting the
    tables first.
    """
    frames = [rt.partition_catalog(table(spark, root, name).select("clock"), name, "day", RUN_TZ) for name in (HISTORY_UINT, HISTORY_TEXT)]
    return frames[0].unionByName(frames[1])


def approx_partition_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The same catalogue with counts as estimates; reads the clock column only and writes nothing."""
    exact = partition_catalog(spark, root)
    return exact.select("table_name", "partition_name", "partition_description", F.col("table_rows").cast("double").alias("table_rows_estimate"))


PARTITION_CATALOG_SQL = f"""
SELECT table_name, 'p' || strftime(d, '%Y_%m_%d') AS partition_name,
       {_NEXT_MIDNIGHT.format(d="d + INTERVAL 1 DAY")} AS partition_description,
       count(*) AS table_rows
FROM (
  SELECT 'mon_history_uint' AS table_name, {_LOCAL_DATE} AS d FROM mon_history_uint
  UNION ALL
  SELECT 'mon_history_text', {_LOCAL_DATE} FROM mon_history_text
) GROUP BY table_name, d
"""


def apply_retention_daily(spark: SparkSession, root: str) -> DataFrame:
    """Unsigned samples of the daily partitions inside the 90-day retention."""
    store = RunStore(spark, "retention-daily")
    path = rt.write_partitioned(store, table(spark, root, HISTORY_UINT), store.path("db", f"{HISTORY_UINT}.parquet"), "day", RUN_TZ)
    rt.drop_expired_partitions(store, path, "day", HISTORY_KEEP_DAYS, RUN_NOW, RUN_TZ)
    kept = rt.apply_retention(spark.read.parquet(path), "day", HISTORY_KEEP_DAYS, RUN_NOW, RUN_TZ)
    return kept.select("itemid", "clock", "ns", "value")


RETAINED_UINT_SQL = "SELECT * FROM mon_history_uint WHERE clock >= 1704146400"


def apply_retention_monthly_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of the monthly partitions inside the 12-month retention."""
    store = RunStore(spark, "retention-monthly")
    events = table(spark, root, EVENTS)
    path = rt.write_partitioned(store, events, store.path("db", f"{EVENTS}.parquet"), "month", RUN_TZ)
    rt.drop_expired_partitions(store, path, "month", EVENTS_KEEP_MONTHS, RUN_NOW, RUN_TZ)
    kept = rt.apply_retention(spark.read.parquet(path), "month", EVENTS_KEEP_MONTHS, RUN_NOW, RUN_TZ)
    return kept.select(*events.columns)


RETAINED_EVENTS_SQL = "SELECT * FROM mon_events WHERE clock >= 1680296400"


def expire_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Write back the sessions accessed within one calendar month before now."""
    store = RunStore(spark, "expire-sessions")
    kept = rt.expire_sessions(table(spark, root, SESSIONS), RUN_NOW, RUN_TZ)
    return write_and_read(store, kept, "db", f"{SESSIONS}.parquet")


LIVE_SESSIONS_SQL = "SELECT * FROM mon_sessions WHERE lastaccess >= 1709298000"


def compact_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Daily unsigned partitions older than ten days rewritten without samples of deleted items."""
    store = RunStore(spark, "compact-partitions")
    source = table(spark, root, HISTORY_UINT)
    path = rt.write_partitioned(store, source, store.path("db", f"{HISTORY_UINT}.parquet"), "day", RUN_TZ)
    rewritten = rt.compact_partitions(store, path, RUN_NOW, RUN_TZ, COMPACT_MIN_AGE, items=table(spark, root, ITEMS))
    log.info("compacted %d partitions", len(rewritten))
    return spark.read.parquet(path).select(*source.columns)


COMPACTED_UINT_SQL = f"""
SELECT s.* FROM mon_history_uint s
WHERE {_NEXT_MIDNIGHT.format(d=_LOCAL_DATE + " + INTERVAL 1 DAY")} >= 1711108800
   OR EXISTS (SELECT 1 FROM mon_items i WHERE i.itemid = s.itemid)
"""


def compact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the configuration and event tables into fewer files, most fragmented first."""
    store = RunStore(spark, "compact-tables")
    tables = {name: table_path(root, name) for name in CONFIG_TABLES}
    return rt.compact_tables(store, tables, store.path("db"))


def partition_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """The partition run: daily sample partitions, expired ones dropped, old sessions deleted.

    Returns the partition catalogue after the run.  The database holds no
    audit tables, so the orphan audit-detail step has nothing to do.
    """
    store = RunStore(spark, "partition-maintenance")
    frames = []
    for name in (HISTORY_UINT, HISTORY_TEXT):
        path = rt.write_partitioned(store, table(spark, root, name), store.path("db", f"{name}.parquet"), "day", RUN_TZ)
        for part in rt.drop_expired_partitions(store, path, "day", HISTORY_KEEP_DAYS, RUN_NOW, RUN_TZ):
            log.info("partition maintenance dropped %s.%s", name, part)
        frames.append(rt.partition_catalog(spark.read.parquet(path).select("part"), name, "day", RUN_TZ))
    sessions = rt.expire_sessions(table(spark, root, SESSIONS), RUN_NOW, RUN_TZ)
    store.write(sessions, store.path("db", f"{SESSIONS}.parquet"))
    audit = [t for t in ("auditlog", "auditlog_details") if path_exists(spark, table_path(root, t))]
    if len(audit) == 2:
        details = hk.drop_orphan_audit_details(table(spark, root, "auditlog_details"), table(spark, root, "auditlog"))
        store.write(details, store.path("db", "auditlog_details.parquet"))
    return frames[0].unionByName(frames[1])


PARTITIONS_AFTER_MAINTENANCE_SQL = f"SELECT * FROM ({PARTITION_CATALOG_SQL}) WHERE partition_description > 1704146400"
