"""Backup and housekeeping runs over one database: snapshots, CSV export, nightly chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.jobs.common import NIGHTLY_SNAPSHOT_DAYS, RUN_NOW, RUN_TZ, STANDBY_SNAPSHOT_DAYS, table
from vigilo.plans import nightly
from vigilo.sources import snapshots as snap
from vigilo.sources.store import RunStore
from vigilo.sources.tables import DATABASE_TABLES, HISTORY_TEXT, table_path

DATABASE_NAME = "monitoring"


def _tables(spark: SparkSession, root: str) -> nightly.TableSet:
    return nightly.TableSet(spark, {name: table_path(root, name) for name in DATABASE_TABLES})


def _snapshot(spark: SparkSession, root: str, profile: str) -> DataFrame:
    store = RunStore(spark, f"snapshot-{profile}")
    return snap.export_snapshot(store, _tables(spark, root).frames(), store.path("backups"), profile, RUN_NOW, RUN_TZ)


def export_snapshot_config(spark: SparkSession, root: str) -> DataFrame:
    """Schema and rows of every configuration and event table; sample tables left out."""
    return _snapshot(spark, root, "config")


def export_snapshot_schema(spark: SparkSession, root: str) -> DataFrame:
    """The schema of every table, with no rows."""
    return _snapshot(spark, root, "schema")


def export_snapshot_no_raw_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every table with its rows except the raw numeric samples."""
    return _snapshot(spark, root, "no_raw_numeric")


def _manifest_sql(names, with_rows: bool) -> str:
    parts = [
        f"SELECT '{n}' AS table_name, true AS with_schema, {'count(*)' if with_rows else '0'} AS rows_written FROM {n}"
        + ("" if with_rows else " LIMIT 1")
        for n in names
    ]
    return "\nUNION ALL\n".join(parts)


_CONFIG_NAMES = [n for n in DATABASE_TABLES if n not in ("mon_history_uint", "mon_history_text")]
CONFIG_MANIFEST_SQL = _manifest_sql(_CONFIG_NAMES, True)
SCHEMA_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, true AS with_schema, 0 AS rows_written" for n in DATABASE_TABLES
)
NO_RAW_NUMERIC_MANIFEST_SQL = _manifest_sql([n for n in DATABASE_TABLES if n != "mon_history_uint"], True)


def export_csv_text(spark: SparkSession, root: str) -> DataFrame:
    """Headerless bzip2 CSV of the text samples, read back as typed rows."""
    store = RunStore(spark, "export-csv")
    source = table(spark, root, HISTORY_TEXT)
    path = snap.export_csv(store, source, store.path("csv", f"{DATABASE_NAME}.{HISTORY_TEXT}.csv"))
    return snap.read_csv_export(spark, path, source.schema)


ALL_TEXT_SAMPLES_SQL = "SELECT * FROM mon_history_text"


def run_housekeeping(spark: SparkSession, root: str) -> DataFrame:
    """The five cleanup steps with a report of rows entering and removed per step."""
    store = RunStore(spark, "housekeeping")
    return nightly.run_housekeeping(store, _tables(spark, root))


def nightly_housekeeping_backup(spark: SparkSession, root: str) -> DataFrame:
    """The nightly run; returns the cleanup step report."""
    store = RunStore(spark, "nightly")
    return nightly.nightly_housekeeping_backup(store, _tables(spark, root), RUN_NOW, RUN_TZ, NIGHTLY_SNAPSHOT_DAYS)


def nightly_backup_classic(spark: SparkSession, root: str) -> DataFrame:
    """The older nightly run; returns its step report."""
    store = RunStore(spark, "nightly-classic")
    return nightly.nightly_backup_classic(store, _tables(spark, root), RUN_NOW, RUN_TZ, NIGHTLY_SNAPSHOT_DAYS)


def standby_config_backup(spark: SparkSession, root: str) -> DataFrame:
    """A configuration snapshot taken from the tables as given; returns its manifest."""
    store = RunStore(spark, "standby")
    return nightly.standby_config_backup(store, _tables(spark, root), RUN_NOW, RUN_TZ, STANDBY_SNAPSHOT_DAYS)


_ELIGIBLE = """
  SELECT i.itemid FROM mon_items i
  WHERE i.value_type = 4 AND i.flags IN (0, 4)
    AND EXISTS (SELECT 1 FROM mon_hosts h WHERE h.hostid = i.hostid AND h.status IN (0, 1))
"""
_DISCARD = """
  SELECT itemid, clock, ns, value FROM (
    SELECT s.*, lead(value) OVER w AS next_value, lead(1) OVER w AS has_next
    FROM {src} s WHERE s.itemid IN (SELECT itemid FROM eligible)
    WINDOW w AS (PARTITION BY itemid ORDER BY clock, ns, value NULLS FIRST))
  WHERE NOT ({cond})
  UNION ALL
  SELECT * FROM {src} WHERE itemid NOT IN (SELECT itemid FROM eligible)
"""
HOUSEKEEPING_REPORT_SQL = f"""
WITH eligible AS ({_ELIGIBLE}),
text3 AS (SELECT * FROM mon_history_text t WHERE t.itemid IN (SELECT itemid FROM mon_items)),
text4 AS (SELECT * FROM text3 t WHERE NOT EXISTS (
  SELECT 1 FROM mon_items i WHERE i.itemid = t.itemid AND i.value_type = 4 AND i.flags IN (0, 4)
    AND (i.status = 1 OR i.history = '0'))),
text5 AS ({_DISCARD.format(src="text4", cond="has_next IS NOT NULL AND value IS NOT DISTINCT FROM next_value")})
SELECT 1 AS step, 'drop_orphan_events' AS name, 'mon_events' AS table_name,
       (SELECT count(*) FROM mon_events) AS rows_before,
       (SELECT count(*) FROM mon_events e WHERE
          (e.source = 3 AND e.object = 4 AND e.objectid NOT IN (SELECT itemid FROM mon_items))
          OR ((e.source, e.object) IN ((0, 0), (3, 0)) AND e.objectid NOT IN (SELECT triggerid FROM mon_triggers))) AS rows_removed
UNION ALL
SELECT 2, 'drop_orphan_samples_uint', 'mon_history_uint', (SELECT count(*) FROM mon_history_uint),
       (SELECT count(*) FROM mon_history_uint WHERE itemid NOT IN (SELECT itemid FROM mon_items))
UNION ALL
SELECT 3, 'drop_orphan_samples_text', 'mon_history_text', (SELECT count(*) FROM mon_history_text),
       (SELECT count(*) FROM mon_history_text) - (SELECT count(*) FROM text3)
UNION ALL
SELECT 4, 'purge_unkept_text_samples', 'mon_history_text', (SELECT count(*) FROM text3),
       (SELECT count(*) FROM text3) - (SELECT count(*) FROM text4)
UNION ALL
SELECT 5, 'discard_unchanged_text', 'mon_history_text', (SELECT count(*) FROM text4),
       (SELECT count(*) FROM text4) - (SELECT count(*) FROM text5)
"""

CLASSIC_REPORT_SQL = f"""
WITH eligible AS ({_ELIGIBLE}),
ev1 AS (SELECT * FROM mon_events e WHERE NOT (e.source = 3 AND e.object = 4
          AND e.objectid NOT IN (SELECT itemid FROM mon_items))),
ordered AS (
  SELECT s.*, lead(value) OVER w AS next_value, lead(1) OVER w AS has_next
  FROM mon_history_text s WHERE s.itemid IN (SELECT itemid FROM eligible)
  WINDOW w AS (PARTITION BY itemid ORDER BY clock, ns, value NULLS FIRST)),
flagged AS (SELECT DISTINCT itemid, clock FROM ordered
  WHERE has_next IS NOT NULL AND next_value IS NOT NULL AND (value IS NULL OR value = next_value OR value = 'zero'))
SELECT 1 AS step, 'orphan_item_events' AS name, 'mon_events' AS table_name,
       (SELECT count(*) FROM mon_events) AS rows_before,
       (SELECT count(*) FROM mon_events) - (SELECT count(*) FROM ev1) AS rows_removed
UNION ALL
SELECT 2, 'orphan_trigger_events', 'mon_events', (SELECT count(*) FROM ev1),
       (SELECT count(*) FROM ev1 e WHERE e.source = 0 AND e.object = 0
          AND e.objectid NOT IN (SELECT triggerid FROM mon_triggers))
UNION ALL
SELECT 3, 'discard_unchanged_text_compat', 'mon_history_text', (SELECT count(*) FROM mon_history_text),
       (SELECT count(*) FROM ordered o WHERE EXISTS (SELECT 1 FROM flagged f WHERE f.itemid = o.itemid AND f.clock = o.clock))
"""
