"""Housekeeping jobs: orphan cleanup, retention purges and repeat discarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.jobs.common import RUN_TZ, table, write_and_read
from vigilo.operators import housekeeping as hk
from vigilo.plans import incremental
from vigilo.sources.store import RunStore
from vigilo.sources.tables import (
    AUDITLOG,
    AUDITLOG_DETAILS,
    EVENTS,
    HISTORY_TEXT,
    HISTORY_UINT,
    HOSTS,
    ITEMS,
    TRIGGERS,
    VALUE_TYPE_TEXT,
)

SAMPLE_COLUMNS = ("itemid", "clock", "ns", "value")
# Days decided by one Spark job in the day-by-day repeat discarding.
INCREMENTAL_DAYS_PER_JOB = 7


def select_items(spark: SparkSession, root: str) -> DataFrame:
    """Text items that the repeat cleanup may touch."""
    items = hk.select_items(table(spark, root, ITEMS), table(spark, root, HOSTS), VALUE_TYPE_TEXT)
    return items.select("itemid", "hostid", "name", "key_")


ELIGIBLE_TEXT_ITEMS_SQL = """
SELECT i.itemid, i.hostid, i.name, i.key_
FROM mon_items i
WHERE i.value_type = 4 AND i.flags IN (0, 4)
  AND EXISTS (SELECT 1 FROM mon_hosts h WHERE h.hostid = i.hostid AND h.status IN (0, 1))
"""


def _cleaned_events(spark: SparkSession, root: str, removed: bool) -> DataFrame:
    return hk.drop_orphan_events(
        table(spark, root, EVENTS), table(spark, root, ITEMS), table(spark, root, TRIGGERS), removed=removed
    )


def drop_orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Write back the events whose item or trigger still exists."""
    store = RunStore(spark, "drop-orphan-events")
    return write_and_read(store, _cleaned_events(spark, root, False), "db", f"{EVENTS}.parquet")


def orphan_events_removed(spark: SparkSession, root: str) -> DataFrame:
    """Preview: the events the orphan cleanup deletes."""
    return _cleaned_events(spark, root, True)


_ORPHAN_EVENT_RULE = """
  ((e.source = 3 AND e.object = 4
    AND NOT EXISTS (SELECT 1 FROM mon_items i WHERE i.itemid = e.objectid))
   OR ((e.source, e.object) IN ((0, 0), (3, 0))
    AND NOT EXISTS (SELECT 1 FROM mon_triggers t WHERE t.triggerid = e.objectid)))
"""
EVENTS_WITHOUT_ORPHANS_SQL = f"SELECT e.* FROM mon_events e WHERE NOT {_ORPHAN_EVENT_RULE}"
ORPHAN_EVENTS_SQL = f"SELECT e.* FROM mon_events e WHERE {_ORPHAN_EVENT_RULE}"


def drop_orphan_samples_uint(spark: SparkSession, root: str) -> DataFrame:
    """Write back the unsigned samples whose item still exists."""
    store = RunStore(spark, "drop-orphan-samples-uint")
    kept = hk.drop_orphan_samples(table(spark, root, HISTORY_UINT), table(spark, root, ITEMS))
    return write_and_read(store, kept, "db", f"{HISTORY_UINT}.parquet")


def drop_orphan_samples_text(spark: SparkSession, root: str) -> DataFrame:
    """Write back the text samples whose item still exists."""
    store = RunStore(spark, "drop-orphan-samples-text")
    kept = hk.drop_orphan_samples(table(spark, root, HISTORY_TEXT), table(spark, root, ITEMS))
    return write_and_read(store, kept, "db", f"{HISTORY_TEXT}.parquet")


UINT_SAMPLES_OF_ITEMS_SQL = """
SELECT s.* FROM mon_history_uint s WHERE EXISTS (SELECT 1 FROM mon_items i WHERE i.itemid = s.itemid)
"""
TEXT_SAMPLES_OF_ITEMS_SQL = """
SELECT s.* FROM mon_history_text s WHERE EXISTS (SELECT 1 FROM mon_items i WHERE i.itemid = s.itemid)
"""


def purge_unkept_text_samples(spark: SparkSession, root: str) -> DataFrame:
    """Write back the text samples of items that are enabled and keep history."""
    store = RunStore(spark, "purge-unkept-text")
    kept = hk.purge_unkept_samples(table(spark, root, HISTORY_TEXT), table(spark, root, ITEMS), VALUE_TYPE_TEXT)
    return write_and_read(store, kept, "db", f"{HISTORY_TEXT}.parquet")


KEPT_TEXT_SAMPLES_SQL = """
SELECT s.* FROM mon_history_text s
WHERE NOT EXISTS (
  SELECT 1 FROM mon_items i
  WHERE i.itemid = s.itemid AND i.value_type = 4 AND i.flags IN (0, 4)
    AND (i.status = 1 OR i.history = '0'))
"""


def _discarded(spark: SparkSession, root: str, compat: bool) -> DataFrame:
    eligible = hk.select_items(table(spark, root, ITEMS), table(spark, root, HOSTS), VALUE_TYPE_TEXT)
    return hk.discard_unchanged(table(spark, root, HISTORY_TEXT), eligible, compat=compat)


def discard_unchanged_text(spark: SparkSession, root: str) -> DataFrame:
    """Write back the text samples left once unchanged repeats are discarded."""
    store = RunStore(spark, "discard-unchanged-text")
    return write_and_read(store, _discarded(spark, root, False), "db", f"{HISTORY_TEXT}.parquet")


def discard_unchanged_text_compat(spark: SparkSession, root: str) -> DataFrame:
    """The original repeat rule, with its ``'zero'`` sentinel and per-second deletion."""
    return _discarded(spark, root, True)


_ELIGIBLE_IDS = """
  SELECT i.itemid FROM mon_items i
  WHERE i.value_type = 4 AND i.flags IN (0, 4)
    AND EXISTS (SELECT 1 FROM mon_hosts h WHERE h.hostid = i.hostid AND h.status IN (0, 1))
"""
TEXT_SAMPLES_WITHOUT_REPEATS_SQL = f"""
WITH ordered AS (
  SELECT s.*,
         lead(value) OVER w AS next_value,
         lead(1) OVER w AS has_next
  FROM mon_history_text s
  WHERE s.itemid IN ({_ELIGIBLE_IDS})
  WINDOW w AS (PARTITION BY itemid ORDER BY clock, ns, value NULLS FIRST)
)
SELECT itemid, clock, ns, value FROM ordered
WHERE NOT (has_next IS NOT NULL AND value IS NOT DISTINCT FROM next_value)
UNION ALL
SELECT * FROM mon_history_text WHERE itemid NOT IN ({_ELIGIBLE_IDS})
"""

TEXT_SAMPLES_WITHOUT_REPEATS_COMPAT_SQL = f"""
WITH ordered AS (
  SELECT s.*,
         lead(value) OVER w AS next_value,
         lead(1) OVER w AS has_next
  FROM mon_history_text s
  WHERE s.itemid IN ({_ELIGIBLE_IDS})
  WINDOW w AS (PARTITION BY itemid ORDER BY clock, ns, value NULLS FIRST)
), flagged AS (
  SELECT DISTINCT itemid, clock FROM ordered
  WHERE has_next IS NOT NULL AND next_value IS NOT NULL
    AND (value IS NULL OR value = next_value OR value = 'zero')
)
SELECT o.itemid, o.clock, o.ns, o.value FROM ordered o
WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.itemid = o.itemid AND f.clock = o.clock)
UNION ALL
SELECT * FROM mon_history_text WHERE itemid NOT IN ({_ELIGIBLE_IDS})
"""


def discard_unchanged_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The repeat rule applied one local day at a time, with resumable progress."""
    store = RunStore(spark, "discard-incremental")
    text = table(spark, root, HISTORY_TEXT)
    eligible = hk.select_items(table(spark, root, ITEMS), table(spark, root, HOSTS), VALUE_TYPE_TEXT)
    incremental.discard_unchanged_incremental(store, text, eligible, RUN_TZ, days_per_job=INCREMENTAL_DAYS_PER_JOB)
    return incremental.incremental_result(store, text.columns)


def orphan_samples_removed_uint(spark: SparkSession, root: str) -> DataFrame:
    """Preview: the unsigned samples the orphan cleanup deletes (their item no longer exists)."""
    return hk.drop_orphan_samples(table(spark, root, HISTORY_UINT), table(spark, root, ITEMS), removed=True)


ORPHAN_UINT_SAMPLES_SQL = """
SELECT s.* FROM mon_history_uint s WHERE NOT EXISTS (SELECT 1 FROM mon_items i WHERE i.itemid = s.itemid)
"""


def repeats_discarded_text(spark: SparkSession, root: str) -> DataFrame:
    """Preview: the text samples the repeat cleanup deletes."""
    eligible = hk.select_items(table(spark, root, ITEMS), table(spark, root, HOSTS), VALUE_TYPE_TEXT)
    return hk.discard_unchanged(table(spark, root, HISTORY_TEXT), eligible, removed=True)


REPEATS_DISCARDED_TEXT_SQL = f"""
SELECT itemid, clock, ns, value FROM (
  SELECT s.*, lead(value) OVER w AS next_value, lead(1) OVER w AS has_next
  FROM mon_history_text s
  WHERE s.itemid IN ({_ELIGIBLE_IDS})
  WINDOW w AS (PARTITION BY itemid ORDER BY clock, ns, value NULLS FIRST))
WHERE has_next IS NOT NULL AND value IS NOT DISTINCT FROM next_value
"""


def drop_orphan_audit_details(spark: SparkSession, root: str) -> DataFrame:
    """Audit details written back without those whose audit entry is gone."""
    kept = hk.drop_orphan_audit_details(table(spark, root, AUDITLOG_DETAILS), table(spark, root, AUDITLOG))
    return write_and_read(RunStore(spark, "audit-details"), kept, "db", f"{AUDITLOG_DETAILS}.parquet")


AUDIT_DETAILS_OF_ENTRIES_SQL = "SELECT * FROM mon_auditlog_details WHERE auditid IN (SELECT auditid FROM mon_auditlog)"
