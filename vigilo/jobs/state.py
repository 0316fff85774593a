"""State queries and updates: tagged items, restore scripts, problems, hosts, SLA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.jobs.common import RUN_NOW, table, write_and_read
from vigilo.operators import state as st
from vigilo.sources.documents import write_documents
from vigilo.sources.store import RunStore
from vigilo.sources.tables import (
    APPLICATIONS,
    EVENTS,
    HISTORY_TEXT,
    HISTORY_UINT,
    HOSTS,
    ITEMS,
    ITEMS_APPLICATIONS,
    PROBLEMS,
)

# Problems picked for bulk closing: open ones up to 2024-03-01 00:00 UTC, five per trigger.
CLOSE_TIME_TILL = 1709251200
CLOSE_LIMIT = 5
# SLA report: 13 weeks from Monday 2024-01-01 00:00 UTC.
SLA_FIRST, SLA_PERIOD, SLA_PERIODS = 1704067200, 604800, 13


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    return st.tagged_items(
        table(spark, root, ITEMS),
        table(spark, root, HOSTS),
        table(spark, root, ITEMS_APPLICATIONS),
        table(spark, root, APPLICATIONS),
    )


def tagged_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of the disaster-recovery application with their host and item names."""
    return _tagged(spark, root)


_TAGGED = """
SELECT i.itemid, i.hostid, h.host, i.name AS item_name, i.value_type
FROM mon_items i JOIN mon_hosts h ON h.hostid = i.hostid
WHERE i.status = 0 AND i.flags IN (0, 4) AND h.status = 0
  AND EXISTS (SELECT 1 FROM mon_items_applications ia JOIN mon_applications a ON a.applicationid = ia.applicationid
              WHERE ia.itemid = i.itemid AND a.name = 'DR')
"""
TAGGED_ITEMS_SQL = _TAGGED


def tagged_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct technical names of hosts with a disaster-recovery item."""
    return st.tagged_hosts(_tagged(spark, root))


TAGGED_HOSTS_SQL = f"SELECT DISTINCT host FROM ({_TAGGED})"


def build_restore_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Write ``<host>/restore.sh`` for each tagged host and return ``(host, script)``."""
    store = RunStore(spark, "restore-scripts")
    docs = st.restore_scripts(_tagged(spark, root), table(spark, root, HISTORY_TEXT))
    saved = write_and_read(store, docs, "restore", "hosts.parquet")
    write_documents(store, saved, store.path("restore", "scripts"), "host", "script", "restore.sh")
    return saved


RESTORE_SCRIPTS_SQL = f"""
WITH t AS ({_TAGGED}),
latest AS (
  SELECT itemid, value FROM (
    SELECT s.itemid, s.value,
           row_number() OVER (PARTITION BY s.itemid ORDER BY s.clock DESC, s.ns DESC, s.value DESC NULLS LAST) AS rn
    FROM mon_history_text s WHERE s.itemid IN (SELECT itemid FROM t)) WHERE rn = 1
), pieces AS (
  SELECT t.host, t.itemid,
         '# ' || t.item_name || chr(10)
           || CASE WHEN l.itemid IS NULL THEN '' ELSE coalesce(l.value, 'NULL') || chr(10) END
           || chr(10) AS piece
  FROM t LEFT JOIN latest l ON l.itemid = t.itemid
)
SELECT host, '#!/bin/bash' || chr(10) || chr(10) || string_agg(piece, '' ORDER BY itemid) AS script
FROM pieces GROUP BY host
"""


def config_file_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each version of a disaster-recovery file appeared, and how many lines it changed."""
    return st.config_file_changes(_tagged(spark, root), table(spark, root, HISTORY_TEXT))


CONFIG_FILE_CHANGES_SQL = f"""
WITH t AS ({_TAGGED}),
versions AS (
  SELECT s.*, lag(value) OVER w AS before, row_number() OVER w AS rn
  FROM mon_history_text s WHERE s.itemid IN (SELECT itemid FROM t)
  WINDOW w AS (PARTITION BY itemid ORDER BY clock, ns, value NULLS FIRST)),
changes AS (SELECT *, row_number() OVER () AS id FROM versions WHERE rn = 1 OR value IS DISTINCT FROM before),
lines AS (
  SELECT id, unnest(string_split(regexp_replace(value, '\n$', ''), chr(10))) AS line, 1 AS n FROM changes WHERE value <> ''
  UNION ALL
  SELECT id, unnest(string_split(regexp_replace(before, '\n$', ''), chr(10))), -1 FROM changes WHERE before <> '' AND rn > 1),
moved AS (SELECT id, line, sum(n) AS n FROM lines GROUP BY id, line),
counts AS (SELECT id, sum(greatest(n, 0)) AS added, sum(greatest(-n, 0)) AS removed FROM moved GROUP BY id)
SELECT c.itemid, t.host, t.item_name, c.clock, c.ns, coalesce(added, 0) AS lines_added, coalesce(removed, 0) AS lines_removed
FROM changes c JOIN t ON t.itemid = c.itemid LEFT JOIN counts USING (id)
"""


def drop_unreachable_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Remove unreachable monitored hosts with their items, links, samples and item events."""
    store = RunStore(spark, "drop-unreachable-hosts")
    names = {
        "hosts": HOSTS,
        "items": ITEMS,
        "applications": APPLICATIONS,
        "items_applications": ITEMS_APPLICATIONS,
        "events": EVENTS,
        HISTORY_UINT: HISTORY_UINT,
        HISTORY_TEXT: HISTORY_TEXT,
    }
    cleaned = st.drop_unreachable_hosts({k: table(spark, root, v) for k, v in names.items()})
    for key, name in names.items():
        if key != "hosts":
            store.write(cleaned[key], store.path("db", f"{name}.parquet"))
    return write_and_read(store, cleaned["hosts"], "db", f"{HOSTS}.parquet")


REMAINING_HOSTS_SQL = "SELECT * FROM mon_hosts WHERE NOT (available = 2 AND status = 0)"


def select_problems(spark: SparkSession, root: str) -> DataFrame:
    """The five oldest open problems of each trigger up to 2024-03-01."""
    return st.select_problems(table(spark, root, PROBLEMS), CLOSE_TIME_TILL, CLOSE_LIMIT)


SELECTED_PROBLEMS_SQL = """
SELECT eventid, objectid, clock, name, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY objectid ORDER BY eventid) AS rank
  FROM mon_problems
  WHERE source = 0 AND object = 0 AND r_eventid IS NULL AND clock <= 1709251200)
WHERE rank <= 5
"""


def close_problems(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledge and close the selected problems; returns the acknowledgements."""
    store = RunStore(spark, "close-problems")
    problems = table(spark, root, PROBLEMS)
    selected = write_and_read(store, st.select_problems(problems, CLOSE_TIME_TILL, CLOSE_LIMIT), "preview.parquet")
    acks = write_and_read(store, st.acknowledgements(selected, RUN_NOW), "db", "acknowledges.parquet")
    store.write(st.close_problems(problems, selected, RUN_NOW), store.path("db", f"{PROBLEMS}.parquet"))
    return acks


ACKNOWLEDGEMENTS_SQL = f"""
SELECT eventid, 1 AS action, 'Problem resolved.' AS message, {RUN_NOW} AS clock
FROM ({SELECTED_PROBLEMS_SQL})
"""


def repair_problems(spark: SparkSession, root: str) -> DataFrame:
    """Close problems whose recovery was missed and add open ones that are missing, as the event log tells.

    What will change is written first, then the repaired table.
    """
    store = RunStore(spark, "repair-problems")
    problems = table(spark, root, PROBLEMS)
    repairs = write_and_read(store, st.problem_repairs(problems, table(spark, root, EVENTS)), "preview.parquet")
    rows = write_and_read(store, st.repair_problems(problems, repairs), "labelled.parquet")
    store.write(rows.drop("action"), store.path("db", f"{PROBLEMS}.parquet"))
    return rows.select("eventid", "source", "object", "objectid", "clock", "ns", "r_eventid", "r_clock", "r_ns", "action")


REPAIRED_PROBLEMS_SQL = """
WITH log AS (
  SELECT * FROM mon_events WHERE (source, object) IN ((0, 0), (3, 0), (3, 4), (3, 5))
), ends AS (
  SELECT p.eventid, min(r.eventid) AS ended_by
  FROM log p LEFT JOIN log r ON r.value = 0 AND r.source = p.source AND r.object = p.object
                            AND r.objectid = p.objectid AND r.eventid > p.eventid
  WHERE p.value = 1 GROUP BY p.eventid
), recoveries AS (
  SELECT ends.eventid, r.eventid AS r_eventid, r.clock AS r_clock, r.ns AS r_ns
  FROM ends JOIN mon_events r ON r.eventid = ends.ended_by
)
SELECT p.eventid, p.source, p.object, p.objectid, p.clock, p.ns,
       CASE WHEN n.eventid IS NULL THEN p.r_eventid ELSE n.r_eventid END AS r_eventid,
       CASE WHEN n.eventid IS NULL THEN p.r_clock ELSE n.r_clock END AS r_clock,
       CASE WHEN n.eventid IS NULL THEN p.r_ns ELSE n.r_ns END AS r_ns,
       CASE WHEN n.eventid IS NOT NULL AND (n.r_eventid IS DISTINCT FROM p.r_eventid OR n.r_clock IS DISTINCT FROM p.r_clock
                                            OR n.r_ns IS DISTINCT FROM p.r_ns) THEN 'closed' ELSE 'kept' END AS action
FROM mon_problems p LEFT JOIN recoveries n ON n.eventid = p.eventid
UNION ALL
SELECT e.eventid, e.source, e.object, e.objectid, e.clock, e.ns, NULL, NULL, NULL, 'added'
FROM mon_events e JOIN ends ON ends.eventid = e.eventid
WHERE ends.ended_by IS NULL AND e.eventid NOT IN (SELECT eventid FROM mon_problems)
"""


def service_sla(spark: SparkSession, root: str) -> DataFrame:
    """Weekly availability of every trigger-backed service from its problems."""
    alarms = st.problem_alarms(table(spark, root, PROBLEMS))
    return st.service_sla(alarms, SLA_FIRST, SLA_PERIOD, SLA_PERIODS)


SERVICE_SLA_SQL = """
WITH alarms AS (
  SELECT objectid AS serviceid, clock, 1 AS value FROM mon_problems WHERE source = 0 AND object = 0
  UNION ALL
  SELECT objectid, r_clock, 0 FROM mon_problems WHERE source = 0 AND object = 0 AND r_clock IS NOT NULL
), spans AS (
  SELECT serviceid, clock AS s, lead(clock) OVER (PARTITION BY serviceid ORDER BY clock, value) AS e, value
  FROM alarms
), periods AS (
  SELECT 1704067200 + 604800 * k AS period_from, 1704067200 + 604800 * (k + 1) AS period_to FROM range(13) t(k)
), grid AS (
  SELECT serviceid, period_from, period_to FROM (SELECT DISTINCT serviceid FROM alarms), periods
), busy AS (
  SELECT g.serviceid, g.period_from,
         sum(greatest(0, least(coalesce(sp.e, 9223372036854775807), g.period_to) - greatest(sp.s, g.period_from))) AS t
  FROM grid g JOIN spans sp ON sp.serviceid = g.serviceid AND sp.value = 1
  GROUP BY g.serviceid, g.period_from
)
SELECT g.serviceid, g.period_from, g.period_to,
       (g.period_to - g.period_from) - coalesce(b.t, 0) AS ok_time,
       coalesce(b.t, 0) AS problem_time,
       100.0 * ((g.period_to - g.period_from) - coalesce(b.t, 0)) / (g.period_to - g.period_from) AS sla
FROM grid g LEFT JOIN busy b ON b.serviceid = g.serviceid AND b.period_from = g.period_from
"""
