"""Sample conversion and latest-state jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.jobs.common import RUN_TZ, table
from vigilo.operators import samples as sm
from vigilo.sources.tables import HISTORY_TEXT, HISTORY_UINT, HOSTS, ITEMS

# The host and week that the sample-window scan reads (first week of February 2024, UTC).
WINDOW_HOSTID = 10001
WINDOW_START, WINDOW_END = 1706745600, 1707350400


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rates of unsigned samples of delta items."""
    return sm.counter_rate(table(spark, root, HISTORY_UINT), table(spark, root, ITEMS))


_RATES = """
WITH s AS (
  SELECT h.itemid, h.clock, h.ns, h.value,
         lag(h.clock) OVER w AS pclock, lag(h.ns) OVER w AS pns, lag(h.value) OVER w AS pvalue
  FROM mon_history_uint h
  WHERE h.itemid IN (SELECT itemid FROM mon_items WHERE delta = 1)
  WINDOW w AS (PARTITION BY h.itemid ORDER BY h.clock, h.ns, h.value)
), r AS (
  SELECT itemid, clock, ns,
         CAST(CAST(value AS HUGEINT) - CAST(pvalue AS HUGEINT) AS DOUBLE) * 1e9
           / CAST((clock - pclock) * 1000000000 + (ns - pns) AS DOUBLE) AS rate
  FROM s
  WHERE pclock IS NOT NULL AND (clock - pclock) * 1000000000 + (ns - pns) <> 0
    AND CAST(value AS HUGEINT) >= CAST(pvalue AS HUGEINT)
)
"""
COUNTER_RATE_SQL = _RATES + "SELECT itemid, clock, ns, rate FROM r"
COUNTER_RATE_SCALED_SQL = _RATES + """
SELECT r.itemid, r.clock, r.ns,
       r.rate * CASE WHEN i.multiplier = 1 THEN TRY_CAST(i.formula AS DOUBLE) ELSE 1.0 END AS stored
FROM r JOIN mon_items i ON i.itemid = r.itemid
"""


def scale_values(spark: SparkSession, root: str) -> DataFrame:
    """Unsigned samples multiplied by their item's custom multiplier."""
    return sm.scale_values(table(spark, root, HISTORY_UINT), table(spark, root, ITEMS))


SCALED_VALUES_SQL = """
SELECT h.itemid, h.clock, h.ns, CAST(h.value AS DOUBLE) * TRY_CAST(i.formula AS DOUBLE) AS scaled
FROM mon_history_uint h JOIN mon_items i ON i.itemid = h.itemid
WHERE i.multiplier = 1
"""


def counter_rate_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Stored values of delta items: the rate, then the custom multiplier."""
    return sm.counter_rate_scaled(table(spark, root, HISTORY_UINT), table(spark, root, ITEMS))


def traffic_report_monthly(spark: SparkSession, root: str) -> DataFrame:
    """95th percentile and peak rate of every counter item in each month, for capacity planning and billing."""
    return sm.traffic_report(*(table(spark, root, name) for name in (HISTORY_UINT, ITEMS, HOSTS)), RUN_TZ)


TRAFFIC_REPORT_SQL = f"""
WITH stored AS ({COUNTER_RATE_SCALED_SQL}),
months AS (
  SELECT itemid, strftime(to_timestamp(clock) AT TIME ZONE '{RUN_TZ}', '%Y-%m') AS month, stored
  FROM stored WHERE stored IS NOT NULL),
report AS (
  SELECT itemid, month, count(*) AS rates, quantile_disc(stored, 0.95::DECIMAL(3, 2)) AS p95, max(stored) AS peak
  FROM months GROUP BY itemid, month)
SELECT r.itemid, r.month, h.host, i.name AS item_name, r.rates, r.p95, r.peak
FROM report r JOIN mon_items i ON i.itemid = r.itemid LEFT JOIN mon_hosts h ON h.hostid = i.hostid
"""


def hourly_trends_uint(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, minimum, average and maximum of every item's unsigned samples."""
    return sm.hourly_trends(table(spark, root, HISTORY_UINT))


HOURLY_TRENDS_SQL = """
SELECT itemid, clock - clock % 3600 AS clock, count(*) AS num,
       min(value) AS value_min,
       CAST(sum(CAST(value AS HUGEINT)) // count(*) AS DECIMAL(20, 0)) AS value_avg,
       max(value) AS value_max
FROM mon_history_uint GROUP BY itemid, clock - clock % 3600
"""


def scan_samples_window(spark: SparkSession, root: str) -> DataFrame:
    """One host's unsigned samples for one week, reading only the needed columns."""
    return sm.scan_item_window(
        table(spark, root, HISTORY_UINT), table(spark, root, ITEMS), WINDOW_HOSTID, WINDOW_START, WINDOW_END
    )


SAMPLES_WINDOW_SQL = """
SELECT h.itemid, h.clock, h.value FROM mon_history_uint h
WHERE h.clock >= 1706745600 AND h.clock < 1707350400
  AND h.itemid IN (SELECT itemid FROM mon_items WHERE hostid = 10001)
"""


def latest_value_text(spark: SparkSession, root: str) -> DataFrame:
    """Newest text sample of every item with text samples."""
    return sm.latest_value(table(spark, root, HISTORY_TEXT))


def latest_value_uint(spark: SparkSession, root: str) -> DataFrame:
    """Newest unsigned sample of every item with unsigned samples."""
    return sm.latest_value(table(spark, root, HISTORY_UINT))


LATEST_TEXT_SQL = """
SELECT itemid, clock, ns, value FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY clock DESC, ns DESC, value DESC NULLS LAST) AS rn
  FROM mon_history_text) WHERE rn = 1
"""
LATEST_UINT_SQL = """
SELECT itemid, clock, ns, value FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY clock DESC, ns DESC, value DESC) AS rn
  FROM mon_history_uint) WHERE rn = 1
"""
