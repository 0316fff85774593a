"""Partition, retention and sample jobs against plain SQL, plus calendar edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, database, duck
from vigilo.functions.calendar import months_before, partition_columns, partition_label, retention_cutoff
from vigilo.jobs import retention, samples

CASES = [
    (retention.assign_partition_daily, retention.DAILY_PARTITIONS_SQL),
    (retention.assign_partition_weekly, retention.WEEKLY_PARTITIONS_SQL),
    (retention.assign_partition_monthly, retention.MONTHLY_PARTITIONS_SQL),
    (retention.partition_catalog, retention.PARTITION_CATALOG_SQL),
    (retention.apply_retention_daily, retention.RETAINED_UINT_SQL),
    (retention.apply_retention_monthly_events, retention.RETAINED_EVENTS_SQL),
    (retention.expire_sessions, retention.LIVE_SESSIONS_SQL),
    (retention.compact_partitions, retention.COMPACTED_UINT_SQL),
    (retention.partition_maintenance, retention.PARTITIONS_AFTER_MAINTENANCE_SQL),
    (samples.counter_rate, samples.COUNTER_RATE_SQL),
    (samples.counter_rate_scaled, samples.COUNTER_RATE_SCALED_SQL),
    (samples.scale_values, samples.SCALED_VALUES_SQL),
    (samples.traffic_report_monthly, samples.TRAFFIC_REPORT_SQL),
    (samples.hourly_trends_uint, samples.HOURLY_TRENDS_SQL),
    (samples.scan_samples_window, samples.SAMPLES_WINDOW_SQL),
    (samples.latest_value_text, samples.LATEST_TEXT_SQL),
    (samples.latest_value_uint, samples.LATEST_UINT_SQL),
]


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, db, job, sql):
    root = database(db)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_approx_catalog_is_within_bounds(spark):
    root = database("sf0.01")
    exact = {(r.table_name, r.partition_name): r.table_rows for r in retention.partition_catalog(spark, root).collect()}
    approx = retention.approx_partition_catalog(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n = exact[(r.table_name, r.partition_name)]
        assert abs(r.table_rows_estimate - n) <= (0 if n < 1000 else 0.05 * n)


def test_calendar_examples():
    assert partition_label(1705269600, "day", "Europe/Riga") == ("p2024_01_15", 1705356000)
    assert partition_label(1704067200, "week", "Europe/Riga")[0] == "p2024_01_w01"
    assert partition_label(1705312800, "week", "Europe/Riga")[0] == "p2024_01_w03"
    assert partition_label(1704067200, "month", "Europe/Riga") == ("p2024_01", 1706738400)
    assert retention_cutoff(1711972800, "day", 90, "Europe/Riga") == 1704146400
    assert retention_cutoff(1711972800, "month", 12, "Europe/Riga") == 1680296400
    assert months_before(1711972800, 1, "Europe/Riga") == 1709298000


def test_spark_calendar_matches_python_across_dst(spark):
    clocks = list(range(1711846800 - 7200, 1711846800 + 90000, 1800)) + [1698537600 + k * 3600 for k in range(-30, 30)]
    df = spark.createDataFrame([(c,) for c in clocks], "clock long")
    for period in ("day", "week", "month"):
        part, bound = partition_columns(F.col("clock"), period, "Europe/Riga")
        got = {(r.clock, r.part, r.bound) for r in df.select("clock", part.alias("part"), bound.alias("bound")).collect()}
        want = {(c, *partition_label(c, period, "Europe/Riga")) for c in clocks}
        assert got == want
        assert all(c < b and b - c <= (90000 if period == "day" else 32 * 86400) for c, _, b in got)
