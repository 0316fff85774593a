"""Shared settings of the scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.sources.store import RunStore
from vigilo.sources.tables import read_table

# Instant of the scheduled run (2024-04-01 12:00:00 UTC) and the server's zone.
RUN_NOW = 1711972800
RUN_TZ = "Europe/Riga"
# Days a raw sample partition is kept; months a monthly event partition is kept.
HISTORY_KEEP_DAYS = 90
EVENTS_KEEP_MONTHS = 12
# Age in seconds after which a daily partition is compacted.
COMPACT_MIN_AGE = 864000
# Snapshot retention in days of the nightly, standby and fleet backups.
NIGHTLY_SNAPSHOT_DAYS = 38
STANDBY_SNAPSHOT_DAYS = 30
FLEET_SNAPSHOT_DAYS = 15


def write_and_read(store: RunStore, df: DataFrame, *parts: str, **kwargs) -> DataFrame:
    """Write ``df`` into the run folder and return the rows read back."""
    path = store.write(df, store.path(*parts), **kwargs)
    return store.spark.read.parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
