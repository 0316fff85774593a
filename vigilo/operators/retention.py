"""Calendar partitions, retention, expiry and compaction.

Sample and event tables are laid out as one folder per local calendar
period (``part=p2024_01_15``).  Expiring data then means dropping whole
folders, and readers that filter on ``part`` skip expired folders at
planning time (partition pruning).  A filter on ``clock`` alone cannot
prune, so :func:`apply_retention` turns the cutoff into a ``part`` filter.
"""

from __future__ import annotations

import datetime as _dt
import logging
import math
from zoneinfo import ZoneInfo
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.calendar import (
    local_midnight_epoch,
    months_before,
    next_period_start,
    partition_columns,
    partition_label,
    retention_cutoff,
)
from vigilo.sources.store import RunStore, _jvm_fs, list_dir, path_exists

log = logging.getLogger(__name__)

CATALOG_COLUMNS = ("table_name", "partition_name", "partition_description", "table_rows")


def assign_partition(df: DataFrame, period: str, tz: str, clock: str = "clock") -> DataFrame:
    """Add ``part`` (partition name) and ``bound`` (exclusive upper bound, epoch seconds)."""
    part, bound = partition_columns(F.col(clock), period, tz)
    return df.withColumn("part", part).withColumn("bound", bound)


def write_partitioned(store: RunStore, df: DataFrame, path: str, period: str, tz: str, clock: str = "clock") -> str:
    """Write ``df`` partitioned by local ``period``; the folder name carries the partition.

    Rows are range-partitioned on ``(part, clock)`` first, so each task
    writes a contiguous time slice of one or two periods: the file count per
    period follows its size instead of the number of input tasks, and a
    large period is still written by several tasks.
    """
    labelled = assign_partition(df, period, tz, clock).drop("bound")
    return store.write(labelled.repartitionByRange("part", clock), path, partition_by=["part"])


def bound_of_part(part, period: str, tz: str):
    """Exclusive upper bound of a partition, from its name alone."""
    if period == "day":
        start = F.to_date(F.substring(part, 2, 10), "yyyy_MM_dd")
    elif period == "month":
        start = F.to_date(F.concat(F.substring(part, 2, 7), F.lit("_01")), "yyyy_MM_dd")
    else:
        raise ValueError("only daily and monthly names carry their start date")
    return local_midnight_epoch(next_period_start(start, period), tz)


def partition_catalog(df: DataFrame, table_name: str, period: str = "day", tz: str = "UTC") -> DataFrame:
    """One row per non-empty partition: name, exclusive bound and exact row count.

    ``df`` either carries a ``part`` column (a partitioned table as read
    back) or only ``clock``, from which the partition is derived.  Counting
    per partition column reads no data columns: the scan's ``ReadSchema``
    is empty and rows are counted from Parquet row-group metadata.
    """
    if "part" not in df.columns:
        df = assign_partition(df, period, tz)
    counts = df.groupBy("part").agg(F.count(F.lit(1)).alias("table_rows"))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("part").alias("partition_name"),
        bound_of_part(F.col("part"), period, tz).alias("partition_description"),
        F.col("table_rows"),
    )


def approx_partition_catalog(df: DataFrame, table_name: str, period: str = "day", tz: str = "UTC") -> DataFrame:
    """The catalogue with ``table_rows_estimate`` in place of ``table_rows``.

    On a partitioned table this is as cheap as a statistics lookup: only the
    partition folders and Parquet footers are read, and the "estimate" is
    the exact count.
    """
    cat = partition_catalog(df, table_name, period, tz)
    return cat.select(
        "table_name", "partition_name", "partition_description", F.col("table_rows").cast("double").alias("table_rows_estimate")
    )


def apply_retention(df: DataFrame, period: str, keep: int, now: int, tz: str, clock: str = "clock") -> DataFrame:
    """Rows of the partitions that are not expired.

    A partition expires when its bound is at or before the cutoff of
    :func:`vigilo.functions.calendar.retention_cutoff`.  Cutoffs fall on
    partition starts, so this keeps exactly the partitions whose name sorts
    at or after the cutoff's own partition name; on a table with a ``part``
    column that filter prunes expired folders unread.
    """
    cutoff = retention_cutoff(now, period, keep, tz)
    if "part" in df.columns:
        return df.where(F.col("part") >= F.lit(partition_label(cutoff, period, tz)[0]))
    return df.where(F.col(clock) >= F.lit(cutoff))


def drop_expired_partitions(
    store: RunStore, path: str, period: str, keep: int, now: int, tz: str
) -> list[str]:
    """Remove the expired ``part=`` folders of a table this run wrote; return their names."""
    cutoff = retention_cutoff(now, period, keep, tz)
    first_kept = partition_label(cutoff, period, tz)[0]
    dropped = []
    for entry in list_dir(store.spark, path):
        if entry.startswith("part=") and entry[len("part="):] < first_kept:
            store.remove(f"{path}/{entry}")
            log.info("dropped partition %s of %s (bound <= %d)", entry, path, cutoff)
            dropped.append(entry[len("part="):])
    return dropped


def expire_sessions(sessions: DataFrame, now: int, tz: str, months: int = 1, *, removed: bool = False) -> DataFrame:
    """Sessions whose last access is not older than ``months`` calendar months before now."""
    cutoff = months_before(now, months, tz)
    keep = F.col("lastaccess") >= F.lit(cutoff)
    return sessions.where(~keep if removed else keep)


def compact_partitions(
    store: RunStore,
    path: str,
    now: int,
    tz: str,
    min_age: int = 864000,
    items: DataFrame | None = None,
    period: str = "day",
) -> list[str]:
    """Rewrite the partitions of a run-owned table whose bound is before ``now - min_age``.

    With ``items``, rows of deleted items are dropped from those partitions.
    All old partitions are rewritten in one job into staging: a range
    shuffle on ``(part, itemid, clock)`` keeps each partition's rows
    together and sorted while splitting a large day over several tasks.
    Each staged folder is then swapped in; younger partitions are not read.
    """
    spark = store.spark
    limit = now - min_age
    names = [e[len("part="):] for e in list_dir(spark, path) if e.startswith("part=")]
    old = [n for n in names if partition_label_bound(n, period, tz) < limit]
    if not old:
        return []
    table = spark.read.parquet(path).where(F.col("part").isin(old))
    if items is not None:
        table = table.join(items.select("itemid"), "itemid", "left_semi")
    staged = table.repartitionByRange("part", "itemid", "clock").sortWithinPartitions("part", "itemid", "clock", "ns")
    staging = store.write(staged, f"{path.rstrip('/')}.__compact", partition_by=["part"])
    for name in old:
        target = f"{path}/part={name}"
        store.remove(target)
        src = f"{staging}/part={name}"
        if path_exists(spark, src):
            store.rename(src, target)
    store.remove(staging)
    return old


def partition_label_bound(name: str, period: str, tz: str) -> int:
    """Exclusive bound of a partition name such as ``p2024_01_15`` or ``p2024_01``."""
    if period == "day":
        start = _dt.date(int(name[1:5]), int(name[6:8]), int(name[9:11]))
    elif period == "month":
        start = _dt.date(int(name[1:5]), int(name[6:8]), 1)
    else:
        raise ValueError("only daily and monthly names carry their start date")
    noon = int(_dt.datetime(start.year, start.month, start.day, 12, tzinfo=ZoneInfo(tz)).timestamp())
    return partition_label(noon, period, tz)[1]


def table_file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """``(file count, total bytes)`` of a table folder, from the file system listing."""
    p, fs = _jvm_fs(spark, path)
    summary = fs.getContentSummary(p)
    return int(summary.getFileCount()), int(summary.getLength())


def compact_tables(
    store: RunStore,
    tables: Mapping[str, str],
    out_root: str,
    target_file_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Rewrite tables into ``ceil(bytes / target_file_bytes)`` files each, most fragmented first.

    Fragmentation is the surplus file count over that ideal.  The rewrite
    uses ``coalesce``, which merges input splits without a shuffle.
    Returns a report: rank, table_name, files_before, bytes, surplus_files,
    files_after.
    """
    spark = store.spark
    stats = []
    for name, path in tables.items():
        files, size = table_file_stats(spark, path)
        ideal = max(1, math.ceil(size / target_file_bytes))
        stats.append((name, path, files, size, ideal, files - ideal))
    stats.sort(key=lambda s: (-s[5], s[0]))
    report = []
    for rank, (name, path, files, size, ideal, surplus) in enumerate(stats, start=1):
        out = store.write(spark.read.parquet(path).coalesce(ideal), f"{out_root.rstrip('/')}/{name}.parquet")
        after, _ = table_file_stats(spark, out)
        report.append((rank, name, files, size, surplus, after))
    return spark.createDataFrame(
        report, "rank int, table_name string, files_before long, bytes long, surplus_files long, files_after long"
    )
