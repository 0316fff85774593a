"""Putting a configuration snapshot back over a live database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigilo.plans.nightly import TableSet
from vigilo.sources.snapshots import read_snapshot
from vigilo.sources.store import RunStore
from vigilo.sources.tables import CONFIG_TABLES

REPORT_SCHEMA = "table_name string, rows_live long, rows_added long, rows_removed long, rows_restored long"


def row_differences(live: Mapping[str, DataFrame], snapshot: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows_live, rows_added, rows_removed)`` for every table, from one aggregation.

    Rows match by their table's first column, and only that column is read.
    Where a key repeats, its rows are counted.  Tables without any row are
    left out.
    """
    sides = []
    for name in snapshot:
        for frame, was, will in ((live[name], 1, 0), (snapshot[name], 0, 1)):
            key = F.col(frame.columns[0]).cast("string")
            sides.append(frame.select(F.lit(name).alias("table_name"), key.alias("key"), F.lit(was).alias("was"), F.lit(will).alias("will")))
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.unionByName(side)
    keys = rows.groupBy("table_name", "key").agg(F.sum("was").alias("was"), F.sum("will").alias("will"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return keys.groupBy("table_name").agg(F.sum("was").alias("rows_live"), more("will", "was").alias("rows_added"), more("was", "will").alias("rows_removed"))


def restore_snapshot(store: RunStore, tables: TableSet, folder: str, names: Sequence[str] = CONFIG_TABLES) -> DataFrame:
    """Make the tables ``names`` of a database hold exactly the rows of a snapshot.

    Every table is read back and staged before the first one is replaced, so
    a snapshot that can't be read leaves the database as it was.  A table
    that this run wrote is replaced in place.  Of any other, the old version
    stays where it is, and ``tables`` then points to the restored one.
    Returns one row for each table with its rows before and after, and how
    many the restore added and removed.
    """
    spark = store.spark
    snapshot = {name: read_snapshot(spark, folder, name) for name in names}
    changes = {r.table_name: r for r in row_differences(tables.frames(), snapshot).collect()}
    staged, report = {}, []
    for name, rows in snapshot.items():
        counted = Observation(f"restore_{name}")
        staged[name] = store.write(rows.observe(counted, F.count(F.lit(1)).alias("n")), store.path("restoring", f"{name}.parquet"))
        before = changes.get(name)
        report.append((name, *((before.rows_live, before.rows_added, before.rows_removed) if before else (0, 0, 0)), int(counted.get["n"])))
    for name, path in staged.items():
        target = tables.paths[name]
        if store.owns(target):
            store.remove(target)
        else:
            target = store.path("db", f"{name}.parquet")
        store.rename(path, target)
        tables.paths[name] = target
    return spark.createDataFrame(report, REPORT_SCHEMA)
