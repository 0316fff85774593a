"""Composed maintenance runs: housekeeping chains, nightly backups, standby snapshots.

Each step reads the previous step's committed output and writes its own
into the run folder, so a step that fails leaves the table as it was and
later steps go on; every step is reported with the rows entering it and
the rows it removed (null when it failed).  Row counts come from Parquet
metadata (rows entering) and from ``observe`` on the write (rows leaving),
so no table is scanned just to count it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilo.operators import housekeeping as hk
from vigilo.operators import retention as rt
from vigilo.operators import state as st
from vigilo.sources import snapshots as snap
from vigilo.sources.documents import write_documents
from vigilo.sources.store import RunStore
from vigilo.sources.tables import (
    APPLICATIONS,
    CONFIG_TABLES,
    EVENTS,
    HISTORY_TEXT,
    HISTORY_UINT,
    HOSTS,
    ITEMS,
    ITEMS_APPLICATIONS,
    TRIGGERS,
    VALUE_TYPE_TEXT,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA = "step int, name string, table_name string, rows_before long, rows_removed long"


@dataclass(frozen=True)
class Step:
    """One cleanup step: a frame-to-frame function applied to one table.

    With ``flows_on``, what is left goes straight into the next step, which
    cleans the same table, and only that one writes.
    """

    number: int
    name: str
    table: str
    apply: Callable[[DataFrame], DataFrame]
    flows_on: bool = False


class TableSet:
    """Current location of every table of a database during a run."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        self.spark = spark
        self.paths = dict(paths)

    def df(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def frames(self) -> dict[str, DataFrame]:
        return {name: self.df(name) for name in self.paths}


def _passes(steps: list[Step]) -> list[list[Step]]:
    """Steps that are done in one pass over their table."""
    passes: list[list[Step]] = [[]]
    for step in steps:
        passes[-1].append(step)
        if not step.flows_on:
            passes.append([])
    return [p for p in passes if p]


def _run_pass(store: RunStore, tables: TableSet, steps: list[Step]) -> list[tuple]:
    """Report rows of steps done in one pass; a pass that fails is done again step by step."""
    name, before = steps[0].table, None
    try:
        rows = tables.df(name)
        before = rows.count()
        left = []
        for step in steps:
            left.append(Observation(f"step_{step.number}"))
            rows = step.apply(rows).observe(left[-1], F.count(F.lit(1)).alias("n"))
        path = store.write(rows, store.path("steps", f"{step.number:02d}-{step.name}-{len(steps)}", f"{name}.parquet"))
        counts = [before, *[int(seen.get["n"]) for seen in left]]
        tables.paths[name] = path
        return [(s.number, s.name, name, entering, entering - leaving) for s, entering, leaving in zip(steps, counts, counts[1:])]
    except Exception:
        if len(steps) > 1:
            log.warning("steps %d to %d failed together and are done one by one", steps[0].number, steps[-1].number)
            return [row for step in steps for row in _run_pass(store, tables, [step])]
        log.exception("step %d %s failed; %s is left as it was", steps[0].number, steps[0].name, name)
        return [(steps[0].number, steps[0].name, name, before, None)]


def run_steps(store: RunStore, tables: TableSet, steps: list[Step]) -> DataFrame:
    """Run the steps in order; return the step report.

    Each pass is committed under ``steps/`` and becomes the table's current
    version; a failing step is logged and skipped.
    """
    report = [row for steps_of_pass in _passes(steps) for row in _run_pass(store, tables, steps_of_pass)]
    return store.spark.createDataFrame(report, REPORT_SCHEMA)


def housekeeping_steps(tables: TableSet) -> list[Step]:
    """The five cleanup steps of the nightly run."""
    items, triggers, hosts = tables.df(ITEMS), tables.df(TRIGGERS), tables.df(HOSTS)
    eligible = hk.select_items(items, hosts, VALUE_TYPE_TEXT)
    return [
        Step(1, "drop_orphan_events", EVENTS, lambda df: hk.drop_orphan_events(df, items, triggers)),
        Step(2, "drop_orphan_samples_uint", HISTORY_UINT, lambda df: hk.drop_orphan_samples(df, items)),
        Step(3, "drop_orphan_samples_text", HISTORY_TEXT, lambda df: hk.drop_orphan_samples(df, items), flows_on=True),
        Step(4, "purge_unkept_text_samples", HISTORY_TEXT, lambda df: hk.purge_unkept_samples(df, items, VALUE_TYPE_TEXT)),
        Step(5, "discard_unchanged_text", HISTORY_TEXT, lambda df: hk.discard_unchanged(df, eligible)),
    ]


def classic_steps(tables: TableSet) -> list[Step]:
    """The older nightly run: item and trigger orphan rules, then the sentinel repeat rule."""
    items, triggers, hosts = tables.df(ITEMS), tables.df(TRIGGERS), tables.df(HOSTS)
    eligible = hk.select_items(items, hosts, VALUE_TYPE_TEXT)
    return [
        Step(1, "orphan_item_events", EVENTS,
             lambda df: hk.drop_orphan_events(df, items, triggers, item_pairs=((3, 4),), trigger_pairs=()), flows_on=True),
        Step(2, "orphan_trigger_events", EVENTS,
             lambda df: hk.drop_orphan_events(df, items, triggers, item_pairs=(), trigger_pairs=((0, 0),))),
        Step(3, "discard_unchanged_text_compat", HISTORY_TEXT, lambda df: hk.discard_unchanged(df, eligible, compat=True)),
    ]


def write_back(store: RunStore, tables: TableSet, names) -> None:
    """Publish the final version of each cleaned table as ``db/<table>.parquet``."""
    for name in names:
        path = tables.paths[name]
        if store.owns(path):
            target = store.path("db", f"{name}.parquet")
            store.rename(path, target)
            tables.paths[name] = target


def _guarded(what: str, action: Callable[[], object]) -> object:
    try:
        return action()
    except Exception:
        log.exception("%s failed; the run goes on", what)
        return None


def run_housekeeping(store: RunStore, tables: TableSet) -> DataFrame:
    """The five cleanup steps with their report; cleaned tables end up under ``db/``."""
    report = run_steps(store, tables, housekeeping_steps(tables))
    write_back(store, tables, (EVENTS, HISTORY_UINT, HISTORY_TEXT))
    return report


def restore_scripts_step(store: RunStore, tables: TableSet) -> None:
    tagged = st.tagged_items(tables.df(ITEMS), tables.df(HOSTS), tables.df(ITEMS_APPLICATIONS), tables.df(APPLICATIONS))
    docs = st.restore_scripts(tagged, tables.df(HISTORY_TEXT))
    saved = store.write(docs, store.path("restore", "hosts.parquet"))
    write_documents(store, store.spark.read.parquet(saved), store.path("restore", "scripts"), "host", "script", "restore.sh")


def _backup_store(store: RunStore, backups: str | None) -> RunStore:
    """Where snapshots go: the lasting folder ``backups``, or one inside the run folder."""
    return RunStore.at(store.spark, backups or store.path("backups"))


def expire_backups(backups: RunStore, now: int, keep_days: int) -> None:
    """Delete expired snapshots of this run and log those that earlier runs left."""
    for row in snap.expire_snapshots(backups, backups.root, now, keep_days).where("NOT removed").toLocalIterator():
        log.warning("snapshot %s of an earlier run is older than %d days", row.folder, keep_days)


def nightly_housekeeping_backup(store: RunStore, tables: TableSet, now: int, tz: str, keep_days: int, backups: str | None = None) -> DataFrame:
    """Restore scripts, the cleanup chain, a snapshot without raw numeric samples, expiry, compaction.

    ``backups`` is the folder that holds the snapshots of all runs.
    """
    _guarded("restore scripts", lambda: restore_scripts_step(store, tables))
    report = run_housekeeping(store, tables)
    kept = _backup_store(store, backups)
    _guarded("snapshot", lambda: snap.export_snapshot(kept, tables.frames(), kept.root, "no_raw_numeric", now, tz))
    _guarded("snapshot expiry", lambda: expire_backups(kept, now, keep_days))
    config = {name: tables.paths[name] for name in CONFIG_TABLES}
    _guarded("table compaction", lambda: rt.compact_tables(store, config, store.path("compacted")))
    return report


def nightly_backup_classic(store: RunStore, tables: TableSet, now: int, tz: str, keep_days: int, backups: str | None = None) -> DataFrame:
    """Orphan-event rules and sentinel repeat discarding, then schema and configuration snapshots.

    Each kind of snapshot has its own folder under ``backups``.
    """
    report = run_steps(store, tables, classic_steps(tables))
    write_back(store, tables, (EVENTS, HISTORY_TEXT))
    for profile in ("schema", "config"):
        kept = _backup_store(store, f"{backups or store.path('backups')}/{profile}")
        _guarded(f"{profile} snapshot", lambda: snap.export_snapshot(kept, tables.frames(), kept.root, profile, now, tz))
        _guarded(f"expiry of {profile} snapshots", lambda: expire_backups(kept, now, keep_days))
    return report


def standby_config_backup(store: RunStore, tables: TableSet, now: int, tz: str, keep_days: int, backups: str | None = None) -> DataFrame:
    """A configuration snapshot of the tables as given (a standby runs no cleanup), then expiry."""
    kept = _backup_store(store, backups)
    manifest = snap.export_snapshot(kept, tables.frames(), kept.root, "config", now, tz)
    _guarded("snapshot expiry", lambda: expire_backups(kept, now, keep_days))
    return manifest
