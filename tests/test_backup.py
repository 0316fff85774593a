"""Snapshots, CSV export and the composed nightly runs."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, database, duck
from vigilo.jobs import backup as jobs
from vigilo.plans import nightly
from vigilo.sources.store import RunStore
from vigilo.sources.tables import DATABASE_TABLES, read_table, table_path

CASES = [
    (jobs.export_snapshot_config, jobs.CONFIG_MANIFEST_SQL),
    (jobs.export_snapshot_schema, jobs.SCHEMA_MANIFEST_SQL),
    (jobs.export_snapshot_no_raw_numeric, jobs.NO_RAW_NUMERIC_MANIFEST_SQL),
    (jobs.standby_config_backup, jobs.CONFIG_MANIFEST_SQL),
    (jobs.export_csv_text, jobs.ALL_TEXT_SAMPLES_SQL),
    (jobs.run_housekeeping, jobs.HOUSEKEEPING_REPORT_SQL),
    (jobs.nightly_housekeeping_backup, jobs.HOUSEKEEPING_REPORT_SQL),
    (jobs.nightly_backup_classic, jobs.CLASSIC_REPORT_SQL),
]


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, db, job, sql):
    root = database(db)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_failed_step_is_reported_and_skipped(spark):
    root = database("odd")
    store = RunStore(spark, "steps-test")
    tables = nightly.TableSet(spark, {n: table_path(root, n) for n in DATABASE_TABLES})

    def broken(df):
        raise RuntimeError("made-up failure for the test")

    steps = [
        nightly.Step(1, "broken", "mon_events", broken, flows_on=True),
        nightly.Step(2, "keep_half", "mon_events", lambda df: df.where("eventid % 2 = 0")),
    ]
    rows = nightly.run_steps(store, tables, steps).collect()
    total = read_table(spark, root, "mon_events").count()
    assert rows[0].rows_removed is None and rows[0].rows_before == total
    assert rows[1].rows_before == total and rows[1].rows_removed == total - tables.df("mon_events").count()


NOW = 1711972800  # 2024-04-01 12:00 UTC
DAY = 86400
