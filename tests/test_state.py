"""State jobs against plain SQL, plus hand-made cases."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, database, duck, spark_rows
from vigilo.functions.lines import line_changes
from vigilo.jobs import state as jobs
from vigilo.operators import state as st
from vigilo.plans.nightly import TableSet
from vigilo.sources.documents import write_documents
from vigilo.sources.store import RunStore
from vigilo.sources.tables import read_table

CASES = [
    (jobs.tagged_items, jobs.TAGGED_ITEMS_SQL),
    (jobs.tagged_hosts, jobs.TAGGED_HOSTS_SQL),
    (jobs.build_restore_scripts, jobs.RESTORE_SCRIPTS_SQL),
    (jobs.drop_unreachable_hosts, jobs.REMAINING_HOSTS_SQL),
    (jobs.select_problems, jobs.SELECTED_PROBLEMS_SQL),
    (jobs.close_problems, jobs.ACKNOWLEDGEMENTS_SQL),
    (jobs.service_sla, jobs.SERVICE_SLA_SQL),
    (jobs.config_file_changes, jobs.CONFIG_FILE_CHANGES_SQL),
    (jobs.repair_problems, jobs.REPAIRED_PROBLEMS_SQL),
]


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, db, job, sql):
    root = database(db)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_restore_script_for_item_without_samples(spark):
    tagged = spark.createDataFrame([(1, 10, "web01", "fstab")], "itemid long, hostid long, host string, item_name string")
    empty = spark.createDataFrame([], "itemid long, clock long, ns int, value string")
    [row] = st.restore_scripts(tagged, empty).collect()
    assert row.script == "#!/bin/bash\n\n# fstab\n\n"


def test_restore_files_hold_scripts_byte_for_byte(spark):
    store = RunStore(spark, "restore-test")
    # Made-up hosts and file contents for the test.
    docs = spark.createDataFrame(
        [("db 01", "#!/bin/bash\n\n# a\nx \t\r\n\n\n"), ("web/02", "#!/bin/bash\n\n# b\n\n")], "host string, script string"
    )
    path = write_documents(store, docs, store.path("scripts"), "host", "script", "restore.sh")
    folder = path.replace("file:", "")
    assert {open(f"{folder}/{name}/restore.sh", "rb").read().decode() for name in ("db 01", "web%2F02")} == {r.script for r in docs.collect()}
    assert len(glob.glob(f"{folder}*/*/*")) == 2


def test_sla_states(spark):
    alarms = spark.createDataFrame(
        [(1, 100, 1), (1, 150, 0), (1, 150, 1), (1, 400, 0), (2, 900, 1)], "serviceid long, clock long, value int"
    )
    rows = {(r.serviceid, r.period_from): (r.ok_time, r.problem_time) for r in st.service_sla(alarms, 0, 500, 2).collect()}
    assert rows == {(1, 0): (200, 300), (1, 500): (500, 0), (2, 0): (500, 0), (2, 500): (400, 100)}


def test_drop_unreachable_keeps_old_orphans(spark):
    tables = {
        "hosts": spark.createDataFrame([(1, 2, 0), (2, 2, 1), (3, 0, 0)], "hostid long, available int, status int"),
        "items": spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "itemid long, hostid long"),
        "applications": spark.createDataFrame([(100, 1), (300, 3)], "applicationid long, hostid long"),
        "items_applications": spark.createDataFrame([(1, 100, 30), (2, 300, 10), (3, 300, 30)],
                                                    "itemappid long, applicationid long, itemid long"),
        "events": spark.createDataFrame([(1, 3, 4, 10), (2, 3, 5, 10), (3, 0, 0, 10), (4, 3, 4, 99)],
                                        "eventid long, source int, object int, objectid long"),
        "samples": spark.createDataFrame([(10, 1), (30, 1), (99, 1)], "itemid long, clock long"),
    }
    out = st.drop_unreachable_hosts(tables)
    assert sorted(r.hostid for r in out["hosts"].collect()) == [2, 3]
    assert sorted(r.itemid for r in out["items"].collect()) == [20, 30]
    assert sorted(r.itemappid for r in out["items_applications"].collect()) == [3]
    assert sorted(r.eventid for r in out["events"].collect()) == [3, 4]
    assert sorted(r.itemid for r in out["samples"].collect()) == [30, 99]
    assert spark_rows(out["applications"]) == spark_rows(tables["applications"].where("hostid = 3"))


def test_update_macros_replaces_only_known_names(spark):
    # Made-up macro names and values for the test.
    macros = spark.createDataFrame([(1, "{$A}", "1"), (2, "{$B}", "2")], "globalmacroid long, macro string, value string")
    updates = spark.createDataFrame([("{$A}", "10", 1), ("{$A}", "11", 2), ("{$ZZ}", "9", 1), ("{$b}", "x", 1)],
                                    "macro string, value string, seq int")
    got = sorted(tuple(r) for r in st.update_macros(macros, updates).collect())
    assert got == [(1, "{$A}", "11"), (2, "{$B}", "2")]


def test_maintenance_matches_names_exactly(spark):
    hosts = spark.createDataFrame([(1, "web"), (2, "Web"), (3, "web ")], "hostid long, host string")
    requests = spark.createDataFrame([("web",), ("web",), ("db",)], "host string")
    rows = st.create_maintenance(hosts, requests, 100, "window").collect()
    assert [(r.hostid, r.active_since, r.active_till, r.timeperiod_type, r.period) for r in rows] == [(1, 100, 86500, 0, 3600)]


def test_orphan_audit_details(spark):
    from vigilo.operators.housekeeping import drop_orphan_audit_details

    audit = spark.createDataFrame([(1,), (2,)], "auditid long")
    details = spark.createDataFrame([(10, 1), (11, 3), (12, 2), (13, 3)], "detailid long, auditid long")
    kept = sorted(r.detailid for r in drop_orphan_audit_details(details, audit).collect())
    gone = sorted(r.detailid for r in drop_orphan_audit_details(details, audit, removed=True).collect())
    assert (kept, gone) == ([10, 12], [11, 13])


def test_api_results_parse_escaped_names(spark):
    from vigilo.sources.api import read_api_results

    # Made-up API responses for the test.
    bodies = spark.createDataFrame(
        [('{"jsonrpc":"2.0","result":[{"eventid":"5","objectid":"7","clock":"100","name":"a \\"b\\"\\n"}],"id":1}',),
         ('{"jsonrpc":"2.0","result":[],"id":1}',)],
        "body string",
    )
    rows = read_api_results(bodies, {"eventid": "bigint", "objectid": "bigint", "clock": "bigint", "name": "string"}).collect()
    assert [tuple(r) for r in rows] == [(5, 7, 100, 'a "b"\n')]


def test_line_changes(spark):
    # Made-up file versions for the test.
    versions = [None, "", "\n", "a\nb\na\n", "b\na", "a\na\na\nb", "a \nb\r\n", "a\n\n\nb", "x" * 50_000]
    pairs = [(a, b) for a in versions for b in versions]
    df = spark.createDataFrame(pairs, "old string, new string")
    count = lambda text: Counter((text or "").removesuffix("\n").split("\n") if text else [])
    want = [((count(b) - count(a)).total(), (count(a) - count(b)).total()) for a, b in pairs]
    assert [tuple(r.c) for r in df.select(line_changes(F.col("old"), F.col("new")).alias("c")).collect()] == want


@pytest.mark.parametrize("bucket_events", [1, 7, 10**6])
def test_repairing_problems_twice_only_keeps(spark, bucket_events):
    root = database("sf0.01")
    problems, events = (read_table(spark, root, name) for name in ("mon_problems", "mon_events"))
    repair = lambda known: st.repair_problems(known, st.problem_repairs(known, events, bucket_events=bucket_events))
    # One recovery is forgotten, and one open problem is lost.
    ended = st.problem_recoveries(events).where("r_eventid IS NOT NULL").join(problems, "eventid", "left_semi").agg(F.min("eventid")).first()[0]
    lost = st.problem_recoveries(events).where("r_eventid IS NULL").agg(F.min("eventid")).first()[0]
    broken = problems.where(F.col("eventid") != lost).withColumn("r_clock", F.when(F.col("eventid") != ended, F.col("r_clock")))
    once = repair(broken)
    done = {r.eventid: r.action for r in once.where("action != 'kept'").collect()}
    assert (done[ended], done[lost]) == ("closed", "added")
    assert {r.action for r in repair(once.drop("action")).select("action").distinct().collect()} == {"kept"}
    # What is added again has the event's name and severity.
    left_out = ("action", "name", "severity", "acknowledged")
    assert spark_rows(once.drop(*left_out)) == spark_rows(repair(problems).drop(*left_out))


def test_recoveries_follow_event_ids_not_clocks(spark):
    rows = [(1, 0, 0, 5, 100, 1), (2, 0, 0, 5, 90, 1), (3, 0, 0, 6, 95, 0), (4, 3, 0, 5, 95, 0), (5, 0, 0, 5, 80, 0), (6, 0, 0, 5, 99, 0), (7, 0, 0, 5, 99, 1), (8, 1, 0, 5, 99, 1)]
    events = spark.createDataFrame([(*r, 0) for r in rows], "eventid long, source int, object int, objectid long, clock long, value int, ns int")
    for span in (1, 2, 100):
        found = {r.eventid: (r.r_eventid, r.r_clock) for r in st.problem_recoveries(events, bucket_events=span).collect()}
        assert found == {1: (5, 80), 2: (5, 80), 7: (None, None)}
