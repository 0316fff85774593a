"""Housekeeping jobs against plain SQL, plus hand-made edge cases."""

from __future__ import annotations

import re

import pytest
from helpers import assert_same_rows, database, duck, spark_rows
from vigilo.jobs import housekeeping as jobs
from vigilo.operators import housekeeping as hk

CASES = [
    (jobs.select_items, jobs.ELIGIBLE_TEXT_ITEMS_SQL),
    (jobs.drop_orphan_events, jobs.EVENTS_WITHOUT_ORPHANS_SQL),
    (jobs.orphan_events_removed, jobs.ORPHAN_EVENTS_SQL),
    (jobs.drop_orphan_samples_uint, jobs.UINT_SAMPLES_OF_ITEMS_SQL),
    (jobs.drop_orphan_samples_text, jobs.TEXT_SAMPLES_OF_ITEMS_SQL),
    (jobs.purge_unkept_text_samples, jobs.KEPT_TEXT_SAMPLES_SQL),
    (jobs.discard_unchanged_text, jobs.TEXT_SAMPLES_WITHOUT_REPEATS_SQL),
    (jobs.discard_unchanged_text_compat, jobs.TEXT_SAMPLES_WITHOUT_REPEATS_COMPAT_SQL),
    (jobs.orphan_samples_removed_uint, jobs.ORPHAN_UINT_SAMPLES_SQL),
    (jobs.repeats_discarded_text, jobs.REPEATS_DISCARDED_TEXT_SQL),
]


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, db, job, sql):
    root = database(db)
    assert_same_rows(job(spark, root), duck(root), sql)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "itemid long, clock long, ns int, value string")


def test_discard_keeps_last_of_each_run(spark):
    df = _samples(spark, [(1, c, 0, v) for c, v in zip(range(1, 6), "aabba")])
    kept = sorted(r.clock for r in hk.discard_unchanged(df).collect())
    assert kept == [2, 4, 5]


@pytest.mark.parametrize("bucket", [1, 2, 3600])
def test_discard_is_independent_of_bucket_width(spark, bucket):
    rows = [(7, c, n, v) for c, n, v in [(1, 0, "a"), (1, 5, "a"), (2, 0, None), (3, 0, None), (3, 1, "b"),
                                          (5, 0, "b"), (6, 0, "zero"), (6, 0, "zero"), (9, 0, "c")]]
    df = _samples(spark, rows)
    want = spark_rows(hk.discard_unchanged(df, bucket_seconds=10**9))
    assert spark_rows(hk.discard_unchanged(df, bucket_seconds=bucket)) == want
    want_c = spark_rows(hk.discard_unchanged(df, compat=True, bucket_seconds=10**9))
    assert spark_rows(hk.discard_unchanged(df, compat=True, bucket_seconds=bucket)) == want_c


def test_discard_zero_sentinel_only_in_compat(spark):
    df = _samples(spark, [(1, 1, 0, "zero"), (1, 2, 0, "x")])
    assert len(hk.discard_unchanged(df).collect()) == 2
    assert [r.value for r in hk.discard_unchanged(df, compat=True).collect()] == ["x"]


def test_discard_same_second(spark):
    df = _samples(spark, [(1, 1, 0, "a"), (1, 1, 5, "a")])
    assert [r.ns for r in hk.discard_unchanged(df).collect()] == [5]
    assert hk.discard_unchanged(df, compat=True).count() == 0


def test_discard_is_idempotent_and_complementary(spark):
    root = database("odd")
    from vigilo.sources.tables import read_table

    text = read_table(spark, root, "mon_history_text")
    once = hk.discard_unchanged(text)
    assert spark_rows(hk.discard_unchanged(once)) == spark_rows(once)
    assert spark_rows(once) + spark_rows(hk.discard_unchanged(text, removed=True)) == spark_rows(text)


def test_orphan_events_split_is_exact(spark):
    root = database("odd")
    kept = jobs.drop_orphan_events(spark, root)
    gone = jobs.orphan_events_removed(spark, root)
    from vigilo.sources.tables import read_table

    events = read_table(spark, root, "mon_events")
    assert spark_rows(kept) + spark_rows(gone) == spark_rows(events)
    assert kept.join(gone, "eventid").count() == 0


def test_other_event_pairs_are_kept(spark):
    events = spark.createDataFrame(
        [(1, 1, 0, 999), (2, 3, 5, 999), (3, 3, 4, 999), (4, 0, 0, 999)], "eventid long, source int, object int, objectid long"
    )
    empty_items = spark.createDataFrame([], "itemid long")
    empty_triggers = spark.createDataFrame([], "triggerid long")
    kept = hk.drop_orphan_events(events, empty_items, empty_triggers)
    assert sorted(r.eventid for r in kept.collect()) == [1, 2]


def test_purge_only_exact_zero(spark):
    items = spark.createDataFrame(
        [(1, 4, 0, 0, "0"), (2, 4, 0, 0, "0d"), (3, 4, 1, 0, "90d"), (4, 4, 0, 2, "0")],
        "itemid long, value_type int, status int, flags int, history string",
    )
    samples = _samples(spark, [(i, 1, 0, "v") for i in (1, 2, 3, 4, 5)])
    kept = sorted(r.itemid for r in hk.purge_unkept_samples(samples, items, 4).collect())
    assert kept == [2, 4, 5]


def test_incremental_matches_full_run(spark):
    root = database("odd")
    assert_same_rows(jobs.discard_unchanged_incremental(spark, root), duck(root), jobs.TEXT_SAMPLES_WITHOUT_REPEATS_SQL)


def test_incremental_resumes_after_a_stop(spark):
    from vigilo.plans import incremental
    from vigilo.sources.store import RunStore
    from vigilo.sources.tables import read_table

    root = database("odd")
    text = read_table(spark, root, "mon_history_text")
    eligible = hk.select_items(read_table(spark, root, "mon_items"), read_table(spark, root, "mon_hosts"), 4)
    first = RunStore(spark, "incremental-stop")
    done1 = incremental.discard_unchanged_incremental(first, text, eligible, "Europe/Riga", stop_after=3)
    resumed = RunStore.at(spark, first.root)
    done2 = incremental.discard_unchanged_incremental(resumed, text, eligible, "Europe/Riga", days_per_job=5)
    assert len(done1) == 3 and not set(done1) & set(done2)
    got = incremental.incremental_result(resumed, text.columns)
    assert_same_rows(got, duck(root), jobs.TEXT_SAMPLES_WITHOUT_REPEATS_SQL)


def test_busy_items_are_split_without_broadcasts(spark):
    """The window over samples is dealt by item and time bucket, whatever the join before it."""
    from vigilo.functions.sequence import time_bucket, with_neighbours
    from vigilo.sources.tables import read_table

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = database("sf0.001")
        samples = read_table(spark, root, "mon_history_uint").join(read_table(spark, root, "mon_items").select("itemid"), "itemid")
        plan = with_neighbours(samples, "itemid", ["clock", "ns"], ["value"], time_bucket())._jdf.queryExecution().executedPlan().toString()
        dealt = re.search(r"Exchange hashpartitioning\(itemid#\d+L, _bucket#\d+L, \d+\), REPARTITION_BY_COL", plan)
        assert plan.index("Window") < dealt.start() < plan.index("SortMergeJoin", dealt.start())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeats_are_found_with_one_shuffle_of_the_values(spark):
    """Neighbours are looked up in the rows dealt for the window; only digests travel again."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        samples = spark.range(10).selectExpr("id % 3 AS itemid", "id AS clock", "0 AS ns", "repeat(string(id % 2), 100) AS value")
        for compat in (False, True):
            found = hk.discard_unchanged(samples, samples.select("itemid"), compat=compat)
            plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
            assert len(re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[[^\]]*value#", plan)) == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_values_are_shuffled_and_read_once(spark):
    """No other step reads the shuffled values again, whether samples or their repeats are asked for."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        samples = spark.range(10).selectExpr("id % 3 AS itemid", "id AS clock", "0 AS ns", "repeat(string(id % 2), 100) AS value")
        for removed in (False, True):
            found = hk.discard_unchanged(samples, samples.select("itemid"), removed=removed)
            plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
            assert len(re.findall(r"\(\d+\) (?:Reused)?Exchange[^\n]*\n(?:Input|Output) \[\d+\]: \[[^\]]*value#", plan)) == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_next_sample_among_several_of_one_instant(spark):
    """The first value of a later hour counts, also where several samples share its first instant."""
    rows = [(1, 1, 0, "b"), (1, 4000, 0, "c"), (1, 4000, 0, "b"), (2, 1, 0, "c"), (2, 4000, 0, "c"), (2, 4000, 0, "b"),
            (3, 1, 0, None), (3, 4000, 0, "a"), (3, 4000, 0, None), (4, 1, None, "x"), (4, 4000, None, "x"), (4, 4000, None, "y")]
    gone = hk.discard_unchanged(_samples(spark, rows), removed=True)
    assert sorted((r.itemid, r.clock) for r in gone.collect()) == [(1, 1), (3, 1), (4, 1)]


def test_audit_details_of_known_entries_stay(spark):
    assert_same_rows(jobs.drop_orphan_audit_details(spark, database("sf0.01")), duck(database("sf0.01")), jobs.AUDIT_DETAILS_OF_ENTRIES_SQL)
