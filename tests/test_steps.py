"""A failing step is reported and the others still run."""

from __future__ import annotations

from vigilo.plans.nightly import Step, TableSet, run_steps
from vigilo.sources.store import RunStore


def test_unreadable_table_is_a_failed_step(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/good")
    store = RunStore(spark, "steps")
    tables = TableSet(spark, {"bad": f"{tmp_path}/missing", "good": f"{tmp_path}/good"})
    steps = [Step(1, "first", "bad", lambda df: df), Step(2, "second", "good", lambda df: df.where("id > 1"))]
    report = [tuple(r) for r in run_steps(store, tables, steps).collect()]
    assert report == [(1, "first", "bad", None, None), (2, "second", "good", 5, 2)]


def test_paths_are_claimed_by_many_threads(spark):
    from concurrent.futures import ThreadPoolExecutor

    from vigilo.sources.store import RunStore

    store = RunStore(spark, "threads")
    folders = [store.path("xml", str(i)) for i in range(20_000)]
    with ThreadPoolExecutor(16) as pool:
        assert all(pool.map(lambda f: store.owns(f"{store.claim(f)}/template.xml") and not store.owns(f"{f}0x"), folders))
