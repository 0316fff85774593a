"""Plan checks: pushdown, pruning, no Python in the hot path, no single-partition windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from helpers import database
from vigilo.jobs import housekeeping, samples, state, traps
from vigilo.sources.store import RunStore
from vigilo.operators import retention as rt


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_sample_window_pushes_filters_and_prunes_columns(spark):
    text = plan_text(samples.scan_samples_window(spark, database("sf0.01")))
    assert "PushedFilters: [IsNotNull(clock), GreaterThanOrEqual(clock,1706745600), LessThan(clock,1707350400)" in text
    assert "ReadSchema: struct<itemid:bigint,clock:bigint,value:decimal(20,0)>" in text


def test_retention_prunes_partitions(spark):
    store = RunStore(spark, "plan-retention")
    root = database("sf0.01")
    path = rt.write_partitioned(store, spark.read.parquet(f"{root}/mon_history_uint.parquet"), store.path("t"), "day", "Europe/Riga")
    kept = rt.apply_retention(spark.read.parquet(path), "day", 90, 1711972800, "Europe/Riga")
    text = plan_text(kept)
    assert "PartitionFilters: [isnotnull(part" in text and "p2024_01_02" in text


def test_partition_catalog_reads_no_data_columns(spark):
    store = RunStore(spark, "plan-catalog")
    root = database("sf0.01")
    path = rt.write_partitioned(store, spark.read.parquet(f"{root}/mon_history_text.parquet"), store.path("t"), "day", "Europe/Riga")
    text = plan_text(rt.partition_catalog(spark.read.parquet(path).select("part"), "mon_history_text", "day", "Europe/Riga"))
    assert "ReadSchema: struct<>" in text


@pytest.mark.parametrize(
    "job",
    [housekeeping.orphan_events_removed, housekeeping.discard_unchanged_text_compat, samples.counter_rate,
     samples.latest_value_uint, state.select_problems, state.service_sla, traps.route_traps, traps.decode_varbinds],
)
def test_no_python_and_no_single_partition_window(spark, job):
    text = plan_text(job(spark, database("sf0.01")))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_top_k_trims_before_the_shuffle(spark):
    text = plan_text(state.select_problems(spark, database("sf0.01")))
    assert text.count("WindowGroupLimit") >= 2
