"""Day-by-day repeat discarding with resumable progress.

The full repeat rule needs, for each item's last sample of a day, the
item's first sample on any later day.  Those day heads are one partial
aggregate over the whole table (one row per item and day); their "next
head" is a window over that table, which holds digests in place of values.
Each day is then decided from its own partition plus the heads, written to a
fresh folder, and marked done with a small marker file.  A restart skips days
already marked, so no day is skipped or done twice, and nothing written
earlier is deleted: an unmarked (interrupted) attempt is simply never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.sequence import DEFAULT_BUCKET_SECONDS, time_bucket, value_digest, with_neighbours
from vigilo.operators.retention import assign_partition
from vigilo.sources.store import RunStore, list_dir, path_exists, read_text_file


def _stage(store: RunStore, samples: DataFrame, eligible: DataFrame, tz: str) -> tuple[str, str]:
    """Samples by local day, and for each eligible item's day the first sample of its next non-empty day.

    Staged samples carry a digest of their value and their place in the order
    of samples of one second, so that the first ones are found without
    reading or moving the values.
    """
    staged = store.path("samples.parquet")
    heads = store.path("item_days.parquet")
    if path_exists(store.spark, f"{heads}/_SUCCESS"):
        return staged, heads
    if not path_exists(store.spark, f"{staged}/_SUCCESS"):
        # All samples of one second are in one task, where they are numbered in order.
        by_day = assign_partition(samples, "day", tz).drop("bound").repartitionByRange("part", "clock")
        by_day = by_day.sortWithinPartitions("part", "clock", F.col("ns").asc_nulls_first(), F.col("value").asc_nulls_first())
        numbered = by_day.withColumn("_place", F.monotonically_increasing_id()).withColumn("_digest", value_digest("value"))
        store.write(numbered, staged, partition_by=["part"], mode="overwrite")
    by_day = store.spark.read.parquet(staged).join(eligible.select("itemid"), "itemid", "left_semi")
    head = F.min_by(F.struct(F.col("_digest").alias("digest")), F.struct("clock", "ns", "_place"))
    first = by_day.groupBy("itemid", "part").agg(head.alias("head"))
    w = Window.partitionBy("itemid").orderBy("part")
    days = first.select("itemid", "part", F.lead("head").over(w).alias("next_head"))
    # Partitioned by day like the samples, so each day reads only its own heads.
    store.write(days.repartition("part"), heads, partition_by=["part"], mode="overwrite")
    return staged, heads


def completed_days(store: RunStore) -> dict[str, str]:
    """Day -> output folder of every day marked done."""
    done = {}
    for name in list_dir(store.spark, store.path("progress")):
        if name.endswith(".done"):
            done[name[: -len(".done")]] = (read_text_file(store.spark, store.path("progress", name)) or "").strip()
    return done


def discard_days(rows: DataFrame, item_days: DataFrame, bucket_seconds: int) -> DataFrame:
    """Survivors of the days in ``rows`` (with ``part``).

    Every day is decided on its own: neighbours are looked up per
    ``(itemid, part)``, and a day's last sample of an item is compared with
    ``next_head``, that item's first sample of its next non-empty day.
    Items without a row in ``item_days`` are left as they are.
    """
    nb = with_neighbours(
        rows,
        ["itemid", "part"],
        ["clock", "ns"],
        ["value"],
        time_bucket("clock", bucket_seconds),
        previous=False,
        carried=[value_digest("value")],
        series=item_days.select("itemid", "part", "next_head", F.lit(True).alias("_eligible")),
    )
    following = F.coalesce("_next", "next_head")
    repeated = F.col("_eligible").isNotNull() & following.isNotNull() & value_digest("value").eqNullSafe(following["digest"])
    return nb.where(~repeated).select(*rows.columns)


def discard_unchanged_incremental(
    store: RunStore,
    samples: DataFrame,
    eligible: DataFrame,
    tz: str,
    *,
    stop_after: int | None = None,
    days_per_job: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> list[str]:
    """Process local days oldest first; return the days done in this call.

    ``store`` holds the state (use :meth:`RunStore.at` on the same folder to
    resume).  ``days_per_job`` lets one Spark job decide several
    consecutive days, each still written to its own folder and marked done
    in ascending order; ``stop_after`` ends the call after that many days.
    """
    spark = store.spark
    staged, heads = _stage(store, samples, eligible, tz)
    done = completed_days(store)
    todo = [d for d in sorted(e[len("part="):] for e in list_dir(spark, staged) if e.startswith("part=")) if d not in done]
    if stop_after is not None:
        todo = todo[:stop_after]
    processed = []
    for start in range(0, len(todo), max(1, days_per_job)):
        batch = todo[start : start + max(1, days_per_job)]
        rows = spark.read.parquet(staged).where(F.col("part").isin(batch)).select(*samples.columns, "part")
        if any(e.startswith("part=") for e in list_dir(spark, heads)):
            item_days = spark.read.parquet(heads).where(F.col("part").isin(batch))
        else:  # no eligible item has samples
            item_days = rows.select("itemid", "part", F.struct(value_digest("value")).alias("next_head")).limit(0)
        out = store.path("days", f"attempt-{uuid.uuid4().hex[:8]}")
        store.write(discard_days(rows, item_days, bucket_seconds), out, partition_by=["part"])
        for day in batch:
            folder = f"{out}/part={day}"
            store.write_text(store.path("progress", f"{day}.done"), folder if path_exists(spark, folder) else "")
            processed.append(day)
    return processed


def incremental_result(store: RunStore, columns) -> DataFrame:
    """Survivors of every completed day."""
    folders = sorted(f for f in completed_days(store).values() if f)
    if not folders:
        raise RuntimeError("no day has been completed yet")
    return store.spark.read.parquet(*folders).select(*columns)
