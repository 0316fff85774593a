"""Housekeeping: drop orphaned, unwanted and repeated rows.

Every cleanup is a function returning the surviving rows; ``removed=True``
returns the rows the cleanup would delete instead (the preview).  Survivors
and removed rows always partition the input exactly.

Lookups against configuration tables are semi and anti joins on their id
columns.  Spark's planner broadcasts the id side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at
run time) and falls back to a sort-merge join otherwise, so nothing here
assumes that a dimension table is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.sequence import DEFAULT_BUCKET_SECONDS, bucket_heads, time_bucket, value_digest, with_neighbours

# Item flags that cleanup touches: plain (0) and discovered (4) items.
CLEANUP_FLAGS = (0, 4)
# Host status codes that cleanup considers: monitored (0) and unmonitored (1).
CLEANUP_HOST_STATUS = (0, 1)

# (source, object) pairs of mon_events and the configuration table objectid points to.
ITEM_EVENT_PAIRS = ((3, 4),)
TRIGGER_EVENT_PAIRS = ((0, 0), (3, 0))


def _keep_or_removed(df: DataFrame, keys: DataFrame, on, removed: bool) -> DataFrame:
    return df.join(keys, on, "left_anti" if removed else "left_semi").select(*df.columns)


def select_items(items: DataFrame, hosts: DataFrame, value_type: int) -> DataFrame:
    """Items of one value type with flags 0 or 4 on hosts with status 0 or 1.

    Item status, history and trends do not matter.  Items whose host is
    absent or a template are left out.
    """
    live_hosts = hosts.where(F.col("status").isin(*CLEANUP_HOST_STATUS)).select("hostid")
    chosen = items.where((F.col("value_type") == value_type) & F.col("flags").isin(*CLEANUP_FLAGS))
    return chosen.join(live_hosts, "hostid", "left_semi").select(*items.columns)


def pair_condition(pairs: Sequence[tuple[int, int]]):
    cond = F.lit(False)
    for source, obj in pairs:
        cond = cond | ((F.col("source") == source) & (F.col("object") == obj))
    return cond


def drop_orphan_events(
    events: DataFrame,
    items: DataFrame,
    triggers: DataFrame,
    *,
    item_pairs: Sequence[tuple[int, int]] = ITEM_EVENT_PAIRS,
    trigger_pairs: Sequence[tuple[int, int]] = TRIGGER_EVENT_PAIRS,
    removed: bool = False,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Events left after removing item and trigger events whose parent is gone.

    An event whose ``(source, object)`` is in ``item_pairs`` needs an item
    with ``itemid = objectid``; one in ``trigger_pairs`` needs a trigger.
    Every other pair is kept whatever ``objectid`` holds.  ``scope`` names
    columns that separate databases read together (such as ``server`` and
    ``db``); parents are then looked up within the same database only.

    Plan: each event is labelled with the kind of parent it needs, and one
    join finds all parents, so events are read once.  As every parent is
    there once, a flapping trigger's rows can be split over many tasks.
    """
    keys = ["_kind", "objectid", *scope]
    parents = items.select(F.lit("item").alias("_kind"), F.col("itemid").alias("objectid"), *scope).unionByName(
        triggers.select(F.lit("trigger").alias("_kind"), F.col("triggerid").alias("objectid"), *scope)
    )
    kind = F.when(pair_condition(item_pairs), "item").when(pair_condition(trigger_pairs), "trigger")
    found = events.withColumn("_kind", kind).join(parents.distinct().withColumn("_found", F.lit(True)), keys, "left")
    orphan = F.col("_kind").isNotNull() & F.col("_found").isNull()
    return found.where(orphan if removed else ~orphan).select(*events.columns)


def drop_orphan_samples(samples: DataFrame, items: DataFrame, *, removed: bool = False, scope: Sequence[str] = ()) -> DataFrame:
    """Samples whose item still exists (or, with ``removed``, those whose item is gone).

    Each row is judged alone, so repeated rows stay repeated.  ``scope`` as
    in :func:`drop_orphan_events`.
    """
    return _keep_or_removed(samples, items.select("itemid", *scope), ["itemid", *scope], removed)


def drop_orphan_audit_details(details: DataFrame, auditlog: DataFrame, *, removed: bool = False) -> DataFrame:
    """Audit detail rows whose audit record still exists."""
    return _keep_or_removed(details, auditlog.select("auditid"), "auditid", removed)


def unkept_items(items: DataFrame, value_type: int, retention_column: str) -> DataFrame:
    """Ids of items of ``value_type`` with flags 0 or 4 that are disabled or keep nothing.

    Only the exact one-character retention string ``'0'`` means "keep none";
    ``'0d'``, ``' 0'`` or macros do not count.
    """
    return items.where(
        (F.col("value_type") == value_type)
        & F.col("flags").isin(*CLEANUP_FLAGS)
        & ((F.col("status") == 1) | (F.col(retention_column) == "0"))
    ).select("itemid")


def purge_unkept_samples(
    samples: DataFrame,
    items: DataFrame,
    value_type: int,
    retention_column: str = "history",
    *,
    removed: bool = False,
) -> DataFrame:
    """Samples left after deleting those of disabled items or items keeping no history.

    Use ``retention_column='trends'`` for trend tables.  Samples of absent
    items, of other value types and flags all survive.
    """
    unkept = unkept_items(items, value_type, retention_column)
    return samples.join(unkept, "itemid", "left_semi" if removed else "left_anti").select(*samples.columns)


def discard_unchanged(
    samples: DataFrame,
    eligible: DataFrame | None = None,
    *,
    compat: bool = False,
    removed: bool = False,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Drop each sample whose next sample of the same item has an equal value.

    Samples of an item are ordered by ``(clock, ns)`` and then by value,
    nulls first.  A sample is removed when a next sample exists and its
    value equals this one (two nulls are equal; comparison is exact), so
    ``a a b b a`` keeps positions 2, 4 and 5 and each item's last sample
    survives.  Only items in ``eligible`` (a frame with ``itemid``) are
    touched; other samples pass through.

    ``compat=True`` applies the original rule: a sample is flagged when a
    next sample exists whose value is not null and this value is null,
    equal to it, or the literal ``'zero'``; then every sample of the item
    sharing a flagged sample's ``clock`` is removed.

    The neighbour lookup is bucketed by time (see
    :mod:`vigilo.functions.sequence`), so a very busy item is spread over
    many tasks.  Samples are shuffled and read once; what is looked up for them are
    digests of the neighbours' values and the item's eligibility.
    """
    cols = samples.columns
    bucket = time_bucket("clock", bucket_seconds)
    touched = None if eligible is None else eligible.select("itemid").distinct().withColumn("_eligible", F.lit(True))
    nb = with_neighbours(
        samples,
        "itemid",
        ["clock", "ns"],
        ["value"],
        bucket,
        previous=False,
        keep_bucket=compat,
        carried=[value_digest("value")],
        series=touched,
        heads=bucket_heads(samples, ["itemid"], ["clock", "ns"], "value", bucket),
    )
    may_drop = F.lit(True) if eligible is None else F.coalesce(F.col("_eligible"), F.lit(False))
    nxt = F.col("_next.digest")
    has_next = may_drop & F.col("_next").isNotNull()
    same = value_digest("value").eqNullSafe(nxt)
    if not compat:
        drop = has_next & same
        return nb.where(drop if removed else ~drop).select(*cols)
    flagged = has_next & nxt.isNotNull() & (F.col("value").isNull() | same | (F.col("value") == "zero"))
    same_second = Window.partitionBy("itemid", "_bucket", "clock")
    marked = nb.withColumn("_hit", F.max(F.coalesce(flagged, F.lit(False)).cast("int")).over(same_second))
    return marked.where((F.col("_hit") == 1) if removed else (F.col("_hit") == 0)).select(*cols)
