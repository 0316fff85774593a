"""Previous and next sample of the same series, without one task per series.

Per-series windows (``lag``/``lead`` over ``partitionBy(itemid)``) put every
sample of an item into one task.  In monitoring data one busy item can hold
a large share of all samples, so that task would hold it all.  Here each
series is cut into time buckets: the window runs per ``(key, bucket)``,
and the first and last sample of every bucket (a partial aggregate, one row
per bucket) are joined back to patch the rows at bucket edges.  The result
equals the unbucketed window for any bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.sources.store import materialize

DEFAULT_BUCKET_SECONDS = 3600


def with_neighbours(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    *,
    previous: bool = True,
    following: bool = True,
    keep_bucket: bool = False,
    carried: Sequence[Column] | None = None,
    series: DataFrame | None = None,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Add ``_prev`` and/or ``_next``: structs of ``values`` of the neighbouring row.

    Rows are ordered by ``order`` and then by ``values`` (ascending, nulls
    first); ``bucket`` must be non-decreasing in that order (for example
    ``floor(clock / 3600)``).  ``_prev``/``_next`` are null for a series'
    first/last row.  Helper columns are dropped, except ``_bucket`` when
    ``keep_bucket`` is set: the output stays hash-partitioned by
    ``(key, _bucket)``, so a later window on ``(key, _bucket, ...)`` needs no
    new shuffle.  ``key`` is one column or several that together name a series.

    ``carried`` are the fields to take from a neighbour in place of
    ``values``, such as a digest where long texts are only compared.
    ``series`` has one row per series; its further columns are added to the
    series' rows, without another shuffle of these.
    ``heads``, from :func:`bucket_heads`, are the first rows of all buckets, for
    callers that need ``_next`` only; the rows are then read once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = list(values)
    sort_key = [*order, *[v for v in values if v not in order]]
    # Dealt by key and bucket here, as Spark would keep a layout by key alone that an earlier join left.
    dealt = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    framed = dealt
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in sort_key])
    row = F.struct(*(carried or [F.col(v) for v in values]))
    if previous:
        framed = framed.withColumn("_rn", F.row_number().over(w)).withColumn("_in_prev", F.lag(row).over(w))
    if following:
        framed = framed.withColumn("_in_next", F.lead(row).over(w))

    # Taken from the dealt rows, so that one shuffle serves both sides of the join.  The keys pass through max(), as
    # Spark would otherwise move the join's null filter on them below that shuffle, which then differs from the other side's.
    edge_key = F.struct(*[F.col(c) for c in sort_key])
    edges = heads if heads is not None else dealt.groupBy(*[F.col(k).alias(f"_group_{k}") for k in [*keys, "_bucket"]]).agg(
        *[F.max(k).alias(k) for k in [*keys, "_bucket"]], F.min_by(row, edge_key).alias("_first"), F.max_by(row, edge_key).alias("_last")
    )
    ew = Window.partitionBy(*keys).orderBy("_bucket")
    edge_cols = [*keys, "_bucket"]
    if previous:
        edge_cols.append(F.lag("_last").over(ew).alias("_before"))
    if following:
        edge_cols.append(F.lead("_first").over(ew).alias("_after"))
    edges = edges.select(*edge_cols)
    if series is not None:
        edges = edges.join(series, keys, "left")

    out = framed.join(edges, [*keys, "_bucket"], "left")
    helpers = [] if keep_bucket else ["_bucket"]
    if previous:
        out = out.withColumn("_prev", F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_in_prev")))
        helpers += ["_rn", "_in_prev", "_before"]
    if following:
        out = out.withColumn("_next", F.when(F.col("_in_next").isNull(), F.col("_after")).otherwise(F.col("_in_next")))
        helpers += ["_in_next", "_after"]
    return out.drop(*helpers)


def bucket_heads(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Digest of the first ``value`` of every bucket, as ``(keys, _bucket, _first)``.

    Long values would cost as much to move as the table itself, so the rows are
    compared by ``order`` and hold digests.  Only where different values share a
    bucket's first place are the values themselves compared.
    """
    group = [*keys, "_bucket"]
    placed = df.withColumn("_bucket", bucket)
    digest = F.struct(value_digest(value))
    short = placed.select(*group, F.struct(*order).alias("_place"), digest.alias("_row")).repartition(*group)
    places = short.groupBy(*group, "_place").agg(F.min("_row").alias("_first"), F.max("_row").alias("_other"))
    heads = places.groupBy(*group).agg(F.min(F.struct("_place", "_first", "_other")).alias("_head")).select(*group, "_head.*")
    heads = materialize(heads, "bucket-heads")
    shared = heads.where(~F.col("_first").eqNullSafe(F.col("_other"))).select(*group, "_place")
    if shared.isEmpty():
        return heads.select(*group, "_first")
    # Written, so that Spark knows how few they are and need not shuffle the table to find their values.
    shared = materialize(shared, "shared-places")
    least = (
        placed.withColumn("_place", F.struct(*order))
        .join(shared.withColumnsRenamed({c: f"_shared_{c}" for c in shared.columns}), _same([*group, "_place"]), "left_semi")
        .groupBy(*group)
        .agg(F.min_by(digest, F.struct(value)).alias("_least"))
    )
    return heads.join(least, group, "left").select(*group, F.coalesce("_least", "_first").alias("_first"))


def _same(columns: Sequence[str]) -> Column:
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_shared_{c}")) for c in columns])


def time_bucket(clock: str = "clock", seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.col(clock) / F.lit(seconds))


def value_digest(value: str) -> Column:
    """A short stand-in for a text that is only compared for equality (null for null)."""
    return F.unhex(F.sha2(F.col(value).cast("string"), 256)).alias("digest")
