"""Mixing text sources to target shares, with a limit on repetition.

Targets come from capped water-filling: every source gets words in proportion
to its weight, sources that would repeat more often than allowed stop there, and
what they leave is shared out again by weight until none is above its cap.
Documents are then drawn by a seeded hash: all of them as often as the source
repeats whole, and those below a cut for the fraction that is left.  The cut is
one number per source, so texts are neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.columns import free_name
from vigilo.llm.words import WORD_PATTERN
from vigilo.sources.store import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
# A source's documents are counted in this many hash ranges to find its cut.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def water_fill(sources: DataFrame, total: Column | float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources (source_size, weight, ...)``, one row per source.

    Targets add up to ``total`` or, if that is less, to all caps together.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("weight"), F.col("source"))
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("_level", (total - capped) / open_weight).withColumn("_place", F.row_number().over(order))
    below = F.when(F.col("_level") * F.col("weight") < cap, F.struct("_place", "_level"))
    levels = levels.withColumn("_water", F.min(below).over(Window.partitionBy())["_level"])
    return levels.withColumn("target", F.coalesce(F.least(cap, F.col("_water") * F.col("weight")), cap)).drop("_level", "_place", "_water")


def plan_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
    weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = 0,
) -> tuple[DataFrame, Column]:
    """One row per source with its target and cut, and a document's place in the seeded order.

    Sources in code point order, null last, take the weights in turn.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), 1)
    sizes = materialize(docs.select(F.col(source_col).alias("source"), place.alias("place"), word_count(F.col(text_col)).alias("size")), "sizes")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    sources = water_fill(sources, F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(epochs + 1e-9)).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    sources = materialize(sources, "source-targets")

    part = F.floor(F.col("place") / F.lit(2**63 // RANGES)).alias("part")
    ranges = sizes.groupBy("source", part).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size")
    named = lambda df: df.join(sources.select(F.col("source").alias("_s"), "rest"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    edge = named(ranges.withColumn("before", before)).where("before <= rest").groupBy("source").agg(F.max_by(F.struct("part", "before"), "part").alias("edge"))
    edge = edge.select(F.col("source").alias("_s"), F.col("edge.part").alias("_part"), F.col("edge.before").alias("before"))
    inside = named(sizes.withColumn("part", part)).join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("part") == F.col("_part"))).drop("_s")
    # The document at the edge is drawn if that brings the source nearer to its target.
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size") / 2
    inside = inside.withColumn("reached", reached).groupBy("source").agg(
        F.max(F.when((F.col("reached") <= F.col("rest")) & (F.col("rest") > 0), F.col("place"))).alias("last"), F.min("part").alias("part")
    )
    cut = F.coalesce("last", F.col("part") * F.lit(2**63 // RANGES) - 1)
    cuts = inside.select(F.col("source").alias("_s"), cut.alias("cut"))
    return materialize(sources.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s"), "source-cuts"), place


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each document, and its source's ``source_size`` and ``target``.

    Sizes are words.  A null or empty text has size 0; a source without words
    has target 0.  Equal input gives equal draws.  ``copies`` never exceeds the
    maximum number of epochs, rounded up.  Columns of these names are replaced.
    Rows that repeat, id and text, are drawn together.
    """
    plan, place = plan_mix(docs, id_col, text_col, source_col, **options)
    own = docs.drop("source_size", "target", "copies")
    at, name, row = (free_name(own, n) for n in ("_place", "_source", "_plan"))
    plan = plan.select(F.col("source").alias(name), F.struct("source_size", "target", "whole", "rest", "cut").alias(row))
    own = own.withColumn(at, place)
    of = lambda c: F.col(f"{row}.{c}")
    copies = F.coalesce(of("whole"), F.lit(0)) + F.when((of("rest") > 0) & (F.col(at) <= of("cut")), 1).otherwise(0)
    joined = own.join(plan, own[source_col].eqNullSafe(plan[name]), "left")
    return joined.withColumns({"source_size": of("source_size"), "target": of("target"), "copies": copies.cast("int")}).drop(at, name, row)


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says, without the columns that ``mix_sources`` added."""
    copy = free_name(mixed, "_copy")
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop(copy, "copies", "source_size", "target")
