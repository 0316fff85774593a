"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.sources.store import materialize


# Nodes that a task holds at once while it joins its own links.
PIECE = 1 << 19


def _join_pieces(nodes: int):
    """Hang every node on the smallest one that links of the same piece reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(x):
            while (up := above.setdefault(x, x)) != x:
                above[x] = x = above[up]
            return x

        def stars(kind: pa.DataType) -> pa.RecordBatch:
            pairs = [(x, y) for x in list(above) if (y := top(x)) != x]
            above.clear()
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], kind) for i in (0, 1)], names=["a", "b"])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = top(a), top(b)
                above[max(a, b)] = min(a, b)
                if len(above) >= nodes:
                    yield stars(kind)
        if above:
            yield stars(kind)

    return run


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node on its smallest neighbour."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = both.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame, piece: int = PIECE) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Tasks first join the links they hold, ``piece`` nodes at a time, which leaves
    at most one link for each node of a piece.  If there are more pieces than
    one, their links are joined by shuffles: it alternates two steps that hang neighbours on the smallest node around them
    until nothing moves; the number of steps grows with the logarithm of the
    longest chain.  Loops and repeated links do no harm; null ends are left out.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pieces = -(-2 * edges.count() // piece)
    edges = materialize(edges.coalesce(max(1, pieces)).mapInArrow(_join_pieces(piece), edges.schema), "joined-links")
    before = mark(edges) if pieces > 1 else (0, None)
    while before[0]:
        edges = materialize(_stars(_stars(edges, True), False), "stars")
        now = mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
