"""Removal of long word sequences that repeat anywhere in the corpus.

The corpus is read as a De Bruijn graph whose edges are all runs of ``window``
consecutive words.  A run that starts at two places is a repeated edge, and the
words it covers go.  Writing every edge out would multiply the corpus, so the
graph is built compacted from the start:

1. Every edge belongs to the smallest hashed k-mer inside it, its anchor.
   Neighbouring edges of a document with the same anchor form one path piece,
   a single row with its source coordinates (document and first word).
2. Anchors seen once cannot lie on a repeated edge.  A join keeps the others.
3. An anchor whose pieces are all equal does not branch: its pieces are
   repeated whole.  So are equal pieces at a branching anchor.
4. What is left is one copy of each distinct piece at branching anchors.  Only
   these are opened into single edges, read again at their source coordinates,
   and counted.

Coordinates of repeated edges are merged into spans.  All counts are partial
aggregates.  They are written before they are joined back, so that both sides of
each join come straight from a shuffle and Spark can split the rows of a passage
that a third of the documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.llm.columns import free_name
from vigilo.llm.memory import tidy
from vigilo.llm.words import join_hashes, run_hashes, split_words
from vigilo.sources.store import materialize

WINDOW = 35
ANCHOR = 12


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each run of ``width`` values."""
    best, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        have += step
    return best


def _edges(hashes: np.ndarray, bounds: np.ndarray, window: int, anchor: int):
    """Of every edge inside one row: its first word, row, hash, anchor position and anchor hash."""
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none, none.astype(np.uint64)
    edge, kmer = run_hashes(hashes, window), run_hashes(hashes, anchor)
    place = _smallest(kmer, window - anchor + 1)
    start = np.arange(len(edge))
    row = np.searchsorted(bounds, start, "right") - 1
    inside = start + window <= bounds[row + 1]
    return start[inside], row[inside], edge[inside], place[inside], kmer[place[inside]]


def _piece_rows(window: int, anchor: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in split_words(batch.column(1)):
                start, row, edge, place, kmer = _edges(words.hashes, words.bounds, window, anchor)
                if not len(start):
                    continue
                first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])])
                last = np.r_[first[1:], len(start)] - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(words.first + row[first])).cast(id_type),
                        pa.array((start[first] - words.bounds[row[first]]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                        pa.array(kmer[first].view(np.int64)),
                        pa.array(join_hashes(edge[first], edge[last]).view(np.int64)),
                    ],
                    names=["_id", "_start", "_edges", "_anchor", "_path"],
                )

    return run


def _opened_rows(window: int, id_type: pa.DataType):
    """Single edges of the pieces listed in column ``_open`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened, ids = batch.column("_open"), batch.column("_id")
            for words in split_words(batch.column("_text")):
                if len(words.hashes) < window:
                    continue
                edge = run_hashes(words.hashes, window)
                part = opened.slice(words.first, words.last - words.first)
                fields = part.flatten()
                starts, edges, anchors, copies = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
                each = np.repeat(np.arange(len(starts)), edges)
                inner = np.arange(len(each)) - np.repeat(np.cumsum(edges) - edges, edges)
                at = starts[each] + inner
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(words.first + row[each])).cast(id_type),
                        pa.array(at.astype(np.int32)),
                        pa.array(anchors[each]),
                        pa.array(edge[words.bounds[row[each]] + at].view(np.int64)),
                        pa.array(copies[each].astype(np.int64)),
                    ],
                    names=["_id", "_start", "_anchor", "_edge", "_copies"],
                )

    return run


def _cut_rows(schema: pa.Schema, text_at: int):
    """Cut the words of each row's ``_spans`` out of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(batch.num_columns - 1)
            text = batch.column(text_at)
            for words in split_words(text):
                rows = range(words.first, words.last)
                counts = np.diff(words.bounds)
                removed = np.zeros(len(rows), np.int64)
                texts = text.slice(words.first, len(rows))
                cut = {}
                for i in np.flatnonzero(spans.slice(words.first, len(rows)).is_valid().to_numpy(zero_copy_only=False)):
                    base, end = words.bounds[i], words.offsets[i + 1]
                    at, kept = words.offsets[i], []
                    reach = 0
                    for span in sorted(spans[words.first + int(i)].as_py(), key=lambda s: s["_start"]):
                        start, stop = max(reach, span["_start"]), span["_stop"]
                        if stop <= start:
                            continue
                        removed[i] += stop - start
                        kept.append(words.data[at : max(at, words.starts[base + start])])
                        at = words.starts[base + stop] if stop < counts[i] else end
                        reach = stop
                    kept.append(words.data[at:end])
                    cut[int(i)] = b"".join(x.tobytes() for x in kept).decode("utf-8", "replace")
                if cut:
                    whole = texts.to_pylist()
                    for i, value in cut.items():
                        whole[i] = value
                    texts = pa.array(whole, text.type)
                kept_columns = [c.slice(words.first, len(rows)) for c in batch.columns[:-1]]
                kept_columns[text_at] = texts
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip([*kept_columns, pa.array(counts.astype(np.int64)), pa.array(removed)], schema)],
                    schema=schema,
                )

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Word spans covered by runs of ``window`` words that also start elsewhere.

    Returns ``(_id, _start, _stop)``, word positions from 0, ``_stop``
    exclusive; spans of a document may touch or overlap.  Null, empty and short
    texts have none.  Repeated rows count as repeats of each other.
    """
    if not 1 <= anchor <= window:
        raise ValueError("anchor must lie between 1 and window")
    from pyspark.sql.pandas.types import to_arrow_type

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = texts.schema["_id"].dataType
    arrow_id = to_arrow_type(kind)
    place = T.StructType([T.StructField("_id", kind), T.StructField("_start", T.IntegerType())])
    pieces = texts.mapInArrow(
        tidy(_piece_rows(window, anchor, arrow_id)),
        T.StructType([*place, T.StructField("_edges", T.IntegerType()), T.StructField("_anchor", T.LongType()), T.StructField("_path", T.LongType())]),
    )
    shared = materialize(pieces.groupBy("_anchor").count().where("count > 1").select("_anchor"), "shared-anchors")
    pieces = materialize(pieces.join(shared, "_anchor", "left_semi"), "repeated-pieces")

    paths = materialize(
        pieces.groupBy("_anchor", "_path", "_edges").agg(
            F.count("*").alias("_copies"), F.min(F.struct("_id", "_start")).alias("_place")
        ),
        "piece-counts",
    )
    branching = paths.groupBy("_anchor").agg(F.count("*").alias("_n"), F.min("_copies").alias("_least")).where("_n > 1 AND _least = 1")
    whole = pieces.join(paths.where("_copies > 1"), ["_anchor", "_path", "_edges"], "left_semi")

    opened = (
        paths.join(branching, "_anchor", "left_semi")
        .groupBy(F.col("_place._id").alias("_id"))
        .agg(F.collect_list(F.struct(F.col("_place._start").alias("_start"), "_edges", "_anchor", "_copies")).alias("_open"))
    )
    edges = materialize(
        texts.join(opened, texts["_id"].eqNullSafe(opened["_id"])).select(texts["_id"], "_text", "_open").mapInArrow(
            tidy(_opened_rows(window, arrow_id)),
            T.StructType([*place, T.StructField("_anchor", T.LongType()), T.StructField("_edge", T.LongType()), T.StructField("_copies", T.LongType())]),
        ),
        "single-edges",
    )
    again = materialize(
        edges.groupBy("_anchor", "_edge").agg(F.sum("_copies").alias("_n")).where("_n > 1").select("_anchor", "_edge"), "repeated-edges"
    )
    single = edges.where("_copies = 1").join(again, ["_anchor", "_edge"], "left_semi")
    return whole.select("_id", "_start", (F.col("_start") + F.col("_edges") + (window - 1)).alias("_stop")).unionByName(
        single.select("_id", "_start", (F.col("_start") + window).alias("_stop"))
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with every repeated run of ``window`` words cut out of its text.

    All rows and columns stay; ``n_words`` and ``n_removed`` (words before, and
    words removed) are added and replace columns of those names.  Every copy of
    a repeated run goes, the first one too.  White space between the words that
    stay is kept.  Null texts stay null with 0 words.  ``id_col`` names rows;
    where ids are null or repeat, rows are numbered instead.
    """
    if not docs.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        row = free_name(docs, "_row")
        numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
        return remove_repeats(numbered, row, text_col, window=window, anchor=anchor).drop(row)
    kept = docs.drop("n_words", "n_removed")
    span_id = free_name(kept, "_span_id")
    spans = (
        repeated_spans(docs, id_col, text_col, window=window, anchor=anchor)
        .groupBy(F.col("_id").alias(span_id))
        .agg(F.collect_list(F.struct("_start", "_stop")).alias(free_name(kept, "_spans")))
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([*kept.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    joined = kept.join(spans, kept[id_col].eqNullSafe(spans[span_id]), "left").drop(span_id)
    return joined.mapInArrow(tidy(_cut_rows(to_arrow_schema(schema), kept.columns.index(text_col))), schema)
