"""How far the word use of each source lies from that of the other sources in its language.

Terms get numbers, 64 to a word of a bitmap.  For every source and every count, a
bitmap says which terms occur so often there.  Two of them combined by AND, and the
bits counted, tell how many terms have one count in one source and another count in
the other; all these terms differ by the same amount, so one product adds them all.
Terms that a source lacks are what its bitmaps leave out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.sources.store import materialize

# Letters and everything beyond ASCII; A-Z count as a-z.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Distinct counts that a task holds before it hands them on.
HELD = 1 << 19


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within a task."""
    counts: dict[tuple[str, str], dict[bytes, list[int]]] = defaultdict(dict)
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            if not own:
                continue
            n, docs = zip(*own.values())
            terms = pa.array(list(own), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own)), pa.array([source] * len(own)), terms, pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            own = counts[lang, source]
            held -= len(own)
            for term, n in Counter(TERM.findall(text.as_buffer().to_pybytes().lower())).items():
                known = own.get(term)
                if known:
                    known[0] += n
                    known[1] += 1
                else:
                    own[term] = [n, 1]
            held += len(own)
            if held > HELD:
                yield from rows()
                counts.clear()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term and the documents that hold it."""
    texts = docs.select("lang", "source", F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    partial = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``kept`` terms, in billionths and exact."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * kept).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, whole)


def _pair_sums(groups: dict[str, tuple[list[str], np.ndarray]]):
    """Differences of all pairs of a language's sources, added up over the term blocks of a task."""

    def add(sums: np.ndarray, absent: np.ndarray, source: np.ndarray, p: np.ndarray, bits: np.ndarray) -> None:
        """Add one block: row i says which terms (``bits``) have share ``p`` in ``source``."""
        order = np.argsort(source, kind="stable")
        source, p, bits = source[order], p[order], bits[order]
        here, first = np.unique(source, return_index=True)
        size = np.bitwise_count(bits).astype(np.int64)
        terms = int(np.bitwise_count(np.bitwise_or.reduce(bits)))
        own = np.zeros(len(absent), np.int64)
        own[here] = np.add.reduceat(size, first)
        for at, rows in zip(here, np.split(np.arange(len(source)), first[1:])):
            joint = np.bitwise_count(bits[rows, None] & bits).astype(np.int64)
            # Terms that both sources hold, then those that only this one holds.
            sums[at, here] += np.add.reduceat((joint * np.abs(p[rows, None] - p)).sum(0), first)
            both = np.zeros((len(rows), len(absent)), np.int64)
            both[:, here] = np.add.reduceat(joint, first, axis=1)
            alone = ((size[rows, None] - both) * np.abs(p[rows, None] - absent)).sum(0)
            sums[at] += alone
            sums[:, at] += alone
            # Terms that neither holds; every pair of sources is met from both sides, or by the rest below.
            neither = terms - own[at] - own + both.sum(0)
            sums[at] += neither * np.abs(absent[at] - absent)
        gone = np.setdiff1d(np.arange(len(absent)), here)
        sums[gone] += (terms - own) * np.abs(absent[gone, None] - absent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        number = {lang: {s: i for i, s in enumerate(sources)} for lang, (sources, _) in groups.items()}
        for batch in batches:
            for lang, levels in zip(batch.column("lang").to_pylist(), batch.column("levels")):
                sources, absent = groups[lang]
                if lang not in sums:
                    sums[lang] = np.zeros((len(absent), len(absent)), np.int64)
                source, p, bits = levels.values.flatten()
                known = np.array([number[lang][s] for s in source.to_pylist()])
                add(sums[lang], absent, known, p.to_numpy(), bits.to_numpy().view(np.uint64))
        for lang, found in sums.items():
            sources = groups[lang][0]
            for source, row in zip(sources, found):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sources)), pa.array([source] * len(sources)), pa.array(sources), pa.array(row)], names=["lang", "source", "item", "value"])

    return run


def audit_sources(docs: DataFrame, text_col: str = "text", *, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source's word use differs within its language.

    A language's terms are those in at least ``least_documents`` of its documents.  Each
    term has a share of a source's occurrences of them, in billionths, smoothed so that
    no share is zero.  Part ``pair`` has every other source of the language with the sum
    of all terms' differences in share; part ``term`` has the ``top_terms`` terms that the
    source uses more than its language does.  Ties go by name.  Null texts, languages and
    sources are empty; sources without terms are listed too.  Other columns are ignored.

    The sources with their totals are sent to every task.  There is one row for each,
    and the result has the square of that.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    own = docs.select(empty("lang"), empty("source"), F.col(text_col).alias("text"))
    counts = materialize(term_counts(own), "term-counts")
    # Frequent terms come first: terms that share a bitmap then have few distinct counts in each source.
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    ordered = terms.repartitionByRange("lang", F.desc("total"), "term").sortWithinPartitions("lang", F.desc("total"), "term")
    terms = materialize(ordered.select("lang", "term", "total", F.monotonically_increasing_id().alias("number")), "terms")
    kept = materialize(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "total", "number"), "kept-counts")

    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("lang_n"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = own.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = materialize(groups.fillna(0), "sources")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("source_n"), F.col("kept")))

    more = shares.select("lang", "source", F.col("term").alias("item"), (F.col("p") - share(F.col("total"), F.col("lang_n"), F.col("kept"))).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    used_more = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int"))
    levels = shares.groupBy("lang", F.floor(F.col("number") / 64).alias("block"), "source", "p").agg(F.bit_or(bit).alias("bits"))
    blocks = levels.groupBy("lang", "block").agg(F.collect_list(F.struct("source", "p", "bits")).alias("levels"))
    absent: dict[str, list[tuple[str, int]]] = defaultdict(list)
    for r in groups.where("kept > 0").select("lang", "source", share(F.lit(0), F.col("source_n"), F.col("kept")).alias("p")).orderBy("lang", "source").toLocalIterator():
        absent[r.lang].append((r.source, r.p))
    known = {lang: ([s for s, _ in rows], np.array([p for _, p in rows], np.int64)) for lang, rows in absent.items()}
    sums = blocks.select("lang", "levels").mapInArrow(_pair_sums(known), "lang string, source string, item string, value long")
    # Sources of a language without terms differ by nothing.
    listed = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").withColumn("value", F.lit(0).cast("long"))
    pairs = sums.unionByName(listed).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    columns = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(used_more, "term"))
