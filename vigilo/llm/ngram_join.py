"""Documents whose word n-gram sets overlap by a given Jaccard share, and their groups.

The corpus is a sparse matrix with a row for every distinct set of n-grams and
a column for every n-gram.  Two documents are alike when the product of their
rows, the overlap, reaches a bound that follows from their sizes.  The product
is never computed whole:

* Equal sets become one matrix row, whatever the number of copies.
* Two alike sets of ``n`` n-grams must share one of their first
  ``n - ceil(share * n) + 1`` in any common order.  Only these entries are
  multiplied.  The order puts frequent n-grams last, so a passage that many
  documents hold brings few of them together.
* Columns are blocks.  Small blocks are multiplied out.  In a large block all
  rows are first compared with a few pivots, and linked rows count as one group
  from then on.  Of the rest only rows outside the block's main group are
  compared, so a block of near copies costs its size and not its square.
* A pair is discarded as soon as its sizes, the places of a shared n-gram, or a lower bound on the number of
  n-grams the two do not share, rule the overlap out.  The rest is counted in
  full.

Every pair that can reach the bound is either counted or already connected, so
the groups are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.llm.graph import components
from vigilo.llm.memory import tidy
from vigilo.llm.words import mix, run_hashes, split_words
from vigilo.sources.store import materialize

NGRAM = 5
PERCENT = 80
# Frequent n-grams that get a place of their own in the order.  The number only
# bounds what is broadcast (16 bytes each); groups are the same for any value.
FREQUENT = 1 << 20
# An n-gram is reported as frequent by a batch that holds it in this share of its rows.
FREQUENT_SHARE = 1 / 2000
# Bits that mark shared n-grams while entries are picked.  The number only bounds
# what is broadcast (32 MB); with more n-grams than bits more entries pass and are joined.
SHARED_BITS = 1 << 28
# Parities of a set are this many bits, doubled until there is one for each n-gram.
PARITY_BITS = 1024
# Up to this many rows all pairs of a block are compared at once, so their number stays in proportion to the entries.
SMALL_BLOCK = 32
# A block is multiplied in pieces of about so many rows.
BLOCK_ROWS = 16_384
# Rows of a larger block that all others are compared with first.
PIVOTS = 12


def _sets(column: pa.Array, ngram: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of each text; A-Z count as a-z."""
    for words in split_words(column, lower=True):
        runs = run_hashes(words.hashes, ngram) if len(words.hashes) >= ngram else None
        for i in range(words.last - words.first):
            a, b = words.bounds[i], words.bounds[i + 1]
            if b - a >= ngram:
                yield words.first + i, np.unique(runs[a : b - ngram + 1])
            elif b > a:
                yield words.first + i, mix(run_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a))
            else:
                yield words.first + i, np.zeros(0, np.uint64)


def _frequent_rows(ngram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = max(3, int(FREQUENT_SHARE * len(batch)))
            every = np.concatenate([np.zeros(0, np.uint64), *(s for _, s in _sets(batch.column(0), ngram))])
            every.sort()
            # Most n-grams are rare, so only the others are counted: equal values stand side by side.
            grams = np.unique(every[least - 1 :][every[least - 1 :] == every[: max(0, len(every) - least + 1)]])
            count = np.searchsorted(every, grams, "right") - np.searchsorted(every, grams)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(count)], names=["gram", "n"])

    return run


def _matrix_rows(ngram: int, percent: int, frequent, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, weights = frequent.value
        for batch in batches:
            size, low, high, parity, lead = [], [], [], [], []
            for _, grams_of in _sets(batch.column(1), ngram):
                n = len(grams_of)
                size.append(n)
                low.append(int(mix(grams_of).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                high.append(int(mix(~grams_of).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                width = PARITY_BITS << max(0, (n - 1) // PARITY_BITS).bit_length()
                bits = np.bincount((grams_of >> np.uint64(20)).astype(np.int64) % width, minlength=width) & 1
                parity.append(np.packbits(bits.astype(bool)).view(np.int64))
                first = n - (n * percent + 99) // 100 + 1 if n else 0
                if n and len(grams):
                    at = np.minimum(np.searchsorted(grams, grams_of), len(grams) - 1)
                    weight = np.where(grams[at] == grams_of, weights[at], 0)
                    if weight.any():
                        grams_of = grams_of[np.argsort(weight, kind="stable")]
                lead.append(grams_of[:first].view(np.int64))
            lists = lambda x: pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum([len(v) for v in x])].astype(np.int32)), pa.array(np.concatenate(x) if x else np.zeros(0, np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(id_type), pa.array(size, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), lists(parity), lists(lead)],
                names=["id", "n", "low", "high", "parity", "lead"],
            )

    return run


def _marks(grams: DataFrame) -> np.ndarray:
    """A bit for each n-gram, by its lowest bits."""
    place = F.col("gram").bitwiseAND(SHARED_BITS - 1)
    words = grams.groupBy(F.shiftright(place, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(gram & 63 as int)))").alias("bits")).toArrow()
    marks = np.zeros(SHARED_BITS // 64, np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return marks


def _marked_entries(marks):
    """An entry ``(id, n, pos, gram)`` for each n-gram of the first ones whose bit is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = marks.value
        for batch in batches:
            lead = batch.column("lead")
            grams = lead.flatten().to_numpy(zero_copy_only=False)
            length = pc.list_value_length(lead).to_numpy(zero_copy_only=False)
            place = grams & (SHARED_BITS - 1)
            keep = np.flatnonzero((bits[place >> 6] >> (place & 63)) & 1)
            row = np.repeat(np.arange(len(batch)), length)[keep]
            pos = keep - (np.cumsum(length) - length)[row]
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("n").take(rows), pa.array(pos.astype(np.int32)), pa.array(grams[keep])], names=["id", "n", "pos", "gram"]
            )

    return run


def _set_rows(ngram: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, grams in _sets(batch.column(1), ngram):
                values = pa.ListArray.from_arrays(pa.array([0, len(grams)], pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1).cast(id_type), values], names=["id", "grams"])

    return run


def _reachable(a: str, b: str, percent: int) -> Column:
    """Whether two rows that share the n-gram of these entries can still reach the bound.

    Every pair meets at the first n-gram that it shares.  Nothing shared lies before
    that one, and after it at most as much as the shorter side has there.
    """
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.pos"), F.col(f"{b}.pos")
    return F.least(n - i, m - j) * (100 + percent) >= (n + m) * percent


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != "id"])


def _folded(parity: Column, longs: Column) -> Column:
    """Parities as a narrower array has them: every ``longs``-th entry falls on the same place."""
    fold = lambda i: F.aggregate(F.sequence(i, F.size(parity) - 1, longs), F.lit(0).cast("long"), lambda x, k: x.bitwiseXOR(F.get(parity, k)))
    return F.when(F.size(parity) == longs, parity).otherwise(F.transform(F.sequence(F.lit(0), longs - 1), fold))


def _possible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose n-grams not shared, as far as parities show, leave the bound in reach."""
    longs = F.least(F.size("a_parity"), F.size("b_parity"))
    apart = F.aggregate(F.zip_with(_folded(F.col("a_parity"), longs), _folded(F.col("b_parity"), longs), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    near = apart * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)
    both = pairs.distinct().join(_side(rows, "a"), "a").join(_side(rows, "b"), "b")
    return materialize(both.where(near).select("a", "b"), "possible-pairs")


def _multiply(percent: int, id_type: pa.DataType):
    """Pairs of two pieces of a block, from different groups, that can reach the bound."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        side = lambda t: (*(t.column(c).to_numpy() for c in ("n", "pos")), t.column("parity").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(t), -1))
        ids = [t.column("id").combine_chunks() for t in (left, right)]
        groups = np.unique(np.concatenate([t.column("id_group").to_numpy() for t in (left, right)]), return_inverse=True)[1]
        found = [], []
        if len(left) and len(right):
            (n, i, x), (m, j, y) = side(left), side(right)
            for first in range(0, len(left), 16):
                part = slice(first, first + 16)
                total = n[part, None] + m
                reach = np.minimum(n[part, None] - i[part, None], m - j) * (100 + percent) >= total * percent
                a, b = np.nonzero(reach & (groups[: len(left)][part, None] != groups[len(left) :]))
                apart = np.bitwise_count(x[part][a] ^ y[b]).sum(1, dtype=np.int64)
                near = apart * (100 + percent) <= total[a, b] * (100 - percent)
                found[0].append(a[near] + first)
                found[1].append(b[near])
        at = [np.concatenate(f) if f else np.zeros(0, np.int64) for f in found]
        a, b = (x.take(pa.array(k)).cast(id_type) for x, k in zip(ids, at))
        lower = pc.less(a, b)
        return pa.table({"a": pc.if_else(lower, a, b), "b": pc.if_else(lower, b, a)})

    return run


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap, counted in full, reaches the bound."""
    shared, total = F.size(F.array_intersect("a_grams", "b_grams")), F.size("a_grams") + F.size("b_grams")
    both = pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
    return both.where(shared * 100 >= (total - shared) * percent).select("a", "b")


def ngram_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, ngram: int = NGRAM, percent: int = PERCENT):
    """Rows of the matrix ``(id, n, low, high)`` and links ``(a, b)`` that connect every group of alike sets.

    ``a`` and ``b`` stand for all documents with their set, each by its smallest id.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType
    arrow_id = to_arrow_type(kind)
    top = (
        texts.select("text").mapInArrow(tidy(_frequent_rows(ngram)), "gram long, n long")
        .groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    )
    grams = top.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    frequent = spark.sparkContext.broadcast((grams[order], top.column("n").to_numpy()[order]))
    longs = T.ArrayType(T.LongType())
    matrix = materialize(
        texts.mapInArrow(
            tidy(_matrix_rows(ngram, percent, frequent, arrow_id)),
            T.StructType([T.StructField("id", kind), *[T.StructField(c, T.LongType()) for c in ("n", "low", "high")], T.StructField("parity", longs), T.StructField("lead", longs)]),
        ),
        "ngram-rows",
    )
    distinct = materialize(matrix.where("n > 0").groupBy("n", "low", "high").agg(F.min("id").alias("id")), "distinct-sets")
    # Most n-grams occur once.  Only entries of the others leave the task that reads their row.
    shared = matrix.select(F.explode("lead").alias("gram")).groupBy("gram").count().where("count > 1")
    marks = spark.sparkContext.broadcast(_marks(shared))
    entry = T.StructType([T.StructField("id", kind), T.StructField("n", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("gram", T.LongType())])
    lead = matrix.select("id", "n", "lead").mapInArrow(tidy(_marked_entries(marks)), entry)
    lead = materialize(lead.join(distinct.select("id"), "id", "left_semi").dropDuplicates(["id", "gram"]), "marked-entries")
    blocks = lead.groupBy("gram").agg(F.count("*").alias("block")).where("block > 1")
    entries = materialize(lead.join(materialize(blocks, "shared-ngrams"), "gram"), "shared-entries")
    rows = matrix.select("id", "n", "parity").join(entries.select("id").distinct(), "id").dropDuplicates(["id"])
    rows = materialize(rows, "compared-rows")

    a, b = entries.where(F.col("block") <= SMALL_BLOCK).alias("a"), entries.alias("b")
    pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") < F.col("b.id")) & _reachable("a", "b", percent))
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    large = entries.where(F.col("block") > SMALL_BLOCK)
    pivot = [F.min(F.struct(F.xxhash64("id", F.lit(i)).alias("h"), "id", "n", "pos")) for i in range(PIVOTS)]
    pivots = large.groupBy("gram").agg(F.array_distinct(F.array(*pivot)).alias("p")).select("gram", F.inline("p"))
    a, b = large.alias("a"), materialize(pivots, "pivots").alias("b")
    pairs = pairs.union(
        a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") != F.col("b.id")) & _reachable("a", "b", percent))
        .select(F.least("a.id", "b.id"), F.greatest("a.id", "b.id"))
    )
    possible = _possible(pairs, rows, percent)
    members = possible.select(F.col("a").alias("id")).union(possible.select("b")).union(large.select("id")).distinct()
    members = materialize(members, "compared-ids")
    sets = materialize(
        texts.join(members, "id").dropDuplicates(["id"]).select("id", "text").mapInArrow(
            tidy(_set_rows(ngram, arrow_id)), T.StructType([T.StructField("id", kind), T.StructField("grams", longs)])
        ),
        "compared-sets",
    )

    # One or two pairs of every row connect most groups; then only pairs across groups are counted.
    both = possible.unionByName(possible.select(F.col("b").alias("a"), F.col("a").alias("b")))
    few = both.groupBy("a").agg(F.array(F.min("b"), F.max("b")).alias("b")).select("a", F.explode("b").alias("b"))
    few = few.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(_alike(materialize(few, "first-pairs"), sets, percent), "first-links")
    group = materialize(components(links), "groups")
    named = lambda df, c: df.join(group.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")), c, "left").withColumn(
        f"{c}_group", F.coalesce(f"{c}_group", c)
    )
    rest = named(named(possible, "a"), "b").where("a_group <> b_group").select("a", "b")

    large = materialize(named(large, "id"), "grouped-entries")
    main = large.groupBy("gram", "id_group").count().groupBy("gram").agg(F.max(F.struct("count", "id_group")).alias("m"), F.count("*").alias("groups"), F.sum("count").alias("rows"))
    lefts = F.ceil((F.col("rows") - F.col("m.count")) / BLOCK_ROWS).cast("int")
    main = materialize(main.where("groups > 1").select("gram", F.col("m.id_group").alias("main"), lefts.alias("lefts")), "main-groups")
    bits = rows.select("id", _folded(F.col("parity"), F.lit(PARITY_BITS // 64)).alias("parity"))
    pieces = F.ceil(F.col("block") / BLOCK_ROWS).cast("int")
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    names = ["gram", "left", "piece", "id", "id_group", "n", "pos", "parity"]
    other = large.join(main, "gram").where("id_group <> main").join(bits, "id").withColumn("left", part(F.col("lefts"))).withColumn("piece", each(pieces))
    every = large.join(main, "gram").join(bits, "id").withColumn("left", each(F.col("lefts"))).withColumn("piece", part(pieces))
    pair = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    other, every = (df.select(*[F.col(c).alias(c) for c in names]) for df in (other, every))
    across = other.groupBy("gram", "left", "piece").cogroup(every.groupBy("gram", "left", "piece")).applyInArrow(_multiply(percent, arrow_id), pair)
    across = _possible(across, rows, percent)
    rest = materialize(rest.unionByName(across).distinct().join(few, ["a", "b"], "left_anti"), "pairs-across-groups")
    links = materialize(links.unionByName(_alike(rest, sets, percent)), "ngram-links")
    return matrix.select("id", "n", "low", "high"), links


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    Two documents are linked when ``100 * overlap >= percent * union`` of their
    sets of distinct n-grams; A-Z count as a-z.  ``component_id`` is the
    smallest id that links reach, the document's own included.  A text with
    fewer words than ``ngram`` has its whole sequence as its only element.  A
    null, empty or blank text has none and is linked with nothing.  Rows keep
    their number: repeated rows come back as often.  A null id stays null.
    """
    matrix, links = ngram_links(docs, id_col, text_col, ngram=ngram, percent=percent)
    matrix = matrix.select("id", "n", "low", "high")
    classes = matrix.where("n > 0").groupBy("n", "low", "high").agg(F.min("id").alias("first"))
    group = components(links)
    classes = classes.join(group, classes["first"] == group["node"], "left").select("n", "low", "high", F.coalesce("component", "first").alias("component_id"))
    classes = materialize(classes, "set-groups")
    return matrix.join(classes, ["n", "low", "high"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each group, the one with the smallest id.

    Documents without words are all kept.  Ids name rows only if every row has
    its own.  Otherwise rows are numbered first, so that of repeated rows, and
    of copies without an id, one stays as well; a row with an id goes first.
    """
    shared = docs.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("n")).where("n > 1 OR id IS NULL")
    if shared.isEmpty():
        gone = ngram_groups(docs, id_col, text_col, **options).where("id <> component_id").select(F.col("id").alias("_gone"))
        return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = ngram_groups(rows, "_row", text_col, **options).select(F.col("id").alias("_row"), "component_id")
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), "_row")
    first = rows.select("_row", id_col).join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first._row").alias("_row")), "_row", "left_semi").select(*docs.columns)
