"""Scores of documents by a small bidirectional language model.

Every word is hidden in turn and predicted from the two words on either side;
the logarithms of these probabilities add up to the document's score.  The
network reads a vector for each of the four words and predicts the class of the
hidden one.  The commonest words are classes of their own, all others are classed
by their ending, which tells much of how a word is used.  A word's probability is
that of its class times its share in the class, from exact counts of all words.

A word's vector is the sum of two rows of one table, picked by its hash.  So each
word has a vector of its own, and the network's size does not follow the corpus.
The counts do; they stay in a table that is joined to the texts, except those of
frequent words, which every task knows.

Each task trains the network on its part of the texts, from the same start.  The
mean of their weights starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.llm.columns import free_name
from vigilo.llm.words import Words, split_words
from vigilo.sources.store import materialize

# Words whose counts every task knows.  The number only bounds what is broadcast
# (16 bytes each); scores are the same for any value.
FREQUENT = 1 << 18
OWN = 96
ENDINGS = 32
CLASSES = OWN + ENDINGS
ROWS = 1 << 15
WIDTH = 16
HIDDEN = 32
SIDES = (-2, -1, 1, 2)
REACH = 2
# Windows of one gradient step.
STEP = 512
# Text whose windows are trained on in one go; a step never reaches beyond it.
TRAIN_BYTES = 1 << 22
RATE = 0.05
# Exponentials of scores up to this size, and their sums, are ordinary 32-bit numbers.
SAFE = 60
ROUNDS = 2

SHAPES = ((ROWS, WIDTH), (len(SIDES) * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
# The ending's number by a word's last byte and the one before.
_ENDING = (np.arange(256)[:, None] * 31 + np.arange(256) * 17) % 8191 % ENDINGS


class Model(NamedTuple):
    words: np.ndarray  # sorted hashes of frequent words
    logs: np.ndarray  # logarithms of their counts
    own: np.ndarray  # class of each if it has its own, else -1
    totals: np.ndarray  # logarithm of the count of all words of a class
    weights: np.ndarray  # all weights of the network in one row
    counts: DataFrame | None  # (word, n) of all other words, if there are any


class Windows(NamedTuple):
    """What the network sees of each word and its neighbours."""

    known: np.ndarray  # place among the frequent words, or -1
    classes: np.ndarray
    rows: np.ndarray  # the two rows of its vector
    inside: np.ndarray  # for each side a row with 1 where the text reaches there, else 0


def _layers(weights: np.ndarray) -> list[np.ndarray]:
    parts = np.split(weights, np.cumsum([int(np.prod(s)) for s in SHAPES])[:-1])
    return [p.reshape(s).copy() for p, s in zip(parts, SHAPES)]


def _endings(words: Words) -> np.ndarray:
    """A number below ``ENDINGS`` from the last two bytes of each word."""
    return _ENDING[words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, words.starts)]]


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at, -1)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(0)):
            found, first, count = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(_endings(words)[first].astype(np.int32)), pa.array(count.astype(np.int64))], names=["word", "ending", "n"]
            )


def _windows(words: Words, table: np.ndarray, own: np.ndarray) -> Windows:
    known = _known(table, words.hashes)
    classes = np.where(known >= 0, own[known], -1) if len(own) else known
    classes = np.where(classes >= 0, classes, OWN + _endings(words))
    rows = np.stack([words.hashes & np.uint64(ROWS - 1), (words.hashes >> np.uint64(32)) & np.uint64(ROWS - 1)]).astype(np.int64)
    length = np.diff(words.bounds)
    before = np.arange(len(known)) - np.repeat(words.bounds[:-1], length)
    after = np.repeat(length - 1, length) - before
    return Windows(known, classes, rows, np.array([before >= -s if s < 0 else after >= s for s in SIDES], np.float32))


def _predict(layers: list[np.ndarray], seen: Windows, first: int, last: int):
    """Input, hidden layer and class scores for words ``first`` to ``last``, a column for each word.

    A class's probability is in proportion to the exponential of its score.
    """
    low, high = max(0, first - REACH), min(len(seen.classes), last + REACH)
    vectors = np.zeros((WIDTH, last - first + 2 * REACH), np.float32)
    a, b = seen.rows[:, low:high]
    vectors[:, low - first + REACH : high - first + REACH] = (layers[0].take(a, 0) + layers[0].take(b, 0)).T
    x = np.empty((len(SIDES), WIDTH, last - first), np.float32)
    for k, s in enumerate(SIDES):
        np.multiply(vectors[:, REACH + s : REACH + s + last - first], seen.inside[k, first:last], out=x[k])
    x = x.reshape(-1, last - first)
    h = layers[1].T @ x
    h += layers[2][:, None]
    np.tanh(h, out=h)
    out = layers[3].T @ h
    out += layers[4][:, None]
    if out.max() > SAFE or out.min() < -SAFE:
        out -= out.max(0)
    return x, h, out


def _sum_by_row(rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` and the sum of each one's vectors; ``rows`` may go over the vectors several times.

    Most rows come once and are only copied.
    """
    order = np.argsort(rows)
    rows, order = rows[order], order % len(vectors)
    new = np.ones(len(rows) + 1, bool)
    np.not_equal(rows[1:], rows[:-1], out=new[1:-1])
    first = np.flatnonzero(new[:-1])
    sums = vectors.take(order[first], 0)
    shared = np.flatnonzero(~(new[:-1] & new[1:]))
    if len(shared):
        start = np.flatnonzero(new[shared])
        sums[np.searchsorted(first, shared[start])] = np.add.reduceat(vectors.take(order[shared], 0), start)
    return rows[first], sums


def train(layers: list[np.ndarray], squares: list[np.ndarray], uses: np.ndarray, seen: Windows) -> None:
    """One pass over all windows; each weight's steps shrink with its past gradients."""
    for first in range(0, len(seen.classes), STEP):
        last = min(first + STEP, len(seen.classes))
        x, h, d = _predict(layers, seen, first, last)
        np.exp(d, out=d)
        d *= 1 / (d.sum(0) * STEP)
        d[seen.classes[first:last], np.arange(last - first)] -= 1 / STEP
        # The same as layers[3] @ d, in half the time.
        dh = np.multiply((d.T @ layers[3].T).T, 1 - h * h, order="C")
        dx = (layers[1] @ dh).reshape(len(SIDES), WIDTH, -1) * seen.inside[:, None, first:last]
        for k, g in enumerate((x @ dh.T, dh.sum(1), (d @ h.T).T, d.sum(1)), 1):
            squares[k] += g * g
            layers[k] -= RATE * g / np.sqrt(squares[k] + 1e-12)
        dv = np.zeros((WIDTH, last - first + 2 * REACH), np.float32)
        for k, s in enumerate(SIDES):
            dv[:, REACH + s : REACH + s + last - first] += dx[k]
        low, high = max(0, first - REACH), min(len(seen.classes), last + REACH)
        rows, g = _sum_by_row(seen.rows[:, low:high].ravel(), np.ascontiguousarray(dv[:, low - first + REACH : high - first + REACH].T))
        past = squares[0].take(rows, 0) + np.einsum("ij,ij->i", g, g)[:, None] / WIDTH
        squares[0][rows] = past
        g *= RATE / np.sqrt(past + 1e-12)
        layers[0][rows] = layers[0].take(rows, 0) - g
        uses[rows] += 1


def _trained_rows(shared):
    """The weights after a pass over the task's texts, and how often each was trained."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, own, weights = shared.value
        layers = _layers(weights)
        squares = [np.zeros((ROWS, 1), np.float32), *[np.zeros(s, np.float32) for s in SHAPES[1:]]]
        uses, windows = np.zeros(ROWS, np.int64), 0
        for batch in batches:
            for words in split_words(batch.column(0), chunk_bytes=TRAIN_BYTES):
                train(layers, squares, uses, _windows(words, table, own))
                windows += len(words.hashes)
        times = np.r_[np.repeat(uses, WIDTH), np.full(len(weights) - ROWS * WIDTH, windows)]
        place = np.flatnonzero(times)
        value = np.concatenate([x.ravel() for x in layers])[place].astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(times[place]), pa.array(value)], names=["place", "times", "value"])

    return run


def fit_language_model(docs: DataFrame, text_col: str = "text", *, seed: int = 0) -> Model:
    """Count all words and train on every window of all documents."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    counts = texts.mapInArrow(_count_rows, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    counts = materialize(counts, "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    word, ending, n = (top.column(c).to_numpy() for c in ("word", "ending", "n"))
    totals = np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[OWN + r.ending] = r.n
    totals[: len(n[:OWN])] = n[:OWN]
    np.subtract.at(totals, OWN + ending[:OWN], n[:OWN])
    totals = np.log(np.maximum(totals, 1))
    order = np.argsort(word.view(np.uint64))
    words, own = word.view(np.uint64)[order], np.where(order < OWN, order, -1)

    rng = np.random.default_rng(seed)
    weights = np.concatenate([*[rng.normal(0, 0.1, int(np.prod(s))) * (len(s) > 1) for s in SHAPES[:-1]], totals - totals.max()]).astype(np.float32)
    few = np.flatnonzero(own >= 0)
    for _ in range(ROUNDS):
        now = spark.sparkContext.broadcast((words[few], own[few], weights))
        parts = texts.mapInArrow(_trained_rows(now), "place int, times long, value double")
        mean = parts.groupBy("place").agg((F.sum(F.col("value") * F.col("times")) / F.sum("times")).alias("value")).toArrow()
        weights = weights.copy()
        weights[mean.column("place").to_numpy()] = mean.column("value").to_numpy()
    # A word seen once adds the logarithm of 1, which is nothing.
    rest = counts.where("n > 1").select("word", "n") if len(word) == FREQUENT else None
    return Model(words, np.log(n[order]), own, totals, weights, rest)


def _score_rows(model, schema: pa.Schema, at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, logs, own, totals, weights = model.value
        layers = _layers(weights)
        for batch in batches:
            for words in split_words(batch.column(at)):
                seen = _windows(words, table, own)
                score = -totals[seen.classes]
                common = np.flatnonzero(seen.known >= 0)
                score[common] += logs[seen.known[common]]
                for first in range(0, len(score), STEP):
                    last = min(first + STEP, len(score))
                    out = _predict(layers, seen, first, last)[2]
                    score[first:last] += out[seen.classes[first:last], np.arange(last - first)] - np.log(np.exp(out).sum(0))
                total = np.r_[0, np.cumsum(score)][words.bounds]
                columns = [*batch.slice(words.first, words.last - words.first).columns, pa.array(np.diff(words.bounds)), pa.array(np.diff(total))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def _rare_rows(model):
    """How often each text, named by two hashes, holds each word that is not frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value[0]
        for batch in batches:
            for words in split_words(batch.column(2)):
                rare = np.flatnonzero(_known(table, words.hashes) < 0)
                row, word = np.searchsorted(words.bounds, rare, "right") - 1, words.hashes[rare]
                order = np.lexsort((word, row))
                row, word = row[order], word[order]
                first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])][: len(row)])
                text = pa.array(words.first + row[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(text), batch.column(1).take(text), pa.array(word[first].view(np.int64)), pa.array(np.diff(np.r_[first, len(row)]).astype(np.int64))],
                    names=["_a", "_b", "word", "times"],
                )

    return run


def score_likelihood(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``log_likelihood``, the sum over all words of each whole text.

    Both are 0 for null and empty texts.  A word that the model never saw counts
    as seen once.  Columns of these names are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    own = docs.drop("n_words", "log_likelihood")
    schema = T.StructType([*own.schema, T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model[:-1]))
    if model.counts is None:
        return own.mapInArrow(_score_rows(shared, to_arrow_schema(schema), own.columns.index(text_col)), schema)
    a, b, added = (free_name(own, n) for n in ("_a", "_b", "_rare"))
    names = [F.xxhash64(text_col), F.xxhash64(F.lit(1), text_col)]
    rare = own.select(*names, text_col).mapInArrow(_rare_rows(shared), "_a long, _b long, word long, times long").dropDuplicates(["_a", "_b", "word"])
    rare = rare.join(model.counts, "word").groupBy(F.col("_a").alias(a), F.col("_b").alias(b)).agg(F.sum(F.col("times") * F.log("n")).alias(added))
    keyed = own.select("*", names[0].alias(a), names[1].alias(b))
    both = T.StructType([*keyed.schema, *schema[-2:]])
    scored = keyed.mapInArrow(_score_rows(shared, to_arrow_schema(both), own.columns.index(text_col)), both)
    score = (F.col("log_likelihood") + F.coalesce(added, F.lit(0.0))).alias("log_likelihood")
    return scored.join(materialize(rare, "rare-words"), [a, b], "left").select(*own.columns, "n_words", score)
