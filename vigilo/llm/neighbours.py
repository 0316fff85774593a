"""Nearest vectors through learned partitions.

On a bounded sample the nearest neighbours of every vector form a graph.  The
graph is cut into partitions of equal size that keep neighbours together, and a
small classifier learns where a vector's neighbours lie.  It puts every vector
of the table into its likeliest partition and sends each query to the several
most probable ones, where all vectors are compared exactly.  Partitions are
worked on in blocks of bounded size, so one that holds a third of the table is
spread over many tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors the partitions are learned on.
SAMPLE = 8192
PARTITIONS = 16
PROBES = 13
GRAPH_NEIGHBOURS = 10
# Most vectors and queries compared at once.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


class Router(NamedTuple):
    hidden: np.ndarray
    out: np.ndarray


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def cut_graph(near: np.ndarray, start: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Balanced parts of a neighbour graph: vertices move to where most neighbours are, while there is room."""
    n, part = len(near), start.copy()
    room = -(-n // parts)
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        for k in range(near.shape[1]):
            np.add.at(votes, (np.arange(n), part[near[:, k]]), 1)
            np.add.at(votes, (near[:, k], part), 1)
        votes[np.arange(n), part] += 0.5
        gain = votes.max(1) - np.median(votes, axis=1)
        left, new = np.full(parts, room), np.zeros(n, np.int64)
        for i in np.argsort(-gain, kind="stable"):
            new[i] = np.argmax(np.where(left > 0, votes[i], -1))
            left[new[i]] -= 1
        if (new == part).all():
            break
        part = new
    return part


def _start(x: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Equal slices by halving along the main direction, again and again."""
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        groups.sort(key=len)
        own = groups.pop()
        centred = x[own] - x[own].mean(0)
        way = rng.normal(size=x.shape[1])
        for _ in range(20):
            way = centred.T @ (centred @ way)
            way /= np.linalg.norm(way) + 1e-30
        order = own[np.argsort(centred @ way, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    part = np.zeros(len(x), np.int64)
    for k, own in enumerate(groups):
        part[own] = k
    return part


def fit_router(sample: np.ndarray, partitions: int = PARTITIONS, *, seed: int = 0, epochs: int = 40) -> Router:
    """Cut the neighbour graph of ``sample`` and learn which parts hold a vector's neighbours."""
    rng = np.random.default_rng(seed)
    x = np.unique(_unit(sample), axis=0)
    k = min(GRAPH_NEIGHBOURS, len(x) - 1)
    partitions = max(1, min(partitions, len(x) // 32))
    if partitions == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), np.zeros((2, 1)))
    near = []
    for first in range(0, len(x), 512):
        likeness = x[first : first + 512] @ x.T
        likeness[np.arange(len(likeness)), first + np.arange(len(likeness))] = -2
        near.append(np.argpartition(-likeness, k - 1, axis=1)[:, :k])
    near = np.concatenate(near)
    part = cut_graph(near, _start(x, partitions, rng), partitions)
    goal = np.eye(partitions)[part] + np.eye(partitions)[part[near]].sum(1)
    goal /= goal.sum(1, keepdims=True)
    weights = [rng.normal(0, 1, (x.shape[1] + 1, 128)), rng.normal(0, 0.05, (129, partitions))]
    first, second, step = [0, 0], [0, 0], 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            h = np.tanh(_with_one(x[some]) @ weights[0])
            p = _softmax(_with_one(h) @ weights[1])
            d = (p - goal[some]) / len(some)
            slope = [_with_one(x[some]).T @ ((d @ weights[1][:-1].T) * (1 - h * h)), _with_one(h).T @ d]
            step += 1
            for i, g in enumerate(slope):
                first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
                weights[i] = weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Router(*weights)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def route(router: Router, x: np.ndarray, probes: int) -> np.ndarray:
    """The most probable partitions of each vector, likeliest first."""
    out = _with_one(np.tanh(_with_one(_unit(x)) @ router.hidden)) @ router.out
    return np.argsort(-out, axis=1, kind="stable")[:, :probes]


def usable(vector: str, size: int | Column) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce((F.size(x) == size) & finite & F.exists(x, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _partition_rows(router, probes: int):
    def run(batches):
        for batch in batches:
            if len(batch):
                parts = route(router.value, _matrix(batch.column(1)), probes)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * parts.shape[1], pa.int32()), pa.array(parts.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["id", "vector", "parts"])

    return run


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Each query's ``k`` rows of largest cosine other than itself, ties to the smaller id: query positions, row positions, scores."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    size, sizes = np.sqrt(np.einsum("qd,qd->q", queries, queries)), np.sqrt(np.einsum("cd,cd->c", rows, rows))
    found = [], [], []
    for first in range(0, len(queries), 256):
        part = slice(first, first + 256)
        # einsum adds every pair in the same way, so equal vectors get equal scores; a matrix product does not promise that.
        scores = np.einsum("qd,cd->qc", queries[part], rows) / (size[part, None] * sizes)
        for i, score in enumerate(scores):
            score[ids == query_ids[first + i]] = -np.inf
            least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            top = np.flatnonzero(score > least)
            top = np.r_[top, np.flatnonzero((score == least) & np.isfinite(score))[: k - len(top)]]
            found[0].append(np.full(len(top), first + i))
            found[1].append(order[top])
            found[2].append(score[top])
    return tuple(np.concatenate(f) if f else np.zeros(0) for f in found)


def nearest(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 5, partitions: int = PARTITIONS, probes: int = PROBES, sample: int = SAMPLE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest other rows found, by cosine.

    ``queries`` marks the rows to search for.  Every row is indexed; only the
    partitions are learned on a sample of at most ``sample`` rows.  Scores are
    exact; ties go to the smaller id.  Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part.  Ids are longs and name rows; rows without one take no part.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asked")).where("id IS NOT NULL")
    size = own.where(usable("vector", F.size("vector"))).agg(F.mode(F.size("vector"), True)).first()[0] or 1
    own = own.where(usable("vector", size)).withColumn("vector", F.col("vector").cast("array<double>"))
    drawn = own.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    router = spark.sparkContext.broadcast(fit_router(np.stack(drawn.to_list()), partitions) if len(drawn) else None)
    kinds = "id long, vector array<double>, parts array<int>"
    rows = own.select("id", "vector").mapInArrow(_partition_rows(router, 1), kinds).select("id", "vector", F.col("parts")[0].alias("part"))
    asked = own.where("asked").select("id", "vector").mapInArrow(_partition_rows(router, probes), kinds).select("id", "vector", F.explode("parts").alias("part"))

    # Blocks by partition: rows and queries are split where there are many, and meet once for each pair of pieces.
    count = lambda df, most, name: df.groupBy("part").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    pieces = F.broadcast(count(rows, BLOCK_ROWS, "r").join(count(asked, BLOCK_QUERIES, "q"), "part"))  # a row for each partition
    own_piece = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    all_pieces = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = rows.join(pieces, "part").withColumn("r", own_piece("r")).withColumn("q", all_pieces("q"))
    asked = asked.join(pieces, "part").withColumn("q", own_piece("q")).withColumn("r", all_pieces("r"))

    def compare(some: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if not len(some) or not len(among):
            return pd.DataFrame({n: [] for n in names})
        q, r, score = best_of(np.stack(some["vector"].to_list()), some["id"].to_numpy(), np.stack(among["vector"].to_list()), among["id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(names, (some["id"].to_numpy()[q.astype(int)], among["id"].to_numpy()[r.astype(int)], score))))

    keys = ["part", "r", "q"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
