"""A quality score for whole documents from attention over their passages.

A document is a bag of passages of a fixed number of words.  Every passage is
encoded; a gated attention layer, learned from document labels alone, weighs
them; and the weighted mean gives the score.  One bad passage in a long document
can so decide it, without anyone having marked the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.llm.memory import tidy
from vigilo.llm.words import Words, split_words

PASSAGE_WORDS = 50
BUCKETS = 64
HIDDEN = 32
# Most labelled documents of each label that the model is fitted on.
SAMPLE = 3000
EPOCHS = 30
# Text whose passages are worked out at once; their features take many times as much memory.
CHUNK_BYTES = 1 << 20

_KIND = np.full(256, 4, np.uint8)  # letters 0, capitals 1, digits 2, ordinary punctuation 3, other signs 4
_KIND[np.r_[97:123, 128:256]] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[33, 34, 39, 44, 45, 46, 58, 59, 63]] = 3
FEATURES = BUCKETS + 5 + 4


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and each row's bounds in them; a row without words has one passage of zeros."""
    counts = np.diff(words.bounds)
    own = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.r_[0, np.cumsum(own)]
    out = np.zeros((bounds[-1], FEATURES), np.float32)
    n = len(words.hashes)
    if n:
        row = np.repeat(np.arange(len(counts)), counts)
        at = bounds[row] + (np.arange(n) - words.bounds[row]) // PASSAGE_WORDS
        size = np.bincount(at, minlength=bounds[-1]).clip(1)
        bucket = (words.hashes >> np.uint64(40)).astype(np.int64) % BUCKETS
        out[:, :BUCKETS] = np.sqrt(np.bincount(at * BUCKETS + bucket, minlength=bounds[-1] * BUCKETS).reshape(-1, BUCKETS) / size[:, None])
        length = words.ends - words.starts
        letters = np.bincount(at, length, bounds[-1]).clip(1)
        kind = _KIND[words.data]
        for k in range(5):
            upto = np.r_[0, np.cumsum(kind == k)]
            out[:, BUCKETS + k] = np.bincount(at, upto[words.ends] - upto[words.starts], bounds[-1]) / letters
        again = np.zeros(n, bool)
        for back in range(1, 9):
            again[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (at[back:] == at[:-back])
        out[:, BUCKETS + 5] = np.bincount(at, again, bounds[-1]) / size
        out[:, BUCKETS + 6] = np.bincount(at, length.clip(0, 40), bounds[-1]) / size / 10
        out[:, BUCKETS + 7] = size / PASSAGE_WORDS
        out[:, BUCKETS + 8] = np.log1p(counts).repeat(own) / 10
    return out, bounds


def _forward(model: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    h = np.tanh(x @ model["W"] + model["b"])
    v, u = np.tanh(h @ model["V"]), 1 / (1 + np.exp(-(h @ model["U"])))
    e = (v * u) @ model["w"]
    e = np.exp(e - np.maximum.reduceat(e, bounds[:-1])[row])
    a = e / np.add.reduceat(e, bounds[:-1])[row]
    z = np.add.reduceat(a[:, None] * h, bounds[:-1])
    p = 1 / (1 + np.exp(-np.clip(z @ model["c"] + model["d"], -30, 30)))
    return {"row": row, "h": h, "v": v, "u": u, "a": a, "z": z, "p": p}


def fit_attention(x: np.ndarray, bounds: np.ndarray, label: np.ndarray, weight: np.ndarray, *, epochs: int = EPOCHS, seed: int = 0) -> dict[str, np.ndarray]:
    """Learn the model from bags ``x[bounds[i]:bounds[i + 1]]`` and their labels with Adam."""
    rng = np.random.default_rng(seed)
    make = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    model = {"W": make(x.shape[1], HIDDEN), "b": np.zeros(HIDDEN, np.float32), "V": make(HIDDEN, HIDDEN), "U": make(HIDDEN, HIDDEN), "w": make(HIDDEN), "c": make(HIDDEN), "d": np.zeros(1, np.float32)}
    first, second, step = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for some in np.array_split(order, max(1, len(order) // 64)):
            sizes = np.diff(bounds)[some]
            own = np.r_[0, np.cumsum(sizes)]
            part = x[np.repeat(bounds[some] - own[:-1], sizes) + np.arange(own[-1])]
            f = _forward(model, part, own)
            row, h, v, u, a = (f[k] for k in ("row", "h", "v", "u", "a"))
            dp = ((f["p"] - label[some]) * weight[some] / weight[some].sum()).astype(np.float32)
            dz = dp[:, None] * model["c"]
            da = (dz[row] * h).sum(1)
            de = a * (da - np.add.reduceat(a * da, own[:-1])[row])
            dv, du = de[:, None] * u * model["w"] * (1 - v * v), de[:, None] * v * model["w"] * u * (1 - u)
            dh = (a[:, None] * dz[row] + dv @ model["V"].T + du @ model["U"].T) * (1 - h * h)
            slope = {"W": part.T @ dh, "b": dh.sum(0), "V": h.T @ dv, "U": h.T @ du, "w": (v * u).T @ de, "c": f["z"].T @ dp, "d": dp.sum(keepdims=True)}
            step += 1
            for k, g in slope.items():
                g = g + 1e-5 * model[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model[k] = model[k] - 0.005 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1), chunk_bytes=CHUNK_BYTES):
            x, bounds = passages(words)
            bags = [x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(bags)), pa.array(bags, pa.binary())], names=["label", "bag"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *, sample: int = SAMPLE) -> dict[str, np.ndarray] | None:
    """Fit on at most ``sample`` labelled documents of each label, 0 or 1, drawn by a hash of their id.

    Both labels keep the weight they have among all labels.  None without labels of both kinds.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    share = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    drawn = [known.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(sample) for k in (0, 1)]
    drawn = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most 2 * sample rows
    bags = docs.join(drawn, docs[id_col] == drawn["_id"]).select("_label", F.col(text_col)).mapInArrow(tidy(_sample_rows), "label int, bag binary").toPandas()
    bags = bags.sort_values(["label", "bag"])  # the order in which tasks end must not matter
    label = bags["label"].to_numpy(np.float32)
    if len(set(label)) < 2:
        return None
    found = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in bags["bag"]]
    weight = np.where(label == 1, share[1] / label.sum(), share[0] / (len(label) - label.sum())).astype(np.float32)
    return fit_attention(np.concatenate(found), np.r_[0, np.cumsum([len(x) for x in found])], label, weight)


def _score_rows(model: dict[str, np.ndarray] | None, schema: pa.Schema, at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(at), chunk_bytes=CHUNK_BYTES):
                score = _forward(model, *passages(words))["p"] if model else np.full(words.last - words.first, 0.5)
                columns = [*batch.slice(words.first, len(score)).columns, pa.array(score.astype(np.float64))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def score_quality(docs: DataFrame, model: dict[str, np.ndarray] | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher where label 1 is likelier.

    Whole texts are read; a null or empty one is a single empty passage.  Without
    a model every score is 0.5.  A column ``score`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    own = docs.drop("score")
    schema = T.StructType([*own.schema, T.StructField("score", T.DoubleType())])
    return own.mapInArrow(tidy(_score_rows(model, to_arrow_schema(schema), own.columns.index(text_col))), schema)
