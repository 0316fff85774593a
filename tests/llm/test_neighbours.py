"""Neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vigilo.llm import neighbours


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[::7] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(-2, [1.0]), (-1, [float("nan")]), (5000, None), (5050, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (5150, [None] + [1.0] * 15), (5200, [1.0]), (5250, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).toPandas()
    x = x.astype(np.float64)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 3000, 50):
        own = got[got.query_id == q].sort_values("rank")
        score = unit @ unit[q]
        assert np.allclose(own.score, score[own.vec_id], atol=1e-12) and len(own) == 5
        score[q] = -2
        if q % 7 == 0:
            assert own.vec_id.tolist() == [i for i in range(0, 70, 7) if i != q][:5]
        hits += len(set(np.lexsort((np.arange(3000), -score.round(12)))[:5]) & set(own.vec_id))
        total += 5
    assert hits >= 0.9 * total
    assert set(got.query_id) == set(range(0, 3000, 50))
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    few = neighbours.nearest(vectors.where("vec_id BETWEEN -1 AND 2 OR vec_id >= 5250"), F.lit(True)).collect()
    assert len(few) == 6
