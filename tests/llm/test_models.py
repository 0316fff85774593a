"""Trained models on held-out rows that the tests make up."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from vigilo.llm import language_model, quality
from vigilo.llm.words import split_words

WORDS = "the of and to a in is that for it was on are as with his they at be this".split()


def test_quality_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        words = [rng.choice(WORDS) + rng.choice(("", "s", "ing")) for _ in range(rng.randrange(60, 400))]
        bad = i % 3 == 0
        if bad:
            at = rng.randrange(len(words) - 50)
            words[at : at + 50] = [rng.choice("$#&") * 3 for _ in range(50)]
        rows.append((i, " ".join(words), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(3)
    model = quality.fit_quality(docs.drop("quality").where("doc_id < 900"), docs.where("doc_id < 900").select("doc_id", "quality"))
    scored = quality.score_quality(docs.where("doc_id >= 900"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) > 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.fit_quality(docs.limit(0), docs.limit(0)) is None
    assert quality.score_quality(docs.limit(0), None).count() == 0


def test_language_model_prefers_word_order_of_the_corpus(spark):
    rng = random.Random(2)

    def text():
        at, out = rng.randrange(20), []
        for _ in range(rng.randrange(20, 200)):
            out.append(WORDS[at])
            at = (at + rng.choice((1, 1, 1, 2))) % 20
        return out

    docs = spark.createDataFrame([(i, " ".join(text())) for i in range(6000)], "doc_id long, text string").repartition(3)
    model = language_model.fit_language_model(docs)
    real = [text() for _ in range(100)]
    rows = [(i, " ".join(t)) for i, t in enumerate(real)] + [(100 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(real)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in language_model.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(got[i].log_likelihood > got[100 + i].log_likelihood for i in range(100)) > 95
    assert got[200].log_likelihood == got[201].log_likelihood == 0 and got[5].n_words == len(real[5])


@pytest.mark.parametrize("frequent", [100, 1 << 18])
def test_language_model_counts_every_word_exactly(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "ROUNDS", 1)
    words = [f"c{i}" for i in range(98)] * 60 + ["kalle"] * 40 + ["pille"] * 8 + [f"junk{i}le" for i in range(150_000)]
    docs = spark.createDataFrame([(i, " ".join(words[i::50])) for i in range(50)], "doc_id long, text string")
    model = language_model.fit_language_model(docs)
    rows = [(1, "kalle"), (2, "pille"), (3, "junk5le"), (1, "kalle"), (4, "neverseenle"), (5, None)]
    got = language_model.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    score = {r.doc_id: r.log_likelihood for r in got}
    assert len(got) == len(rows) and score[5] == 0
    assert [score[i] - score[3] for i in (1, 2, 4)] == pytest.approx([math.log(40), math.log(8), 0], abs=1e-3)


def test_language_model_reads_neighbours_as_words(spark):
    rng = random.Random(3)

    def text(swap):
        picks = [rng.randrange(400) for _ in range(60)]
        return " ".join(f"n{i}x {('ka', 'to')[(i + swap) % 2]}" for i in picks)

    docs = spark.createDataFrame([(i, text(0)) for i in range(3000)], "doc_id long, text string").repartition(3)
    model = language_model.fit_language_model(docs)
    tests = spark.createDataFrame([(i, text(i // 100)) for i in range(200)], "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in language_model.score_likelihood(tests, model).collect()}
    assert sum(got[i] > got[100 + i] for i in range(100)) > 95


def test_language_model_learns_from_every_window(spark):
    rng = random.Random(5)

    def text():
        at = rng.randrange(20)
        return [WORDS[(at + i) % 20] for i in range(12)]

    docs = spark.createDataFrame([(i, " ".join(text())) for i in range(1500)], "doc_id long, text string").coalesce(1)
    model = language_model.fit_language_model(docs)
    real = [text() for _ in range(100)]
    rows = [(i, " ".join(t)) for i, t in enumerate(real)] + [(100 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(real)]
    got = {r.doc_id: r.log_likelihood for r in language_model.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(got[i] > got[100 + i] for i in range(100)) > 95


def test_language_model_steps_follow_the_slope():
    rng = np.random.default_rng(6)
    words = next(split_words(pa.array(["a b c a d", "", "e a b", "f"])))
    seen = language_model._windows(words, np.sort(np.unique(words.hashes))[:3], np.arange(3))
    start = [rng.normal(0, 0.3, s).astype(np.float32) for s in language_model.SHAPES]

    def loss(layers):
        out = language_model._predict(layers, seen, 0, 9)[2].astype(float)
        return (np.log(np.exp(out).sum(0)) - out[seen.classes, np.arange(9)]).sum() / language_model.STEP

    trained, squares = [x.copy() for x in start], [np.zeros((len(start[0]), 1), np.float32), *[np.zeros(x.shape, np.float32) for x in start[1:]]]
    language_model.train(trained, squares, np.zeros(len(start[0]), np.int64), seen)
    for k in range(1, 5):
        for at in rng.integers(0, start[k].size, 8):
            near = [[x.copy() for x in start] for _ in range(2)]
            for layers, by in zip(near, (-0.01, 0.01)):
                layers[k].flat[at] += by
            slope = (loss(near[1]) - loss(near[0])) / 0.02
            assert squares[k].flat[at] ** 0.5 == pytest.approx(abs(slope), rel=0.02, abs=1e-6)
            assert abs(slope) < 1e-5 or (trained[k].flat[at] < start[k].flat[at]) == (slope > 0)
    row = seen.rows[0, 0]
    near = [[x.copy() for x in start] for _ in range(2)]
    slopes = []
    for i in range(language_model.WIDTH):
        for layers, by in zip(near, (-0.01, 0.01)):
            layers[0][row] = start[0][row]
            layers[0][row, i] += by
        slopes.append((loss(near[1]) - loss(near[0])) / 0.02)
    assert squares[0][row, 0] == pytest.approx(np.square(slopes).mean(), rel=0.04)


def test_gradients_of_rows_add_up():
    rng = np.random.default_rng(7)
    for rows in (rng.integers(0, 40, 60), np.arange(60)[::-1], np.zeros(60, np.int64), np.array([3, 3])):
        vectors = rng.normal(size=(len(rows) // 2, language_model.WIDTH)).astype(np.float32)
        want = np.zeros((60, language_model.WIDTH))
        np.add.at(want, rows, np.tile(vectors, (2, 1)))
        found, sums = language_model._sum_by_row(rows, vectors)
        assert found.tolist() == np.unique(rows).tolist()
        np.testing.assert_allclose(sums, want[found], atol=1e-4)


def test_language_model_keeps_far_scores_apart():
    words = next(split_words(pa.array(["a b c"])))
    seen = language_model._windows(words, np.sort(words.hashes), np.arange(3))
    for far in (-500, 500):
        layers = [np.zeros(s, np.float32) for s in language_model.SHAPES]
        layers[4] += far
        layers[4][0] += 1
        out = np.exp(language_model._predict(layers, seen, 0, 3)[2])
        np.testing.assert_allclose(out[0] / out.sum(0), np.e / (np.e + language_model.CLASSES - 1), rtol=1e-4)
