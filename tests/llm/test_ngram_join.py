"""Groups of alike n-gram sets against a brute-force rendering."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from vigilo.llm import ngram_join
from vigilo.llm.graph import components
from vigilo.llm.ngram_join import keep_one_of_each_group, ngram_groups


def brute(rows, k, percent):
    sets = {}
    for i, t in rows:
        w = [x.lower() for x in (t or "").encode().split()]
        sets[i] = {tuple(w[s : s + k]) for s in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("pivots,small", [(12, 32), (1, 2)])
def test_matches_brute_force(spark, monkeypatch, pivots, small):
    monkeypatch.setattr(ngram_join, "SMALL_BLOCK", small)
    monkeypatch.setattr(ngram_join, "PIVOTS", pivots)
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + rng.choice("klmnopq")
    rows = [(0, None), (1, " "), (2, ""), (3, "One two"), (4, "one TWO"), (5, "one two three"), (6, "x " * 40), (7, "x " * 90)]
    common = [word() for _ in range(30)]
    for family in range(12):
        base = [word() for _ in range(rng.choice((6, 40, 90)))]
        for _ in range(rng.choice((1, 5, 20))):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = word().upper()
            if family % 3 == 0:
                copy += common
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.id: (r.n_shingles, r.component_id) for r in ngram_groups(docs).collect()}
    want = brute(rows, 5, 80)
    assert got == want
    assert {r.doc_id for r in keep_one_of_each_group(docs).collect()} == {i for i, (_, c) in want.items() if c == i}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, None)], "doc_id long, text string")
    got = sorted((r.id or 0, r.n_shingles, r.component_id) for r in ngram_groups(docs).collect())
    assert [g[:2] for g in got] == [(0, 2), (7, 2), (7, 2), (9, 0)] and got[1][2] == 7
    assert ngram_groups(docs.limit(0)).count() == 0


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(900, 901), (901, 901)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 900: 900, 901: 900}


def test_counting_frequent_ngrams_takes_little_memory():
    rng = np.random.default_rng(4)
    common = "one two three four five six"
    texts = [" ".join([*(f"w{n}" for n in rng.integers(0, 10**6, 300)), *[common] * (i % 40 == 0)]) for i in range(4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    tracemalloc.start()
    try:
        found = [r["n"] for b in ngram_join._frequent_rows(5)(iter([batch])) for r in b.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [100, 100]
    assert peak < 6 * 8 * 300 * len(texts)
