"""Targets against repeated redistribution, and draws against their targets."""

from __future__ import annotations

import random
from collections import Counter

from vigilo.llm.mixing import mix_sources, repeat_rows


def redistribute(sizes, weights, total, epochs):
    target, open_, left = {}, set(sizes), total
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] >= epochs * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: epochs * sizes[s] for s in over}
        left -= sum(epochs * sizes[s] for s in over)
        open_ -= over
    return target


def test_targets_and_draws(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "d", "é", None]
    rows = [(i, " w" * rng.randrange(1, 60), names[min(5, int(rng.expovariate(0.7)))]) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "z"), (3002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = mix_sources(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        n = len((r.text or "").split())
        sizes[r.source] += n
        taken[r.source] += n * r.copies
        targets[r.source] = r.target
        assert r.copies <= 2
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = redistribute(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - want[s]) <= 60
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert repeat_rows(mix_sources(docs)).count() == sum(r.copies for r in got)


def test_texts_without_words_and_columns_of_any_name(spark):
    rows = [(i, "" if i % 3 else "w w", "ab"[i % 2 if i < 300 else 1], 1, 2, 3, 4) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, whole int, cut int, _place int, _plan int")
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    got = mixed.collect()
    assert len(got) == 400 and {tuple(r)[3:7] for r in got} == {(1, 2, 3, 4)} and max(r.copies for r in got) == 2


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
