"""Repeated word runs against a brute-force rendering."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from vigilo.llm.substrings import remove_repeats, repeated_spans


def brute(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[s : s + window]) for w in words.values() for s in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {s + k for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for k in range(window)}
        out[i] = (len(w), len(gone), [x.decode() for k, x in enumerate(w) if k not in gone])
    return out


@pytest.mark.parametrize("window,anchor,letters", [(7, 3, "abc"), (5, 5, "ab"), (35, 12, "abcdefghijklmnop"), (3, 1, "abcdef")])
def test_matches_brute_force(spark, window, anchor, letters):
    rng = random.Random(window)
    word = lambda: "".join(rng.choices(letters, k=rng.choice((1, 1, 2, 12))))
    passage = [word() for _ in range(3 * window)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, " ".join(passage)), (4, " ".join(passage)), (5, "x " * (3 * window)), (6, " ".join(passage[: window - 1]))]
    for i in range(7, 60):
        words = [word() for _ in range(rng.randrange(0, 4 * window))]
        a = rng.randrange(len(passage))
        at = rng.randrange(len(words) + 1)
        words[at:at] = passage[a : a + rng.randrange(2 * window)]
        rows.append((i, rng.choice((" ", "\n", " \t ")).join(words)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in remove_repeats(docs, window=window, anchor=anchor).collect()}
    assert got == brute(rows, window)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "e f g h")], "doc_id long, text string")
    got = sorted((r.text, r.n_removed) for r in remove_repeats(docs, window=3, anchor=2).collect())
    assert got == [("", 4), ("", 4), ("e f g h", 0)]
    unnamed = spark.createDataFrame([(None, "x a b c", 1, 2, 3), (None, "a b c", 1, 2, 3), (None, None, 1, 2, 3)], "doc_id long, text string, _spans int, _span_id int, _row int")
    got = sorted(tuple(r) for r in remove_repeats(unnamed, window=3, anchor=2).fillna("null").select("text", "n_removed", "_spans", "_span_id", "_row").collect())
    assert got == [("", 3, 1, 2, 3), ("null", 0, 1, 2, 3), ("x ", 3, 1, 2, 3)]
    assert remove_repeats(docs.limit(0), window=3, anchor=2).count() == 0


def test_copies_are_looked_up_and_not_paired(spark):
    """Spans of a passage that many texts share are as many as its copies: lookups only keep or drop rows."""
    docs = spark.createDataFrame([(i, "a b c d e f") for i in range(40)], "doc_id long, text string")
    spans = repeated_spans(docs, window=6, anchor=2)
    assert spans.count() == 40
    plan = spark._jvm.PythonSQLUtils.explainString(spans._jdf.queryExecution(), "simple")
    assert plan.count("LeftSemi") == 2 and "Inner" not in plan
