"""Signatures against a direct rendering, and similar pairs against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from vigilo.llm import spot_signatures as spots


def spans(text):
    words = [w for w in re.split(r"[\x00-\x20.,;:!?]+", text.lower()) if w]
    out = set()
    for i, w in enumerate(words):
        if w in spots.COMMON_WORDS:
            content = [j for j in range(i + 1, len(words)) if words[j] not in spots.COMMON_WORDS][: spots.CHAIN]
            if len(content) == spots.CHAIN:
                out.add(" ".join(words[i : content[-1] + 1]))
    return out


def test_signatures_and_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Und", "la", "thesis", "often", *(f"w{i}" for i in range(60))]) + rng.choice(("", "", ".", ","))
    base = [[word() for _ in range(150)] for _ in range(8)]
    texts = [None, "", " .\n", "word", "the word", "word"]
    for _ in range(60):
        copy = list(rng.choice(base))
        copy[rng.randrange(150)] = "changed"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", spots.signatures(F.col("text")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert len(got[i]) == (len(spans(t or "")) or int(bool(re.search(r"\w", t or ""))))
    jaccard = lambda a, b: len(set(got[a]) & set(got[b])) / len(set(got[a]) | set(got[b]))
    first = {}
    for i in got:
        if got[i]:
            first.setdefault(tuple(got[i]), i)
    want = {(a, b) for a in first.values() for b in first.values() if a < b and jaccard(a, b) >= 0.8}
    assert {(r.a, r.b) for r in spots.similar_pairs(docs).collect()} == want and want
