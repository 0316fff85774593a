"""Source divergence against plain Python on whole tables and small rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from helpers import database
from vigilo.llm.divergence import audit_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def audit(docs: list[tuple], least: int, top: int) -> set[tuple]:
    found, spread = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        found[lang or "", source or ""].update(terms)
        spread[lang or ""].update(terms.keys())
    rows = set()
    for lang, documents in spread.items():
        terms = [t for t, n in documents.items() if n >= least]
        groups = {source: own for (where, source), own in found.items() if where == lang}

        def shares(own: Counter) -> dict[str, int]:
            total = sum(own[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 1_000_000_000 * (own[t] + 5) // total for t in terms}

        p = {source: shares(own) for source, own in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for source, own in p.items():
            pairs = [(-sum(abs(own[t] - p[other][t]) for t in terms), other.encode(), other) for other in p if other != source]
            more = [(q[t] - own[t], t.encode(), t) for t in terms if groups[source][t] and own[t] > q[t]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(listed, 1)}
    return rows


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
def test_matches_python(spark, db):
    docs = spark.read.parquet(f"{database(db)}/documents.parquet")
    found = audit_sources(docs).collect()
    assert {tuple(r) for r in found} == audit([(r.lang, r.source, r.text) for r in docs.collect()], 30, 50)
    assert len(found) == len(set(found))


def test_odd_rows(spark):
    # Made-up texts: nulls, a source without terms, a language without kept terms, more terms than a bitmap has bits.
    many = " ".join(f"w{chr(0x4E00 + i)}" for i in range(150))
    docs = [
        ("en", "a", "The the cat, THE É é"), ("en", "b", "the dog the"), ("en", None, None), ("en", "c", many), ("en", "b", f"cat {many} {many[:200]}"),
        (None, "a", "cat"), (None, "b", ""), ("de", "a", "der"), ("en", "a", "The the cat, THE É é"),
    ]
    rows = spark.createDataFrame([(*d, 1, "t") for d in docs], "lang string, source string, text string, n long, term string")
    assert {tuple(r) for r in audit_sources(rows.repartition(4), least_documents=2, top_terms=3).collect()} == audit(docs, 2, 3)
    assert audit_sources(rows.limit(0)).count() == 0
