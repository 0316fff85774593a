"""Corpus jobs on whole tables against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
from helpers import database
from vigilo.llm import bpe, jobs, pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def root(request) -> str:
    return database(request.param)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@lru_cache
def table(spark, root: str, name: str) -> list:
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def check(found: list, expected: list) -> None:
    """Both hold the same rows, in any order."""
    assert Counter(map(tuple, found)) == Counter(expected)


def test_repeated_passages_are_removed(spark, root):
    docs = [(d.doc_id, WORD.findall(d.text or "")) for d in table(spark, root, "documents")]
    windows = lambda words: (hash(tuple(words[i : i + 35])) for i in range(len(words) - 34))
    seen = Counter(w for _, words in docs for w in windows(words))
    expected = []
    for doc_id, words in docs:
        gone = set()
        for i, window in enumerate(windows(words)):
            if seen[window] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), sha(kept.encode())))
    check(jobs.remove_repeated_passages(spark, root).select("doc_id", "n_words", "n_removed", "kept_sha256").collect(), expected)


def test_near_duplicates_are_grouped(spark, root):
    sets = {}
    for d in table(spark, root, "documents"):
        words = WORD.findall((d.text or "").translate(LOWER))
        sets[d.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        shared = Counter(j for gram in sets[i] for j in holders[gram])
        for j, both in shared.items():
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
        for gram in sets[i]:
            holders[gram].append(i)
    found = jobs.near_duplicate_groups(spark, root).select("doc_id", "n_shingles", "component_id").collect()
    check(found, [(i, len(s), top(i)) for i, s in sets.items()])


def test_sources_are_mixed_to_their_targets(spark, root):
    docs = {d.doc_id: (d.source, len(WORD.findall(d.text or ""))) for d in table(spark, root, "documents")}
    own = Counter()
    for source, size in docs.values():
        own[source] += size
    order = sorted(own, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target, still = 1.5 * sum(own.values()), {}, set(own)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if level * weight[s] > 2 * own[s]}
        target |= {s: 2 * own[s] if full else level * weight[s] for s in full or still}
        left -= sum(target[s] for s in full)
        still -= full or still
    rows = jobs.mixed_sources(spark, root).collect()
    again = jobs.mixed_sources(spark, root).collect()
    check(rows, [tuple(r) for r in again])
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    taken, largest = Counter(), Counter()
    for r in rows:
        source, size = docs[r.doc_id]
        assert (r.size, r.source_size) == (size, own[source])
        assert r.target == pytest.approx(target[source])
        assert r.taken <= 2 * size and (not size or r.taken % size == 0)
        taken[source] += r.taken
        largest[source] = max(largest[source], size)
    for source in own:
        assert abs(taken[source] - target[source]) <= largest[source]


def test_documents_are_encoded_and_decoded(spark, root):
    encode = bpe.encoder(bpe.load_ranks(bpe.rank_path())).encode_ordinary
    expected = []
    for d in table(spark, root, "documents"):
        ids = encode(d.text or "")
        expected.append((d.doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((d.text or "").encode())))
    check(jobs.encoded_documents(spark, root).collect(), expected)


def test_pages_are_read_back_from_archives(spark, root):
    pages = [(p.page_id, (p.html or "").encode()) for p in table(spark, root, "pages")]
    last = {}
    for page_id, payload in pages:
        last[payload] = max(page_id, last.get(payload, page_id))
    expected = []
    for page_id, payload in pages:
        refers_to = last[payload] if len(payload) >= 1000 and last[payload] != page_id else None
        kind = "response" if refers_to is None else "revisit"
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers_to))
    check(jobs.archived_pages(spark, root).collect(), expected)


def test_nearest_vectors_are_found(spark, root):
    rows = [r for r in table(spark, root, "embeddings") if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = defaultdict(dict)
    for r in jobs.nearest_vectors(spark, root).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    asked = np.flatnonzero(ids % 50 == 0)
    assert set(found) == set(ids[asked].tolist())
    hits = 0
    for q in asked:
        score = x @ x[q]
        score[q] = -2
        best = found[int(ids[q])]
        assert sorted(best) == [1, 2, 3, 4, 5]
        for vec_id, cosine in best.values():
            assert cosine == pytest.approx(score[ids == vec_id][0], abs=1e-12)
        least = np.sort(score)[-5]
        hits += sum(cosine >= least - 1e-12 for _, cosine in best.values())
    assert hits >= 0.9 * 5 * len(asked)


def test_quality_holds_on_documents_not_learned_from(spark, root):
    rows = {r.doc_id: r for r in jobs.document_quality(spark, root).collect()}
    assert set(rows) == {d.doc_id for d in table(spark, root, "documents")}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    held = [rows[k.doc_id].predicted == k.quality for k in table(spark, root, "labels") if k.doc_id in rows and rows[k.doc_id].held_out and k.quality is not None]
    assert np.mean(held) >= 0.9


def test_piece_ids_match_the_library(spark, root):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    expected = []
    for d in table(spark, root, "documents"):
        ids = library.encode(d.text or "")
        expected.append((d.doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha(library.decode(ids).encode())))
    check(jobs.encoded_pieces(spark, root).collect(), expected)
