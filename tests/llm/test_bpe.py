"""Encoding against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import random

import pyarrow as pa
from vigilo.llm import bpe


def test_matches_whole_text_encoding(spark):
    rng = random.Random(9)
    odd = "aé ß  ​\x1c\x1d\x85\n\t  '’sSdll09²½٣中😀́﻿<|endoftext|>\r$#ı"
    texts = [None, "", " ", "  a", "it's  \n\n x", "x" * 3000, "we'll <|endoftext|> 12 3"]
    texts += ["".join(rng.choices(odd, k=rng.randrange(80))) for _ in range(400)]
    texts += texts[-3:]
    names = "doc_id long, text string, ids string, _text string, _block long, c0 long"
    docs = spark.createDataFrame([(i, t, "k", "t", i, i) for i, t in enumerate(texts)], names).repartition(3)
    rows = bpe.decode_documents(bpe.encode_documents(docs, block_bytes=500)).collect()
    encode = bpe.encoder(bpe.load_ranks(bpe.rank_path())).encode_ordinary
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == encode(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_shuffled_words_follow_the_text():
    # Made-up blocks: with as many deals as one likes, a block has no more lists than rare words.
    class Ranks:
        value = bpe.load_ranks(bpe.rank_path())

    rng = random.Random(4)
    block = lambda: bpe._pack(pa.table({"text": [" ".join("".join(rng.choices("qxzjkv", k=7)) for _ in range(300))]}))

    def rows(blocks: int, deals: int) -> int:
        batch = pa.RecordBatch.from_pydict({"_block": list(range(blocks)), "_docs": [block() for _ in range(blocks)]})
        return sum(len(b) for b in bpe._word_rows(Ranks, deals)(iter([batch])))

    assert rows(20, 8) == 20 * 8
    assert rows(20, 10**6) <= 20 * 300 and rows(40, 10**6) <= 40 * 300
