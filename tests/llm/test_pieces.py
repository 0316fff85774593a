"""SentencePiece encoding against the library itself."""

from __future__ import annotations

import random

import sentencepiece
from vigilo.llm import pieces


def texts() -> list[str | None]:
    rng = random.Random(12)
    odd = "aaabbtheinor  \n1.é日①▁<s>\x00\r\u3000👍"
    made = [None, "", " ", "  a", "▁▁x", " " * 33, " " * 100 + " x", "x" * 3000, "ab" * 500, "<s></s><0x0A>", "\n\n\t  if x:\n        y\n"]
    made += ["".join(rng.choices(odd, k=rng.randrange(60))) for _ in range(600)]
    made += ["".join(rng.choices("abcdetnrsi0123456789ABCxyz", k=2000)) for _ in range(10)]
    made += ["".join(rng.choices(" a", weights=[9, 1], k=300)) for _ in range(30)]
    return made + made[-3:]


def test_matches_the_library(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, "k", t, "d") for i, t in enumerate(rows)], "doc_id long, ids string, text string, decoded string")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    found = pieces.decode_pieces(pieces.encode_pieces(docs.repartition(3))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.ids == library.encode(rows[r.doc_id] or "")
        assert r.decoded == library.decode(r.ids)
    assert pieces.encode_pieces(docs.limit(0)).count() == 0


def test_slices_of_long_texts_and_forgotten_words_change_nothing(monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    monkeypatch.setattr(pieces, "SLICE", 20)
    words = pieces._Words(pieces.merges(pieces.load_model(pieces.model_path())))
    for text in texts():
        numbers = words.numbers(text or "")
        words.learn()
        ids = [i for part in numbers for i in pieces.pick(words.ids, words.starts, part)[0].tolist()]
        assert ids == library.encode(text or "")
        if len(words.number) > 50:
            words.clear()
