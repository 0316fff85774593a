"""SentencePiece encoding in vectorised merge rounds.

The symbols of many words lie in one flat array.  Each round finds every word's
pair of neighbours with the best rank, merges its leftmost places in all words at
once, and moves finished words out, until no pair is left.  A word's later places of
the pair are merged in the same round only as far as none of them makes a pair that
would have to come first, so the result is that of one merge after another.

A task encodes each distinct word once and keeps a bounded number of them.  Texts of
any length are taken in slices that end between words.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vigilo.llm.bpe import pick

MODEL_FILE = "piece_bpe_32k.model"
# How a model writes a space.
SPACE = "\u2581"
# Characters taken at a time, and distinct words kept in a task.
SLICE = 1 << 20
KEPT_WORDS = 1 << 19
NEVER = np.int32(2**31 - 1)
NO_PIECE = 1 << 24


def model_path(folder: str | None = None, name: str = MODEL_FILE) -> str:
    """A model file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class Merges:
    """A model's pieces as arrays: which pairs of symbols merge, into what, and in which order.

    A symbol is the id of a piece or, for a character that is none, its code above ``NO_PIECE``.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        special = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)}
        if any(vocabulary.is_unused(i) for i in ids) or vocabulary.normalize("\uff21  a ") != f"{SPACE}\uff21{SPACE * 2}a{SPACE}":
            raise ValueError("only models without unused pieces that change nothing but spaces are supported")
        pieces = [vocabulary.id_to_piece(i) for i in ids]
        self.symbols = {p: i for i, p in enumerate(pieces) if i not in special}
        scores = [vocabulary.get_score(i) for i in ids]
        rank = {score: n for n, score in enumerate(sorted(set(scores), reverse=True))}
        chars = sorted(set("".join(self.symbols)))
        self.codes = np.array([ord(c) for c in chars], np.int64)
        self.code_symbols = np.array([self.symbols.setdefault(c, NO_PIECE + ord(c)) for c in chars], np.int64)
        pairs = {}
        for piece, i in list(self.symbols.items()):
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank[scores[i]], i)
        self.keys = np.array(sorted(pairs) + [2**63 - 1], np.int64)
        self.ranks = np.array([pairs[int(k)][0] for k in self.keys[:-1]] + [NEVER], np.int32)
        self.merged = np.array([pairs[int(k)][1] for k in self.keys[:-1]] + [0], np.int64)
        self.byte_ids = np.array([i for i in ids if vocabulary.is_byte(i)])

        # Words end where no piece goes on: always before a space that follows something else.
        self.inside = np.array(sorted({ord(a) << 32 | ord(b) for piece in self.symbols for a, b in zip(piece, piece[1:])}), np.int64)
        if any(SPACE in p.lstrip(SPACE) for p in self.symbols):
            raise ValueError("only models whose pieces have spaces in front are supported")
        # A long run of spaces falls into the longest pieces of spaces from the left; only its end can join a word.
        longest = max((len(p) for p in self.symbols if not p.strip(SPACE)), default=1)
        runs = {scores[self.symbols[SPACE * n]] if SPACE * n in self.symbols else None for n in range(2, longest + 1)}
        even = longest > 1 and runs == {min(scores)}
        cut = f"{SPACE}{{{longest}}}(?={SPACE}{{{longest + 1}}})|" if even else ""
        self.word = re.compile(f"{cut}{SPACE}*[^{SPACE}]+|{SPACE}+")

        texts = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in enumerate(self.byte_ids):
            texts[i] = bytes([byte])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_starts = np.r_[0, np.cumsum([len(t) for t in texts])]

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair of symbols stands in ``keys``; the last place if it doesn't merge."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after another, and how many each has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        symbols = np.where(self.codes[at] == codes, self.code_symbols[at], NO_PIECE + codes)
        # A word falls apart wherever no piece reaches across.
        ends = np.ones(len(codes), bool)
        neighbours = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.inside, neighbours), len(self.inside) - 1)
        ends[:-1] = self.inside[at] != neighbours
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        ends[word_ends - 1] = True
        parts = np.cumsum(ends)[word_ends - 1]
        symbols, sizes = self._merge(symbols, np.diff(np.flatnonzero(ends), prepend=-1))

        # A symbol that is no piece is written as the bytes of its character.
        ids, length = symbols, np.ones(len(symbols), np.int64)
        strange = symbols >= NO_PIECE
        if strange.any():
            spelled = [self.byte_ids[list(chr(s - NO_PIECE).encode())] for s in symbols[strange].tolist()]
            length[strange] = [len(s) for s in spelled]
            ids = np.repeat(symbols, length)
            ids[ids >= NO_PIECE] = np.concatenate(spelled)
        tokens = np.cumsum(length)[np.cumsum(sizes) - 1]
        return ids, np.diff(tokens[parts - 1], prepend=0)

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word, given how many each has, until no pair is left."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        words = np.arange(len(sizes))
        last = len(self.keys) - 1
        pairs = np.full(len(symbols), last)
        inner = np.ones(len(symbols), bool)
        inner[np.cumsum(sizes) - 1] = False
        at = np.flatnonzero(inner)
        pairs[at] = self.pair(symbols[at], symbols[at + 1])
        while len(words):
            starts = np.cumsum(sizes) - sizes
            ranks = self.ranks[pairs]
            best = np.minimum.reduceat(ranks, starts)
            if (best == NEVER).any():
                # Words without a pair are finished.
                over = best == NEVER
                gone = np.repeat(over, sizes)
                done.append((words[over], sizes[over], symbols[gone]))
                symbols, pairs, ranks, words, sizes, best = symbols[~gone], pairs[~gone], ranks[~gone], words[~over], sizes[~over], best[~over]
                if not len(words):
                    break
                starts = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(words)), sizes)
            found = np.flatnonzero(ranks == best[owner])
            # Of places that overlap, every second one from the left.
            begins = np.r_[True, np.diff(found) > 1]
            run = np.maximum.accumulate(np.where(begins, np.arange(len(found)), 0))
            found = found[(np.arange(len(found)) - run) % 2 == 0]
            found = found[self._in_turn(found, symbols, pairs, best, owner)]

            symbols[found] = self.merged[pairs[found]]
            keep = np.ones(len(symbols), bool)
            keep[found + 1] = False
            sizes = sizes - np.bincount(owner[found], minlength=len(words))
            here = (np.cumsum(keep) - 1)[found]
            symbols, pairs, owner = symbols[keep], pairs[keep], owner[keep]
            pairs[here] = last
            changed = np.r_[here, here - 1]
            changed = changed[(changed >= 0) & (changed + 1 < len(symbols))]
            changed = changed[owner[changed] == owner[changed + 1]]
            pairs[changed] = self.pair(symbols[changed], symbols[changed + 1])
        order = np.argsort(np.concatenate([d[0] for d in done])) if done else np.zeros(0, np.int64)
        sizes = np.concatenate([d[1] for d in done]) if done else np.zeros(0, np.int64)
        flat = np.concatenate([d[2] for d in done]) if done else symbols
        starts = np.r_[0, np.cumsum(sizes)]
        return pick(flat, starts, order)[0], sizes[order]

    def _in_turn(self, found: np.ndarray, symbols: np.ndarray, pairs: np.ndarray, best: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Which of a word's places can be merged before any pair that these merges make."""
        mine, made = owner[found], self.merged[pairs[found]]
        again = np.r_[False, mine[1:] == mine[:-1]]
        if not again.any():
            return np.ones(len(found), bool)
        urgent = np.zeros(len(found), bool)
        before = np.flatnonzero((found > 0) & (owner[np.maximum(found - 1, 0)] == mine))
        left = symbols[found[before] - 1]
        # The place before may have been merged just now.
        joined = again[before] & (found[before] - found[np.maximum(before - 1, 0)] == 2)
        left = np.where(joined, made[np.maximum(before - 1, 0)], left)
        urgent[before] |= self.ranks[self.pair(left, made[before])] <= best[mine[before]]
        after = np.flatnonzero((found + 2 < len(symbols)) & (owner[np.minimum(found + 2, len(symbols) - 1)] == mine))
        urgent[after] |= self.ranks[self.pair(made[after], symbols[found[after] + 2])] <= best[mine[after]]
        # A word goes on up to and with its first urgent place.
        earlier = np.cumsum(urgent) - urgent
        first = np.maximum.accumulate(np.where(~again, np.arange(len(found)), 0))
        return earlier == earlier[first]


@lru_cache(maxsize=2)
def merges(model: bytes) -> Merges:
    return Merges(model)


def _slices(text: str) -> Iterator[str]:
    """A normalised text in parts that end where a word does."""
    at = 0
    while len(text) - at > SLICE:
        cut = re.compile(f"[^{SPACE}]{SPACE}").search(text, at + SLICE)
        if not cut:
            break
        yield text[at : cut.start() + 1]
        at = cut.start() + 1
    yield text[at:]


class _Words:
    """The distinct words that a task has met, and their token ids."""

    def __init__(self, model: Merges):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def numbers(self, text: str) -> list[np.ndarray]:
        """The numbers of a text's words, a slice at a time."""
        text = f"{SPACE}{text}".replace(" ", SPACE) if text else ""
        return [np.fromiter(map(self.number.__getitem__, self.model.word.findall(part)), np.int64) for part in _slices(text) if part]

    def learn(self) -> None:
        """Encode the words met since the last time."""
        new = list(self.number)[len(self.starts) - 1 :] if len(self.number) >= len(self.starts) else []
        if new:
            ids, length = self.model.encode(new)
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(length)])


def _encode(model, schema: pa.Schema, at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(merges(model.value))
        for batch in batches:
            for part in small_parts(batch, at):
                numbers = [words.numbers(text or "") for text in part.column(at).to_pylist()]
                words.learn()
                rows = [pick(words.ids, words.starts, n)[0] for own in numbers for n in own]
                counts = np.array([sum(map(len, rows[a:b])) for a, b in zip(*_bounds(numbers))], np.int64)
                ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int32)))
                columns = [c for i, c in enumerate(part.columns) if i != at]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*columns, ids], schema)], schema=schema)
                if len(words.number) > KEPT_WORDS:
                    words.clear()

    return run


def _bounds(numbers: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(own) for own in numbers], dtype=np.int64)
    return np.r_[0, ends[:-1]], ends


def small_parts(batch: pa.RecordBatch, at: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """A batch cut into rows whose texts in column ``at`` hold about ``size`` bytes together."""
    length = np.cumsum(pc.binary_length(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        base = length[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(length, base + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def encode_pieces(docs: DataFrame, text_col: str = "text", *, model: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, instead of the text.

    ``model`` is the path of a model file; see ``model_path``.  No begin or end ids are
    added, and strings like ``<s>`` are ordinary text.  A null or empty text has no ids.
    A column ``ids`` is replaced; every row comes back, repeated ones too.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    shared = docs.sparkSession.sparkContext.broadcast(load_model(model or model_path()))
    own = docs.drop("ids") if text_col != "ids" else docs
    rest = own.drop(text_col)
    schema = T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return own.mapInArrow(_encode(shared, to_arrow_schema(schema), own.columns.index(text_col)), schema)


def _decode(model, schema: pa.Schema, at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = merges(model.value)
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                ids = part.column(at)
                counts = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
                data, length = pick(pieces.text, pieces.text_starts, ids.flatten().to_numpy().astype(np.int64))
                ends = np.r_[0, np.cumsum(length)][counts]
                # The space that encoding puts in front of a text goes.
                texts = [data[a + (a < b and data[a] == 32) : b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*part.columns, pa.array(texts, pa.string())], schema)], schema=schema)

    return run


def decode_pieces(encoded: DataFrame, ids_col: str = "ids", *, model: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its token ids stand for; null ids give an empty one."""
    from pyspark.sql.pandas.types import to_arrow_schema

    shared = encoded.sparkSession.sparkContext.broadcast(load_model(model or model_path()))
    own = encoded.drop("decoded")
    schema = T.StructType([*own.schema, T.StructField("decoded", T.StringType())])
    return own.mapInArrow(_decode(shared, to_arrow_schema(schema), own.columns.index(ids_col)), schema)
