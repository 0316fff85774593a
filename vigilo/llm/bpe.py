"""Byte-level BPE encoding that encodes every distinct word of the corpus once.

Documents are packed into blocks of bounded size.  Each block lists its distinct
pre-tokens.  Those that are tokens themselves need no encoding; the others are
shuffled by word, so that equal words of all blocks meet and each distinct one is
encoded once.  Its ids are joined back to the blocks that hold it, where they are
put together by position.  Positions stay with their block: what is shuffled are
lists of rare words and their ids, whose size follows the text.  Decoding looks ids up in
the table of token bytes, whose size is that of the vocabulary file.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.llm.memory import release_memory, tidy

# How texts are cut before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 8 << 20
# Words are dealt out in parts that each hold about as many as so many blocks do.
BLOCKS_PER_DEAL = 2

# White space here is the Unicode property, also where the regex library would take a few control characters too.
_SPLIT = regex.compile(
    SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
)


def rank_path(folder: str | None = None, name: str = RANK_FILE) -> str:
    """A rank file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def _parse(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


@lru_cache(maxsize=4)
def encoder(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_parse(content), special_tokens={})


@lru_cache(maxsize=4)
def token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All token bytes one after another, and where each id starts."""
    ranks = _parse(content)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.r_[0, np.cumsum([len(t) for t in tokens])]


def load_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def pick(values: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``values`` that ``keys`` name, put together, and their lengths."""
    length = starts[keys + 1] - starts[keys]
    at = np.repeat(starts[keys] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
    return values[at], length


def _pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _block_rows(block_bytes: int):
    """Documents packed into blocks, each named by a hash of its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def block() -> pa.RecordBatch:
            data = _pack(pa.Table.from_batches(waiting))
            name = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([data])], names=["_block", "_docs"])

        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                waiting.append(part)
                size += pc.sum(pc.binary_length(part.column(part.num_columns - 1))).as_py() or 0
                if size >= block_bytes:
                    yield block()
                    waiting, size = [], 0
        if waiting:
            yield block()

    return run


def _numbered(texts: Iterable[str | None]) -> tuple[dict[str, int], list[np.ndarray]]:
    """Distinct words by first place, and each text as the numbers of its words."""
    number: dict[str, int] = defaultdict()
    number.default_factory = number.__len__
    return number, [np.fromiter(map(number.__getitem__, _SPLIT.findall(t or "")), np.int32) for t in texts]


def _deals(number: dict[str, int], tokens: dict[bytes, int], deals: int) -> dict[int, tuple[list[int], list[bytes]]]:
    """Numbers and bytes of the words that are no token themselves, in order, by the deal their hash puts them in."""
    dealt: dict[int, tuple[list[int], list[bytes]]] = {}
    for word, n in number.items():
        data = word.encode()
        if data not in tokens:
            at, words = dealt.setdefault(zlib.crc32(data) % deals, ([], []))
            at.append(n)
            words.append(data)
    return dealt


def _word_rows(ranks, deals: int):
    """The rare words of each block, one row for each deal that has any.

    A block has no more rows than words, however many deals there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, pack = _parse(ranks.value), zstandard.ZstdCompressor().compress
        for batch in batches:
            for name, data in zip(batch.column("_block"), batch.column("_docs")):
                docs = _unpack(data.as_py())
                number, _ = _numbered(text.as_py() for text in docs.column(docs.num_columns - 1))
                dealt = _deals(number, tokens, deals)
                # No UTF-8 text holds this byte.
                lists = [pack(b"\xff".join(words)) for _, words in dealt.values()]
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(dealt), pa.int64()), pa.array(list(dealt), pa.int32()), pa.array(lists, pa.binary())], names=["_block", "_deal", "_words"])

    return run


def _encode_words(ranks):
    """Encode the words of deals that come in order, each distinct word once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, now, known = encoder(ranks.value).encode_ordinary, None, {}
        pack, unpack = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for deal, data in zip(batch.column("_deal").to_pylist(), batch.column("_words")):
                if deal != now:
                    now, known = deal, {}
                words = unpack(data.as_py()).split(b"\xff")
                for word in words:
                    if word not in known:
                        known[word] = encode(word.decode())
                ids = [known[word] for word in words]
                out.append(pack(np.array([*map(len, ids), *chain.from_iterable(ids)], "<i4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.binary())], names=["_block", "_deal", "_ids"])

    return run


def _word_ids(number: dict[str, int], tokens: dict[bytes, int], deals: int, coded: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's words, one word after another, and where each word's start."""
    single = np.fromiter((tokens.get(word.encode(), -1) for word in number), np.int64, len(number))
    at, size, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for deal, (places, _) in _deals(number, tokens, deals).items():
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(coded[deal]), "<i4").astype(np.int64)
        at.append(np.array(places))
        size.append(data[: len(places)])
        ids.append(data[len(places) :])
    at, size, ids = map(np.concatenate, (at, size, ids))
    length = (single >= 0).astype(np.int64)
    length[at] = size
    starts = np.r_[0, np.cumsum(length)]
    values = np.zeros(starts[-1], np.int32)
    values[starts[:-1][single >= 0]] = single[single >= 0]
    values[np.repeat(starts[at] - (np.cumsum(size) - size), size) + np.arange(size.sum())] = ids
    return values, starts


def _assemble(ranks, deals: int, schema: pa.Schema):
    def run(blocks: pa.Table, coded: pa.Table) -> pa.Table:
        ids = dict(zip(coded.column("_deal").to_pylist(), coded.column("_ids").to_pylist()))
        out = []
        for data in blocks.column("_docs"):
            docs = _unpack(data.as_py())
            number, keys = _numbered(text.as_py() for text in docs.column(docs.num_columns - 1))
            values, starts = _word_ids(number, _parse(ranks.value), deals, ids)
            done = 0
            for part in docs.to_batches(max_chunksize=256):
                rows = [pick(values, starts, k)[0] for k in keys[done : done + len(part)]]
                done += len(part)
                ends = pa.array(np.r_[0, np.cumsum([len(r) for r in rows])].astype(np.int32))
                columns = [*part.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows), pa.int32()))]
                out.append(pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema))
        release_memory()
        return pa.Table.from_batches(out, schema)

    return run


def encode_documents(docs: DataFrame, text_col: str = "text", *, ranks: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, instead of the text.

    ``ranks`` is the path of a rank file; see ``rank_path``.  Special tokens are
    ordinary text.  A null or empty text has no ids.  A column ``ids`` is
    replaced; every row comes back, repeated ones and those with other columns of
    any name too.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_ranks(ranks or rank_path()))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = 1 + size // block_bytes
    rest = docs.drop(text_col, "ids")
    schema = T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    packed = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest.columns)], F.col(text_col).alias("text"))
    blocks = packed.mapInArrow(tidy(_block_rows(block_bytes)), "_block long, _docs binary").repartition(parts, "_block")
    deals = 1 + parts // BLOCKS_PER_DEAL
    words = blocks.mapInArrow(tidy(_word_rows(shared, deals)), "_block long, _deal int, _words binary")
    coded = words.repartition(parts, "_deal").sortWithinPartitions("_deal").mapInArrow(tidy(_encode_words(shared)), "_block long, _deal int, _ids binary")
    coded = coded.repartition(parts, "_block")
    return blocks.groupBy("_block").cogroup(coded.groupBy("_block")).applyInArrow(_assemble(shared, deals, to_arrow_schema(schema)), schema)


def _decode(ranks, schema: pa.Schema, at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, starts = token_bytes(ranks.value)
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                ids = part.column(at)
                counts = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
                data, length = pick(values, starts, ids.flatten().to_numpy().astype(np.int64))
                ends = np.r_[0, np.cumsum(length)][counts]
                texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*part.columns, texts], schema)], schema=schema)

    return run


def decode_documents(encoded: DataFrame, ids_col: str = "ids", *, ranks: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its token ids stand for; null ids give none."""
    from pyspark.sql.pandas.types import to_arrow_schema

    shared = encoded.sparkSession.sparkContext.broadcast(load_ranks(ranks or rank_path()))
    own = encoded.drop("decoded")
    schema = T.StructType([*own.schema, T.StructField("decoded", T.BinaryType())])
    return own.mapInArrow(tidy(_decode(shared, to_arrow_schema(schema), own.columns.index(ids_col))), schema)
