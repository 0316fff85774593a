"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Texts are
cut into words and hashed in bulk, a megabyte at a time, so a task's
memory does not grow with its number of rows.  Hashes are the same in every
process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Word separators as a regular expression character class, for column expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Working on a chunk takes some 20 times as much memory.
CHUNK_BYTES = 1 << 20
# Longer words are hashed one by one.
LONG_WORD = 64

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class Words(NamedTuple):
    """The words of rows ``first`` to ``last`` (exclusive) of a column."""

    first: int
    last: int
    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # row i's words are bounds[i] to bounds[i + 1]
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    data: np.ndarray  # uint8, the texts one after another
    offsets: np.ndarray  # row i's bytes are offsets[i] to offsets[i + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two sequences put together; order matters."""
    x = left * _M1
    x ^= x >> np.uint64(32)
    x += right
    x *= _M2
    x ^= x >> np.uint64(29)
    return x


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by its first position."""
    power, width, done, out = hashes, 1, 0, None
    while True:
        if length & width:
            if out is None:
                out = power
            else:
                n = max(0, len(hashes) - done - width + 1)
                out = join_hashes(out[:n], power[done : done + n])
            done += width
        if done == length:
            return out[: max(0, len(hashes) - length + 1)]
        n = max(0, len(power) - width)
        power = join_hashes(power[:n], power[width : width + n])
        width *= 2


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))
    length = ends - starts
    out = mix((eight[starts] & _TAIL[np.minimum(length, 8)]) + _M1)
    rest = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    at = 8
    while len(rest):
        left = length[rest] - at
        out[rest] = mix(join_hashes(out[rest], eight[starts[rest] + at] & _TAIL[np.minimum(left, 8)]))
        rest, at = rest[left > 8], at + 8
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's bounds in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values and values.size else np.zeros(0, np.uint8)
    return data, offsets


def split_words(column: pa.Array, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words of a text column in chunks of whole rows; ``lower`` turns A-Z to a-z first."""
    if len(column) == 0:
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        own = offsets[first : last + 1] - offsets[first]
        if lower:
            part = _LOWER[part]
        filled = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        before = np.concatenate([[False], filled[:-1]]) if len(part) else filled
        starts = np.flatnonzero(filled & (~before | edge[:-1]))
        after = np.concatenate([filled[1:], [False]]) if len(part) else filled
        ends = np.flatnonzero(filled & (~after | edge[1:])) + 1
        yield Words(first, last, _hash_words(part, starts, ends), np.searchsorted(starts, own), starts, ends, part, own)
        first = last
