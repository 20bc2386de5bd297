"""Word boundaries and word hashes of text batches, vectorised over bytes.

Every operator here that looks at words reads them through :func:`spans`. The separators
are always ASCII characters, so words can be cut from UTF-8 bytes without decoding.
A word's key is a 64-bit hash of its bytes; equal words have equal keys in every task and
every run, and different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Separators of a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Separators that leave only digits, letters and characters beyond ASCII (text in lower case).
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SLICE_BYTES = 8 << 20  # text handled at once
CHUNK = 1 << 19  # bytes hashed at once, so that the tables below stay in the processor's cache
LONG_WORD = 1 << 16  # bytes; longer words are hashed one by one

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every bit depends on every other (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_UP = _powers(_BASE, CHUNK + LONG_WORD)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), CHUNK + LONG_WORD)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


class Texts(NamedTuple):
    """The UTF-8 bytes of a batch of texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Words in order of the texts: byte range, key, and ``first[i]:first[i + 1]`` for text ``i``."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column without copying them; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[at[0]:at[-1]], at - at[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text whole."""
    for batch in batches:
        offsets = texts_of(batch.column(column)).offsets
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, giving freed memory back to the system after each partition.

    Python workers outlive their tasks, and several wait on each executor. What one of them
    keeps for its next task is missing to the others.
    """
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # in the GNU C library
            trim(0)

    return released


def spans(texts: Texts, separators: bytes = WHITE_SPACE, lower: bool = False) -> Spans:
    """Maximal runs of bytes other than ``separators``; ``lower`` folds A-Z in their keys."""
    data, offsets = texts
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    if lower:
        table[65:91] = table[97:123]
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)  # a text starts or ends here
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Spans(start, end, _keys(data, start, end, _BYTE_LOWER if lower else _BYTE),
                 np.searchsorted(start, offsets))


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + CHUNK, "right")))
        if end[at] - low > LONG_WORD:
            folded = table[data[low:end[at]]].tobytes()
            out[at] = int.from_bytes(hashlib.blake2b(folded, digest_size=8).digest(), "little")
            at += 1
            continue
        n = end[to - 1] - low
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[low:low + n]] * _UP[:n], out=sums[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((sums[b] - sums[a]) * _DOWN[a] + (b - a).astype(np.uint64))
        at = to
    return out


def keys_of(strings: pa.Array) -> np.ndarray:
    """A key of each whole string."""
    data, offsets = texts_of(strings)
    return _keys(data, offsets[:-1], offsets[1:], _BYTE)


def windows(key: np.ndarray, width: int) -> np.ndarray:
    """Keys of all runs of ``width`` successive keys (none when there are fewer)."""
    n = len(key) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _U(_BASE) + key[i:i + n]
    return mix(out)


def repeated(key: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(key, twice) if len(twice) else np.zeros(len(key), bool)
