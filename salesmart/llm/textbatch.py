"""Vectorised text primitives over Arrow string columns.

Texts are handled as one byte array with offsets, cut into slices of a few
megabytes, so memory stays the same whatever the batch size.  Any substring's
64-bit hash comes in constant time from a prefix sum of byte values times
powers of an odd number: words, word windows and lines are hashed without a
Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096  # documents of a slice are numbered in 12 bits
HASH_BITS = 52
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_LOW = _U((1 << HASH_BITS) - 1)

ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_LOWER_VALUES = _VALUES[LOWER]


class Texts:
    """A run of documents: their bytes and n + 1 offsets into them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode()

    def prefix(self, fold_case: bool = False) -> np.ndarray:
        """Prefix sums from which `span_hashes` takes any substring's hash."""
        values = (_LOWER_VALUES if fold_case else _VALUES)[self.data]
        values *= _powers(len(values))[0][:len(values)]
        out = np.zeros(len(values) + 1, _U)
        np.cumsum(values, out=out[1:])
        return out

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes for which the 256-entry table ``inside`` holds.

        Returns starts, ends and, per document, the range of its runs as
        n + 1 offsets.  Runs never cross documents.
        """
        ok = inside[self.data]
        if not len(ok):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self) + 1, np.int64)
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(ok))]
        before = np.concatenate(([False], ok[:-1]))
        before[edges] = False
        after = np.concatenate((ok[1:], [False]))
        after[edges - 1] = False
        starts, ends = np.flatnonzero(ok & ~before), np.flatnonzero(ok & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


@lru_cache(maxsize=1)
def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, _U)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = SLICE_BYTES * 2
    while size <= n:
        size *= 2
    return _powers_to(size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((prefix[ends] - prefix[starts]) * _powers(len(prefix))[1][starts])


def word_hash(word: str) -> int:
    """The hash that `span_hashes` gives the bytes of ``word``."""
    data = np.frombuffer(word.encode(), np.uint8)
    one = Texts(data, np.array([0, len(data)]))
    return int(span_hashes(one.prefix(), np.array([0]), np.array([len(data)]))[0])


def sliced(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into slices of bounded bytes; a longer document is a slice of its own.

    Null texts count as empty.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), start + SLICE_ROWS, len(texts))
        yield batch.slice(start, stop - start), Texts(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def per_document(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Sum of each document's range of values."""
    total = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return total[ranges[1:]] - total[ranges[:-1]]


def windows(hashes: np.ndarray, ranges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the index of its first word.

    Runs stay within a document; documents with fewer words give none.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    out = np.zeros(n, _U)
    for i in range(width):
        out *= _U(0xA24BAED4963EE407)
        out += hashes[i:i + n]
    ok = np.ones(n, bool)
    for i in range(1, width):
        cut = ranges[1:-1] - i
        ok[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(ok)
    return mix(out[at]), at


def shingles(hashes: np.ndarray, ranges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's set of distinct word shingles, as sorted hashes of 52 bits.

    A document with fewer words has its whole sequence as its one shingle;
    one without words has the empty set.  Returns the values and n + 1 offsets.
    """
    full, at = windows(hashes, ranges, width)
    docs = np.searchsorted(ranges, at, "right") - 1
    count = np.diff(ranges)
    for n in range(1, width):
        first = ranges[:-1][count == n]
        if len(first):
            short, _ = windows(hashes[(first[:, None] + np.arange(n)).ravel()], np.arange(len(first) + 1) * n, n)
            full = np.concatenate((full, mix(short + _U(n))))
            docs = np.concatenate((docs, np.flatnonzero(count == n)))
    packed = np.sort((docs.astype(_U) << _U(HASH_BITS)) | (full & _LOW))
    if len(packed):
        packed = packed[np.concatenate(([True], packed[1:] != packed[:-1]))]
    offsets = np.searchsorted(packed, np.arange(len(ranges), dtype=_U) << _U(HASH_BITS)) if len(ranges) <= SLICE_ROWS else \
        np.append(np.searchsorted(packed, np.arange(len(ranges) - 1, dtype=_U) << _U(HASH_BITS)), len(packed))
    return packed & _LOW, offsets
