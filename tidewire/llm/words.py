"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A batch of texts is one byte array with row offsets.  Words are found and
hashed for the whole batch without creating a Python object per word, which
keeps a pass over a large corpus at a few nanoseconds a byte.

Hashes are 64-bit polynomials over random symbol values, so the hash of any
span follows from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16
SLICE_BYTES = 1 << 20


def byte_flags(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def byte_values(fold_case: bool) -> np.ndarray:
    """Random 64-bit values of the 256 bytes; A-Z share those of a-z if asked."""
    table = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for every span, by one running sum.

    ``values`` maps symbols to 64-bit values; without it symbols stand for
    themselves.  Spans are ordered by start.  Long inputs are summed in blocks,
    so memory beside the input stays near the larger of a block and the
    longest span.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    longest = int((ends - starts).max()) if len(starts) else 0
    # An empty span may start behind the last symbol.
    size = min(len(symbols), _BLOCK + longest) + 1
    up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = int(np.searchsorted(starts, low + _BLOCK))
        high = int(ends[at:to].max())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        block = symbols[low:high] if values is None else values[symbols[low:high]]
        np.cumsum(block * up[:high - low], out=sums[1:])
        out[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * down[starts[at:to] - low]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """A batch of texts: bytes, row offsets, and the spans of their words.

    Row ``r`` holds words ``first[r]`` to ``first[r + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash for each word."""
        return span_hashes(self.data, self.starts, self.ends, byte_values(fold_case))

    def row_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and row offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at row offsets."""
    begins = member.copy()
    begins[1:] &= ~member[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(member)]
    begins[cuts] = member[cuts]
    closes = member.copy()
    closes[:-1] &= ~member[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = member[last]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def find_words(column: pa.Array, separators: bytes = WHITE_SPACE) -> Texts:
    """The maximal runs of bytes other than ``separators`` in each text."""
    data, offsets = text_bytes(column)
    starts, ends = runs(~byte_flags(separators)[data], offsets)
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def deal(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has rows, with their indexes in order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        yield b, order[cuts[b]:cuts[b + 1]]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows holding about ``size`` bytes of text, one row at least."""
    column = batch.column(batch.schema.get_field_index(text))
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        before = int(total[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(at, to - at)
        at = to
