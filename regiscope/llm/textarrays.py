"""Text columns of an Arrow batch as byte arrays, so that NumPy handles a whole slice of documents at once.

Texts stay UTF-8 bytes. Every function takes ``data`` (the bytes of several documents, one after
the other) and ``offsets`` (document i is ``data[offsets[i]:offsets[i + 1]]``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, body = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents holding about ``limit`` bytes each; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def portions(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, of about ``limit`` bytes of text each."""
    for batch in batches:
        for first, last in slices(text_bytes(batch.column(column))[1], limit):
            yield batch.slice(first, last - first)


def table_of(members: bytes) -> np.ndarray:
    """Lookup table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


WHITE = table_of(b" \t\n\x0b\x0c\r")


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that stay in one document: starts, ends and each document's range of runs."""
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[head] = inside[head]
    closes[tail] = inside[tail]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, which are maximal runs without ASCII white space: starts, ends and each document's range of words."""
    return runs(~WHITE[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; a bijection, so different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _prepare() -> None:
    """Fill the tables of powers, once per process; they cover ``SLICE_BYTES`` and never grow."""
    global _powers, _inverses
    if len(_powers) == 1:
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(SLICE_BYTES + 1, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def _values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of each span as digits of a number, lowest first; ``data`` has at most ``SLICE_BYTES``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _inverses[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``, which depends on the bytes alone; starts and ends are sorted.

    Long texts are read in pieces of ``SLICE_BYTES``, and so is a longer span, so memory for sums is bounded.
    """
    _prepare()
    total, a = np.zeros(len(starts), np.uint64), 0
    while a < len(starts):
        origin = int(starts[a])
        b = int(np.searchsorted(ends, origin + SLICE_BYTES, "right"))
        if b > a:
            total[a:b] = _values(data[origin:int(ends[b - 1])], starts[a:b] - origin, ends[a:b] - origin)
            a = b
            continue
        value, end = 0, int(ends[a])
        for piece in reversed(range(origin, end, SLICE_BYTES)):
            part = data[piece:min(piece + SLICE_BYTES, end)]
            value = (value * int(_powers[SLICE_BYTES]) + int(_values(part, np.zeros(1, np.int64), np.array([len(part)]))[0])) & ((1 << 64) - 1)
        total[a], a = value, a + 1
    return mix(total + (ends - starts).astype(np.uint64) * _STEP)


def sequence_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = (total + codes[i:i + n]) * np.uint64(_BASE)
    return mix(total)


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of each run of ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    span = 1
    while 2 * span <= length:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values
