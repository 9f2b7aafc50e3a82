"""Removal of byte passages that a document with a smaller id has too, by a logarithmic family of suffix arrays.

Suffixes count only up to the length of a match, 50 bytes. The suffixes of each new batch are sorted
into an array. It is scanned in step with the arrays of earlier batches, which shows every long
match. Arrays of about equal size are then merged, so n suffixes lie in at most log n levels and
each is merged log n times. Shards of the index take the suffixes with the same smallest 16-byte
piece in their first 50 bytes; stretches that no other document can match are settled before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm.repeats import SENT_BYTES, Stretches, ranges_of, repeated_ranges, stretches, window_runs, with_ranges
from regiscope.llm.textarrays import portions, sliding_min, text_bytes
from regiscope.sources.tables import read_table

MATCH = 50
PIECE = 16
BATCH_SUFFIXES = 400_000


class SuffixLevels:
    """Sorted arrays of suffixes, each with the smallest id that has it; sizes at least double from one to the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, owners: np.ndarray) -> None:
        new = self._sorted(suffixes, owners)
        while self.levels and len(self.levels[-1][0]) < 2 * len(new[0]):
            old = self.levels.pop()
            new = self._sorted(np.append(old[0], new[0]), np.append(old[1], new[1]))
        self.levels.append(new)

    def owners(self, suffixes: np.ndarray, at_most: np.ndarray) -> np.ndarray:
        """Smallest id that has each suffix, or ``at_most`` if no level has a smaller one."""
        order = np.argsort(suffixes, kind="stable")
        scanned, least = suffixes[order], at_most[order]
        for level, ids in self.levels:
            at = np.minimum(np.searchsorted(level, scanned), len(level) - 1)
            least = np.where(level[at] == scanned, np.minimum(least, ids[at]), least)
        back = np.empty_like(least)
        back[order] = least
        return back

    @staticmethod
    def _sorted(suffixes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(suffixes, kind="stable")  # merges runs that are sorted already
        suffixes, owners = suffixes[order], owners[order]
        first = np.flatnonzero(np.append(True, suffixes[1:] != suffixes[:-1]))
        return suffixes[first], np.minimum.reduceat(owners, first)


class ByteWindows:
    """Windows of bytes; a match may begin or end inside a character."""

    def __init__(self, length: int = MATCH):
        if length < 8:
            raise ValueError("a match has eight bytes at least")
        self.length = length
        self.piece = min(PIECE, length)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        if len(data) < self.length:
            return Stretches(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
        padded = np.append(data, np.zeros(8, np.uint8))
        eight = np.ndarray(len(data), "<u8", padded, strides=(1,))  # the eight bytes from each place on
        n = len(data) - self.piece + 1
        rank = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
        rank ^= rank >> np.uint64(32)
        rank += eight[self.piece - 8:self.piece - 8 + n]
        rank *= np.uint64(0xD1342543DE82EF95)
        rank ^= rank >> np.uint64(29)
        least = sliding_min(rank, self.length - self.piece + 1)
        doc, first, count = stretches(least, offsets, self.length)
        bucket = least[first] * np.uint64(0xBF58476D1CE4E5B9)
        return Stretches(doc, first - offsets[doc], count, bucket ^ (bucket >> np.uint64(31)), first, first + count + self.length - 1)

    def units(self, strings: pa.Array) -> np.ndarray:
        return np.diff(text_bytes(strings)[1])

    def judge(self, strings: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        levels, found = SuffixLevels(), [tuple(np.zeros((3, 0), np.int64))]
        for string, _, suffixes in self._batches(strings):
            levels.add(suffixes, owners[string])
        for string, offset, suffixes in self._batches(strings):
            smaller = levels.owners(suffixes, owners[string]) < owners[string]
            found.append(window_runs(string[smaller], offset[smaller]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _batches(self, strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """String, offset and bytes of the suffixes, so many at a time; a long string goes on in the next batch."""
        data, offsets = text_bytes(strings)
        before = np.append(0, np.cumsum(np.diff(offsets) - self.length + 1))
        for first in range(0, int(before[-1]), BATCH_SUFFIXES):
            suffix = np.arange(first, min(first + BATCH_SUFFIXES, int(before[-1])))
            string = np.searchsorted(before, suffix, "right") - 1
            offset = suffix - before[string]
            suffixes = np.lib.stride_tricks.sliding_window_view(data, self.length)[offsets[string] + offset]
            yield string, offset, suffixes.view(f"S{self.length}").ravel()


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MATCH) -> DataFrame:
    """Cut from each text, as UTF-8 bytes, what is covered by ``length`` bytes that also start in a document with a smaller id.

    Returns one row per row of ``docs``: the id, ``n_bytes``, ``n_removed``, ``kept`` (the other bytes;
    a cut may split a character) and ``removed`` (the maximal cut ranges, end exclusive). Other columns
    are not read. A null text is empty; texts shorter than a match are kept; bytes repeated only inside one
    document, or under one id, stay; a row without an id stays whole.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", SENT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            size, removed, kept, ranges = np.diff(offsets), [], [], []
            for start, end, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("spans").to_pylist(), strict=True):
                text, found = data[start:end].tobytes(), ranges_of(spans)
                edges = [0, *found.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                ranges.append([{"start": a, "end": b} for a, b in found.tolist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()),
                pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "n_bytes", "n_removed", "kept", "removed"])

    joined = with_ranges(own, repeated_ranges(own, ByteWindows(length))).select("id", "text", "spans")
    return joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, kept binary, removed array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)


def suffix_array_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document before and after the removal of repeated passages, with a digest of what is kept."""
    kept = remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
