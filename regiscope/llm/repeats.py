"""Shared steps of the operators that remove passages repeated across documents.

1. Each task cuts its documents into *stretches*: runs of neighbouring windows that share a bucket,
   sent as one packed string. A stretch depends on its content alone, so equal windows meet.
2. Stretches equal to one of a smaller document in the same batch are settled at once and don't
   travel. A passage that a third of all documents share thus reaches its bucket once per batch.
3. The others go to the shard of their bucket, as compressed Arrow tables, one per batch and shard.
4. The shard reports, per document, the ranges of units (words or bytes) to remove.
5. The ranges are joined to the documents, and a last step cuts them out.

A document is known by its id and a hash of its text, so rows that repeat an id stay apart; rows that
repeat both have the same result. Rows without an id neither lose text nor cause others to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.textarrays import portions, slices, text_bytes
from regiscope.sources.workspace import new_output_dir

SHARD_BYTES = 24 << 20
PART_BYTES = 16 << 20
SENT_BYTES = 8 << 20
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FOUND = "id long, mark int, spans binary"


class Stretches(NamedTuple):
    """Runs of windows: document within the slice, first unit in it, number of windows, bucket and bytes."""

    doc: np.ndarray
    at: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Windows(Protocol):
    """How texts fall into windows of ``length`` units, which are words or bytes."""

    length: int

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        """Cut the texts of a slice into stretches."""

    def units(self, strings: pa.Array) -> np.ndarray:
        """Number of units in each packed string."""

    def judge(self, strings: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of different strings with the smallest id that has each: the runs of windows (string, offset, number) that a smaller id has too."""


def stretches(least: np.ndarray, spans: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first window and number of windows of each run of windows with one bucket in one document.

    ``least`` has the bucket of the window at each unit, ``spans`` the range of units of each document.
    """
    first = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, spans[:-1])
    first = first[first < len(least)]
    doc = np.searchsorted(spans, first, "right") - 1
    stop = np.minimum(np.append(first[1:], len(least)), spans[doc + 1] - length + 1)
    whole = stop > first
    return doc[whole], first[whole], (stop - first)[whole]


def window_runs(string: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, first offset and number of windows of each run of neighbouring windows, which come in order."""
    new = np.append(True, (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1))[:len(string)]
    first = np.flatnonzero(new)
    return string[first], offset[first], np.diff(np.append(first, len(string)))


def groups(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows with equal keys."""
    if len(keys[0]):
        new = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        cut = np.concatenate([[0], np.flatnonzero(new) + 1, [len(keys[0])]]).tolist()
        yield from zip(cut[:-1], cut[1:], strict=True)


def coded(strings: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The different strings, compared whole, and the number of each row's string."""
    whole = strings.combine_chunks()
    whole = (whole.chunk(0) if isinstance(whole, pa.ChunkedArray) else whole).dictionary_encode()
    return whole.dictionary, whole.indices.to_numpy()


def least_by(codes: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Smallest value of each code from 0 to n - 1, all of which occur."""
    order = np.argsort(codes, kind="stable")
    return np.minimum.reduceat(values[order], np.searchsorted(codes[order], np.arange(n))) if n else values[:0]


def pack(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(body: bytes) -> pa.Table:
    return pa.ipc.open_stream(body).read_all()


def merged(ids: np.ndarray, marks: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """One row per document with its removed ranges, overlapping ones joined, as pairs of 64-bit numbers."""
    order = np.lexsort((first, marks, ids))
    ids, marks, first, last = ids[order], marks[order], first[order], last[order]
    rows, spans = [], []
    for a, b in groups(ids, marks):
        rows.append(a)
        spans.append(join_ranges(first[a:b], last[a:b]).tobytes())
    at = np.array(rows, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ids[at], pa.int64()), pa.array(marks[at], pa.int32()), pa.array(spans, pa.binary())], ["id", "mark", "spans"])


def join_ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ranges sorted by their start, as disjoint rows of (start, end)."""
    reach = np.maximum.accumulate(last)
    new = np.append(True, first[1:] > reach[:-1])
    return np.stack([first[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(first) - 1)]], 1).astype(np.int64)


def repeated_ranges(docs: DataFrame, windows: Windows) -> DataFrame:
    """Per document of ``docs`` (id, mark, text) the units covered by a window that also starts in a smaller id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    length = windows.length

    def row(shard: int, size: int, table: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "size": pa.array([size], pa.int64()), "body": pa.array([pack(table)], pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", SENT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "mark"))
            parts, packed = [], []
            for a, b in slices(offsets):
                body = data[offsets[a]:offsets[b]]
                found = windows.split(body, offsets[a:b + 1] - offsets[a])
                text = body.tobytes()
                packed.append(pa.array([text[x:y] for x, y in zip(found.start.tolist(), found.end.tolist(), strict=True)], pa.large_binary()))
                parts.append((found.doc + a, found.at, found.windows, found.bucket))
            if not sum(map(len, packed)):
                continue
            doc, at, count, bucket = (np.concatenate(x) for x in zip(*parts, strict=True))
            strings, codes = coded(pa.chunked_array(packed))
            own = ids[doc]
            lost = own > least_by(codes, own, len(strings))[codes]
            if lost.any():
                settled = merged(own[lost], marks[doc[lost]], at[lost], at[lost] + count[lost] + length - 1)
                yield row(int(own[0]) % shards, 0, pa.Table.from_batches([settled]))
            keep = np.flatnonzero(~lost)
            shard = (bucket[keep] % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            keep, shard = keep[order], shard[order]
            for a, b in groups(shard):
                k = keep[a:b]
                own_strings = strings.take(pa.array(codes[k]))
                yield row(int(shard[a]), own_strings.nbytes, pa.table({
                    "id": own[k], "mark": marks[doc[k]], "at": at[k], "bucket": (bucket[k] >> np.uint64(32)).astype(np.uint32), "packed": own_strings}))

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total = [], 0
        for batch in batches:
            for size, body in zip(batch.column("size").to_pylist(), batch.column("body").to_pylist(), strict=True):
                if size:
                    waiting.append(body)
                    total += size
                else:
                    yield from unpack(body).to_batches()
        parts = -(-total // PART_BYTES)
        for part in range(parts):  # each reads the compressed tables again, so that memory stays bounded
            found = settle(pa.concat_tables(t.filter(pa.array(t["bucket"].to_numpy() % parts == part)) for t in map(unpack, waiting)))
            if found.num_rows:
                yield found

    def settle(table: pa.Table) -> pa.RecordBatch:
        ids, marks, at, bucket = (table[c].to_numpy() for c in ("id", "mark", "at", "bucket"))
        strings, codes = coded(table["packed"])
        owner = least_by(codes, ids, len(strings))
        place = np.zeros(len(strings), np.uint32)
        place[codes] = bucket
        _, back, times = np.unique(place, return_inverse=True, return_counts=True)
        several = np.flatnonzero(times[back] > 1)  # only these can share a window without being equal
        string, offset, run = windows.judge(strings.take(pa.array(several)), owner[several])
        string = several[string]
        lost = np.flatnonzero(ids > owner[codes])
        whole = windows.units(strings.take(pa.array(codes[lost])))
        order = np.argsort(string, kind="stable")
        string, offset, run = string[order], offset[order], run[order]
        left = np.searchsorted(string, codes)
        count = np.where(ids == owner[codes], np.searchsorted(string, codes, "right") - left, 0)
        each = np.repeat(np.arange(len(codes)), count)
        inner = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        begin, end = at[each] + offset[left[each] + inner], at[each] + (offset + run)[left[each] + inner] + length - 1
        return merged(np.append(ids[lost], ids[each]), np.append(marks[lost], marks[each]), np.append(at[lost], begin), np.append(at[lost] + whole, end))

    sent = docs.where("id is not null and text is not null").mapInArrow(send, "shard int, size long, body binary")
    found = sent.repartitionById(shards, "shard").mapInArrow(receive, FOUND)
    spark, path = docs.sparkSession, new_output_dir(docs.sparkSession, "repeats")
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")  # the packed strings needn't stay on disk once the ranges are written
    try:
        found.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)


def with_ranges(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` (id, mark, ...) with the list of range sets of each document, null where it has none."""
    spans = found.groupBy("id", "mark").agg(F.collect_list("spans").alias("spans"))
    return docs.join(spans, ["id", "mark"], "left")


def ranges_of(spans: list[bytes] | None) -> np.ndarray:
    """Disjoint ranges in order, from the sets that ``with_ranges`` gives."""
    if not spans:
        return np.zeros((0, 2), np.int64)
    every = np.frombuffer(b"".join(spans), np.int64).reshape(-1, 2)
    every = every[np.argsort(every[:, 0], kind="stable")]
    return join_ranges(every[:, 0], every[:, 1])
