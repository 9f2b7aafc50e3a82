"""Removal of word passages that a document with a smaller id has too.

A window is ``length`` consecutive words. Neighbouring windows that share a minimiser (the word of
the window with the smallest rank) form a super-k-mer: one packed string that travels to the
minimiser's bucket, where sorting brings equal windows together and counts them exactly. The rank
prefers long words, which are rare, so that no bucket draws a large share of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm.repeats import SENT_BYTES, Stretches, ranges_of, repeated_ranges, stretches, window_runs, with_ranges
from regiscope.llm.textarrays import WHITE, portions, sliding_min, span_hashes, text_bytes, words
from regiscope.sources.tables import read_table

WINDOW = 13


class WordWindows:
    """Windows of words, whatever white space stands between them."""

    def __init__(self, length: int = WINDOW):
        self.length = length

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        starts, ends, spans = words(data, offsets)
        size = ends - starts
        rank = (span_hashes(data, starts, ends) >> np.uint64(2)) | (((size < 5).astype(np.uint64) + (size < 8)) << np.uint64(62))
        least = sliding_min(rank, self.length)
        doc, word, count = stretches(least, spans, self.length)
        bucket = least[word] * np.uint64(0x9E3779B97F4A7C15)
        return Stretches(doc, word - spans[doc], count, bucket ^ (bucket >> np.uint64(29)), starts[word], ends[word + count + self.length - 2])

    def units(self, strings: pa.Array) -> np.ndarray:
        return np.diff(words(*text_bytes(strings))[2])

    def judge(self, strings: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(strings)
        starts, ends, spans = words(data, offsets)
        if len(starts) < self.length:
            return tuple(np.zeros((3, 0), np.int64))
        letters = np.ascontiguousarray(data[~WHITE[data]])
        edges = np.append(0, np.cumsum(ends - starts))
        codes = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode().indices.to_numpy()
        string = np.repeat(np.arange(len(strings)), np.diff(spans))
        window = np.flatnonzero(string[:len(string) - self.length + 1] == string[self.length - 1:])
        keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(codes, self.length)[window]).view(f"S{4 * self.length}").ravel()
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owners[string[window]][order]
        group = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        least = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(keys))))
        found = np.sort(window[order[least < owner]])
        return window_runs(string[found], found - spans[string[found]])


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW) -> DataFrame:
    """Cut from each text the words covered by a window that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_removed``, ``kept_text`` (the kept
    words joined by one space) and ``removed`` (the cut ranges of word numbers, end exclusive).
    Other columns are not read. A null or blank text has no words; a text shorter than a window is
    kept; windows repeated only inside one document, or under one id, stay; a row without an id stays whole.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", SENT_BYTES):
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                all_words = (text.as_py() or "").translate(_TO_SPACE).split(" ")
                all_words = [w for w in all_words if w]
                ranges = ranges_of(spans).tolist()
                kept, at = [], 0
                for a, b in ranges:
                    kept += all_words[at:a]
                    at = b
                kept += all_words[at:]
                rows.append((len(all_words), len(all_words) - len(kept), " ".join(kept), [{"start": a, "end": b} for a, b in ranges]))
            n, removed, kept, ranges = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "n_words", "n_removed", "kept_text", "removed"])

    joined = with_ranges(own, repeated_ranges(own, WordWindows(length))).select("id", "text", "spans")
    return joined.mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)


_TO_SPACE = dict.fromkeys(range(9, 14), " ")


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each document before and after the removal of repeated passages, with a digest of what is kept."""
    kept = remove_repeated_words(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
