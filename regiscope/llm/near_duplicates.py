"""Near-duplicate documents: circulant MinHash, then exact Jaccard similarity.

A document is the set of its five-word shingles. One permutation scatters the shingles; a second one, shifted
by k places, gives coordinate k of the signature as its minimum over the set. Two permutations thus make all
coordinates. Documents that agree in a band of five coordinates are candidates.

Equal sets form one node. In each bucket every node is compared with the smallest one, which joins most groups in a
number of comparisons in proportion to their size. Buckets whose nodes are still in different components mostly hold
texts that share a passage, or are changed copies of one text, and yet are not similar. Two sets can only be similar if they
share one of their rarer shingles, so those nodes are looked up by these: each is first compared with the most typical text that
has one, then with what is left in other components. This second step misses no link between them. Links are always confirmed
on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.llm.textarrays import SLICE_BYTES, mix, portions, slices, span_hashes, text_bytes, words
from regiscope.operators.components import connected_components
from regiscope.sources.tables import read_table
from regiscope.sources.workspace import new_output_dir

SHINGLE = 5
PERCENT = 75
#: A pair of similarity 0.75 shares no band with a chance of 0.00002.
BANDS, ROWS = 40, 5

_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_BASE = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the different shingles of each text; a text of fewer words is one shingle, one without words none."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part = _LOWER[data[offsets[first]:offsets[last]]]
        starts, ends, spans = words(part, offsets[first:last + 1] - offsets[first])
        codes = span_hashes(part, starts, ends)
        for a, b in zip(spans[:-1].tolist(), spans[1:].tolist(), strict=True):
            length = min(SHINGLE, b - a)
            total = np.zeros(max(b - a - length + 1, 0) if length else 0, np.uint64)
            for i in range(length):
                total = (total + codes[a + i:a + i + len(total)]) * _BASE
            yield np.unique(mix(total))


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place; two odd factors choose it."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash: the minimum, for each shift, of the shifted second permutation over the scattered set."""
    scattered = _permute((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(0x9E3779B1)
    least = np.full(len(shifts), 0xFFFFFFFF, np.uint32)
    for a in range(0, len(scattered), 1024):
        least = np.minimum(least, _permute(scattered[a:a + 1024] + shifts, 0x21F0AAAD, 0xD35A2D97).min(1))
    return least


def bands(shingles: np.ndarray) -> np.ndarray:
    """One number per band of the signature; it tells bands apart."""
    total = np.arange(BANDS, dtype=np.uint64)
    for column in signature(shingles).reshape(BANDS, ROWS).T:
        total = (total + column) * _BASE
    return mix(total).view(np.int64)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "shingles", SLICE_BYTES):
        data, offsets = text_bytes(batch.column("shingles"))
        lists = pa.ListArray.from_arrays(pa.array(offsets // 8, pa.int32()), pa.array(data.copy().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("n"), batch.column("size"), lists], ["n", "size", "shingles"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, found = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            found.append(bands(shingles) if len(shingles) else np.zeros(0, np.int64))
        flat = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                                         ["id", "mark", "size", "node", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 1000):
            part = batch.slice(a, 1000)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())], ["node", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            shared = int((y[at] == x).sum())
            alike.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _early_shingles(rows: DataFrame) -> DataFrame:
    """Of each set (``n``, ``size``, ``shingle``), the shingles of which one must be the first that a similar set shares.

    All sets are read from their rarest shingle to their most frequent one. ``rest`` counts the shingles from here on that
    other sets have too, so it bounds what can be shared; ``share`` is the part of the set that others have too.
    """
    often = rows.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("n")
    ranked = rows.join(often, "shingle").withColumn("rest", F.row_number().over(own.orderBy(F.desc("often"), "shingle")).cast("long"))
    return ranked.withColumn("share", F.count("*").over(own) / F.col("size")).where(f"100 * rest >= {PERCENT} * size").drop("often")


def _pairs_between_parts(early: DataFrame) -> DataFrame:
    """Pairs of sets in different parts that may be similar, by their early shingles.

    Two sets of sizes s and t are similar if they share PERCENT / (100 + PERCENT) of s + t, so what is left of a set from a shingle on
    limits the size of its partners. Sets meet only if each is within the other's limit, in steps of 5%. The largest part at a
    shingle is not compared with itself.
    """
    counts = early.groupBy("shingle", "part").count().groupBy("shingle").agg(F.max(F.struct("count", "part")).alias("top"), F.count("*").alias("parts"))
    mixed = early.join(counts.where("parts > 1").select("shingle", F.col("top.part").alias("main")), "shingle")

    def step(size: str) -> str:
        return f"CAST(floor(20 * ln({size})) AS int)"

    limit = f"{100 + PERCENT} * rest DIV {PERCENT} - size"
    left = mixed.selectExpr("shingle", "n", "size", "rest", "part", "main", f"{step('size')} AS own", f"explode(sequence({step(f'{PERCENT} * size / 100')}, {step(limit)})) AS other")
    right = left.select("shingle", F.col("own").alias("other"), F.col("other").alias("own"), *(F.col(c).alias(f"{c}_b") for c in ("n", "size", "rest", "part")))
    fits = f"part <> part_b AND {100 + PERCENT} * least(rest, rest_b) >= {PERCENT} * (size + size_b)"
    found = left.where("part <> main").join(right, ["shingle", "own", "other"]).where(fits)
    return found.select(F.least("n", "n_b").alias("n"), F.greatest("n", "n_b").alias("n_b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``mark`` (hash of the text), ``n_shingles``, ``component``, ``component_id`` and ``kept``.

    Documents are linked if 75% of their joint shingles are shared; ``component_id`` is the smallest id that links reach.
    ``kept`` marks the documents that bear it. A null or blank text has no shingles and no links. Rows without an id take part,
    but give no component its id; alone they have none and are kept. Other columns are not read. ``component`` tells components
    apart even if different texts share an id or have none; it is null for texts without shingles.
    """
    spark, path = docs.sparkSession, new_output_dir(docs.sparkSession, "near-duplicates")
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    described = stored(own.mapInArrow(_describe, "id long, mark int, size long, node binary, bands array<long>"), "documents")
    nodes = described.where("size > 0").groupBy("node").agg(F.min(F.struct("id", "mark")).alias("of"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands"))
    rows = nodes.select("node", "size", "of", F.explode("bands").alias("bucket"))
    centres = rows.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("_last")).where("centre <> _last")
    shared = stored(rows.join(centres.drop("_last"), "bucket"), "buckets")

    wanted = shared.select("node", "of.id", "of.mark").distinct()
    texts = own.join(wanted, own["id"].eqNullSafe(wanted["id"]) & (own["mark"] == wanted["mark"])).select("node", "text")
    sets = stored(texts.mapInArrow(_sets, "node binary, shingles binary").groupBy("node").agg(F.any_value("shingles").alias("shingles")), "sets")

    def links(pairs: DataFrame) -> DataFrame:
        left = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        both = left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        return both.select("a", "b", "left", "right").mapInArrow(_compare, "a binary, b binary")

    first = stored(links(shared.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()), "first-links")
    roots = connected_components(first, f"{path}/first")
    placed = shared.join(roots, "node", "left").select("bucket", "node", "size", F.coalesce("root", "node").alias("root"))
    open_ = placed.groupBy("bucket").agg(F.min("root").alias("m"), F.max("root").alias("n")).where("m <> n").select("bucket")
    apart = stored(placed.join(open_, "bucket").select("node", "size", "root", F.xxhash64("node").alias("n")).distinct(), "apart")
    spread = stored(apart.join(sets, "node").select("n", "size", "shingles").mapInArrow(_spread, "n long, size long, shingles array<long>"), "spread")
    early = stored(_early_shingles(spread.select("n", "size", F.explode("shingles").alias("shingle"))), "early")

    def named(pairs: DataFrame) -> DataFrame:
        return pairs.join(apart.select("n", F.col("node").alias("a")), "n").join(apart.select(F.col("n").alias("n_b"), F.col("node").alias("b")), "n_b").select("a", "b")

    typical = early.groupBy("shingle").agg(F.max(F.struct("share", "n")).alias("typical")).select("shingle", F.col("typical.n").alias("n_b"))
    second = stored(links(named(early.join(typical, "shingle").where("n <> n_b").select("n", "n_b").distinct())), "second-links")
    roots = connected_components(first.unionAll(second), f"{path}/second")
    parts = apart.join(roots, "node", "left").select("n", F.xxhash64(F.coalesce(roots["root"], "node")).alias("part"))
    third = stored(links(named(_pairs_between_parts(stored(early.join(parts, "n"), "parts")))), "third-links")
    every = connected_components(first.unionAll(second).unionAll(third), f"{path}/all") if third.limit(1).count() else roots

    known = described.join(every, "node", "left").select("id", "mark", "size", F.coalesce("root", "node").alias("root"))
    least = known.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    found = known.join(least, "root", "left").withColumn("component_id", F.coalesce("least", "id"))
    return found.select(F.col("id").alias(id_col), "mark", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("root")).alias("component"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, base_dir, "documents")).drop("mark", "component")
