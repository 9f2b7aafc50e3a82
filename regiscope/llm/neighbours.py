"""Nearest neighbours by cosine, through a hash-prefix forest.

A tree is a sorted array of long bit strings: one bit for the side of each of many random planes on which a vector
lies. A query descends to the vectors that share the longest prefix with its own string. All trees then ascend
together, one bit at a time, until the shared prefixes hold enough candidates, whose exact cosines decide.

The index is built in blocks of rows, and the queries go to every block in blocks of their own, so a task holds one
block of each. A row lies in one index block whatever its values, so a vector that a third of the rows share
fills no block. Equal vectors of a block are indexed once, with their smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.sources.tables import read_table

K = 5
EVERY = 50
TREES = 24
BITS = 32
BLOCK_ROWS = 16_384
#: A block's candidates for a query: this part of its different vectors, and this many at least.
SHARE, LEAST = 0.4, 200


class Forest:
    """Sorted bit strings of the rows of a matrix, in several trees."""

    def __init__(self, vectors: np.ndarray):
        self.planes = np.random.default_rng(7).standard_normal((vectors.shape[1], TREES * BITS))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """One number per row and tree, whose leading bits are those of the first planes."""
        side = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return side @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Rows that share the longest prefixes with each query, ``wanted`` places or more over all trees."""
        codes = self._codes(queries)
        low, high = np.zeros(codes.shape, np.int64), np.full(codes.shape, len(self.codes))
        waiting = np.arange(len(queries))
        for dropped in range(BITS + 1):
            first = codes[waiting] >> np.uint64(dropped) << np.uint64(dropped)
            last = first + np.uint64((1 << dropped) - 1)
            for tree in range(TREES):
                low[waiting, tree] = np.searchsorted(self.codes[:, tree], first[:, tree], "left")
                high[waiting, tree] = np.searchsorted(self.codes[:, tree], last[:, tree], "right")
            waiting = waiting[(high[waiting] - low[waiting]).sum(1) < wanted]
            if not len(waiting):
                break
        for a, b in zip(low, high, strict=True):
            found = np.zeros(len(self.codes), bool)
            for tree in range(TREES):
                found[self.order[a[tree]:b[tree], tree]] = True
            yield np.flatnonzero(found)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    return table["id"].to_numpy(), vectors.flatten().to_numpy().astype(float).reshape(len(table), -1)


def search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of one block for each query of one block, with exact cosines."""
    out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    if len(queries) and len(rows):
        ids, vectors = _matrix(rows)
        query_ids, asked = _matrix(queries)
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, first, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        members = np.argsort(same, kind="stable")  # of each different vector, by id
        begin = np.searchsorted(same[members], np.arange(len(first) + 1))
        distinct = vectors[first] / np.linalg.norm(vectors[first], axis=1, keepdims=True)
        asked = asked / np.linalg.norm(asked, axis=1, keepdims=True)
        found = []
        for query, vector, rows_near in zip(query_ids, asked, Forest(distinct).candidates(asked, int(max(LEAST, SHARE * len(first)) * TREES / 4)), strict=True):
            score = distinct[rows_near] @ vector
            if len(score) > k + 1:
                best = score >= np.partition(score, -k - 1)[-k - 1]
                rows_near, score = rows_near[best], score[best]
            places = np.concatenate([members[begin[r]:min(begin[r + 1], begin[r] + k + 1)] for r in rows_near])
            counts = np.minimum(begin[rows_near + 1] - begin[rows_near], k + 1)
            score = np.repeat(score, counts)
            other = ids[places] != query
            places, score = places[other], score[other]
            top = np.lexsort((ids[places], -score))[:k]
            found.append((np.full(len(top), query), ids[places[top]], score[top]))
        out = [np.concatenate(x) for x in zip(*found, strict=True)]
    return pa.table({"query_id": pa.array(out[0], pa.int64()), "id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``: query_id, rank from 1, the id and score (cosine).

    A query's own id is no answer. Ties go to the smaller id. Vectors that are null, zero or hold a null or non-finite value
    take no part; neither do rows without an id. Of rows that repeat an id, one counts, the first by its values. All
    vectors must have one length: those of another length than most take no part. Other columns aren't read.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        rows = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger
        rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
        return rows.groupBy("id").agg(F.min("vector").alias("vector"))

    rows, asked = usable(vectors), usable(queries)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    rows, asked = rows.where(F.size("vector") == length), asked.where(F.size("vector") == length)
    row_blocks, query_blocks = (max(1, -(-x.count() // BLOCK_ROWS)) for x in (rows, asked))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left, right = dealt(asked, "q", query_blocks, "r", row_blocks), dealt(rows, "r", row_blocks, "q", query_blocks)
    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(lambda a, b: search_block(a, b, k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
