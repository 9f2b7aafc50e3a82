"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (a, b) but the roots; a root is the smallest node of its component.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest neighbour, until only stars are
    left. The number of rounds grows with the logarithm of the component's size. Rounds are written under ``path``.
    """
    spark = edges.sparkSession
    now, before, step = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), None, 0
    while True:
        now.write.parquet(f"{path}/round-{step}")
        now, step = spark.read.parquet(f"{path}/round-{step}"), step + 1
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return now
        before = state
        both = now.unionAll(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("m").alias("root")).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(smallest, "node").where("root <> m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        now = smaller.unionAll(smallest.select("node", F.col("m").alias("root"))).distinct()
