"""A Merkle manifest of a table: one root digest, and for each row a proof that it belongs to it.

Rows are the leaves. Within each group they are sorted and every three neighbours get a parent, whose digest is that of
its children's digests, until one node is left; the groups' last nodes form a tree of the same kind, which ends in the root.

A level is a slot pivot: conditional aggregates spread the children of each parent into three columns. Joining
the columns and hashing them gives the parent; leaving out a child's own column gives its siblings. Proofs are handed
down from the root, level by level. Every level is a third of the one below, and no key holds more than three rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.sources.workspace import new_output_dir

FANOUT = 3
_CHILDREN = [f"child{slot}" for slot in range(FANOUT)]
#: Bits of a generated row number that count rows within a partition.
_LINE_BITS = 33


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes, so that no two rows share an encoding; null is ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def siblings(proof: Column) -> Column:
    """The digests of a proof in one string, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; it equals the manifest's root if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, path: str) -> DataFrame:
    """``nodes`` (family, key, digest, ...) with ``at``, each one's place in its family from 0, and ``size``, the family's nodes.

    Rows are sorted in ranges, so a family of any size is spread over tasks; only the row counts of ranges are added up.
    """
    order = ["family", "key", "digest"]
    ranges = _stored(nodes, f"{path}/nodes").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _stored(ranges.withColumn("line", F.monotonically_increasing_id()), f"{path}/sorted").withColumn("part", F.shiftright("line", _LINE_BITS))
    counts = rows.groupBy("family", "part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    family = Window.partitionBy("family")
    before = F.sum("n").over(family.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("family", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(family).alias("size"))
    return rows.join(starts, ["family", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def _levels(nodes: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """Parents of each level with their children's columns, and every family's last node with the ``height`` it stands at."""
    most, levels, tops = nodes.agg(F.max("size")).first()[0] or 0, [], []
    while True:
        tops.append(nodes.where("size = 1").select("family", F.lit(len(levels)).alias("height"), "digest"))
        if most <= 1:
            return levels, reduce(DataFrame.unionAll, tops)
        slots = [F.max(F.when(F.col("at") % FANOUT == slot, F.col("digest"))).alias(name) for slot, name in enumerate(_CHILDREN)]
        parents = nodes.where("size > 1").groupBy("family", "size", F.floor(F.col("at") / FANOUT).alias("up")).agg(*slots)
        levels.append(_stored(parents.withColumn("digest", F.sha2(F.concat_ws("", *_CHILDREN), 256)), f"{path}/{len(levels)}"))
        nodes = levels[-1].select("family", F.ceil(F.col("size") / FANOUT).alias("size"), F.col("up").alias("at"), "digest")
        most = -(-most // FANOUT)


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``family``, ``at``, ``top`` and ``proof`` of each leaf, from the proofs of the families' last nodes (family, height, digest, proof)."""
    nodes = None
    for height in range(len(levels), -1, -1):
        here = tops.where(F.col("height") == height).select("family", F.lit(0).cast("long").alias("at"), F.col("digest").alias("top"), "proof")
        nodes = here if nodes is None else nodes.unionAll(here)
        if not height:
            break
        own = [F.struct(
            (F.col("up") * FANOUT + slot).alias("at"), F.col(name).isNotNull().alias("real"),
            F.struct(F.concat_ws("", *_CHILDREN[:slot]).alias("left"), F.concat_ws("", *_CHILDREN[slot + 1:]).alias("right")).alias("level")) for slot, name in enumerate(_CHILDREN)]
        spread = levels[height - 1].join(nodes.withColumnRenamed("at", "up"), ["family", "up"]).select("family", "top", "proof", F.inline(F.array(*own))).where("real")
        nodes = spread.select("family", "at", "top", F.concat(F.array("level"), "proof").alias("proof"))
    return nodes


def prove(leaves: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """``leaves`` with ``subroot``, the digest of the row's group, ``root``, that of the table, and ``proof``.

    ``proof`` holds, from the leaf's level up to the root, the digests to the ``left`` and ``right`` of the row's own branch.
    Groups are sorted by their bytes and leaves by id, both with nulls first; rows that repeat an id are sorted by digest.
    All rows and other columns stay, repeated rows too, but columns with the three names are replaced. An empty table has no rows and no root.
    """
    path = new_output_dir(leaves.sparkSession, "manifest")
    family = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # null first, and never equal to a text
    rows = _placed(leaves.select(family.alias("family"), F.col(id_col).alias("key"), F.col(leaf_col).alias("digest"), F.struct(*leaves.columns).alias("row")), f"{path}/leaves")
    levels, tops = _levels(rows, f"{path}/levels")
    groups = _placed(tops.select(F.lit("").alias("family"), F.col("family").alias("key"), "digest", "height"), f"{path}/groups")
    upper, top = _levels(groups, f"{path}/upper")
    root = top.first()
    above = _proofs(upper, top.withColumn("proof", F.array().cast("array<struct<left:string,right:string>>"))).select("at", "proof")
    reached = _stored(groups.join(above, "at").select(F.col("key").alias("family"), "height", "digest", "proof"), f"{path}/reached")
    proved = rows.select("family", "at", "row").join(_proofs(levels, reached), ["family", "at"])
    kept = [F.col("row")[name].alias(name) for name in leaves.columns if name not in ("subroot", "root", "proof")]
    return proved.select(*kept, F.col("top").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"), "proof")


def build_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Id, group, ``leaf`` and proof of every row of ``docs``; ``leaf`` is the digest of ``columns`` in their order."""
    return prove(docs.select(id_col, group_col, row_digest(*(F.col(name) for name in columns)).alias("leaf")), "leaf", id_col, group_col)
