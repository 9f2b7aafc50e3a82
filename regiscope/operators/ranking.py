"""Ordering, top-k and positions.

A page or a top-k cut is planned by Spark as ``TakeOrderedAndProject``: every
task keeps its best ``offset + k`` rows and only those meet in the final merge,
so the cut never sorts the whole table. Positions of a cut are numbered on the
cut itself. Positions over a whole result (exports) are computed from a range
sort: each range partition numbers its rows locally and adds the row count of
the partitions before it, which needs one small aggregate of one row per
partition (broadcast: its size is the partition count) and no single-task
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.sources.workspace import new_output_dir, shared_dir

_LOCAL_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0,
          pos: str = "pos") -> DataFrame:
    """Rows ``offset + 1 .. offset + k`` of ``df`` in ``order``, with their 1-based position.

    ``order`` must be a total order over the output (end it with unique or all
    columns) so that the cut is repeatable.
    """
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    cut = ordered.limit(k)
    w = Window.orderBy(*order)
    return cut.withColumn(pos, (F.row_number().over(w) + F.lit(offset)).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """All rows of ``df`` with their 1-based position in ``order``, rows left range
    partitioned and sorted by position.

    The rows are written once before the sort, which reads its input twice: to
    choose the ranges, and to sort. Spark sizes the ranges by
    ``spark.sql.shuffle.partitions``. The sorted rows are checkpointed to the
    session's shared folder before positions are assigned, so the local numbering
    and the per-partition counts read the same rows.
    """
    path = new_output_dir(df.sparkSession, "unsorted")
    df.write.parquet(path)
    sorted_df = df.sparkSession.read.parquet(path).repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)) \
                   .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    shared_dir(df.sparkSession)
    frozen = tagged.checkpoint(eager=True)
    counts = frozen.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = frozen.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(pos, (F.col("_offset") + F.col("_local") + 1).cast("int"))
    return numbered.drop("_mid", "_part", "_local", "_offset").sortWithinPartitions(pos)
