"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order, up to ``MAX_PASSES`` times over. A
document's virtual finish time is the number of words its source has given by its end, divided by the
source's target. The mix is the start of all queues sorted by finish time, cut at the total budget,
so at any point each source has given close to its share.

No queue passes through one task: running sums come from bins of shuffled documents, whose number
grows with the table, and from the sums of the bins before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.sources.tables import read_table
from regiscope.sources.workspace import new_output_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
BIN_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source, from (source, source_size).

    Sources in code point order, null last, take the weights in turn and share the sum of all sizes.
    A target stops at ``max_passes`` times its source's size, and the excess goes to the others by weight,
    until none is above. Equivalently, one level times weight is cut at each limit: sources reach their limit
    in the order of limit / weight, so running sums in that order give the level. There is one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    chosen = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", chosen).withColumn("most", F.col("source_size") * max_passes).withColumn("turn", F.col("most") / F.col("weight"))
    full = Window.orderBy("turn", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    found = weighed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("turn"), F.col("level"))).over(every)
    return found.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * reached).alias("target"))


def _reached(sizes: DataFrame, n_bins: int) -> DataFrame:
    """Append ``reached``: the words of a source up to and with each document, in the order of ``place``."""
    rows = sizes.withColumn("bin", F.floor((F.col("place") / 2.0**64 + 0.5) * n_bins))
    bins = rows.groupBy(F.col("source").alias("queue"), F.col("bin").alias("queue_bin")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("queue").orderBy("queue_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    joined = rows.join(bins, F.col("source").eqNullSafe(F.col("queue")) & (F.col("bin") == F.col("queue_bin")))
    inside = Window.partitionBy("source", "bin").orderBy("place", "id", "mark").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("source", "id", "mark", "size", (F.col("before") + F.sum("size").over(inside)).alias("reached"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per row of ``docs``: id, ``mark`` (hash of the text), size, source_size, target, passes, taken, finish.

    ``passes`` is how often the mix takes the document, ``taken`` its words times passes and ``finish`` its first
    virtual finish time. Null and blank texts have size 0 and are never taken; null is a source like others. Rows that
    repeat are documents of their own. The order is a hash of id and text, so reruns agree. Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "mix")
    (docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("mark"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("place", F.xxhash64("id", "mark")).write.parquet(f"{path}/sizes"))
    sizes = spark.read.parquet(f"{path}/sizes")
    n_bins = max(1, sizes.count() // BIN_ROWS)
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    known = _reached(sizes, n_bins).join(targets.withColumnRenamed("source", "queue"), F.col("source").eqNullSafe(F.col("queue"))).drop("queue")
    known.withColumn("finish", F.try_divide("reached", "target")).write.parquet(f"{path}/queues")
    queues = spark.read.parquet(f"{path}/queues")

    def finish(turn: Column | int) -> Column:
        return (F.col("reached") + turn * F.col("source_size")) / F.col("target")

    turns = queues.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)))).select("id", "mark", "size", "turn", finish(F.col("turn")).alias("at"))
    n_steps = 8 * n_bins
    turns = turns.withColumn("step", F.floor(F.least(F.col("at"), F.lit(4.0)) * n_steps))
    budget = queues.agg(F.sum("size")).first()[0] or 0
    steps = turns.groupBy("step").agg(F.sum("size").alias("words"))
    so_far = steps.withColumn("sum", F.sum("words").over(Window.orderBy("step")))
    last = so_far.where(F.col("sum") >= budget).orderBy("step").limit(1).first() if budget else None
    cut = float("inf")
    if last:  # the budget ends in this step: sort its rows alone
        inside = Window.orderBy("at", "id", "mark").rowsBetween(Window.unboundedPreceding, 0)
        edge = turns.where(F.col("step") == last["step"]).withColumn("sum", F.sum("size").over(inside) + (last["sum"] - last["words"]))
        cut = edge.where(F.col("sum") >= budget).agg(F.min("at")).first()[0]
    passes = sum((F.when(finish(turn) <= cut, 1).otherwise(0) for turn in range(MAX_PASSES)), F.lit(0))
    return queues.withColumn("passes", F.when(F.col("size") > 0, passes).otherwise(0)).select(
        F.col("id").alias(id_col), "mark", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "passes", (F.col("size") * F.col("passes")).alias("taken"), "finish")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    return mix_sources(read_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "finish")
