"""Logged conversations as training texts, each once and at full length.

Chat services log a conversation anew after every turn, so most logged conversations are the start of a longer one.
A rolling hash over the turns gives a fingerprint of every prefix. Conversations whose whole fingerprint is a proper
prefix of another one fall away by an anti-join, and of equal ones the smallest id stays. Only the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.sources.tables import read_table
from regiscope.sources.workspace import new_output_dir


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``i`` (place from 1), ``n`` (turns of the conversation), role, text, and the fingerprint ``p``, ``q`` of the turns up to i.

    The fingerprint is the exclusive or of hashes that hold each turn's place, so it needs no list of turns.
    """
    said = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    key = F.struct("turn", "role", "text")
    said = said.withColumn("again", F.lag(key).over(order).eqNullSafe(key)).where("not again").withColumn("i", F.row_number().over(order))
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    return said.select("conv_id", "i", "role", "text", F.max("i").over(whole).alias("n"),
                       F.bit_xor(F.xxhash64("i", "role", "text")).over(so_far).alias("p"), F.bit_xor(F.xxhash64("text", "role", "i")).over(so_far).alias("q"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per longest conversation of ``turns`` (conv_id, turn, role, text): conv_id, n_turns, n_copies and ``chat``.

    Each turn becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``; such marks inside a text get spaces.
    Turns are sorted by number, null last, then role and text; a turn logged twice counts once. A null role is a user's, a
    null text is empty, and turns without a conversation are left out. ``n_copies`` counts the equal conversations.
    """
    spark, path = turns.sparkSession, new_output_dir(turns.sparkSession, "conversations")
    turn_prefixes(turns).write.parquet(path)
    known = spark.read.parquet(path)
    whole = known.where("i = n").groupBy("n", "p", "q").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    starts = known.where("i < n").select(F.col("i").alias("n"), "p", "q").distinct()
    longest = whole.join(starts, ["n", "p", "q"], "left_anti").select("conv_id", "n_copies")

    safe = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<| $1 |>")
    line = F.concat(F.lit("<|im_start|>"), F.col("role"), F.lit("\n"), safe, F.lit("<|im_end|>\n"))
    rendered = known.join(longest, "conv_id").groupBy("conv_id", "n_copies").agg(F.array_sort(F.collect_list(F.struct("i", line.alias("line")))).alias("lines"))
    return rendered.select("conv_id", F.size("lines").cast("long").alias("n_turns"), "n_copies", F.array_join("lines.line", "").alias("chat"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest logged conversations as chat texts."""
    return format_conversations(read_table(spark, base_dir, "conversations"))
