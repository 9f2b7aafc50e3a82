"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before has kept and decides on all of it. ``run`` writes every stage's result as Parquet
in the session's shared folder, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.llm import byte_bpe, mixing, near_duplicates, personal_data, toxicity
from regiscope.sources.tables import read_table
from regiscope.sources.workspace import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, fitted on this folder's labels, finds toxic."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")  # apart, so that no name meets the score's
    scored = toxicity.score_toxicity(docs.select("text", rest), toxicity.train_on(docs, read_table(spark, sf_dir, "labels")))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("text", "rest.*").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Different texts stay, even if they share an id or have none; of rows that repeat both id and text, one stays.
    """
    blank = F.when(F.col("component").isNull(), F.col("mark"))  # a text without words is no copy of another
    found = near_duplicates.near_duplicates(docs).where("kept").groupBy(F.col("doc_id").alias("_id"), "component", blank).agg(F.min("mark").alias("_mark")).select("_id", "_mark")
    kept = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash("text") == F.col("_mark")))
    first = F.row_number().over(Window.partitionBy("_id", "_mark", F.xxhash64("text")).orderBy("_mark"))
    return kept.withColumn("_row", first).where("_row = 1").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put marks in place of personal data, and count characters again."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in the order of the mix."""
    mix = mixing.mix_sources(docs).where("passes > 0").groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).agg(
        F.max("passes").alias("_passes"), F.min("finish").alias("_finish"), F.max(F.col("source_size") / F.col("target")).alias("_pass"))
    taken = docs.join(mix, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_mark")))
    turns = taken.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
    return turns.orderBy(F.col("_finish") + F.col("_turn") * F.col("_pass"), "_id").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Append the token ids of each text."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the documents kept, with their token ids."""
    path, docs = new_output_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
