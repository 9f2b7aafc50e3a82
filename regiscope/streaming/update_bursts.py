"""Bursts of changes: establishments that the feed changes repeatedly within days.

Each micro-batch is reduced to one row per id and UTC day (first and last change,
number of changes) and written to the upsert log; redelivered updates are removed
before by a watermarked de-duplication that waits longer than the feed's longest
arrival lag. Changes of one day always belong to one burst, so bursts are read from
the days: however late a row arrives and whatever the batch sizes, it lands in its
own day and may join two bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.functions import id_key
from regiscope.plans import inputs
from regiscope.sources import new_output_dir
from regiscope.streaming.daily_changes import WATERMARK, utc_day
from regiscope.streaming.feed import feed_files, feed_stream, read_log, write_batch

GAP_DAYS = 7
_SCHEMA = "cnpj string, dia date, inicio timestamp, fim timestamp, n bigint"


def changes_by_day(updates: DataFrame) -> DataFrame:
    """First and last change and their number per digits-only id and UTC day."""
    return updates.groupBy(id_key("cnpj").alias("cnpj"), utc_day(F.col("changed_at")).alias("dia")).agg(
        F.min("changed_at").alias("inicio"), F.max("changed_at").alias("fim"), F.count("*").alias("n"))


def bursts(days: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Longest runs of two or more changes of one id, each at most ``gap_days`` after the one before.

    ``days`` may hold several rows per id and day. They are added up first, so what is
    put in order for an id is at most one row per day, however often it changes.
    """
    per_day = days.groupBy("cnpj", "dia").agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("cnpj").orderBy("dia")

    apart = F.unix_micros("inicio") - F.unix_micros(F.lag("fim").over(in_order)) > gap_days * 86_400_000_000
    runs = per_day.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(in_order))
    found = runs.groupBy("cnpj", "_run").agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("n").alias("n"))
    return found.where("n >= 2").select("cnpj", "inicio", "fim", "n")


def start(spark: SparkSession, feed_folder: str, feed_schema, root: str, pattern: str = "*.parquet",
          files_per_batch: int | None = None, watermark: str = WATERMARK):
    """Start the stream over what the feed holds now; a later start on the same ``root`` goes on from there."""
    feed = feed_stream(spark, feed_folder, feed_schema, pattern, files_per_batch)
    once = feed.select("update_id", "cnpj", "changed_at").withWatermark("changed_at", watermark).dropDuplicates(["update_id", "changed_at"])
    return (
        once.writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: write_batch(changes_by_day(batch), root, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def current_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The bursts in all changes read so far."""
    return bursts(read_log(spark, root, _SCHEMA))


def update_bursts(spark: SparkSession, base_dir: str, out_root: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Establishments that change repeatedly within days, a sign of corrections or disputed records."""
    root = out_root or new_output_dir(spark, "update_bursts")
    t = inputs.tables(spark, base_dir)
    folder, pattern = feed_files(spark, t.path("registry_updates"))
    start(spark, folder, t.registry_updates.schema, root, pattern=pattern, files_per_batch=files_per_batch).awaitTermination()
    return current_bursts(spark, root)


# -- SQL stating the final result (DuckDB, the feed as a table) ----------------------------

UPDATE_BURSTS_SQL = """
WITH changes AS (SELECT DISTINCT update_id, regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj, changed_at FROM registry_updates),
gaps AS (
  SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY cnpj ORDER BY changed_at, update_id) AS gap FROM changes
),
runs AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 168 HOUR) OVER (PARTITION BY cnpj ORDER BY changed_at, update_id) AS run FROM gaps
)
SELECT cnpj, min(changed_at) AS inicio, max(changed_at) AS fim, count(*)::BIGINT AS n FROM runs GROUP BY cnpj, run HAVING count(*) >= 2"""
