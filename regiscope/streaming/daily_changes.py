"""Streaming count of status changes per day of change and new status.

Rows are grouped by event-time day windows of ``changed_at`` (UTC). The
watermark trails the newest event time by more than the feed's longest arrival
lag plus one day, so a window stays open until every row of it has arrived and
no row is dropped for lateness; older state is evicted. Redelivered update_ids
are removed by a watermarked de-duplication. Each micro-batch writes its updated
windows to the upsert log; the result is the newest count per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.plans import inputs
from regiscope.sources import new_output_dir
from regiscope.streaming.feed import feed_files, feed_stream, read_log, write_batch

MAX_LAG = "31 days"
WATERMARK = "32 days"
_SCHEMA = "dia date, situacao string, n bigint"


def utc_day(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_counts_stream(feed: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    once = feed.withWatermark("changed_at", watermark).dropDuplicates(["update_id", "changed_at"])
    counts = once.groupBy(F.window("changed_at", "1 day"), "situacao").agg(F.count("*").alias("n"))
    return counts.select(utc_day(F.col("window.start")).alias("dia"), "situacao", "n")


def start(spark: SparkSession, feed_folder: str, feed_schema, root: str, pattern: str = "*.parquet",
          files_per_batch: int | None = None, watermark: str = WATERMARK):
    feed = feed_stream(spark, feed_folder, feed_schema, pattern, files_per_batch)
    return (
        daily_counts_stream(feed, watermark).writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, root, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Newest count per (dia, situacao) over the log."""
    log = read_log(spark, root, _SCHEMA)
    newest = F.max_by(F.col("n"), F.col("_batch"))
    return log.groupBy("dia", "situacao").agg(newest.cast("bigint").alias("n"))


def daily_status_changes(spark: SparkSession, base_dir: str, out_root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Status changes per UTC day and new status over the whole change feed."""
    root = out_root or new_output_dir(spark, "daily_status_changes")
    feed = inputs.tables(spark, base_dir)
    folder, pattern = feed_files(spark, feed.path("registry_updates"))
    query = start(spark, folder, feed.registry_updates.schema, root, pattern=pattern,
                  files_per_batch=files_per_batch)
    query.awaitTermination()
    return current_counts(spark, root)


# -- SQL stating the final result (DuckDB, the feed as a table) ----------------------------

DAILY_STATUS_CHANGES_SQL = """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS dia, situacao, count(DISTINCT update_id)::BIGINT AS n
FROM registry_updates GROUP BY 1, 2"""
