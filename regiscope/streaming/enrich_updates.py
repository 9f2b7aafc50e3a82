"""Streaming enrichment of the registry change feed.

Each micro-batch of the feed is reduced to its winning update per id (greatest
changed_at, received_at, update_id; a redelivered update changes nothing),
enriched against the static rules, lists and debt (reduced once to per-id facts
before the stream starts) and written to the upsert log. The current table keeps,
per id, the logged state with the greatest (changed_at, received_at, update_id),
so a late row replaces an id's state only when it is newer, whatever the arrival
order and batch sizes. The reduction runs on each batch as a static DataFrame,
so it needs no state store and adapts its partitions to the batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.functions import id_key
from regiscope.operators.enrichment import enrich, enrichment_facts
from regiscope.operators.updates import ORDER_COLUMNS, UPDATE_COLUMNS
from regiscope.plans import inputs
from regiscope.sources import current_version, new_output_dir, publish_version
from regiscope.streaming.feed import feed_files, feed_stream, read_log, write_batch

OUTPUT_COLUMNS = ("cnpj", "changed_at", "update_id", "situacao", "regime_tributario", "pd_nivel",
                  "flag_beneficiaria", "flag_inova", "flag_pgfn", "score_incentivo")
_STATE_SCHEMA = (
    "cnpj string, changed_at timestamp, received_at timestamp, update_id bigint, situacao string, "
    "regime_tributario string, pd_nivel string, flag_beneficiaria boolean, flag_inova boolean, "
    "flag_pgfn boolean, score_incentivo int"
)


def batch_winners(updates: DataFrame) -> DataFrame:
    """Per-id winner of a batch of updates, keyed by the digits-only id."""
    latest = F.max(F.struct(*ORDER_COLUMNS, *UPDATE_COLUMNS))
    return updates.groupBy(id_key("cnpj").alias("cnpj")).agg(latest.alias("w")).select("cnpj", "w.*")


def enrich_winners(winners: DataFrame, clean_rules: DataFrame, facts: DataFrame) -> DataFrame:
    """Enrich winning updates as registry rows keyed by their digits-only id."""
    rows = winners.select("cnpj", "received_at", *ORDER_COLUMNS[:1], "update_id", *UPDATE_COLUMNS)
    enriched = enrich(rows, clean_rules, facts=facts)
    return enriched.select("cnpj", "changed_at", "received_at", "update_id", "situacao",
                           "regime_tributario", "pd_nivel", "flag_beneficiaria", "flag_inova",
                           "flag_pgfn", "score_incentivo")


def start(spark: SparkSession, feed_folder: str, feed_schema, root: str, clean_rules: DataFrame,
          facts: DataFrame, pattern: str = "*.parquet", files_per_batch: int | None = None):
    """Start the streaming enrichment; returns the ``StreamingQuery`` (available-now)."""
    feed = feed_stream(spark, feed_folder, feed_schema, pattern, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(enrich_winners(batch_winners(batch), clean_rules, facts), root, batch_id)

    return (
        feed.writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The enriched latest state of every id written so far (one row per id)."""
    log = read_log(spark, root, _STATE_SCHEMA)
    latest = F.max(F.struct(*ORDER_COLUMNS, *[c for c in OUTPUT_COLUMNS
                                              if c not in ("cnpj", *ORDER_COLUMNS)]))
    return log.groupBy("cnpj").agg(latest.alias("s")).select("cnpj", "s.*").select(*OUTPUT_COLUMNS)


def prepare_static(spark: SparkSession, base_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean rules and per-id facts of the static inputs, written once under ``root``.

    A restart on the same ``root`` reuses what an earlier run completed.
    """
    t = inputs.tables(spark, base_dir)
    facts_root, rules_root = f"{root}/static/facts", f"{root}/static/rules"
    facts = current_version(spark, facts_root) or publish_version(
        enrichment_facts(inputs.id_lists(t), t.debt_records), facts_root)
    rules = current_version(spark, rules_root) or publish_version(inputs.clean_rules(t), rules_root)
    return spark.read.parquet(rules), spark.read.parquet(facts)


def stream_enrich_updates(spark: SparkSession, base_dir: str, out_root: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Enrich the change feed of ``base_dir`` as a stream and return the latest state per id."""
    root = out_root or new_output_dir(spark, "stream_enrich_updates")
    rules, facts = prepare_static(spark, base_dir, root)
    feed = inputs.tables(spark, base_dir)
    folder, pattern = feed_files(spark, feed.path("registry_updates"))
    query = start(spark, folder, feed.registry_updates.schema, root, rules, facts, pattern=pattern,
                  files_per_batch=files_per_batch)
    query.awaitTermination()
    return current_state(spark, root)
