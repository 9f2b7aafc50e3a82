"""The registry change feed: winning update per id and the merge into the registry.

The winner of an id is its update with the greatest (changed_at, received_at,
update_id). Redelivered rows are identical copies of one update_id, so taking a
maximum counts them once, and arrival order never matters: a late row wins only
if it is newer. The reduction is a partial aggregate per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions import id_key
from regiscope.operators.facts import CARRIED

UPDATE_COLUMNS = (
    "razao_social", "matriz_filial", "situacao", "data_situacao", "data_abertura",
    "cnae_principal", "natureza", "porte", "capital_social", "opcao_simples", "opcao_mei",
    "municipio_nome",
)
ORDER_COLUMNS = ("changed_at", "received_at", "update_id")


def feed_winners(updates: DataFrame) -> DataFrame:
    """One row per digits-only id (``key``) with its winning update's columns."""
    latest = F.max(F.struct(*ORDER_COLUMNS, "cnpj", *UPDATE_COLUMNS))
    return (
        updates.groupBy(id_key("cnpj").alias("key"))
        .agg(latest.alias("w"))
        .select("key", "w.*")
    )


def merge_feed(registry: DataFrame, winners: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Upsert the winners into the registry.

    Registry rows of a winning key (repeats included) take the winner's feed
    columns, NULLs included, and keep their id and other columns: a left join
    of the registry to the winners (unique per key, so rows never multiply, and
    AQE can split a hot registry key). A winning key with no registry row adds one
    row with the winner's id and columns: an anti join of the winners with the
    registry's distinct keys.

    With ``facts`` (unique per ``key``), rows carry those of their id in one more column, ``CARRIED``. They are joined
    while the registry is dealt out by id for the merge, which saves whoever needs them from dealing it out again.
    """
    columns = registry.columns
    reg = registry.withColumn("_key", id_key("cnpj"))
    win = winners.select(F.col("key").alias("_key"), F.lit(True).alias("_won"),
                         *[F.col(c).alias(f"_w_{c}") for c in UPDATE_COLUMNS])
    carried = [] if facts is None else [CARRIED]

    def with_facts(rows: DataFrame) -> DataFrame:
        return rows if facts is None else rows.join(facts.select(F.col("key").alias("_key"), F.struct(*(c for c in facts.columns if c != "key")).alias(CARRIED)), "_key", "left")

    updated = with_facts(reg.join(win, "_key", "left")).select(*carried, *[
        F.when(F.coalesce(F.col("_won"), F.lit(False)), F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c)
        if c in UPDATE_COLUMNS else F.col(c)
        for c in columns
    ])
    known = reg.select("_key").distinct()
    fresh = with_facts(winners.withColumnRenamed("key", "_key").join(known, "_key", "left_anti")).select(*carried, *[
        F.col(c) if c == "cnpj" or c in UPDATE_COLUMNS else F.lit(None).cast(registry.schema[c].dataType).alias(c)
        for c in columns
    ])
    return updated.unionByName(fresh)


def status_transitions(registry: DataFrame, winners: DataFrame) -> DataFrame:
    """Ids per (old status, new status) between the registry and the feed's winners."""
    before = registry.select(id_key("cnpj").alias("key"), F.col("situacao").alias("de")).distinct()
    after = winners.select("key", F.col("situacao").alias("para"))
    moved = before.join(after, "key").where(~F.col("de").eqNullSafe(F.col("para")))
    return moved.groupBy("de", "para").agg(F.count("*").alias("n"))
