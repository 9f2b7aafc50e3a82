"""Registry refresh from the change feed, published as a new table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.functions import id_key
from regiscope.operators.enrichment import is_potential
from regiscope.operators.updates import ORDER_COLUMNS, feed_winners, merge_feed, status_transitions as _transitions
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q
from regiscope.sources import current_version, new_output_dir, publish_version
from regiscope.sources.sinks import new_version, write_parquet


def refresh_table(spark: SparkSession, table_root: str, updates: DataFrame,
                  initial: DataFrame | None = None) -> str:
    """Apply a change feed to the versioned registry table at ``table_root``.

    The newest complete version (or, before the first refresh, ``initial``, the
    registry as delivered) is merged with the feed's winners and written as a
    new version; until that write completes, readers keep the old table. Beside each
    version lies the time of every id's last change, so a later delivery with older
    updates changes nothing. A re-run after a stop gives the same table.
    """
    base = current_version(spark, table_root)
    if base is None and initial is None:
        raise FileNotFoundError(f"no registry version under {table_root}")
    known = None if base is None else spark.read.parquet(_applied(base))
    registry, applied = apply_feed(initial if base is None else spark.read.parquet(base), updates, known)
    path = new_version(table_root)
    write_parquet(applied, _applied(path))
    return publish_version(registry, table_root, path)


def apply_feed(registry: DataFrame, updates: DataFrame, known: DataFrame | None = None, facts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The registry after a delivery of the feed, and the last change applied to each id.

    ``known`` is the second result of the delivery before; updates that are not newer than what it holds change nothing.
    ``facts`` are carried by the rows, see :func:`merge_feed`.
    """
    winners = feed_winners(updates)
    applied = winners.select("key", F.struct(*ORDER_COLUMNS).alias("last"))
    if known is not None:
        before = known.withColumnRenamed("last", "before")
        winners = winners.join(before, "key", "left").where(F.col("before").isNull() | (F.struct(*ORDER_COLUMNS) > F.col("before"))).drop("before")
        applied = known.unionByName(applied).groupBy("key").agg(F.max("last").alias("last"))
    return merge_feed(registry, winners, facts), applied


def _applied(version: str) -> str:
    """Folder with the last applied change of each id, for one version of the registry."""
    root, _, name = version.rpartition("/")
    return f"{root}/_applied/{name}"


def refresh_registry(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the change feed into the registry and return the refreshed table."""
    t = inputs.tables(spark, base_dir)
    root = table_root or new_output_dir(spark, "registry")
    path = refresh_table(spark, root, t.registry_updates, initial=t.establishments)
    return spark.read.parquet(path)


def prospect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that the change feed makes potential non-users of the incentive, or stops being so.

    Only ids with an update can change, so only their rows, as they were and as they
    become, are enriched. The other columns hold the id's values after the update.
    """
    t = inputs.tables(spark, base_dir)
    winners = feed_winners(t.registry_updates)
    before = t.establishments.join(winners.select("key"), id_key("cnpj") == F.col("key"), "left_semi")
    after = merge_feed(before, winners)
    sides = before.withColumn("depois", F.lit(False)).unionByName(after.withColumn("depois", F.lit(True)))
    now = F.col("depois")
    values = F.struct("situacao", "regime_tributario", "pd_nivel", "flag_inova", "score_incentivo")
    per_id = inputs.enriched(t, sides).groupBy(id_key("cnpj").alias("cnpj")).agg(
        F.max(~now & is_potential()).alias("_was"), F.max(now & is_potential()).alias("_is"),
        F.min(now).alias("novo"), F.max(F.when(now, values)).alias("v"))
    changed = per_id.where(F.col("_was") != F.col("_is"))
    return changed.select("cnpj", F.when(F.col("_is"), "entrou").otherwise("saiu").alias("mudanca"), "novo", "v.*")


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids per (old, new) registration status between the snapshot and the feed."""
    t = inputs.tables(spark, base_dir)
    return _transitions(t.establishments, feed_winners(t.registry_updates))


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

_UPDATE_COLS = ("razao_social", "matriz_filial", "situacao", "data_situacao", "data_abertura",
                "cnae_principal", "natureza", "porte", "capital_social", "opcao_simples", "opcao_mei",
                "municipio_nome")

WINNERS_CTE = f"""
winners AS (
  SELECT * FROM (
    SELECT {Q.key()} AS key, *,
           row_number() OVER (PARTITION BY {Q.key()} ORDER BY changed_at DESC, received_at DESC,
                              update_id DESC) AS rn
    FROM registry_updates) WHERE rn = 1
)"""

REFRESH_REGISTRY_SQL = Q.with_ctes(WINNERS_CTE, f"""
SELECT e.cnpj, {", ".join(f"CASE WHEN w.key IS NOT NULL THEN w.{c} ELSE e.{c} END AS {c}" if c in _UPDATE_COLS else f"e.{c}"
                          for c in ("razao_social", "nome_fantasia", "matriz_filial", "situacao", "data_situacao",
                                    "data_abertura", "cnae_principal", "natureza", "porte", "capital_social",
                                    "opcao_simples", "opcao_mei", "municipio_nome", "cep", "logradouro",
                                    "telefone", "email", "qtd_socios"))}
FROM establishments e LEFT JOIN winners w ON w.key = {Q.key('e.cnpj')}
UNION ALL
SELECT w.cnpj, w.razao_social, NULL, w.matriz_filial, w.situacao, w.data_situacao, w.data_abertura,
       w.cnae_principal, w.natureza, w.porte, w.capital_social, w.opcao_simples, w.opcao_mei,
       w.municipio_nome, NULL, NULL, NULL, NULL, NULL
FROM winners w WHERE w.key NOT IN (SELECT {Q.key()} FROM establishments)""")

STATUS_TRANSITIONS_SQL = Q.with_ctes(WINNERS_CTE + f""",
before AS (SELECT DISTINCT {Q.key()} AS key, situacao AS de FROM establishments)""", """
SELECT b.de, w.situacao AS para, count(*)::BIGINT AS n
FROM before b JOIN winners w ON w.key = b.key WHERE b.de IS DISTINCT FROM w.situacao GROUP BY 1, 2""")
