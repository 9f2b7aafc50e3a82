"""Releases of the whole panel: registry, enriched table, explorer table and overview document that belong together.

A release's tables lie in a folder of their own. Readers find the current one by its report, a small table that is
published only after all four outputs are written and agree. Until then, and if a check fails, the old release
stays in place; earlier releases remain as backups.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import count_where, id_key, is_active
from regiscope.operators.enrichment import is_potential
from regiscope.operators.facts import CARRIED, key_facts
from regiscope.plans import inputs
from regiscope.plans.explorer import explorer_table
from regiscope.plans.overview import snapshot_frame
from regiscope.plans.refresh import apply_feed
from regiscope.sources import Tables, current_version, new_output_dir, publish_version, write_json_document, write_parquet

RELEASE_DATE = _dt.date(2026, 8, 31)


class ReleaseError(ValueError):
    """Raised when the outputs of a release don't agree; the old release stays in place."""


def indicators(enriched: DataFrame) -> DataFrame:
    """``indicador`` and ``valor``: the panel's headline numbers over an enriched registry."""
    # Rows of one id agree on its debt, so its debtors are counted apart from the rows.
    rows = enriched.agg(
        F.count("*").alias("total"), count_where(is_active()).alias("total_ativas"), count_where(F.col("pd_nivel").isNotNull()).alias("com_pd"),
        count_where(F.col("flag_beneficiaria")).alias("ja_usam"), count_where(is_potential()).alias("potenciais"))
    debtors = enriched.where("flag_pgfn").select(id_key("cnpj")).distinct().agg(F.lit("cnpjs_com_divida").alias("indicador"), F.count("*").alias("valor"))
    return rows.unpivot([], rows.columns, "indicador", "valor").unionByName(debtors)


def check_release(registry: DataFrame, enriched: DataFrame, explorer: DataFrame, overview: DataFrame) -> None:
    """Fail unless all four outputs have the same number of registry rows, and the overview's statuses add up to it."""
    doc = overview.select("total", F.aggregate("por_situacao", F.lit(0).cast("long"), lambda so_far, row: so_far + row["n"]).alias("por_situacao")).first()
    found = {"registry": registry.count(), "enriched": enriched.count(), "explorer": explorer.count(), "overview": doc.total, "statuses": doc.por_situacao}
    if len(set(found.values())) > 1:
        raise ReleaseError(f"outputs disagree on the number of registry rows: {found}")


def release_tables(spark: SparkSession, root: str) -> str | None:
    """Folder with the tables of the current release (``registry``, ``enriched``, ``explorer``, ``overview``), if there is one."""
    report = current_version(spark, root)
    return None if report is None else f"{root}/tables/{spark.read.parquet(report).first().tabelas}"


def publish_release(t: Tables, root: str, as_of: _dt.date) -> DataFrame:
    """Apply the change feed of ``t`` to the current release, or else to the registry of ``t``, and publish the result.

    Returns each indicator before and after.
    """
    spark, old, name = t.spark, release_tables(t.spark, root), uuid.uuid4().hex
    new = f"{root}/tables/{name}"
    before = t if old is None else t.with_table("establishments", spark.read.parquet(f"{old}/registry"))
    flags = {f"flag_{s}": [s] for s in config.REGISTER_SOURCES} | {"flag_beneficiaria": [config.BENEFICIARY_SOURCE], "flag_inova": config.INNOVATION_SOURCES}
    facts = key_facts(debt=t.debt_records, id_lists=inputs.id_lists(t), flags=flags)
    carrying, applied = apply_feed(before.establishments, t.registry_updates, None if old is None else spark.read.parquet(f"{old}/applied"), facts)

    def stored(frame: DataFrame, part: str) -> DataFrame:
        return spark.read.parquet(write_parquet(frame, f"{new}/{part}"))

    stored(applied, "applied")
    after = t.with_table("establishments", stored(carrying, "carrying"))  # the outputs come from here without another join by id
    registry = stored(after.establishments.drop(CARRIED), "registry")
    enriched, explorer = stored(inputs.enriched(after), "enriched"), stored(explorer_table(after), "explorer")
    doc = snapshot_frame(after, explorer, as_of)
    overview = spark.read.schema(doc.schema).json(write_json_document(doc, f"{new}/overview"))
    check_release(registry, enriched, explorer, overview)
    both = indicators(inputs.enriched(before)).withColumnRenamed("valor", "antes").join(indicators(enriched).withColumnRenamed("valor", "depois"), "indicador")
    report = publish_version(both.withColumn("tabelas", F.lit(name)), root)
    return spark.read.parquet(report).select("indicador", "antes", "depois")


def panel_release(spark: SparkSession, base_dir: str, as_of: _dt.date = RELEASE_DATE, root: str | None = None) -> DataFrame:
    """Publish the whole panel anew after a delivery of the change feed; returns its headline numbers before and after."""
    return publish_release(inputs.tables(spark, base_dir), root or new_output_dir(spark, "panel"), as_of)
