"""Shared building blocks of the jobs: the cleaned inputs of one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiscope import config
from regiscope.operators.enrichment import enrich
from regiscope.sources import Tables, load_activity_rules, load_id_lists


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def clean_rules(t: Tables) -> DataFrame:
    return load_activity_rules(t.activity_rules)


def id_lists(t: Tables, sources=None) -> DataFrame:
    return load_id_lists(t.list_lines, sources)


def enriched(t: Tables, registry: DataFrame | None = None, beneficiaries: bool = True,
             innovators: bool = True) -> DataFrame:
    """The enriched registry as a lazy plan over the folder's tables.

    ``beneficiaries=False`` or ``innovators=False`` runs without that list, whose
    flag is then false for every row.
    """
    reg = t.establishments if registry is None else registry
    users = (config.BENEFICIARY_SOURCE,) if beneficiaries else ()
    signals = config.INNOVATION_SOURCES if innovators else ()
    return enrich(reg, clean_rules(t), id_lists(t, (*users, *signals)), t.debt_records,
                  beneficiary_sources=users, innovation_sources=signals)
