"""Enrichment jobs: the enriched registry and what is read from it.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that write take an output folder; without one they
write into a fresh folder under the session's shared checkpoint folder and
return the written table read back.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import count_where, id_key, is_active
from regiscope.operators.enrichment import classify_activity, enrich, is_potential
from regiscope.operators.ranking import number_rows, top_k
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q
from regiscope.sources import load_activity_rules as clean_rules
from regiscope.sources import load_id_lists as clean_id_lists
from regiscope.sources import new_output_dir, read_list_files, read_rules_csv, report_id_lists, write_csv, write_parquet

log = logging.getLogger("regiscope.enrichment")

REGRA_GROUPS = (("alta", "divisao"), ("alta", "classe"), ("media", "divisao"))


def load_activity_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned R&D rules: distinct Alta divisions, Alta classes and Media divisions."""
    return inputs.clean_rules(inputs.tables(spark, base_dir))


def load_id_lists(spark: SparkSession, base_dir: str, report: bool = True) -> DataFrame:
    """Valid 14-digit ids of every downloaded list, one row per (fonte, cnpj).

    With ``report`` it warns for each file without an id column and logs the
    number of valid ids per source.
    """
    t = inputs.tables(spark, base_dir)
    ids = inputs.id_lists(t)
    if report:
        report_id_lists(t.list_lines, ids)
    return ids


def activity_tier_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every activity code in use, as stored, with its R&D tier and number of rows.

    Codes are counted first (a partial aggregate), so the tier lookup runs on one
    row per distinct code.
    """
    t = inputs.tables(spark, base_dir)
    codes = (t.establishments.where(F.col("cnae_principal").isNotNull() & (F.col("cnae_principal") != ""))
             .groupBy("cnae_principal").agg(F.count("*").alias("n")))
    return classify_activity(codes, inputs.clean_rules(t)).select("cnae_principal", "pd_nivel", "n")


def input_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rules per level and type, and valid ids per list source."""
    t = inputs.tables(spark, base_dir)
    rules = inputs.clean_rules(t).groupBy("nivel", "tipo").agg(F.count("*").alias("n"))
    groups = spark.createDataFrame(list(REGRA_GROUPS), "nivel string, tipo string")
    regra = groups.join(rules, ["nivel", "tipo"], "left").select(
        F.lit("regra").alias("entrada"),
        F.concat_ws(" ", "nivel", "tipo").alias("grupo"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
    per_source = inputs.id_lists(t).groupBy("fonte").agg(F.count("*").alias("n"))
    sources = t.list_lines.select("fonte").distinct()
    lista = sources.join(per_source, "fonte", "left").select(
        F.lit("lista").alias("entrada"),
        F.col("fonte").alias("grupo"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
    return regra.unionByName(lista)


def enrich_registry(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    beneficiaries: bool = True, innovators: bool = True) -> DataFrame:
    """Enrich every registry row and write the enriched table as Parquet.

    Returns the written table. The write refuses to replace its own input.
    Without the beneficiary or innovator list, its flag is false for every row.
    """
    t = inputs.tables(spark, base_dir)
    enriched = inputs.enriched(t, beneficiaries=beneficiaries, innovators=innovators)
    path = out_dir or new_output_dir(spark, "enriched_registry")
    write_parquet(enriched, path)
    return spark.read.parquet(path)


def summarize_enriched(enriched: DataFrame) -> DataFrame:
    """One row: all rows, rows with a tier, beneficiaries, potential non-users."""
    return enriched.agg(
        F.count("*").alias("total"),
        count_where(F.col("pd_nivel").isNotNull()).alias("com_pd"),
        count_where(F.coalesce("flag_beneficiaria", F.lit(False))).alias("ja_usam"),
        count_where(is_potential()).alias("potenciais"),
    )


def enrichment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, rows with an R&D tier, beneficiaries and potential non-users."""
    return summarize_enriched(inputs.enriched(inputs.tables(spark, base_dir)))


def potential_rows(spark: SparkSession, base_dir: str, require_real_profit: bool = False) -> DataFrame:
    """Enriched rows of potential non-users; optionally also probable real profit."""
    t = inputs.tables(spark, base_dir)
    enriched = inputs.enriched(t)
    rows = enriched.where(is_potential())
    if require_real_profit:
        from regiscope.plans.revenue import real_profit_flags

        flags = real_profit_flags(t, rows)
        rows = flags.where(F.col("provavel_lucro_real")).drop("receita_usada", "provavel_lucro_real")
    return rows


def potential_filter(spark: SparkSession, base_dir: str, require_real_profit: bool = False) -> DataFrame:
    """Potential non-users: active, normal regime, R&D tier, not a beneficiary."""
    return potential_rows(spark, base_dir, require_real_profit).select(
        "cnpj", "razao_social", "municipio_nome", "pd_nivel", "flag_inova", "score_incentivo")


def rd_tier_filter(spark: SparkSession, base_dir: str, tiers=(config.TIER_HIGH,)) -> DataFrame:
    """Enriched rows whose R&D tier is in ``tiers``; an empty set keeps all."""
    enriched = inputs.enriched(inputs.tables(spark, base_dir))
    if tiers:
        enriched = enriched.where(F.col("pd_nivel").isin(list(tiers)))
    return enriched.select("cnpj", "cnae_principal", "pd_nivel")


def _prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct digits-only id of the potential non-users, at its best place."""
    rows = potential_rows(spark, base_dir).select(
        id_key("cnpj").alias("cnpj"), "flag_inova", "score_incentivo", "razao_social",
        "municipio_nome")
    best = F.max(F.struct("flag_inova", "score_incentivo", "razao_social", "municipio_nome"))
    return rows.groupBy("cnpj").agg(best.alias("b")).select("cnpj", "b.*")


def _prospect_order():
    return [F.col("flag_inova").desc(), F.col("score_incentivo").desc_nulls_last(),
            F.col("cnpj").asc()]


PROSPECT_COLUMNS = ("pos", "cnpj", "flag_inova", "score_incentivo", "razao_social", "municipio_nome")


def prioritize_prospects(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Top ``k`` distinct ids of potential non-users: innovators first, then score."""
    return top_k(_prospects(spark, base_dir), _prospect_order(), k).select(*PROSPECT_COLUMNS)


def export_prospects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole prioritized prospect list, numbered, written as ';' CSV with a header."""
    numbered = number_rows(_prospects(spark, base_dir), _prospect_order()).select(*PROSPECT_COLUMNS)
    path = out_dir or new_output_dir(spark, "export_prospects")
    write_csv(numbered, path)
    return numbered


def closure_rate_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments opened since 1990 and the share now closed, per activity division and R&D tier.

    Shows which R&D sectors lose establishments fastest. Rows are counted per code
    first, so the tier is looked up once per code.
    """
    t = inputs.tables(spark, base_dir)
    opened = F.col("data_abertura").between(F.lit(_dt.date(config.FIRST_OVERVIEW_YEAR, 1, 1)), F.lit(_dt.date(config.SNAPSHOT_DATE.year, 12, 31)))
    codes = t.establishments.where(opened).groupBy("cnae_principal").agg(
        F.count("*").alias("abertas"), count_where(F.col("situacao") == config.CLOSED).alias("encerradas"))
    division = F.when(F.col("cnae_principal") != "", F.substring("cnae_principal", 1, 2))
    return (
        classify_activity(codes, inputs.clean_rules(t))
        .groupBy(division.alias("divisao"), "pd_nivel")
        .agg(F.sum("abertas").alias("abertas"), F.sum("encerradas").alias("encerradas"))
        .withColumn("taxa_encerradas", F.col("encerradas") / F.col("abertas"))
    )


def enrich_from_files(spark: SparkSession, registry: DataFrame, debt: DataFrame, rules_file: str,
                      list_files: dict[str, list[str]], out_dir: str | None = None) -> DataFrame:
    """Enrich the registry by rules and lists as downloaded, and write the result as Parquet.

    ``list_files`` maps each source to its CSV files. A source without files is an
    empty list, whose flag is false for every row. Files without an id column are
    warned of; the valid ids per source and the summary of the result are logged.
    """
    lines = read_list_files(spark, list_files)
    ids = clean_id_lists(lines)
    report_id_lists(lines, ids)
    path = out_dir or new_output_dir(spark, "enriched_registry")
    write_parquet(enrich(registry, clean_rules(read_rules_csv(spark, rules_file)), ids, debt), path)
    enriched = spark.read.parquet(path)
    log.info("enriched: %s", summarize_enriched(enriched).first().asDict())
    return enriched


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per score value among non-beneficiaries, and how many of them are active."""
    enriched = inputs.enriched(inputs.tables(spark, base_dir))
    return (
        enriched.where(F.col("score_incentivo").isNotNull())
        .groupBy("score_incentivo")
        .agg(F.count("*").alias("n"), count_where(is_active()).alias("n_ativas"))
    )


def municipality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per municipality: rows, active, with a tier, potential, beneficiaries, debtors."""
    enriched = inputs.enriched(inputs.tables(spark, base_dir))
    return enriched.groupBy("municipio_nome").agg(
        F.count("*").alias("total"),
        count_where(is_active()).alias("ativas"),
        count_where(F.col("pd_nivel").isNotNull()).alias("com_pd"),
        count_where(is_potential()).alias("potenciais"),
        count_where(F.col("flag_beneficiaria")).alias("beneficiarias"),
        count_where(F.col("flag_pgfn")).alias("devedores"),
    )


def potential_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Potential non-users per activity division and tier, with innovators and mean score."""
    rows = potential_rows(spark, base_dir)
    return (
        rows.groupBy(F.substring("cnae_principal", 1, 2).alias("divisao"), "pd_nivel")
        .agg(
            F.count("*").alias("n"),
            count_where(F.col("flag_inova")).alias("n_inova"),
            F.avg("score_incentivo").cast("double").alias("score_medio"),
        )
    )


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

LOAD_ACTIVITY_RULES_SQL = Q.with_ctes(Q.RULES_CTE, "SELECT nivel, tipo, codigo FROM rules_clean")

LOAD_ID_LISTS_SQL = Q.with_ctes(Q.LISTS_CTE, "SELECT fonte, cnpj FROM list_ids")

INPUT_COUNTS_SQL = Q.with_ctes(Q.RULES_CTE + "," + Q.LISTS_CTE + """,
groups(nivel, tipo) AS (VALUES ('alta', 'divisao'), ('alta', 'classe'), ('media', 'divisao'))""", """
SELECT 'regra' AS entrada, g.nivel || ' ' || g.tipo AS grupo, count(r.codigo)::BIGINT AS n
FROM groups g LEFT JOIN rules_clean r ON g.nivel = r.nivel AND g.tipo = r.tipo GROUP BY g.nivel, g.tipo
UNION ALL
SELECT 'lista', s.fonte, count(i.cnpj)::BIGINT
FROM (SELECT DISTINCT fonte FROM list_lines) s LEFT JOIN list_ids i ON s.fonte = i.fonte GROUP BY s.fonte""")

ACTIVITY_TIER_CODES_SQL = Q.with_ctes(Q.RULES_CTE, f"""
SELECT cnae_principal, {Q.tier('cnae_principal')} AS pd_nivel, count(*)::BIGINT AS n
FROM establishments WHERE cnae_principal IS NOT NULL AND cnae_principal <> ''
GROUP BY cnae_principal""")

ENRICHMENT_SUMMARY_SQL = Q.with_ctes(Q.ENRICHED_CTE, f"""
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE pd_nivel IS NOT NULL)::BIGINT AS com_pd,
       count(*) FILTER (WHERE flag_beneficiaria)::BIGINT AS ja_usam,
       count(*) FILTER (WHERE {Q.POTENTIAL})::BIGINT AS potenciais
FROM enriched""")

RD_TIER_FILTER_SQL = Q.with_ctes(Q.ENRICHED_CTE, """
SELECT cnpj, cnae_principal, pd_nivel FROM enriched WHERE pd_nivel IN ('Alta')""")

MUNICIPALITY_PROFILE_SQL = Q.with_ctes(Q.ENRICHED_CTE, f"""
SELECT municipio_nome, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE situacao = 'Ativa')::BIGINT AS ativas,
       count(*) FILTER (WHERE pd_nivel IS NOT NULL)::BIGINT AS com_pd,
       count(*) FILTER (WHERE {Q.POTENTIAL})::BIGINT AS potenciais,
       count(*) FILTER (WHERE flag_beneficiaria)::BIGINT AS beneficiarias,
       count(*) FILTER (WHERE flag_pgfn)::BIGINT AS devedores
FROM enriched GROUP BY municipio_nome""")
