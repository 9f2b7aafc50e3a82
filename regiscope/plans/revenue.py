"""Revenue and the documented eligibility method: real-profit proxy, regularity,
the eligibility funnel and the company-group rollup."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import count_where, division_number, id_key, id_root, is_active
from regiscope.operators.debt import MONEY, money_sum, zero
from regiscope.operators.facts import attach_facts, fact_count, key_facts
from regiscope.operators.enrichment import enrich
from regiscope.operators.matching import list_names, match_by_name
from regiscope.operators.ranking import number_rows
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q
from regiscope.sources import Tables

log = logging.getLogger("regiscope.revenue")


def latest_revenue(revenue: DataFrame) -> DataFrame:
    """One row per digits-only id: latest year with a value, its greatest value and
    the number of sources reporting a value that year."""
    rows = revenue.where(F.col("receita_bruta").isNotNull()).select(
        id_key("cnpj").alias("cnpj"), F.col("ano").cast("int").alias("ano"), "fonte", "receita_bruta")
    per_year = rows.groupBy("cnpj", "ano").agg(
        F.max("receita_bruta").alias("receita_bruta"),
        F.count_distinct("fonte").cast("int").alias("n_fontes"),
    )
    latest = per_year.groupBy("cnpj").agg(
        F.max("ano").alias("ano"),
        F.max_by("receita_bruta", "ano").alias("receita_bruta"),
        F.max_by("n_fontes", "ano").alias("n_fontes"),
    )
    return latest.select(
        "cnpj", "ano", F.col("receita_bruta").cast(MONEY).alias("receita_bruta"), "n_fontes",
        F.coalesce(F.col("receita_bruta") > F.lit(config.REAL_PROFIT_REVENUE), F.lit(False))
        .alias("acima_limite"),
    )


def revenue_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest year's largest revenue per id and whether it exceeds the real-profit threshold."""
    return latest_revenue(inputs.tables(spark, base_dir).revenue_reports)


def financial_divisions(sectors: DataFrame, section: str = config.FINANCIAL_SECTION) -> DataFrame:
    """Divisions (0-99) of the financial section: at most 100 rows."""
    lo = F.greatest(F.col("divisao_inicio"), F.lit(0))
    hi = F.least(F.col("divisao_fim"), F.lit(99))
    return (sectors.where((F.col("secao") == section) & (lo <= hi))
            .select(F.explode(F.sequence(lo, hi)).alias("_div")).distinct()
            .withColumn("_financeiro", F.lit(True)))


def real_profit_test(revenue: Column, porte: Column, capital: Column, financial: Column) -> Column:
    """Probable real profit: revenue above the threshold, large size, high capital or a
    financial activity; NULL inputs fail their test, so the result is never NULL."""
    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (ok(revenue > F.lit(config.REAL_PROFIT_REVENUE)) | ok(porte == config.SIZE_LARGE)
            | ok(capital >= F.lit(config.HIGH_CAPITAL)) | ok(financial))


def real_profit_flags(t: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` (registry columns) with ``receita_usada`` and ``provavel_lucro_real``."""
    facts = key_facts(revenue=t.revenue_reports)
    keyed = rows.withColumn("_key", id_key("cnpj")).withColumn("_div", division_number("cnae_principal"))
    joined = attach_facts(keyed, facts, "_key").join(F.broadcast(financial_divisions(t.sectors)),
                                                     "_div", "left")
    flag = real_profit_test(F.col("receita_usada"), F.col("porte"), F.col("capital_social"),
                            F.col("_financeiro"))
    return joined.withColumn("receita_usada", F.col("receita_usada").cast(MONEY)) \
                 .withColumn("provavel_lucro_real", flag).drop("_key", "_div", "_financeiro")


def probable_real_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registry row flagged when it probably reports under real profit."""
    t = inputs.tables(spark, base_dir)
    return real_profit_flags(t, t.establishments).select("cnpj", "receita_usada", "provavel_lucro_real")


FUNNEL_STAGES = (
    (1, "total"),
    (2, "ativas_regime_normal"),
    (3, "provavel_lucro_real"),
    (4, "com_pd"),
    (5, "regulares"),
    (6, "nao_beneficiarias"),
)


def _funnel_rows(t: Tables) -> tuple[DataFrame, list[Column]]:
    """Every enriched registry row, and the conditions of the funnel's stages from the second on.

    The per-id facts the stages need (debt presence and blocking records, list
    flags, latest revenue) come from one aggregation joined to the registry once,
    inside the enrichment.
    """
    flags = {"flag_beneficiaria": [config.BENEFICIARY_SOURCE],
             "flag_inova": list(config.INNOVATION_SOURCES)}
    facts = key_facts(debt=t.debt_records, id_lists=inputs.id_lists(t), flags=flags,
                      revenue=t.revenue_reports)
    enriched = enrich(t.establishments, inputs.clean_rules(t), facts=facts,
                      keep_facts=("qtd_bloqueantes", "receita_usada"))
    rows = enriched.withColumn("_div", division_number("cnae_principal")) \
                   .join(F.broadcast(financial_divisions(t.sectors)), "_div", "left")
    s2 = is_active() & (F.col("regime_tributario") == config.REGIME_NORMAL)
    s3 = s2 & real_profit_test(F.col("receita_usada"), F.col("porte"), F.col("capital_social"),
                               F.col("_financeiro"))
    s4 = s3 & F.col("pd_nivel").isNotNull()
    s5 = s4 & (fact_count("qtd_bloqueantes") == 0)
    return rows, [s2, s3, s4, s5, s5 & ~F.col("flag_beneficiaria")]


def eligibility_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors after each cumulative stage of the documented eligibility funnel, from one aggregate of six counts."""
    rows, stages = _funnel_rows(inputs.tables(spark, base_dir))
    counts = rows.agg(F.count("*").alias("c1"), *(count_where(stage).alias(f"c{i}") for i, stage in enumerate(stages, 2)))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("etapa"), F.lit(name).alias("nome"),
                 F.col(f"c{i}").cast("bigint").alias("n"))
        for i, name in FUNNEL_STAGES
    ])))


def company_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies that could use the incentive and do not, best prospects first.

    A company is an 8-digit root. It qualifies by a row that is active, in the normal regime, probably taxed by real profit, in an R&D
    activity and free of blocking debt. One listed beneficiary id rules out its whole company. Companies with an innovator, matched
    by id or legal name, come first, then those with the greatest score. The number of companies is logged.
    """
    t = inputs.tables(spark, base_dir)
    rows, stages = _funnel_rows(t)
    root = id_root(id_key("cnpj"))
    fit = rows.where(stages[3]).select(root.alias("raiz"), id_key("cnpj").alias("id"), "razao_social", "score_incentivo").where("raiz is not null")
    per_id = fit.groupBy("raiz", "id").agg(F.max("score_incentivo").alias("score_max"), F.min("razao_social").alias("razao_social"))
    companies = per_id.groupBy("raiz").agg(F.min("razao_social").alias("razao_social"), F.count("*").alias("n_cnpjs"), F.max("score_max").alias("score_max"))
    users = inputs.id_lists(t, [config.BENEFICIARY_SOURCE]).select(F.substring("cnpj", 1, 8).alias("raiz")).distinct()
    matched = match_by_name(t.establishments.select("cnpj", "razao_social"), inputs.id_lists(t, config.INNOVATION_SOURCES), list_names(t.list_lines))
    innovators = matched.where("tipo_match is not null").select(root.alias("raiz")).distinct().withColumn("inova", F.lit(True))
    found = companies.join(users, "raiz", "left_anti").join(innovators, "raiz", "left").withColumn("inova", F.coalesce("inova", F.lit(False)))
    ranked = number_rows(found, [F.col("inova").desc(), F.col("score_max").desc(), F.col("raiz").asc()])
    log.info("companies that could use the incentive and do not: %d", ranked.count())
    return ranked.select("pos", "raiz", "razao_social", "n_cnpjs", "inova", "score_max")


def group_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company groups by 8-digit root: ids, active ids, head office, debt, list status, best score.

    Debt and list flags come with the enrichment's one join. Rows are first reduced
    per id (repeats collapse) and then rolled up per root; both steps aggregate
    map-side, so a group holding a large share of the registry never lands whole in one task.
    """
    t = inputs.tables(spark, base_dir)
    flags = {"flag_beneficiaria": [config.BENEFICIARY_SOURCE], "flag_inova": list(config.INNOVATION_SOURCES)}
    facts = key_facts(debt=t.debt_records, id_lists=inputs.id_lists(t), flags=flags)
    enriched = enrich(t.establishments, inputs.clean_rules(t), facts=facts, keep_facts=("divida",))
    keyed = enriched.withColumn("key", id_key("cnpj")).where(F.length("key") == 14)
    per_id = keyed.groupBy("key").agg(
        F.max(is_active()).alias("ativo"),
        F.max("flag_beneficiaria").alias("beneficiaria"),
        F.max("flag_inova").alias("inova"),
        F.max("score_incentivo").alias("score_max"),
        F.max("divida").alias("divida"),
    )
    return per_id.groupBy(id_root(F.col("key")).alias("raiz")).agg(
        F.count("*").alias("n_estabelecimentos"),
        count_where(F.col("ativo")).alias("n_ativos"),
        F.max(F.substring("key", 9, 4) == "0001").alias("tem_matriz"),
        money_sum(F.coalesce(F.col("divida"), zero())).alias("divida"),
        F.max("beneficiaria").alias("beneficiaria"),
        F.max("inova").alias("inova"),
        F.max("score_max").cast("int").alias("score_max"),
    )


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

_LATEST = f"""
rev_rows AS (
  SELECT {Q.key()} AS cnpj, ano, fonte, receita_bruta FROM revenue_reports WHERE receita_bruta IS NOT NULL
),
rev_latest AS (
  SELECT cnpj, max(ano) AS ano FROM rev_rows GROUP BY cnpj
),
rev AS (
  SELECT r.cnpj, r.ano::INTEGER AS ano, max(r.receita_bruta)::DECIMAL(18,2) AS receita_bruta,
         count(DISTINCT r.fonte)::INTEGER AS n_fontes
  FROM rev_rows r JOIN rev_latest l ON l.cnpj = r.cnpj AND l.ano = r.ano GROUP BY r.cnpj, r.ano
)"""

REVENUE_LATEST_SQL = Q.with_ctes(_LATEST, """
SELECT cnpj, ano, receita_bruta, n_fontes, receita_bruta > 78000000 AS acima_limite FROM rev""")

_FINANCIAL = """
fin AS (SELECT divisao_inicio AS lo, divisao_fim AS hi FROM sectors WHERE secao = 'K')"""


def _real_profit(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    div = f"CASE WHEN regexp_matches(substr({p}cnae_principal, 1, 2), '^[0-9]{{2}}$') THEN CAST(substr({p}cnae_principal, 1, 2) AS INTEGER) END"
    return (f"(coalesce(rv.receita_bruta > 78000000, false) OR coalesce({p}porte = 'Demais', false) "
            f"OR coalesce({p}capital_social >= 1000000, false) "
            f"OR coalesce(EXISTS (SELECT 1 FROM fin WHERE {div} BETWEEN fin.lo AND fin.hi), false))")


PROBABLE_REAL_PROFIT_SQL = Q.with_ctes(_LATEST + "," + _FINANCIAL, f"""
SELECT e.cnpj, rv.receita_bruta AS receita_usada, {_real_profit('e')} AS provavel_lucro_real
FROM establishments e LEFT JOIN rev rv ON rv.cnpj = {Q.key('e.cnpj')}""")

ELIGIBILITY_FUNNEL_SQL = Q.with_ctes(Q.ENRICHED_CTE + "," + Q.DEBT_CTE + "," + _LATEST + "," + _FINANCIAL + f""",
staged AS (
  SELECT x.*, {_real_profit('x')} AS lucro_real,
         {Q.key('x.cnpj')} NOT IN (SELECT key FROM debt_once WHERE bloqueante) AS regular
  FROM enriched x LEFT JOIN rev rv ON rv.cnpj = {Q.key('x.cnpj')}
),
counts AS (
  SELECT count(*) AS c1,
         count(*) FILTER (WHERE situacao = 'Ativa' AND regime_tributario = 'Normal (Presumido/Real)') AS c2,
         count(*) FILTER (WHERE situacao = 'Ativa' AND regime_tributario = 'Normal (Presumido/Real)' AND lucro_real) AS c3,
         count(*) FILTER (WHERE situacao = 'Ativa' AND regime_tributario = 'Normal (Presumido/Real)' AND lucro_real
                          AND pd_nivel IS NOT NULL) AS c4,
         count(*) FILTER (WHERE situacao = 'Ativa' AND regime_tributario = 'Normal (Presumido/Real)' AND lucro_real
                          AND pd_nivel IS NOT NULL AND regular) AS c5,
         count(*) FILTER (WHERE situacao = 'Ativa' AND regime_tributario = 'Normal (Presumido/Real)' AND lucro_real
                          AND pd_nivel IS NOT NULL AND regular AND NOT flag_beneficiaria) AS c6
  FROM staged
)""", """
SELECT 1 AS etapa, 'total' AS nome, c1::BIGINT AS n FROM counts
UNION ALL SELECT 2, 'ativas_regime_normal', c2::BIGINT FROM counts
UNION ALL SELECT 3, 'provavel_lucro_real', c3::BIGINT FROM counts
UNION ALL SELECT 4, 'com_pd', c4::BIGINT FROM counts
UNION ALL SELECT 5, 'regulares', c5::BIGINT FROM counts
UNION ALL SELECT 6, 'nao_beneficiarias', c6::BIGINT FROM counts""")
