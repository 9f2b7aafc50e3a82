"""Overview jobs: one DataFrame per panel, and the snapshot document that holds them all."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import id_key
from regiscope.operators import overview as O
from regiscope.operators.debt import money_sum
from regiscope.operators.ranking import top_k
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q
from regiscope.plans.explorer import REGISTER_FLAG_COLUMNS, explorer_table
from regiscope.sources import Tables, new_output_dir, write_json_document

# What the overview reads of the explorer table.
CROSSED_COLUMNS = ("cnpj", "razao_social", "municipio_nome", "flag_pgfn", *REGISTER_FLAG_COLUMNS, "divida", "divida_previdenciario",
                   "divida_nao_previdenciario", "divida_fgts", "qtd_inscricoes_uniao")


def _reg(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.tables(spark, base_dir).establishments


def registry_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All registry rows and the active ones."""
    return O.registry_totals(_reg(spark, base_dir))


def count_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows per registration status."""
    return O.count_by_status(_reg(spark, base_dir))


def count_by_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active establishments per inferred tax regime."""
    return O.count_by_regime(_reg(spark, base_dir))


def count_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active establishments per size class."""
    return O.count_by_size(_reg(spark, base_dir))


def regime_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active establishments per (regime, size class)."""
    return O.regime_by_size(_reg(spark, base_dir))


def registry_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows by status, tax regime, size and city, with every subtotal."""
    return O.registry_cube(_reg(spark, base_dir))


def top_legal_natures(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The most common legal natures among active establishments."""
    return O.top_legal_natures(_reg(spark, base_dir), k)


def top_activities(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    """The most common activity codes among active establishments, with descriptions."""
    t = inputs.tables(spark, base_dir)
    return O.top_activities(t.establishments, t.activity_labels, k)


def top_municipalities(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    """The municipalities with most active establishments."""
    return O.top_municipalities(_reg(spark, base_dir), k)


def openings_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Openings per year since 1990, any status."""
    return O.openings_by_year(_reg(spark, base_dir))


def opening_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Openings per year since 1990 and the share still active."""
    return O.opening_survival(_reg(spark, base_dir))


def registry_growth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Openings, closures and their balance per municipality and month since 1990."""
    return O.growth_by_month(_reg(spark, base_dir))


def capital_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active establishments in five share-capital bands."""
    return O.capital_histogram(_reg(spark, base_dir))


def flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows found in each of the seven crossed registers."""
    return O.flag_counts(explorer_table(inputs.tables(spark, base_dir)))


def debt_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debtor ids of the registry and their federal debt by type."""
    t = inputs.tables(spark, base_dir)
    return O.debt_totals(t.establishments, t.debt_records)


def top_debtors(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The registry ids with the largest federal debt."""
    t = inputs.tables(spark, base_dir)
    return O.top_debtors(t.establishments, t.debt_records, k)


def debt_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry debtors in ten bands by the size of their federal debt, with each band's share."""
    t = inputs.tables(spark, base_dir)
    return O.debt_concentration(t.establishments, t.debt_records)


def capital_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of share capital among active establishments."""
    return O.capital_quantiles(_reg(spark, base_dir))


def distinct_roots_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct company groups with active establishments per municipality."""
    return O.distinct_roots_by_municipality(_reg(spark, base_dir))


# -- snapshot ------------------------------------------------------------------

def _cmp_desc_n_then(key: str):
    """Comparator: n descending, then ``key`` ascending with NULLs last."""
    def cmp(left: Column, right: Column) -> Column:
        lk, rk = left[key], right[key]
        return (
            F.when(left["n"] > right["n"], -1).when(left["n"] < right["n"], 1)
            .when(lk.isNull() & rk.isNull(), 0).when(lk.isNull(), 1).when(rk.isNull(), -1)
            .when(lk < rk, -1).when(lk > rk, 1).otherwise(0)
        )
    return cmp


def _cmp_field(key: str):
    def cmp(left: Column, right: Column) -> Column:
        return F.when(left[key] < right[key], -1).when(left[key] > right[key], 1).otherwise(0)
    return cmp


def _panel(df: DataFrame, name: str, fields: list[str], cmp) -> DataFrame:
    arr = F.array_sort(F.collect_list(F.struct(*fields)), cmp)
    return df.agg(arr.alias(name)).withColumn("_one", F.lit(1))


def _registry_arrays(t: Tables) -> DataFrame:
    """All registry panels of the document as arrays in one row.

    One scan and one aggregation count every panel (:func:`panel_counts`); a
    window per panel ranks its groups (bounded: one row per distinct status,
    regime, size, nature, activity code, city, year or band); one global
    aggregation then gathers each panel's rows, or its top-k rows, into arrays.
    """
    counts = O.panel_counts(t.establishments)
    rank = Window.partitionBy("panel").orderBy(F.col("n").desc(), F.col("k1").asc(), F.col("k2").asc())
    ranked = counts.withColumn("pos", F.row_number().over(rank).cast("int"))
    labels = t.activity_labels.select(F.col("codigo").alias("k1"), "descricao")
    ranked = ranked.join(labels, "k1", "left")

    def is_(name: str) -> Column:
        return F.col("panel") == name

    def gather(name: str, fields, cmp, k: int | None = None) -> Column:
        cond = is_(name) if k is None else is_(name) & (F.col("pos") <= k)
        return F.array_sort(F.collect_list(F.when(cond, F.struct(*fields))), cmp)

    def count_of(name: str, k1: str | None = None) -> Column:
        cond = is_(name) if k1 is None else is_(name) & (F.col("k1") == k1)
        return F.coalesce(F.max(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    k1 = F.col("k1")
    n = F.col("n")
    pos = F.col("pos")
    arrays = ranked.agg(
        count_of("total").alias("total"),
        count_of("ativas").alias("total_ativas"),
        gather("situacao", [k1.alias("situacao"), n], _cmp_desc_n_then("situacao")).alias("por_situacao"),
        gather("regime", [k1.alias("regime"), n], _cmp_desc_n_then("regime")).alias("por_regime"),
        gather("porte", [k1.alias("porte"), n], _cmp_desc_n_then("porte")).alias("por_porte"),
        gather("natureza", [pos, k1.alias("natureza"), n], _cmp_field("pos"), 15).alias("por_natureza"),
        gather("cnae", [pos, k1.alias("cnae_principal"), F.col("descricao"), n], _cmp_field("pos"), 30)
        .alias("top_cnae"),
        gather("municipio", [pos, k1.alias("municipio"), n], _cmp_field("pos"), 30).alias("top_municipio"),
        gather("ano", [k1.cast("int").alias("ano"), n], _cmp_field("ano")).alias("por_ano"),
        gather("regime_porte", [k1.alias("regime"), F.col("k2").alias("porte"), n, pos],
               _cmp_field("pos")).alias("regime_x_porte"),
        *[count_of("faixa", lab).alias(f"_b{i}") for i, (lab, _) in enumerate(config.CAPITAL_BANDS)],
    )
    bands = F.array(*[F.struct(F.lit(lab).alias("faixa"), F.col(f"_b{i}").alias("n"))
                      for i, (lab, _) in enumerate(config.CAPITAL_BANDS)])
    return arrays.withColumn("capital_buckets", F.array_sort(bands, _cmp_desc_n_then("faixa"))) \
                 .withColumn("regime_x_porte", F.transform(
                     "regime_x_porte", lambda r: F.struct(r["regime"].alias("regime"),
                                                          r["porte"].alias("porte"), r["n"].alias("n"))))


def _debt_parts(crossed: DataFrame, k: int = 20) -> list[DataFrame]:
    """Debt totals and the ranking of debtors from rows that carry their id's debt."""
    money = ("divida", "divida_previdenciario", "divida_nao_previdenciario", "divida_fgts")
    debtors = crossed.where("flag_pgfn").groupBy(id_key("cnpj").alias("cnpj")).agg(
        F.min(F.struct("razao_social", "municipio_nome")).alias("_name"), *(F.max(c).alias(c) for c in (*money, "qtd_inscricoes_uniao")))
    names = ("total", "previdenciario", "nao_previdenciario", "fgts")
    totals = debtors.agg(F.count("*").alias("cnpjs_com_divida"), *(money_sum(F.col(c)).alias(name) for c, name in zip(money, names, strict=True)))
    ranked = top_k(debtors, [F.desc("divida"), F.asc("cnpj")], k).select("pos", "cnpj", "_name.*", "divida", "qtd_inscricoes_uniao")
    return [totals.select(F.struct("*").alias("pgfn")), _panel(ranked, "pgfn_top", ranked.columns, _cmp_field("pos")).drop("_one")]


def snapshot_frame(t: Tables, crossed: DataFrame, as_of: _dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    """The overview document as a one-row DataFrame.

    The registry panels come from one scan (:func:`_registry_arrays`). ``crossed`` is the explorer table, which
    already holds every row's registers and debt; it is read more than once, so it should be a written table. The
    parts have one row each and are joined on a constant key.
    """
    flags = O.flag_counts(crossed).agg(F.map_from_entries(F.collect_list(F.struct("rotulo", "n"))).alias("flags"))
    doc = _registry_arrays(t).withColumn("_one", F.lit(1))
    for p in (flags, *_debt_parts(crossed)):
        doc = doc.join(p.withColumn("_one", F.lit(1)), "_one")
    return doc.select(
        F.lit(as_of.strftime("%d/%m/%Y")).alias("gerado_em"),
        "total", "total_ativas", "por_situacao", "por_regime", "por_porte", "por_natureza",
        "top_cnae", "top_municipio", "por_ano", "regime_x_porte", "capital_buckets", "flags",
        "pgfn", "pgfn_top",
    )


def overview_snapshot(spark: SparkSession, base_dir: str, as_of: _dt.date = config.SNAPSHOT_DATE,
                      out_dir: str | None = None) -> DataFrame:
    """Assemble the overview document, write it as one JSON file and return it."""
    t, crossed = inputs.tables(spark, base_dir), new_output_dir(spark, "crossed_registry")
    explorer_table(t).select(*CROSSED_COLUMNS).write.parquet(crossed)
    doc = snapshot_frame(t, spark.read.parquet(crossed), as_of)
    path = out_dir or new_output_dir(spark, "overview_snapshot")
    write_json_document(doc, path)
    return spark.read.schema(doc.schema).json(path)


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

REGISTRY_TOTALS_SQL = """
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE situacao = 'Ativa')::BIGINT AS total_ativas
FROM establishments"""

REGISTRY_CUBE_SQL = f"""
SELECT grouping(situacao, regime, porte, municipio_nome)::INTEGER AS totalizado, situacao, regime, porte, municipio_nome, count(*)::BIGINT AS n
FROM (SELECT situacao, {Q.REGIME} AS regime, porte, municipio_nome FROM establishments)
GROUP BY CUBE (situacao, regime, porte, municipio_nome)"""

COUNT_BY_STATUS_SQL = "SELECT situacao, count(*)::BIGINT AS n FROM establishments GROUP BY situacao"

COUNT_BY_REGIME_SQL = f"""
SELECT {Q.REGIME} AS regime, count(*)::BIGINT AS n FROM establishments WHERE situacao = 'Ativa' GROUP BY 1"""

COUNT_BY_SIZE_SQL = """
SELECT porte, count(*)::BIGINT AS n FROM establishments WHERE situacao = 'Ativa' GROUP BY porte"""

REGIME_BY_SIZE_SQL = f"""
SELECT {Q.REGIME} AS regime, porte, count(*)::BIGINT AS n
FROM establishments WHERE situacao = 'Ativa' GROUP BY 1, 2"""


def _top(select_key: str, where: str, k: int, key_name: str) -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, {select_key} ASC)::INTEGER AS pos,
         {select_key} AS {key_name}, count(*)::BIGINT AS n
  FROM establishments WHERE situacao = 'Ativa' AND {where} GROUP BY {select_key}
) WHERE pos <= {k}"""


TOP_LEGAL_NATURES_SQL = _top("natureza", "natureza IS NOT NULL", 15, "natureza")

TOP_MUNICIPALITIES_SQL = _top("municipio_nome", "municipio_nome IS NOT NULL", 30, "municipio")

TOP_ACTIVITIES_SQL = f"""
WITH codes AS (
  SELECT {Q.key('cnae_principal')} AS code FROM establishments
  WHERE situacao = 'Ativa' AND {Q.key('cnae_principal')} <> ''
),
ranked AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, code ASC)::INTEGER AS pos, code, count(*)::BIGINT AS n
  FROM codes GROUP BY code
)
SELECT r.pos, r.code AS cnae_principal, l.descricao, r.n
FROM ranked r LEFT JOIN activity_labels l ON l.codigo = r.code WHERE r.pos <= 30"""

OPENINGS_BY_YEAR_SQL = """
SELECT year(data_abertura)::INTEGER AS ano, count(*)::BIGINT AS n FROM establishments
WHERE data_abertura IS NOT NULL AND year(data_abertura) BETWEEN 1990 AND 2026 GROUP BY 1"""

OPENING_SURVIVAL_SQL = """
SELECT year(data_abertura)::INTEGER AS ano, count(*)::BIGINT AS abertas,
       count(*) FILTER (WHERE situacao = 'Ativa')::BIGINT AS ativas,
       (count(*) FILTER (WHERE situacao = 'Ativa'))::DOUBLE / count(*) AS taxa_ativas
FROM establishments WHERE data_abertura IS NOT NULL AND year(data_abertura) BETWEEN 1990 AND 2026 GROUP BY 1"""

REGISTRY_GROWTH_BY_MONTH_SQL = """
WITH events AS (
  SELECT municipio_nome AS municipio, date_trunc('month', data_abertura)::DATE AS mes, 1 AS o, 0 AS c
  FROM establishments WHERE data_abertura BETWEEN DATE '1990-01-01' AND DATE '2026-12-31'
  UNION ALL
  SELECT municipio_nome, date_trunc('month', data_situacao)::DATE, 0, 1
  FROM establishments
  WHERE situacao = 'Baixada' AND data_situacao BETWEEN DATE '1990-01-01' AND DATE '2026-12-31'
)
SELECT municipio, mes, sum(o)::BIGINT AS aberturas, sum(c)::BIGINT AS baixas,
       (sum(o) - sum(c))::BIGINT AS saldo
FROM events GROUP BY municipio, mes"""

CAPITAL_HISTOGRAM_SQL = """
WITH bands(faixa, ord) AS (VALUES ('Ate 10 mil', 1), ('10 mil - 100 mil', 2), ('100 mil - 1 mi', 3),
                                  ('1 mi - 10 mi', 4), ('Acima de 10 mi', 5)),
banded AS (
  SELECT CASE WHEN capital_social IS NULL OR capital_social <= 10000 THEN 1
              WHEN capital_social <= 100000 THEN 2 WHEN capital_social <= 1000000 THEN 3
              WHEN capital_social <= 10000000 THEN 4 ELSE 5 END AS ord
  FROM establishments WHERE situacao = 'Ativa'
)
SELECT b.faixa, count(x.ord)::BIGINT AS n FROM bands b LEFT JOIN banded x ON x.ord = b.ord GROUP BY b.faixa"""

FLAG_COUNTS_SQL = Q.with_ctes(Q.EXPLORER_CTE, """
SELECT * FROM (VALUES
  ('Divida Ativa Uniao (PGFN)', (SELECT count(*) FILTER (WHERE flag_pgfn) FROM explorer)),
  ('CEIS (inidoneas)', (SELECT count(*) FILTER (WHERE flag_ceis) FROM explorer)),
  ('CNEP (anticorrupcao)', (SELECT count(*) FILTER (WHERE flag_cnep) FROM explorer)),
  ('Setor eletrico', (SELECT count(*) FILTER (WHERE flag_energia) FROM explorer)),
  ('ANVISA (AFE)', (SELECT count(*) FILTER (WHERE flag_anvisa) FROM explorer)),
  ('Comercio exterior (RADAR)', (SELECT count(*) FILTER (WHERE flag_comex) FROM explorer)),
  ('Beneficiaria PAT', (SELECT count(*) FILTER (WHERE flag_pat) FROM explorer))
) AS t(rotulo, n)""")

_REGISTRY_DEBTORS = Q.DEBT_CTE + f""",
registry_debtors AS (
  SELECT * FROM debt_by_key WHERE key IN (SELECT {Q.key()} FROM establishments)
)"""

DEBT_TOTALS_SQL = Q.with_ctes(_REGISTRY_DEBTORS, """
SELECT count(*)::BIGINT AS cnpjs_com_divida,
       coalesce(sum(divida), 0)::DECIMAL(18,2) AS total,
       coalesce(sum(previdenciario), 0)::DECIMAL(18,2) AS previdenciario,
       coalesce(sum(nao_previdenciario), 0)::DECIMAL(18,2) AS nao_previdenciario,
       coalesce(sum(fgts), 0)::DECIMAL(18,2) AS fgts
FROM registry_debtors""")

TOP_DEBTORS_SQL = Q.with_ctes(_REGISTRY_DEBTORS + f""",
names AS (
  SELECT key, razao_social, municipio_nome FROM (
    SELECT {Q.key()} AS key, razao_social, municipio_nome,
           row_number() OVER (PARTITION BY {Q.key()} ORDER BY razao_social ASC NULLS FIRST,
                              municipio_nome ASC NULLS FIRST) AS rn
    FROM establishments) WHERE rn = 1
)""", """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY d.divida DESC, d.key ASC)::INTEGER AS pos, d.key AS cnpj,
         n.razao_social, n.municipio_nome, d.divida, d.qtd_inscricoes::BIGINT AS qtd_inscricoes_uniao
  FROM registry_debtors d JOIN names n ON n.key = d.key
) WHERE pos <= 20""")
