"""Federal-debt jobs: per-id rollup, fiscal regularity and reconciliation views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import count_where, id_key
from regiscope.operators import debt as D
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q
from regiscope.sources import new_output_dir, write_parquet


def debt_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per debtor id of the register: total, parts, records, blocking records."""
    debt = inputs.tables(spark, base_dir).debt_records
    return D.debt_rollup(debt).select(
        F.col("key").alias("cnpj"), "divida", "previdenciario", "nao_previdenciario", "fgts",
        "qtd_inscricoes", "qtd_bloqueantes")


def fiscal_regularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registry row flagged regular unless its id has a blocking debt record."""
    t = inputs.tables(spark, base_dir)
    blocking = (D.debt_records_once(t.debt_records).where(F.col("bloqueante"))
                .select("key").distinct().withColumn("_blocks", F.lit(True)))
    reg = t.establishments.select("cnpj", id_key("cnpj").alias("key"))
    return reg.join(blocking, "key", "left").select(
        "cnpj", (~F.coalesce(F.col("_blocks"), F.lit(False))).alias("regular"))


def debt_by_type_and_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and amount per debt type and blocking status, whole register."""
    return D.debt_by_type_and_status(inputs.tables(spark, base_dir).debt_records)


def debt_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per municipality: distinct debtor ids among its rows and their total debt."""
    t = inputs.tables(spark, base_dir)
    places = t.establishments.select("municipio_nome", id_key("cnpj").alias("key")).distinct()
    rollup = D.debt_rollup(t.debt_records).select("key", "divida")
    per_place = places.join(rollup, "key")
    return per_place.groupBy("municipio_nome").agg(
        F.count("*").alias("devedores"), D.money_sum(F.col("divida")).alias("divida"))


def debtors_without_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debtor ids of the register that no registry row carries, with their debt."""
    t = inputs.tables(spark, base_dir)
    keys = t.establishments.select(id_key("cnpj").alias("key"))
    rollup = D.debt_rollup(t.debt_records)
    return rollup.join(keys, "key", "left_anti").select(
        F.col("key").alias("cnpj"), "divida", "qtd_inscricoes")


def debt_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Federal debt per inscription year and debt type, over the whole register.

    Each inscription counts once (its copies are identical, so grouping by the
    inscription and its attributes keeps one row): records, amount, records
    taken to court and blocking records, to show how old the debt stock is and
    how much of it still blocks fiscal regularity.
    """
    t = inputs.tables(spark, base_dir)
    recs = t.debt_records.select(
        "numero_inscricao", F.year("data_inscricao").cast("int").alias("ano"), "tipo",
        F.coalesce(F.col("ajuizada"), F.lit(False)).alias("ajuizada"), D.blocking().alias("bloqueante"),
        D.cents(F.col("valor")).alias("centavos"))
    once = recs.groupBy("numero_inscricao", "ano", "tipo", "ajuizada", "bloqueante").agg(
        F.max("centavos").alias("centavos"))
    return once.groupBy("ano", "tipo").agg(
        F.count("*").alias("n"),
        D.from_cents(F.sum("centavos")).alias("valor"),
        count_where(F.col("ajuizada")).alias("ajuizadas"),
        count_where(F.col("bloqueante")).alias("bloqueantes"),
    )


def debtors_any_period(spark: SparkSession, base_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Distinct debtors that entered the register in each period of whole months, estimated from stored monthly summaries.

    ``periods`` has the first day of each period's first and last month (``de``, ``ate``); without it, they are all
    spans of twelve months up to the date of the snapshot, the first being the year 1995.
    """
    path = new_output_dir(spark, "monthly_debtors")
    write_parquet(D.monthly_debtors(inputs.tables(spark, base_dir).debt_records), path)
    if periods is None:
        ends = F.sequence(F.lit(dt.date(1995, 12, 1)), F.lit(config.SNAPSHOT_DATE), F.expr("interval 1 month"))
        periods = spark.range(1).select(F.explode(ends).alias("ate")).select(F.add_months("ate", -11).alias("de"), "ate")
    return D.debtors_in_periods(spark.read.parquet(path), periods)


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

DEBT_ROLLUP_SQL = Q.with_ctes(Q.DEBT_CTE, """
SELECT key AS cnpj, divida, previdenciario, nao_previdenciario, fgts,
       qtd_inscricoes::BIGINT AS qtd_inscricoes, qtd_bloqueantes::BIGINT AS qtd_bloqueantes
FROM debt_by_key""")

FISCAL_REGULARITY_SQL = Q.with_ctes(Q.DEBT_CTE, f"""
SELECT cnpj, ({Q.key()} NOT IN (SELECT key FROM debt_once WHERE bloqueante)) AS regular
FROM establishments""")

DEBT_BY_TYPE_AND_STATUS_SQL = Q.with_ctes(Q.DEBT_CTE, """
SELECT tipo, bloqueante, count(*)::BIGINT AS n, sum(valor)::DECIMAL(18,2) AS valor
FROM debt_once GROUP BY tipo, bloqueante""")

DEBT_BY_MUNICIPALITY_SQL = Q.with_ctes(Q.DEBT_CTE + f""",
places AS (SELECT DISTINCT municipio_nome, {Q.key()} AS key FROM establishments)""", """
SELECT p.municipio_nome, count(*)::BIGINT AS devedores, sum(d.divida)::DECIMAL(18,2) AS divida
FROM places p JOIN debt_by_key d ON d.key = p.key GROUP BY p.municipio_nome""")

DEBTORS_WITHOUT_REGISTRY_SQL = Q.with_ctes(Q.DEBT_CTE, f"""
SELECT key AS cnpj, divida, qtd_inscricoes::BIGINT AS qtd_inscricoes FROM debt_by_key
WHERE key NOT IN (SELECT {Q.key()} FROM establishments)""")

DEBT_BY_YEAR_SQL = f"""
WITH once AS (
  SELECT numero_inscricao, any_value(data_inscricao) AS d, any_value(tipo) AS tipo,
         any_value(valor)::DECIMAL(18,2) AS valor, bool_or(coalesce(ajuizada, false)) AS ajuizada,
         bool_or({Q.BLOCKING}) AS bloqueante
  FROM debt_records GROUP BY numero_inscricao
)
SELECT year(d)::INTEGER AS ano, tipo, count(*)::BIGINT AS n, sum(valor)::DECIMAL(18,2) AS valor,
       count(*) FILTER (WHERE ajuizada)::BIGINT AS ajuizadas,
       count(*) FILTER (WHERE bloqueante)::BIGINT AS bloqueantes
FROM once GROUP BY 1, 2"""
