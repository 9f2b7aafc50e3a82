"""Jobs over time: status periods, the debt of the day a status changed, and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import id_key
from regiscope.operators.debt import cents, from_cents
from regiscope.operators.periods import status_periods, status_statements, survival, totals_as_of
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q

SURVIVAL_YEARS = (1, 2, 3, 5, 10, 20)


def status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each establishment had each registration status, from the registry and its change feed."""
    t = inputs.tables(spark, base_dir)
    return status_periods(status_statements(t.establishments, t.registry_updates))


def debt_at_status_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each establishment owed the federal debt register on the day its status changed.

    A record counts from the day of its inscription on, with the amount that the register shows now.
    """
    t = inputs.tables(spark, base_dir)
    records = t.debt_records.groupBy("numero_inscricao").agg(
        F.min(id_key("cnpj")).alias("cnpj"), F.min("data_inscricao").alias("dia"), F.max(cents(F.col("valor"))).alias("centavos"), F.lit(1).cast("long").alias("um"))
    periods = status_history(spark, base_dir).withColumn("dia", F.to_date(F.to_utc_timestamp("desde", F.current_timezone())))
    owed = totals_as_of(records, periods, "cnpj", "dia", {"soma": "centavos", "qtd_inscricoes": "um"}, last="ultima_inscricao")
    return owed.select("cnpj", "situacao", "desde", from_cents(F.col("soma")).alias("divida"), "qtd_inscricoes", "ultima_inscricao")


def closure_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per activity division, the estimated chance that an establishment is still open after 1 to 20 years.

    Open establishments count for as long as they have been observed, up to the date of the snapshot.
    """
    registry = inputs.tables(spark, base_dir).establishments
    closed = F.col("situacao") == config.CLOSED
    end = F.when(closed, F.col("data_situacao")).otherwise(F.lit(config.SNAPSHOT_DATE))
    division = F.when(F.col("cnae_principal") != "", F.substring("cnae_principal", 1, 2))
    ages = registry.select(division.alias("divisao"), F.datediff(end, "data_abertura").alias("idade"), closed.alias("encerrou")).where("idade >= 0")
    return survival(ages, "divisao", {anos: F.lit(anos * 365.25) for anos in SURVIVAL_YEARS})


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

_HISTORY = f"""
statements AS (
  SELECT {Q.key()} AS cnpj, situacao, data_situacao::TIMESTAMP AS desde, 1 AS registro, NULL::TIMESTAMP AS recebido, NULL::BIGINT AS numero
  FROM establishments WHERE data_situacao IS NOT NULL
  UNION ALL
  SELECT {Q.key()}, situacao, changed_at::TIMESTAMP, 0, received_at::TIMESTAMP, update_id FROM registry_updates
),
holding AS (
  SELECT cnpj, desde, situacao FROM statements
  QUALIFY row_number() OVER (PARTITION BY cnpj, desde ORDER BY registro, recebido DESC, numero DESC, situacao) = 1
),
changes AS (
  SELECT * FROM holding QUALIFY lag(situacao) OVER (PARTITION BY cnpj ORDER BY desde) IS DISTINCT FROM situacao
),
periods AS (SELECT cnpj, situacao, desde, lead(desde) OVER (PARTITION BY cnpj ORDER BY desde) AS ate FROM changes)"""

STATUS_HISTORY_SQL = Q.with_ctes(_HISTORY, "SELECT cnpj, situacao, desde, ate FROM periods")

DEBT_AT_STATUS_CHANGE_SQL = Q.with_ctes(_HISTORY + f""",
records AS (SELECT DISTINCT {Q.key()} AS cnpj, numero_inscricao, valor, data_inscricao FROM debt_records)""", """
SELECT p.cnpj, p.situacao, p.desde, coalesce(sum(r.valor), 0)::DECIMAL(18,2) AS divida, count(r.numero_inscricao)::BIGINT AS qtd_inscricoes,
       max(r.data_inscricao) AS ultima_inscricao
FROM periods p LEFT JOIN records r ON r.cnpj = p.cnpj AND r.data_inscricao <= p.desde::DATE
GROUP BY p.cnpj, p.situacao, p.desde""")

CLOSURE_CURVE_SQL = """
WITH cases AS (
  SELECT nullif(substr(cnae_principal, 1, 2), '') AS divisao, situacao = 'Baixada' AS encerrou,
         (CASE WHEN situacao = 'Baixada' THEN data_situacao ELSE DATE '2026-05-31' END) - data_abertura AS idade
  FROM establishments
),
ages AS (SELECT divisao, idade, count(*) AS n, count(*) FILTER (WHERE encerrou) AS fim FROM cases WHERE idade >= 0 GROUP BY ALL),
steps AS (SELECT *, sum(n) OVER (PARTITION BY divisao ORDER BY idade DESC) AS em_aberto FROM ages),
horizons(anos) AS (VALUES (1), (2), (3), (5), (10), (20))
SELECT divisao, anos::INTEGER AS anos, sum(n) FILTER (WHERE idade > anos * 365.25)::BIGINT AS em_risco,
       coalesce(product(1 - fim / em_aberto) FILTER (WHERE idade <= anos * 365.25), 1.0) AS sobrevivencia
FROM steps, horizons GROUP BY divisao, anos HAVING sum(n) FILTER (WHERE idade > anos * 365.25) > 0
"""
