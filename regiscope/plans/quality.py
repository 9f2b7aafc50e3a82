"""Data-quality jobs: repeated ids and quarantine of invalid registry rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.operators import quality as Q
from regiscope.plans import inputs
from regiscope.plans import sql_parts as S
from regiscope.sources import new_output_dir, write_parquet


def duplicate_ids_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids held by more than one registry row, their written forms and agreement."""
    return Q.duplicate_ids(inputs.tables(spark, base_dir).establishments)


def quarantine_invalid_rows(spark: SparkSession, base_dir: str,
                            as_of: _dt.date = config.SNAPSHOT_DATE,
                            out_dir: str | None = None) -> DataFrame:
    """Validate every registry row; write the failing rows with their reasons and the
    passing rows as the clean registry. Returns one row per (row, reason).

    The checks need no shuffle, so each output is written straight from the scan.
    """
    reg = inputs.tables(spark, base_dir).establishments
    root = out_dir or new_output_dir(spark, "quarantine")
    checked = Q.with_reasons(reg, as_of)
    quarantined = checked.where(F.size("motivos") > 0).select(
        "*", F.explode("motivos").alias("motivo")).drop("motivos")
    clean = checked.where(F.size("motivos") == 0).drop("motivos")
    write_parquet(quarantined, f"{root}/quarantined")
    write_parquet(clean, f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantined").select("cnpj", "motivo")


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

DUPLICATE_IDS_REPORT_SQL = f"""
WITH per_id AS (
  SELECT {S.key()} AS cnpj, count(*) AS n_linhas, count(DISTINCT cnpj) AS n_formas,
         count(DISTINCT (razao_social, nome_fantasia, matriz_filial, situacao, data_situacao, data_abertura,
                         cnae_principal, natureza, porte, capital_social, opcao_simples, opcao_mei,
                         municipio_nome, cep, logradouro, telefone, email, qtd_socios)) AS n_distintas
  FROM establishments GROUP BY 1
)
SELECT cnpj, n_linhas::BIGINT AS n_linhas, n_formas::BIGINT AS n_formas, n_distintas = 1 AS iguais
FROM per_id WHERE n_linhas >= 2"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT cnpj, 'cnpj_invalido' AS motivo FROM establishments WHERE length({S.key()}) <> 14
UNION ALL
SELECT cnpj, 'cnae_invalido' FROM establishments
WHERE cnae_principal IS NOT NULL AND length({S.key('cnae_principal')}) <> 7
UNION ALL
SELECT cnpj, 'situacao_desconhecida' FROM establishments
WHERE situacao IS NULL OR situacao NOT IN ('Ativa', 'Baixada', 'Inapta', 'Suspensa', 'Nula')
UNION ALL
SELECT cnpj, 'abertura_futura' FROM establishments WHERE data_abertura > DATE '2026-05-31'"""
