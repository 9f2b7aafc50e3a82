"""Data-quality checks of the registry: repeated ids and invalid rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import digits_only, id_key

REASONS = ("cnpj_invalido", "cnae_invalido", "situacao_desconhecida", "abertura_futura")


def duplicate_ids(registry: DataFrame) -> DataFrame:
    """Ids carried by two or more rows: rows, distinct written forms, and whether the
    rows agree in every column other than the id (NULL equal to NULL).

    Ids are counted on their own column first (per written form, then per id), so
    whole rows are read and compared only for the few ids that repeat.
    """
    row = F.struct(*[c for c in registry.columns if c != "cnpj"])
    per_form = registry.groupBy(id_key("cnpj").alias("cnpj_key"), "cnpj").agg(F.count("*").alias("n"))
    repeated = per_form.groupBy("cnpj_key").agg(
        F.sum("n").alias("n_linhas"), F.count("*").alias("n_formas")).where(F.col("n_linhas") >= 2)
    per_id = registry.select(id_key("cnpj").alias("cnpj_key"), row.alias("row")).join(repeated, "cnpj_key").groupBy(
        "cnpj_key", "n_linhas", "n_formas").agg(F.min("row").alias("lo"), F.max("row").alias("hi"))
    return per_id.select(
        F.col("cnpj_key").alias("cnpj"),
        F.col("n_linhas").cast("bigint").alias("n_linhas"),
        F.col("n_formas").cast("bigint").alias("n_formas"),
        F.col("lo").eqNullSafe(F.col("hi")).alias("iguais"),
    )


def with_reasons(registry: DataFrame, as_of: _dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    """Every row with ``motivos``: the array of validation failures (empty when valid)."""
    code = F.col("cnae_principal")
    checks = [
        (F.length(id_key("cnpj")) != 14, "cnpj_invalido"),
        (code.isNotNull() & (F.length(digits_only(code)) != 7), "cnae_invalido"),
        (~F.coalesce(F.col("situacao").isin(*config.STATUSES), F.lit(False)), "situacao_desconhecida"),
        (F.coalesce(F.col("data_abertura") > F.lit(as_of), F.lit(False)), "abertura_futura"),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]),
                       lambda r: r.isNotNull())
    return registry.withColumn("motivos", reasons)
