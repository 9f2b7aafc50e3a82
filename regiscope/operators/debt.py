"""The federal debt register: de-duplication, blocking status and per-id rollup.

Copies of one inscription share ``numero_inscricao``; they are reduced to one
record before any sum. The rollup then aggregates per digits-only id with
partial aggregation, so a debtor holding a large share of the records is
combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import count_where, fold_label, id_key

MONEY = "decimal(18,2)"

# Debt types, as small codes so per-record values stay fixed-width in aggregations.
TYPE_CODES = ((config.DEBT_SOCIAL_SECURITY, 1), (config.DEBT_OTHER, 2), (config.DEBT_FGTS, 3))


def zero() -> Column:
    """0.00 as money."""
    return F.lit(0).cast(MONEY)


def cents(c: Column) -> Column:
    """A decimal(18,2) amount as a whole number of cents (exact)."""
    return (c.cast(MONEY) * 100).cast("long")


def from_cents(c: Column) -> Column:
    """Whole cents back to decimal(18,2) (exact)."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def money_sum(c: Column) -> Column:
    """Exact sum of decimal(18,2) amounts as decimal(18,2), 0.00 on empty input.

    The sum runs over whole cents in a long, a fixed-width buffer, so Spark keeps
    hash aggregation (a decimal(28,2) buffer would force sort-based aggregation).
    """
    return from_cents(F.coalesce(F.sum(cents(c)), F.lit(0)))


def type_code(c: Column) -> Column:
    expr = None
    for tipo, code in TYPE_CODES:
        expr = F.when(c == tipo, F.lit(code)) if expr is None else expr.when(c == tipo, F.lit(code))
    return expr.otherwise(F.lit(0))


def blocking(status="situacao_inscricao") -> Column:
    """A record blocks fiscal regularity unless its folded status is 'suspenso' or
    'garantido'; a NULL status blocks."""
    folded = fold_label(F.col(status) if isinstance(status, str) else status)
    return ~F.coalesce(folded.isin(*config.NON_BLOCKING_DEBT_STATUSES), F.lit(False))


def debt_records_once(debt: DataFrame) -> DataFrame:
    """One row per inscription: ``key``, ``numero_inscricao``, ``tipo_codigo``,
    ``centavos`` (the amount in cents) and ``bloqueante``.

    Copies of an inscription are identical, so their maximum is the record; all
    aggregated values are fixed-width, so the reduction is a hash aggregation
    with a map-side partial step.
    """
    rows = debt.select(
        id_key("cnpj").alias("key"),
        "numero_inscricao",
        type_code(F.col("tipo")).alias("tipo_codigo"),
        cents(F.col("valor")).alias("centavos"),
        blocking().alias("bloqueante"),
    )
    return rows.groupBy("key", "numero_inscricao").agg(
        F.max("tipo_codigo").alias("tipo_codigo"),
        F.max("centavos").alias("centavos"),
        F.max("bloqueante").alias("bloqueante"),
    )


def cents_of_type(code: int) -> Column:
    return F.when(F.col("tipo_codigo") == code, F.col("centavos")).otherwise(F.lit(0))


def debt_rollup(debt: DataFrame) -> DataFrame:
    """One row per debtor key: total, the three parts, records and blocking records."""
    codes = dict(TYPE_CODES)
    return (
        debt_records_once(debt)
        .groupBy("key")
        .agg(
            from_cents(F.sum("centavos")).alias("divida"),
            from_cents(F.sum(cents_of_type(codes[config.DEBT_SOCIAL_SECURITY]))).alias("previdenciario"),
            from_cents(F.sum(cents_of_type(codes[config.DEBT_OTHER]))).alias("nao_previdenciario"),
            from_cents(F.sum(cents_of_type(codes[config.DEBT_FGTS]))).alias("fgts"),
            F.count("*").alias("qtd_inscricoes"),
            count_where(F.col("bloqueante")).alias("qtd_bloqueantes"),
        )
    )


def debt_by_type_and_status(debt: DataFrame) -> DataFrame:
    """Records and amount per debt type and blocking status, over the whole register.

    Copies are identical, so grouping by (inscription, type, status) keeps one
    row per inscription with its type as written.
    """
    once = debt.select("numero_inscricao", "tipo", blocking().alias("bloqueante"),
                       cents(F.col("valor")).alias("centavos")) \
        .groupBy("numero_inscricao", "tipo", "bloqueante").agg(F.max("centavos").alias("centavos"))
    return once.groupBy("tipo", "bloqueante").agg(
        F.count("*").alias("n"), from_cents(F.sum("centavos")).alias("valor"))


# Sketch size: counts are off by 0.8% on average, and by 5% practically never.
SKETCH_BITS = 14


def monthly_debtors(debt: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct debtors per month of inscription (``mes``, ``resumo``)."""
    # Hashes instead of the ids themselves, as a sketch ignores an empty text.
    rows = debt.select(F.trunc("data_inscricao", "month").alias("mes"), F.xxhash64(id_key("cnpj")).alias("devedor"))
    return rows.groupBy("mes").agg(F.hll_sketch_agg("devedor", SKETCH_BITS).alias("resumo"))


def debtors_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first days of the first and last month, ``de`` and ``ate``) with the estimated number of distinct debtors.

    ``summaries`` may hold several rows per month, such as one per delivery of the register: a debtor in
    several of them counts once. Periods without debtors get 0.
    """
    asked = periods.select("de", "ate").distinct()
    months = asked.withColumn("mes", F.explode(F.sequence("de", "ate", F.expr("interval 1 month"))))
    merged = months.join(summaries, "mes").groupBy("de", "ate").agg(F.hll_sketch_estimate(F.hll_union_agg("resumo")).alias("n"))
    return asked.join(merged, ["de", "ate"], "left").select("de", "ate", F.coalesce("n", F.lit(0)).cast("double").alias("n_devedores"))
