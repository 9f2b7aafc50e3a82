"""Per-id facts gathered from the side inputs in one aggregation.

The enrichment and the explorer table need, for every digits-only id, its debt,
its presence in each downloaded list and, for the real-profit proxy, its latest
revenue. Rather than one join per side input, the inputs are tagged, unioned and
aggregated once by key; the result is unique per key and already partitioned by
it, so the registry is shuffled once and joined once. Rows never multiply.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import count_where, id_key
from regiscope.operators.debt import (
    MONEY,
    TYPE_CODES,
    cents,
    debt_records_once,
    from_cents,
    zero,
)

_FACT_SCHEMA = (
    ("kind", "string"),
    ("fonte", "string"),
    ("centavos", "long"),
    ("tipo_codigo", "int"),
    ("bloqueante", "boolean"),
    ("ano", "int"),
    ("receita", "long"),
)


def _tagged(df: DataFrame, kind: str, **cols: Column) -> DataFrame:
    exprs = [F.col("key")]
    for name, typ in _FACT_SCHEMA:
        if name == "kind":
            exprs.append(F.lit(kind).alias("kind"))
        elif name in cols:
            exprs.append(cols[name].cast(typ).alias(name))
        else:
            exprs.append(F.lit(None).cast(typ).alias(name))
    return df.select(*exprs)


def key_facts(
    debt: DataFrame | None = None,
    id_lists: DataFrame | None = None,
    flags: dict[str, Iterable[str]] | None = None,
    revenue: DataFrame | None = None,
    debt_detail: bool = True,
) -> DataFrame:
    """One row per key found in any given input.

    Columns, when the input is given:

    * debt with ``debt_detail``: ``tem_divida``, ``divida``, ``divida_previdenciario``,
      ``divida_nao_previdenciario``, ``divida_fgts``, ``qtd_inscricoes``,
      ``qtd_bloqueantes`` (each inscription once); without it only ``tem_divida``,
      which needs no de-duplication;
    * id lists (``fonte, cnpj``): one boolean per entry of ``flags``, true when the
      key is listed by one of that entry's sources;
    * revenue reports: ``receita_usada``, the greatest non-NULL revenue of the
      latest year.

    Every aggregated value is fixed-width (amounts in cents, type codes, years),
    so Spark uses hash aggregation with a map-side partial step.
    """
    parts = []
    if debt is not None:
        if debt_detail:
            recs = debt_records_once(debt)
            parts.append(_tagged(recs, "debt", centavos=F.col("centavos"),
                                 tipo_codigo=F.col("tipo_codigo"), bloqueante=F.col("bloqueante")))
        else:
            parts.append(_tagged(debt.select(id_key("cnpj").alias("key")), "debt"))
    flags = dict(flags or {})
    wanted = sorted({s for srcs in flags.values() for s in srcs})
    if id_lists is not None and wanted:
        ids = id_lists.where(F.col("fonte").isin(wanted)).select(F.col("cnpj").alias("key"), "fonte")
        parts.append(_tagged(ids, "list", fonte=F.col("fonte")))
    if revenue is not None:
        rev = (revenue.where(F.col("receita_bruta").isNotNull())
               .groupBy(id_key("cnpj").alias("key"), F.col("ano").cast("int").alias("ano"))
               .agg(F.max(cents(F.col("receita_bruta"))).alias("receita")))
        parts.append(_tagged(rev, "revenue", ano=F.col("ano"), receita=F.col("receita")))
    if not parts:
        raise ValueError("key_facts needs at least one input")
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)

    is_debt = F.col("kind") == "debt"
    aggs = []
    if debt is not None:
        aggs.append(F.max(is_debt).alias("tem_divida"))
    if debt is not None and debt_detail:
        codes = dict(TYPE_CODES)

        def part(code: int) -> Column:
            return F.when(is_debt & (F.col("tipo_codigo") == code), F.col("centavos")).otherwise(F.lit(0))

        def total(c: Column) -> Column:
            return from_cents(F.coalesce(F.sum(c), F.lit(0)))

        aggs += [
            total(F.when(is_debt, F.col("centavos")).otherwise(F.lit(0))).alias("divida"),
            total(part(codes[config.DEBT_SOCIAL_SECURITY])).alias("divida_previdenciario"),
            total(part(codes[config.DEBT_OTHER])).alias("divida_nao_previdenciario"),
            total(part(codes[config.DEBT_FGTS])).alias("divida_fgts"),
            count_where(is_debt).alias("qtd_inscricoes"),
            count_where(is_debt & F.col("bloqueante")).alias("qtd_bloqueantes"),
        ]
    for name, srcs in flags.items():
        listed = (F.col("kind") == "list") & F.col("fonte").isin(list(srcs)) if srcs else F.lit(False)
        aggs.append(F.max(listed).alias(name))
    if revenue is not None:
        is_rev = F.col("kind") == "revenue"
        latest = F.max_by(F.when(is_rev, F.col("receita")), F.when(is_rev, F.col("ano")))
        aggs.append(from_cents(latest).alias("receita_usada"))
    return unioned.groupBy("key").agg(*aggs)


#: Column of a registry whose rows carry the facts of their id.
CARRIED = "_facts"


def fact_flag(name: str) -> Column:
    """A fact flag after the left join: NULL (no facts for the key) reads as false."""
    return F.coalesce(F.col(name), F.lit(False))


def fact_money(name: str) -> Column:
    return F.coalesce(F.col(name), zero()).cast(MONEY)


def fact_count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def attach_facts(df: DataFrame, facts: DataFrame, key: str = "key") -> DataFrame:
    """Left join of per-key facts to rows carrying ``key``; never multiplies rows.

    Spark chooses the join. A session that sets
    ``spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold`` lets it hash the
    facts where each partition's share is small, and sort them elsewhere.
    Rows that carry their facts already (``CARRIED``) are not joined again.
    """
    if CARRIED in df.columns:
        return df.select("*", f"{CARRIED}.*").drop(CARRIED)
    return df.join(facts.withColumnRenamed("key", key), key, "left")
