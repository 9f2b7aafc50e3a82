"""Overview panels: distributions, rankings, register counts and debt totals.

Every panel is a partial aggregate per task, one small shuffle and a final
aggregate, so a skewed group (one city holds a tenth of the rows) is combined
map-side. Rankings are top-k cuts with a total order (count, then key).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import (
    blank_to_null,
    capital_band,
    count_where,
    digits_only,
    id_key,
    is_active,
    tax_regime,
)
from regiscope.operators.debt import debt_rollup, money_sum
from regiscope.operators.ranking import top_k
from regiscope.sources.workspace import new_output_dir


def active(registry: DataFrame) -> DataFrame:
    return registry.where(is_active())


def registry_totals(registry: DataFrame) -> DataFrame:
    return registry.agg(F.count("*").alias("total"), count_where(is_active()).alias("total_ativas"))


def count_by(df: DataFrame, *cols) -> DataFrame:
    return df.groupBy(*cols).agg(F.count("*").alias("n"))


def count_by_status(registry: DataFrame) -> DataFrame:
    return count_by(registry, "situacao")


def count_by_regime(registry: DataFrame) -> DataFrame:
    return count_by(active(registry).select(tax_regime().alias("regime")), "regime")


def count_by_size(registry: DataFrame) -> DataFrame:
    return count_by(active(registry), "porte")


def regime_by_size(registry: DataFrame) -> DataFrame:
    return count_by(active(registry).select(tax_regime().alias("regime"), "porte"), "regime", "porte")


def registry_cube(registry: DataFrame) -> DataFrame:
    """Rows by status, regime, size and city with every subtotal.

    ``totalizado`` adds 8, 4, 2 and 1 for a totalled status, regime, size and city, which tells a
    total from a stored NULL. Rows are counted by all four first, so only those counts, not the
    rows, are repeated for the 16 groupings. An empty registry gives no row.
    """
    by_all = count_by(registry.select("situacao", tax_regime().alias("regime"), "porte", "municipio_nome"), "situacao", "regime", "porte", "municipio_nome")
    cube = by_all.cube("situacao", "regime", "porte", "municipio_nome").agg(F.grouping_id().cast("int").alias("totalizado"), F.sum("n").alias("n"))
    return cube.where("n > 0").select("totalizado", "situacao", "regime", "porte", "municipio_nome", "n")


def _ranked(counts: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(counts, [F.col("n").desc(), F.col(key).asc()], k)


def top_legal_natures(registry: DataFrame, k: int = 15) -> DataFrame:
    rows = active(registry).where(F.col("natureza").isNotNull())
    return _ranked(count_by(rows, "natureza"), "natureza", k).select("pos", "natureza", "n")


def top_municipalities(registry: DataFrame, k: int = 30) -> DataFrame:
    rows = active(registry).where(F.col("municipio_nome").isNotNull()) \
        .select(F.col("municipio_nome").alias("municipio"))
    return _ranked(count_by(rows, "municipio"), "municipio", k).select("pos", "municipio", "n")


def top_activities(registry: DataFrame, labels: DataFrame, k: int = 30) -> DataFrame:
    """Most common activity codes (as digits) among active rows, with descriptions.

    The label join runs on the ``k`` ranked rows only.
    """
    codes = active(registry).select(blank_to_null(digits_only("cnae_principal")).alias("cnae_principal")) \
        .where(F.col("cnae_principal").isNotNull())
    ranked = _ranked(count_by(codes, "cnae_principal"), "cnae_principal", k)
    named = ranked.join(labels.select(F.col("codigo").alias("cnae_principal"), "descricao"),
                        "cnae_principal", "left")
    return named.select("pos", "cnae_principal", "descricao", "n")


def openings_by_year(registry: DataFrame, since: int = config.FIRST_OVERVIEW_YEAR,
                     until: int = config.SNAPSHOT_DATE.year) -> DataFrame:
    """Openings per calendar year in [since, until], any status.

    The range test is on the date itself so that it reaches the Parquet scan.
    """
    rows = registry.where(
        (F.col("data_abertura") >= F.lit(_dt.date(since, 1, 1)))
        & (F.col("data_abertura") <= F.lit(_dt.date(until, 12, 31)))
    )
    return count_by(rows.select(F.year("data_abertura").cast("int").alias("ano")), "ano")


def opening_survival(registry: DataFrame, since: int = config.FIRST_OVERVIEW_YEAR,
                     until: int = config.SNAPSHOT_DATE.year) -> DataFrame:
    """Per opening year: openings, those still active and their share."""
    rows = registry.where(
        (F.col("data_abertura") >= F.lit(_dt.date(since, 1, 1)))
        & (F.col("data_abertura") <= F.lit(_dt.date(until, 12, 31)))
    )
    agg = rows.groupBy(F.year("data_abertura").cast("int").alias("ano")).agg(
        F.count("*").alias("abertas"), count_where(is_active()).alias("ativas"))
    return agg.withColumn("taxa_ativas", (F.col("ativas") / F.col("abertas")).cast("double"))


def growth_by_month(registry: DataFrame, since: int = config.FIRST_OVERVIEW_YEAR,
                    until: int = config.SNAPSHOT_DATE.year) -> DataFrame:
    """Openings and closures per (municipality, month) in [since, until], and their balance.

    A row opens in the month of its opening date and, when closed, closes in the
    month of its status date. Each row yields up to two events from one scan; the
    count per (municipality, month) is partial per task, so a city holding a large
    share of the registry is combined map-side before the shuffle. Rows without a
    municipality form their own group.
    """
    lo, hi = F.lit(_dt.date(since, 1, 1)), F.lit(_dt.date(until, 12, 31))

    def event(day: Column, opened: int, closed: int) -> Column:
        return F.when(day.between(lo, hi), F.struct(
            F.trunc(day, "month").alias("mes"),
            F.lit(opened).alias("o"), F.lit(closed).alias("c")))

    closing_day = F.when(F.col("situacao") == config.CLOSED, F.col("data_situacao"))
    # The same ranges as a plain predicate, so the Parquet scan can skip row groups.
    in_range = F.col("data_abertura").between(lo, hi) | (
        (F.col("situacao") == config.CLOSED) & F.col("data_situacao").between(lo, hi))
    events = registry.where(in_range).select(
        F.col("municipio_nome").alias("municipio"),
        F.explode(F.filter(F.array(event(F.col("data_abertura"), 1, 0), event(closing_day, 0, 1)),
                           lambda e: e.isNotNull())).alias("e"))
    counts = events.groupBy("municipio", F.col("e.mes").alias("mes")).agg(
        F.sum("e.o").cast("bigint").alias("aberturas"), F.sum("e.c").cast("bigint").alias("baixas"))
    return counts.withColumn("saldo", F.col("aberturas") - F.col("baixas"))


def _exactly(labels_and_counts: list[tuple[str, Column]], label: str) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(lab).alias(label), cnt.cast("bigint").alias("n"))
        for lab, cnt in labels_and_counts
    ]))


def capital_histogram(registry: DataFrame) -> DataFrame:
    """Active rows in the five capital bands; every band present, 0 when empty."""
    banded = active(registry).select(capital_band().alias("faixa"))
    counts = banded.agg(*[count_where(F.col("faixa") == lab).alias(f"b{i}")
                          for i, (lab, _) in enumerate(config.CAPITAL_BANDS)])
    return counts.select(_exactly([(lab, F.col(f"b{i}"))
                                   for i, (lab, _) in enumerate(config.CAPITAL_BANDS)], "faixa"))


def flag_counts(explorer: DataFrame) -> DataFrame:
    """Rows flagged by each of the seven crossed registers; seven rows always."""
    counts = explorer.agg(*[count_where(F.coalesce(F.col(c), F.lit(False))).alias(c)
                            for _, c in config.REGISTER_LABELS])
    return counts.select(_exactly([(lab, F.col(c)) for lab, c in config.REGISTER_LABELS], "rotulo"))


def registry_debtors(registry: DataFrame, debt: DataFrame) -> DataFrame:
    """Debt rollup of the ids present in the registry (digits-only ids)."""
    keys = registry.select(id_key("cnpj").alias("key"))
    return debt_rollup(debt).join(keys, "key", "left_semi")


def debt_totals(registry: DataFrame, debt: DataFrame) -> DataFrame:
    """Exactly one row: debtor ids of the registry and their debt by type."""
    d = registry_debtors(registry, debt)
    return d.agg(
        F.count("*").alias("cnpjs_com_divida"),
        money_sum(F.col("divida")).alias("total"),
        money_sum(F.col("previdenciario")).alias("previdenciario"),
        money_sum(F.col("nao_previdenciario")).alias("nao_previdenciario"),
        money_sum(F.col("fgts")).alias("fgts"),
    )


def top_debtors(registry: DataFrame, debt: DataFrame, k: int = 20, dedupe: bool = True) -> DataFrame:
    """The ``k`` registry ids with the largest debt, one row per id, with a name and city.

    Names are looked up for the ``k`` ranked ids only: the ranked rows are joined
    back to the registry (a broadcast of ``k`` rows) and reduced per id. With
    ``dedupe=False`` the ranking is over registry rows instead, so an id held by
    repeated rows appears once per row.
    """
    d = registry_debtors(registry, debt).select(
        F.col("key").alias("cnpj"), "divida", F.col("qtd_inscricoes").alias("qtd_inscricoes_uniao"))
    if not dedupe:
        rows = registry.select(id_key("cnpj").alias("cnpj"), "razao_social", "municipio_nome")
        per_row = rows.join(d, "cnpj")
        order = [F.col("divida").desc(), F.col("cnpj").asc(), F.col("razao_social").asc(),
                 F.col("municipio_nome").asc()]
        return top_k(per_row, order, k).select(
            "pos", "cnpj", "razao_social", "municipio_nome", "divida", "qtd_inscricoes_uniao")
    ranked = top_k(d, [F.col("divida").desc(), F.col("cnpj").asc()], k)
    named = (
        registry.select(id_key("cnpj").alias("cnpj"), "razao_social", "municipio_nome")
        .join(F.broadcast(ranked), "cnpj")
        .groupBy("pos", "cnpj", "divida", "qtd_inscricoes_uniao")
        .agg(F.min(F.struct("razao_social", "municipio_nome")).alias("nm"))
    )
    return named.select(
        "pos", "cnpj", F.col("nm.razao_social").alias("razao_social"),
        F.col("nm.municipio_nome").alias("municipio_nome"), "divida", "qtd_inscricoes_uniao")


def capital_quantiles(registry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of share capital among active rows (rank error 1/accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    rows = active(registry).where(F.col("capital_social").isNotNull())
    approx = rows.agg(F.percentile_approx(F.col("capital_social").cast("double"), qs, accuracy)
                      .alias("v"))
    pairs = F.transform(F.col("v"), lambda v, i: F.struct(
        F.element_at(F.array(*[F.lit(q) for q in qs]), i + 1).cast("double").alias("q"),
        v.cast("double").alias("valor")))
    return approx.select(F.inline(pairs))


def distinct_roots_by_municipality(registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct company roots with active establishments per municipality.

    HyperLogLog++ sketches are merged map-side, so a city holding a large share of
    the rows costs one small sketch per task.
    """
    key = id_key("cnpj")
    rows = active(registry).where(F.col("municipio_nome").isNotNull() & (F.length(key) == 14))
    return rows.groupBy("municipio_nome").agg(
        F.approx_count_distinct(F.substring(key, 1, 8), rsd).cast("double").alias("n_raizes"))


def panel_counts(registry: DataFrame, since: int = config.FIRST_OVERVIEW_YEAR,
                 until: int = config.SNAPSHOT_DATE.year) -> DataFrame:
    """Every registry panel of the overview from one scan and one aggregation.

    Each row contributes one entry per panel it belongs to (``panel``, ``k1``,
    ``k2``); a single partial aggregation then counts all panels, so the registry
    is read once instead of once per panel. Panels: ``total``, ``ativas``,
    ``situacao`` (all rows), ``ano`` (all rows opened in [since, until]) and, over
    active rows, ``regime``, ``porte``, ``natureza``, ``cnae`` (digits),
    ``municipio``, ``regime_porte`` and ``faixa``.
    """
    act = is_active()
    regime = tax_regime()
    code = blank_to_null(digits_only("cnae_principal"))
    opened = ((F.col("data_abertura") >= F.lit(_dt.date(since, 1, 1)))
              & (F.col("data_abertura") <= F.lit(_dt.date(until, 12, 31))))

    def entry(panel: str, k1=None, k2=None, when: Column | None = None) -> Column:
        e = F.struct(F.lit(panel).alias("panel"),
                     (k1 if k1 is not None else F.lit(None)).cast("string").alias("k1"),
                     (k2 if k2 is not None else F.lit(None)).cast("string").alias("k2"))
        return e if when is None else F.when(when, e)

    entries = F.array(
        entry("total"),
        entry("ativas", when=act),
        entry("situacao", F.col("situacao")),
        entry("ano", F.year("data_abertura"), when=opened),
        entry("regime", regime, when=act),
        entry("porte", F.col("porte"), when=act),
        entry("natureza", F.col("natureza"), when=act & F.col("natureza").isNotNull()),
        entry("cnae", code, when=act & code.isNotNull()),
        entry("municipio", F.col("municipio_nome"), when=act & F.col("municipio_nome").isNotNull()),
        entry("regime_porte", regime, F.col("porte"), when=act),
        entry("faixa", capital_band(), when=act),
    )
    rows = registry.select(F.inline(F.filter(entries, lambda e: e.isNotNull())))
    return rows.groupBy("panel", "k1", "k2").agg(F.count("*").alias("n"))


def panel(counts: DataFrame, name: str) -> DataFrame:
    """The rows of one panel of :func:`panel_counts`."""
    return counts.where(F.col("panel") == name)


def debt_concentration(registry: DataFrame, debt: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How the federal debt of registry debtors spreads over debtor deciles.

    Debtors (digits-only ids of the registry with debt) are cut into ten bands by
    approximate deciles of their debt (a quantile sketch merged map-side, one
    row); each debtor is placed in its band by comparing with the nine bounds
    (a one-row broadcast), and the bands are counted. The debtors are written once
    and read for both steps. Columns: ``decil`` (1 =
    smallest debts), ``devedores``, ``divida``, ``participacao`` (share of all
    registry debt) and ``limite_superior`` (the band's largest debt).
    """
    spark, path = registry.sparkSession, new_output_dir(registry.sparkSession, "debtors")
    registry_debtors(registry, debt).select("key", "divida").write.parquet(path)
    debtors = spark.read.parquet(path)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    bounds = debtors.agg(F.percentile_approx(F.col("divida").cast("double"), qs, accuracy).alias("_b"))
    placed = debtors.withColumn("_one", F.lit(1)).join(
        F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one")
    band = F.lit(1) + F.aggregate(F.col("_b"), F.lit(0),
                                  lambda acc, b: acc + F.when(F.col("divida").cast("double") > b, 1).otherwise(0))
    per_band = placed.groupBy(band.cast("int").alias("decil")).agg(
        F.count("*").alias("devedores"), money_sum(F.col("divida")).alias("divida"),
        F.max("divida").alias("limite_superior"))
    out = per_band.withColumn("_total", F.sum("divida").over(Window.partitionBy()))
    share = F.when(F.col("_total") > 0, F.col("divida").cast("double") / F.col("_total").cast("double"))
    return out.select("decil", "devedores", "divida", share.alias("participacao"), "limite_superior")
