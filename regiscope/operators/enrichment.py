"""Enrichment of the registry: R&D tier, list flags and the incentive fit score.

``enrich`` keeps every registry row and column and appends six: the inferred tax
regime, the federal-debt flag, the R&D tier, the beneficiary and innovator flags
and the fit score. Derived columns already present are replaced, so running it on
its own output changes nothing.

Plan: the rules become two lookups unique per prefix; Spark broadcasts them
after its own size check (the planner's estimate, then AQE's measured size) and
joins them map-side. Debt presence and list membership come from one per-key
aggregation joined once; the registry is shuffled once on its key and no row is
ever multiplied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope import config
from regiscope.config import DEFAULT_WEIGHTS, ScoreWeights
from regiscope.functions import id_key, tax_regime
from regiscope.operators.facts import CARRIED, attach_facts, fact_flag, key_facts
from regiscope.sources.rules import tier_lookups
from regiscope.sources.tables import require_columns

_KEY = "_key"


def classify_activity(df: DataFrame, clean_rules: DataFrame, code: str = "cnae_principal",
                      out: str = "pd_nivel") -> DataFrame:
    """Append the R&D tier of ``code``.

    'Alta' when the code's first 4 characters are an Alta class or its first 2 an
    Alta division; else 'Media' when its first 2 are a Media division; else NULL,
    also for NULL or empty codes.
    """
    classes, divisions = tier_lookups(clean_rules)
    classes = classes.withColumn("_is_high_class", F.lit(True))
    with_prefix = df.withColumn("_p4", F.substring(F.col(code), 1, 4)) \
                    .withColumn("_p2", F.substring(F.col(code), 1, 2))
    joined = (
        with_prefix
        .join(classes, F.col("_p4") == F.col("class_prefix"), "left")
        .join(divisions, F.col("_p2") == F.col("division_prefix"), "left")
    )
    tier = (
        F.when(F.coalesce(F.col("_is_high_class"), F.lit(False)), F.lit(config.TIER_HIGH))
        .otherwise(F.col("division_tier"))
    )
    return joined.withColumn(out, tier).drop(
        "_p4", "_p2", "class_prefix", "_is_high_class", "division_prefix", "division_tier")


def score_points(regime: Column, tier: Column, innovator: Column, porte: Column,
                 capital: Column, debtor: Column, weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """Sum of the score terms; a NULL input earns nothing."""
    large = (porte == config.SIZE_LARGE) | (capital >= F.lit(weights.large_capital))
    return (
        F.when(regime == config.REGIME_NORMAL, weights.normal_regime).otherwise(0)
        + F.when(tier == config.TIER_HIGH, weights.high_tier)
        .when(tier == config.TIER_MEDIUM, weights.medium_tier).otherwise(0)
        + F.when(innovator, weights.innovator).otherwise(0)
        + F.when(large, weights.large).otherwise(0)
        - F.when(debtor, weights.debt_penalty).otherwise(0)
    )


def incentive_score(beneficiary: Column, points: Column) -> Column:
    """NULL for current beneficiaries, otherwise the points floored at 0."""
    return F.when(~beneficiary, F.greatest(F.lit(0), points)).cast("int")


def enrich(
    registry: DataFrame,
    clean_rules: DataFrame,
    id_lists: DataFrame | None = None,
    debt: DataFrame | None = None,
    beneficiary_sources: Iterable[str] = (config.BENEFICIARY_SOURCE,),
    innovation_sources: Iterable[str] = config.INNOVATION_SOURCES,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    facts: DataFrame | None = None,
    keep_facts: Iterable[str] = (),
) -> DataFrame:
    """The enrichment job as one lazy plan (see the module docstring).

    ``id_lists`` holds ``fonte, cnpj`` rows of valid ids; a source without rows, or
    an empty ``beneficiary_sources``/``innovation_sources``, makes its flag false.
    ``debt`` is the federal debt register; without it ``flag_pgfn`` is false.
    ``facts`` may replace both with precomputed per-key facts (``tem_divida``,
    ``flag_beneficiaria``, ``flag_inova``, see :func:`enrichment_facts`);
    ``keep_facts`` names further fact columns to carry into the output, so a job
    needing more per-id facts still joins the registry only once.
    """
    base = registry.drop(*[c for c in config.ENRICH_DERIVED if c in registry.columns])
    require_columns(base, config.ENRICH_REQUIRED, "registry")
    columns = [c for c in base.columns if c != CARRIED]
    keyed = base.withColumn(_KEY, id_key("cnpj"))

    if facts is None and (id_lists is not None or debt is not None):
        facts = enrichment_facts(id_lists, debt, beneficiary_sources, innovation_sources)
    if facts is None:
        joined = keyed.withColumn("tem_divida", F.lit(False)) \
                      .withColumn("flag_beneficiaria", F.lit(False)) \
                      .withColumn("flag_inova", F.lit(False))
    else:
        joined = attach_facts(keyed, facts, _KEY)
        for name in ("tem_divida", "flag_beneficiaria", "flag_inova"):
            if name not in joined.columns:
                joined = joined.withColumn(name, F.lit(False))

    tiered = classify_activity(joined, clean_rules)
    regime = tax_regime()
    out = (
        tiered
        .withColumn("regime_tributario", regime)
        .withColumn("flag_pgfn", fact_flag("tem_divida"))
        .withColumn("flag_beneficiaria", fact_flag("flag_beneficiaria"))
        .withColumn("flag_inova", fact_flag("flag_inova"))
    )
    points = score_points(F.col("regime_tributario"), F.col("pd_nivel"), F.col("flag_inova"),
                          F.col("porte"), F.col("capital_social"), F.col("flag_pgfn"), weights)
    out = out.withColumn("score_incentivo", incentive_score(F.col("flag_beneficiaria"), points))
    return out.select(*columns, *config.ENRICH_DERIVED, *keep_facts)


def enrichment_facts(
    id_lists: DataFrame | None,
    debt: DataFrame | None,
    beneficiary_sources: Iterable[str] = (config.BENEFICIARY_SOURCE,),
    innovation_sources: Iterable[str] = config.INNOVATION_SOURCES,
) -> DataFrame:
    """Per-key ``tem_divida``, ``flag_beneficiaria`` and ``flag_inova`` in one aggregation."""
    flags = {"flag_beneficiaria": list(beneficiary_sources), "flag_inova": list(innovation_sources)}
    return key_facts(debt=debt, id_lists=id_lists, flags=flags if id_lists is not None else {},
                     debt_detail=False)


def is_potential(status: str = "situacao", regime: str = "regime_tributario",
                 tier: str = "pd_nivel", beneficiary: str = "flag_beneficiaria") -> Column:
    """Potential non-user: active, normal regime, has an R&D tier, not a beneficiary."""
    return (
        F.coalesce(F.col(status) == config.ACTIVE, F.lit(False))
        & F.coalesce(F.col(regime) == config.REGIME_NORMAL, F.lit(False))
        & F.col(tier).isNotNull()
        & ~F.coalesce(F.col(beneficiary), F.lit(False))
    )
