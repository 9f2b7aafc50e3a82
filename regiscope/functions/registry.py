"""Column expressions over registry attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions.util import as_col


def tax_regime(mei="opcao_mei", simples="opcao_simples") -> Column:
    """Regime by exclusion: MEI wins over Simples; NULL options count as not opted in."""
    return (
        F.when(F.coalesce(as_col(mei), F.lit(False)), F.lit(config.REGIME_MEI))
        .when(F.coalesce(as_col(simples), F.lit(False)), F.lit(config.REGIME_SIMPLES))
        .otherwise(F.lit(config.REGIME_NORMAL))
    )


def is_active(status="situacao") -> Column:
    """Exactly 'Ativa'; NULL is not active."""
    return F.coalesce(as_col(status) == config.ACTIVE, F.lit(False))


def flag(c) -> Column:
    """A boolean with NULL read as false."""
    return F.coalesce(as_col(c), F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where a condition holds; 0 on empty input, never NULL."""
    return F.count(F.when(cond, F.lit(1)))


def capital_band(capital="capital_social") -> Column:
    """The overview band of a share capital, upper bound inclusive, NULL in the first."""
    cap = as_col(capital)
    expr = None
    for label, upper in config.CAPITAL_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
            break
        cond = cap <= F.lit(upper)
        if expr is None:
            cond = cap.isNull() | cond
            expr = F.when(cond, F.lit(label))
        else:
            expr = expr.when(cond, F.lit(label))
    return expr
