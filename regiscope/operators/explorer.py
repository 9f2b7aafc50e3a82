"""Explorer filters, sorting and paging.

Each control of the explorer becomes a ``Column`` predicate built from literals
(so '%', '_', quotes and backslashes in typed text are plain characters); the
set controls are ANDed into one ``where``, where a NULL comparison drops the row
just as false does, so only the negated three-state controls coalesce NULL.
Predicates on bare columns (status, regime, size, capital, opening date,
partners) reach the Parquet scan as pushed filters when the explorer table is
read from files. The sector control is a
semi-join with the chosen sections' divisions, a table of at most 100 rows.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions import digits_only, division_number, fold, id_key, is_present

ANY, WITH, WITHOUT = "any", "with", "without"
TRI_STATES = (ANY, WITH, WITHOUT)

ATTRIBUTE_COLUMNS = ("situacao", "regime_tributario", "porte", "matriz_filial", "natureza",
                     "municipio_nome")
REGISTER_FLAGS = ("flag_pgfn", "flag_comex", "flag_anvisa", "flag_pat", "flag_energia",
                  "flag_ceis", "flag_cnep")

# Columns of the explorer table a user can sort by.
DISPLAYED_COLUMNS = (
    "cnpj", "razao_social", "natureza", "matriz_filial", "situacao", "data_abertura",
    "cnae_principal", "porte", "capital_social", "municipio_nome", "telefone", "email",
    "qtd_socios", "regime_tributario", "flag_pgfn", "divida", "divida_previdenciario",
    "divida_nao_previdenciario", "divida_fgts", "qtd_inscricoes_uniao", "flag_ceis",
    "flag_cnep", "flag_energia", "flag_anvisa", "flag_comex", "flag_pat",
)


def _ascii_digits(text: str | None) -> str:
    return re.sub("[^0-9]", "", text or "")


# -- single predicates (None means: no filter) --------------------------------------

def name_predicate(text: str | None, col: str = "razao_social") -> Column | None:
    """Folded name contains folded text; NULL names never match; empty text: no filter."""
    if not text:
        return None
    return fold(F.col(col)).contains(fold(F.lit(text)))


def activity_prefix_predicate(prefix: str | None, col: str = "cnae_principal") -> Column | None:
    """The code's digits start with the prefix's digits; a prefix without digits: no filter."""
    needle = _ascii_digits(prefix)
    if not needle:
        return None
    return digits_only(F.col(col)).startswith(needle)


def attribute_predicate(values: Mapping[str, Iterable[str] | None]) -> Column | None:
    """Each set attribute's value is in its set, exactly as stored; NULL never matches."""
    preds = []
    for col, allowed in values.items():
        if col not in ATTRIBUTE_COLUMNS:
            raise ValueError(f"unknown attribute filter: {col}")
        allowed = list(allowed or [])
        if allowed:
            preds.append(F.col(col).isin(allowed))
    return _and(preds)


def partner_predicate(lo: int | None = None, hi: int | None = None,
                      col: str = "qtd_socios") -> Column | None:
    preds = []
    if lo is not None:
        preds.append(F.col(col) >= F.lit(lo))
    if hi is not None:
        preds.append(F.col(col) <= F.lit(hi))
    return _and(preds)


def _tri(state: str, present: Column) -> Column | None:
    if state not in TRI_STATES:
        raise ValueError(f"state must be one of {TRI_STATES}: {state!r}")
    if state == WITH:
        return present
    if state == WITHOUT:
        return ~present
    return None


def contact_predicate(email: str = ANY, telefone: str = ANY) -> Column | None:
    """'with' keeps values that are non-blank once trimmed; 'without' keeps the rest."""
    return _and([p for p in (_tri(email, is_present("email")), _tri(telefone, is_present("telefone")))
                 if p is not None])


def min_capital_predicate(amount, col: str = "capital_social") -> Column | None:
    """Capital at least ``amount`` as exact decimals; NULL capital never matches."""
    if amount is None:
        return None
    return F.col(col) >= F.lit(Decimal(str(amount)))


def opened_since_predicate(year: int | None, col: str = "data_abertura") -> Column | None:
    if year is None:
        return None
    return F.col(col) >= F.lit(_dt.date(int(year), 1, 1))


def debt_band_predicate(lo=None, hi=None, col: str = "divida") -> Column | None:
    """divida >= lo and, when hi is set, divida < hi."""
    preds = []
    if lo is not None:
        preds.append(F.col(col) >= F.lit(Decimal(str(lo))))
    if hi is not None:
        preds.append(F.col(col) < F.lit(Decimal(str(hi))))
    return _and(preds)


def id_predicate(text: str | None, col: str = "cnpj") -> Column | None:
    """The typed digits occur in the id once '.', '/' and '-' are removed."""
    needle = _ascii_digits(text)
    if not needle:
        return None
    return F.translate(F.col(col), "./-", "").contains(needle)


def register_predicate(states: Mapping[str, str]) -> Column | None:
    """Three-state filters on the register flags; NULL counts as without."""
    preds = []
    for flag, state in states.items():
        if flag not in REGISTER_FLAGS:
            raise ValueError(f"unknown register flag: {flag}")
        p = _tri(state, F.coalesce(F.col(flag), F.lit(False)))
        if p is not None:
            preds.append(p)
    return _and(preds)


def _and(preds: Sequence[Column]) -> Column | None:
    preds = [p for p in preds if p is not None]
    return reduce(lambda a, b: a & b, preds) if preds else None


def apply(df: DataFrame, pred: Column | None) -> DataFrame:
    return df if pred is None else df.where(pred)


# -- sector semi-join -----------------------------------------------------------

def sector_divisions(sectors: DataFrame, chosen: Iterable[str]) -> DataFrame:
    """Divisions (0-99) of the chosen sections: at most 100 rows."""
    picked = sectors.where(F.col("secao").isin(list(chosen)))
    lo = F.greatest(F.col("divisao_inicio"), F.lit(0))
    hi = F.least(F.col("divisao_fim"), F.lit(99))
    return (
        picked.where(lo <= hi)
        .select(F.explode(F.sequence(lo, hi)).alias("_divisao"))
        .distinct()
    )


def filter_sector(df: DataFrame, sectors: DataFrame, chosen: Iterable[str] | None,
                  col: str = "cnae_principal") -> DataFrame:
    """Rows whose two-digit division lies in a chosen section; empty choice: no filter."""
    chosen = list(chosen or [])
    if not chosen:
        return df
    divisions = F.broadcast(sector_divisions(sectors, chosen))
    return df.join(divisions, division_number(F.col(col)) == F.col("_divisao"), "left_semi")


# -- the query object ----------------------------------------------------------

@dataclass(frozen=True)
class ExplorerQuery:
    """One explorer query: the set filters, a sort column and direction, a page."""

    name: str | None = None
    sectors: tuple[str, ...] = ()
    activity_prefix: str | None = None
    attributes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    partners: tuple[int | None, int | None] = (None, None)
    email: str = ANY
    telefone: str = ANY
    min_capital: Decimal | int | None = None
    opened_since: int | None = None
    debt: tuple = (None, None)
    id_text: str | None = None
    registers: Mapping[str, str] = field(default_factory=dict)
    sort: str = "razao_social"
    ascending: bool = True
    page: int = 1
    size: int = 50

    def predicate(self) -> Column | None:
        """All set column filters ANDed; 'without' federal debt clears the debt band."""
        debt_lo, debt_hi = self.debt
        if self.registers.get("flag_pgfn") == WITHOUT:
            debt_lo, debt_hi = None, None
        return _and([
            name_predicate(self.name),
            activity_prefix_predicate(self.activity_prefix),
            attribute_predicate(self.attributes),
            partner_predicate(*self.partners),
            contact_predicate(self.email, self.telefone),
            min_capital_predicate(self.min_capital),
            opened_since_predicate(self.opened_since),
            debt_band_predicate(debt_lo, debt_hi),
            id_predicate(self.id_text),
            register_predicate(self.registers),
        ])


def explore(df: DataFrame, query: ExplorerQuery, sectors: DataFrame | None = None) -> DataFrame:
    """Rows of the explorer table that pass every set filter of ``query``."""
    out = apply(df, query.predicate())
    if query.sectors:
        if sectors is None:
            raise ValueError("a sector filter needs the sectors table")
        out = filter_sector(out, sectors, query.sectors)
    return out


def check_sort_column(col: str) -> str:
    if col not in DISPLAYED_COLUMNS:
        raise ValueError(f"cannot sort by {col!r}: not a displayed column")
    return col


def explorer_order(sort: str, ascending: bool, then: Sequence[str] = ()) -> list[Column]:
    """Sort column with NULLs last, then the digits-only id, the stored id and ``then``."""
    check_sort_column(sort)
    first = F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last()
    return [first, id_key("cnpj").asc_nulls_last(), F.col("cnpj").asc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in then]]


# -- one function per control, for direct use on an explorer table --------------------

def filter_name(df: DataFrame, text: str | None) -> DataFrame:
    return apply(df, name_predicate(text))


def filter_activity(df: DataFrame, prefix: str | None) -> DataFrame:
    return apply(df, activity_prefix_predicate(prefix))


def filter_attributes(df: DataFrame, **values: Iterable[str] | None) -> DataFrame:
    return apply(df, attribute_predicate(values))


def filter_partners(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return apply(df, partner_predicate(lo, hi))


def filter_contact(df: DataFrame, email: str = ANY, telefone: str = ANY) -> DataFrame:
    return apply(df, contact_predicate(email, telefone))


def filter_min_capital(df: DataFrame, amount) -> DataFrame:
    return apply(df, min_capital_predicate(amount))


def filter_opened_since(df: DataFrame, year: int | None) -> DataFrame:
    return apply(df, opened_since_predicate(year))


def filter_debt(df: DataFrame, lo=None, hi=None) -> DataFrame:
    return apply(df, debt_band_predicate(lo, hi))


def filter_id(df: DataFrame, text: str | None) -> DataFrame:
    return apply(df, id_predicate(text))


def filter_flags(df: DataFrame, states: Mapping[str, str]) -> DataFrame:
    return apply(df, register_predicate(states))


def filter_rd_tier(df: DataFrame, tiers: Iterable[str] | None) -> DataFrame:
    """Rows whose R&D tier is in ``tiers``; NULL never matches; empty: no filter."""
    tiers = list(tiers or [])
    return df.where(F.col("pd_nivel").isin(tiers)) if tiers else df


def sort_results(df: DataFrame, col: str = "razao_social", ascending: bool = True,
                 then: Sequence[str] = ()) -> DataFrame:
    """The rows in the explorer order for ``col`` (a displayed column)."""
    return df.orderBy(*explorer_order(col, ascending, then))


def page_results(df: DataFrame, page: int = 1, size: int = 50, col: str = "razao_social",
                 ascending: bool = True, then: Sequence[str] = ()) -> DataFrame:
    """One page of rows in the explorer order, with a 1-based ``pos``."""
    from regiscope.operators.ranking import top_k

    return top_k(df, explorer_order(col, ascending, then), size, offset=(page - 1) * size)
