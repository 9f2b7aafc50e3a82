"""Labels, weights and thresholds shared by the jobs.

The values below are the domain's own constants: status and regime labels of the
registry, the incentive score weights, the real-profit revenue threshold, the
capital bands of the overview and the labels of the crossed registers.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

# Registration status labels, as the registry writes them.
ACTIVE = "Ativa"
# Status of an establishment that has been closed; its status date is the closing date.
CLOSED = "Baixada"
STATUSES = ("Ativa", "Baixada", "Inapta", "Suspensa", "Nula")

# Inferred tax regimes.
REGIME_MEI = "MEI"
REGIME_SIMPLES = "Simples Nacional"
REGIME_NORMAL = "Normal (Presumido/Real)"

# Size class that earns the size points and signals real profit.
SIZE_LARGE = "Demais"

# R&D tiers.
TIER_HIGH = "Alta"
TIER_MEDIUM = "Media"

# Debt types of the federal register and the statuses that do not block.
DEBT_SOCIAL_SECURITY = "PREVIDENCIARIO"
DEBT_OTHER = "NAO PREVIDENCIARIO"
DEBT_FGTS = "FGTS"
NON_BLOCKING_DEBT_STATUSES = ("suspenso", "garantido")

# List sources: the incentive beneficiaries, the innovation signals and the
# six public registers crossed into the explorer table.
BENEFICIARY_SOURCE = "mcti"
INNOVATION_SOURCES = ("inpi", "finep", "bndes", "embrapii")
REGISTER_SOURCES = ("ceis", "cnep", "energia", "anvisa", "comex", "pat")

# Header names (folded) of the name column in innovation files.
NAME_COLUMNS = ("depositante", "proponente", "cliente", "empresa")

# Overview labels of the seven crossed registers, by explorer flag column.
REGISTER_LABELS = (
    ("Divida Ativa Uniao (PGFN)", "flag_pgfn"),
    ("CEIS (inidoneas)", "flag_ceis"),
    ("CNEP (anticorrupcao)", "flag_cnep"),
    ("Setor eletrico", "flag_energia"),
    ("ANVISA (AFE)", "flag_anvisa"),
    ("Comercio exterior (RADAR)", "flag_comex"),
    ("Beneficiaria PAT", "flag_pat"),
)

# Share-capital bands of the overview: label and inclusive upper bound
# (None for the open top band).
CAPITAL_BANDS = (
    ("Ate 10 mil", Decimal("10000")),
    ("10 mil - 100 mil", Decimal("100000")),
    ("100 mil - 1 mi", Decimal("1000000")),
    ("1 mi - 10 mi", Decimal("10000000")),
    ("Acima de 10 mi", None),
)

# Gross revenue above which a company must report under real profit (reais).
REAL_PROFIT_REVENUE = Decimal("78000000")
HIGH_CAPITAL = Decimal("1000000")

# Financial economic section.
FINANCIAL_SECTION = "K"

# Snapshot date of the registry; used as the default as-of date.
SNAPSHOT_DATE = _dt.date(2026, 5, 31)
FIRST_OVERVIEW_YEAR = 1990


@dataclass(frozen=True)
class ScoreWeights:
    """Points of the incentive fit score (they add up to 100)."""

    normal_regime: int = 40
    high_tier: int = 25
    medium_tier: int = 15
    innovator: int = 20
    large: int = 15
    debt_penalty: int = 10
    large_capital: Decimal = HIGH_CAPITAL


DEFAULT_WEIGHTS = ScoreWeights()

# Columns the enrichment reads from the registry.
ENRICH_REQUIRED = (
    "cnpj", "situacao", "cnae_principal", "porte", "capital_social", "opcao_mei", "opcao_simples",
)

# Columns the enrichment appends (dropped first when already present).
ENRICH_DERIVED = (
    "regime_tributario", "flag_pgfn", "pd_nivel", "flag_beneficiaria", "flag_inova",
    "score_incentivo",
)
