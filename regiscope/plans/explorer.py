"""Explorer jobs: the explorer's wide table and the queries answered over it.

The explorer table is the registry with the inferred regime, each id's federal
debt rollup and one flag per public register. It is built by one per-key
aggregation of the debt register and the downloaded lists, joined once to the
registry; written as Parquet it lets the filters be pushed into the scan.
The filter jobs take the explorer table as input and keep repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiscope import config
from regiscope.functions import id_key, tax_regime
from regiscope.operators import explorer as X
from regiscope.operators.facts import CARRIED, attach_facts, fact_count, fact_flag, fact_money, key_facts
from regiscope.operators.ranking import number_rows, top_k
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q
from regiscope.sources import Tables, new_output_dir, write_csv, write_parquet

EXPLORER_COLUMNS = (
    "cnpj", "razao_social", "natureza", "matriz_filial", "situacao", "data_abertura",
    "cnae_principal", "porte", "capital_social", "municipio_nome", "telefone", "email",
    "qtd_socios",
)
REGISTER_FLAG_COLUMNS = tuple(f"flag_{s}" for s in config.REGISTER_SOURCES)


def explorer_rows(registry: DataFrame, debt: DataFrame, id_lists: DataFrame) -> DataFrame:
    """The explorer table as a lazy plan; one row per registry row."""
    flags = {f"flag_{s}": [s] for s in config.REGISTER_SOURCES}
    facts = key_facts(debt=debt, id_lists=id_lists, flags=flags)
    keyed = registry.select(*EXPLORER_COLUMNS, "opcao_mei", "opcao_simples",
                            id_key("cnpj").alias("_key"), *(c for c in registry.columns if c == CARRIED))
    joined = attach_facts(keyed, facts, "_key")
    return joined.select(
        *EXPLORER_COLUMNS,
        tax_regime().alias("regime_tributario"),
        fact_flag("tem_divida").alias("flag_pgfn"),
        fact_money("divida").alias("divida"),
        fact_money("divida_previdenciario").alias("divida_previdenciario"),
        fact_money("divida_nao_previdenciario").alias("divida_nao_previdenciario"),
        fact_money("divida_fgts").alias("divida_fgts"),
        fact_count("qtd_inscricoes").alias("qtd_inscricoes_uniao"),
        *[fact_flag(c).alias(c) for c in REGISTER_FLAG_COLUMNS],
    )


def explorer_table(t: Tables) -> DataFrame:
    return explorer_rows(t.establishments, t.debt_records,
                         inputs.id_lists(t, config.REGISTER_SOURCES))


def build_explorer_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the explorer table, write it as Parquet and return the written table."""
    table = explorer_table(inputs.tables(spark, base_dir))
    path = out_dir or new_output_dir(spark, "explorer_table")
    write_parquet(table, path)
    return spark.read.parquet(path)


def _explorer(spark: SparkSession, base_dir: str) -> DataFrame:
    return explorer_table(inputs.tables(spark, base_dir))


# -- single-control queries (defaults are an example query) -----------------------------

def name_search(spark: SparkSession, base_dir: str, text: str = "industria") -> DataFrame:
    """Legal-name substring search ignoring case and accents."""
    return X.apply(_explorer(spark, base_dir), X.name_predicate(text)).select("cnpj", "razao_social")


def sector_filter(spark: SparkSession, base_dir: str, sections=("C",)) -> DataFrame:
    """Rows whose activity division lies in one of the chosen economic sections."""
    t = inputs.tables(spark, base_dir)
    return X.filter_sector(explorer_table(t), t.sectors, sections).select("cnpj", "cnae_principal")


def activity_prefix_filter(spark: SparkSession, base_dir: str, prefix: str = "62") -> DataFrame:
    """Rows whose activity code, as digits, starts with the prefix's digits."""
    return X.apply(_explorer(spark, base_dir), X.activity_prefix_predicate(prefix)) \
            .select("cnpj", "cnae_principal")


DEFAULT_ATTRIBUTES = {
    "situacao": ("Ativa",),
    "regime_tributario": ("Normal (Presumido/Real)",),
    "porte": ("Demais", "Empresa de Pequeno Porte (EPP)"),
    "matriz_filial": ("Matriz",),
}


def attribute_filter(spark: SparkSession, base_dir: str, values=None) -> DataFrame:
    """Equality filters on status, regime, size, head office or branch, nature, city."""
    values = DEFAULT_ATTRIBUTES if values is None else values
    return X.apply(_explorer(spark, base_dir), X.attribute_predicate(values)).select(
        "cnpj", "situacao", "regime_tributario", "porte", "matriz_filial")


def partner_range_filter(spark: SparkSession, base_dir: str, lo: int | None = 2,
                         hi: int | None = 5) -> DataFrame:
    """Rows whose number of partners lies in [lo, hi]."""
    return X.apply(_explorer(spark, base_dir), X.partner_predicate(lo, hi)).select("cnpj", "qtd_socios")


def contact_filter(spark: SparkSession, base_dir: str, email: str = X.WITH,
                   telefone: str = X.WITHOUT) -> DataFrame:
    """Rows with or without an e-mail and a phone; blank values count as absent."""
    return X.apply(_explorer(spark, base_dir), X.contact_predicate(email, telefone)).select(
        "cnpj", "email", "telefone")


def min_capital_filter(spark: SparkSession, base_dir: str, amount=100000) -> DataFrame:
    """Rows with share capital of at least ``amount``."""
    return X.apply(_explorer(spark, base_dir), X.min_capital_predicate(amount)).select(
        "cnpj", "capital_social")


def opened_since_filter(spark: SparkSession, base_dir: str, year: int | None = 2015) -> DataFrame:
    """Rows opened on or after 1 January of ``year``."""
    return X.apply(_explorer(spark, base_dir), X.opened_since_predicate(year)).select(
        "cnpj", "data_abertura")


def debt_band_filter(spark: SparkSession, base_dir: str, lo=100000, hi=1000000) -> DataFrame:
    """Rows whose federal debt is at least ``lo`` and, if set, below ``hi``."""
    return X.apply(_explorer(spark, base_dir), X.debt_band_predicate(lo, hi)).select("cnpj", "divida")


def id_search(spark: SparkSession, base_dir: str, text: str = "043/0001") -> DataFrame:
    """Rows whose unpunctuated id contains the typed digits."""
    return X.apply(_explorer(spark, base_dir), X.id_predicate(text)).select("cnpj")


DEFAULT_REGISTER_STATES = {"flag_comex": X.WITH, "flag_ceis": X.WITHOUT}


def register_flag_filter(spark: SparkSession, base_dir: str, states=None) -> DataFrame:
    """Three-state filters (any, with, without) on the seven register flags."""
    states = DEFAULT_REGISTER_STATES if states is None else states
    return X.apply(_explorer(spark, base_dir), X.register_predicate(states)).select(
        "cnpj", "flag_comex", "flag_ceis")


# -- sorting, paging, combined queries and export ------------------------------------

def sorted_page(spark: SparkSession, base_dir: str, sort: str = "capital_social",
                ascending: bool = False, page: int = 3, size: int = 50) -> DataFrame:
    """One stable page of the explorer table sorted by a displayed column."""
    X.check_sort_column(sort)
    table = _explorer(spark, base_dir)
    order = X.explorer_order(sort, ascending, ["razao_social"])
    cut = top_k(table, order, size, offset=(page - 1) * size)
    return cut.select("pos", "cnpj", "razao_social", "capital_social")


SEARCH_COLUMNS = ("cnpj", "razao_social", "situacao", "municipio_nome", "regime_tributario",
                  "capital_social", "divida")
EXPORT_COLUMNS = SEARCH_COLUMNS + ("telefone", "email")

EXAMPLE_QUERY = X.ExplorerQuery(
    name="industria",
    attributes={"situacao": ("Ativa",), "regime_tributario": ("Normal (Presumido/Real)",)},
    min_capital=100000,
    registers={"flag_pgfn": X.WITHOUT},
    debt=(100000, None),
    sort="razao_social",
    ascending=True,
    page=1,
    size=50,
)


def search(table: DataFrame, query: X.ExplorerQuery, sectors: DataFrame | None = None,
           columns=SEARCH_COLUMNS) -> DataFrame:
    """One page of an explorer query over an explorer table."""
    rows = X.explore(table, query, sectors)
    then = [c for c in columns if c not in ("cnpj", query.sort)]
    order = X.explorer_order(query.sort, query.ascending, then)
    cut = top_k(rows, order, query.size, offset=(query.page - 1) * query.size)
    return cut.select("pos", *columns)


def explorer_search(spark: SparkSession, base_dir: str, query: X.ExplorerQuery = EXAMPLE_QUERY) -> DataFrame:
    """AND the set filters, sort by the chosen column and return one page."""
    t = inputs.tables(spark, base_dir)
    return search(explorer_table(t), query, t.sectors if query.sectors else None)


def export_filtered_csv(spark: SparkSession, base_dir: str,
                        query: X.ExplorerQuery = EXAMPLE_QUERY,
                        out_dir: str | None = None) -> DataFrame:
    """Every row of an explorer query, numbered in the query's order, written as CSV."""
    t = inputs.tables(spark, base_dir)
    rows = X.explore(explorer_table(t), query, t.sectors if query.sectors else None)
    then = [c for c in EXPORT_COLUMNS if c not in ("cnpj", query.sort)]
    order = X.explorer_order(query.sort, query.ascending, then)
    numbered = number_rows(rows.select(*EXPORT_COLUMNS), order).select("pos", *EXPORT_COLUMNS)
    path = out_dir or new_output_dir(spark, "export_filtered_csv")
    write_csv(numbered, path)
    return numbered


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

_EXPLORER_SELECT = (
    "cnpj, razao_social, natureza, matriz_filial, situacao, data_abertura, cnae_principal, porte, "
    "capital_social, municipio_nome, telefone, email, qtd_socios, regime_tributario, flag_pgfn, "
    "divida, divida_previdenciario, divida_nao_previdenciario, divida_fgts, qtd_inscricoes_uniao, "
    "flag_ceis, flag_cnep, flag_energia, flag_anvisa, flag_comex, flag_pat"
)


def _over_explorer(body: str) -> str:
    return Q.with_ctes(Q.EXPLORER_CTE, body)


BUILD_EXPLORER_TABLE_SQL = _over_explorer(f"SELECT {_EXPLORER_SELECT} FROM explorer")

NAME_SEARCH_SQL = _over_explorer(f"""
SELECT cnpj, razao_social FROM explorer WHERE contains({Q.fold('razao_social')}, 'industria')""")

SECTOR_FILTER_SQL = _over_explorer("""
SELECT cnpj, cnae_principal FROM explorer
WHERE regexp_matches(substr(cnae_principal, 1, 2), '^[0-9]{2}$')
  AND EXISTS (SELECT 1 FROM sectors s WHERE s.secao IN ('C')
              AND CAST(substr(cnae_principal, 1, 2) AS INTEGER) BETWEEN s.divisao_inicio AND s.divisao_fim)""")

ACTIVITY_PREFIX_FILTER_SQL = _over_explorer(f"""
SELECT cnpj, cnae_principal FROM explorer WHERE starts_with({Q.key('cnae_principal')}, '62')""")

ATTRIBUTE_FILTER_SQL = _over_explorer("""
SELECT cnpj, situacao, regime_tributario, porte, matriz_filial FROM explorer
WHERE situacao IN ('Ativa') AND regime_tributario IN ('Normal (Presumido/Real)')
  AND porte IN ('Demais', 'Empresa de Pequeno Porte (EPP)') AND matriz_filial IN ('Matriz')""")

PARTNER_RANGE_FILTER_SQL = _over_explorer("""
SELECT cnpj, qtd_socios FROM explorer WHERE qtd_socios >= 2 AND qtd_socios <= 5""")

CONTACT_FILTER_SQL = _over_explorer(f"""
SELECT cnpj, email, telefone FROM explorer
WHERE coalesce({Q.trim_ws('email')}, '') <> '' AND coalesce({Q.trim_ws('telefone')}, '') = ''""")

MIN_CAPITAL_FILTER_SQL = _over_explorer("""
SELECT cnpj, capital_social FROM explorer WHERE capital_social >= 100000""")

OPENED_SINCE_FILTER_SQL = _over_explorer("""
SELECT cnpj, data_abertura FROM explorer WHERE data_abertura >= DATE '2015-01-01'""")

DEBT_BAND_FILTER_SQL = _over_explorer("""
SELECT cnpj, divida FROM explorer WHERE divida >= 100000 AND divida < 1000000""")

ID_SEARCH_SQL = _over_explorer("""
SELECT cnpj FROM explorer WHERE contains(replace(replace(replace(cnpj, '.', ''), '/', ''), '-', ''), '0430001')""")

REGISTER_FLAG_FILTER_SQL = _over_explorer("""
SELECT cnpj, flag_comex, flag_ceis FROM explorer WHERE flag_comex AND NOT flag_ceis""")

SORTED_PAGE_SQL = _over_explorer(f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY capital_social DESC NULLS LAST, {Q.key()} ASC, cnpj ASC,
                            razao_social ASC NULLS LAST)::INTEGER AS pos,
         cnpj, razao_social, capital_social
  FROM explorer) WHERE pos BETWEEN 101 AND 150""")

_SEARCH_WHERE = f"""contains({Q.fold('razao_social')}, 'industria') AND situacao IN ('Ativa')
  AND regime_tributario IN ('Normal (Presumido/Real)') AND capital_social >= 100000 AND NOT flag_pgfn"""

_SEARCH_ORDER = (f"razao_social ASC NULLS LAST, {Q.key()} ASC, cnpj ASC, situacao ASC NULLS LAST, "
                 "municipio_nome ASC NULLS LAST, regime_tributario ASC NULLS LAST, "
                 "capital_social ASC NULLS LAST, divida ASC NULLS LAST")

EXPLORER_SEARCH_SQL = _over_explorer(f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_SEARCH_ORDER})::INTEGER AS pos,
         cnpj, razao_social, situacao, municipio_nome, regime_tributario, capital_social, divida
  FROM explorer WHERE {_SEARCH_WHERE}) WHERE pos <= 50""")

EXPORT_FILTERED_CSV_SQL = _over_explorer(f"""
SELECT row_number() OVER (ORDER BY {_SEARCH_ORDER}, telefone ASC NULLS LAST, email ASC NULLS LAST)::INTEGER AS pos,
       cnpj, razao_social, situacao, municipio_nome, regime_tributario, capital_social, divida,
       telefone, email
FROM explorer WHERE {_SEARCH_WHERE}""")
