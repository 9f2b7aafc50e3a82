"""All that is known about each company, in one nested record for the detail view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.functions import id_key, id_root
from regiscope.plans import inputs
from regiscope.plans import sql_parts as Q

_PARTS = {
    "estabelecimentos": ("cnpj", "razao_social", "situacao", "cnae_principal", "municipio_nome", "telefone", "email"),
    "dividas": ("numero_inscricao", "cnpj", "tipo", "situacao_inscricao", "valor", "data_inscricao"),
    "listas": ("fonte", "cnpj"),
    "receitas": ("cnpj", "ano", "fonte", "receita_bruta"),
}


def gathered(rows: DataFrame, name: str) -> DataFrame:
    """Per company (``raiz``), the different rows as the sorted array ``name``.

    Repeats go before rows meet by company, so a company's record is as large as what is known about it, no larger.
    """
    columns = _PARTS[name]
    once = rows.select(*(id_key("cnpj").alias(c) if c == "cnpj" else F.col(c) for c in columns)).distinct()
    keyed = once.withColumn("raiz", id_root(F.col("cnpj"))).where("raiz is not null")
    return keyed.groupBy("raiz").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))


def company_dossiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's establishments with contacts, debts, list entries and reported revenues; nothing known is an empty array."""
    t = inputs.tables(spark, base_dir)
    found = gathered(t.establishments, "estabelecimentos")
    for name, rows in (("dividas", t.debt_records), ("listas", inputs.id_lists(t)), ("receitas", t.revenue_reports)):
        found = found.join(gathered(rows, name), "raiz", "left").withColumn(name, F.coalesce(name, F.array()))
    return found


# -- SQL stating the results (DuckDB, over the input tables as views) -------------------

def _gathered_sql(name: str, table: str) -> str:
    columns = _PARTS[name]
    once = ", ".join(f"{Q.key()} AS cnpj" if c == "cnpj" else c for c in columns)
    fields, order = ", ".join(f"{c} := {c}" for c in columns), ", ".join(f"{c} NULLS FIRST" for c in columns)
    return f"""{name} AS (
  SELECT substr(cnpj, 1, 8) AS raiz, list(struct_pack({fields}) ORDER BY {order}) AS {name}
  FROM (SELECT DISTINCT {once} FROM {table}) WHERE length(cnpj) = 14 GROUP BY 1
)"""


COMPANY_DOSSIERS_SQL = Q.with_ctes(",\n".join((
    Q.LISTS_CTE, _gathered_sql("estabelecimentos", "establishments"), _gathered_sql("dividas", "debt_records"),
    _gathered_sql("listas", "list_ids"), _gathered_sql("receitas", "revenue_reports"))), """
SELECT raiz, estabelecimentos, coalesce(dividas, []) AS dividas, coalesce(listas, []) AS listas, coalesce(receitas, []) AS receitas
FROM estabelecimentos LEFT JOIN dividas USING (raiz) LEFT JOIN listas USING (raiz) LEFT JOIN receitas USING (raiz)""")
