"""Shared pieces of the DuckDB SQL that states the result of the jobs.

The SQL runs over the input tables registered as views under their names. It is
written independently of the Spark plans, from the definitions of the results,
and the tests compare both.
"""

from __future__ import annotations


def key(col: str = "cnpj") -> str:
    """Digits-only id."""
    return f"regexp_replace({col}, '[^0-9]', '', 'g')"


def fold(col: str) -> str:
    """Lower case without accents."""
    return f"lower(strip_accents({col}))"


def trim_ws(col: str) -> str:
    return f"regexp_replace({col}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"


def fold_name(col: str) -> str:
    """Folded, white space runs made one space, trimmed."""
    return trim_ws(f"regexp_replace({fold(col)}, '[\\s\\x{{00A0}}]+', ' ', 'g')")


REGIME = (
    "CASE WHEN coalesce(opcao_mei, false) THEN 'MEI' "
    "WHEN coalesce(opcao_simples, false) THEN 'Simples Nacional' "
    "ELSE 'Normal (Presumido/Real)' END"
)

BLOCKING = (
    f"coalesce({trim_ws(fold('situacao_inscricao'))} NOT IN ('suspenso', 'garantido'), true)"
)

# Cleaned rules: rules_clean(nivel, tipo, codigo).
RULES_CTE = f"""
rules_folded AS (
  SELECT DISTINCT {trim_ws(fold("coalesce(nivel, '')"))} AS nivel,
         {trim_ws(fold("coalesce(tipo, '')"))} AS tipo,
         {trim_ws("coalesce(codigo, '')")} AS codigo
  FROM activity_rules
),
rules_clean AS (
  SELECT * FROM rules_folded
  WHERE codigo <> '' AND ((nivel = 'alta' AND tipo IN ('divisao', 'classe'))
                          OR (nivel = 'media' AND tipo = 'divisao'))
)"""


def tier(code: str = "cnae_principal") -> str:
    return (
        f"CASE WHEN substr({code}, 1, 4) IN (SELECT codigo FROM rules_clean WHERE nivel = 'alta' AND tipo = 'classe') "
        f"OR substr({code}, 1, 2) IN (SELECT codigo FROM rules_clean WHERE nivel = 'alta' AND tipo = 'divisao') "
        f"THEN 'Alta' "
        f"WHEN substr({code}, 1, 2) IN (SELECT codigo FROM rules_clean WHERE nivel = 'media' AND tipo = 'divisao') "
        f"THEN 'Media' END"
    )


def _split(text: str, sep: str) -> str:
    pattern_semi = '((?:"(?:[^"]|"")*"|[^;"])*);'
    pattern_comma = '((?:"(?:[^"]|"")*"|[^,"])*),'
    raw = (f"CASE WHEN {sep} = ';' THEN regexp_extract_all({text} || ';', '{pattern_semi}', 1) "
           f"ELSE regexp_extract_all({text} || ',', '{pattern_comma}', 1) END")
    return ("list_transform(" + raw + ", lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') "
            "AND ends_with(f, '\"') THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")


# Parsed list files: list_layout(arquivo, fonte, sep, n_campos, pos_id, pos_nome),
# list_kept(arquivo, fonte, linha, id_campo, nome_campo) and list_ids(fonte, cnpj).
LISTS_CTE = f"""
list_header AS (
  SELECT arquivo, fonte, regexp_replace(texto, '^' || chr(65279), '') AS h
  FROM list_lines WHERE linha = 0
),
list_header_sep AS (
  SELECT arquivo, fonte, h, CASE WHEN contains(h, ';') THEN ';' ELSE ',' END AS sep FROM list_header
),
list_layout AS (
  SELECT arquivo, fonte, sep, len(campos) AS n_campos,
         coalesce(list_position(list_transform(campos, lambda x: contains({fold('x')}, 'cnpj')), true), 0) AS pos_id,
         coalesce(list_position(list_transform(campos, lambda x: {fold_name('x')} IN ('depositante', 'proponente', 'cliente', 'empresa')), true), 0) AS pos_nome
  FROM (SELECT arquivo, fonte, sep, {_split('h', 'sep')} AS campos FROM list_header_sep)
),
list_fields AS (
  SELECT l.arquivo, y.fonte, l.linha, y.n_campos, y.pos_id, y.pos_nome,
         {_split('l.texto', 'y.sep')} AS campos
  FROM list_lines l JOIN list_layout y ON l.arquivo = y.arquivo
  WHERE l.linha > 0
),
list_kept AS (
  SELECT arquivo, fonte, linha,
         CASE WHEN pos_id > 0 THEN coalesce(campos[pos_id], '') END AS id_campo,
         CASE WHEN pos_nome > 0 THEN coalesce(campos[pos_nome], '') END AS nome_campo
  FROM list_fields WHERE len(campos) <= n_campos
),
list_ids AS (
  SELECT DISTINCT fonte, {key('id_campo')} AS cnpj FROM list_kept
  WHERE length({key('id_campo')}) = 14
)"""

INNOVATION_IN = "('inpi', 'finep', 'bndes', 'embrapii')"

# debt_once(key, numero_inscricao, tipo, valor, bloqueante): each inscription once.
DEBT_CTE = f"""
debt_once AS (
  SELECT {key()} AS key, numero_inscricao, any_value(tipo) AS tipo,
         CAST(any_value(valor) AS DECIMAL(18,2)) AS valor, bool_or({BLOCKING}) AS bloqueante
  FROM debt_records GROUP BY ALL
),
debt_by_key AS (
  SELECT key,
         CAST(sum(valor) AS DECIMAL(18,2)) AS divida,
         CAST(coalesce(sum(valor) FILTER (WHERE tipo = 'PREVIDENCIARIO'), 0) AS DECIMAL(18,2)) AS previdenciario,
         CAST(coalesce(sum(valor) FILTER (WHERE tipo = 'NAO PREVIDENCIARIO'), 0) AS DECIMAL(18,2)) AS nao_previdenciario,
         CAST(coalesce(sum(valor) FILTER (WHERE tipo = 'FGTS'), 0) AS DECIMAL(18,2)) AS fgts,
         count(*) AS qtd_inscricoes,
         count(*) FILTER (WHERE bloqueante) AS qtd_bloqueantes
  FROM debt_once GROUP BY key
)"""

# enriched: the registry with its derived columns, without the score.
ENRICHED_CTE = f"""
{RULES_CTE},
{LISTS_CTE},
debt_keys AS (SELECT DISTINCT {key()} AS key FROM debt_records),
enriched_base AS (
  SELECT e.*, {key('e.cnpj')} AS _k, {REGIME} AS regime_tributario, {tier('e.cnae_principal')} AS pd_nivel
  FROM establishments e
),
enriched_flags AS (
  SELECT b.*,
         (_k IN (SELECT key FROM debt_keys)) AS flag_pgfn,
         (_k IN (SELECT cnpj FROM list_ids WHERE fonte = 'mcti')) AS flag_beneficiaria,
         (_k IN (SELECT cnpj FROM list_ids WHERE fonte IN {INNOVATION_IN})) AS flag_inova
  FROM enriched_base b
),
enriched AS (
  SELECT * EXCLUDE (_k)
  FROM enriched_flags
)"""

POTENTIAL = ("situacao = 'Ativa' AND regime_tributario = 'Normal (Presumido/Real)' "
             "AND pd_nivel IS NOT NULL AND NOT flag_beneficiaria")

REGISTERS = ("ceis", "cnep", "energia", "anvisa", "comex", "pat")

# explorer: the explorer table.
EXPLORER_CTE = f"""
{LISTS_CTE},
{DEBT_CTE},
explorer AS (
  SELECT e.cnpj, e.razao_social, e.natureza, e.matriz_filial, e.situacao, e.data_abertura,
         e.cnae_principal, e.porte, e.capital_social, e.municipio_nome, e.telefone, e.email,
         e.qtd_socios, {REGIME} AS regime_tributario,
         d.key IS NOT NULL AS flag_pgfn,
         coalesce(d.divida, 0)::DECIMAL(18,2) AS divida,
         coalesce(d.previdenciario, 0)::DECIMAL(18,2) AS divida_previdenciario,
         coalesce(d.nao_previdenciario, 0)::DECIMAL(18,2) AS divida_nao_previdenciario,
         coalesce(d.fgts, 0)::DECIMAL(18,2) AS divida_fgts,
         coalesce(d.qtd_inscricoes, 0)::BIGINT AS qtd_inscricoes_uniao,
         {", ".join(f"({key('e.cnpj')} IN (SELECT cnpj FROM list_ids WHERE fonte = '{s}')) AS flag_{s}" for s in REGISTERS)}
  FROM establishments e LEFT JOIN debt_by_key d ON {key('e.cnpj')} = d.key
)"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"
