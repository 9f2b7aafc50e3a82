"""Enrichment: R&D tier, flags and score on hand-built rows; idempotence; plan shape."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regiscope.operators.enrichment import enrich, score_points
from regiscope.sources import MissingColumnsError, SelfOverwriteError, load_activity_rules, write_parquet

RULES = (
    [("Alta", "divisao", c) for c in ("20", "21", "26", "27", "28", "29", "30", "62", "72")]
    + [("Alta", "classe", "3250")]
    + [("Media", "divisao", c) for c in ("01", "03", "10", "11", "22", "24", "25", "32", "61", "63", "71")]
)
RULE_SCHEMA = "nivel string, tipo string, codigo string, descricao string, base_metodologica string"
REG_SCHEMA = ("cnpj string, razao_social string, situacao string, cnae_principal string, porte string, "
              "capital_social decimal(18,2), opcao_mei boolean, opcao_simples boolean")
LIST_SCHEMA = "fonte string, cnpj string"
DEBT_SCHEMA = "numero_inscricao string, cnpj string, tipo string, situacao_inscricao string, valor decimal(18,2)"

NORMAL = (False, False)
MEI = (True, False)
ME = "Microempresa (ME)"

# (case, regime options, code, size, capital, debtor, innovator, beneficiary, tier, score)
CASES = [
    ("maximum", NORMAL, "6201501", "Demais", "0", False, True, False, "Alta", 100),
    ("beneficiary", NORMAL, "6201501", "Demais", "0", False, True, True, "Alta", None),
    ("floor", MEI, "4781400", ME, "0", True, False, False, None, 0),
    ("alta class in media division", NORMAL, "3250701", ME, "0", False, False, False, "Alta", 65),
    ("rest of that division", NORMAL, "3211601", ME, "0", False, False, False, "Media", 55),
    ("leading zero, capital on the edge", MEI, "0111301", ME, "1000000", False, False, False, "Media", 30),
    ("capital just under", MEI, "0111301", ME, "999999.99", False, False, False, "Media", 15),
    ("size counts once", NORMAL, "4781400", "Demais", "5000000", True, False, False, None, 45),
    ("null terms add nothing", NORMAL, None, None, None, None, False, False, None, 40),
]


def _rules(spark, rows=RULES):
    return load_activity_rules(spark.createDataFrame([(*r, "", "") for r in rows], RULE_SCHEMA))


def _case_frames(spark):
    reg, ids, debt = [], [], []
    for i, (name, (mei, simples), code, size, cap, debtor, innov, benef, _, _) in enumerate(CASES):
        cnpj = f"{i + 10:08d}000199"
        reg.append((cnpj, name, "Ativa", code, size, Decimal(cap) if cap else None, mei, simples))
        if innov:
            ids.append(("inpi", cnpj))
        if benef:
            ids.append(("mcti", cnpj))
        if debtor:
            debt.append((f"D{i}", cnpj, "FGTS", "EM COBRANCA", Decimal("10.00")))
    return (spark.createDataFrame(reg, REG_SCHEMA), spark.createDataFrame(ids, LIST_SCHEMA),
            spark.createDataFrame(debt, DEBT_SCHEMA))


def test_tier_and_score_cases(spark):
    reg, ids, debt = _case_frames(spark)
    out = {r["razao_social"]: r for r in enrich(reg, _rules(spark), ids, debt).collect()}
    for name, *_, tier, score in CASES:
        assert out[name]["pd_nivel"] == tier, name
        assert out[name]["score_incentivo"] == score, name


def test_all_null_terms_score_zero(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None)],
                               "r string, t string, i boolean, p string, c decimal(18,2), d boolean")
    pts = df.select(score_points(F.col("r"), F.col("t"), F.col("i"), F.col("p"), F.col("c"),
                                 F.col("d")).alias("s")).first()["s"]
    assert pts == 0


def test_rules_cleaning(spark):
    raw = spark.createDataFrame([
        (" Média ", "Divisão", " 10 ", None, None),
        ("Media", "classe", "4781", None, None),
        ("ALTA", "DIVISAO", "29", None, None),
        ("Media", "divisao", "29", None, None),
        ("Baixa", "divisao", "47", None, None),
        ("Alta", "grupo", "261", None, None),
        ("Media", "divisao", "", None, None),
        (None, None, "33", None, None),
    ], RULE_SCHEMA)
    got = sorted(tuple(r) for r in load_activity_rules(raw).collect())
    assert got == [("alta", "divisao", "29"), ("media", "divisao", "10"), ("media", "divisao", "29")]
    reg = spark.createDataFrame([("11111111000111", "a", "Ativa", "2910700", "Demais", None, False, False),
                                 ("22222222000122", "b", "Ativa", "1011201", "Demais", None, False, False),
                                 ("33333333000133", "c", "Ativa", "4781400", "Demais", None, False, False)],
                                REG_SCHEMA)
    tiers = {r["razao_social"]: r["pd_nivel"] for r in enrich(reg, load_activity_rules(raw)).collect()}
    assert tiers == {"a": "Alta", "b": "Media", "c": None}


def test_no_rules_and_empty_code(spark):
    reg = spark.createDataFrame([("11111111000111", "a", "Ativa", "", None, None, None, None)], REG_SCHEMA)
    empty = load_activity_rules(spark.createDataFrame([], RULE_SCHEMA))
    assert enrich(reg, empty).first()["pd_nivel"] is None


def test_missing_lists_make_flags_false(spark):
    reg, _, _ = _case_frames(spark)
    out = enrich(reg, _rules(spark)).collect()
    assert all(r["flag_beneficiaria"] is False and r["flag_inova"] is False and r["flag_pgfn"] is False
               for r in out)


def test_without_beneficiary_sources(spark):
    reg, ids, debt = _case_frames(spark)
    out = enrich(reg, _rules(spark), ids, debt, beneficiary_sources=()).collect()
    assert not any(r["flag_beneficiaria"] for r in out)
    assert any(r["flag_inova"] for r in out)


def test_enrich_is_idempotent_and_keeps_rows(spark, sf001):
    from regiscope.plans import inputs

    t = inputs.tables(spark, sf001)
    once = inputs.enriched(t)
    twice = inputs.enriched(t, once)
    assert once.columns == twice.columns
    assert once.count() == t.establishments.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_score_null_exactly_for_beneficiaries(spark, sf01):
    from regiscope.plans import inputs

    e = inputs.enriched(inputs.tables(spark, sf01))
    bad = e.where((F.col("score_incentivo").isNull() != F.col("flag_beneficiaria"))
                  | (F.col("score_incentivo") < 0) | (F.col("score_incentivo") > 100)
                  | (F.col("score_incentivo") % 5 != 0))
    assert bad.count() == 0


def test_required_columns_are_checked(spark):
    df = spark.createDataFrame([("1",)], "cnpj string")
    with pytest.raises(MissingColumnsError):
        enrich(df, _rules(spark))


def test_refuses_to_overwrite_its_input(spark, scratch_dir):
    path = f"{scratch_dir}/reg"
    spark.createDataFrame([("1",)], "cnpj string").write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(SelfOverwriteError):
        write_parquet(df.withColumn("x", F.lit(1)), path, mode="overwrite")


def test_enrich_plan_has_no_python_or_cartesian(spark, sf001):
    from regiscope.plans import inputs

    plan = inputs.enriched(inputs.tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_hot_key_holding_a_third_of_rows(spark):
    """One id repeated across a third of the rows keeps every row and its flags."""
    n = 30000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("11.222.333/0001-81"))
        .otherwise(F.format_string("%08d000199", F.col("id"))).alias("cnpj"),
        F.lit("X").alias("razao_social"), F.lit("Ativa").alias("situacao"),
        F.lit("6201501").alias("cnae_principal"), F.lit("Demais").alias("porte"),
        F.lit(None).cast("decimal(18,2)").alias("capital_social"),
        F.lit(False).alias("opcao_mei"), F.lit(False).alias("opcao_simples"))
    ids = spark.createDataFrame([("inpi", "11222333000181")], LIST_SCHEMA)
    debt = spark.createDataFrame([("D1", "11222333000181", "FGTS", None, Decimal("1.00"))], DEBT_SCHEMA)
    out = enrich(base, _rules(spark), ids, debt)
    hot = out.where(F.col("cnpj") == "11.222.333/0001-81")
    assert out.count() == n
    assert hot.count() == n // 3
    assert hot.where(~F.col("flag_inova") | ~F.col("flag_pgfn") | (F.col("score_incentivo") != 90)).count() == 0
    assert out.where(F.col("cnpj") != "11.222.333/0001-81").where(F.col("flag_inova")).count() == 0
