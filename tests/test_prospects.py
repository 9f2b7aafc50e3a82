"""Prospects of the incentive on hand-made companies, and the guard of written tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from regiscope.plans import enrichment, model, revenue
from regiscope.sources.sinks import SelfOverwriteError, write_parquet
from test_jobs_on_rows import REGISTRY


def _row(cnpj: str, name: str, status: str = "Ativa", code: str = "6201501", simples: bool = False, capital: int = 0, size: str = "Demais") -> tuple:
    return (cnpj, name, None, "Matriz", status, None, dt.date(2000, 5, 1), code, None, size, Decimal(capital), simples, False, "Recife", None, None, None, None, 1)


def _id(root: int, order: int = 1) -> str:
    return f"{root:08}{order:04}00"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up companies by root: 1 innovates by id and 2 by name, 3 has two establishments, 4 uses the incentive, 5 to 8 don't qualify."""
    path = tmp_path_factory.mktemp("prospects")
    small = {"size": "Microempresa (ME)"}
    rows = [_row(_id(9), "Nine"), _row(_id(3), "Three"), _row(_id(3), "Three"), _row(_id(3, 2), "Three B", **small), _row(_id(1), "One", **small, capital=2_000_000),
            _row("00.000.002/0001-00", "Café  Dois"), _row(_id(4, 2), "Four B"), _row(_id(5), "Five", status="Baixada"), _row(_id(6), "Six", simples=True),
            _row(_id(7), "Seven", code="4711301"), _row(_id(8), "Eight"), _row("123", "Short")]
    data = {
        "establishments": (REGISTRY, rows),
        "activity_rules": ("nivel string, tipo string, codigo string", [("Alta", "divisao", "62")]),
        "list_lines": ("arquivo string, fonte string, linha int, texto string", [
            ("m.csv", "mcti", 0, "cnpj"), ("m.csv", "mcti", 1, _id(4)), ("i.csv", "inpi", 0, "depositante;cnpj"), ("i.csv", "inpi", 1, f"x;{_id(1)}"), ("i.csv", "inpi", 2, "CAFE DOIS;")]),
        "debt_records": ("cnpj string, numero_inscricao string, tipo string, situacao_inscricao string, data_inscricao date, ajuizada boolean, valor decimal(18,2)", [
            (_id(8), "1", "FGTS", "EM COBRANCA", dt.date(2020, 1, 1), False, Decimal(10)), (_id(9), "2", "FGTS", "SUSPENSO", dt.date(2020, 1, 1), False, Decimal(10))]),
        "revenue_reports": ("cnpj string, ano int, fonte string, receita_bruta decimal(18,2), empregados int", []),
        "sectors": ("secao string, nome string, divisao_inicio int, divisao_fim int", [("K", "Finance", 64, 66)]),
    }
    for name, (schema, values) in data.items():
        spark.createDataFrame(values, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_companies_are_ranked_by_innovation_then_score(spark, folder):
    got = revenue.company_prospects(spark, folder).orderBy("pos").collect()
    assert [(r.pos, int(r.raiz), r.n_cnpjs, r.inova) for r in got] == [(1, 1, 1, True), (2, 2, 1, True), (3, 3, 1, False), (4, 9, 1, False)]
    assert got[2].razao_social == "Three" and got[2].score_max > got[3].score_max  # a debtor scores less


def test_prospects_are_distinct_ids_in_a_total_order(spark, folder):
    potential = enrichment.potential_filter(spark, folder)
    assert sorted(r.cnpj for r in potential.collect()) == sorted([_id(9), _id(3), _id(3), _id(3, 2), _id(1), "00.000.002/0001-00", _id(4, 2), _id(8), "123"])
    got = enrichment.prioritize_prospects(spark, folder, k=5).collect()
    assert [(r.pos, r.cnpj) for r in got][:4] == [(1, _id(1)), (2, _id(2)), (3, _id(3)), (4, _id(4, 2))]
    whole = enrichment.export_prospects(spark, folder).orderBy("pos").collect()
    assert [r.cnpj for r in whole][:5] == [r.cnpj for r in got] and len(whole) == 8
    by_activity = enrichment.potential_by_activity(spark, folder).collect()
    assert [(r.divisao, r.pd_nivel, r.n, r.n_inova) for r in by_activity] == [("62", "Alta", potential.count(), 1)]
    scores = enrichment.score_distribution(spark, folder).collect()
    assert sum(r.n for r in scores) == 12 and sum(r.n_ativas for r in scores) == 11


def test_lookalikes_need_both_kinds_of_ids(spark, folder):
    got = model.beneficiary_lookalikes(spark, folder).collect()
    assert len(got) == 10 and all(r.rotulo is False and r.probabilidade == 0 for r in got)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_a_table_is_not_written_over_itself(spark, tmp_path, scheme):
    path = f"{tmp_path}/a table"
    spark.range(3).write.parquet(path)
    with pytest.raises(SelfOverwriteError):
        write_parquet(spark.read.parquet(path), f"{scheme}{path}", mode="overwrite")
    write_parquet(spark.read.parquet(path), f"{scheme}{path}-2")
    assert spark.read.parquet(path).count() == spark.read.parquet(f"{path}-2").count() == 3
