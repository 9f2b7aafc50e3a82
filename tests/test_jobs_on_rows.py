"""Jobs on small hand-made tables, with the rows they must return."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from regiscope.plans import enrichment, quality, refresh, revenue

REGISTRY = ("cnpj string, razao_social string, nome_fantasia string, matriz_filial string, situacao string, data_situacao date, data_abertura date, "
            "cnae_principal string, natureza string, porte string, capital_social decimal(18,2), opcao_simples boolean, opcao_mei boolean, municipio_nome string, "
            "cep string, logradouro string, telefone string, email string, qtd_socios int")
A, B, C, D, E = "11111111000101", "11111111000202", "22222222000101", "33333333000101", "44444444000101"


def _row(cnpj, status="Ativa", code="6201501", opened=dt.date(2000, 5, 1), simples=False, name="X"):
    return (cnpj, name, None, "Matriz", status, None, opened, code, None, "Demais", None, simples, False, "Recife", None, None, None, None, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of made-up companies: two of one group, one alone, one closed, and an id that isn't one."""
    folder = tmp_path_factory.mktemp("tables")
    own = ("cnpj", "nome_fantasia", "cep", "logradouro", "telefone", "email", "qtd_socios")
    update = "update_id long, cnpj string, changed_at timestamp, received_at timestamp, " + ", ".join(
        c for c in REGISTRY.split(", ") if c.split()[0] not in own)

    def change(number, cnpj, status):
        when = dt.datetime(2026, 6, number)
        r = _row(cnpj, status)
        return (number, cnpj, when, when, r[1], *r[3:14])

    data = {
        "establishments": (REGISTRY, [
            _row("11.111.111/0001-01"), _row(A, name="Y"), _row(B, code="6201-5/01"), _row(C, status="Baixada"), _row(D, code=None, opened=dt.date(1989, 12, 31)),
            _row("123", code="", opened=dt.date(1990, 1, 1)), _row(D, code="4711301", simples=True)]),
        "activity_rules": ("nivel string, tipo string, codigo string", [("Alta", "Divisão", "62"), (None, None, None)]),
        "list_lines": ("arquivo string, fonte string, linha int, texto string", [
            ("mcti_2022.csv", "mcti", 0, "cnpj;nome"), ("mcti_2022.csv", "mcti", 1, f"{B};b"), ("mcti_2022.csv", "mcti", 2, f"{D};d"),
            ("mcti_2023.csv", "mcti", 0, "nome,CNPJ"), ("mcti_2023.csv", "mcti", 1, f"a,{A}"), ("mcti_2023.csv", "mcti", 2, "no id,12"),
            ("mcti_20244.csv", "mcti", 0, "cnpj"), ("mcti_20244.csv", "mcti", 1, C)]),
        "debt_records": ("cnpj string, numero_inscricao string, tipo string, situacao_inscricao string, data_inscricao date, ajuizada boolean, valor decimal(18,2)", [
            (A, "1", "FGTS", "x", dt.date(2020, 1, 1), False, Decimal(10))]),
        "registry_updates": (update, [change(1, E, "Ativa"), change(2, B, "Baixada"), change(3, D, "Ativa"), change(4, C, "Baixada")]),
    }
    for name, (schema, rows) in data.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_closure_rate(spark, tables):
    assert _rows(enrichment.closure_rate_by_activity(spark, tables)) == sorted(
        [("62", "Alta", 4, 1, 0.25), (None, None, 1, 0, 0.0), ("47", None, 1, 0, 0.0)], key=repr)


def test_prospect_changes(spark, tables):
    # B and D are listed beneficiaries and C stays closed, so only the new company changes
    assert [r[:6] for r in _rows(refresh.prospect_changes(spark, tables))] == [(E, "entrou", True, "Ativa", "Normal (Presumido/Real)", "Alta")]


def test_duplicate_ids(spark, tables):
    assert _rows(quality.duplicate_ids_report(spark, tables)) == [(A, 2, 2, False), (D, 2, 1, False)]


def test_enrich_from_files(spark, tables, tmp_path, caplog):
    (tmp_path / "rules.csv").write_text('nivel;tipo;codigo\n"Alta";Divisão;62\n', encoding="utf-8")
    (tmp_path / "a.csv").write_text(f"﻿nome;CNPJ\r\nx;{A}\r\n\r\ny;{C}", encoding="utf-8")
    (tmp_path / "b.csv").write_text(f"nome,valor\nx,{B}\n", encoding="utf-8")
    t = {n: spark.read.parquet(f"{tables}/{n}.parquet") for n in ("establishments", "debt_records")}
    out = enrichment.enrich_from_files(spark, t["establishments"], t["debt_records"], str(tmp_path / "rules.csv"),
                                       {"mcti": [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], "inpi": []})
    assert {r.cnpj for r in out.where("flag_beneficiaria").collect()} == {"11.111.111/0001-01", A, C}
    assert out.where("flag_inova").count() == 0 and out.count() == 7
    assert "b.csv has no id column" in caplog.text


def test_list_files_read_in_blocks(spark, tmp_path):
    (tmp_path / "long.csv").write_text("cnpj\n" + "".join(f"{i:014}\n" for i in range(5000)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        from regiscope.sources import read_list_files

        lines = read_list_files(spark, {"mcti": [str(tmp_path / "long.csv")]})
        assert [r.texto for r in lines.where("linha = 0").collect()] == ["cnpj"] and lines.count() == 5001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_group_rollup(spark, tables):
    got = {r.raiz: r for r in revenue.group_rollup(spark, tables).collect()}
    assert set(got) == {"11111111", "22222222", "33333333"}
    assert got["11111111"].n_estabelecimentos == 2 and got["11111111"].divida == 10 and got["11111111"].beneficiaria
