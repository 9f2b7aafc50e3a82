"""Parsing downloaded id lists of any layout."""

from __future__ import annotations

import logging

from regiscope.sources import load_id_lists, parsed_lines, read_list_files, report_id_lists

SCHEMA = "arquivo string, fonte string, linha int, texto string"


def _lines(spark, files):
    rows = []
    for arquivo, fonte, lines in files:
        rows += [(arquivo, fonte, i, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(df):
    return sorted((r["fonte"], r["cnpj"]) for r in df.collect())


def test_punctuated_and_plain_give_one_id(spark):
    lines = _lines(spark, [("a.csv", "mcti", ["nome;Nº CNPJ;cnpj_socio",
                                              "X;00.000.001/0001-01;99999999000199",
                                              "Y;00000001000101;"])])
    assert _ids(load_id_lists(lines)) == [("mcti", "00000001000101")]


def test_invalid_ids_drop_out(spark):
    lines = _lines(spark, [("b.csv", "inpi", ["nome,cnpj", "a,1234567890123", "b,123456789012345",
                                              "c,", "d,NA", "e,  12.345.678/0001-95 "])])
    assert _ids(load_id_lists(lines)) == [("inpi", "12345678000195")]


def test_byte_order_mark_and_comma(spark):
    lines = _lines(spark, [("c.csv", "pat", ["\ufeffnome,cnpj", "a,11222333000181"])])
    assert _ids(load_id_lists(lines)) == [("pat", "11222333000181")]


def test_file_without_id_column_contributes_nothing(spark, caplog):
    lines = _lines(spark, [("d.csv", "energia", ["agente,documento", "a,11222333000181"]),
                           ("e.csv", "energia", ["agente,cnpj_agente", "b,22333444000190"])])
    ids = load_id_lists(lines)
    assert _ids(ids) == [("energia", "22333444000190")]
    with caplog.at_level(logging.WARNING, logger="regiscope.lists"):
        counts = report_id_lists(lines, ids)
    assert counts == {"energia": 1}
    assert any("d.csv" in r.getMessage() for r in caplog.records)


def test_long_lines_dropped_short_lines_kept(spark):
    lines = _lines(spark, [("f.csv", "ceis", ["tipo;cnpj;nome", "t;11222333000181;ok",
                                              "t;22333444000190;x;EXTRA", "t;33444555000102"])])
    assert _ids(load_id_lists(lines)) == [("ceis", "11222333000181"), ("ceis", "33444555000102")]


def test_quoted_separators_do_not_shift_columns(spark):
    # Made-up list lines for the test: a quoted name holding the separator and quotes.
    lines = _lines(spark, [("g.csv", "finep", ['proponente;CNPJ Proponente',
                                               '"""ACME""; FILIAL";11222333000181'])])
    kept = parsed_lines(lines).collect()
    assert [(r["id_campo"], r["nome_campo"]) for r in kept] == [("11222333000181", '"ACME"; FILIAL')]


def test_header_without_separator_data(spark):
    lines = _lines(spark, [("h.csv", "bndes", ["cnpj"])])
    assert load_id_lists(lines).count() == 0


def test_read_list_files_numbers_lines(spark, scratch_dir):
    path = f"{scratch_dir}/mcti_2025.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffCNPJ;nome\n11222333000181;A\n22333444000190;B\n")
    lines = read_list_files(spark, {"mcti": [path]})
    got = sorted((r["linha"], r["texto"]) for r in lines.collect())
    assert got == [(0, "CNPJ;nome"), (1, "11222333000181;A"), (1, "22333444000190;B")]  # the byte-order mark goes
    assert _ids(load_id_lists(lines)) == [("mcti", "11222333000181"), ("mcti", "22333444000190")]


def test_unclosed_and_many_quotes(spark):
    from pyspark.sql import functions as F

    from regiscope.functions.csv_fields import split_fields

    long_field = '"' + '""' * 100_000 + '"'
    # made-up lines, the first with a quote that is never closed
    rows = [('12345678000190;BAR "3 IRMAOS;2020',), (f"1;{long_field};2",), (";a;",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(split_fields("t", F.lit(";"))).collect()]
    assert got[0] == ["12345678000190", 'BAR "3 IRMAOS;2020']
    assert got[1] == ["1", '"' * 100_000, "2"]
    assert got[2] == ["", "a", ""] and got[3] == [""]


def test_header_lines_are_searched_by_several_tasks(spark):
    rows = [(f"{i}.csv", "mcti", k, text) for i in range(4) for k, text in enumerate(["nome;cnpj", f"X;0000000100010{i}"])]
    lines, context = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), SCHEMA), spark.sparkContext
    context.setJobGroup("list-headers", "layouts of the lists")
    try:
        parsed = parsed_lines(lines)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("list-headers") for s in status.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == 4
    assert parsed.count() == 4
