"""Column expressions: ids, folding, CSV field splitting, regime and capital bands."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from regiscope.functions import (
    capital_band,
    digits_only,
    division_number,
    fold,
    fold_label,
    fold_name,
    header_text,
    id_root,
    is_present,
    separator_of,
    split_fields,
    tax_regime,
)


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_digits_only_keeps_ascii_digits(spark):
    assert _one(spark, "00.000.001/0001-01", digits_only("v")) == "00000001000101"
    assert _one(spark, " 12 34٣", digits_only("v")) == "1234"
    assert _one(spark, None, digits_only("v")) is None


def test_root_only_for_fourteen_digits(spark):
    assert _one(spark, "12345678000190", id_root(F.col("v"))) == "12345678"
    assert _one(spark, "1234567800019", id_root(F.col("v"))) is None


def test_division_number(spark):
    assert _one(spark, "6201-5/01", division_number("v")) == 62
    assert _one(spark, "6", division_number("v")) is None
    assert _one(spark, "", division_number("v")) is None
    assert _one(spark, None, division_number("v")) is None


def test_fold_matches_python_nfkd(spark):
    samples = ["INDÚSTRIA", "Indústria", "ﬁ º ª", "ＡＢＣ", "Łódź", "São João"]
    for s in samples:
        want = "".join(c for c in unicodedata.normalize("NFKD", s)
                       if not unicodedata.category(c).startswith("M")).lower()
        assert _one(spark, s, fold("v")) == want, s


def test_fold_label_trims_any_white_space(spark):
    assert _one(spark, " \tMédia ", fold_label("v")) == "media"


def test_fold_name_collapses_spaces(spark):
    assert _one(spark, "  Indústria  São   João ", fold_name("v")) == "industria sao joao"


def test_is_present(spark):
    assert _one(spark, "  ", is_present("v")) is False
    assert _one(spark, None, is_present("v")) is False
    assert _one(spark, "nao tem", is_present("v")) is True


def test_split_fields_honours_quotes(spark):
    line = 'a;"b;c";"say ""hi""";;last'
    got = _one(spark, line, split_fields(F.col("v"), F.lit(";")))
    assert got == ["a", "b;c", 'say "hi"', "", "last"]


def test_split_fields_keeps_trailing_empty_fields(spark):
    assert _one(spark, "x,,", split_fields(F.col("v"), F.lit(","))) == ["x", "", ""]


def test_header_and_separator(spark):
    assert _one(spark, "\ufeffnome,cnpj", header_text("v")) == "nome,cnpj"
    assert _one(spark, "nome;Nº CNPJ;cnpj_socio", separator_of("v")) == ";"
    assert _one(spark, "nome,cnpj", separator_of("v")) == ","


def test_tax_regime(spark):
    rows = [(True, True), (None, True), (False, None), (None, None)]
    df = spark.createDataFrame(rows, "opcao_mei boolean, opcao_simples boolean")
    got = [r["r"] for r in df.select(tax_regime().alias("r")).collect()]
    assert got == ["MEI", "Simples Nacional", "Normal (Presumido/Real)", "Normal (Presumido/Real)"]


def test_capital_bands_upper_inclusive(spark):
    values = [None, Decimal("0"), Decimal("10000.00"), Decimal("10000.01"), Decimal("100000"),
              Decimal("1000000.00"), Decimal("10000000"), Decimal("10000000.01")]
    df = spark.createDataFrame([(v,) for v in values], "capital_social decimal(18,2)")
    got = [r["r"] for r in df.select(capital_band().alias("r")).collect()]
    assert got == ["Ate 10 mil", "Ate 10 mil", "Ate 10 mil", "10 mil - 100 mil", "10 mil - 100 mil",
                   "100 mil - 1 mi", "1 mi - 10 mi", "Acima de 10 mi"]
