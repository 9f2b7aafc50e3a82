"""Readers and writers: rules CSV, registry scan, versioned tables, JSON document."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from regiscope.sources import (
    MissingColumnsError,
    complete_versions,
    load_activity_rules,
    publish_version,
    read_current,
    read_rules_csv,
    scan_registry,
    write_json_document,
)


def test_rules_csv_is_read_as_strings(spark, scratch_dir):
    path = f"{scratch_dir}/rules.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("nivel;tipo;codigo;descricao;base_metodologica\n")
        fh.write("Alta;divisao;62;Software;x\n Média ;Divisão; 01 ;Agricultura;y\nMedia;classe;4781;Varejo;z\n")
    raw = read_rules_csv(spark, path)
    assert dict(raw.dtypes)["codigo"] == "string"
    got = sorted(tuple(r) for r in load_activity_rules(raw).collect())
    assert got == [("alta", "divisao", "62"), ("media", "divisao", "01")]


def test_scan_registry_checks_columns(spark, sf001):
    df = scan_registry(spark, f"{sf001}/establishments.parquet", ("cnpj", "situacao"))
    assert df.count() > 0
    with pytest.raises(MissingColumnsError):
        scan_registry(spark, f"{sf001}/establishments.parquet", ("cnpj", "regime_inexistente"))


def test_versions_publish_only_when_complete(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    assert complete_versions(spark, root) == []
    first = publish_version(spark.range(3), root)
    os.makedirs(f"{root}/version=99999999T000000000000-partial")
    assert complete_versions(spark, root) == [first]
    second = publish_version(spark.range(5), root)
    assert read_current(spark, root).count() == 5 and spark.read.parquet(first).count() == 3
    assert complete_versions(spark, root) == [first, second]


def test_json_document_is_one_file(spark, scratch_dir):
    doc = spark.range(1).select(F.lit("31/05/2026").alias("gerado_em"),
                                F.array(F.struct(F.lit("Ativa").alias("situacao"),
                                                 F.lit(3).cast("bigint").alias("n"))).alias("por_situacao"))
    path = write_json_document(doc, f"{scratch_dir}/doc")
    files = glob.glob(f"{path}/*.json")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read().strip() == '{"gerado_em":"31/05/2026","por_situacao":[{"situacao":"Ativa","n":3}]}'
