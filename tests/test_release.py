"""Releases of the panel: what they hold, what a repeated delivery changes, and what stays if a check fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regiscope.functions import id_key
from regiscope.plans import enrichment, inputs, overview, release


def _values(frame) -> dict[str, tuple[int, int]]:
    return {r.indicador: (r.antes, r.depois) for r in frame.collect()}


def test_releases_follow_each_other_and_a_failed_one_is_not_published(spark, odd, tmp_path, monkeypatch):
    t, root = inputs.tables(spark, odd), str(tmp_path)
    first = _values(release.panel_release(spark, odd, root=root))
    current = release.release_tables(spark, root)

    known = t.establishments.select(id_key("cnpj").alias("id")).distinct()
    added = t.registry_updates.select(id_key("cnpj").alias("id")).distinct().join(known, "id", "left_anti").count()
    assert first["total"] == (t.establishments.count(), t.establishments.count() + added) and added > 0
    summary, debt = enrichment.enrichment_summary(spark, odd).first(), overview.debt_totals(spark, odd).first()
    assert {k: first[k][0] for k in ("com_pd", "ja_usam", "potenciais")} == {k: summary[k] for k in ("com_pd", "ja_usam", "potenciais")}
    assert first["cnpjs_com_divida"][0] == debt.cnpjs_com_divida and first["total_ativas"][0] == t.establishments.where("situacao = 'Ativa'").count()
    assert spark.read.json(f"{current}/overview").first().pgfn.cnpjs_com_divida == first["cnpjs_com_divida"][1]

    whole = release.explorer_table
    monkeypatch.setattr(release, "explorer_table", lambda tables: whole(tables).where(F.col("cnpj") != tables.establishments.first().cnpj))
    with pytest.raises(release.ReleaseError):
        release.panel_release(spark, odd, root=root)
    assert release.release_tables(spark, root) == current

    monkeypatch.undo()
    again = _values(release.panel_release(spark, odd, root=root))
    assert again == {k: (after, after) for k, (_, after) in first.items()}
    assert release.release_tables(spark, root) != current and spark.read.parquet(f"{current}/registry").count() == first["total"][1]


def test_outputs_belong_to_the_registry_and_need_no_further_join(spark, odd, tmp_path):
    release.panel_release(spark, odd, root=str(tmp_path))
    t, tables = inputs.tables(spark, odd), release.release_tables(spark, str(tmp_path))
    after = t.with_table("establishments", spark.read.parquet(f"{tables}/registry"))
    for part, wanted in (("enriched", inputs.enriched(after)), ("explorer", release.explorer_table(after))):
        stored = spark.read.parquet(f"{tables}/{part}")
        assert stored.columns == wanted.columns and stored.exceptAll(wanted).isEmpty() and wanted.exceptAll(stored).isEmpty()
    carrying = t.with_table("establishments", spark.read.parquet(f"{tables}/carrying"))
    assert "Join" not in release.explorer_table(carrying)._jdf.queryExecution().optimizedPlan().toString()
