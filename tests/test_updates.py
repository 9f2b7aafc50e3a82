"""Change feed: winners, registry refresh, streaming enrichment and daily counts."""

from __future__ import annotations

import datetime as _dt
import os
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

import compare as C
from regiscope.operators.updates import feed_winners, merge_feed
from regiscope.plans import refresh
from regiscope.sources import complete_versions, read_current
from regiscope.streaming import daily_changes, enrich_updates

UTC = _dt.timezone.utc
REG = ("cnpj string, razao_social string, nome_fantasia string, matriz_filial string, situacao string, "
       "data_situacao date, data_abertura date, cnae_principal string, natureza string, porte string, "
       "capital_social decimal(18,2), opcao_simples boolean, opcao_mei boolean, municipio_nome string, "
       "cep string, logradouro string, telefone string, email string, qtd_socios int")
FEED = ("update_id bigint, cnpj string, changed_at timestamp, received_at timestamp, razao_social string, "
        "matriz_filial string, situacao string, data_situacao date, data_abertura date, "
        "cnae_principal string, natureza string, porte string, capital_social decimal(18,2), "
        "opcao_simples boolean, opcao_mei boolean, municipio_nome string")
D = _dt.date(2020, 1, 1)


def _t(day, hour=0):
    return _dt.datetime(2026, 6, day, hour, tzinfo=UTC)


def _reg_row(cnpj, name, status):
    return (cnpj, name, "fantasia", "Matriz", status, D, D, "6201501", "N", "Demais", Decimal("5"),
            False, False, "CITY", "00000000", "RUA", "51 0000", "x@y.z", 2)


def _upd(uid, cnpj, changed, received, name, status):
    return (uid, cnpj, changed, received, name, "Matriz", status, D, D, "6201501", "N", "Demais",
            None, None, False, "NEW CITY")


def _frames(spark):
    reg = spark.createDataFrame([
        _reg_row("11.222.333/0001-81", "old a", "Ativa"),
        _reg_row("11222333000181", "old a twin", "Ativa"),
        _reg_row("22333444000190", "old b", "Baixada"),
        _reg_row("33444555000102", "untouched", "Ativa"),
    ], REG)
    feed = spark.createDataFrame([
        _upd(1, "11222333000181", _t(2), _t(2, 1), "new a", "Inapta"),
        _upd(2, "11.222.333/0001-81", _t(1), _t(20), "late but older", "Nula"),
        _upd(2, "11.222.333/0001-81", _t(1), _t(20), "late but older", "Nula"),
        _upd(3, "22333444000190", _t(3), _t(3), "b first", "Ativa"),
        _upd(4, "22333444000190", _t(3), _t(4), "b same time later arrival", "Suspensa"),
        _upd(5, "99.888.777/0001-66", _t(5), _t(5), "brand new", "Ativa"),
    ], FEED)
    return reg, feed


def test_winners_and_merge(spark):
    reg, feed = _frames(spark)
    win = {r["key"]: r for r in feed_winners(feed).collect()}
    assert win["11222333000181"]["razao_social"] == "new a"
    assert win["22333444000190"]["update_id"] == 4
    merged = merge_feed(reg, feed_winners(feed))
    rows = sorted((r["cnpj"], r["razao_social"], r["situacao"], r["telefone"]) for r in merged.collect())
    assert rows == [
        ("11.222.333/0001-81", "new a", "Inapta", "51 0000"),
        ("11222333000181", "new a", "Inapta", "51 0000"),
        ("22333444000190", "b same time later arrival", "Suspensa", "51 0000"),
        ("33444555000102", "untouched", "Ativa", "51 0000"),
        ("99.888.777/0001-66", "brand new", "Ativa", None),
    ]
    again = merge_feed(merged, feed_winners(feed))
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_refresh_publishes_a_new_version(spark, scratch_dir):
    reg, feed = _frames(spark)
    root = f"{scratch_dir}/registry"
    first = refresh.refresh_table(spark, root, feed, initial=reg)
    os.makedirs(f"{root}/version=99999999T999999999999-unfinished")
    assert read_current(spark, root).count() == 5
    assert complete_versions(spark, root) == [first]
    second = refresh.refresh_table(spark, root, feed)
    a, b = spark.read.parquet(first), spark.read.parquet(second)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert complete_versions(spark, root) == [first, second]


def _split_feed_by_arrival(spark, base, folder, parts=4):
    """Write the feed as several files in arrival order, so a stream sees it in batches."""
    feed = spark.read.parquet(f"{base}/registry_updates.parquet")
    ranked = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "update_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{p}")
        src = [f for f in os.listdir(f"{folder}/tmp{p}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/tmp{p}/{src}", f"{folder}/feed_{p:03d}.parquet")
    return feed.schema


def test_streaming_enrichment_equals_batch(spark, sf01, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    schema = _split_feed_by_arrival(spark, sf01, feed_dir)
    root = f"{scratch_dir}/stream"
    rules, facts = enrich_updates.prepare_static(spark, sf01, root)
    q = enrich_updates.start(spark, feed_dir, schema, root, rules, facts, pattern="feed_*.parquet",
                             files_per_batch=1)
    q.awaitTermination()
    assert len([b for b in os.listdir(f"{root}/log") if b.startswith("batch=")]) >= 4
    # A restart on the same checkpoint finds nothing new and changes nothing.
    q2 = enrich_updates.start(spark, feed_dir, schema, root, rules, facts, pattern="feed_*.parquet",
                              files_per_batch=1)
    q2.awaitTermination()
    got = enrich_updates.current_state(spark, root)
    feed = spark.read.parquet(f"{sf01}/registry_updates.parquet")
    want = enrich_updates.enrich_winners(enrich_updates.batch_winners(feed), rules, facts)
    assert C.rows_of_spark(got) == C.rows_of_spark(want, got.columns)


def test_daily_counts_stream_equals_batch(spark, sf01, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    schema = _split_feed_by_arrival(spark, sf01, feed_dir)
    root = f"{scratch_dir}/daily"
    daily_changes.start(spark, feed_dir, schema, root, pattern="feed_*.parquet",
                        files_per_batch=1).awaitTermination()
    got = daily_changes.current_counts(spark, root)
    con = C.duck(sf01)
    want = C.rows_of_sql(con, daily_changes.DAILY_STATUS_CHANGES_SQL, got.columns)
    assert C.rows_of_spark(got) == want


def test_an_older_delivery_changes_nothing(spark, scratch_dir):
    reg, _ = _frames(spark)
    root = f"{scratch_dir}/registry"
    newer = spark.createDataFrame([_upd(1, "33444555000102", _t(20), _t(20), "newer", "Baixada")], FEED)
    older = spark.createDataFrame([_upd(2, "33444555000102", _t(1), _t(25), "older", "Nula"),
                                   _upd(3, "22333444000190", _t(2), _t(2), "first change", "Ativa")], FEED)
    refresh.refresh_table(spark, root, newer, initial=reg)
    for feed in (older, newer, older):
        refresh.refresh_table(spark, root, feed)
        names = {r["cnpj"]: r["razao_social"] for r in read_current(spark, root).collect()}
        assert names["33444555000102"] == "newer" and names["22333444000190"] == "first change"


def test_streams_read_a_table_of_part_files(spark, sf001, scratch_dir):
    for name in ("establishments", "debt_records", "list_lines", "activity_rules"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    spark.read.parquet(f"{sf001}/registry_updates.parquet").repartition(3).write.parquet(f"{scratch_dir}/registry_updates.parquet")
    for job in (daily_changes.daily_status_changes, enrich_updates.stream_enrich_updates):
        want = C.rows_of_spark(job(spark, sf001))
        assert want and C.rows_of_spark(job(spark, scratch_dir)) == want


def test_a_stream_resumes_between_two_batches(spark, sf01, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    schema = _split_feed_by_arrival(spark, sf01, feed_dir)
    root = f"{scratch_dir}/daily"
    for pattern in ("feed_00[12].parquet", "feed_*.parquet"):  # the first run ends with half of the feed
        daily_changes.start(spark, feed_dir, schema, root, pattern=pattern, files_per_batch=1).awaitTermination()
    got = daily_changes.current_counts(spark, root)
    assert C.rows_of_spark(got) == C.rows_of_sql(C.duck(sf01), daily_changes.DAILY_STATUS_CHANGES_SQL, got.columns)
