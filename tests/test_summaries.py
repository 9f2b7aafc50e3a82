"""Bursts of changes, associations, subtotals, mergeable counts and the score's track record on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from regiscope.operators.associations import associations, baskets
from regiscope.operators.debt import debtors_in_periods, monthly_debtors
from regiscope.operators.overview import registry_cube
from regiscope.streaming import update_bursts as ub

_FEED = "update_id long, cnpj string, changed_at timestamp"


def _at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 6, 1) + dt.timedelta(days=day, seconds=second)


def test_bursts_survive_late_rows_copies_and_a_restart(spark, tmp_path):
    """The third delivery closes a gap between two earlier changes."""
    deliveries = [
        [(1, "A1", _at(0)), (2, "A-1", _at(14)), (3, "2", _at(3)), (3, "2", _at(3))],
        [(3, "2", _at(3)), (4, "3", _at(1)), (5, "3", _at(8)), (6, "4", _at(1)), (7, "4", _at(8, 1)), (8, "5", _at(2)), (9, "5", _at(2))],
        [(10, "1", _at(7))],
    ]
    feed, root = f"{tmp_path}/feed", f"{tmp_path}/out"
    for rows in deliveries:
        spark.createDataFrame(rows, _FEED).coalesce(1).write.mode("append").parquet(feed)
        ub.start(spark, feed, spark.read.parquet(feed).schema, root, files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in ub.current_bursts(spark, root).collect())
    assert got == [("1", _at(0), _at(14), 3), ("3", _at(1), _at(8), 2), ("5", _at(2), _at(2), 2)]


def test_a_hot_id_is_added_up_by_day_before_its_days_are_put_in_order(spark):
    rows = spark.range(50_000).select(F.lit("1").alias("cnpj"), (F.lit(_at(0)) + F.make_dt_interval(mins=(F.col("id") % 10_000).cast("int"))).alias("changed_at"))
    days = ub.changes_by_day(rows)
    assert days.count() == 7
    assert [tuple(r) for r in ub.bursts(days.unionByName(days)).collect()] == [("1", _at(0), _at(0, 9_999 * 60), 100_000)]


def test_associations_equal_plain_counts(spark, tmp_path):
    rng = random.Random(5)
    sets = [frozenset(i for i, p in (("a", .5), ("b", .3), ("c", .1), ("x=1", .7), ("x=2", .2), ("rare", .004)) if rng.random() < p) for _ in range(1000)]
    known = spark.createDataFrame([(sorted(s),) for s in sets], "itens array<string>")
    got = {(tuple(r.antecedente), r.consequente): (r.n, r.confianca, r.lift) for r in associations(known, ["a", "b", "rare"], str(tmp_path), min_share=0.002).collect()}
    items, want = sorted(set().union(*sets)), {}
    for size in range(2, len(items) + 1):
        for whole in itertools.combinations(items, size):
            n = sum(s.issuperset(whole) for s in sets)
            for one in set(whole) & {"a", "b", "rare"} if n >= 2 else ():
                rest = tuple(i for i in whole if i != one)
                share = n / sum(s.issuperset(rest) for s in sets)
                want[rest, one] = (n, pytest.approx(share), pytest.approx(share / (sum(one in s for s in sets) / 1000)))
    assert len(want) > 20 and got == want


def test_baskets_join_the_rows_of_an_id(spark, tmp_path):
    rows = spark.createDataFrame([("1", True, "P"), ("1", None, "Q"), ("1", True, "P"), ("2", False, None)], "id string, f boolean, porte string")
    found = baskets(rows, "id", {"f": "reg"}, {"porte": "porte="})
    assert {r.id: sorted(r.itens) for r in found.collect()} == {"1": ["porte=P", "porte=Q", "reg"], "2": []}
    assert associations(found.where("id = 'none'"), ["reg"], f"{tmp_path}/none").count() == 0


def test_subtotals_tell_a_missing_value_from_a_total(spark):
    schema = "situacao string, opcao_mei boolean, opcao_simples boolean, porte string, municipio_nome string"
    registry = spark.createDataFrame([("Ativa", True, None, None, "X"), ("Ativa", True, None, None, "X"), ("Baixada", None, None, "P", None)], schema)
    got = {tuple(r)[:5]: r.n for r in registry_cube(registry).collect()}
    assert got[15, None, None, None, None] == 3 and got[0, "Ativa", "MEI", None, "X"] == 2
    assert got[13, None, None, None, None] == 2 and got[13, None, None, "P", None] == 1  # by size only
    assert got[14, None, None, None, None] == 1  # by city only: the row without a city
    assert registry_cube(registry.limit(0)).count() == 0


def test_debtors_of_several_months_and_deliveries_count_once(spark):
    n = 60_000
    debt = spark.range(n).select((F.col("id") % 40_000).cast("string").alias("cnpj"), F.add_months(F.lit(dt.date(2020, 1, 15)), (F.col("id") % 3).cast("int")).alias("data_inscricao"))
    written = monthly_debtors(debt).unionByName(monthly_debtors(debt.where("id < 1000")))
    spans = [(1, 1), (1, 2), (1, 3), (3, 5), (6, 7)]
    periods = spark.createDataFrame([(dt.date(2020, a, 1), dt.date(2020, b, 1)) for a, b in spans], "de date, ate date")
    got = {(r.de.month, r.ate.month): r.n_devedores for r in debtors_in_periods(written, periods).collect()}
    want = {s: len({i % 40_000 for i in range(n) if s[0] <= i % 3 + 1 <= s[1]}) for s in spans}
    assert got == {s: pytest.approx(v, rel=0.05) for s, v in want.items()} and got[6, 7] == 0
