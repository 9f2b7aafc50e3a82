"""Jobs over time on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiscope.operators.periods import status_periods, status_statements, survival, totals_as_of

A = "11111111000101"


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 6, day, hour)


@pytest.fixture(scope="module")
def statements(spark):
    registry = [(A, "Suspensa", dt.date(2026, 6, 1)), ("11.111.111/0001-01", "Ativa", dt.date(2026, 6, 1)), ("5", "Ativa", None)]
    updates = [  # the feed in any order: a late row, a redelivered one, and two for one instant
        (4, A, _at(3), _at(9), "Baixada"), (1, A, _at(2), _at(2), "Ativa"), (1, A, _at(2), _at(2), "Ativa"), (3, A, _at(3), _at(8), "Inapta"),
        (5, A, _at(3, 5), _at(3, 5), "Baixada"), (6, A, _at(3, 7), _at(3, 7), "Ativa"), (7, "9", _at(4), _at(4), "Nula")]
    feed = spark.createDataFrame(updates, "update_id long, cnpj string, changed_at timestamp, received_at timestamp, situacao string")
    return status_statements(spark.createDataFrame(registry, "cnpj string, situacao string, data_situacao date"), feed)


def test_periods_join_up_and_differ(statements):
    got = [tuple(r) for r in status_periods(statements).orderBy("cnpj", "desde").collect()]
    assert got == [(A, "Ativa", _at(1), _at(3)), (A, "Baixada", _at(3), _at(3, 7)), (A, "Ativa", _at(3, 7), None), ("9", "Nula", _at(4), None)]


def test_an_id_with_a_third_of_all_changes_is_not_ordered_by_one_task(spark):
    n = 20_000
    rows = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("cnpj"), F.concat(F.lit("s"), F.col("id") % 7).alias("situacao"),
                                 (F.lit("2026-01-01").cast("timestamp") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("desde"))
    periods = status_periods(rows)
    assert periods.count() == n and periods.where("ate is null").count() == n - -(-n // 3) + 1
    hot = periods.where("cnpj = 'hot'").orderBy("desde").collect()
    assert all(a.ate == b.desde for a, b in zip(hot, hot[1:]))


def test_totals_count_events_of_the_same_day_once(spark):
    def day(n: int) -> dt.date:
        return dt.date(2020, 1, n)

    events = spark.createDataFrame([(A, day(2), 5), (A, day(2), 1), (A, day(4), 7), ("x", day(1), 9)], "cnpj string, dia date, valor long")
    moments = spark.createDataFrame([(A, day(1), 1), (A, day(2), 2), (A, day(2), 3), (A, day(9), 4), ("y", day(9), 5)], "cnpj string, dia date, nr int")
    got = {r.nr: (r.soma, r.ultima) for r in totals_as_of(events, moments, "cnpj", "dia", {"soma": "valor"}, "ultima").collect()}
    assert got == {1: (0, None), 2: (6, day(2)), 3: (6, day(2)), 4: (13, day(4)), 5: (0, None)}


def test_survival_of_a_worked_example(spark):
    ages = spark.createDataFrame([("01", 100, True), ("01", 200, False), ("01", 300, True), ("01", 900, False), (None, 400, False)], "divisao string, idade int, encerrou boolean")
    got = sorted((tuple(r) for r in survival(ages, "divisao", {1: F.lit(365.25), 2: F.lit(730.5), 3: F.lit(1095.75)}).collect()), key=repr)
    assert got == [("01", 1, 1, 0.375), ("01", 2, 1, 0.375), (None, 1, 1, 1.0)]
