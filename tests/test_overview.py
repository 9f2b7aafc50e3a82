"""Overview panels: laws between panels, the snapshot document and the sketches."""

from __future__ import annotations

import json
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regiscope.plans import overview as O
from regiscope.plans.explorer import explorer_table


@pytest.fixture(scope="module")
def panels(spark, sf01):
    return {
        name: getattr(O, name)(spark, sf01).collect()
        for name in ("registry_totals", "count_by_status", "count_by_regime", "count_by_size",
                     "regime_by_size", "capital_histogram", "debt_totals", "openings_by_year",
                     "opening_survival", "flag_counts")
    }


def test_status_counts_add_up(panels):
    total = panels["registry_totals"][0]
    assert sum(r["n"] for r in panels["count_by_status"]) == total["total"]
    ativa = [r["n"] for r in panels["count_by_status"] if r["situacao"] == "Ativa"]
    assert ativa == [total["total_ativas"]]


def test_active_panels_add_up_and_margins_agree(panels):
    active = panels["registry_totals"][0]["total_ativas"]
    for name in ("count_by_regime", "count_by_size", "regime_by_size", "capital_histogram"):
        assert sum(r["n"] for r in panels[name]) == active, name
    by_regime, by_size = {}, {}
    for r in panels["regime_by_size"]:
        by_regime[r["regime"]] = by_regime.get(r["regime"], 0) + r["n"]
        by_size[r["porte"]] = by_size.get(r["porte"], 0) + r["n"]
    assert by_regime == {r["regime"]: r["n"] for r in panels["count_by_regime"]}
    assert by_size == {r["porte"]: r["n"] for r in panels["count_by_size"]}
    assert len(panels["capital_histogram"]) == 5


def test_debt_parts_add_up(panels):
    d = panels["debt_totals"][0]
    assert d["previdenciario"] + d["nao_previdenciario"] + d["fgts"] == d["total"]
    pgfn = [r["n"] for r in panels["flag_counts"] if r["rotulo"] == "Divida Ativa Uniao (PGFN)"]
    assert len(panels["flag_counts"]) == 7 and pgfn[0] >= d["cnpjs_com_divida"]


def test_survival_matches_openings(panels):
    opened = {r["ano"]: r["n"] for r in panels["openings_by_year"]}
    assert {r["ano"]: r["abertas"] for r in panels["opening_survival"]} == opened
    assert all(0 <= r["taxa_ativas"] <= 1 for r in panels["opening_survival"])


def test_snapshot_holds_the_panels(spark, sf01, scratch_dir, panels):
    doc = O.overview_snapshot(spark, sf01, out_dir=f"{scratch_dir}/doc").first()
    files = glob.glob(f"{scratch_dir}/doc/*.json")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert json.loads(fh.readline())["gerado_em"] == "31/05/2026"
    assert doc["total"] == panels["registry_totals"][0]["total"]
    status = [(r["situacao"], r["n"]) for r in doc["por_situacao"]]
    assert status == sorted(((r["situacao"], r["n"]) for r in panels["count_by_status"]),
                            key=lambda x: (-x[1], x[0]))
    assert [r["ano"] for r in doc["por_ano"]] == sorted(r["ano"] for r in panels["openings_by_year"])
    assert doc["flags"] == {r["rotulo"]: r["n"] for r in panels["flag_counts"]}
    assert doc["pgfn"]["total"] == panels["debt_totals"][0]["total"]
    assert [r["pos"] for r in doc["pgfn_top"]] == list(range(1, len(doc["pgfn_top"]) + 1))
    assert sorted(doc["regime_x_porte"], key=str) == sorted(
        [type(doc["regime_x_porte"][0])(**r.asDict()) for r in panels["regime_by_size"]], key=str)


def test_capital_quantiles_rank_error(spark, sf01):
    from regiscope.plans import inputs

    reg = inputs.tables(spark, sf01).establishments
    values = sorted(float(r["capital_social"]) for r in
                    reg.where((F.col("situacao") == "Ativa") & F.col("capital_social").isNotNull())
                    .select("capital_social").collect())
    n = len(values)
    got = O.capital_quantiles(spark, sf01).orderBy("q").collect()
    assert [round(r["q"], 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    prev = None
    for r in got:
        below = sum(1 for v in values if v < r["valor"])
        at_or_below = sum(1 for v in values if v <= r["valor"])
        assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n
        assert prev is None or r["valor"] >= prev
        prev = r["valor"]


def test_distinct_roots_within_five_percent(spark, sf01):
    from regiscope.functions import id_key
    from regiscope.plans import inputs

    reg = inputs.tables(spark, sf01).establishments
    key = id_key("cnpj")
    exact = {r["municipio_nome"]: r["n"] for r in
             reg.where((F.col("situacao") == "Ativa") & F.col("municipio_nome").isNotNull()
                       & (F.length(key) == 14))
             .groupBy("municipio_nome").agg(F.countDistinct(F.substring(key, 1, 8)).alias("n")).collect()}
    approx = {r["municipio_nome"]: r["n_raizes"] for r in O.distinct_roots_by_municipality(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n and approx[m] >= 1


def test_top_debtors_one_row_per_id(spark, odd):
    rows = O.top_debtors(spark, odd).collect()
    ids = [r["cnpj"] for r in rows]
    assert len(ids) == len(set(ids)) <= 20
    debts = [r["divida"] for r in rows]
    assert debts == sorted(debts, reverse=True) and all(isinstance(d, Decimal) for d in debts)


def test_snapshot_arrays_equal_panel_jobs(spark, sf01):
    from regiscope.plans import inputs

    t = inputs.tables(spark, sf01)
    doc = O.snapshot_frame(t, explorer_table(t)).first()

    def as_rows(arr):
        return [tuple(x.asDict().values()) for x in arr]

    def by_n(df, key):
        rows = [tuple(r) for r in df.collect()]
        return sorted(rows, key=lambda r: (-r[-1], r[0] is None, r[0] or ""))

    assert as_rows(doc["por_regime"]) == by_n(O.count_by_regime(spark, sf01), "regime")
    assert as_rows(doc["por_porte"]) == by_n(O.count_by_size(spark, sf01), "porte")
    assert as_rows(doc["capital_buckets"]) == by_n(O.capital_histogram(spark, sf01), "faixa")
    for name, job in (("por_natureza", O.top_legal_natures), ("top_cnae", O.top_activities),
                      ("top_municipio", O.top_municipalities), ("pgfn_top", O.top_debtors)):
        want = [tuple(r) for r in job(spark, sf01).orderBy("pos").collect()]
        assert as_rows(doc[name]) == want, name
    assert doc["total_ativas"] == O.registry_totals(spark, sf01).first()["total_ativas"]


def test_debt_concentration_bands_add_up(spark, sf01):
    bands = O.debt_concentration(spark, sf01).orderBy("decil").collect()
    totals = O.debt_totals(spark, sf01).first()
    assert [r["decil"] for r in bands] == sorted({r["decil"] for r in bands})
    assert all(1 <= r["decil"] <= 10 for r in bands)
    assert sum(r["devedores"] for r in bands) == totals["cnpjs_com_divida"]
    assert sum(r["divida"] for r in bands) == totals["total"]
    assert abs(sum(r["participacao"] for r in bands) - 1.0) < 1e-9
    limits = [r["limite_superior"] for r in bands]
    assert limits == sorted(limits)
    sizes = [r["devedores"] for r in bands]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) + 2


def test_growth_by_month_on_built_rows(spark):
    import datetime as dt

    from regiscope.operators.overview import growth_by_month

    d = dt.date
    rows = [
        # opened and closed in the same month: one opening, one closure, balance 0
        ("A", "Baixada", d(2020, 3, 28), d(2020, 3, 2)),
        # still active: its status date is not a closure
        ("A", "Ativa", d(2020, 3, 5), d(2020, 3, 9)),
        # closed without a status date: the opening counts, the closure cannot be dated
        ("A", "Baixada", None, d(2020, 4, 1)),
        # opened before 1990, closed inside the range: only the closure counts
        ("B", "Baixada", d(1995, 7, 31), d(1980, 1, 1)),
        # no municipality: its own group
        (None, "Inapta", d(2001, 1, 1), d(2001, 1, 31)),
        # opened after the last year of the range: nothing counts
        ("B", "Ativa", None, d(2027, 2, 1)),
    ]
    df = spark.createDataFrame(rows, "municipio_nome string, situacao string, "
                                     "data_situacao date, data_abertura date")
    got = {(r["municipio"], r["mes"]): (r["aberturas"], r["baixas"], r["saldo"])
           for r in growth_by_month(df).collect()}
    assert got == {
        ("A", d(2020, 3, 1)): (2, 1, 1),
        ("A", d(2020, 4, 1)): (1, 0, 1),
        ("B", d(1995, 7, 1)): (0, 1, -1),
        (None, d(2001, 1, 1)): (1, 0, 1),
    }
