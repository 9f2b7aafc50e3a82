"""Explorer filters, sorting, paging and export on hand-built rows and the test tables."""

from __future__ import annotations

import csv
import glob
from decimal import Decimal

import pytest

from regiscope.operators import explorer as X
from regiscope.plans import explorer as P
from regiscope.plans import inputs
from regiscope.sources import write_csv

SCHEMA = ("cnpj string, razao_social string, cnae_principal string, email string, telefone string, "
          "divida decimal(18,2), flag_pgfn boolean, flag_comex boolean, qtd_socios int")

# Made-up names and contacts for the test.
ROWS = [
    ("11.222.333/0001-81", "INDÚSTRIA São João", "6201-5/01", "a@b.c", None, Decimal("0"), False, True, 2),
    ("11222333000262", "Industria do Sul", "6201501", "  ", "(51) 0000-1111", Decimal("150000"), True, None, 5),
    ("22333444000190", "Indústria decomposta", "", None, "NAO INFORMADO", Decimal("100000"), True, False, None),
    ("33444555000102", "100% _x' \\ ltda", None, "nao tem", "", Decimal("999999.99"), True, True, 7),
    ("44555666000107", None, "4781400", "", None, Decimal("1000000"), True, False, 1),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _ids(df):
    return sorted(r["cnpj"] for r in df.collect())


def test_name_search_ignores_case_and_accents(rows):
    got = _ids(X.apply(rows, X.name_predicate("industria")))
    assert got == ["11.222.333/0001-81", "11222333000262", "22333444000190"]
    assert _ids(X.apply(rows, X.name_predicate("INDÚSTRIA"))) == got
    assert _ids(X.apply(rows, X.name_predicate("100% _x' \\"))) == ["33444555000102"]
    assert X.name_predicate("") is None


def test_activity_prefix_compares_digits(rows):
    assert _ids(X.apply(rows, X.activity_prefix_predicate("62015"))) == ["11.222.333/0001-81", "11222333000262"]
    assert X.activity_prefix_predicate("abc") is None


def test_contact_states_partition(rows):
    with_email = set(_ids(X.apply(rows, X.contact_predicate(email=X.WITH))))
    without = set(_ids(X.apply(rows, X.contact_predicate(email=X.WITHOUT))))
    assert with_email == {"11.222.333/0001-81", "33444555000102"}
    assert with_email.isdisjoint(without) and len(with_email | without) == len(ROWS)
    assert _ids(X.apply(rows, X.contact_predicate(telefone=X.WITH))) == ["11222333000262", "22333444000190"]


def test_id_search_digits_only(rows):
    assert _ids(X.apply(rows, X.id_predicate("222.333/0001"))) == ["11.222.333/0001-81"]
    assert _ids(X.apply(rows, X.id_predicate("2223330001"))) == ["11.222.333/0001-81"]
    assert X.id_predicate("abc") is None


def test_register_states_partition_with_null_as_without(rows):
    with_ = set(_ids(X.apply(rows, X.register_predicate({"flag_comex": X.WITH}))))
    without = set(_ids(X.apply(rows, X.register_predicate({"flag_comex": X.WITHOUT}))))
    assert "11222333000262" in without
    assert with_.isdisjoint(without) and len(with_ | without) == len(ROWS)


def test_debt_band_and_partners(rows):
    assert _ids(X.apply(rows, X.debt_band_predicate(100000, 1000000))) == [
        "11222333000262", "22333444000190", "33444555000102"]
    assert len(_ids(X.apply(rows, X.debt_band_predicate(0)))) == len(ROWS)
    assert _ids(X.apply(rows, X.partner_predicate(2, 5))) == ["11.222.333/0001-81", "11222333000262"]
    assert _ids(X.apply(rows, X.partner_predicate(None, 1))) == ["44555666000107"]


def test_without_debt_clears_debt_band():
    q = X.ExplorerQuery(registers={"flag_pgfn": X.WITHOUT}, debt=(100000, None))
    q2 = X.ExplorerQuery(registers={"flag_pgfn": X.WITHOUT})
    assert str(q.predicate()) == str(q2.predicate())


def test_sort_column_must_be_displayed():
    with pytest.raises(ValueError):
        X.check_sort_column("logradouro; DROP TABLE x")


def test_pages_are_disjoint_and_complete(spark, sf001):
    table = P.explorer_table(inputs.tables(spark, sf001)).cache()
    n = table.count()
    size = 100
    seen = []
    order = X.explorer_order("capital_social", False, ["razao_social"])
    from regiscope.operators.ranking import top_k

    for page in range((n + size - 1) // size):
        cut = top_k(table, order, size, offset=page * size).collect()
        seen += [r["pos"] for r in cut]
    assert sorted(seen) == list(range(1, n + 1))
    again = P.sorted_page(spark, sf001).collect()
    assert [r["pos"] for r in again] == list(range(101, 151)) or len(again) < 50
    table.unpersist()


def test_filters_reach_the_parquet_scan(spark, sf001, scratch_dir):
    built = P.build_explorer_table(spark, sf001, out_dir=f"{scratch_dir}/explorer")
    q = X.ExplorerQuery(attributes={"situacao": ("Ativa",)}, min_capital=100000, opened_since=2015)
    plan = X.explore(built, q)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    for col in ("situacao", "capital_social", "data_abertura"):
        assert col in plan.split("PushedFilters")[1].split("]")[0]


def test_csv_export_round_trip(spark, scratch_dir):
    # Made-up text with separators, quotes, line breaks and blanks for the test.
    df = spark.createDataFrame(
        [(1, "a;b", 'say "hi"', None, Decimal("10.50")), (2, "  lead and trail  ", "line\nbreak", "", None)],
        "pos int, x string, y string, z string, v decimal(18,2)")
    path = write_csv(df, f"{scratch_dir}/out")
    rows = []
    for f in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(f, encoding="utf-8", newline="") as fh:
            r = list(csv.reader(fh, delimiter=";", quotechar='"'))
            assert r[0] == ["pos", "x", "y", "z", "v"]
            rows += r[1:]
    rows.sort(key=lambda r: int(r[0]))
    assert rows == [["1", "a;b", 'say "hi"', "", "10.50"], ["2", "  lead and trail  ", "line\nbreak", "", ""]]


def test_export_filtered_csv_matches_returned_rows(spark, sf01, scratch_dir):
    out = f"{scratch_dir}/export"
    q = X.ExplorerQuery(attributes={"situacao": ("Ativa",)}, sort="capital_social", ascending=False)
    got = P.export_filtered_csv(spark, sf01, q, out_dir=out)
    n = got.count()
    assert sorted(r["pos"] for r in got.collect()) == list(range(1, n + 1))
    files = sorted(glob.glob(f"{out}/part-*.csv"))
    positions = []
    for f in files:
        with open(f, encoding="utf-8", newline="") as fh:
            positions += [int(r[0]) for r in list(csv.reader(fh, delimiter=";"))[1:]]
    assert positions == list(range(1, n + 1))
    caps = [r["capital_social"] for r in got.orderBy("pos").collect()]
    non_null = [c for c in caps if c is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(c is None for c in caps[len(non_null):])


def test_named_filters_equal_predicates(rows):
    assert _ids(X.filter_name(rows, "industria")) == _ids(X.apply(rows, X.name_predicate("industria")))
    assert _ids(X.filter_debt(rows, 100000)) == _ids(X.apply(rows, X.debt_band_predicate(100000)))
    assert _ids(X.filter_id(rows, "abc")) == _ids(rows)
    page = X.page_results(rows, page=2, size=2, col="divida", ascending=False).collect()
    assert [r["pos"] for r in page] == [3, 4]
    ordered = [r["cnpj"] for r in X.sort_results(rows, "divida", ascending=False).collect()]
    assert [r["cnpj"] for r in page] == ordered[2:4]


def test_top_debtors_without_dedupe_keeps_repeated_rows(spark, odd):
    from regiscope.operators import overview as OV
    from regiscope.plans import inputs

    t = inputs.tables(spark, odd)
    rows = OV.top_debtors(t.establishments, t.debt_records, k=50, dedupe=False).collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    debts = [r["divida"] for r in rows]
    assert debts == sorted(debts, reverse=True)


def test_sector_filter_uses_division_ranges(spark, rows):
    sectors = spark.createDataFrame([("C", "Industria", 10, 33), ("J", "Informacao", 58, 63),
                                     ("K", "Financeiro", 64, 66)],
                                    "secao string, nome string, divisao_inicio int, divisao_fim int")
    assert _ids(X.filter_sector(rows, sectors, ["J"])) == ["11.222.333/0001-81", "11222333000262"]
    assert _ids(X.filter_sector(rows, sectors, ["C", "K"])) == []
    assert len(_ids(X.filter_sector(rows, sectors, []))) == len(ROWS)
    q = X.ExplorerQuery(sectors=("J",), name="sul")
    assert _ids(X.explore(rows, q, sectors)) == ["11222333000262"]
