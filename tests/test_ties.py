"""Companies tied by contacts and by similar names, on made-up rows."""

from __future__ import annotations

import random

from regiscope.operators.contacts import company_contacts, contact_groups

REGISTRY = "cnpj string, telefone string, email string, logradouro string, cep string"


def _groups(pairs: list[tuple[str, int]]) -> dict[int, int]:
    """Smallest company that each one reaches over shared contacts, by plain search."""
    of_contact, of_company, root = {}, {}, {}
    for contact, company in pairs:
        of_contact.setdefault(contact, []).append(company)
        of_company.setdefault(company, []).append(contact)
    for start in sorted(of_company):
        waiting = [start] if start not in root else []
        while waiting:
            company = waiting.pop()
            if company not in root:
                root[company] = start
                waiting += [other for contact in of_company[company] for other in of_contact.pop(contact, [])]
    return root


def test_kinds_of_contacts(spark):
    rows = [("11.111.111/0001-01", "(51) 3-4", " A@b.C ", "Rua  É 5", "90.000-1"), ("11111111000101", "513 4", "a at b", "RUA É", "900001"), ("111", "1", "x@y", "R 1", "1"), ("22222222000101", "-", "\t", "R 1", " ")]
    got = {tuple(r) for r in company_contacts(spark.createDataFrame(rows, REGISTRY)).collect()}
    assert got == {(11111111, "t5134"), (11111111, "ea@b.c"), (11111111, "a900001 rua e 5")}


def test_groups_equal_a_plain_search_also_with_one_phone_in_a_third_of_the_rows(spark, tmp_path):
    rnd = random.Random(4)
    ids = [f"{i * 37 % 100_000_000:08}0001{i % 100:02}" for i in range(1, 3001)]
    rows = [(ids[i], "555" if i % 3 == 0 else str(rnd.randrange(10**6, 10**6 + 4000)), f"{rnd.randrange(6000)}@x" if rnd.random() < 0.3 else None, None, None) for i in range(3000)]
    registry = spark.createDataFrame(rows + rows[:50], REGISTRY).repartition(6)
    root = _groups([(r.contato, r.empresa) for r in company_contacts(registry).collect()])
    sizes = {r: list(root.values()).count(r) for r in set(root.values())}
    got = [tuple(r) for r in contact_groups(registry, str(tmp_path / "rounds")).collect()]
    assert sorted(got) == sorted((f"{c:08}", f"{r:08}", sizes[r]) for c, r in root.items() if sizes[r] > 1) and max(sizes.values()) > 1000
