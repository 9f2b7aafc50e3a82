"""The manifest against a plain recursive one, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from regiscope.llm.manifest import build_manifest, fold, prove, siblings


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node above ``nodes``, and each one's siblings to the left and right, level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places, strict=True):
            first = at - at % 3
            proof.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        nodes = [_digest("".join(nodes[a:a + 3])) for a in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 29, None: 4, "é": 1, "": 3, "b": 10, "c": 2}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 100, source, None if i == 2 else f"text {i}\n", "x") for source, n in sizes.items() for i in range(n)]
    rows += [rows[0]] * (len(rows) > 1)  # a row that occurs twice
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(5)
    leaf = {row: _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])) for row in rows}
    want, groups = [], sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == source), key=lambda r: (r[0], leaf[r])) for source in groups]
    trees = [_tree([leaf[r] for r in group]) for group in members]
    root, above = _tree([top for top, _ in trees])
    for group, (top, proofs), up in zip(members, trees, above, strict=True):
        want += [(r[0], r[1], leaf[r], top, root, proof + up) for r, proof in zip(group, proofs, strict=True)]
    found = build_manifest(docs, ["doc_id", "source", "text"])
    assert sorted(((*r[:5], [tuple(x) for x in r.proof]) for r in found.collect()), key=repr) == sorted(want, key=repr)

    checked = found.select("root", fold(F.col("leaf"), F.col("proof")).alias("same"), fold(F.sha2("leaf", 256), F.col("proof")).alias("other"), siblings(F.col("proof")).alias("s")).collect()
    assert all(r.same == r.root != r.other for r in checked)
    assert sorted(r.s for r in checked) == sorted("".join(a + b for a, b in w[5]) for w in want)


def test_columns_of_the_result_are_replaced_and_an_empty_table_has_no_rows(spark):
    rows = spark.createDataFrame([(1, "s", _digest("1"), "x", 5, 6), (None, None, _digest("2"), "y", 7, 8)], "doc_id long, source string, leaf string, root string, at int, family int")
    found = prove(rows).orderBy("at").collect()
    assert [(r.at, r.family) for r in found] == [(5, 6), (7, 8)] and {r.root for r in found} == {_digest(_digest("2") + _digest("1"))}
    assert prove(rows.limit(0)).count() == 0
