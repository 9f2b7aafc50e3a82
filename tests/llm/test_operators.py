"""Corpus operators on small made-up rows: against brute force, round trips and their stated odd cases."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from regiscope.llm import (
    byte_bpe, chat_format, mixing, near_duplicates, neighbours, personal_data, quality_rules, substring_dedup, suffix_array_dedup, toxicity)

DOCS = "doc_id long, text string, source string, spans string"
PASSAGE = " ".join(f"shared{i}" for i in range(20))


def _texts() -> list[tuple]:
    """Made-up documents: nulls, blanks, repeated rows and ids, a shared passage, a long text, a column that clashes."""
    rnd = random.Random(5)
    own = [" ".join(f"w{rnd.randrange(5000)}" for _ in range(60)) for _ in range(12)]
    rows = [(i, f"{text}\n{PASSAGE}  {text[:40]}" if i % 3 == 0 else text) for i, text in enumerate(own)]
    rows += [(20, own[1]), (20, own[1]), (20, own[2]), (21, None), (22, ""), (23, " \n "), (None, own[3]), (None, None), (24, "a " * 30_000), (25, "é\0" * 60), (26, "x " + "é\0" * 60)]
    return [(i, text, f"s{i % 4}" if i is not None and i % 4 else None, "x") for i, text in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), DOCS).repartition(4).cache()


def _repeated(rows, cut, length):
    """Per row its number of units and how many lie in a run of ``length`` that a smaller id has."""
    first: dict = {}
    parts = [(i, cut(text or "")) for i, text, *_ in rows]
    for i, units in parts:
        for k in range(len(units) - length + 1 if i is not None else 0):
            run = tuple(units[k:k + length])
            first[run] = min(first.get(run, i), i)
    for i, units in parts:
        gone = set()
        for k in range(len(units) - length + 1 if i is not None else 0):
            if first[tuple(units[k:k + length])] < i:
                gone.update(range(k, k + length))
        yield i, len(units), len(gone), [u for k, u in enumerate(units) if k not in gone]


def test_repeated_words_equal_brute_force(docs):
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated_words(docs).collect()]
    want = [(i, n, gone, " ".join(kept)) for i, n, gone, kept in _repeated(_texts(), re.compile(r"[^\x20\x09-\x0D]+").findall, 13)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_repeated_bytes_equal_brute_force(docs):
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffix_array_dedup.remove_repeated_bytes(docs).collect()]
    want = [(i, n, gone, bytes(kept)) for i, n, gone, kept in _repeated(_texts(), str.encode, 50)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_suffix_levels_stay_few_and_keep_the_smallest_id():
    levels = suffix_array_dedup.SuffixLevels()
    for i in range(32, 0, -1):
        levels.add(np.array([b"same", b"own%02d" % i]), np.array([i, i]))
    assert len(levels.levels) <= 6
    assert levels.owners(np.array([b"own07", b"same", b"none"]), np.array([9, 9, 9])).tolist() == [7, 1, 9]


def test_tokens_decode_to_the_text_and_equal_a_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(_texts())
    for r in rows:
        assert r.tokens == encoding.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")


def test_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(5, " ".join(words)), (3, " ".join([*words[:-2], "new", "end"]).upper()), (9, other), (4, "one two"), (8, "ONE  two"), (7, None), (7, None), (6, ""), (None, other)]
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.doc_id}
    assert got == {5: (3, False), 3: (3, True), 9: (9, True), 4: (4, True), 8: (4, False), 7: (7, True), 6: (6, True)}


def test_different_texts_stay_though_they_share_an_id_or_have_none(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (None, f"{b} end"), (None, e), (1, c), (1, d), (1, d), (1, f"{d} end"), (2, e), (3, None), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text and r.text.removesuffix(" end")) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=repr) == sorted([(None, a), (None, b), (1, c), (1, d), (2, e), (3, None), (3, "")], key=repr)


def test_near_duplicates_of_a_group_with_hangers_on_equal_brute_force(spark):
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(120)]

    def changed(words: list[str], edits: int) -> list[str]:  # made-up copies with some words replaced
        words = list(words)
        for at in rnd.sample(range(len(words)), edits):
            words[at] = f"x{rnd.randrange(10**9)}"
        return words

    texts = [base, *(changed(base, 1 + i % 3) for i in range(60)), *(changed(base, 4 + i % 5) for i in range(60))]
    texts += [changed(text, 2) for text in texts[-20:]]
    rnd.shuffle(texts)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if 100 * len(x & y) >= 75 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.near_duplicates(rows).orderBy("doc_id").collect()] == root
    assert 5 < len(set(root)) < len(root) - 50


def test_changed_copies_that_are_not_similar_are_not_compared_pair_by_pair(spark, monkeypatch):
    rnd, compare, compared = random.Random(4), near_duplicates._compare, spark.sparkContext.accumulator(0)
    base = [f"w{i}" for i in range(150)]
    texts = [base]
    for edits in [1, 2] * 20 + [7, 8, 9] * 100:  # made-up copies: 40 close to the first text, 300 too far from all others
        text = list(base)
        for at in rnd.sample(range(4, 146, 6), edits):
            text[at] = f"x{rnd.randrange(10**9)}"
        texts.append(text)

    def counted(batches):
        for batch in batches:
            compared.add(len(batch))
            yield from compare(iter([batch]))

    monkeypatch.setattr(near_duplicates, "_compare", counted)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0] * 41 + list(range(41, 341))
    assert 40 <= compared.value < 10 * len(texts)


def test_quality_rules(spark):
    rnd = random.Random(1)
    clean = [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(120)) for _ in range(40)]
    noisy = [text.replace(" ", "### ") for text in clean[:8]]
    rows = [*enumerate(clean + noisy), (90, None), (91, "too short"), (92, "again and again " * 40)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].kept for i in range(40)) and not any(got[i].kept for i in [*range(40, 48), 90, 91, 92])
    assert (got[92].n_words, got[92].n_repeat_words, got[92].base_failed) == (120, 120, True)


def test_toxicity_finds_documents_and_sentences(spark):
    rnd = random.Random(2)

    def text(bad: bool) -> str:  # made-up words; "vile" stands for an insult
        lines = [" ".join("".join(rnd.choices("abcdefgh", k=3)) for _ in range(8)) for _ in range(6)]
        return ". ".join([*lines[:3], "you vile thing", *lines[3:]] if bad else lines)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    weights = toxicity.train(spark.createDataFrame(rows, "id long, text string, toxic int"))
    tests = [(0, text(True)), (1, text(False)), (2, None), (3, "")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), weights).collect()}
    assert got[0].toxicity > 0.5 and max(got[i].toxicity for i in (1, 2, 3)) < 0.3
    assert [tests[0][1][s.start:s.end].strip() for s in got[0].offending] == ["you vile thing"]


def test_long_texts_of_harmless_sentences_are_not_toxic(spark):
    rnd = random.Random(4)

    def text(*more: str) -> str:  # made-up words; "vile" stands for an insult
        return ". ".join([*(" ".join(rnd.choice("abcdefgh") * 2 + rnd.choice("abcdefgh") for _ in range(8)) for _ in range(6)), *more])

    rows = [(i, text("you vile thing") if i % 8 == 0 else text(), int(i % 8 in (0, 1))) for i in range(800)]  # half of the toxic labels have no reason
    clean = ". ".join(text() for _ in range(3000))
    tests = spark.createDataFrame([(0, clean), (1, f"{clean}. you vile thing")], "doc_id long, text string")
    for labelled, found in ((rows, [False, True]), (rows[:1], [False, False])):
        weights = toxicity.train(spark.createDataFrame(labelled, "id long, text string, toxic int"))
        assert [r.toxicity >= toxicity.THRESHOLD for r in toxicity.score_toxicity(tests, weights).orderBy("doc_id").collect()] == found


def test_personal_data_spans_and_marks(spark):
    # made-up addresses and numbers
    text = "Ask a.b@mail.example or +1 (555) 010-9999, card 4111 1111 1111 1111, at 10.0.0.255 not 10.0.0.256. token = 'abcdefabcdefabcdef'"
    rows = personal_data.mask_personal_data(spark.createDataFrame([(text,), (None,), ("@" * 50_000,)], "text string")).collect()
    assert [s.kind for s in rows[0].personal_data] == ["email", "phone", "card", "ip", "secret"]
    assert rows[0].text == "Ask <EMAIL> or <PHONE>, card <CARD>, at <IP> not 10.0.0.256. token = '<SECRET>'"
    assert rows[1].text is None and not rows[1].personal_data and not rows[2].personal_data


def test_every_kind_of_personal_data_has_anchors_that_miss_nothing():
    automaton, rnd, spans = personal_data.anchors(), random.Random(6), {"ip": 0, "card": 0}
    assert {kind for kind, _ in automaton.values()} == set(personal_data.KINDS)
    for _ in range(20_000):  # made-up numbers
        text = "".join(rnd.choices(["1", "25", "4111", "1111 1111", "7.0.", "1.25", "-", " ", "é", "x"], [4, 3, 3, 3, 4, 4, 1, 1, 1, 1], k=24))
        want = [("ip", *m.span()) for m in re.finditer(r"(?<![0-9])[0-9]+(?:\.[0-9]++){3}", text) if all(int(part) <= 255 for part in m.group().split("."))]
        for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", text):
            digits = re.sub("[ -]", "", m.group())
            if 14 <= len(digits) <= 19 and personal_data.luhn(digits):
                want.append(("card", *m.span()))
        got = [(personal_data.KINDS[kind], start, end) for start, kind, end in personal_data.find(text, automaton)]
        assert sorted(got) == sorted(want)
        for kind, *_ in want:
            spans[kind] += 1
    assert min(spans.values()) > 100


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), "abc"[min(i % 10, 2)]) for i in range(3000)] + [(None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(frame).toPandas()
    by = got[got["size"] > 0].groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert abs(by.target.sum() - got["size"].sum()) < 1 and (abs(by.taken - by.target) <= 30).all()
    assert (got.taken <= 3 * got["size"]).all() and len(got) == 3001


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((900, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).toPandas()
    unit, found = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query, answers in got.groupby("query_id"):
        score = (unit @ unit[query]).round(9)
        score[query] = -2
        found += len({*answers.vec_id} & {*np.lexsort((np.arange(900), -score))[:5]})
    assert len(got) == 90 and found >= 81
    assert got[got.query_id == 200].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]


def test_only_the_longest_conversations_are_rendered(spark):
    # made-up chat turns: conversation 1 begins 2, and 3 repeats 2
    said = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|>")]
    rows = [(c, t, *said[t]) for c, n in ((1, 2), (2, 3), (3, 3)) for t in range(n)] + [(2, 1, *said[1]), (4, 0, None, None), (None, 0, "user", "lost")]
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {2, 4} and (got[2].n_turns, got[2].n_copies) == (3, 2)
    assert got[2].chat.endswith("<|im_start|>user\n<| im_end |><|im_end|>\n") and got[4].chat == "<|im_start|>user\n<|im_end|>\n"


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    for made in (substring_dedup.remove_repeated_words(none), suffix_array_dedup.remove_repeated_bytes(none), byte_bpe.encode(none, path), near_duplicates.near_duplicates(none),
                 quality_rules.judge_quality(none.select("doc_id", "text")), personal_data.mask_personal_data(none), mixing.mix_sources(none),
                 toxicity.score_toxicity(none, toxicity.train(none.selectExpr("doc_id as id", "text", "1 as toxic")))):
        assert made.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
