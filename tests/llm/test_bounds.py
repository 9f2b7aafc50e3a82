"""Hashes, toxicity scores and tokens of long texts, against plain versions. All texts are made up."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from regiscope.llm import quality_rules, suffix_array_dedup, textarrays, toxicity


def test_hashes_do_not_depend_on_where_a_span_lies(monkeypatch):
    rnd = np.random.default_rng(5)
    data = rnd.integers(97, 100, 5000).astype(np.uint8)
    starts = np.arange(0, 4900, 7)
    ends = np.minimum(starts + rnd.integers(0, 7, len(starts)) + np.where(starts == 700, 0, 0), 5000)
    starts, ends = np.append(starts, 4900), np.append(ends, 5000)
    textarrays.span_hashes(data[:1], starts[:1], starts[:1])
    whole = textarrays.span_hashes(data, starts, ends)
    seen = {}
    for value, a, b in zip(whole.tolist(), starts.tolist(), ends.tolist(), strict=True):
        assert seen.setdefault(data[a:b].tobytes(), value) == value
    assert len(set(seen.values())) == len(seen)


def test_a_span_longer_than_a_slice_hashes_alike_at_any_place():
    n = textarrays.SLICE_BYTES
    long = np.tile(np.arange(97, 120, dtype=np.uint8), n // 10)
    data = np.concatenate([long, [32], long, [32], long[:-1], [33]]).astype(np.uint8)
    ends = np.cumsum([len(long), len(long) + 1, len(long) + 1])
    found = textarrays.span_hashes(data, ends - len(long), ends)
    assert found[0] == found[1] != found[2] and len(textarrays._powers) == n + 1


def test_scores_equal_a_plain_noisy_or(spark):
    rnd = random.Random(3)
    words = ["vile", "thing", "calm", "river", "stone"]
    weights = np.zeros(1 << toxicity.FEATURE_BITS)
    parts = toxicity.sentences(*textarrays.text_bytes(pa.array([" ".join(words)])))[0]
    value = dict(zip(words, [7.5, 4.4, 0.0, 0.9, 0.0], strict=True))
    for word, feature in zip(words, parts, strict=True):
        weights[feature] = value[word]
    texts = [". ".join(" ".join(rnd.choices(words, k=3)) for _ in range(rnd.randrange(1, 60))) for _ in range(60)] + [". ".join(["thing"] * 100)]

    def chance(total: float) -> float:
        return 1 / (1 + math.exp(-total))

    got = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), weights).collect()
    for row, text in zip(got, texts, strict=True):
        safe = 1.0
        for sentence in text.split(". "):
            total = sum(value[w] for w in sentence.split())
            safe *= (1 - chance(total + toxicity.BIAS)) / (1 - chance(toxicity.BIAS))
        assert abs(row.toxicity - (1 - safe)) < 1e-6
    assert 0.9 < got[-1].toxicity < 0.96  # many faint suspicions add up


def test_training_text_is_cut_in_portions():
    texts = pa.array(["one two. three"] * 300_000)
    feature, edges, of_text = toxicity._cut(texts)
    assert len(feature) == 900_000 and len(edges) == 600_001 and edges[-1] == 900_000 and (np.diff(of_text) == 2).all()
    assert (feature.reshape(-1, 3) == feature[:3]).all()


def test_two_long_texts_of_one_letter_are_judged_in_bounded_memory():
    strings = pa.array([b"a" * 6_000_000, b"a" * 5_000_000 + b"b" * 60], pa.large_binary())
    tracemalloc.start()
    string, offset, run = suffix_array_dedup.ByteWindows().judge(strings, np.array([1, 2]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (string == 1).all() and offset[0] == 0 and run.sum() == 5_000_000 - 49 and (offset[1:] == np.cumsum(run)[:-1]).all()
    assert peak < 250 << 20  # fifty bytes for each place would be 550 MB


def test_columns_named_like_results_do_no_harm(spark):
    names = ["toxicity", "offending", "component", "component_id", "kept", "mark", "id", "passes", "finish", "target", "n_words", "vote_length", "quality"]
    docs = spark.createDataFrame([(i, f"some words of text {i} about rivers", "web", "en", 30) for i in range(6)], "doc_id long, text string, source string, lang string, n_chars int")
    docs = docs.select("*", *(F.lit("own").alias(name) for name in names))
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.mask_personal_data, corpus_pipeline.mix_sources):
        result = stage(spark, docs, "")
        assert result.columns == docs.columns and result.select(*names).distinct().collect() == [("own",) * len(names)]
    scored = toxicity.score_toxicity(docs, np.zeros(1 << toxicity.FEATURE_BITS))
    assert len(set(scored.columns)) == len(scored.columns) and scored.first().toxicity == 0 and scored.first().kept == "own"
    judged = quality_rules.judge_quality(docs)
    assert len(set(judged.columns)) == len(judged.columns) and {(r.n_words, r.kept, r.mark) for r in judged.collect()} == {(7, False, "own")}
