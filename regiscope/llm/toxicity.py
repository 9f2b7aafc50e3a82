"""Toxicity by multiple-instance learning: labels of documents teach which sentences offend.

A document is toxic if at least one of its sentences is. Each sentence gets a probability from the words
in it, and a document the noisy-or of its sentences: one minus the chance that none offends. Only documents
have labels; the gradient of the noisy-or passes each label on to the sentences that explain it. The trained
sentence scores then locate what offends.

A label that no sentence explains counts as a leak: while fitting, each document has one more chance to be toxic, whatever
its length. A sentence without a suspicious word has none, so a text isn't toxic for being long.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm.textarrays import runs, slices, span_hashes, table_of, text_bytes
from regiscope.sources.tables import read_table

THRESHOLD = 0.3
FEATURE_BITS = 20
#: The classifier is fitted on at most so many labelled documents and bytes of text, chosen by a hash of the id.
TRAINING_DOCUMENTS = 6_000
TRAINING_BYTES = 24 << 20
STEPS = 150
#: Log-odds from which the words of a sentence have to lift it: one faint suspicion hardly counts.
BIAS = -8.0

_SIGNS = table_of(bytes(c for c in range(128) if not chr(c).isalpha()))
_ENDS = table_of(b".!?\n\r")
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words and sentences of a slice of texts.

    Returns the feature of each word, the range of words of each sentence, the sentences' starts and ends in bytes, and the
    range of sentences of each text. A word is a run of letters, whatever their case; bytes above ASCII count as letters.
    """
    begin, end, of_text = runs(~_ENDS[data], offsets)
    lower = _LOWER[data]
    starts, ends, _ = runs(~_SIGNS[data], offsets)
    feature = (span_hashes(lower, starts, ends) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return feature, np.searchsorted(starts, np.append(begin, len(data))), begin, end, of_text


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring edges."""
    total = np.append(0.0, np.cumsum(values))
    return total[edges[1:]] - total[edges[:-1]]


def _safe(weights: np.ndarray, feature: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Logarithm of the chance that each sentence doesn't offend: 0 without suspicious words, as no weight is negative."""
    return np.logaddexp(0.0, BIAS) - np.logaddexp(0.0, _sums(weights[feature], edges) + BIAS)


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, ranges of words and ranges of sentences of all texts, which are cut in portions."""
    data, offsets = text_bytes(texts)
    features, edges, of_text, words, found = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 0, 0
    for a, b in slices(offsets):
        feature, edge, begin, _, ranges = sentences(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        features.append(feature.astype(np.int32))
        edges.append(edge[1:] + words)
        of_text.append(ranges[1:] + found)
        words, found = words + len(feature), found + len(begin)
    return np.concatenate(features), np.concatenate(edges), np.concatenate(of_text)


def fit(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Weight of each feature, by gradient ascent on the likelihood of the documents' labels.

    Only words seen in three documents or more count; a penalty sets those without effect to zero.
    """
    feature, edges, of_text = _cut(texts)
    text_of = np.repeat(np.repeat(np.arange(len(texts)), np.diff(of_text)), np.diff(edges))
    seen, places = np.unique(text_of << FEATURE_BITS | feature, return_index=True)
    documents = np.bincount(seen & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)
    in_toxic = np.bincount(feature[places], weights=toxic[text_of[places]], minlength=1 << FEATURE_BITS)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    lift = (in_toxic - documents * share) / np.sqrt(documents * share * (1 - share) + 1)
    known = np.flatnonzero((documents >= 3) & (np.abs(lift) > 2))
    local = np.full(1 << FEATURE_BITS, len(known))
    local[known] = np.arange(len(known))
    word = local[feature]
    kept = word < len(known)
    edges = np.append(0, np.cumsum(kept))[edges]
    word = word[kept]
    sentence = np.repeat(np.arange(len(edges) - 1), np.diff(edges))

    weights, speed, leak = np.maximum(lift[known], 0) / 4, np.zeros(len(known)), share / 2
    for step in range(1, STEPS + 1):
        safe = _safe(weights, word, edges)
        clean = (1 - leak) * np.exp(_sums(safe, of_text))
        odds = np.where(toxic == 1, clean / (1 - clean), -1.0)  # slope of a document's likelihood by its sentences' risk
        slope = np.repeat(odds, np.diff(of_text)) * (1 - np.exp(safe - np.logaddexp(0.0, BIAS)))
        gradient = np.bincount(word, weights=slope[sentence], minlength=len(known)) - 0.5 - 0.02 * weights
        speed = 0.95 * speed + 0.05 * gradient**2
        weights = np.maximum(weights + 0.3 / (1 + step / 40) * gradient / (np.sqrt(speed / (1 - 0.95**step)) + 1e-6), 0)
        leak = (leak * (toxic / (1 - clean)).sum() + 1) / (len(toxic) + 2)  # share of documents whose label only the leak explains
    full = np.zeros(1 << FEATURE_BITS)
    full[known] = weights
    return full


def _usable(texts: DataFrame) -> DataFrame:
    """Rows of (id, text) to learn from, without null and very long texts, with the ``turn`` in which they are drawn."""
    return texts.where(F.octet_length("text") <= TRAINING_BYTES // 100).withColumn("turn", F.xxhash64("id", "text"))


def train(labelled: DataFrame) -> np.ndarray:
    """Fit on (id, text, toxic) rows, in one task; at most ``TRAINING_DOCUMENTS`` of them and ``TRAINING_BYTES`` of text.

    Rows with null labels or texts teach nothing. Without both kinds of labels every text scores 0.
    """
    chosen = _usable(labelled).where("toxic in (0, 1)").orderBy("turn", "id").limit(TRAINING_DOCUMENTS).select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, size = [], 0
        for batch in batches:
            room = int(np.searchsorted(text_bytes(batch.column("text"))[1], TRAINING_BYTES - size, "right")) - 1
            table.append(batch.slice(0, max(room, 0)))
            size += text_bytes(table[-1].column("text"))[1][-1]
        if rows := sum(map(len, table)):
            whole = pa.Table.from_batches(table).combine_chunks()
            weights = fit(pa.concat_arrays(whole["text"].chunks), whole["toxic"].to_numpy().astype(float)) if rows else None
            yield pa.RecordBatch.from_pydict({"weights": pa.array([zlib.compress(weights.astype(np.float32).tobytes())], pa.binary())})

    found = chosen.coalesce(1).mapInArrow(run, "weights binary").first()
    if not found:
        return np.zeros(1 << FEATURE_BITS)
    return np.frombuffer(zlib.decompress(found["weights"]), np.float32).astype(float)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Append ``toxicity`` (0 to 1) and ``offending``, the sentences that alone reach the threshold, as bytes and score.

    A null or empty text scores 0. All other columns and rows, repeated ones too, stay; a column named like a new one gives way.
    """
    docs = docs.drop("toxicity", "offending")
    sent = docs.sparkSession.sparkContext.broadcast(weights)  # one number for each of 2 ** FEATURE_BITS features
    names = docs.columns
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(names.index(text_col)))
            for a, b in slices(offsets):
                feature, edges, begin, end, of_text = sentences(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                safe = _safe(sent.value, feature, edges)
                score = -np.expm1(_sums(safe, of_text))
                bad = np.flatnonzero(-np.expm1(safe) >= THRESHOLD)
                origin = (offsets[a:b] - offsets[a])[np.searchsorted(of_text, bad, "right") - 1]
                found = pa.StructArray.from_arrays([pa.array(begin[bad] - origin), pa.array(end[bad] - origin), pa.array(-np.expm1(safe[bad]))], fields=list(span))
                offending = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, of_text), pa.int32()), found)
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(score, 0.0, 1.0)), offending], [*names, "toxicity", "offending"])

    schema = docs.limit(0).withColumn("toxicity", F.lit(0.0)).withColumn("offending", F.expr("cast(null as array<struct<start: bigint, end: bigint, score: double>>)")).schema
    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents kept for testing: a quarter, by the checksum of the id's digits. A row without an id isn't held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> np.ndarray:
    """Fit on the labelled documents that aren't held out. Of labels that repeat an id, the highest counts.

    Only ids and hashes meet the labels in a shuffle; texts are read for the drawn rows alone, which are few enough to broadcast.
    """
    wanted = labels.where(~held_out(id_col)).where("toxic in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    texts = _usable(docs.select(F.col(id_col).alias("id"), "text"))
    drawn = texts.select("id", "turn").join(wanted, "id").orderBy("turn", "id").limit(TRAINING_DOCUMENTS).distinct()
    return train(texts.join(F.broadcast(drawn), ["id", "turn"]).drop("turn"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, by a classifier that never saw the labels of held-out documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "offending")
