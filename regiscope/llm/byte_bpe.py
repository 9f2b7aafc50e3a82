"""Byte-level byte-pair encoding and decoding of text columns.

Each piece of a text that the split pattern finds is encoded alone. Its bytes are the leaves of a
segment tree: leaf i holds the rank of the token that joining live token i with its right neighbour
would give. The root holds the smallest rank and, among equals, the leftmost place. A merge changes
at most three leaves, so it costs a logarithmic number of steps, and a piece of a million letters
takes no quadratic time. Frequent pieces are remembered per Python worker.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.llm.textarrays import slices, text_bytes
from regiscope.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: English clitics, or letters, numbers or other signs after at most one space, or white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 500_000
_FAR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_piece(piece: bytes, ranks: dict[bytes, int], longest: int) -> list[int]:
    """Ids of one piece: join the pair with the smallest rank, leftmost first, until none has a rank."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    size = 1 << max(0, n - 2).bit_length()
    place = n.bit_length()
    tree = [_FAR] * (2 * size)
    for i in range(n - 1):
        if (rank := ranks.get(piece[i:i + 2])) is not None:
            tree[size + i] = rank << place | i
    for k in range(size - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    after = list(range(1, n + 2))  # where the next live token starts
    before = list(range(-1, n))
    low = (1 << place) - 1
    while (least := tree[1]) != _FAR:
        i = least & low
        j = after[i]
        k = after[i] = after[j]
        if k <= n:
            before[k] = i
        changed = [(j, _FAR), (i, _FAR)]
        if k < n and after[k] - i <= longest and (rank := ranks.get(piece[i:after[k]])) is not None:
            changed[1] = (i, rank << place | i)
        if (h := before[i]) >= 0:
            rank = ranks.get(piece[h:k]) if k - h <= longest else None
            changed.append((h, _FAR if rank is None else rank << place | h))
        for at, value in changed:
            if at >= size:
                continue
            at += size
            tree[at] = value
            while at > 1:
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
                if tree[at] == value:
                    break
                tree[at] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Pieces(dict):
    """Ids of pieces, as 32-bit numbers in bytes; worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.longest = ranks, max(map(len, ranks), default=0)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = array("i", encode_piece(piece.encode(), self.ranks, self.longest)).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


_loaded: dict[str, Pieces] = {}


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Append the token ids of ``text_col`` as ``out_col``; a column of that name is replaced.

    A null or empty text has no tokens. The ranks are read once, where this is called, and sent to the
    executors; a vocabulary has a fixed size. All other columns and rows, repeated ones too, stay.
    """
    ranks = read_ranks(ranks_path)
    sent, key = docs.sparkSession.sparkContext.broadcast(ranks), f"{ranks_path} {len(ranks)}"
    keep = [c for c in docs.columns if c != out_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:
            _loaded[key] = Pieces(sent.value)
        pieces, pattern = _loaded[key], regex.compile(SPLIT)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            for a, b in slices(text_bytes(column)[1]):
                ids = [b"".join(map(pieces.__getitem__, pattern.findall(text or ""))) for text in column[a:b].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(part.column(batch.schema.get_field_index(c)) for c in keep), tokens], [*keep, out_col])

    return docs.select(*_quoted(docs.columns)).mapInArrow(run, _with(docs, keep, out_col, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, ranks_path: str, tokens_col: str = "tokens", out_col: str = "decoded") -> DataFrame:
    """Append the bytes that the ids of ``tokens_col`` stand for as ``out_col``; null ids give no bytes."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    sent = docs.sparkSession.sparkContext.broadcast([tokens.get(rank) for rank in range(max(tokens, default=-1) + 1)])
    keep = [c for c in docs.columns if c != out_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(sent.value, pa.large_binary())
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                ids = part.column(part.schema.get_field_index(tokens_col))
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                data, offsets = text_bytes(vocabulary.take(ids.flatten()))  # the tokens' bytes, one after the other, are the texts
                texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets[ends]), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(c)) for c in keep), texts.cast(pa.binary())], [*keep, out_col])

    return docs.mapInArrow(run, _with(docs, keep, out_col, T.BinaryType()))


def _quoted(names: list[str]) -> list:
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def _with(docs: DataFrame, keep: list[str], name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, kind)])


def token_round_trip(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the bytes decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), path).drop("text")
    return decode(tokens, path).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
