"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton over a text finds its anchors: at-signs, plus signs, URL schemes, pairs of
digits and cues such as "IBAN" or "token". Local parsers then walk from each anchor to the bounds of an address or
account and check it. They never search the rest of the text, so a long text costs a time in proportion to its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm.textarrays import slices, text_bytes
from regiscope.sources.tables import read_table

#: In the order in which spans with the same start are listed; the first four are always searched.
KINDS = ("email", "ip", "card", "phone", "url", "iban", "secret", "id_number")
SCHEMES = ("http://", "https://", "ftp://", "mailto:", "www.")
CUES = {
    "iban": ("iban",),
    "secret": ("token", "password", "passwd", "secret", "api_key", "apikey", "api-key"),
    "id_number": ("ssn", "passport", "tax id", "account no", "account number", "dni", "cpf"),
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"']+")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_+/.=-]{16,})""")
_ID = re.compile(r"\W{0,4}([A-Z]{0,3}[0-9](?:[ .-]?[0-9]){5,14})(?![A-Za-z0-9])")


def anchors() -> ahocorasick.Automaton:
    """All anchors, each with its kind and length."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    for a, b in product("0123456789", repeat=2):
        found.add_word(f"{a}.{b}", ("ip", 3))
        for gap in ("", " ", "-"):
            found.add_word(a + gap + b, ("card", 2 + len(gap)))
    for scheme in SCHEMES:
        found.add_word(scheme, ("url", len(scheme)))
    for kind, cues in CUES.items():
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Check digit of payment cards: every second digit from the right counts double, by its digit sum."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def iban_valid(value: str) -> bool:
    """Remainder 1 by 97 once the first four characters stand last and letters count from 10."""
    bare = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1


def find(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Spans of personal data as (start, number of the kind, end), in order, in code points."""
    found: list[tuple[int, int, int]] = []
    past = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended

    def add(kind: str, start: int, end: int) -> None:
        found.append((start, KINDS.index(kind), end))
        past[kind] = end

    lower = text.lower()
    for last, (kind, size) in automaton.iter(lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)):
        at = last + 1 - size
        if at < past[kind]:
            continue
        if kind == "email":
            start = at
            while start > past[kind] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                add(kind, start, domain.end())
        elif kind == "card":  # the first pair of digits begins the number
            match = _DIGITS.match(text, at)
            past[kind] = match.end()
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                add(kind, at, match.end())
        elif kind == "ip":
            start = at
            while start > past[kind] and "0" <= text[start - 1] <= "9":
                start -= 1
            if match := _IP.match(text, start):
                past[kind] = match.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in match.group().split(".")):
                    add(kind, start, match.end())
        elif kind == "phone":
            if match := _PHONE.match(text, at):
                past[kind] = match.end()
                if 10 <= sum("0" <= c <= "9" for c in match.group()) <= 15:
                    add(kind, at, match.end())
        elif kind == "url":
            if not (at and text[at - 1].isalnum()) and (match := _URL.match(text, last + 1)):
                if address := match.group().rstrip(".,;:!?)]}"):
                    add(kind, at, last + 1 + len(address))
        elif not (at and text[at - 1].isalnum()):
            pattern = {"iban": _IBAN, "secret": _SECRET, "id_number": _ID}[kind]
            if (match := pattern.match(text, last + 1)) and (kind != "iban" or iban_valid(match.group(1))):
                add(kind, *match.span(1))
    return sorted(found)


def replace(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with a mark such as <EMAIL> in place of each span; overlapping spans become one mark, of the first kind."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += text[at:start], f"<{KINDS[kind].upper()}>"
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` by marks, and append ``personal_data``: kind, start and end of each span.

    Starts and ends count code points of the original text. A null text stays null and has no spans. All other columns and
    rows, repeated ones too, stay; a column named ``personal_data`` is replaced.
    """
    names = [c for c in docs.columns if c != "personal_data"]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            whole = batch.column(names.index(text_col))
            for a, b in slices(text_bytes(whole)[1]):
                texts = whole[a:b].to_pylist()
                spans = [find(text, automaton) if text else [] for text in texts]
                columns = list(batch.slice(a, b - a).columns)
                columns[names.index(text_col)] = pa.array([text and replace(text, found) for text, found in zip(texts, spans, strict=True)], whole.type)
                listed = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found] for found in spans]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(listed, pa.list_(span))], [*names, "personal_data"])

    kept = docs.drop("personal_data")
    schema = kept.limit(0).withColumn("personal_data", F.expr("cast(null as array<struct<kind: string, start: bigint, end: bigint>>)")).schema
    return kept.mapInArrow(run, schema)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in each document: numbers by kind, a digest of the first four kinds and all spans."""
    found = mask_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    main = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS[:4]))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(main), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
