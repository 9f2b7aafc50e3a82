"""Document quality by weak supervision, in DataFrame functions alone.

Each rule looks at one property of a text and votes good, votes bad or abstains. No rule decides.
Expectation-maximisation estimates how often each rule is right from how the rules agree over the whole
corpus, without labels, and so the probability that a document is good given all its votes.

The estimate needs only the number of documents with each combination of votes: a table of at most
3 ** 8 rows, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.sources.tables import read_table
from regiscope.sources.workspace import new_output_dir

GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ROUNDS = 20

#: Measure, value up to which it speaks for a text, value from which it speaks against it; between them the rule abstains.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.01, 0.05),
    "other_signs": ("1 - (n_letters + n_digits) / word_chars", 0.1, 0.2),
    "digits": ("n_digits / word_chars", 0.1, 0.25),
    "capitals": ("n_capitals / greatest(n_letters, 1)", 0.2, 0.5),
    "repeated_lines": ("(n_dup_lines - 1) / n_lines", 0.15, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.25, 0.4),
    "few_different_words": ("n_words / n_distinct_words", 5.0, 12.0),
    "long_words": ("word_chars / n_words", 10.0, 15.0),
}


def _covered(places: Column) -> Column:
    """Words covered by the three-word windows that start at these sorted places."""
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(places, start, lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")), lambda seen: seen["n"])


def _with_repeats(parts: DataFrame) -> DataFrame:
    """Append ``n_repeat_words``: words in three-word windows found twice or more among ``_words``.

    Windows are compared by 64-bit hashes. Sorting numbers that hold 40 bits of the hash and 24 of the place is much
    faster than sorting pairs; texts where two hashes share those 40 bits, or with more than 2 ** 24 words, sort pairs.
    """
    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << 24) - 1))

    def same(x: Column, y: Column) -> Column:
        return F.shiftrightunsigned(x.bitwiseXOR(y), 24) == 0

    def by_pairs(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda x, i: (F.get(pairs, i - 1)["h"] == x["h"]) | (F.get(pairs, i + 1)["h"] == x["h"]))
        return _covered(F.array_sort(F.transform(twice, lambda x: x["i"])))

    windows = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = parts.withColumn("_h", F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    ordered = hashed.withColumn("_s", F.sort_array(F.transform("_h", lambda h, i: h.bitwiseAND(F.lit(-1 << 24)).bitwiseOR(i.cast("long")))))
    found = ordered.withColumn("_twice", F.filter("_s", lambda x, i: same(x, F.get("_s", i - 1)) | same(x, F.get("_s", i + 1))))
    clash = F.filter("_twice", lambda x, i: same(x, F.get("_twice", i - 1)) & (F.get("_h", place(x).cast("int")) != F.get("_h", place(F.get("_twice", i - 1)).cast("int"))))
    pairs = F.array(F.array_sort(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))))
    counted = F.when((F.size("_h") >= 1 << 24) | (F.size(clash) > 0), F.element_at(F.transform(pairs, by_pairs), 1)).otherwise(_covered(F.sort_array(F.transform("_twice", place))))
    return found.withColumn("n_repeat_words", counted).drop("_h", "_s", "_twice")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by counts of its words, characters, symbols and repetitions; other columns stay, but for those with the name of a count.

    A null or empty text gives zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [c for c in docs.columns if c != text_col]
    parts = docs.select(*rest, text.alias("_text"), F.filter(F.split(text, GAP), lambda w: w != "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    counts = {
        "n_words": F.size("_words"), "word_chars": F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")),
        "n_symbols": F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")), "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("_lines"), "n_distinct_words": F.size(F.array_distinct("_words")), "n_letters": F.length(F.regexp_replace("_text", r"\P{L}+", "")),
        "n_capitals": F.length(F.regexp_replace("_text", r"\P{Lu}+", "")), "n_digits": F.length("_text") - F.length(F.translate("_text", "0123456789", "")),
    }
    return _with_repeats(parts).select(*(c for c in rest if c not in counts), *(value.cast("long").alias(name) for name, value in counts.items()))


def vote(measured: DataFrame) -> DataFrame:
    """Append one column per rule: 1 for a good text, -1 for a bad one, 0 for no vote. A text without words gets no votes."""
    def of(value: str, good: float, bad: float) -> Column:
        return F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {value} <= {good} THEN 1 WHEN {value} >= {bad} THEN -1 ELSE 0 END")

    return measured.withColumns({f"vote_{name}": of(*rule) for name, rule in RULES.items()})


class Accuracies:
    """How often documents are good, and how often each rule votes -1, 0 and 1 on good and on bad ones."""

    def __init__(self) -> None:
        self.good = 0.8
        self.shares = {(name, v): pair for name in RULES for v, pair in ((-1, (0.02, 0.3)), (0, (0.08, 0.2)), (1, (0.9, 0.5)))}

    def probability(self) -> Column:
        """Probability that a document is good, given its votes. Where a rule tends to abstain on bad documents, that counts too."""
        weights = [math.log(self.good / (1 - self.good)), *(math.log(good / bad) for good, bad in self.shares.values())]
        table = F.array(*map(F.lit, weights))  # one constant, so that each step runs the same compiled code
        score = sum((F.get(table, F.col(f"vote_{name}") + 3 * k + 2) for k, name in enumerate(RULES)), F.get(table, F.lit(0)))
        return 1 / (1 + F.exp(-score))

    def refit(self, patterns: DataFrame) -> None:
        """One step of expectation-maximisation over the vote patterns and their numbers ``n``.

        The values above count as 1% of the documents. Votes for a text never speak against it, nor the reverse.
        """
        votes = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.col(f"vote_{name}").alias("vote")) for name in RULES)))
        scored = patterns.select("n", (F.col("n") * self.probability()).alias("good"), votes.alias("v"))
        rows = scored.groupBy("v.rule", "v.vote").agg(F.sum("n"), F.sum("good")).collect()  # three for each rule at most
        sums = {(rule, vote): (float(n), good) for rule, vote, n, good in rows}
        total, good = (sum(pair[i] for pair in sums.values()) / len(RULES) for i in (0, 1))
        few, start = 0.01 * total + 1, Accuracies()
        for key, (on_good, on_bad) in start.shares.items():
            n, n_good = sums.get(key, (0.0, 0.0))
            pair = (n_good + few * on_good) / (good + few), (n - n_good + few * on_bad) / (total - good + few)
            self.shares[key] = tuple(sorted(pair, reverse=key[1] > 0)) if key[1] else pair
        self.good = (good + few * start.good) / (total + few)


def judge_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with counts and votes in place of its text, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated three-word windows. ``quality`` is
    the probability that the document is good; it is kept if that is 0.5 or more and ``base_failed`` is false. A null or
    empty text fails. Repeated rows count as often as they occur. New columns replace those of ``docs`` with the same name.
    """
    spark, path = docs.sparkSession, new_output_dir(docs.sparkSession, "quality")
    vote(measure(docs, text_col)).write.parquet(path)
    voted = spark.read.parquet(path)
    votes = [f"vote_{name}" for name in RULES]
    voted.where(f"n_words >= {MIN_WORDS}").groupBy(*votes).agg(F.count("*").alias("n")).coalesce(1).write.parquet(f"{path}-patterns")
    patterns, found = spark.read.parquet(f"{path}-patterns"), Accuracies()
    for _ in range(ROUNDS):
        before = found.good
        found.refit(patterns)
        if abs(found.good - before) < 1e-4:
            break
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    return voted.withColumns({"base_failed": failed, "quality": found.probability()}).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are kept, with the counts behind it and the probability that each is good."""
    judged = judge_quality(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
