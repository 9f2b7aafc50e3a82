"""The R&D intensity rules: which activity divisions and classes are Alta or Media.

The rules file is a small hand-kept table whose labels arrive in any case, with
or without accents and blanks. Cleaning folds them; the tier lookups reduce the
rules to one row per prefix so that joining them never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import fold_label, trim_space

# (nivel, tipo) pairs, as folded, that the tier rule uses.
KEPT_RULES = (("alta", "divisao"), ("alta", "classe"), ("media", "divisao"))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ';' separated rules file with a header, every column as a string."""
    return (
        spark.read.option("header", True).option("sep", ";").option("inferSchema", False).option("escape", '"')
        .option("encoding", "UTF-8").csv(path)
    )


def load_activity_rules(rules: DataFrame) -> DataFrame:
    """Clean rules into distinct (nivel, tipo, codigo) rows of the three kinds kept.

    NULL becomes ''; nivel and tipo are folded (NFKD, marks removed, trimmed, lower
    case); codigo is only trimmed. Rows of other kinds (Media classes, other levels
    or types) and rows without a code are ignored.
    """
    cleaned = rules.select(
        fold_label(F.coalesce(F.col("nivel"), F.lit(""))).alias("nivel"),
        fold_label(F.coalesce(F.col("tipo"), F.lit(""))).alias("tipo"),
        trim_space(F.coalesce(F.col("codigo"), F.lit(""))).alias("codigo"),
    )
    kept = None
    for nivel, tipo in KEPT_RULES:
        cond = (F.col("nivel") == nivel) & (F.col("tipo") == tipo)
        kept = cond if kept is None else kept | cond
    return cleaned.where(kept & (F.col("codigo") != "")).distinct()


def tier_lookups(clean_rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two lookups from cleaned rules, each unique on its prefix.

    * classes: ``class_prefix`` (4 characters) of Alta classes;
    * divisions: ``division_prefix`` (2 characters) with the tier it gives, Alta
      winning when a division is listed under both levels.

    Codes longer than the prefix they are compared with can never match and are
    left out, which bounds each lookup by the number of possible prefixes.
    """
    classes = (
        clean_rules.where((F.col("nivel") == "alta") & (F.col("tipo") == "classe")
                          & (F.length("codigo") <= 4))
        .select(F.col("codigo").alias("class_prefix"))
        .distinct()
    )
    divisions = (
        clean_rules.where((F.col("tipo") == "divisao") & (F.length("codigo") <= 2))
        .groupBy(F.col("codigo").alias("division_prefix"))
        .agg(F.max(F.col("nivel") == "alta").alias("is_high"))
        .select(
            "division_prefix",
            F.when(F.col("is_high"), F.lit(config.TIER_HIGH))
            .otherwise(F.lit(config.TIER_MEDIUM)).alias("division_tier"),
        )
    )
    return classes, divisions
