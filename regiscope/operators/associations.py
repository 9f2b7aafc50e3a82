"""Which company traits and register entries occur together, and how much more often than by chance."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 0.001


def baskets(rows: DataFrame, key: str, flags: dict[str, str], traits: dict[str, str]) -> DataFrame:
    """One row per ``key`` with ``itens``, everything that holds in any of its rows.

    ``flags`` maps boolean columns to their item, ``traits`` maps columns to a prefix of their value; NULL gives no item.
    """
    items = [F.when(F.col(column), F.lit(item)) for column, item in flags.items()]
    items += [F.concat(F.lit(prefix), F.col(column)) for column, prefix in traits.items()]
    held = rows.select(key, F.array_compact(F.array(*items)).alias("itens")).distinct()
    return held.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_set("itens"))).alias("itens"))


def associations(known: DataFrame, consequents: Iterable[str], path: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Every combination of items with one of ``consequents`` that at least ``min_share`` of all baskets hold.

    ``known`` holds the baskets (``itens``) and is read more than once, so it should be a written table; the frequent
    combinations are written below ``path``. ``n``: baskets with the whole combination; ``confianca``: their share of
    those with the ``antecedente``; ``lift``: that share against the consequent's share of all baskets.
    """
    total = known.count()
    # Half a basket below the limit, so that rounding inside the search loses none; the exact limit follows.
    search = FPGrowth(itemsCol="itens", minSupport=max(0.0, min_share - 0.5 / max(total, 1)))
    frequent = search.fit(known).freqItemsets.where(F.col("freq") >= F.lit(min_share) * total * (1 - 1e-12))
    frequent.select(F.array_sort("items").alias("itens"), F.col("freq").alias("n")).write.parquet(f"{path}/frequent")
    found = known.sparkSession.read.parquet(f"{path}/frequent")
    held = found.withColumn("consequente", F.explode("itens")).where(F.col("consequente").isin(list(consequents)) & (F.size("itens") > 1))
    whole = held.select(F.array_remove("itens", F.col("consequente")).alias("antecedente"), "consequente", "n")
    given = found.select(F.col("itens").alias("antecedente"), F.col("n").alias("_given"))
    alone = found.where(F.size("itens") == 1).select(F.col("itens")[0].alias("consequente"), F.col("n").alias("_alone"))
    share = F.col("n") / F.col("_given")
    return whole.join(given, "antecedente").join(alone, "consequente").select(
        "antecedente", "consequente", "n", share.alias("confianca"), (share / (F.col("_alone") / F.lit(total))).alias("lift"))
