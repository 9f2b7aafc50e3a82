"""Periods of a status, from statements that each tell what held from an instant on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.functions import id_key

_DAY = "_day"


def status_statements(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """One statement (``cnpj, desde, situacao``) per id and instant: what the registry or its change feed says held from then on.

    A registry row speaks from 00:00 UTC of its status date, an update from its change. Of several for one instant an
    update wins over the registry, then the one received last, then the greatest number; of registry rows the smallest status.
    """
    stated = registry.where(F.col("data_situacao").isNotNull()).select(
        id_key("cnpj").alias("cnpj"), F.to_timestamp(F.concat(F.col("data_situacao").cast("string"), F.lit(" 00:00:00+00:00"))).alias("desde"),
        F.col("situacao").alias("cadastro"), F.lit(None).cast("struct<received_at:timestamp,update_id:bigint,situacao:string>").alias("mudanca"))
    changed = updates.select(
        id_key("cnpj").alias("cnpj"), F.col("changed_at").alias("desde"), F.lit(None).cast("string").alias("cadastro"),
        F.struct("received_at", F.col("update_id").cast("bigint").alias("update_id"), "situacao").alias("mudanca"))
    return stated.unionByName(changed).groupBy("cnpj", "desde").agg(
        F.coalesce(F.max("mudanca")["situacao"], F.min("cadastro")).alias("situacao"))


def _beside(rows: DataFrame, value: str, out: str, later: bool) -> DataFrame:
    """``rows`` with ``out``, the value of the same id's row just before or after in time; values are never NULL.

    Rows meet by id and day, so an id with very many changes is spread over tasks. Only one row per id and day, of which there are
    never more than days, is put in order by id alone.
    """
    step, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    days = rows.groupBy("cnpj", _DAY).agg(edge(value, "desde").alias("_edge"))
    days = days.select("cnpj", _DAY, step("_edge").over(Window.partitionBy("cnpj").orderBy(_DAY)).alias("_other_day"))
    same_day = step(value).over(Window.partitionBy("cnpj", _DAY).orderBy("desde"))
    return rows.withColumn(out, same_day).join(days, ["cnpj", _DAY]).withColumn(out, F.coalesce(out, "_other_day")).drop("_other_day")


def status_periods(statements: DataFrame) -> DataFrame:
    """``cnpj, situacao, desde, ate``: a period lasts until the id's next statement of another status, the last one is open."""
    days = statements.withColumn(_DAY, F.to_date("desde"))
    changes = _beside(days, "situacao", "_before", later=False).where(F.col("_before").isNull() | (F.col("_before") != F.col("situacao")))
    return _beside(changes, "desde", "ate", later=True).select("cnpj", "situacao", "desde", "ate")


def totals_as_of(events: DataFrame, moments: DataFrame, key: str, day: str, sums: dict[str, str], last: str) -> DataFrame:
    """``moments`` with the sums over ``events`` of the same key up to and including their day, and the ``last`` such day.

    ``sums`` maps new columns to columns of ``events``. Events and moments are first reduced to one row per key and day; running sums over
    those days take the place of pairing each moment with all earlier events.
    """
    none = [F.lit(0).cast(events.schema[column].dataType).alias(name) for name, column in sums.items()]
    known = events.select(key, day, F.col(day).alias(last), *(F.col(column).alias(name) for name, column in sums.items()))
    asked = moments.select(key, day, F.lit(None).cast("date").alias(last), *none).distinct()
    days = known.unionByName(asked).groupBy(key, day).agg(F.max(last).alias(last), *(F.sum(name).alias(name) for name in sums))
    so_far = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(key, day, F.max(last).over(so_far).alias(last), *(F.sum(name).over(so_far).alias(name) for name in sums))
    return moments.join(running, [key, day])


def survival(ages: DataFrame, group: str, days: dict[int, Column]) -> DataFrame:
    """Product-limit estimate per group: rows still observed beyond each of ``days`` and the chance to last that long.

    ``ages`` has one row per case: its group, ``idade`` in days and whether it ``encerrou`` (else it was only observed so long).
    Cases are counted per group and age first, so a group holds at most as many rows as there are ages.
    """
    counts = ages.groupBy(group, "idade").agg(F.count("*").alias("n"), F.count(F.when(F.col("encerrou"), 1)).alias("fim"))
    at_risk = F.sum("n").over(Window.partitionBy(group).orderBy(F.desc("idade")))
    spans = F.explode(F.array(*(F.struct(F.lit(anos).alias("anos"), limit.alias("dias")) for anos, limit in days.items())))
    steps = counts.withColumn("fica", 1 - F.col("fim") / at_risk).withColumn("_span", spans).select("*", "_span.*")
    return steps.groupBy(group, "anos").agg(
        F.coalesce(F.sum(F.when(F.col("idade") > F.col("dias"), F.col("n"))), F.lit(0)).alias("em_risco"),
        F.product(F.when(F.col("idade") <= F.col("dias"), F.col("fica")).otherwise(1.0)).alias("sobrevivencia")).where("em_risco > 0")
