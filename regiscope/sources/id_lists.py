"""Id lists downloaded as CSV files of any layout.

The files arrive as one row per physical line (``arquivo, fonte, linha, texto``);
line 0 of each file is its header. Each file is parsed by its own header: the
separator is ';' when the header has one, else ','; the id column is the first
whose folded name contains 'cnpj'. Data lines with more fields than the header
are dropped, shorter ones are padded with empty fields. An id is kept when its
ASCII digits are exactly 14, without padding or a check-digit test.

The header table has one row per file. It is written first, so that Spark knows
its true size and broadcasts it when it is small: the data lines are then parsed
where they lie, a file holding a large share of the lines is never gathered into
one task, and only the distinct ids are shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import (
    digits_only,
    fold,
    fold_name,
    header_text,
    separator_of,
    split_fields,
)
from regiscope.sources.workspace import new_output_dir

log = logging.getLogger("regiscope.lists")

LIST_SCHEMA = "fonte string, cnpj string"


def file_layouts(list_lines: DataFrame) -> DataFrame:
    """One row per file: separator, header width, 1-based position of the id column
    (0 when there is none) and of the name column (0 when there is none)."""
    headers = (
        list_lines.where(F.col("linha") == 0)
        .select("arquivo", "fonte", header_text("texto").alias("header"))
        .withColumn("sep", separator_of("header"))
        .withColumn("campos", split_fields("header", "sep"))
    )
    name_set = F.array(*[F.lit(n) for n in config.NAME_COLUMNS])
    return headers.select(
        "arquivo",
        "fonte",
        "sep",
        F.size("campos").alias("n_campos"),
        F.array_position(F.transform("campos", lambda h: fold(h).contains("cnpj")), True)
        .cast("int").alias("pos_id"),
        F.array_position(
            F.transform("campos", lambda h: F.array_contains(name_set, fold_name(h))), True
        ).cast("int").alias("pos_nome"),
    )


def parsed_lines(list_lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Data lines that survive parsing, with the raw id field and name field.

    Columns: arquivo, fonte, linha, id_campo, nome_campo. Lines with more fields
    than their header are dropped; missing fields read as empty.
    """
    if layouts is None:
        spark, path = list_lines.sparkSession, new_output_dir(list_lines.sparkSession, "list_layouts")
        file_layouts(list_lines).repartition(1).write.parquet(path)
        layouts = spark.read.parquet(path)
    data = list_lines.where(F.col("linha") > 0).select("arquivo", "linha", "texto")
    joined = data.join(layouts, "arquivo")
    fields = split_fields("texto", "sep")
    with_fields = joined.select("arquivo", "fonte", "linha", "n_campos", "pos_id", "pos_nome",
                                fields.alias("campos"))
    kept = with_fields.where(F.size("campos") <= F.col("n_campos"))

    def field_at(pos: str):
        return F.when(F.col(pos) > 0, F.coalesce(F.try_element_at("campos", F.col(pos)), F.lit("")))

    return kept.select("arquivo", "fonte", "linha", field_at("pos_id").alias("id_campo"),
                       field_at("pos_nome").alias("nome_campo"))


def load_id_lists(list_lines: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """Distinct valid (fonte, cnpj) over all files and repeated lines.

    ``sources`` restricts the result to some sources (the filter reaches the scan).
    """
    lines = list_lines
    if sources is not None:
        lines = lines.where(F.col("fonte").isin(list(sources)))
    ids = parsed_lines(lines).select("fonte", digits_only("id_campo").alias("cnpj"))
    return ids.where(F.length("cnpj") == 14).distinct()


def report_id_lists(list_lines: DataFrame, ids: DataFrame) -> dict[str, int]:
    """Warn for each file without an id column and log the valid ids per source.

    Both results are small aggregates (one row per file, one per source).
    """
    layouts = file_layouts(list_lines)
    for row in layouts.where(F.col("pos_id") == 0).select("arquivo").collect():
        log.warning("file %s has no id column; it contributes no id", row["arquivo"])
    counts = {r["fonte"]: r["n"] for r in ids.groupBy("fonte").agg(F.count("*").alias("n")).collect()}
    for fonte, n in sorted(counts.items()):
        log.info("source %s: %d valid ids", fonte, n)
    return counts


def read_list_files(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Turn downloaded CSV files into ``arquivo, fonte, linha, texto`` rows.

    ``files`` maps a source to its file paths; a source without paths gives no rows.
    ``linha`` is 0 for a file's first line and greater for all others. Large files are
    read in blocks by several tasks. The lines are written once, with the order in
    which they were read, and each file's first block tells which line is its header.
    """
    path = new_output_dir(spark, "list_files")
    spark.createDataFrame([], "arquivo string, fonte string, inicio boolean, ordem long, texto string").write.parquet(path)
    for fonte, paths in files.items():
        if paths:
            spark.read.option("lineSep", "\n").text(paths).select(
                F.col("_metadata.file_path").alias("arquivo"), F.lit(fonte).alias("fonte"),
                (F.col("_metadata.file_block_start") == 0).alias("inicio"), F.monotonically_increasing_id().alias("ordem"),
                F.regexp_replace("value", "\r$", "").alias("texto")).write.mode("append").parquet(path)
    lines = spark.read.parquet(path)
    first = lines.where("inicio").groupBy("fonte", "arquivo").agg(F.min("ordem").alias("_primeira"))
    is_header = F.col("inicio") & (F.col("ordem") == F.col("_primeira"))
    return lines.join(first, ["fonte", "arquivo"]).select("arquivo", "fonte", F.when(is_header, 0).otherwise(1).alias("linha"), "texto")


def empty_id_list(spark: SparkSession) -> DataFrame:
    """The list of a source that was not given: no ids, so every flag is false."""
    return spark.createDataFrame([], LIST_SCHEMA)
