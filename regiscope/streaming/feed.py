"""The registry change feed as a streaming source, and the upsert log used as sink.

The feed is a folder of Parquet files read in arrival order; ``pattern`` picks
the feed's files among others in the folder. Each attempt at a micro-batch
writes a new version folder under ``<root>/log/batch=<id>``; a reader takes the
newest complete attempt of each batch, so a batch replayed after a restart
counts once and nothing is ever deleted. The streaming checkpoint records which
batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.sources.sinks import current_version, file_system, publish_version


def feed_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from, be it a folder of part files or a single file."""
    place, fs = file_system(spark, path)
    if fs.getFileStatus(place).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rpartition("/")
    return folder, name


def feed_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one attempt at a micro-batch's rows into the log."""
    return publish_version(df, f"{root}/log/batch={batch_id}")


def _batch_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{root}/log")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            version = current_version(spark, f"{root}/log/{name}")
            if version is not None:
                out.append((int(name.split("=", 1)[1]), version))
    return sorted(out)


def read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows of the log, with their ``_batch`` number (empty when nothing was written)."""
    folders = _batch_folders(spark, root)
    names = [f.strip().split(" ")[0] for f in schema.split(",")] if isinstance(schema, str) else schema.names
    if not folders:
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("bigint"))
    rows = spark.read.schema(schema).parquet(*[path for _, path in folders])
    batch = F.regexp_extract(F.input_file_name(), "/batch=([0-9]+)/", 1).cast("bigint")
    return rows.select(*names, batch.alias("_batch"))
