"""Writers of the job outputs.

* Parquet tables, refusing to write over a path the DataFrame reads from (Spark
  would delete the input before reading it).
* ';' separated CSV with a header, quoting only where needed and keeping text as
  it is (no trimming).
* One-document JSON.
* Versioned tables: each run writes a new version folder, and readers take the
  newest complete one, so the old table stays readable until the new one is done.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class SelfOverwriteError(ValueError):
    """Raised when a job would write over its own input."""


def _short(uri: str) -> str:
    """``file:///x`` and ``file:/x`` are one file."""
    return re.sub("^([A-Za-z0-9+.-]+:)//(?=/)", r"\1", uri).rstrip("/")


def check_not_own_input(df: DataFrame, path: str) -> None:
    """Fail if ``df`` reads from ``path``; a path without scheme lies in the cluster's default file system."""
    p, fs = file_system(df.sparkSession, path)
    target = _short(fs.makeQualified(p).toUri().toString())
    for f in map(_short, df.inputFiles()):
        if f == target or f.startswith(target + "/"):
            raise SelfOverwriteError(f"refusing to write {path}: the result reads from it")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` after checking it is not reading from it."""
    check_not_own_input(df, path)
    df.write.mode(mode).parquet(path)
    return path


CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a folder of ';' CSV files with a header line in each file.

    Fields holding ';', '"' or a line break are quoted with inner quotes doubled;
    NULL is an empty field, decimals use '.', dates are yyyy-MM-dd.
    """
    check_not_own_input(df, path)
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a folder written by :func:`write_csv`."""
    # Any other mark than the empty string tells an empty text from NULL.
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0001").option("multiLine", "true").schema(schema)
            .csv(path))


def write_json_document(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a one-row DataFrame as a single JSON file inside ``path``."""
    check_not_own_input(df, path)
    df.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


# -- versioned tables ------------------------------------------------------------

_VERSION_PREFIX = "version="


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders of ``root`` whose write finished, oldest first."""
    p, fs = file_system(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_VERSION_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def new_version(root: str) -> str:
    """A folder for the next version of the table at ``root``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, root: str, path: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``, in ``path`` if given, and return its folder.

    The version name sorts by time; a version counts only once Spark has written
    its ``_SUCCESS`` marker, so readers never see a half-written table.
    """
    path = path or new_version(root)
    write_parquet(df, path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(path)
