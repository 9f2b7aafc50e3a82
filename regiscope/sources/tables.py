"""Readers of the input tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside a folder. Readers
check the columns a job needs and pass the rest through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of a folder."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, with the missing names, when ``df`` lacks a required column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def scan_registry(spark: SparkSession, path: str, required: Iterable[str] = ("cnpj",)) -> DataFrame:
    """Read the establishment registry from a Parquet path and check its columns."""
    return require_columns(spark.read.parquet(path), required, "registry")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, dir).establishments``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def with_table(self, name: str, frame: DataFrame) -> Tables:
        """The same tables with ``frame`` in place of one of them."""
        other = Tables(self.spark, self.base_dir)
        other._frames = self._frames | {name: frame}
        return other

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
