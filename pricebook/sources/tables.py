"""Scans of the stored tables with their fixed schemas.

Tables are Parquet. Readers always pass the declared schema, so column pruning
and predicate pushdown reach the scan and nothing is inferred. Operators take
DataFrames, so any other source with the same columns (JDBC, a catalogue table)
works as well.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricebook.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table below a folder: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def stream_path(tables_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table: its folder, or a
    pattern matching exactly its single file."""
    path = table_path(tables_dir, name)
    if path.endswith(".parquet") and os.path.isfile(path):
        return path[:-1] + "[t]"
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass
class Catalog:
    """The catalogue tables of one folder, read lazily."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def prices(self) -> DataFrame:
        return self.table("prices")

    @property
    def runs(self) -> DataFrame:
        return self.table("runs")

    @property
    def snapshot_map(self) -> DataFrame:
        return self.table("snapshot_map")

    @property
    def feed_items(self) -> DataFrame:
        return self.table("feed_items")

    @property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")
