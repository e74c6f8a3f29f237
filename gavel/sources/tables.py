"""Scans of the auction tables stored as Parquet under one folder.

Each table lives at ``{data_dir}/{name}.parquet`` (a file or a folder of part
files). Reads are lazy, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever the operators later select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row and column of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
