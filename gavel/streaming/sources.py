"""Streaming reads of the action log and of incoming bids.

A file stream watches a folder or a glob such as ``{dir}/commands*.parquet``:
every Parquet file that lands there and matches is read once, in the order
files appear, and progress is kept in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.schemas import BIDS_SCHEMA, COMMANDS_SCHEMA


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def command_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, COMMANDS_SCHEMA, max_files_per_trigger)


def bid_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, BIDS_SCHEMA, max_files_per_trigger)
