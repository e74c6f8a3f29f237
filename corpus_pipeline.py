"""Turn raw documents into shuffled training shards, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with
their columns unchanged; the last adds the shard and slot of every row. ``run``
writes each result as Parquet and reads it for the next stage, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gavel.llm.decontaminate import drop_contaminated
from gavel.llm.language import detect_language, train_tagger
from gavel.llm.mixing import mix_sources
from gavel.llm.near_duplicates import keep_one_per_class
from gavel.llm.sharding import interleave_shards
from gavel.sources.store import new_folder
from gavel.sources.tables import read_table


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those in which no language stands out.

    The longer a text, the surer its language should be, so the least score rises with
    its length towards 0.4.
    """
    tagger = train_tagger(docs.select("doc_id", "text", "lang"))
    found = detect_language(docs.select("text", F.struct("*").alias("row")), tagger)
    length = F.char_length("text")
    clear = F.col("lang_score") >= 0.4 * length / (length + 100)
    return found.where((F.col("lang_pred") != "und") & clear).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source by weight; some come twice, some not at all."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every row a shard and a slot, each shard with the same mixture.

    The mix holds some documents twice. Their place in the stored table tells such
    rows apart, so that they are shuffled independently.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    return interleave_shards(docs, copy=F.concat_ws(" ", part, F.col("_metadata.row_index")))


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
