"""Corpus jobs over a folder of tables: each takes (spark, data_dir).

The operators keep their own interfaces; a job reads its table, applies one
operator with production settings and returns one compact row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gavel.llm.columns import word_count
from gavel.llm.decontaminate import find_benchmark_copies
from gavel.llm.language import detect_language, train_tagger
from gavel.llm.lexical_search import rank_documents
from gavel.llm.main_text import extract_main_text
from gavel.llm.mixing import queue_documents
from gavel.llm.near_duplicates import near_duplicate_classes
from gavel.llm.packing import pack_documents, read_vocabulary
from gavel.llm.quality import score_quality, train_quality
from gavel.llm.repeated_text import repeated_passages
from gavel.llm.sharding import interleave_shards
from gavel.llm.vectors import nearest_vectors, usable_vectors
from gavel.sources.tables import read_table


def held_out() -> Column:
    """Whether a document is in the quarter, by hash of its id, that training never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, with its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = F.col("mix")
    return queue_documents(docs).select(
        "doc_id",
        mix["size"].alias("size"),
        mix["source_size"].alias("source_size"),
        mix["target"].alias("target"),
        (mix["size"] * mix["copies"]).alias("taken"),
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, shards holding equally many rows."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return interleave_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    tagger = train_tagger(docs.select("doc_id", "text", "lang").where(~held_out()))
    return detect_language(docs.select("doc_id", "text"), tagger).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trees = train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs, trees, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, as written or with other values."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return find_benchmark_copies(docs.select("doc_id", "text"), benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("id") % 20 == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, with a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, read_vocabulary()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return rank_documents(docs.select("doc_id", "text"), benchmark)
