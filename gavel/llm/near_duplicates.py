"""Join documents whose word shingles overlap, with a MinHash forest.

Each text gets several short MinHash signatures, one per tree. A tree is a trie of
its signatures: texts that share a long prefix are probably much alike. Prefixes are
shortened step by step, only as far as the wanted recall needs. Texts with equal
shingle sets are taken together first.

Texts that share a prefix, directly or over others, form a crowd. Links are looked for
inside crowds only, on the whole shingle sets. A large crowd is cut into blocks, and every
two blocks meet in a task of their own, which returns one row per text: how many links it
found and what they connect. So neither a task nor its result grows with all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from gavel.llm.columns import free_names
from gavel.llm.shingles import mix, shingle_set
from gavel.operators.components import connected_components
from gavel.sources.store import new_folder

TREES, DEPTH = 16, 8


def _signature(shingles: np.ndarray, keys: np.ndarray) -> bytes:
    """The smallest hash under each key, cut to 32 bits."""
    low = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 4096):
        hashed = (shingles[at : at + 4096, None] * keys) >> np.uint64(32)
        np.minimum(low, hashed.min(0).astype(np.uint32), out=low)
    return low.astype(">u4").tobytes()


def shortest_prefix(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which texts of this similarity meet in some tree often enough."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def _signed(docs: DataFrame, words: int, seed: int) -> DataFrame:
    """Written rows (doc_id, mark, same, signature); ``mark`` tells texts of one doc_id apart."""
    keys = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingle_set(t, words) for t in b["text"]]
            yield pd.DataFrame({
                "doc_id": b["doc_id"],
                "mark": b["mark"],
                "same": [_digest(s) if len(s) else None for s in sets],
                "signature": [_signature(s, keys) if len(s) else None for s in sets],
            })

    path = new_folder(docs.sparkSession, "signatures")
    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    rows.mapInPandas(sign, "doc_id long, mark long, same binary, signature binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _classes(signed: DataFrame, docs: DataFrame, similarity: float, words: int, recall: float) -> DataFrame:
    """(doc_id, mark, first, n_links) per row of ``signed``; ``first`` is the doc_id and mark that name its class."""
    row = F.struct("doc_id", "mark")
    sets = (
        signed.where(F.col("same").isNotNull())
        .groupBy("same")
        .agg(F.min(row).alias("first"), F.min("signature").alias("signature"))
        .withColumn("id", F.xxhash64("same"))
    )
    crowds = connected_components(_shared_prefixes(sets, shortest_prefix(similarity, recall)))
    found = _links_in_crowds(docs, sets.select("id", "first.*").join(crowds, "id"), similarity, words)
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = sets.join(classes, "id").groupBy("component").agg(F.min("first").alias("class_first"))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    linked = classes.join(named, "component").join(links, "id").select("id", "class_first", "n_links")
    of_set = sets.select("same", "id", "first").join(linked, "id", "left")
    return signed.join(of_set, "same", "left").select(
        "doc_id",
        "mark",
        F.coalesce("class_first", "first", row).alias("first"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.995, seed: int = 7
) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Documents are linked if the Jaccard similarity of their shingles of ``words``
    words is ``similarity`` or more; a class is everything that links connect, named
    by its smallest doc_id. ``n_links`` counts the other texts that a document's text
    is linked to; copies of one text, whose shingles are the same, share their links.

    Null texts and texts without words are classes of their own. Rows without a
    doc_id give no result. Rows that repeat a doc_id give one row if their words agree.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    classes = _classes(_signed(texts, words, seed), texts, similarity, words, recall)
    return classes.select("doc_id", F.col("first.doc_id").alias("class_id"), "n_links").distinct()


def _prefixes(length: int) -> Column:
    """Hashes of the signature's prefix of this length in every tree."""
    return F.array(*[
        F.xxhash64(F.lit(tree), F.expr(f"substring(signature, {tree * DEPTH * 4 + 1}, {length * 4})"))
        for tree in range(TREES)
    ])


def _shared_prefixes(sets: DataFrame, length: int) -> DataFrame:
    """Distinct pairs (a, b): a text and the smallest id under one of its prefixes."""
    nodes = sets.select("id", F.explode(F.array_distinct(_prefixes(length))).alias("node"))
    shared = nodes.groupBy("node").agg(F.min("id").alias("b"), F.max("id").alias("top"))
    return (
        nodes.join(shared.where(F.col("b") < F.col("top")).select("node", "b"), "node")
        .where(F.col("id") != F.col("b"))
        .select(F.col("id").alias("a"), "b")
        .distinct()
    )


def _links_in_crowds(texts: DataFrame, crowds: DataFrame, similarity: float, words: int, block_rows: int = 512) -> DataFrame:
    """Written rows (id, root, links), one per text with links in a task that compared it.

    ``root`` is the smallest id that the links of that task connect a text to. Every
    two texts of a crowd meet once.
    """
    spark = texts.sparkSession
    sizes = crowds.groupBy("component").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    path = new_folder(spark, "crowds")
    (
        crowds.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "id", "doc_id", "mark", "component", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
        .write.parquet(path)
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        sets = [shingle_set(text, words) for text in rows["text"]]
        return _linked(rows["id"].to_numpy(), rows["block"].to_numpy(), sets, similarity)

    wanted = spark.read.parquet(path)
    members = wanted.join(_mostly_wanted(texts.withColumn("mark", F.xxhash64("text")), wanted), ["doc_id", "mark"])
    path = new_folder(spark, "links")
    members.groupBy("component", "low", "high").applyInPandas(compare, "id long, root long, links long").write.parquet(path)
    return spark.read.parquet(path)


def _mostly_wanted(texts: DataFrame, wanted: DataFrame, most_blocks: int = 1 << 20) -> DataFrame:
    """The rows of ``texts`` whose doc_id and mark are in ``wanted``, and few others.

    A Bloom filter of 64-bit blocks finds them where they lie, so that the texts outside
    of crowds are not moved for the join that follows.
    """
    blocks = min(most_blocks, 1 + wanted.count() // 4)
    key = "xxhash64(doc_id, mark)"
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright({key}, {at}) & 63 as int))" for at in (40, 46, 52, 58)))
    place = F.expr(f"pmod({key}, {blocks}L)")
    held = wanted.groupBy(place.alias("place")).agg(F.bit_or(bits).alias("held"))
    maybe = texts.withColumns({"place": place, "bits": bits}).join(F.broadcast(held), "place")
    return maybe.where(F.col("held").bitwiseAND(F.col("bits")) == F.col("bits")).select(*texts.columns)


def _linked(ids: np.ndarray, block: np.ndarray, sets: list[np.ndarray], similarity: float) -> pd.DataFrame:
    """Compare every text with the later ones: within the only block, or else across the two."""
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.append(0, np.cumsum(sizes))
    known, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    one_block, held = len(set(block)) < 2, np.zeros(len(known), bool)
    root, links = ids.copy(), np.zeros(len(ids), np.int64)
    for at in range(len(ids) - 1):
        mine = shingle[starts[at] : starts[at + 1]]
        held[mine] = True
        both = np.add.reduceat(held[shingle[starts[at + 1] :]], starts[at + 1 : -1] - starts[at + 1], dtype=np.int64)
        held[mine] = False
        later = np.arange(at + 1, len(ids))
        alike = later[(both >= similarity * (sizes[at] + sizes[later] - both)) & (one_block | (block[later] != block[at]))]
        if len(alike):
            links[at] += len(alike)
            links[alike] += 1
            joined = np.isin(root, root[np.append(alike, at)])
            root[joined] = root[joined].min()
    return pd.DataFrame({"id": ids, "root": root, "links": links})[links > 0]


def keep_one_per_class(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.995, seed: int = 7
) -> DataFrame:
    """One row of each class, that with the smallest doc_id, all columns kept.

    Classes are those of :func:`near_duplicate_classes`. Each row is judged by its own
    text, also where rows share a doc_id. Rows without a doc_id take part as well and come
    last. Of rows that repeat doc_id and text one stays.
    """
    mark, row = free_names(docs.columns, "mark", "row")
    beyond = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    number = F.coalesce(F.col("doc_id").cast("long"), beyond)
    texts = docs.select(number.alias("doc_id"), "text")
    signed = _signed(texts, words, seed)
    classes = _classes(signed, texts, similarity, words, recall)
    others = classes.where(F.struct("doc_id", "mark") != F.col("first")).select(
        F.col("doc_id").alias(row), F.col("mark").alias(mark)
    )
    kept = docs.withColumns({row: number, mark: F.xxhash64("text")}).join(others, [row, mark], "left_anti")
    again = signed.groupBy(F.col("doc_id").alias(row), F.col("mark").alias(mark)).count().where("count > 1").drop("count")
    if not again.isEmpty():
        once = kept.join(again, [row, mark], "left_semi").dropDuplicates([row, mark])
        kept = kept.join(again, [row, mark], "left_anti").unionByName(once)
    return kept.select(*docs.columns)
