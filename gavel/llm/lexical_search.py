"""Rank documents for queries by weighted words, with documents ordered by impact length.

A document is a vector of word impacts, a query a vector of word weights; a score is
their inner product. Each task takes its documents longest vector first, in buckets,
and keeps the best scores of every query so far. By the Cauchy-Schwarz inequality a
query is done once its length times that of the next bucket cannot reach its lowest
kept score. Inside a bucket, exact products over the query's heaviest words and the
same bound for the rest leave few documents, which are scored exactly in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from gavel.sources.store import new_folder

_TERMS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """All terms in order: runs of ASCII letters, digits and characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


class Queries:
    """Term counts of a block of queries over their common vocabulary."""

    def __init__(self, texts: list[str | None]):
        counts = [Counter(terms(t)) for t in texts]
        self.vocabulary = {term: n for n, term in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.vocabulary[t] for t in c], np.int64) for c in counts]
        self.counts = [np.array(list(c.values()), np.int64) for c in counts]


class Bucket:
    """Impact vectors of some documents, longest first, with a list of documents per term."""

    def __init__(self, rows: pd.DataFrame, roots: np.ndarray):
        self.ids, self.lengths = rows["doc_id"].to_numpy(), rows["norm"].to_numpy()
        sizes = rows["terms"].str.len().to_numpy() // 4
        self.term = np.frombuffer(b"".join(rows["terms"]), "<i4")
        self.impact = np.frombuffer(b"".join(rows["impacts"]), "<i4").astype(np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        order = np.argsort(self.term, kind="stable")
        self.owner = np.repeat(np.arange(len(rows)), sizes)[order]
        self.part = (self.impact * roots[self.term])[order]
        self.lists = np.searchsorted(self.term[order], np.arange(len(roots) + 1))

    def candidates(self, terms: np.ndarray, query: np.ndarray, least: float) -> np.ndarray:
        """Documents whose score may reach ``least``; ``query`` has the heaviest terms first."""
        rest = np.sqrt(np.append(np.cumsum((query**2)[::-1])[::-1], 0))
        split = int(np.argmax(rest * self.lengths[0] < least)) if least > 0 else len(terms)
        score, seen = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for term, weight in zip(terms[:split], query[:split]):
            here = slice(self.lists[term], self.lists[term + 1])
            score[self.owner[here]] += weight * self.part[here]
            seen[self.owner[here]] += self.part[here] ** 2
        bound = score + rest[split] * np.sqrt(np.maximum(self.lengths**2 - seen, 0))
        return np.flatnonzero((seen > 0) & (bound >= least))

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of these documents; ``weights`` holds the query's weight of every term."""
        sizes = self.ends[docs] - self.starts[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.term[at]] * self.impact[at], ends - sizes)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """The ``top`` documents per query with a score above 0: item_id, rank, doc_id, score.

    ``docs`` needs doc_id and text, ``queries`` item_id and text. Equal scores go by
    doc_id. With N documents that have terms, L terms in all, n in the document, df
    documents with the term and tf of it in the document, a term of the query adds
    ``floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf div (1000 tf + 8m))``, m being
    ``25 + 75nN div L``. Repeated terms of a query count each time.

    Null and empty texts match nothing. Documents without a doc_id take no part. Rows
    that repeat a document are documents of their own; repeated queries count once.
    Queries are searched in blocks of about ``block_bytes`` of text, which bounds what
    every task receives.
    """
    queries = queries.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        best = _best_per_task(texts, Queries([r["text"] for r in rows]), top)
        names = docs.sparkSession.createDataFrame(
            [(n, r["item_id"]) for n, r in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}"
        )
        found.append(best.join(F.broadcast(names), "query"))
    place = F.row_number().over(Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id"))
    every = reduce(DataFrame.unionByName, [f.withColumn("block", F.lit(n)) for n, f in enumerate(found)])
    return every.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _best_per_task(texts: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, doc_id, score) with the best documents of every task for each query."""
    spark, vocabulary = texts.sparkSession, queries.vocabulary

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                known = np.array([*held.keys(), *held.values()], "<i4").reshape(2, -1)
                rows.append((doc, len(words), known[0].tobytes(), known[1].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=len(total))
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "n": total[held]})

    path = new_folder(spark, "term-counts")
    texts.mapInPandas(count, "doc_id long, n long, terms binary, counts binary").write.parquet(path)
    index = spark.read.parquet(path).where(F.col("n") > 0)
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), 0, np.int64)
    for term, n in index.select("terms").mapInPandas(spread, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    roots = np.sqrt(weights)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["terms"].str.len().to_numpy() // 4
            tf = np.frombuffer(b"".join(batch["counts"]), "<i4").astype(np.int64)
            m = np.repeat(25 + 75 * batch["n"].to_numpy() * n_docs // n_terms, sizes)
            impact = 10**9 * tf // (1000 * tf + 8 * m)
            part = (impact * roots[np.frombuffer(b"".join(batch["terms"]), "<i4")]) ** 2
            ends = np.cumsum(sizes)
            batch["norm"] = np.sqrt(np.add.reduceat(part, ends - sizes)) * (1 + 1e-6) + 1
            batch["impacts"] = [impact[a:b].astype("<i4").tobytes() for a, b in zip(ends - sizes, ends)]
            yield batch[["doc_id", "norm", "terms", "impacts"]]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = []
        for known, counts in zip(queries.terms, queries.counts):
            order = np.argsort(-counts * roots[known], kind="stable")
            asked.append((known[order], (counts * roots[known])[order], counts[order] * weights[known[order]]))
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked]
        lengths = [float(np.sqrt((query**2).sum())) for _, query, _ in asked]
        active, dense = [n for n, length in enumerate(lengths) if length > 0], np.zeros(len(weights), np.int64)
        for rows in (batch[at : at + 1024] for batch in batches for at in range(0, len(batch), 1024)):
            least = {n: best[n][0][-1] * (1 - 1e-6) if len(best[n][0]) == top else 0.0 for n in active}
            active = [n for n in active if lengths[n] * rows["norm"].iloc[0] >= least[n]]
            bucket = Bucket(rows, roots) if active else None
            for n in active:
                known, query, exact = asked[n]
                docs = bucket.candidates(known, query, least[n])
                if len(docs):
                    dense[known] = exact
                    score = np.append(best[n][0], bucket.scores(docs, dense))
                    dense[known] = 0
                    ids = np.append(best[n][1], bucket.ids[docs])
                    order = np.lexsort((ids, -score))[:top]
                    best[n] = score[order], ids[order]
        for n, (score, ids) in enumerate(best):
            yield pd.DataFrame({"query": n, "doc_id": ids, "score": score})[score > 0]

    vectors = index.where(F.octet_length("terms") > 0).mapInPandas(weigh, "doc_id long, norm double, terms binary, impacts binary")
    return vectors.sortWithinPartitions(F.desc("norm")).mapInPandas(search, "query int, doc_id long, score long")
