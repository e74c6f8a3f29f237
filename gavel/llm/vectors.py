"""Find nearest vectors with inverted lists and an adaptive scan of dimensions.

Vectors are dealt to lists by direction. A query visits the lists closest to it.
There all vectors are rotated at random, which makes every block of dimensions a
fair sample of the whole, and read block by block: a candidate whose partial inner
product makes a place among the nearest too unlikely is dropped early. What is left
is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

_PAIR = "list int, part int, query_part int"


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be compared.

    Null ids, null, empty and zero vectors and those with a null or non-finite
    component are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return df.where(
        F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    ).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64, copy=False)


def _directions(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def train_lists(sample: np.ndarray, lists: int, seed: int = 3, rounds: int = 12) -> np.ndarray:
    """Unit centres of the lists, by k-means on the directions of a sample."""
    rng, x = np.random.default_rng(seed), np.unique(_directions(sample), axis=0)
    centres = x[rng.permutation(len(x))[:lists]]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def scan(
    query: np.ndarray, turned_query: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
    turned: np.ndarray, norms: np.ndarray, k: int, step: int = 16, doubt: float = 3.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the k nearest, largest inner product first, ties by id.

    The first candidates set the score to beat. For the others, the partial product
    over d of D rotated dimensions estimates the whole with a known spread, and a
    candidate goes when it is ``doubt`` spreads short.
    """
    exact = lambda at: (vectors[at] * query).sum(1)
    first, dims = min(len(ids), max(4 * k, 64)), len(query)
    alive, scores = np.arange(first), exact(slice(0, first))
    if first < len(ids):
        to_beat = np.partition(scores, first - k)[first - k]
        rest, partial = np.arange(first, len(ids)), 0.0
        spread = doubt * np.linalg.norm(query) * norms[first:]
        for d in range(0, dims - step, step):
            partial = partial + turned[rest, d : d + step] @ turned_query[d : d + step]
            seen = d + step
            hope = partial * (dims / seen) + spread * np.sqrt(1 / seen - 1 / dims)
            stay = hope >= to_beat
            rest, partial, spread = rest[stay], partial[stay], spread[stay]
        alive, scores = np.concatenate([alive, rest]), np.concatenate([scores, exact(rest)])
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int = 64, probes: int = 46,
    train_rows: int = 20_000, part_rows: int = 4096, seed: int = 3,
) -> DataFrame:
    """The k nearest of ``vectors`` for each query: query_id, rank, vec_id, score.

    Both inputs are (id, vector) as from :func:`usable_vectors`; a query never finds
    its own id. Nearest is the largest inner product, ties go to the smaller id.
    List centres are learned from at most ``train_rows`` vectors; every vector is
    indexed. A query visits ``probes`` lists, and more while these hold under 10 k
    vectors. Lists and their queries are cut into parts of about ``part_rows``, so
    a crowded list spreads over tasks. Vectors of another length than the sample's
    most common one take no part. Rows repeated in full count once;
    apart from those, ids are expected to be unique.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(train_rows).toPandas()
    if sample.empty:
        return empty
    dims = int(sample["vector"].map(len).mode()[0])
    rows = _stack(sample["vector"][sample["vector"].map(len) == dims])
    centres = train_lists(rows, max(1, min(lists, len(rows) // (4 * k))), seed)
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
    fits = F.size("vector") == dims
    vectors, queries = vectors.where(fits), queries.where(fits)

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                near = (_directions(_stack(b["vector"])) @ centres.T).argmax(1)
                yield pd.DataFrame({"id": b["id"], "vector": b["vector"], "list": near})

    dealt = vectors.mapInPandas(home, "id long, vector array<double>, list int")
    counted = dict(dealt.groupBy("list").count().collect())
    sizes = np.array([counted.get(n, 0) for n in range(len(centres))])
    parts = np.maximum(1, -(-sizes // part_rows))
    query_parts = max(1, -(-queries.count() // part_rows))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            order = np.argsort(-(_directions(_stack(b["vector"])) @ centres.T), axis=1, kind="stable")
            before = sizes[order].cumsum(1) - sizes[order]
            row, place = np.nonzero((np.arange(len(centres)) < probes) | (before < 10 * k))
            near = order[row, place]
            row, near = np.repeat(row, parts[near]), np.repeat(near, parts[near])
            start = np.r_[True, (row[1:] != row[:-1]) | (near[1:] != near[:-1])]
            part = np.arange(len(row)) - np.maximum.accumulate(np.where(start, np.arange(len(row)), 0))
            for at in range(0, len(row), 50_000):
                now = slice(at, at + 50_000)
                q = b.iloc[row[now]]
                yield pd.DataFrame({
                    "id": q["id"].to_numpy(), "vector": q["vector"].to_numpy(), "list": near[now],
                    "part": part[now], "query_part": q["query_part"].to_numpy(),
                })

    slot = lambda n: F.pmod(F.xxhash64(F.lit(seed + 1), "id"), n).cast("int")
    asked = queries.withColumn("query_part", slot(F.lit(query_parts))).mapInPandas(
        visits, f"id long, vector array<double>, {_PAIR}"
    )
    part_count = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("list") + 1)
    stored = dealt.withColumn("part", slot(part_count)).withColumn(
        "query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))
    )

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(held) and len(asking):
            held, asking = held.drop_duplicates("id").sort_values("id"), asking.drop_duplicates("id")
            ids, x, q = held["id"].to_numpy(), _stack(held["vector"]), _stack(asking["vector"])
            turned, norms, turned_q = x @ turn, np.linalg.norm(x, axis=1), q @ turn
            for own, one, one_turned in zip(asking["id"], q, turned_q):
                found, score = scan(one, one_turned, ids, x, turned, norms, k + 1)
                other = found != own
                out["query_id"].append(np.full(other.sum(), own))
                out["vec_id"].append(found[other])
                out["score"].append(score[other])
        return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in out.items()})

    keys = ["list", "part", "query_part"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    best = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    )
    return found.withColumn("rank", best).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
