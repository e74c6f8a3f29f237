"""Connected components of links between ids, found in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gavel.sources.store import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b); a component is its smallest id.

    Rounds of two steps turn each component into a star. First every id passes
    its smallest neighbour to its larger ones, then to its smaller ones. The number
    of rounds grows with the logarithm of the longest path. Each round is
    checkpointed, so a lost executor costs one round at most. Nulls and links of an
    id to itself are dropped.
    """
    work_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    kept = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, before = kept.distinct().checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        far = both.where(b > a).join(near, "a").select(b.alias("a"), F.col("low").alias("b"))
        tops = far.unionByName(near.where(a != F.col("low")).select("a", F.col("low").alias("b"))).distinct()
        low = tops.groupBy("a").agg(F.min("b").alias("low"))
        pairs = tops.join(low, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        edges = pairs.unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(b.alias("id"), b.alias("component")).distinct()
    return edges.select(a.alias("id"), b.alias("component")).unionByName(roots)
