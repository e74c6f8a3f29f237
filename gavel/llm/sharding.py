"""Cut documents into shards that each hold the whole mixture of sources.

Every source is put in seeded random order and its documents are spread evenly
over the interval from 0 to 1. Sorted by that fraction, the sources interleave in
proportion to their sizes, so any run of the sorted rows has the mixture of the
whole, and equal runs become the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gavel.llm.columns import free_names, source_key
from gavel.operators.running import RANGES, hash_range, running_total


def interleave_shards(docs: DataFrame, shards: int = 16, seed: int = 29, copy: Column | None = None) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps, in the shard).

    ``docs`` needs ``doc_id`` and ``source``; columns called shard or slot are
    replaced. Shard sizes differ by one row at most, whatever the sources; with
    fewer rows than shards, some shards stay empty. A null source is a source of
    its own, repeated rows are placed one by one, and no rows give no result.
    The places depend on the seed, doc_id and source only; rows that agree in
    both may trade places. They lie side by side unless ``copy``, which must tell
    them apart, shuffles each on its own.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    source, key, part, rank, line, one, place = free_names(
        docs.columns, "source_", "key_", "part_", "rank_", "line_", "one_", "place_"
    )
    shuffled = (
        docs.withColumn(source, source_key(F.col("source")))
        .withColumn(key, F.xxhash64(F.lit(seed), F.col("doc_id"), *([] if copy is None else [copy])))
        .withColumn(part, hash_range(F.col(key)))
        .select(*kept, source, key, part)
    )
    order = [F.col(key), F.col("doc_id")]
    ranked = running_total(shuffled, source, part, order, F.lit(1), rank)
    # Each source starts at its own offset, or all small ones would meet at one point.
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 20)) + 0.5) / (1 << 20)
    spread = (
        ranked.withColumn(line, (F.col(rank) - offset) / F.col(f"{rank}_total"))
        .withColumn(part, F.floor(F.col(line) * RANGES))
        .withColumn(one, F.lit(0))
        .drop(rank, f"{rank}_total")
    )
    order = [F.col(line), F.col(source), F.col(key), F.col("doc_id")]
    placed = running_total(spread, one, part, order, F.lit(1), place)
    # Shard s holds the places from s * total / shards on, rounded down.
    shard = F.expr(f"(({place} * {shards}) - 1) div {place}_total")
    start = F.expr(f"((({place} * {shards}) - 1) div {place}_total) * {place}_total div {shards}")
    return placed.select(
        *kept, shard.cast("int").alias("shard"), (F.col(place) - 1 - start).cast("long").alias("slot")
    )
