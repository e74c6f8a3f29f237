"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue in seeded random order. A document's virtual finish time
is the number of words its source has sent up to and including it, divided by
the words the source is due. Served in the order of finish times, every source
gets its share at every moment, and the clock shows 1 when the budget is spent,
so cutting the sorted mix at the budget is a filter on the finish time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from gavel.llm.columns import free_names, source_key, word_count
from gavel.operators.running import hash_range, running_total

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """Words due to each source, from rows of (source, size), one per source.

    Sources in code-point order, null last, take the weights in turn. They share
    ``budget_share`` of all words by weight; no source gets more than
    ``max_repeats`` times its size, and what it cannot use goes to the others.

    Sorted by size per weight, the sources that hit their limit come first, so
    one pass of running sums finds them all. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
    ).withColumn("limit", F.col("size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("size").over(everything) * F.lit(float(budget_share)) - F.coalesce(
        F.sum("limit").over(earlier), F.lit(0.0)
    )
    rest = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    ranked = weighted.withColumn("level", left / rest).withColumn(
        "place", F.row_number().over(fill)
    )
    first_open = F.min(
        F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    ).over(everything)
    return ranked.withColumn(
        "target",
        F.when(first_open.isNull() | (F.col("place") < first_open["place"]), F.col("limit"))
        .otherwise(first_open["level"] * F.col("weight")),
    ).select("source", "size", "weight", "target")


def queue_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
    name: str = "mix",
) -> DataFrame:
    """Every document with its place in the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns stay.
    Adds a struct ``name``, a name not in use, of size (words), source_size, target, served (words the
    source has sent in its first round, this document included) and copies: how
    often the mix takes the document, 0 to ``max_repeats``.

    Null or empty texts have size 0 and use up no budget. A null source is a
    source of its own. Repeated rows count as often as they occur. No rows, no
    result. The order depends only on the seed, doc_id and text.
    """
    size, source, part, key, served = free_names(
        docs.columns, "size_", "source_", "part_", "key_", "served_"
    )
    target, total, tie = free_names(
        [*docs.columns, size, source, part, key, served], "target_", "total_", "tie_"
    )
    sized = (
        docs.withColumn(size, word_count(F.col("text")))
        .withColumn(source, source_key(F.col("source")))
        .withColumn(key, F.xxhash64(F.lit(seed), F.col("doc_id")))
        .withColumn(tie, F.xxhash64("text"))
        .withColumn(part, hash_range(F.col(key)))
    )
    due = source_targets(
        sized.groupBy(F.col("source").alias("source")).agg(F.sum(size).alias("size")),
        weights, budget_share, max_repeats,
    ).select(source_key(F.col("source")).alias(source), F.col("target").alias(target))
    order = [F.col(key), F.col("doc_id"), F.col(size), F.col(tie)]
    queued = running_total(sized, source, part, order, F.col(size), served).withColumnRenamed(
        f"{served}_total", total
    )
    rounds = [
        (F.col(served) + F.lit(r) * F.col(total) <= F.col(target)).cast("int")
        for r in range(max_repeats)
    ]
    copies = sum(rounds[1:], rounds[0])
    return queued.join(due, source).select(
        *[queued[c] for c in docs.columns],
        F.struct(
            F.col(size).alias("size"),
            F.col(total).alias("source_size"),
            F.col(target).alias("target"),
            F.col(served).alias("served"),
            copies.alias("copies"),
        ).alias(name),
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: documents in serving order, each as often as it is taken.

    Settings are those of :func:`queue_documents`. The columns are those of
    ``docs``; rows are sorted by finish time across all partitions.
    """
    finish, name = free_names(docs.columns, "finish_", "mix_")
    queued = queue_documents(docs, name=name, **settings)
    place = queued[name]
    times = F.transform(
        F.sequence(F.lit(0), place["copies"] - 1),
        lambda r: F.coalesce(
            F.try_divide(place["served"] + r * place["source_size"], place["target"]), F.lit(0.0)
        ),
    )
    taken = queued.where(place["copies"] > 0).withColumn(finish, F.explode(times))
    return taken.orderBy(finish, "doc_id").select(*docs.columns)
