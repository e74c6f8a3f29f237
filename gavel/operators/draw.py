"""The random draw: priority tiers, the pool, one pick and the full run sheet.

Randomness is a hash of (seed, player_id), so a seed picks the same player
whatever the partitioning, and each pool member is equally likely across
seeds. The pick is a ``min_by`` aggregate (partial per task, one row out),
not a sort of the pool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.scoring import points_expr
from gavel.operators.sequence import number_rows
from gavel.schemas import DRAW_TIERS


def tier_rank(tiers: Sequence[str] = DRAW_TIERS) -> Column:
    """1-based rank of ``auction_status`` among the tiers; null for any other value."""
    expr = None
    for i, t in enumerate(tiers, start=1):
        cond = F.col("auction_status") == F.lit(t)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def draw_key(seed: int) -> Column:
    """Pseudo-random long per player, fixed by the seed."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.col("player_id"))


def _drawable(ledger: DataFrame, tiers: Sequence[str]) -> DataFrame:
    return (
        ledger.where(F.col("owner").isNull())
        .withColumn("_rank", tier_rank(tiers))
        .where(F.col("_rank").isNotNull())
    )


def priority_pool(ledger: DataFrame, tiers: Sequence[str] = DRAW_TIERS) -> DataFrame:
    """Unsold rows of the best tier that has any; empty if no tier has one.

    The best tier is a one-row ``min`` aggregate joined back as a filter.
    """
    cand = _drawable(ledger, tiers)
    best = cand.agg(F.min("_rank").alias("_rank"))
    return (
        cand.join(F.broadcast(best), "_rank", "left_semi")
        .select(
            F.col("auction_status").alias("tier"),
            "player_id",
            "name",
            "flat_no",
            points_expr(ledger.columns).alias("points"),
        )
    )


def draw_next_player(
    ledger: DataFrame, seed: int, tiers: Sequence[str] = DRAW_TIERS
) -> DataFrame:
    """One pseudo-random row of the pool for this seed, or no row if the pool is empty."""
    cand = _drawable(ledger, tiers).withColumn("points", points_expr(ledger.columns))
    picked = cand.agg(
        F.min_by(
            F.struct(
                F.col("auction_status").alias("tier"),
                "player_id",
                "name",
                "flat_no",
                "auction_status",
                "points",
            ),
            F.struct(F.col("_rank"), draw_key(seed).alias("_h"), F.col("player_id")),
        ).alias("pick")
    )
    return picked.where(F.col("pick").isNotNull()).select("pick.*")


def auction_run_sheet(
    ledger: DataFrame, seed: int, tiers: Sequence[str] = DRAW_TIERS
) -> DataFrame:
    """Every drawable player with its draw number: tiers in order, random within a tier."""
    cand = _drawable(ledger, tiers).select(
        "player_id",
        F.col("auction_status").alias("tier"),
        "_rank",
        draw_key(seed).alias("_h"),
    )
    return number_rows(
        cand, [("_rank", True), ("_h", True)], alias="draw_no", tiebreak=["player_id"]
    ).select("player_id", "tier", "draw_no")


def tier_sizes(ledger: DataFrame, tiers: Sequence[str] = DRAW_TIERS) -> DataFrame:
    """Unsold rows per stored status (null its own value) and the tier rank, if any."""
    return (
        ledger.where(F.col("owner").isNull())
        .groupBy("auction_status")
        .agg(F.count(F.lit(1)).alias("unsold_players"))
        .withColumn("tier_rank", tier_rank(tiers))
    )
