"""Bid checks against floor prices and team budgets.

Every bid is judged alone against one snapshot of the ledger: its floor is
the player's points and its ceiling the team's remaining budget. The floor
table (one row per player) is joined by player_id; the ceiling table (one
row per bidding team) is tiny and joined by team. Valid bids can therefore
overspend together; ``jointly_overspending_bids`` reports where they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.scoring import points_expr
from gavel.operators.budgets import team_remaining
from gavel.schemas import DEFAULT_BUDGET


def floor_prices(ledger: DataFrame) -> DataFrame:
    """``player_id, min_price``: each ledger player's points."""
    return ledger.select("player_id", points_expr(ledger.columns).alias("min_price"))


def check_bids(
    bids: DataFrame, ledger: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET
) -> DataFrame:
    """One row per distinct bid_id with its floor, ceiling and validity."""
    distinct = bids.dropDuplicates(["bid_id"]).select("bid_id", "player_id", "team", "price")
    ceilings = team_remaining(ledger, budgets, distinct, default).select(
        "team", F.col("remaining").alias("max_price")
    )
    checked = distinct.join(floor_prices(ledger), "player_id", "left").join(
        ceilings, "team", "left"
    )
    valid = F.coalesce(
        (F.col("price") >= F.col("min_price")) & (F.col("price") <= F.col("max_price")),
        F.lit(False),
    )
    return checked.select(
        "bid_id", "player_id", "team", "price", "min_price", "max_price", valid.alias("is_valid")
    )


def accept_valid_bids(ledger: DataFrame, checked: DataFrame) -> DataFrame:
    """Ledger where each player with valid bids takes its latest valid bid's team and price."""
    winners = (
        checked.where(F.col("is_valid"))
        .groupBy("player_id")
        .agg(F.max_by(F.struct("team", "price"), F.col("bid_id")).alias("_win"))
    )
    won = F.col("_win").isNotNull()
    joined = ledger.join(winners, "player_id", "left")
    repl = {
        "owner": F.when(won, F.col("_win.team")).otherwise(F.col("owner")),
        "auction_price": F.when(won, F.col("_win.price")).otherwise(F.col("auction_price")),
    }
    return joined.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in ledger.columns])


def bid_validity_by_team(checked: DataFrame) -> DataFrame:
    """Per bid team: bids, valid ones and counts of each failure reason."""
    return checked.groupBy("team").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count(F.when(F.col("is_valid"), True)).alias("valid"),
        F.count(F.when(F.col("min_price").isNull(), True)).alias("unknown_player"),
        F.count(F.when(F.col("price") < F.col("min_price"), True)).alias("below_floor"),
        F.count(F.when(F.col("price") > F.col("max_price"), True)).alias("over_budget"),
        F.count(F.when(F.col("price").isNull(), True)).alias("no_price"),
    )


def jointly_overspending_bids(checked: DataFrame) -> DataFrame:
    """Teams whose individually valid bids together exceed what the team has left."""
    return (
        checked.where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.count(F.when(F.col("is_valid"), True)).alias("valid_bids"),
            F.coalesce(F.sum(F.when(F.col("is_valid"), F.col("price"))), F.lit(0))
            .cast("long")
            .alias("valid_total"),
            F.first("max_price").alias("remaining"),
        )
        .where(F.col("valid_total") > F.col("remaining"))
        .withColumn("excess", F.col("valid_total") - F.col("remaining"))
    )


def contested_players(bids: DataFrame, k: int = 100) -> DataFrame:
    """The k players bid on by the most different teams (then most bids, then id).

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once, so only
    k rows per task cross the network.
    """
    per_player = (
        bids.dropDuplicates(["bid_id"])
        .groupBy("player_id")
        .agg(
            F.count_distinct("team").alias("teams"),
            F.count(F.lit(1)).alias("bids"),
            F.max("price").alias("top_price"),
        )
    )
    order = [F.col("teams").desc(), F.col("bids").desc(), F.col("player_id").asc()]
    top = per_player.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "player_id",
        "teams",
        "bids",
        "top_price",
    )


__all__ = [
    "accept_valid_bids",
    "bid_validity_by_team",
    "check_bids",
    "contested_players",
    "floor_prices",
    "jointly_overspending_bids",
]
