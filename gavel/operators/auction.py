"""Hold a whole auction: draw every player and sell each to the best bidder who can pay.

What a team can pay depends on all its earlier purchases, so sales follow one another.
Prices only ever lower what teams have left. A bid above that can never win any more, and
one round of sales rules out most bids on all later players. Each round therefore sells
the next players that have bids left, a bounded number of bids in one task, and then
drops what no team can pay from the rest, in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gavel.functions.scoring import with_points
from gavel.operators.budgets import team_budget_of_bidders
from gavel.operators.draw import draw_key
from gavel.operators.sequence import number_rows
from gavel.schemas import DEFAULT_BUDGET
from gavel.sources.store import new_folder

_SALES = "draw_no long, player_id long, team string, price long"


def hold_auction(
    players: DataFrame,
    bids: DataFrame,
    budgets: DataFrame,
    seed: int,
    default: int = DEFAULT_BUDGET,
    at_once: int = 20_000,
) -> DataFrame:
    """One row per player: draw_no, player_id, points, team and price (null and 0 if unsold).

    A bid stands if its price is neither below the player's points nor above what the
    team has left. The highest standing price wins, among equal ones the smallest
    bid_id. ``player_id`` must be unique. About ``at_once`` bids are settled in one task.
    """
    spark = players.sparkSession

    def saved(df: DataFrame, label: str) -> DataFrame:
        path = new_folder(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    keyed = with_points(players).select("player_id", "points", draw_key(seed).alias("lot"))
    drawn = saved(number_rows(keyed, [("lot", True)], alias="draw_no", tiebreak=["player_id"]).drop("lot"), "draws")
    start = saved(team_budget_of_bidders(bids, budgets, default), "purses")
    # Equal offers of a team for a player differ in bid_id only, and the first one counts.
    offers = bids.groupBy("player_id", "team", "price").agg(F.min("bid_id").alias("bid_id"))
    claims = saved(
        offers.join(drawn, "player_id")
        .where(F.col("price") >= F.col("points"))
        .join(start, "team")
        .where(F.col("price") <= F.col("budget"))
        .select("draw_no", "player_id", "team", "price", "bid_id"),
        "offers",
    )
    sales = spark.createDataFrame([], _SALES)
    while True:
        first = claims.orderBy("draw_no").select("draw_no").limit(at_once)
        last = first.agg(F.max("draw_no")).first()[0]
        if last is None:
            break
        spent = sales.groupBy("team").agg(F.sum("price").alias("spent"))
        purses = start.join(spent, "team", "left").select("team", (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("left"))
        sold = (
            claims.where(F.col("draw_no") <= last)
            .join(purses, "team")
            .withColumn("all", F.lit(0))
            .groupBy("all")
            .applyInPandas(_sell_in_order, _SALES)
        )
        sold = saved(sold, "sales")
        sales = sales.unionByName(sold)
        paid = sold.groupBy("team").agg(F.sum("price").alias("paid"))
        purses = purses.join(paid, "team", "left").select("team", (F.col("left") - F.coalesce("paid", F.lit(0))).alias("left"))
        payable = claims.where(F.col("draw_no") > last).join(purses, "team").where(F.col("price") <= F.col("left"))
        claims = saved(payable.select(*claims.columns), "offers")
    return drawn.join(sales.select("player_id", "team", "price"), "player_id", "left").select(
        "draw_no", "player_id", "points", "team", F.coalesce("price", F.lit(0)).cast("long").alias("price")
    )


def _sell_in_order(offers: pd.DataFrame) -> pd.DataFrame:
    """Sell the players of some draws one after another; ``left`` is what teams start with."""
    left = dict(zip(offers["team"], offers["left"]))
    ranked = offers.sort_values(["draw_no", "price", "bid_id"], ascending=[True, False, True])
    sales, sold = [], None
    for draw, player, team, price in ranked[["draw_no", "player_id", "team", "price"]].itertuples(index=False):
        if draw != sold and price <= left[team]:
            left[team] -= price
            sold = draw
            sales.append((draw, player, team, price))
    return pd.DataFrame(sales, columns=["draw_no", "player_id", "team", "price"])


def ledger_after(players: DataFrame, auction: DataFrame) -> DataFrame:
    """The players with the owner and price that :func:`hold_auction` gave them, all 'regular'."""
    results = auction.select("player_id", F.col("team").alias("owner"), F.col("price").alias("auction_price"))
    return players.join(results, "player_id").withColumn("auction_status", F.lit("regular"))
