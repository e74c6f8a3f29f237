"""Settle bids one after another without passing them all through one task.

A bid is accepted if its price lies between the player's floor and what the team has
left once all earlier accepted bids have been paid for. So one bid can depend on any
number of earlier ones. Each round works out, for every open bid at once, the least and
the most that its team can have left, whatever becomes of the open bids before it. That
decides most bids: teams run out of money long before bids end. The first open bids,
a fixed number of them, are settled one by one in the same round, so every round makes
progress even where the bounds decide nothing.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from gavel.operators.bids import floor_prices
from gavel.operators.budgets import team_remaining
from gavel.operators.sequence import busy_keys, later_minimum, latest_before, order_stats, range_of, totals_at
from gavel.schemas import DEFAULT_BUDGET
from gavel.sources.store import new_folder

START, NEVER = 1 - 2**63, 2**63 - 1  # places before and after all bids
SPENT = ["sure", "most", "least"]


def settle_in_order(
    bids: DataFrame, ledger: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET, at_once: int = 5000
) -> DataFrame:
    """One row per distinct bid_id: player_id, team, price, accepted and remaining_before.

    Bids count in bid_id order from the given ledger on. An accepted bid makes the team
    the player's owner and gives the previous owner its price back. A bid without team
    or price, on an unknown player or below the player's points is rejected.
    ``remaining_before`` is what the team has left before the bid; null without a team.
    ``at_once`` bids at most are settled one by one in a single task.
    """
    spark = bids.sparkSession
    width = F.lit(spark.range(1).select(order_stats(bids.select("bid_id"), "bid_id")).first()[0])

    def saved(df: DataFrame) -> DataFrame:
        path = new_folder(spark, "claims")
        df.write.parquet(path)
        return spark.read.parquet(path)

    distinct = saved(bids.dropDuplicates(["bid_id"]).select("bid_id", "player_id", "team", "price"))
    purses = saved(team_remaining(ledger, budgets, distinct, default))
    part = range_of("bid_id", width, "player_id", busy_keys(distinct, "player_id"))
    owners = saved(
        ledger.where(F.col("owner").isNotNull())
        .select(
            F.lit(START).alias("bid_id"), "player_id", F.col("owner").alias("team"),
            F.coalesce("auction_price", F.lit(0)).cast("long").alias("price"), F.lit(True).alias("accepted"),
        )
        .withColumn("part", part)
    )
    claims = saved(
        distinct.join(floor_prices(ledger), "player_id")
        .where((F.col("price") >= F.col("min_price")) & F.col("team").isNotNull())
        .select("bid_id", "player_id", "team", "price", F.lit(None).cast("boolean").alias("accepted"))
        .withColumn("part", part)
    )
    while (last := _last_at_once(claims, at_once)) is not None:
        steps = saved(_steps(claims.unionByName(owners), purses, last))
        rooms = saved(_bounded(totals_at(steps, "team", "at", SPENT, width)))
        claims = saved(_settled(rooms).select(*claims.columns))

    none = [F.lit(0).cast("long").alias(v) for v in SPENT]
    asked = distinct.join(claims.select("bid_id", "accepted"), "bid_id", "left").select("*", F.col("bid_id").alias("at"), *none)
    steps = saved(_steps(claims.unionByName(owners), purses, START).select("team", "at", *SPENT))
    spent = totals_at(asked.unionByName(steps, allowMissingColumns=True), "team", "at", SPENT, width)
    return spent.where(F.col("bid_id").isNotNull()).select(
        "bid_id", "player_id", "team", "price",
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        F.when(F.col("team").isNotNull(), -F.col("before_sure")).alias("remaining_before"),
    )


def _last_at_once(claims: DataFrame, at_once: int) -> int | None:
    """The last of the first ``at_once`` open bids; None if no bid is open."""
    first = claims.where(F.col("accepted").isNull()).select("bid_id").orderBy("bid_id").limit(at_once)
    return first.agg(F.max("bid_id")).first()[0]


def _steps(claims: DataFrame, purses: DataFrame, last: int) -> DataFrame:
    """Each place where what a team has spent may change, and by how much.

    Among the claims, owners of the start stand as accepted bids at ``START``.
    ``sure`` is spent in any case; ``most`` and ``least`` bound what open bids add. What
    a team has at the start counts as money that it got back. The step of a bid itself has
    its ``bid_id``. Open bids up to ``last`` also say who surely held the player before
    (``holder``) and which later bid surely takes the player over (``until``).

    A player is held from a bid on until the first later bid that surely wins; from the first
    later bid that may win (``change``) on, it is in doubt.
    """
    none, price = F.lit(0).cast("long"), F.col("price").cast("long")
    most, least = F.greatest(price, none), F.least(price, none)
    marked = claims.withColumns({
        "won": F.when(F.col("accepted"), F.col("bid_id")),
        "holder": F.when(F.col("accepted"), F.struct("team", price.alias("price"))),
    })
    held = later_minimum(marked, ["player_id"], "bid_id", "won", "until", part="part")
    held = later_minimum(held, ["player_id"], "bid_id", "bid_id", "change", part="part")
    held = latest_before(held, ["player_id"], "bid_id", ["holder"], part="part")

    def step(at: str, *values: Column, own: bool = False) -> Column:
        bid_id = F.col("bid_id") if own else F.lit(None).cast("long")
        return F.struct(F.col(at).alias("at"), bid_id.alias("bid_id"), *[v.alias(n) for v, n in zip(values, SPENT)])

    # Purses already account for the prices of the first owners.
    begin = F.when(F.col("bid_id") > START, F.when(F.col("accepted"), step("bid_id", price, none, none, own=True))
                   .otherwise(step("bid_id", none, most, least, own=True)))
    doubt = F.when(F.col("accepted"), step("change", -price, most, least))
    end = step("until", none, -most, -least)
    at_once = F.col("accepted").isNull() & (F.col("bid_id") <= last)
    start = purses.select("team", F.lit(START).alias("at"), (-F.col("remaining")).alias("sure"), none.alias("most"), none.alias("least"))
    return (
        held.select(
            "player_id", "team", "price", "accepted", "part", at_once.alias("at_once"),
            F.when(at_once, F.col("until")).alias("until"), F.when(at_once, F.col("before_holder")).alias("holder"),
            F.explode(F.array(begin, doubt, end)).alias("step"),
        )
        .select("*", "step.*").drop("step")
        .where(F.col("at").isNotNull())
        .unionByName(start, allowMissingColumns=True)
    )


def _bounded(spent: DataFrame) -> DataFrame:
    """The bids that the bounds do not reject, and all that are to be settled one by one."""
    price, room = F.col("price"), -F.col("before_sure")
    bounded = F.when(price <= room - F.col("before_most"), True).when(price > room - F.col("before_least"), False)
    return (
        spent.where(F.col("bid_id").isNotNull())
        .withColumns({"room": room, "accepted": F.coalesce("accepted", bounded)})
        .where(F.col("at_once") | F.coalesce("accepted", F.lit(True)))
    )


def _settled(rooms: DataFrame) -> DataFrame:
    """The bids that are not rejected once the first ones are settled one by one."""
    first = rooms.where("at_once").select(
        "bid_id", "player_id", "team", "price", "room", F.coalesce("until", F.lit(NEVER)).alias("until"),
        F.col("holder.team").alias("holder"), F.coalesce("holder.price", F.lit(0)).alias("paid"), F.lit(0).alias("all"),
    )
    settled = first.groupBy("all").applyInPandas(_one_by_one, "bid_id long, settled boolean")
    return (
        rooms.join(F.broadcast(settled), "bid_id", "left")  # no more rows than are settled at once
        .withColumn("accepted", F.coalesce("settled", "accepted"))
        .where(F.coalesce("accepted", F.lit(True)))
    )


def _one_by_one(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle the first open bids in order.

    ``room`` leaves out every player whose holder an open bid may change; these are
    followed here, from the first such bid until the next bid that is known to win.
    """
    rows = rows.sort_values("bid_id")
    followed, spent, ends, accepted = {}, defaultdict(int), [], []
    for bid, player, team, price, room, until, holder, paid in rows.drop(columns="all").itertuples(index=False):
        while ends and ends[0][0] < bid:
            owner, cost = followed.pop(heapq.heappop(ends)[1])
            spent[owner] -= cost
        accepted.append(price <= room - spent[team])
        if player not in followed:
            followed[player] = holder, paid
            spent[holder] += paid
            if until < NEVER:
                heapq.heappush(ends, (until, player))
        if accepted[-1]:
            owner, cost = followed[player]
            spent[owner] -= cost
            followed[player] = team, price
            spent[team] += price
    return pd.DataFrame({"bid_id": rows["bid_id"], "settled": accepted})
