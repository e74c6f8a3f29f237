"""Judge bids by the state of the auction at the moment each was placed.

Ledger, log and bids are put in order of time per player: the latest action so far says
who owns the player. What changes hands there is then put in order of time per team,
together with the bids, and added up. Busy players and teams are cut into ranges of time,
so none of them ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gavel.functions.scoring import points_expr
from gavel.operators.budgets import team_remaining
from gavel.operators.history import sales_and_undos
from gavel.operators.sequence import order_stats
from gavel.schemas import DEFAULT_BUDGET
from gavel.sources.store import work_dir

_FIRST = Window.unboundedPreceding


def judge_when_placed(
    bids: DataFrame, ledger: DataFrame, commands: DataFrame, budgets: DataFrame,
    default: int = DEFAULT_BUDGET, busy_rows: int = 100_000,
) -> DataFrame:
    """One row per distinct bid_id with the player's owner and both price bounds of that moment.

    The log is applied to the ledger up to ``placed_at``, an action of that very moment
    included. A bid is valid if the player was unsold and its price lies between the
    player's points and what the team had left. Bids themselves change nothing. Players with
    more than ``busy_rows`` actions and bids are cut into ranges of time.
    """
    work_dir(bids.sparkSession)
    moment = F.unix_micros("placed_at").alias("at")
    width = order_stats(bids.select(moment), "at").cast("long")
    ids = commands.select("player_id").unionByName(bids.select("player_id"))
    busy = ids.groupBy("player_id").count().where(F.col("count") > busy_rows).select("player_id", F.lit(True).alias("busy"))
    entries = _owners_in_time(bids.withColumn("at", moment), ledger, commands, F.broadcast(busy), width).checkpoint()

    span = F.floor(F.col("at") / width).alias("span")
    earlier = Window.partitionBy("team").orderBy("span").rowsBetween(_FIRST, -1)
    left = (
        entries.groupBy("team", span)
        .agg(F.sum("spent").alias("spent"))
        .select("team", "span", F.coalesce(F.sum("spent").over(earlier), F.lit(0)).alias("spent_before"))
        .join(team_remaining(ledger, budgets, bids, default), "team")
        .select("team", "span", (F.col("remaining") - F.col("spent_before")).alias("left"))
    )
    so_far = Window.partitionBy("team", "span").orderBy("at").rangeBetween(_FIRST, Window.currentRow)
    unsold = F.col("min_price").isNotNull() & F.col("owner").isNull()
    return (
        entries.withColumn("span", span)
        .withColumn("spent", F.sum("spent").over(so_far))
        .where(F.col("bid_id").isNotNull())
        .join(left, ["team", "span"], "left")
        .withColumn("max_price", F.col("left") - F.col("spent"))
        .select(
            "bid_id", "player_id", "team", "price", "owner", "min_price", "max_price",
            F.coalesce(unsold & F.col("price").between(F.col("min_price"), F.col("max_price")), F.lit(False)).alias("is_valid"),
        )
    )


def _owners_in_time(bids: DataFrame, ledger: DataFrame, commands: DataFrame, busy: DataFrame, width) -> DataFrame:
    """One row per bid with the player's owner, and one per team and change of what it has spent."""

    def state(seq, owner, paid):
        return F.struct(seq.cast("long").alias("seq"), owner.alias("owner"), paid.cast("long").alias("paid")).alias("state")

    # The ledger comes first: it has neither a time nor a seq, and nulls are the smallest.
    paid = F.coalesce("auction_price", F.lit(0))
    rows = (
        ledger.select("player_id", points_expr(ledger.columns).alias("min_price"), state(F.lit(None), F.col("owner"), paid))
        .unionByName(
            sales_and_undos(commands).select(
                "player_id", F.unix_micros("issued_at").alias("at"), state(F.col("seq"), F.col("new_owner"), F.col("new_price"))
            ),
            allowMissingColumns=True,
        )
        .unionByName(bids.dropDuplicates(["bid_id"]).select("player_id", "at", "bid_id", "team", "price"), allowMissingColumns=True)
        .join(busy, "player_id", "left")
        .withColumn("span", F.when(F.col("busy"), F.floor(F.col("at") / width)))
    )
    earlier = Window.partitionBy("player_id").orderBy("span").rowsBetween(_FIRST, -1)
    carried = (
        rows.where("busy")
        .groupBy("player_id", "span")
        .agg(F.max("state").alias("state"), F.max("min_price").alias("min_price"))
        .select("player_id", "span", F.max("state").over(earlier).alias("old"), F.max("min_price").over(earlier).alias("old_price"))
    )
    inside = Window.partitionBy("player_id", "span").orderBy("at")
    so_far = inside.rangeBetween(_FIRST, Window.currentRow)
    seen = (
        rows.withColumns({
            "now": F.max("state").over(so_far),
            "before": F.max("state").over(inside.rowsBetween(_FIRST, -1)),
            "min_price": F.max("min_price").over(so_far),
        })
        .join(F.broadcast(carried), ["player_id", "span"], "left")
        .withColumns({
            "now": F.greatest("now", "old"),
            "before": F.greatest("before", "old"),
            "min_price": F.coalesce("min_price", "old_price"),
        })
    )

    def entry(team, spent, *of_bid):
        names = ("bid_id", "price", "owner", "min_price")
        values = of_bid or [F.lit(None)] * 4
        kinds = ("long", "long", "string", "long")
        return F.struct(
            "player_id", "at", team.alias("team"), spent.cast("long").alias("spent"),
            *[v.cast(k).alias(n) for v, k, n in zip(values, kinds, names)],
        )

    # An action changes nothing if one with a larger seq had been issued by then.
    changed = F.col("min_price").isNotNull() & (F.col("before.seq").isNull() | (F.col("state.seq") > F.col("before.seq")))
    owner = F.when(F.col("min_price").isNotNull(), F.col("now.owner"))
    moves = F.array(entry(F.col("before.owner"), -F.col("before.paid")), entry(F.col("state.owner"), F.col("state.paid")))
    bid = F.array(entry(F.col("team"), F.lit(0), F.col("bid_id"), F.col("price"), owner, F.col("min_price")))
    return (
        seen.where(F.col("at").isNotNull())
        .select(F.inline(F.when(F.col("bid_id").isNotNull(), bid).when(changed, moves)))
        .where(F.col("team").isNotNull() | F.col("bid_id").isNotNull())
    )
