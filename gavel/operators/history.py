"""Questions about the action log as a history: trails, resales, undos, breaches.

Anything that needs "the previous action of this player" or "a team's spend
so far" goes through ``gavel.operators.sequence``, which splits a hot
player's or hot team's history into seq ranges instead of handing it to a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.commands import MARK, SELL, UNDO, used_commands
from gavel.operators.sequence import later_minimum, neighbour_in_sequence, order_stats, running_sum
from gavel.schemas import DEFAULT_BUDGET

_HOUR = 3600


def hour_of(col: str):
    """UTC hour of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(F.col(col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(_HOUR)))


def dedupe_command_log(commands: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are copies, so any one is kept."""
    return commands.dropDuplicates(["seq"])


def sales_and_undos(commands: DataFrame) -> DataFrame:
    """Used sells and undos with the owner/price they leave behind.

    Redelivered copies are still present; the sequence operators keep one
    row per (player, seq) inside their own window.
    """
    return (
        used_commands(commands)
        .where(F.col("kind").isin(SELL, UNDO))
        .select(
            "seq",
            "player_id",
            "kind",
            "issued_at",
            F.when(F.col("kind") == SELL, F.col("team")).alias("new_owner"),
            F.when(F.col("kind") == SELL, F.col("price")).otherwise(F.lit(0)).cast("long").alias("new_price"),
            F.when(F.col("kind") == SELL, F.col("price")).alias("price"),
        )
    )


def _seq_stats(commands: DataFrame):
    """Shared bucket width of the log's seq column for sequence bucketing."""
    return order_stats(commands.select("seq"), "seq")


def player_sale_history(commands: DataFrame) -> DataFrame:
    """Per player: counts of used sells, undos and marks, buying teams, first/last time."""
    used = used_commands(commands).dropDuplicates(["seq"])
    return used.groupBy("player_id").agg(
        F.count(F.when(F.col("kind") == SELL, True)).alias("sells"),
        F.count(F.when(F.col("kind") == UNDO, True)).alias("undos"),
        F.count(F.when(F.col("kind") == MARK, True)).alias("marks"),
        F.count_distinct(F.when(F.col("kind") == SELL, F.col("team"))).alias("teams"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


def resales_without_undo(commands: DataFrame) -> DataFrame:
    """Used sells whose previous used sell or undo of the same player is a sell."""
    events = sales_and_undos(commands).select(
        "seq", "player_id", "kind", F.col("new_owner").alias("team"), "price"
    )
    with_prev = neighbour_in_sequence(
        events, ["player_id"], "seq", ["kind", "team"], "prev", direction="previous",
        stats=_seq_stats(commands),
    )
    return with_prev.where(
        (F.col("kind") == SELL) & (F.col("prev.kind") == SELL)
    ).select(
        "seq",
        "player_id",
        F.col("prev.seq").alias("previous_seq"),
        F.col("prev.team").alias("previous_team"),
        "team",
        "price",
    )


def undo_rate_by_team(commands: DataFrame) -> DataFrame:
    """Per buying team: used sells, how many the player's next sell/undo undid, the rate."""
    events = sales_and_undos(commands).select(
        "seq", "player_id", "kind", F.col("new_owner").alias("team")
    )
    with_next = neighbour_in_sequence(
        events, ["player_id"], "seq", ["kind"], "next", direction="next",
        stats=_seq_stats(commands),
    )
    sells = with_next.where(F.col("kind") == SELL)
    return (
        sells.groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("sells"),
            F.count(F.when(F.col("next.kind") == UNDO, True)).alias("undone"),
        )
        .withColumn("undo_rate", F.col("undone") / F.col("sells"))
    )


def ownership_changes(ledger: DataFrame, commands: DataFrame) -> DataFrame:
    """Each used sell or undo of a ledger player with the owner before and after it."""
    with_prev = neighbour_in_sequence(
        sales_and_undos(commands), ["player_id"], "seq", ["new_owner"], "prev", direction="previous",
        stats=_seq_stats(commands),
    )
    start = ledger.select("player_id", F.col("owner").alias("_start_owner"))
    out = with_prev.join(start, "player_id").select(
        "seq",
        "player_id",
        F.when(F.col("prev").isNull(), F.col("_start_owner"))
        .otherwise(F.col("prev.new_owner"))
        .alias("previous_owner"),
        "new_owner",
    )
    return out.withColumn(
        "changed", ~F.col("previous_owner").eqNullSafe(F.col("new_owner"))
    )


def sales_in_time(commands: DataFrame) -> DataFrame:
    """Used sells and undos that set their player's owner when they were issued."""
    return _in_time(sales_and_undos(commands), commands)


def _in_time(events: DataFrame, commands: DataFrame) -> DataFrame:
    """The events that set their player's state when they were issued.

    An event changes nothing if one with a larger seq had been issued by then;
    among the others, the order of seq is the order of time.
    """
    later = later_minimum(events, ["player_id"], "seq", "issued_at", "_next_issue", _seq_stats(commands))
    in_time = F.col("_next_issue").isNull() | (F.col("_next_issue") > F.col("issued_at"))
    return later.where(in_time).drop("_next_issue")


def spend_deltas(ledger: DataFrame, commands: DataFrame, events: DataFrame) -> DataFrame:
    """``team, seq, issued_at, spend_delta, owned_delta`` for every ownership move.

    A sell or undo takes the player's previous price (nulls count as 0) off
    its previous owner's spend and, for a sell, adds the new price to the
    buyer. Deltas of one command to one team are summed.
    """
    with_prev = neighbour_in_sequence(
        events, ["player_id"], "seq", ["new_owner", "new_price"], "prev", direction="previous",
        stats=_seq_stats(commands),
    )
    start = ledger.select(
        "player_id",
        F.col("owner").alias("_o"),
        F.coalesce(F.col("auction_price"), F.lit(0)).cast("long").alias("_p"),
    )
    moves = with_prev.join(start, "player_id").select(
        "seq",
        "issued_at",
        F.when(F.col("prev").isNull(), F.col("_o")).otherwise(F.col("prev.new_owner")).alias("old_owner"),
        F.when(F.col("prev").isNull(), F.col("_p")).otherwise(F.col("prev.new_price")).alias("old_price"),
        "new_owner",
        "new_price",
    )
    out = moves.where(F.col("old_owner").isNotNull()).select(
        F.col("old_owner").alias("team"),
        "seq",
        "issued_at",
        (-F.col("old_price")).alias("spend_delta"),
        F.lit(-1).cast("long").alias("owned_delta"),
    ).unionByName(
        moves.where(F.col("new_owner").isNotNull()).select(
            F.col("new_owner").alias("team"),
            "seq",
            "issued_at",
            F.col("new_price").alias("spend_delta"),
            F.lit(1).cast("long").alias("owned_delta"),
        )
    )
    return out.groupBy("team", "seq").agg(
        F.first("issued_at").alias("issued_at"),
        F.sum("spend_delta").alias("spend_delta"),
        F.sum("owned_delta").alias("owned_delta"),
    )


def _start_spend(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(F.col("owner").isNotNull())
        .groupBy(F.col("owner").alias("team"))
        .agg(
            F.coalesce(F.sum("auction_price"), F.lit(0)).cast("long").alias("start_spend"),
            F.count(F.lit(1)).alias("start_owned"),
        )
    )


def budget_breach_events(
    ledger: DataFrame, commands: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET
) -> DataFrame:
    """Per team, the first point at which its replayed spend exceeds its budget."""
    deltas = spend_deltas(ledger, commands, sales_and_undos(commands)).checkpoint()
    cum = running_sum(deltas, ["team"], "seq", "spend_delta", "_cum", stats=_seq_stats(commands))
    start = _start_spend(ledger)
    budget = budgets.select(
        "team", F.coalesce(F.col("budget"), F.lit(default)).cast("long").alias("budget")
    )

    def with_budget(df):
        return df.join(budget, "team", "left").withColumn(
            "budget", F.coalesce(F.col("budget"), F.lit(default)).cast("long")
        )

    at_start = with_budget(start).where(F.col("start_spend") > F.col("budget")).select(
        "team", F.lit(None).cast("long").alias("seq"), F.col("start_spend").alias("spend"), "budget"
    )
    later = (
        with_budget(
            cum.join(start.select("team", "start_spend"), "team", "left").withColumn(
                "spend", F.coalesce(F.col("start_spend"), F.lit(0)) + F.col("_cum")
            )
        )
        .where(F.col("spend") > F.col("budget"))
        .join(at_start.select("team"), "team", "left_anti")
        .groupBy("team")
        .agg(F.min_by(F.struct("seq", "spend", "budget"), F.col("seq")).alias("first"))
        .select("team", "first.seq", "first.spend", "first.budget")
    )
    return at_start.unionByName(later).select(
        "team", "seq", F.col("spend").cast("long").alias("spend"), "budget"
    )


def team_spend_timeline(ledger: DataFrame, commands: DataFrame) -> DataFrame:
    """Each owner's spend at the end of every active hour of the log.

    The state at an hour's end is that of the commands issued by then, in seq order.
    Deltas are summed per (team, hour) first, so the per-team running sums
    run over at most one row per active hour. Active hours are numbered
    (a window over the distinct hours, which the auction's length bounds),
    and each team's ownership periods are spread over the hour numbers they
    cover with ``sequence``, giving exactly one row per (hour, owning team).
    """
    used = used_commands(commands)
    hours = used.select(hour_of("issued_at").alias("hour")).distinct()
    numbered = hours.select(
        "hour", (F.row_number().over(Window.orderBy("hour")) - 1).alias("idx")
    )
    n_hours = hours.agg(F.count(F.lit(1))).scalar()

    hourly = (
        spend_deltas(ledger, commands, sales_in_time(commands))
        .withColumn("hour", hour_of("issued_at"))
        .groupBy("team", "hour")
        .agg(F.sum("spend_delta").alias("spend_delta"), F.sum("owned_delta").alias("owned_delta"))
        .join(numbered, "hour", "inner")
        .drop("hour")
    )
    start = _start_spend(ledger).select(
        "team",
        F.lit(0).cast("int").alias("idx"),
        F.col("start_spend").alias("spend_delta"),
        F.col("start_owned").alias("owned_delta"),
    )
    steps = start.unionByName(hourly).groupBy("team", "idx").agg(
        F.sum("spend_delta").alias("spend_delta"), F.sum("owned_delta").alias("owned_delta")
    )
    w = Window.partitionBy("team").orderBy("idx")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    state = steps.select(
        "team",
        "idx",
        F.sum("spend_delta").over(upto).alias("expenses"),
        F.sum("owned_delta").over(upto).alias("owned"),
        F.coalesce(F.lead("idx").over(w), n_hours.cast("int")).alias("_until"),
    )
    spread = state.where(F.col("owned") > 0).select(
        "team",
        "expenses",
        F.explode(F.sequence(F.col("idx"), F.col("_until") - 1)).alias("idx"),
    )
    return spread.join(numbered, "idx", "inner").select(
        "hour", "team", F.col("expenses").cast("long").alias("expenses")
    )


def late_commands(commands: DataFrame) -> DataFrame:
    """Commands that arrived after some later command, with delay and overtakers.

    ``overtaken_by`` counts distinct commands with a larger seq and an
    earlier ``received_at`` (an exact dominance count, see
    ``gavel.operators.dominance``); a command is late exactly when it is
    positive.
    """
    from gavel.operators.dominance import overtake_counts

    delay = F.floor(
        (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("issued_at"))) / F.lit(1_000_000)
    ).cast("long")
    distinct = (
        commands.select("seq", "player_id", delay.alias("delay_seconds"), F.unix_micros("received_at").alias("_recv"))
        .dropDuplicates(["seq"])
        .checkpoint()
    )
    counts = overtake_counts(distinct, "seq", "_recv", "seq", "overtaken_by").where(F.col("overtaken_by") > 0)
    return distinct.drop("_recv").join(counts, "seq")
