"""Check the draws of a finished auction against the pool of their moment.

The log is followed as a history: every action moves its player into or out of a
tier's pool. Running sums of these moves give the pool sizes at every draw, and the
player's latest actions before a draw tell whether they were in the pool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.commands import MARK, SELL, UNDO, normalized_action, used_commands
from gavel.operators.dominance import overtake_counts
from gavel.operators.running import running_total
from gavel.operators.sequence import busy_keys, latest_before, number_rows, order_stats, range_of
from gavel.schemas import DRAW_TIERS
from gavel.sources.store import work_dir


def draw_history(log: DataFrame, ledger: DataFrame, tiers: Sequence[str] = DRAW_TIERS) -> DataFrame:
    """One row per draw: draw_no, seq, player_id, tier, pool_size, in_pool.

    All players start unsold with status 'regular'. ``tier`` is the first of
    ``tiers`` that some unsold player has just before the draw, null if none has.
    A draw without a player is right only if the pool was empty. ``seq`` must be
    unique.
    """
    return _follow(log, ledger, tiers)[0]


def _follow(log: DataFrame, ledger: DataFrame, tiers: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The checked draws, and every step (seq, player_id, tier, change) into or out of a pool."""
    work_dir(log.sparkSession)
    kind, columns = F.col("kind"), ["seq", "player_id", "kind", "status"]
    draws = log.where(normalized_action() == "draw").withColumn("kind", F.lit("draw")).select(*columns)
    actions = used_commands(log).select(*columns).unionByName(draws.where(F.col("player_id").isNotNull()))
    width = order_stats(log.select("seq"), "seq")
    marked = actions.select(
        "seq",
        "player_id",
        "kind",
        F.when(kind == SELL, True).when(kind == UNDO, False).alias("sold"),
        F.when(kind == MARK, F.lower("status")).when(kind == UNDO, "regular").alias("mark"),
        range_of("seq", width, "player_id", busy_keys(actions, "player_id")).alias("part"),
    )
    state = latest_before(marked, ["player_id"], "seq", ["sold", "mark"], part="part")
    was_sold = F.coalesce("before_sold", F.lit(False))
    was = F.coalesce("before_mark", F.lit("regular"))

    def in_tier(sold: Column, mark: Column) -> Column:
        return F.when(~sold & mark.isin(*tiers), mark)

    moves = state.select(
        "seq",
        "player_id",
        "kind",
        in_tier(was_sold, was).alias("old"),
        in_tier(F.coalesce("sold", was_sold), F.coalesce("mark", was)).alias("new"),
    ).where((kind == "draw") | ~F.col("old").eqNullSafe(F.col("new")))
    moves = moves.join(ledger.select("player_id"), "player_id").checkpoint()
    steps = moves.where(kind != "draw").select(
        "seq", "player_id", F.explode(F.array(
            F.struct(F.col("old").alias("tier"), F.lit(-1).alias("change")),
            F.struct(F.col("new").alias("tier"), F.lit(1).alias("change")),
        )).alias("step"),
    ).select("seq", "player_id", "step.*").where(F.col("tier").isNotNull())
    asked = draws.select(
        "seq", F.explode(F.array(*[F.lit(t) for t in tiers])).alias("tier"),
        F.lit(0).alias("change"), F.lit(True).alias("is_draw"),
    )
    changes = steps.drop("player_id").withColumn("is_draw", F.lit(False))
    timeline = changes.unionByName(asked).withColumn("part", F.floor(F.col("seq") / width).cast("long"))
    sizes = running_total(timeline, "tier", "part", [F.col("seq")], F.col("change"), "size").where("is_draw")
    start = ledger.agg(F.count("*")).scalar()
    size = F.col("size") + F.when(F.col("tier") == "regular", start).otherwise(0)
    rank = F.array_position(F.array(*[F.lit(t) for t in tiers]), F.col("tier"))
    pools = sizes.groupBy("seq").agg(
        F.min_by(F.struct("tier", size.alias("n")), F.when(size > 0, rank)).alias("pool")
    )
    found = moves.where(kind == "draw").select("seq", F.col("old").alias("player_tier"))
    checked = draws.join(pools, "seq").join(found, "seq", "left").select(
        "seq",
        "player_id",
        F.col("pool.tier").alias("tier"),
        F.coalesce("pool.n", F.lit(0)).cast("long").alias("pool_size"),
        F.when(F.col("player_id").isNull(), F.col("pool").isNull())
        .otherwise(F.coalesce(F.col("player_tier") == F.col("pool.tier"), F.lit(False)))
        .alias("in_pool"),
    )
    numbered = number_rows(checked, [("seq", True)], alias="draw_no")
    return numbered.select("draw_no", "seq", "player_id", "tier", "pool_size", "in_pool"), steps


def draw_ranks(log: DataFrame, ledger: DataFrame, tiers: Sequence[str] = DRAW_TIERS) -> DataFrame:
    """``seq, tier, pool_size, rank`` of each draw that found a player of its pool.

    ``rank`` is the player's place, from 1, in the pool of that moment ordered by
    player_id: the pool members with smaller ids are those of the start, plus all who
    entered and minus all who left before the draw.
    """
    draws, steps = _follow(log, ledger, tiers)
    counted = draws.where(F.col("in_pool") & F.col("player_id").isNotNull())
    earlier = F.bitwise_not("seq")  # falls as seq grows
    columns = ["seq", "player_id", "tier"]
    timeline = steps.unionByName(counted.select(*columns, F.lit(0).alias("change"))).withColumn("earlier", earlier)
    smaller = overtake_counts(timeline, "earlier", "player_id", "seq", "smaller", weight="change", within=["tier"])
    start = number_rows(ledger.select("player_id"), [("player_id", True)], alias="place")
    before = F.when(F.col("tier") == "regular", F.col("place") - 1).otherwise(0)
    return (
        counted.join(smaller, ["seq", "tier"])
        .join(start, "player_id")
        .select("seq", "tier", "pool_size", (before + F.col("smaller") + 1).alias("rank"))
    )


def draw_fairness(log: DataFrame, ledger: DataFrame, tiers: Sequence[str] = DRAW_TIERS, limit: float = 5.0) -> DataFrame:
    """Per tier and tenth of the pool: the draws that fell there and those to expect.

    Pools are ordered by player_id. With equal chances a draw from n players falls in a
    tenth with the share of the n places that lie there. ``fair`` says that the draws are
    within ``limit`` standard deviations of the expected number. A tier that nobody was
    drawn from has no rows; one that has some has all ten.
    """
    n = F.col("pool_size")
    tenth = F.floor((F.col("rank") * 10 + n - 1) / n).cast("int")
    # Draws from pools of one size have the same chances, so they are counted first.
    sizes = draw_ranks(log, ledger, tiers).groupBy("tier", "pool_size", tenth.alias("fell")).agg(F.count("*").alias("n_draws"))
    each = sizes.withColumn("tenth", F.explode(F.sequence(F.lit(1), F.lit(10))))
    chance = (F.floor(F.col("tenth") * n / 10) - F.floor((F.col("tenth") - 1) * n / 10)) / n
    drawn = F.col("n_draws")
    return (
        each.withColumn("chance", chance)
        .groupBy("tier", "tenth")
        .agg(
            F.sum(F.when(F.col("fell") == F.col("tenth"), drawn).otherwise(0)).alias("draws"),
            F.sum(drawn * F.col("chance")).alias("expected"),
            F.sum(drawn * F.col("chance") * (1 - F.col("chance"))).alias("variance"),
        )
        .withColumn("fair", F.abs(F.col("draws") - F.col("expected")) <= limit * F.sqrt("variance"))
    )
