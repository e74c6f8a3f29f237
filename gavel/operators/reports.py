"""Auction progress and team reports over the ledger.

All are grouped aggregates with map-side partial aggregation. Exact medians
use Spark's ``percentile``, whose buffer is a value->count map, so its size
follows the number of distinct prices rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.scoring import points_expr
from gavel.operators.sequence import number_rows, running_sum
from gavel.schemas import DRAW_TIERS


def _points(df: DataFrame) -> DataFrame:
    return df.withColumn("points", points_expr(df.columns))


def _sold_priced(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("owner").isNotNull() & F.col("auction_price").isNotNull())


def points_distribution(ledger: DataFrame) -> DataFrame:
    """Per points level: players, sold, mean non-null price of the sold ones."""
    sold = F.col("owner").isNotNull()
    return (
        _points(ledger)
        .groupBy("points")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.count(F.when(sold, True)).alias("sold"),
            F.avg(F.when(sold, F.col("auction_price"))).alias("avg_price"),
        )
    )


def status_breakdown(ledger: DataFrame) -> DataFrame:
    """Players per (stored status, sold) pair."""
    return ledger.groupBy(
        "auction_status", F.col("owner").isNotNull().alias("sold")
    ).agg(F.count(F.lit(1)).alias("players"))


def unsold_by_skill(ledger: DataFrame, tiers: Sequence[str] = DRAW_TIERS) -> DataFrame:
    """Unsold players per stored skill, how many are drawable, their mean points."""
    return (
        _points(ledger.where(F.col("owner").isNull()))
        .groupBy("skill")
        .agg(
            F.count(F.lit(1)).alias("unsold_players"),
            F.count(F.when(F.col("auction_status").isin(*tiers), True)).alias("drawable"),
            F.avg("points").alias("avg_points"),
        )
    )


def roster_skill_matrix(ledger: DataFrame) -> DataFrame:
    """Players per (owner, skill) among sold rows."""
    return (
        ledger.where(F.col("owner").isNotNull())
        .groupBy("owner", "skill")
        .agg(F.count(F.lit(1)).alias("players"))
    )


def team_strength(ledger: DataFrame) -> DataFrame:
    """Per owner: players, total points, expenses and a rank by total points.

    The rank window runs over the per-owner aggregate (one row per team),
    not over player rows.
    """
    per_owner = (
        _points(ledger.where(F.col("owner").isNotNull()))
        .groupBy("owner")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("points").cast("long").alias("total_points"),
            F.coalesce(F.sum("auction_price"), F.lit(0)).cast("long").alias("expenses"),
        )
    )
    return per_owner.withColumn(
        "points_rank", F.rank().over(Window.orderBy(F.col("total_points").desc())).cast("int")
    )


def price_premium(ledger: DataFrame) -> DataFrame:
    """Per owner: sales, mean and largest price above the floor price."""
    prem = F.col("auction_price") - F.col("points")
    return (
        _points(_sold_priced(ledger))
        .groupBy("owner")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.avg(prem).alias("avg_premium"),
            F.max(prem).cast("long").alias("max_premium"),
        )
    )


def top_sales_per_team(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most expensive purchases per owner (ties by player_id).

    ``row_number() <= k`` plans as a per-task group limit before the
    shuffle, so a team with many purchases ships only k rows per task.
    """
    w = Window.partitionBy("owner").orderBy(F.col("auction_price").desc(), F.col("player_id"))
    return (
        _sold_priced(ledger)
        .select("owner", "player_id", "name", "auction_price")
        .withColumn("sale_rank", F.row_number().over(w))
        .where(F.col("sale_rank") <= k)
        .select("owner", F.col("sale_rank").cast("int"), "player_id", "name", "auction_price")
    )


def expected_price_by_points(ledger: DataFrame) -> DataFrame:
    """Per points level: sales, exact median, min and max sale price.

    Sales are counted per price first and the prices put in order, so that the
    middle comes from running counts and no level's sales meet in one task.
    """
    counts = _points(_sold_priced(ledger)).groupBy("points", "auction_price").agg(F.count("*").alias("_n"))
    placed = number_rows(counts, [("auction_price", True)], partition_by=["points"], alias="_place")
    upto = running_sum(placed, ["points"], "_place", "_n", "_upto")
    sales = counts.groupBy("points").agg(
        F.sum("_n").alias("sales"),
        F.min("auction_price").alias("min_price"),
        F.max("auction_price").alias("max_price"),
    )
    # The middle one or two sales: the price where the running count passes each.
    low, high = F.floor((F.col("sales") + 1) / 2), F.floor(F.col("sales") / 2) + 1
    price = lambda at: F.min(F.when(F.col("_upto") >= at, F.col("auction_price")))
    return (
        upto.join(sales, "points")
        .groupBy("points", "sales", "min_price", "max_price")
        .agg(((price(low) + price(high)) / 2).alias("median_price"))
        .select("points", "sales", "median_price", "min_price", "max_price")
    )


def sold_share_by_position(ledger: DataFrame) -> DataFrame:
    """Per stored position: players, sold and the sold share."""
    return (
        ledger.groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.count(F.when(F.col("owner").isNotNull(), True)).alias("sold"),
        )
        .withColumn("sold_share", F.col("sold") / F.col("players"))
    )


def approx_price_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per owner: approximate median and 90th percentile of sale prices.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about 1/accuracy), merged across tasks.
    """
    q = F.percentile_approx("auction_price", [0.5, 0.9], accuracy)
    return (
        _sold_priced(ledger)
        .groupBy("owner")
        .agg(q.alias("_q"))
        .select("owner", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def roster_limits(ledger: DataFrame, teams: DataFrame, max_players: int = 15) -> DataFrame:
    """One row per team and broken rule: too many players, no wicket keeper, no bowler.

    Teams are all listed ones and all owners, compared exactly; a team without
    players breaks the last two rules.
    """
    has = lambda column, value: F.count_if(F.col(column).eqNullSafe(F.lit(value)))
    squads = (
        ledger.where(F.col("owner").isNotNull())
        .groupBy(F.col("owner").alias("team"))
        .agg(F.count("*").alias("players"), has("wicket_keeper", "Yes").alias("keepers"), has("skill", "Bowler").alias("bowlers"))
    )
    known = squads.select("team").union(teams.select("team_name")).distinct().join(squads, "team", "left")
    n = lambda c: F.coalesce(F.col(c), F.lit(0))
    issues = F.array_compact(F.array(
        F.when(n("players") > max_players, F.lit("too_many_players")),
        F.when(n("keepers") == 0, F.lit("no_wicket_keeper")),
        F.when(n("bowlers") == 0, F.lit("no_bowler")),
    ))
    return known.select("team", F.explode(issues).alias("issue"), n("players").alias("players"))
