"""Player listings: sold and unsold lists, rosters, lookups and labels.

Display numbering (``row_no``) uses the balanced numbering of
``gavel.operators.sequence.number_rows``, never a window over the whole
table or a whole team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.scoring import points_expr
from gavel.operators.sequence import number_rows
from gavel.schemas import PROFILE_COLUMNS


def _with_points(df: DataFrame) -> DataFrame:
    return df.withColumn("points", points_expr(df.columns))


def unsold_players(ledger: DataFrame) -> DataFrame:
    """Rows with no owner, numbered by player_id, with points and status."""
    rows = _with_points(ledger.where(F.col("owner").isNull())).select(
        "player_id", *PROFILE_COLUMNS, "points", "auction_status"
    )
    return number_rows(rows, [("player_id", True)]).select(
        "row_no", "player_id", *PROFILE_COLUMNS, "points", "auction_status"
    )


def sold_players(ledger: DataFrame) -> DataFrame:
    """Rows with an owner ('' included), numbered by player_id."""
    rows = _with_points(ledger.where(F.col("owner").isNotNull())).select(
        "player_id", *PROFILE_COLUMNS, "points", "owner", "auction_price"
    )
    return number_rows(rows, [("player_id", True)]).select(
        "row_no", "player_id", *PROFILE_COLUMNS, "points", "owner", "auction_price"
    )


def players_by_status(ledger: DataFrame, status: str) -> DataFrame:
    """Rows whose status equals ``status`` exactly, sold or not."""
    return ledger.where(F.col("auction_status") == F.lit(status)).select(
        "player_id", "name", "owner", "auction_price", "auction_status"
    )


def available_by_skill(ledger: DataFrame, skill: str) -> DataFrame:
    """Unsold rows of exactly this skill, whatever their priority."""
    return ledger.where(
        F.col("owner").isNull() & (F.col("skill") == F.lit(skill))
    ).select("player_id", "name", "flat_no")


def mark_candidates(ledger: DataFrame, target: str) -> DataFrame:
    """Rows whose status differs from the lower-cased target; nulls count as different."""
    return ledger.where(
        ~F.col("auction_status").eqNullSafe(F.lit(target.lower()))
    ).select("player_id", "name", "auction_status")


def team_rosters(ledger: DataFrame, teams: DataFrame) -> DataFrame:
    """Players of each listed team (exact name), numbered from 1 by player_id."""
    listed = teams.select(F.col("team_name").alias("owner")).distinct()
    owned = _with_points(ledger.where(F.col("owner").isNotNull())).join(
        listed, "owner", "left_semi"
    )
    cols = [*PROFILE_COLUMNS, "points", "auction_price"]
    numbered = number_rows(
        owned.select("owner", "player_id", *cols),
        [("player_id", True)],
        partition_by=["owner"],
    )
    return numbered.select(F.col("owner").alias("team"), "row_no", "player_id", *cols)


def leaderboard(ledger: DataFrame) -> DataFrame:
    """All players, highest points first (ties by player_id), numbered."""
    cols = [*PROFILE_COLUMNS, "points", "owner", "auction_price"]
    rows = _with_points(ledger).select("player_id", *cols)
    return number_rows(rows, [("points", False), ("player_id", True)]).select(
        "row_no", "player_id", *cols
    )


def lookup_first(keys: DataFrame, ledger: DataFrame, on: str = "name") -> DataFrame:
    """For each distinct key value, the smallest player_id carrying it and how many do.

    Matching is exact; keys without a match give no row.
    """
    wanted = keys.select(on).where(F.col(on).isNotNull()).distinct()
    hits = (
        ledger.where(F.col(on).isNotNull())
        .groupBy(on)
        .agg(F.min("player_id").alias("player_id"), F.count(F.lit(1)).alias("matches"))
    )
    return hits.join(wanted, on, "left_semi").select(on, "player_id", "matches")


def label_expr():
    """Pick-list label: flat number for unsold rows, team and price for sold ones."""

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    unsold = F.concat(txt("name"), F.lit(" (Flat No: "), txt("flat_no"), F.lit(")"))
    sold = F.concat(
        txt("name"),
        F.lit(" (Team: "),
        txt("owner"),
        F.lit(", Price: "),
        txt("auction_price"),
        F.lit(")"),
    )
    return F.when(F.col("owner").isNull(), unsold).otherwise(sold)


def player_labels(ledger: DataFrame) -> DataFrame:
    return ledger.select("player_id", label_expr().alias("label"))
