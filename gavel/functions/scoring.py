"""Player scoring: six weighted attributes summed and rounded to a floor price.

Values match weight keys exactly (case, spaces and Unicode as stored); any
other value, a null or an absent column scores 0. The sum is rounded to the
nearest hundred with exact halves going to the even hundred, the way Python's
``round`` treats 2.5 and 4.5. Everything is a native CASE expression, so
scoring runs inside whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Auction scoring weights: value -> points, per scored column.
DEFAULT_WEIGHTS: dict[str, dict[str, int]] = {
    "position": {"Opener": 100, "Middle Order": 75, "Finisher": 100},
    "skill": {"Batsman": 100, "Bowler": 100, "All Rounder": 150},
    "batting_level": {"Beginner": 25, "Intermediate": 50, "Advanced": 75, "Expert": 100},
    "bowling_level": {"Beginner": 25, "Intermediate": 50, "Advanced": 75, "Expert": 100},
    "bowler_type": {"Fast": 75, "Medium": 50, "Spin": 75},
    "wicket_keeper": {"Yes": 50, "No": 0},
}

# Output name of each column's weight in score reports.
COMPONENT_NAMES = {
    "position": "position_points",
    "skill": "skill_points",
    "batting_level": "batting_points",
    "bowling_level": "bowling_points",
    "bowler_type": "bowler_type_points",
    "wicket_keeper": "keeper_points",
}

# The published rule counts bowling terms only for these skills.
BOWLING_SKILLS = ("Bowler", "All Rounder")
BOWLING_COLUMNS = ("bowling_level", "bowler_type")


def attribute_points(
    df_columns: list[str] | None,
    column: str,
    weights: Mapping[str, int],
) -> Column:
    """Weight of one attribute column as a long; 0 for unknown, null or absent."""
    if df_columns is not None and column not in df_columns:
        return F.lit(0).cast("long")
    expr = None
    for value, weight in weights.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    if expr is None:
        return F.lit(0).cast("long")
    return expr.otherwise(F.lit(0)).cast("long")


def round_to_hundred(raw: Column) -> Column:
    """Round to the nearest multiple of 100, exact halves to the even hundred."""
    return F.bround(raw, -2).cast("long")


def raw_points_expr(
    df_columns: list[str] | None = None,
    weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS,
) -> Column:
    """Sum of the six attribute weights (the code's rule: bowling counts for all)."""
    terms = [attribute_points(df_columns, c, w) for c, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def published_raw_expr(
    df_columns: list[str] | None = None,
    weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS,
) -> Column:
    """Raw sum by the published rule: bowling terms only for bowlers and all-rounders."""
    bowls = F.coalesce(F.col("skill").isin(*BOWLING_SKILLS), F.lit(False))
    total = None
    for c, w in weights.items():
        term = attribute_points(df_columns, c, w)
        if c in BOWLING_COLUMNS:
            term = F.when(bowls, term).otherwise(F.lit(0).cast("long"))
        total = term if total is None else total + term
    return total


def points_expr(
    df_columns: list[str] | None = None,
    weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS,
) -> Column:
    """Floor price of a player: the rounded raw sum."""
    return round_to_hundred(raw_points_expr(df_columns, weights))


def with_points(
    df: DataFrame,
    weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS,
    name: str = "points",
) -> DataFrame:
    """Add the floor-price column computed from the frame's own attributes."""
    return df.withColumn(name, points_expr(df.columns, weights))
