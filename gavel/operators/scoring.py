"""Whole-table scoring jobs: per-attribute weights, points and the published rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.scoring import (
    COMPONENT_NAMES,
    DEFAULT_WEIGHTS,
    attribute_points,
    points_expr,
    published_raw_expr,
    raw_points_expr,
    round_to_hundred,
)
from gavel.schemas import REGISTRATION_COLUMNS


def score_components(
    players: DataFrame, weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Per-attribute weights, their raw sum and the rounded points of each row."""
    cols = players.columns
    parts = [attribute_points(cols, c, w).alias(COMPONENT_NAMES[c]) for c, w in weights.items()]
    raw = raw_points_expr(cols, weights)
    return players.select(
        "player_id",
        *parts,
        raw.alias("raw_points"),
        round_to_hundred(raw).alias("points"),
    )


def score_published(
    players: DataFrame, weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score by the published rule next to the applied one, flagging differences."""
    cols = players.columns
    pub_raw = published_raw_expr(cols, weights)
    return (
        players.select(
            "player_id",
            pub_raw.alias("published_raw"),
            round_to_hundred(pub_raw).alias("published_points"),
            points_expr(cols, weights).alias("points"),
        )
        .withColumn("differs", F.col("published_points") != F.col("points"))
    )


def prepare_players(
    registrations: DataFrame,
    weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Registrations as fresh ledger rows: scored, unsold, price 0, 'regular'."""
    return registrations.select(
        *REGISTRATION_COLUMNS,
        points_expr(registrations.columns, weights).alias("points"),
        F.lit(None).cast("string").alias("owner"),
        F.lit(0).cast("long").alias("auction_price"),
        F.lit("regular").alias("auction_status"),
    )


def default_missing_columns(
    players: DataFrame,
    weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add auction columns a table lacks entirely; nulls in existing columns stay."""
    cols = players.columns
    add = {}
    if "owner" not in cols:
        add["owner"] = F.lit(None).cast("string")
    if "auction_price" not in cols:
        add["auction_price"] = F.lit(0).cast("long")
    if "auction_status" not in cols:
        add["auction_status"] = F.lit("regular")
    if "points" not in cols:
        add["points"] = points_expr(cols, weights)
    return players.withColumns(add) if add else players


def score_rule_gap(
    registrations: DataFrame,
    weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Per stored skill value: players, how many score differently, mean gap."""
    scored = registrations.select(
        "skill",
        points_expr(registrations.columns, weights).alias("points"),
        round_to_hundred(published_raw_expr(registrations.columns, weights)).alias("pub"),
    )
    return scored.groupBy("skill").agg(
        F.count(F.lit(1)).alias("players"),
        F.count(F.when(F.col("points") != F.col("pub"), True)).alias("differing"),
        F.avg(F.col("points") - F.col("pub")).alias("avg_gap"),
    )
