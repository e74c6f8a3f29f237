"""Distinct counts that stay cheap over very large histories.

A theta sketch per group keeps a bounded sample of hashed values. It is exact
while a group has fewer values than the sketch holds, and within about one
percent beyond, in one scan with map-side merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.commands import used_commands
from gavel.operators.history import hour_of


def distinct_estimate(
    df: DataFrame, groups: Sequence[str], value: str, alias: str, log_size: int = 14
) -> DataFrame:
    """Per group, an estimate of distinct ``value``; exact below 2**log_size values or so."""
    sketch = F.theta_sketch_agg(value, log_size)
    return df.groupBy(*groups).agg(F.theta_sketch_estimate(sketch).cast("long").alias(alias))


def approx_players_per_team(bids: DataFrame) -> DataFrame:
    """Per bid team (null its own row): estimated distinct players bid on."""
    return distinct_estimate(bids, ["team"], "player_id", "players_estimate")


def approx_active_players(commands: DataFrame) -> DataFrame:
    """Per UTC hour of used commands: estimated distinct players acted on."""
    used = used_commands(commands).select(hour_of("issued_at").alias("hour"), "player_id")
    return distinct_estimate(used, ["hour"], "player_id", "players_estimate")
