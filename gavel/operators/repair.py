"""Repair values of the ledger that miss a known one only by case or surrounding space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from gavel.functions.commands import strip_space
from gavel.functions.scoring import DEFAULT_WEIGHTS

STATUSES = ("regular", "prime", "end", "end-auction")


def _folded(value: Column) -> Column:
    return F.lower(strip_space(value))


def _repaired(value: Column, known: Column) -> Column:
    """``value``, or the only one of ``known`` that it equals once both are folded."""
    fits = F.filter(known, lambda k: _folded(k) == _folded(value))
    return F.when(~F.array_contains(known, value) & (F.size(fits) == 1), fits[0]).otherwise(value)


def repair_ledger(ledger: DataFrame, teams: DataFrame) -> DataFrame:
    """The ledger with repaired owners, scored attributes and statuses; other columns as they are.

    Owners are compared with the team list, attributes with the values that earn
    points, statuses with ``STATUSES``. A missing status becomes 'regular'. Unknown
    values, and those that fit several known ones, stay. Repairing twice changes
    nothing more.
    """
    names = teams.where(F.col("team_name").isNotNull()).select(F.col("team_name").alias("_name")).distinct()
    by_fold = names.groupBy(_folded(F.col("_name")).alias("_fold")).agg(F.collect_set("_name").alias("_known"))
    of_list = {column: tuple(weights) for column, weights in DEFAULT_WEIGHTS.items()} | {"auction_status": STATUSES}
    fixed = {c: _repaired(F.col(c), F.array(*map(F.lit, known))) for c, known in of_list.items()}
    fixed["auction_status"] = F.coalesce(fixed["auction_status"], F.lit("regular"))
    fixed["owner"] = F.when(F.col("_known").isNull(), F.col("owner")).otherwise(_repaired(F.col("owner"), F.col("_known")))
    joined = ledger.withColumn("_fold", _folded(F.col("owner"))).join(by_fold, "_fold", "left")
    return joined.withColumns(fixed).select(*ledger.columns)


def changed_values(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per player and column whose value differs: player_id, column, old_value, new_value."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"old_{c}").alias("old_value"), F.col(c).alias("new_value")) for c in columns
    ])
    old = before.select("player_id", *[F.col(c).alias(f"old_{c}") for c in columns])
    both = after.select("player_id", *columns).join(old, "player_id")
    return both.select("player_id", F.inline(pairs)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
