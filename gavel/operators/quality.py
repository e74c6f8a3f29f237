"""Data-quality checks on sign-ups, the ledger and the action log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.commands import ACTIONS, MARK, SELL, normalized_action
from gavel.functions.scoring import DEFAULT_WEIGHTS, points_expr
from gavel.schemas import REGISTRATION_COLUMNS

# Statuses a ledger document may legitimately hold.
KNOWN_STATUSES = ("regular", "prime", "end-auction")


def failing_commands(commands: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of a (streaming or static) log that fail a check, with the first one as ``reason``.

    Checks in order: bad_action, no_player, unknown_player, no_team, no_price,
    no_status. The ledger is only asked which players exist.
    """
    known = ledger.select("player_id").distinct().withColumn("_known", F.lit(True))
    kind = normalized_action()
    checked = commands.withColumn("_kind", kind).join(known, "player_id", "left")
    reason = (
        F.when(~F.coalesce(F.col("_kind").isin(*ACTIONS), F.lit(False)), F.lit("bad_action"))
        .when(F.col("player_id").isNull(), F.lit("no_player"))
        .when(F.col("_known").isNull(), F.lit("unknown_player"))
        .when((F.col("_kind") == SELL) & F.col("team").isNull(), F.lit("no_team"))
        .when((F.col("_kind") == SELL) & F.col("price").isNull(), F.lit("no_price"))
        .when((F.col("_kind") == MARK) & F.col("status").isNull(), F.lit("no_status"))
    )
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_kind", "_known")


def validate_commands(commands: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per distinct failing seq; see :func:`failing_commands`."""
    return failing_commands(commands.dropDuplicates(["seq"]), ledger)


def _melt(df: DataFrame, columns: list[str]) -> DataFrame:
    """``player_id, column, value`` rows, one per input row and column."""
    present = [c for c in columns if c in df.columns]
    return df.select(
        "player_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in present])
        ).alias("_cv"),
    ).select("player_id", "_cv.column", "_cv.value")


def _weights_table(spark, weights: Mapping[str, Mapping[str, int]]) -> DataFrame:
    rows = [(c, k, int(v)) for c, w in weights.items() for k, v in w.items()]
    return spark.createDataFrame(rows, "column string, key string, weight long")


def registration_quality(
    registrations: DataFrame, weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Per scored column, every stored value (null included) that earns no points."""
    keys = _weights_table(registrations.sparkSession, weights).select(
        "column", F.col("key").alias("value")
    )
    cells = registrations.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                    for c in weights
                    if c in registrations.columns
                ]
            )
        ).alias("_cv")
    ).select("_cv.column", "_cv.value")
    counted = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    # The weight table has a few dozen rows; broadcasting it is bounded.
    return counted.join(F.broadcast(keys), ["column", "value"], "left_anti")


def _fold(c):
    """Text trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def near_miss_attributes(
    registrations: DataFrame, weights: Mapping[str, Mapping[str, int]] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Values that miss a weight key only by case or surrounding white space."""
    table = _weights_table(registrations.sparkSession, weights)
    folded = table.withColumn("_fold", _fold(F.col("key")))
    unique_fold = (
        folded.groupBy("column", "_fold")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("key").alias("intended"), F.first("weight").alias("lost_points"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    exact = table.select("column", F.col("key").alias("value"))
    cells = _melt(registrations, list(weights)).where(F.col("value").isNotNull())
    return (
        cells.join(F.broadcast(exact), ["column", "value"], "left_anti")
        .withColumn("_fold", _fold(F.col("value")))
        .join(F.broadcast(unique_fold), ["column", "_fold"], "inner")
        .select("player_id", "column", "value", "intended", F.col("lost_points").cast("long"))
    )


def duplicate_registrations(registrations: DataFrame) -> DataFrame:
    """Registrations identical in all ten form fields (nulls equal), with the group's first id.

    The group key is a struct of the ten fields, so nulls group together.
    Groups are aggregated (min id, size) and joined back; no group is
    collected into one row.
    """
    fields = [c for c in REGISTRATION_COLUMNS if c != "player_id"]
    keyed = registrations.select("player_id", F.struct(*fields).alias("_form"))
    groups = (
        keyed.groupBy("_form")
        .agg(F.min("player_id").alias("first_player_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return keyed.join(groups, "_form", "inner").select("player_id", "first_player_id", "copies")


def name_collisions(ledger: DataFrame) -> DataFrame:
    """Names (exact text) held by two or more ledger rows."""
    return (
        ledger.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.min("player_id").alias("first_player_id"),
            F.count_distinct("flat_no").alias("flats"),
        )
        .where(F.col("players") > 1)
    )


def ledger_anomalies(ledger: DataFrame, teams: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every rule each ledger row breaks, one row per (player_id, reason)."""
    listed = teams.select(F.col("team_name").alias("owner")).distinct().withColumn("_listed", F.lit(True))
    registered = registrations.select("player_id").distinct().withColumn("_reg", F.lit(True))
    x = ledger.select("player_id", "owner", "auction_price", "auction_status").join(
        listed, "owner", "left"
    ).join(registered, "player_id", "left")
    sold = F.col("owner").isNotNull()
    rules = [
        ("owner_not_a_team", sold & F.col("_listed").isNull()),
        ("sold_at_zero", sold & (F.col("auction_price") == 0)),
        ("unsold_with_price", ~sold & (F.col("auction_price") != 0)),
        ("price_missing", F.col("auction_price").isNull()),
        ("status_missing", F.col("auction_status").isNull()),
        ("unknown_status", F.col("auction_status").isNotNull() & ~F.col("auction_status").isin(*KNOWN_STATUSES)),
        ("no_registration", F.col("_reg").isNull()),
    ]
    flags = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    )
    return x.select("player_id", F.explode(F.array_compact(flags)).alias("reason"))


def unloaded_registrations(registrations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Registrations whose player_id has no ledger row, with their points."""
    return registrations.join(ledger.select("player_id"), "player_id", "left_anti").select(
        "player_id", "name", "flat_no", "skill", points_expr(registrations.columns).alias("points")
    )
