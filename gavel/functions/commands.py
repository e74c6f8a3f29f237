"""Normalisation of the auction action log.

An action counts when, ignoring case and surrounding white space, it is
``sell``, ``mark`` or ``undo``; a usable row also names a player, a sell
names a team and a price, and a mark names a status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SELL, MARK, UNDO = "sell", "mark", "undo"
ACTIONS = (SELL, MARK, UNDO)

# Leading or trailing white space (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind, not only blanks."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalized_action(col: str = "action") -> Column:
    """Action trimmed and lower-cased; null stays null."""
    return F.lower(strip_space(F.col(col)))


def is_sell(kind: Column) -> Column:
    return kind == F.lit(SELL)


def usable(kind: Column) -> Column:
    """True when a row with this normalised action can be applied."""
    return (
        kind.isin(*ACTIONS)
        & F.col("player_id").isNotNull()
        & (
            (kind != F.lit(SELL))
            | (F.col("team").isNotNull() & F.col("price").isNotNull())
        )
        & ((kind != F.lit(MARK)) | F.col("status").isNotNull())
    )


def used_commands(commands: DataFrame) -> DataFrame:
    """Rows of the log that can be applied, with a normalised ``kind`` column.

    Redelivered copies are not removed here: operators that keep the latest
    value per player are unaffected by copies, and operators that count or
    order rows remove them where they shuffle anyway.
    """
    kind = normalized_action()
    return (
        commands.withColumn("kind", kind)
        .where(usable(F.col("kind")))
    )
