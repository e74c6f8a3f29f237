"""Table schemas and the column groups shared by listings and exports."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Attribute columns of a sign-up form, in stored order (player_id first).
REGISTRATION_COLUMNS = [
    "player_id",
    "name",
    "flat_no",
    "age",
    "phone",
    "position",
    "skill",
    "batting_level",
    "bowling_level",
    "bowler_type",
    "wicket_keeper",
]

# Auction fields a ledger document carries on top of the registration columns.
AUCTION_COLUMNS = ["owner", "auction_price", "auction_status"]

LEDGER_COLUMNS = REGISTRATION_COLUMNS + AUCTION_COLUMNS

# Columns every player listing shows (before points and the auction fields).
PROFILE_COLUMNS = [
    "name",
    "flat_no",
    "skill",
    "position",
    "batting_level",
    "bowling_level",
    "bowler_type",
    "wicket_keeper",
]

REGISTRATIONS_SCHEMA = StructType(
    [
        StructField("player_id", LongType()),
        StructField("name", StringType()),
        StructField("flat_no", LongType()),
        StructField("age", StringType()),
        StructField("phone", StringType()),
        StructField("position", StringType()),
        StructField("skill", StringType()),
        StructField("batting_level", StringType()),
        StructField("bowling_level", StringType()),
        StructField("bowler_type", StringType()),
        StructField("wicket_keeper", StringType()),
    ]
)

LEDGER_SCHEMA = StructType(
    REGISTRATIONS_SCHEMA.fields
    + [
        StructField("owner", StringType()),
        StructField("auction_price", LongType()),
        StructField("auction_status", StringType()),
    ]
)

PLAYERS_SCHEMA = StructType(
    REGISTRATIONS_SCHEMA.fields
    + [
        StructField("points", LongType()),
        StructField("owner", StringType()),
        StructField("auction_price", LongType()),
        StructField("auction_status", StringType()),
    ]
)

COMMANDS_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("action", StringType()),
        StructField("player_id", LongType()),
        StructField("team", StringType()),
        StructField("price", LongType()),
        StructField("status", StringType()),
        StructField("issued_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

BIDS_SCHEMA = StructType(
    [
        StructField("bid_id", LongType()),
        StructField("player_id", LongType()),
        StructField("team", StringType()),
        StructField("price", LongType()),
        StructField("placed_at", TimestampType()),
    ]
)

TEAMS_SCHEMA = StructType(
    [StructField("team_name", StringType()), StructField("budget", LongType())]
)

BUDGETS_SCHEMA = StructType(
    [StructField("team", StringType()), StructField("budget", LongType())]
)

TABLE_SCHEMAS = {
    "registrations": REGISTRATIONS_SCHEMA,
    "ledger": LEDGER_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "commands": COMMANDS_SCHEMA,
    "bids": BIDS_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "budgets": BUDGETS_SCHEMA,
}

# Opening budget the auction gives a team that has no budget of its own.
DEFAULT_BUDGET = 20000

# Draw priority tiers, best first. Statuses outside this list are never drawn.
DRAW_TIERS = ("prime", "regular", "end")
