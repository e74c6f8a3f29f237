"""First load, full reload and resets of the auction tables in a ``TableStore``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ledger import reset_auction, reset_budgets
from gavel.operators.scoring import prepare_players
from gavel.schemas import PLAYERS_SCHEMA, TEAMS_SCHEMA
from gavel.sources.store import TableStore

AUCTION_TABLES = {"players": PLAYERS_SCHEMA, "teams": TEAMS_SCHEMA}


def _teams_as_listed(teams: DataFrame) -> DataFrame:
    if "budget" not in teams.columns:
        teams = teams.withColumn("budget", F.lit(None).cast("long"))
    return teams.select("team_name", F.col("budget").cast("long"))


def ensure_tables(store: TableStore, schemas: dict = AUCTION_TABLES) -> dict[str, bool]:
    """Create each missing table empty with its schema; report which were created."""
    return {name: store.create_if_missing(name, schema) for name, schema in schemas.items()}


def seed_if_empty(store: TableStore, registrations: DataFrame, teams: DataFrame) -> DataFrame:
    """Create missing tables and fill each empty one; tables holding rows stay as they are.

    Players are registrations scored and opened for sale (owner null, price
    0, status 'regular'); teams are written as listed, duplicates kept.
    Running it again changes nothing. Returns the players table.
    """
    ensure_tables(store)
    if store.is_empty("players"):
        store.overwrite(prepare_players(registrations), "players")
    if store.is_empty("teams"):
        store.overwrite(_teams_as_listed(teams), "teams")
    return store.read("players")


def reload_all(store: TableStore, registrations: DataFrame, teams: DataFrame) -> DataFrame:
    """Replace players (rescored, no sales or marks) and teams, whatever they held."""
    players = store.overwrite(prepare_players(registrations), "players")
    store.overwrite(_teams_as_listed(teams), "teams")
    return players


def reset_all(store: TableStore, ledger: DataFrame, teams: DataFrame, budget: int = 20000) -> DataFrame:
    """Write players with sales and marks cleared and teams with one budget each."""
    players = store.overwrite(reset_auction(ledger), "players")
    store.overwrite(reset_budgets(_teams_as_listed(teams), budget), "teams")
    return players
