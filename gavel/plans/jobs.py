"""One function per job. Each takes a SparkSession and the folder holding the
auction tables (``{data_dir}/{table}.parquet``) and returns a DataFrame.

Jobs that change tables write a new snapshot into a fresh ``TableStore``
under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.scoring import DEFAULT_WEIGHTS
from gavel.operators import (
    approx,
    bids as bid_ops,
    budgets,
    draw,
    history,
    ledger as ledger_ops,
    listings,
    quality,
    repair,
    reports,
    scoring,
)
from gavel.operators.placed_bids import judge_when_placed
from gavel.operators.settlement import settle_in_order
from gavel.schemas import AUCTION_COLUMNS, REGISTRATIONS_SCHEMA
from gavel.sources import csvio, seeding
from gavel.sources.store import TableStore, new_folder
from gavel.sources.tables import read_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _state(df: DataFrame) -> DataFrame:
    return df.select("player_id", *AUCTION_COLUMNS)


# ---- scoring -----------------------------------------------------------------


def score_components(spark, data_dir):
    return scoring.score_components(_t(spark, data_dir, "registrations"))


def score_published(spark, data_dir):
    return scoring.score_published(_t(spark, data_dir, "registrations"))


def score_rule_gap(spark, data_dir):
    return scoring.score_rule_gap(_t(spark, data_dir, "registrations"))


# ---- listings ----------------------------------------------------------------


def unsold_players(spark, data_dir):
    return listings.unsold_players(_t(spark, data_dir, "ledger"))


def sold_players(spark, data_dir):
    return listings.sold_players(_t(spark, data_dir, "ledger"))


def players_by_status(spark, data_dir, status: str = "prime"):
    return listings.players_by_status(_t(spark, data_dir, "ledger"), status)


def available_by_skill(spark, data_dir, skill: str = "Batsman"):
    return listings.available_by_skill(_t(spark, data_dir, "ledger"), skill)


def mark_candidates(spark, data_dir, target: str = "Prime"):
    return listings.mark_candidates(_t(spark, data_dir, "ledger"), target)


def team_rosters(spark, data_dir):
    return listings.team_rosters(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "teams"))


def lookup_first(spark, data_dir):
    return listings.lookup_first(
        _t(spark, data_dir, "registrations"), _t(spark, data_dir, "ledger")
    )


def find_typed_names(spark, data_dir, typed: DataFrame, max_distance: int = 2):
    """The ledger's players meant by names that were typed with small errors."""
    from gavel.operators.typed_names import find_typed_names as find

    return find(typed, _t(spark, data_dir, "ledger"), max_distance)


def player_labels(spark, data_dir):
    return listings.player_labels(_t(spark, data_dir, "ledger"))


def export_players_list(spark, data_dir, out_path: str | None = None):
    """Rank all players and write them as one ordered CSV file; return the ranked rows."""
    ranked = listings.leaderboard(_t(spark, data_dir, "ledger"))
    store = TableStore.fresh(spark, "players-list")
    saved = store.overwrite(ranked, "players_list")
    path = out_path or new_folder(spark, "players-list-csv") + "/players_list.csv"
    csvio.write_single_csv(saved, path, csvio.PLAYERS_LIST_HEADERS, [F.col("row_no")])
    return saved


def export_team_rosters(spark, data_dir, out_dir: str | None = None):
    """Write each listed team's roster to its own folder; return the roster rows."""
    from gavel.sources.rosters import write_rosters

    teams = _t(spark, data_dir, "teams")
    rosters = listings.team_rosters(_t(spark, data_dir, "ledger"), teams)
    store = TableStore.fresh(spark, "rosters")
    saved = store.overwrite(rosters, "team_rosters")
    write_rosters(saved, teams, out_dir or new_folder(spark, "roster-folders"))
    return saved


# ---- budgets -----------------------------------------------------------------


def team_spending_report(spark, data_dir):
    return budgets.team_spending_report(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "teams"))


def remaining_budget(spark, data_dir):
    return budgets.remaining_budget(
        _t(spark, data_dir, "ledger"), _t(spark, data_dir, "teams"), _t(spark, data_dir, "budgets")
    )


def teams_without_purchases(spark, data_dir):
    return budgets.teams_without_purchases(_t(spark, data_dir, "teams"), _t(spark, data_dir, "ledger"))


def team_list_issues(spark, data_dir):
    return budgets.team_list_issues(
        _t(spark, data_dir, "teams"), _t(spark, data_dir, "budgets"), _t(spark, data_dir, "ledger")
    )


def close_auction_day(spark, data_dir, store: TableStore | None = None):
    """Apply the day's log and store all results; return how each team's squad changed.

    Stores the actions set aside, the new ledger, the rosters of all listed teams and
    the ranked list of players, the last two also as folders and as a CSV file.
    """
    from gavel.sources.rosters import write_rosters

    store = store or TableStore.fresh(spark, "closed-day")
    before, commands = _current_ledger(spark, data_dir, store), _t(spark, data_dir, "commands")
    teams = _t(spark, data_dir, "teams")
    store.overwrite(quality.validate_commands(commands, before), "quarantine")
    played = ledger_ops.replay_command_log(before.withColumn("owner_before", F.col("owner")), commands)
    played = store.overwrite(played, "moves")
    ledger = store.overwrite(played.drop("owner_before"), "ledger")
    rosters = store.overwrite(listings.team_rosters(ledger, teams), "team_rosters")
    write_rosters(rosters, teams, new_folder(spark, "roster-folders"))
    ranked = store.overwrite(listings.leaderboard(ledger), "players_list")
    path = new_folder(spark, "players-list-csv") + "/players_list.csv"
    csvio.write_single_csv(ranked, path, csvio.PLAYERS_LIST_HEADERS, [F.col("row_no")])
    return budgets.squad_changes(played, teams, _t(spark, data_dir, "budgets"))


def roster_limits(spark, data_dir, max_players: int = 15):
    """Teams with too many players, or without a wicket keeper or a bowler."""
    return reports.roster_limits(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "teams"), max_players)


# ---- draw --------------------------------------------------------------------


def priority_pool(spark, data_dir):
    return draw.priority_pool(_t(spark, data_dir, "ledger"))


def draw_next_player(spark, data_dir, seed: int = 7):
    return draw.draw_next_player(_t(spark, data_dir, "ledger"), seed)


def auction_run_sheet(spark, data_dir, seed: int = 7):
    return draw.auction_run_sheet(_t(spark, data_dir, "ledger"), seed)


def draw_history(spark, data_dir):
    """The draws of last season's auction, each checked against its pool."""
    from gavel.operators.draw_history import draw_history as check_draws

    return check_draws(_t(spark, data_dir, "past_log"), _t(spark, data_dir, "past_ledger"))


def draw_fairness(spark, data_dir):
    """Whether every player in the pool had the same chance in last season's draws."""
    from gavel.operators.draw_history import draw_fairness as test_draws

    return test_draws(_t(spark, data_dir, "past_log"), _t(spark, data_dir, "past_ledger"))


def audit_past_ledger(spark, data_dir):
    """Last season's players whose stored state its log does not explain."""
    return ledger_ops.audit_ledger(_t(spark, data_dir, "past_ledger"), _t(spark, data_dir, "past_log"))


def weights_from_sales(spark, data_dir):
    """Attribute weights that would have matched last season's prices."""
    from gavel.operators.pricing import weights_from_sales as fit

    return fit(_t(spark, data_dir, "past_ledger"))


def link_people(spark, data_dir):
    """Sign-ups and last season's players, each with the first record of its person."""
    from gavel.operators.people import link_people as link

    return link(_t(spark, data_dir, "registrations"), _t(spark, data_dir, "past_ledger"))


def tier_sizes(spark, data_dir):
    return draw.tier_sizes(_t(spark, data_dir, "ledger"))


# ---- ledger updates ----------------------------------------------------------


def _current_ledger(spark, data_dir: str, store: TableStore | None) -> DataFrame:
    """The ledger of a store that has one, else the one among the given tables."""
    return store.read("ledger") if store and store.exists("ledger") else _t(spark, data_dir, "ledger")


def _write_ledger(spark, df: DataFrame, label: str, store: TableStore | None = None) -> DataFrame:
    return (store or TableStore.fresh(spark, label)).overwrite(df, "ledger")


def replay_command_log(spark, data_dir, store: TableStore | None = None):
    new = ledger_ops.replay_command_log(_current_ledger(spark, data_dir, store), _t(spark, data_dir, "commands"))
    return _state(_write_ledger(spark, new, "replayed-ledger", store))


def replay_by_name(spark, data_dir, store: TableStore | None = None):
    """The log applied by player name: each action changes the first player with that name."""
    new = ledger_ops.replay_by_name(_current_ledger(spark, data_dir, store), _t(spark, data_dir, "commands"))
    return _state(_write_ledger(spark, new, "replayed-by-name", store))


def ledger_as_of(spark, data_dir, cutoff: str | datetime = "2026-03-08 12:00:00+00:00"):
    if isinstance(cutoff, str):
        cutoff = datetime.fromisoformat(cutoff)
    new = ledger_ops.replay_command_log(
        _t(spark, data_dir, "ledger"), _t(spark, data_dir, "commands"), cutoff=cutoff
    )
    return _state(new)


def record_sales(spark, data_dir, store: TableStore | None = None):
    new = ledger_ops.record_sales(_current_ledger(spark, data_dir, store), _t(spark, data_dir, "commands"))
    return _state(_write_ledger(spark, new, "sold-ledger", store))


def mark_players(spark, data_dir, store: TableStore | None = None):
    new = ledger_ops.mark_players(_current_ledger(spark, data_dir, store), _t(spark, data_dir, "commands"))
    return _state(_write_ledger(spark, new, "marked-ledger", store))


def undo_auction_sales(spark, data_dir, store: TableStore | None = None):
    ledger = _current_ledger(spark, data_dir, store)
    report, new = ledger_ops.undo_sales(ledger, ledger_ops.undo_requests(_t(spark, data_dir, "commands")))
    store = store or TableStore.fresh(spark, "undone-ledger")
    saved_report = store.overwrite(report, "undo_report")
    store.overwrite(new, "ledger")
    return saved_report


def backfill_missing_status(spark, data_dir, store: TableStore | None = None):
    new = ledger_ops.backfill_missing_status(_current_ledger(spark, data_dir, store))
    return _state(_write_ledger(spark, new, "backfilled-ledger", store))


def reset_auction_data(spark, data_dir, store: TableStore | None = None):
    """Clear all sales and marks of a store's players, or else of the given ledger."""
    held = store.read("players") if store and store.exists("players") else _t(spark, data_dir, "ledger")
    players = seeding.reset_all(store or TableStore.fresh(spark, "reset"), held, _t(spark, data_dir, "teams"))
    return _state(players)


def load_late_registrations(spark, data_dir, store: TableStore | None = None):
    new = ledger_ops.load_late_registrations(
        _t(spark, data_dir, "registrations"), _current_ledger(spark, data_dir, store)
    )
    saved = _write_ledger(spark, new, "merged-ledger", store)
    return saved.select("player_id", "name", *AUCTION_COLUMNS)


def seed_auction_tables(spark, data_dir, store: TableStore | None = None):
    store = store or TableStore.fresh(spark, "seeded")
    return seeding.seed_if_empty(
        store, _t(spark, data_dir, "registrations"), _t(spark, data_dir, "teams")
    )


def reload_auction_data(spark, data_dir, store: TableStore | None = None):
    store = store or TableStore.fresh(spark, "reloaded")
    return seeding.reload_all(
        store, _t(spark, data_dir, "registrations"), _t(spark, data_dir, "teams")
    )


def run_season_in_store(spark, data_dir, store: TableStore | None = None):
    """Run a season in the store that the last one left: reload, play the log, add late sign-ups.

    Each step writes the players table anew, so readers see it whole at any time.
    """
    store = store or TableStore.fresh(spark, "season")
    if not store.exists("players"):
        store.overwrite(_t(spark, data_dir, "past_ledger"), "players")
    signups = _t(spark, data_dir, "registrations")
    in_time = signups.join(_t(spark, data_dir, "ledger").select("player_id"), "player_id", "left_semi")
    players = seeding.reload_all(store, in_time, _t(spark, data_dir, "teams"))
    played = store.overwrite(ledger_ops.replay_command_log(players, _t(spark, data_dir, "commands")), "players")
    saved = store.overwrite(ledger_ops.load_late_registrations(signups, played), "players")
    return saved.select("player_id", "name", "points", *AUCTION_COLUMNS)


def repair_ledger(spark, data_dir, store: TableStore | None = None):
    """Repair misspelt values of the ledger, store it and return every change."""
    ledger = _current_ledger(spark, data_dir, store)
    saved = _write_ledger(spark, repair.repair_ledger(ledger, _t(spark, data_dir, "teams")), "repaired-ledger", store)
    return repair.changed_values(ledger, saved, ["owner", *DEFAULT_WEIGHTS, "auction_status"])


def ingest_registrations(spark, data_dir):
    """Read raw sign-up rows with the fixed schema, map 'NA'/'' to null, store them."""
    raw = spark.read.schema(REGISTRATIONS_SCHEMA).parquet(table_path(data_dir, "registrations"))
    clean = csvio.normalize_registrations(raw)
    return TableStore.fresh(spark, "ingested").overwrite(clean, "registrations")


# ---- bids --------------------------------------------------------------------


def _checked(spark, data_dir):
    return bid_ops.check_bids(
        _t(spark, data_dir, "bids"), _t(spark, data_dir, "ledger"), _t(spark, data_dir, "budgets")
    )


def settle_bids(spark, data_dir, store: TableStore | None = None):
    """Check every bid, store the checks and the ledger with accepted sales."""
    ledger = _current_ledger(spark, data_dir, store)
    store = store or TableStore.fresh(spark, "settled")
    checked = bid_ops.check_bids(_t(spark, data_dir, "bids"), ledger, _t(spark, data_dir, "budgets"))
    checked = store.overwrite(checked, "bid_checks")
    store.overwrite(bid_ops.accept_valid_bids(ledger, checked), "ledger")
    return checked


def settle_bids_sequential(spark, data_dir, store: TableStore | None = None):
    """Settle bids one after another; store the outcome of each and the final ledger."""
    ledger = _current_ledger(spark, data_dir, store)
    store = store or TableStore.fresh(spark, "settled-in-order")
    settled = store.overwrite(
        settle_in_order(_t(spark, data_dir, "bids"), ledger, _t(spark, data_dir, "budgets")), "settled_bids"
    )
    store.overwrite(bid_ops.accept_valid_bids(ledger, settled.withColumnRenamed("accepted", "is_valid")), "ledger")
    return settled.select("bid_id", "accepted", "remaining_before")


def hold_auction(spark, data_dir, seed: int = 7, store: TableStore | None = None):
    """Hold the whole auction for one seed; store the ledger and the teams' spending after it."""
    from gavel.operators.auction import hold_auction as hold, ledger_after

    players, bids, team_purses = [_t(spark, data_dir, name) for name in ("registrations", "bids", "budgets")]
    store = store or TableStore.fresh(spark, "auction")
    result = store.overwrite(hold(players, bids, team_purses, seed), "auction")
    ledger = store.overwrite(ledger_after(players, result), "ledger")
    bidders = bids.select(F.col("team").alias("team_name")).where(F.col("team").isNotNull())
    store.overwrite(budgets.remaining_budget(ledger, bidders, team_purses), "team_summary")
    return result


def bids_when_placed(spark, data_dir):
    """Each bid judged by the ledger and the budgets of the moment it was placed."""
    return judge_when_placed(*[_t(spark, data_dir, name) for name in ("bids", "ledger", "commands", "budgets")])


def bid_validity_by_team(spark, data_dir):
    return bid_ops.bid_validity_by_team(_checked(spark, data_dir))


def jointly_overspending_bids(spark, data_dir):
    return bid_ops.jointly_overspending_bids(_checked(spark, data_dir))


def contested_players(spark, data_dir, k: int = 100):
    return bid_ops.contested_players(_t(spark, data_dir, "bids"), k)


def approx_players_per_team(spark, data_dir):
    return approx.approx_players_per_team(_t(spark, data_dir, "bids"))


def dedupe_command_log(spark, data_dir):
    # Ranges of seq hold all copies of an action, so one shuffle serves both steps.
    compact = history.dedupe_command_log(_t(spark, data_dir, "commands").repartitionByRange("seq"))
    out = new_folder(spark, "compact-log")
    compact.sortWithinPartitions("seq").write.parquet(out)
    return spark.read.parquet(out)


def player_sale_history(spark, data_dir):
    return history.player_sale_history(_t(spark, data_dir, "commands"))


def resales_without_undo(spark, data_dir):
    return history.resales_without_undo(_t(spark, data_dir, "commands"))


def ownership_changes(spark, data_dir):
    return history.ownership_changes(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "commands"))


def undo_rate_by_team(spark, data_dir):
    return history.undo_rate_by_team(_t(spark, data_dir, "commands"))


def budget_breach_events(spark, data_dir):
    return history.budget_breach_events(
        _t(spark, data_dir, "ledger"), _t(spark, data_dir, "commands"), _t(spark, data_dir, "budgets")
    )


def team_spend_timeline(spark, data_dir):
    return history.team_spend_timeline(_t(spark, data_dir, "ledger"), _t(spark, data_dir, "commands"))


def approx_active_players(spark, data_dir):
    return approx.approx_active_players(_t(spark, data_dir, "commands"))


def validate_commands(spark, data_dir):
    """Quarantine failing log rows (complete, with reason); return seq and reason."""
    failing = quality.validate_commands(_t(spark, data_dir, "commands"), _t(spark, data_dir, "ledger"))
    saved = TableStore.fresh(spark, "quarantine").overwrite(failing, "quarantine")
    return saved.select("seq", "reason")


# ---- data quality ------------------------------------------------------------


def registration_quality(spark, data_dir):
    return quality.registration_quality(_t(spark, data_dir, "registrations"))


def near_miss_attributes(spark, data_dir):
    return quality.near_miss_attributes(_t(spark, data_dir, "registrations"))


def duplicate_registrations(spark, data_dir):
    return quality.duplicate_registrations(_t(spark, data_dir, "registrations"))


def name_collisions(spark, data_dir):
    return quality.name_collisions(_t(spark, data_dir, "ledger"))


def ledger_anomalies(spark, data_dir):
    return quality.ledger_anomalies(
        _t(spark, data_dir, "ledger"), _t(spark, data_dir, "teams"), _t(spark, data_dir, "registrations")
    )


def unloaded_registrations(spark, data_dir):
    return quality.unloaded_registrations(_t(spark, data_dir, "registrations"), _t(spark, data_dir, "ledger"))


# ---- reports -----------------------------------------------------------------


def points_distribution(spark, data_dir):
    return reports.points_distribution(_t(spark, data_dir, "ledger"))


def status_breakdown(spark, data_dir):
    return reports.status_breakdown(_t(spark, data_dir, "ledger"))


def unsold_by_skill(spark, data_dir):
    return reports.unsold_by_skill(_t(spark, data_dir, "ledger"))


def roster_skill_matrix(spark, data_dir):
    return reports.roster_skill_matrix(_t(spark, data_dir, "ledger"))


def team_strength(spark, data_dir):
    return reports.team_strength(_t(spark, data_dir, "ledger"))


def price_premium(spark, data_dir):
    return reports.price_premium(_t(spark, data_dir, "ledger"))


def top_sales_per_team(spark, data_dir):
    return reports.top_sales_per_team(_t(spark, data_dir, "ledger"))


def expected_price_by_points(spark, data_dir):
    return reports.expected_price_by_points(_t(spark, data_dir, "ledger"))


def sold_share_by_position(spark, data_dir):
    return reports.sold_share_by_position(_t(spark, data_dir, "ledger"))


def approx_price_quantiles(spark, data_dir):
    return reports.approx_price_quantiles(_t(spark, data_dir, "ledger"))


# ---- streams -----------------------------------------------------------------
# Each stream job follows the log (or bids) files matching
# ``{data_dir}/<table>*.parquet`` until everything present has been
# processed, then returns the state the stream maintains.


def _stream_paths(spark, label: str) -> tuple[TableStore, str]:
    store = TableStore.fresh(spark, label)
    return store, f"{store.root}/_checkpoint"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ledger_stream(spark, data_dir, store: TableStore | None = None, checkpoint: str | None = None):
    from gavel.streaming.ledger_stream import start_ledger_stream
    from gavel.streaming.sources import command_stream

    if store is None:
        store, checkpoint = _stream_paths(spark, "ledger-stream")
    query = start_ledger_stream(
        _t(spark, data_dir, "ledger"),
        _t(spark, data_dir, "budgets"),
        command_stream(spark, f"{data_dir}/commands*.parquet"),
        store,
        checkpoint,
    )
    _await(query)
    return store


def stream_ledger(spark, data_dir):
    """Ledger kept current by the action-log stream."""
    return _state(run_ledger_stream(spark, data_dir).read("ledger"))


def stream_draw_pool(spark, data_dir):
    """Pool of the next draw, kept current by the action-log stream."""
    from gavel.streaming.ledger_stream import read_pool, start_pool_stream
    from gavel.streaming.sources import command_stream

    store, checkpoint = _stream_paths(spark, "pool-stream")
    log = command_stream(spark, f"{data_dir}/commands*.parquet")
    _await(start_pool_stream(_t(spark, data_dir, "ledger"), log, store, checkpoint))
    return read_pool(store)


def stream_team_summary(spark, data_dir):
    """Team spending summary refreshed after every batch of the action-log stream."""
    return run_ledger_stream(spark, data_dir).read("team_summary")


def stream_bid_checks(spark, data_dir):
    """Bids checked as they stream in against the fixed ledger and budgets."""
    from gavel.streaming.check_streams import BID_SCHEMA, read_batches, start_bid_checks
    from gavel.streaming.sources import bid_stream

    root = new_folder(spark, "bid-checks")
    query = start_bid_checks(
        bid_stream(spark, f"{data_dir}/bids*.parquet"),
        _t(spark, data_dir, "ledger"),
        _t(spark, data_dir, "budgets"),
        f"{root}/checked",
        f"{root}/_checkpoint",
    )
    _await(query)
    return read_batches(spark, f"{root}/checked", BID_SCHEMA)


def stream_validate_commands(spark, data_dir):
    """Bad actions quarantined as the log streams in; returns seq and reason."""
    from gavel.streaming.check_streams import read_batches, start_quarantine
    from gavel.streaming.sources import command_stream

    root = new_folder(spark, "quarantine-stream")
    query = start_quarantine(
        command_stream(spark, f"{data_dir}/commands*.parquet"),
        _t(spark, data_dir, "ledger"),
        f"{root}/quarantine",
        f"{root}/_checkpoint",
    )
    _await(query)
    return read_batches(spark, f"{root}/quarantine", "seq long, reason string")


def stream_command_volume(spark, data_dir):
    """Action counts per ten-minute window and kind, maintained from the log stream."""
    from gavel.streaming.sources import command_stream
    from gavel.streaming.volume_stream import VOLUME, start_command_volume

    store, checkpoint = _stream_paths(spark, "command-volume")
    query = start_command_volume(
        command_stream(spark, f"{data_dir}/commands*.parquet"), store, checkpoint
    )
    _await(query)
    return store.read(VOLUME)


def late_commands(spark, data_dir):
    return history.late_commands(_t(spark, data_dir, "commands"))


def sale_price_model(spark, data_dir):
    from gavel.operators.pricing import sale_price_model as fit_and_predict

    return fit_and_predict(_t(spark, data_dir, "ledger"))


def import_signup_file(spark, path: str) -> DataFrame:
    """Load a club's sign-up CSV file into a new players table, scored and unsold."""
    players = scoring.prepare_players(csvio.read_signup_csv(spark, path, with_player_id=False))
    saved = TableStore.fresh(spark, "imported-players").overwrite(players, "players")
    return saved.select(F.col("player_id").alias("row_no"), *saved.columns[1:-3])


def open_ledger(ledger: DataFrame) -> DataFrame:
    """Auction state of a ledger that may lack some auction columns."""
    return scoring.default_missing_columns(ledger).select(
        "player_id", "owner", "auction_price", "auction_status", "points"
    )
