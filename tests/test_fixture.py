"""A small hand-checked auction, end to end.

The sign-up rows, teams and actions below are made up for this test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gavel.operators import bids as bid_ops
from gavel.operators import budgets, draw, ledger as ledger_ops, listings, scoring
from gavel.schemas import COMMANDS_SCHEMA
from gavel.sources.csvio import read_signup_csv

SIGNUPS = "\r\n".join([
    "Name,Flat No,Age,Phone Number,Preferred Playing Position,Skill,Batting Skill Level,Bowler Skill Level,Bowler Type,Wicket Keeper",
    "Player A,9001,30,2025550101,Middle Order,All Rounder,Intermediate,Intermediate,Medium,No",
    "Player B ,9002,31,2025550102,Opener,All Rounder,Advanced,Advanced,Medium,No",
    "Player C,9002,Young,2025550103,Middle Order,Batsman,Intermediate,NA,None,No",
    "Player D,9004,33,2025550104,Middle Order,Batsman,Intermediate,Beginner,None,No",
    "Player (E),9005,34,2025550105,Opener,Batsman,Advanced,Beginner,None,Yes",
    "Player F,9006,35,2025550106,Finisher,Bowler,Beginner,Intermediate,Medium,No",
    "Player G,9007,36,2025550107,Opener,All Rounder,Expert,Expert,Fast,Yes",
    "Player H,9008,37,2025550108,opener,Coach,,,,",
    "Player A,9009,38,2025550109,Middle Order,All Rounder,Expert,Expert,Spin,Yes",
])

LOG = [
    (1, "sell", 1, "Red", 1000, None),
    (2, "sell", 2, "Red", 400, None),
    (3, "mark", 3, None, None, "Prime"),
    (4, "sell", 3, "Blue", 500, None),
    (5, "undo", 3, None, None, None),
    (6, "mark", 4, None, None, "End-Auction"),
    (7, "sell", 5, "Red", 700, None),
    (8, "sell", 5, "Blue", 19700, None),
    (9, "mark", 6, None, None, "Prime"),
    (10, "sell", 7, "Ghost", 600, None),
    (11, "sell", 99, "Red", 500, None),
]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("signups") / "players.csv"
    path.write_bytes(SIGNUPS.encode("utf-8"))
    regs = read_signup_csv(spark, str(path), with_player_id=False)
    t0 = dt.datetime(2026, 3, 7, 9, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(*row, t0 + dt.timedelta(seconds=row[0]), t0 + dt.timedelta(seconds=row[0] + 1)) for row in LOG],
        COMMANDS_SCHEMA,
    )
    teams = spark.createDataFrame([("Red", None), ("Blue", None), ("Green", None), ("Red", None)], "team_name string, budget long")
    players = scoring.prepare_players(regs)
    after = ledger_ops.replay_command_log(players, log)
    return regs, players, log, teams, after


def by_id(df, *cols):
    return {r["player_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_ingest_keeps_text_and_numbers_rows(world):
    regs = world[0]
    rows = by_id(regs, "name", "age", "bowling_level", "bowler_type", "wicket_keeper")
    assert sorted(rows) == list(range(1, 10))
    assert rows[2][0] == "Player B "
    assert rows[3] == ("Player C", "Young", None, "None", "No")
    assert rows[8][2:] == (None, None, None)


def test_scores_round_halves_to_even_and_published_rule(world):
    regs = world[0]
    comp = by_id(scoring.score_components(regs), "raw_points", "points")
    assert [comp[i] for i in range(1, 10)] == [
        (375, 400), (450, 400), (225, 200), (250, 200), (350, 400),
        (325, 300), (575, 600), (0, 0), (550, 600),
    ]
    pub = by_id(scoring.score_published(regs), "published_points", "differs")
    assert pub[5] == (300, True)
    assert pub[1] == (400, False)


def test_replay_applies_the_log(world):
    after = world[4]
    got = by_id(after, "owner", "auction_price", "auction_status")
    assert got == {
        1: ("Red", 1000, "regular"), 2: ("Red", 400, "regular"), 3: (None, 0, "regular"),
        4: (None, 0, "end-auction"), 5: ("Blue", 19700, "regular"), 6: (None, 0, "prime"),
        7: ("Ghost", 600, "regular"), 8: (None, 0, "regular"), 9: (None, 0, "regular"),
    }


def test_one_at_a_time_equals_replay(world):
    _, players, log, _, after = world
    state = players
    for seq in range(1, 12):
        state = ledger_ops.replay_command_log(state, log.where(F.col("seq") == seq))
    cols = ["player_id", "owner", "auction_price", "auction_status"]
    assert sorted(state.select(cols).collect()) == sorted(after.select(cols).collect())


def test_team_summary_and_remaining(world):
    teams, after = world[3], world[4]
    summary = {r.team: (r.expenses, r.remaining) for r in budgets.team_summary(after, budgets.team_budgets(teams)).collect()}
    assert summary == {"Blue": (19700, 300), "Ghost": (600, None), "Red": (1400, 18600)}
    remaining = {r.team: r.remaining for r in budgets.remaining_budget(after, teams, teams.limit(0).selectExpr("team_name as team", "budget")).collect()}
    assert remaining == {"Red": 18600, "Blue": 300, "Green": 20000}


def test_bid_bounds_are_inclusive(world, spark):
    teams, after = world[3], world[4]
    bids = spark.createDataFrame(
        [(1, 6, "Blue", 300), (2, 6, "Red", 350), (3, 6, "Blue", 400), (4, 6, "Red", 200), (5, 9, "Blue", 600)],
        "bid_id long, player_id long, team string, price long",
    )
    checked = {r.bid_id: r.is_valid for r in bid_ops.check_bids(bids, after, budgets.team_budgets(teams)).collect()}
    assert checked == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_pool_falls_back_through_tiers(world, spark):
    after = world[4]
    assert sorted(r.player_id for r in draw.priority_pool(after).collect()) == [6]
    sold6 = after.withColumn("owner", F.when(F.col("player_id") == 6, "Red").otherwise(F.col("owner")))
    assert sorted(r.player_id for r in draw.priority_pool(sold6).collect()) == [3, 8, 9]
    rest = sold6.withColumn("owner", F.when(F.col("player_id").isin(3, 8, 9), "Red").otherwise(F.col("owner")))
    assert draw.priority_pool(rest).count() == 0
    assert draw.draw_next_player(rest, 1).count() == 0


def test_ranked_list_rosters_lookup_labels_and_undo(world, spark):
    regs, _, _, teams, after = world
    ranked = [r.player_id for r in listings.leaderboard(after).orderBy("row_no").collect()]
    assert ranked == [7, 9, 1, 2, 5, 6, 3, 4, 8]
    rosters = {(r.team, r.row_no): r.player_id for r in listings.team_rosters(after, teams).collect()}
    assert rosters == {("Red", 1): 1, ("Red", 2): 2, ("Blue", 1): 5}
    keys = spark.createDataFrame([("Player A",), ("Player B",)], "name string")
    assert [(r.name, r.player_id, r.matches) for r in listings.lookup_first(keys, after).collect()] == [("Player A", 1, 2)]
    labels = by_id(listings.player_labels(after), "label")
    assert labels[1] == ("Player A (Team: Red, Price: 1000)",)
    assert labels[3] == ("Player C (Flat No: 9002)",)
    req = spark.createDataFrame([(1,), (6,), (8,), (1,)], "player_id long")
    report, _ = ledger_ops.undo_sales(after, req)
    assert by_id(report, "modified") == {1: (True,), 6: (True,), 8: (False,)}


def test_null_status_is_listed_for_marking_and_backfilled(world):
    after = world[4].withColumn(
        "auction_status", F.when(F.col("player_id") == 8, F.lit(None)).otherwise(F.col("auction_status"))
    )
    assert 8 in {r.player_id for r in listings.mark_candidates(after, "Prime").collect()}
    assert 8 not in {r.player_id for r in draw.priority_pool(after).collect()}
    filled = by_id(ledger_ops.backfill_missing_status(after), "auction_status")
    assert filled[8] == ("regular",)
