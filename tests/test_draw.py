"""Draws pick from the pool, repeat for a seed under any partitioning, and vary by seed."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gavel.operators import draw
from gavel.operators.draw_history import _follow, draw_fairness, draw_history, draw_ranks
from gavel.schemas import COMMANDS_SCHEMA
from tests.conftest import data_root


def test_pick_is_a_pool_row_and_independent_of_partitioning(spark):
    ledger = spark.read.parquet(f"{data_root()}/odd/ledger.parquet")
    pool = {r.player_id for r in draw.priority_pool(ledger).collect()}
    picks = set()
    for seed in range(12):
        a = draw.draw_next_player(ledger, seed).collect()
        b = draw.draw_next_player(ledger.repartition(7, "name"), seed).collect()
        assert a == b and len(a) == 1
        assert a[0].player_id in pool
        picks.add(a[0].player_id)
    assert len(picks) > 6


def test_run_sheet_orders_tiers_and_covers_every_drawable_player(spark):
    ledger = spark.read.parquet(f"{data_root()}/odd/ledger.parquet")
    sheet = draw.auction_run_sheet(ledger, 3)
    rows = sheet.collect()
    n = len(rows)
    assert sorted(r.draw_no for r in rows) == list(range(1, n + 1))
    drawable = ledger.where(F.col("owner").isNull() & F.col("auction_status").isin("prime", "regular", "end"))
    assert {r.player_id for r in rows} == {r.player_id for r in drawable.collect()}
    rank = {"prime": 0, "regular": 1, "end": 2}
    by_no = sorted(rows, key=lambda r: r.draw_no)
    assert [rank[r.tier] for r in by_no] == sorted(rank[r.tier] for r in by_no)
    again = draw.auction_run_sheet(ledger.repartition(5), 3).collect()
    assert sorted(again) == sorted(rows)
    other = draw.auction_run_sheet(ledger, 4).collect()
    assert sorted(other) != sorted(rows)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_draws_are_checked_like_a_replay_in_order(spark, table_set):
    folder = f"{data_root()}/{table_set}"
    log = spark.read.parquet(f"{folder}/past_log.parquet")
    players = spark.read.parquet(f"{folder}/past_ledger.parquet")
    state = {r.player_id: [None, "regular"] for r in players.select("player_id").collect()}
    sizes, expected = Counter({"regular": len(state)}), []

    def change(player, owner, status):
        old = state[player]
        sizes[old[1]] -= old[0] is None
        sizes[status] += owner is None
        state[player] = [owner, status]

    for r in sorted(log.collect(), key=lambda r: r.seq):
        kind = (r.action or "").strip().lower()
        if kind == "draw":
            tier = next((t for t in ("prime", "regular", "end") if sizes[t] > 0), None)
            right = tier is None if r.player_id is None else tier is not None and state.get(r.player_id) == [None, tier]
            expected.append((len(expected) + 1, r.seq, r.player_id, tier, sizes[tier] if tier else 0, right))
        elif r.player_id in state:
            owner, status = state[r.player_id]
            if kind == "sell" and r.team is not None and r.price is not None:
                change(r.player_id, r.team, status)
            elif kind == "mark" and r.status is not None:
                change(r.player_id, owner, r.status.lower())
            elif kind == "undo":
                change(r.player_id, None, "regular")
    assert sorted(map(tuple, draw_history(log, players).collect())) == expected


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_ranks_in_the_pool_match_a_replay(spark, table_set):
    folder = f"{data_root()}/{table_set}"
    log = spark.read.parquet(f"{folder}/past_log.parquet")
    players = spark.read.parquet(f"{folder}/past_ledger.parquet")
    state = {r.player_id: [None, "regular"] for r in players.select("player_id").collect()}
    found = {r.seq: r.tier for r in draw_history(log, players).where("in_pool and player_id is not null").collect()}
    expected = []
    for r in sorted(log.collect(), key=lambda r: r.seq):
        kind = (r.action or "").strip().lower()
        if r.seq in found:
            pool = [p for p, s in state.items() if s == [None, found[r.seq]]]
            expected.append((r.seq, found[r.seq], len(pool), sum(p <= r.player_id for p in pool)))
        elif r.player_id in state:
            if kind == "sell" and r.team is not None and r.price is not None:
                state[r.player_id][0] = r.team
            elif kind == "mark" and r.status is not None:
                state[r.player_id][1] = r.status.lower()
            elif kind == "undo":
                state[r.player_id] = [None, "regular"]
    ranks = draw_ranks(log, players).collect()
    assert sorted(map(tuple, ranks)) == expected
    tenths = {(r.tier, r.tenth): r for r in draw_fairness(log, players).collect()}
    assert len(tenths) == 10 * len({tier for _, tier, _, _ in expected})
    for (tier, tenth), r in tenths.items():
        mine = [(n, rank) for _, t, n, rank in expected if t == tier]
        p = [sum(-(-10 * k // n) == tenth for k in range(1, n + 1)) / n for n, _ in mine]
        assert r.draws == sum(-(-10 * rank // n) == tenth for n, rank in mine)
        assert r.expected == pytest.approx(sum(p)) and r.variance == pytest.approx(sum(q * (1 - q) for q in p))


@pytest.mark.parametrize("pick, fair", [(random.Random(1).choice, True), (min, False)])
def test_random_draws_are_fair_and_the_smallest_id_is_not(spark, pick, fair):
    """Auctions made up for this test: 300 of 600 players are drawn and sold at once."""
    left, rows = set(range(1, 601)), []
    for _ in range(300):
        player = pick(sorted(left))
        left.remove(player)
        for action, team, price in (("draw", None, None), ("sell", "Red", 100)):
            rows.append((len(rows), action, player, team, price, None, None, None))
    log = spark.createDataFrame(rows, COMMANDS_SCHEMA)
    players = spark.range(1, 601).withColumnRenamed("id", "player_id")
    result = {r.tenth: r.fair for r in draw_fairness(log, players).collect()}
    assert result[1] == fair and len(result) == 10
    assert all(result.values()) == fair


def test_only_draws_and_moves_between_pools_are_kept(spark):
    """A log made up for this test: marks that change nothing, an unknown player and a draw of nobody."""
    actions = [("mark", 1, "regular")] * 30 + [("mark", 1, "prime"), ("mark", 9, "prime"), ("draw", 1, None), ("draw", None, None)]
    log = spark.createDataFrame([(n, a, i, None, None, s, None, None) for n, (a, i, s) in enumerate(actions)], COMMANDS_SCHEMA)
    players = spark.range(1, 4).withColumnRenamed("id", "player_id")
    draws, steps = _follow(log, players, ["prime", "regular"])
    assert sorted(map(tuple, steps.collect())) == [(30, 1, "prime", 1), (30, 1, "regular", -1)]
    assert [tuple(r) for r in draws.orderBy("seq").collect()] == [(1, 32, 1, "prime", 1, True), (2, 33, None, "prime", 1, False)]
    kept = steps._jdf.queryExecution().analyzed().collectLeaves().head().rdd().count()
    assert kept == 2  # one move and one draw of a known player
