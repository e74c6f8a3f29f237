"""Bids settled in order and bids judged by their moment, against plain loops."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gavel.functions.scoring import points_expr
from gavel.operators.placed_bids import judge_when_placed
from gavel.operators.settlement import settle_in_order
from gavel.plans import jobs
from gavel.schemas import BIDS_SCHEMA
from gavel.sources.store import TableStore
from tests.conftest import data_root
from tests.test_cases import at, ledger_of, log_of


def settled_by_hand(bids, players, budgets):
    """``players`` maps an id to (points, owner, price); returns outcomes and the last owners."""
    left = defaultdict(lambda: 20000, {t: 20000 if b is None else b for t, b in budgets})
    held = {i: (owner, price or 0) for i, (_, owner, price) in players.items()}
    for owner, price in held.values():
        left[owner] -= price
    out = {}
    for bid, player, team, price in sorted(set(bids), key=lambda b: b[0]):
        known = player in players and team is not None and price is not None
        accepted = known and players[player][0] <= price <= left[team]
        out[bid] = (accepted, None if team is None else left[team])
        if accepted:
            owner, paid = held[player]
            left[owner] += paid
            left[team] -= price
            held[player] = team, price
    return out, held


def columns(df, *names):
    return [tuple(r) for r in df.select(*names).collect()]


def players_of(ledger):
    points = points_expr(ledger.columns).alias("points")
    return {i: rest for i, *rest in columns(ledger, "player_id", points, "owner", "auction_price")}


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_settling_in_order_matches_a_loop_and_stores_the_ledger(spark, table_set):
    data_dir = f"{data_root()}/{table_set}"
    bids, ledger, budgets = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("bids", "ledger", "budgets"))
    expected, held = settled_by_hand(
        columns(bids, "bid_id", "player_id", "team", "price"), players_of(ledger), columns(budgets, "team", "budget")
    )
    store = TableStore.fresh(spark, "in-order")
    got = jobs.settle_bids_sequential(spark, data_dir, store)
    assert {r.bid_id: (r.accepted, r.remaining_before) for r in got.collect()} == expected
    assert got.count() == len(expected)
    after = {i: (owner, price or 0) for i, owner, price in columns(store.read("ledger"), "player_id", "owner", "auction_price")}
    assert after == held


def test_many_rounds_with_refunds_and_negative_ids(spark):
    rng = random.Random(8)
    rows = [(i, f"p{i}", rng.choice([None, "Reds", "Blues", "Greens"]), rng.choice([0, 700, None, -300])) for i in range(12)]
    ledger = ledger_of(spark, rows)
    offers = [
        (n, rng.choice([0, 0, 0, *range(14)]), rng.choice(["Reds", "Blues", "Greens", "New", None]), rng.choice([None, -5, 0, 900, 2500, 6000]), at(9))
        for n in range(-150, 150)
    ]
    bids = spark.createDataFrame(offers + offers[:20], BIDS_SCHEMA)
    budgets = spark.createDataFrame([("Reds", 9000), ("Blues", None)], "team string, budget long")
    expected, _ = settled_by_hand([o[:4] for o in offers], players_of(ledger), [("Reds", 9000), ("Blues", None)])
    got = settle_in_order(bids, ledger, budgets, at_once=60)
    assert {r.bid_id: (r.accepted, r.remaining_before) for r in got.collect()} == expected
    assert settle_in_order(bids.limit(0), ledger, budgets).count() == 0


def judged_by_hand(bids, players, budgets, log):
    """``log`` holds (seq, time, player_id, owner, price) of used sales and undos."""
    budget = {t: 20000 if b is None else b for t, b in budgets}
    out = {}
    for bid, player, team, price, when in set(bids):
        held = {i: (owner, paid or 0) for i, (_, owner, paid) in players.items()}
        held |= {i: (owner, paid) for _, time, i, owner, paid in log if time <= when and i in players}
        left = None if team is None else budget.get(team, 20000) - sum(p for t, p in held.values() if t == team)
        points = players[player][0] if player in players else None
        owner = held[player][0] if player in players else None
        valid = None not in (points, price, left) and owner is None and points <= price <= left
        out[bid] = (player, team, price, owner, points, left, valid)
    return out


def test_bids_are_judged_by_their_moment(spark):
    data_dir = f"{data_root()}/sf0.001"
    ledger, commands, budgets, bids = (
        spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("ledger", "commands", "budgets", "bids")
    )
    log = []
    for seq, action, player, team, price, when in sorted(
        set(columns(commands, "seq", "action", "player_id", "team", "price", "issued_at")), key=lambda r: r[0]
    ):
        kind = (action or "").strip().lower()
        if kind == "undo" or kind == "sell" and None not in (team, price):
            log.append((seq, when, player, team if kind == "sell" else None, price if kind == "sell" else 0))
    asked = columns(bids, "bid_id", "player_id", "team", "price", "placed_at")
    expected = judged_by_hand(asked, players_of(ledger), columns(budgets, "team", "budget"), log)
    got = {r[0]: tuple(r[1:]) for r in jobs.bids_when_placed(spark, data_dir).collect()}
    assert got == expected
    mixed = judge_when_placed(bids.union(bids), ledger, commands.union(commands).orderBy(F.desc("seq")), budgets)
    assert {r[0]: tuple(r[1:]) for r in mixed.collect()} == expected
    in_ranges = judge_when_placed(bids, ledger, commands, budgets, busy_rows=3)
    assert {r[0]: tuple(r[1:]) for r in in_ranges.collect()} == expected


def test_an_action_of_the_same_moment_counts(spark):
    ledger = ledger_of(spark, [(1, "a", None, 0), (2, "b", "Reds", 19_000)])
    log = log_of(spark, [(1, "sell", 1, "Blues", 500, at(10)), (2, "undo", 2, None, None, at(11))])
    offers = [(n, 1 + n % 2, "Reds", 900, at(10 + n // 2) - timedelta(microseconds=n % 2)) for n in range(4)]
    got = judge_when_placed(
        spark.createDataFrame(offers, BIDS_SCHEMA), ledger, log, spark.createDataFrame([], "team string, budget long")
    )
    assert {r.bid_id: (r.owner, r.max_price, r.is_valid) for r in got.collect()} == {
        0: ("Blues", 1000, False), 1: ("Reds", 1000, False), 2: ("Blues", 20_000, False), 3: ("Reds", 1000, False)
    }
