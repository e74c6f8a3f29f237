"""A whole auction equals one held by a plain loop, draw by draw."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gavel.functions.scoring import with_points
from gavel.operators.auction import hold_auction
from gavel.plans import jobs
from gavel.sources.store import TableStore
from tests.conftest import data_root


def held_in_a_loop(order, points, bids, budgets):
    """Team and price per player, for players drawn in ``order``."""
    offers = defaultdict(dict)
    for b in bids:
        if b.team is not None and b.price is not None:
            offers[b.player_id][b.bid_id] = (b.team, b.price)
    purse = {b.team: b.budget for b in budgets if b.budget is not None}
    result = {}
    for player in order:
        standing = [
            (-price, bid, team) for bid, (team, price) in offers[player].items()
            if points[player] <= price <= purse.get(team, 20000)
        ]
        if standing:
            price, _, team = min(standing)
            purse[team] = purse.get(team, 20000) + price
            result[player] = team, -price
        else:
            result[player] = None, 0
    return result


@pytest.mark.parametrize("table_set, at_once", [("odd", 20_000), ("sf0.01", 3000)])
def test_auction_matches_a_loop(spark, table_set, at_once):
    players, bids, budgets = [
        spark.read.parquet(f"{data_root()}/{table_set}/{t}.parquet") for t in ("registrations", "bids", "budgets")
    ]
    rows = hold_auction(players, bids, budgets, seed=3, at_once=at_once).orderBy("draw_no").collect()
    points = {r.player_id: r.points for r in with_points(players).select("player_id", "points").collect()}
    assert [r.draw_no for r in rows] == list(range(1, len(points) + 1))
    assert {r.player_id: r.points for r in rows} == points
    order = [r.player_id for r in rows]
    assert {r.player_id: (r.team, r.price) for r in rows} == held_in_a_loop(order, points, bids.collect(), budgets.collect())


def test_order_depends_on_the_seed_only(spark):
    players, bids, budgets = [
        spark.read.parquet(f"{data_root()}/odd/{t}.parquet") for t in ("registrations", "bids", "budgets")
    ]
    first = sorted(hold_auction(players, bids, budgets, seed=1).collect())
    assert first == sorted(hold_auction(players.repartition(5), bids, budgets, seed=1).collect())
    assert first != sorted(hold_auction(players, bids, budgets, seed=2).collect())


def test_ledger_and_spending_are_stored(spark):
    store = TableStore.fresh(spark, "auction-test")
    result = jobs.hold_auction(spark, f"{data_root()}/odd", store=store)
    ledger, teams = store.read("ledger"), store.read("team_summary")
    assert ledger.count() == result.count()
    paid = result.where(F.col("team").isNotNull()).agg(F.sum("price")).first()[0]
    assert ledger.agg(F.sum("auction_price")).first()[0] == teams.agg(F.sum("spent")).first()[0] == paid
    assert teams.where("remaining < 0 and budget >= 0").isEmpty()
