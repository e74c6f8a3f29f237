"""Approximate answers stay within their stated error against exact counts."""

import duckdb

from gavel.operators import approx, reports
from tests.conftest import data_root


def _within(est, exact):
    small_exact = all(est[k] == v for k, v in exact.items() if v <= 100)
    close = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items()) >= 0.99 * len(exact)
    bounded = all(abs(est[k] - v) <= 0.15 * v for k, v in exact.items())
    return set(est) == set(exact) and small_exact and close and bounded


def test_players_per_team(spark):
    d = f"{data_root()}/sf0.01"
    est = {r.team: r.players_estimate for r in approx.approx_players_per_team(spark.read.parquet(f"{d}/bids.parquet")).collect()}
    exact = dict(duckdb.sql(f"SELECT team, COUNT(DISTINCT player_id) FROM '{d}/bids.parquet' GROUP BY team").fetchall())
    assert _within(est, exact)


def test_active_players_per_hour(spark):
    d = f"{data_root()}/sf0.01"
    est = {r.hour.replace(tzinfo=None): r.players_estimate for r in approx.approx_active_players(spark.read.parquet(f"{d}/commands.parquet")).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT CAST(to_timestamp(floor(epoch(issued_at) / 3600) * 3600) AT TIME ZONE 'UTC' AS TIMESTAMP),
               COUNT(DISTINCT player_id)
        FROM '{d}/commands.parquet'
        WHERE lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) IN ('sell', 'mark', 'undo')
          AND player_id IS NOT NULL
          AND (lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
          AND (lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
        GROUP BY 1""").fetchall())
    assert _within(est, exact)


def test_price_quantiles_rank_error(spark):
    d = f"{data_root()}/sf0.01"
    got = {r.owner: (r.p50, r.p90) for r in reports.approx_price_quantiles(spark.read.parquet(f"{d}/ledger.parquet")).collect()}
    prices = {}
    for owner, price in duckdb.sql(f"SELECT owner, auction_price FROM '{d}/ledger.parquet' WHERE owner IS NOT NULL AND auction_price IS NOT NULL").fetchall():
        prices.setdefault(owner, []).append(price)
    assert set(got) == set(prices)
    for owner, values in prices.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[owner]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)
