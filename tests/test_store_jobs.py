"""Jobs that repair a ledger or go on with the tables that a store already holds."""

from collections import defaultdict

from pyspark.sql import functions as F

from gavel.functions.scoring import DEFAULT_WEIGHTS
from gavel.operators.repair import STATUSES
from gavel.plans import jobs
from gavel.sources.store import TableStore
from tests.conftest import data_root


def test_repairs_match_a_loop_and_change_nothing_twice(spark):
    data_dir, store = f"{data_root()}/odd", TableStore.fresh(spark, "repair")
    ledger = spark.read.parquet(f"{data_dir}/ledger.parquet")
    teams = {r.team_name for r in spark.read.parquet(f"{data_dir}/teams.parquet").collect()}
    known = {c: set(w) for c, w in DEFAULT_WEIGHTS.items()} | {"owner": teams, "auction_status": set(STATUSES)}
    expected = set()
    for row in ledger.collect():
        for column, values in known.items():
            old = row[column]
            fits = [v for v in values if old is not None and v.strip().lower() == old.strip().lower()]
            new = fits[0] if old not in values and len(fits) == 1 else old
            if column == "auction_status" and old is None:
                new = "regular"
            if new != old:
                expected.add((row.player_id, column, old, new))
    assert {tuple(r) for r in jobs.repair_ledger(spark, data_dir, store).collect()} == expected
    assert store.read("ledger").columns == ledger.columns and store.read("ledger").count() == ledger.count()
    assert len({column for _, column, *_ in expected}) == len(known)
    assert jobs.repair_ledger(spark, data_dir, store).count() == 0


def test_a_season_can_run_again_in_its_store(spark):
    data_dir, store = f"{data_root()}/odd", TableStore.fresh(spark, "season")
    once = sorted(map(tuple, jobs.run_season_in_store(spark, data_dir, store).collect()), key=str)
    assert sorted(map(tuple, jobs.run_season_in_store(spark, data_dir, store).collect()), key=str) == once
    jobs.reset_auction_data(spark, data_dir, store)
    assert store.read("players").where("owner is not null or auction_price <> 0").isEmpty()
    assert store.read("players").count() == len(once)


def test_jobs_go_on_from_the_ledger_of_a_store(spark):
    data_dir, store = f"{data_root()}/odd", TableStore.fresh(spark, "going-on")
    jobs.replay_command_log(spark, data_dir, store)
    jobs.load_late_registrations(spark, data_dir, store)
    after = store.read("ledger")
    assert after.count() > spark.read.parquet(f"{data_dir}/ledger.parquet").count()
    spent = defaultdict(int)
    for owner, price in after.where("owner is not null").select("owner", F.coalesce("auction_price", F.lit(0))).collect():
        spent[owner] += price
    budgets = {r.team: r.budget for r in spark.read.parquet(f"{data_dir}/budgets.parquet").collect()}
    for row in jobs.settle_bids(spark, data_dir, store).where("team is not null").collect():
        budget = budgets.get(row.team)
        assert row.max_price == (20_000 if budget is None else budget) - spent[row.team]
    undone = jobs.undo_auction_sales(spark, data_dir, store).select("player_id")
    assert store.read("ledger").join(undone, "player_id").where("owner is not null").isEmpty()
