"""Snapshot store, first load, reload and the CSV and roster exports."""

import csv
import io

from pyspark.sql import functions as F

from gavel.operators import listings
from gavel.plans import jobs
from gavel.schemas import LEDGER_SCHEMA
from gavel.sources import seeding
from gavel.sources.csvio import PLAYERS_LIST_HEADERS, write_single_csv
from gavel.sources.rosters import roster_folder, write_rosters
from gavel.sources.store import TableStore, new_folder
from tests.conftest import data_root


def test_table_can_be_rewritten_from_itself(spark):
    store = TableStore.fresh(spark, "store-test")
    store.overwrite(spark.range(5).withColumnRenamed("id", "x"), "t")
    store.overwrite(store.read("t").withColumn("x", F.col("x") * 2), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [0, 2, 4, 6, 8]
    store.overwrite(store.read("t").limit(0), "t")
    assert store.read("t").columns == ["x"] and store.is_empty("t")


def test_seeding_is_idempotent_and_leaves_filled_tables_alone(spark):
    d = f"{data_root()}/odd"
    regs = spark.read.parquet(f"{d}/registrations.parquet")
    teams = spark.read.parquet(f"{d}/teams.parquet")
    store = TableStore.fresh(spark, "seed-test")
    first = seeding.seed_if_empty(store, regs, teams).collect()
    again = seeding.seed_if_empty(store, regs.limit(3), teams.limit(1)).collect()
    assert sorted(first) == sorted(again)
    assert len(first) == regs.count()
    assert store.read("teams").count() == teams.count()
    reloaded = seeding.reload_all(store, regs.limit(3), teams)
    assert reloaded.count() == 3


def test_players_list_csv_keeps_text_exactly(spark, tmp_path):
    # Made-up names with spaces, tabs, quotes, commas and non-ASCII letters.
    rows = [
        (1, " Ab ", 10, "30", None, "Opener", "Batsman", "Expert", None, "Fast", "Yes", "Red", 900, "regular"),
        (2, 'Q"uo,te\t', 11, "31", None, "Finisher", "Bowler", "Beginner", "Expert", "Spin", "No", None, 0, "prime"),
        (3, "Дмитрий", None, "32", None, None, None, None, None, None, None, "", 50, None),
    ]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    ranked = listings.leaderboard(ledger)
    path = str(tmp_path / "players.csv")
    write_single_csv(ranked, path, PLAYERS_LIST_HEADERS, [F.col("row_no")])
    with open(path, newline="", encoding="utf-8") as f:
        text = f.read()
    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[0] == [label for label, _ in PLAYERS_LIST_HEADERS]
    names = [r[0] for r in parsed[1:]]
    expected = [r.name for r in ranked.orderBy("row_no").collect()]
    assert names == expected
    # An empty owner is quoted, a null owner is an empty field.
    line = next(ln for ln in text.splitlines() if ln.startswith("Дмитрий"))
    assert line.endswith(',"",50')
    assert next(ln for ln in text.splitlines() if ln.startswith('"Q')).endswith(",,0")


def test_rosters_have_one_folder_per_listed_team(spark):
    ledger = spark.createDataFrame(
        [
            (1, "A", 1, None, None, None, None, None, None, None, None, "Red", 100, "regular"),
            (2, "B", 2, None, None, None, None, None, None, None, None, "red", 200, "regular"),
            (3, "C", 3, None, None, None, None, None, None, None, None, "Red ", 300, "regular"),
        ],
        LEDGER_SCHEMA,
    )
    teams = spark.createDataFrame([("Red", None), ("red", None), ("Red ", None), ("Idle", None)], "team_name string, budget long")
    root = new_folder(spark, "roster-test")
    write_rosters(listings.team_rosters(ledger, teams), teams, root)
    for team, pid in (("Red", 1), ("red", 2), ("Red ", 3)):
        assert [r.player_id for r in spark.read.parquet(roster_folder(root, team)).collect()] == [pid]
    assert spark.read.parquet(roster_folder(root, "Idle")).count() == 0


def test_export_job_returns_numbered_rows(spark):
    out = jobs.export_players_list(spark, f"{data_root()}/odd")
    n = out.count()
    assert sorted(r.row_no for r in out.select("row_no").collect()) == list(range(1, n + 1))
