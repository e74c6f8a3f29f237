"""Small cases with answers worked out by hand. All rows are made up for these tests."""

import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gavel.operators import history, ledger as ledger_ops, reports, scoring
from gavel.operators.components import connected_components
from gavel.operators.dominance import overtake_counts
from gavel.operators.pricing import weights_from_sales
from gavel.operators.running import hash_range, running_total
from gavel.operators.sequence import number_rows
from gavel.plans import jobs
from gavel.schemas import COMMANDS_SCHEMA, LEDGER_SCHEMA
from gavel.sources.csvio import SIGNUP_HEADERS, read_signup_csv
from gavel.sources.rosters import roster_folder, write_rosters
from gavel.sources.store import TableStore, new_folder


def at(hour, minute=0):
    return datetime(2026, 3, 7, hour, minute)


def ledger_of(spark, rows):
    """Ledger rows from (player_id, name, owner, price)."""
    names = [f.name for f in LEDGER_SCHEMA]
    given = [dict(player_id=i, name=n, owner=o, auction_price=p, auction_status="regular") for i, n, o, p in rows]
    return spark.createDataFrame([tuple(g.get(c) for c in names) for g in given], LEDGER_SCHEMA)


def log_of(spark, rows):
    """Log rows from (seq, action, player_id, team, price, issued_at)."""
    return spark.createDataFrame([(s, a, i, t, p, None, w, w) for s, a, i, t, p, w in rows], COMMANDS_SCHEMA)


def test_spend_timeline_follows_the_clock_when_seq_does_not(spark):
    ledger = ledger_of(spark, [(1, "a", None, 0), (2, "b", "Reds", 50)])
    log = log_of(spark, [(1, "sell", 1, "Reds", 100, at(10)), (2, "sell", 1, "Blues", 200, at(12)),
                         (3, "sell", 1, "Greens", 300, at(11)), (4, "undo", 2, None, None, at(12, 30))])
    got = {(r.hour.hour, r.team): r.expenses for r in history.team_spend_timeline(ledger, log).collect()}
    assert got == {(10, "Reds"): 150, (11, "Greens"): 300, (11, "Reds"): 50, (12, "Greens"): 300}
    for hour in (10, 11, 12):
        state = ledger_ops.replay_command_log(ledger, log, cutoff=at(hour, 59))
        spend = {r.owner: r.s for r in state.where("owner is not null").groupBy("owner").agg(F.sum("auction_price").alias("s")).collect()}
        assert spend == {t: e for (h, t), e in got.items() if h == hour}


def test_windows_of_a_busy_player_are_split(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = log_of(spark, [(n, "sell", 1, "Reds", n, at(10)) for n in range(50)])
        changes = history.ownership_changes(ledger_of(spark, [(1, "a", None, 0)]), log)
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(player_id" in plan and any(
            "hashpartitioning(player_id" in line and "_bucket" in line for line in plan.splitlines()
        )
        assert changes.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_numbers_have_no_gaps_with_one_far_off_id(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 3).union(spark.createDataFrame([(2**60, 5), (-(2**60), None)], "id long, k long"))
    numbered = number_rows(df.repartition(5), [("id", True)]).orderBy("id").collect()
    assert [r.row_no for r in numbered] == list(range(1, 1003))
    by_group = number_rows(df, [("id", False)], partition_by=["k"]).where("k is null or k >= 2").orderBy("k", F.desc("id")).collect()
    assert [r.row_no for r in by_group] == [1, *range(1, 334), 1]


def test_running_totals_per_group(spark):
    df = spark.range(500).select("id", (F.col("id") % 2).alias("g"), hash_range(F.xxhash64("id")).alias("p"), F.xxhash64("id").alias("h"))
    got = running_total(df, "g", "p", [F.col("h")], F.col("id"), "upto").collect()
    for g in (0, 1):
        total = 0
        for r in sorted((r for r in got if r.g == g), key=lambda r: r.h):
            total += r.id
            assert r.upto == total
        assert all(r.upto_total == total for r in got if r.g == g)


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 160)] + [(7000, 6000), (5, 5), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 1 for n in range(1, 41)}, **{n: 100 for n in range(100, 160)}, 6000: 6000, 7000: 6000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_median_price_of_even_and_odd_counts(spark):
    ledger = ledger_of(spark, [(n, "x", "Reds", p) for n, p in enumerate([100, 300, 300, 900])])
    assert [r.median_price for r in reports.expected_price_by_points(ledger).collect()] == [300]
    ledger = ledger_of(spark, [(n, "x", "Reds", p) for n, p in enumerate([100, 200])])
    (row,) = reports.expected_price_by_points(ledger).collect()
    assert (row.sales, row.median_price, row.min_price, row.max_price) == (2, 150, 100, 200)


def test_actions_by_name_land_on_the_first_player(spark):
    ledger = ledger_of(spark, [(1, "Ann", None, 0), (2, "Ann", "Reds", 10), (3, "ann", None, 0), (4, None, None, 0)])
    log = log_of(spark, [(1, "sell", 2, "Blues", 70, at(10)), (2, "sell", 1, "Greens", 60, at(10)),
                         (3, "sell", 4, "Blues", 5, at(10)), (4, "sell", 9, "Blues", 5, at(10))])
    got = {r.player_id: (r.owner, r.auction_price) for r in ledger_ops.replay_by_name(ledger, log).collect()}
    assert got == {1: ("Greens", 60), 2: ("Reds", 10), 3: (None, 0), 4: (None, 0)}


def test_absent_columns_get_defaults_and_others_stay(spark):
    ledger = ledger_of(spark, [(1, "Ann", "Reds", None)])
    done = scoring.default_missing_columns(ledger.drop("auction_status", "owner"))
    (row,) = done.collect()
    assert (row.owner, row.auction_price, row.auction_status) == (None, None, "regular")
    assert scoring.default_missing_columns(done).collect() == [row]


def test_signup_file_is_read_by_label(spark):
    path = new_folder(spark, "signup") + ".csv"
    head = "Skill,Name,Flat No,Age,Phone Number,Preferred Playing Position,Batting Skill Level,Bowler Skill Level,Bowler Type,Wicket Keeper"
    body = [head, 'Bowler," Ann, ""A"" ",12,NA,,Opener,Expert,,None,Yes', 'Bowler,Bob,7,34.0,1,Any,NA,Pro,Fast,No']
    spark.createDataFrame([("\n".join(body),)], "value string").coalesce(1).write.text(path)
    a, b = read_signup_csv(spark, path, with_player_id=False).orderBy("player_id").collect()
    assert (a.player_id, a.name, a.flat_no, a.age, a.phone, a.skill, a.bowler_type) == (1, ' Ann, "A" ', 12, None, None, "Bowler", "None")
    assert (b.player_id, b.name, b.age, b.batting_level) == (2, "Bob", "34.0", None)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_breaks_in_fields_survive_reading_in_pieces(spark, tmp_path, line_end):
    """Pieces of 300 bytes begin inside fields, between doubled quotes and at line ends."""
    names = ['plain', 'two\nlines', '"', 'a ""\n\n" b', 'x,\r\ny', ' é\t', '\n', 'end"\n'] * 40
    path = str(tmp_path / "signups.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=line_end)
        out.writerow([label for label, _ in SIGNUP_HEADERS])
        for i, name in enumerate(names):
            out.writerow([name, i, "", "NA", *["x"] * 6])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        df = read_signup_csv(spark, path, with_player_id=False)
        rows = df.orderBy("player_id").collect()
        assert spark.read.text(path).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(r.player_id, r.name, r.flat_no, r.phone) for r in rows] == [(i + 1, n, i, None) for i, n in enumerate(names)]


@pytest.mark.parametrize("rows_per_file", [2, 1000])
def test_every_listed_team_has_its_folder(spark, rows_per_file):
    names = ["Silver Foxes", "silver foxes", "Jó/k ", "Nobody"]
    rows = [(t, n, n) for t in names[:3] for n in range(1, 6)]
    rosters = spark.createDataFrame(rows, "team string, row_no long, player_id long")
    root = write_rosters(rosters, spark.createDataFrame([(n,) for n in names], "team_name string"), new_folder(spark, "r"), rows_per_file)
    for name in names:
        found = spark.read.parquet(roster_folder(root, name))
        assert found.columns == ["team", "row_no", "player_id"]
        assert sorted(r.row_no for r in found.collect()) == ([] if name == "Nobody" else [1, 2, 3, 4, 5])


def test_late_actions_are_counted_across_ranges_and_bursts(spark):
    """Many actions arrive in one burst; ranges are far smaller than the burst."""
    rows = [(n, (n * 37) % 101 if n % 3 else 50) for n in range(400)]
    df = spark.createDataFrame(rows, "seq long, arrived long")
    got = {r.seq: r.n for r in overtake_counts(df, "seq", "arrived", "seq", "n", rows_per_group=30).collect()}
    assert got == {s: sum(t > s and b < a for t, b in rows) for s, a in rows}


def test_overtakes_are_counted_without_joining_rows_to_their_counts(spark):
    """Groups of very different size, and weights of either sign."""
    rows = [("a" if n % 9 else "b", n, (n * 53) % 97, n % 3 - 1) for n in range(300)]
    df = spark.createDataFrame([*rows, ("c", 5, 5, 1)], "g string, x long, y long, w long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = overtake_counts(df, "x", "y", "x", "n", rows_per_group=40, weight="w", within=["g"])
        found = {(r.g, r.x): r.n for r in got.collect()}
        plan = got._jdf.queryExecution().executedPlan().initialPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = {(g, x): sum(v for h, p, q, v in rows if h == g and p > x and q < y) for g, x, y, _ in rows}
    assert found == expected | {("c", 5): 0}
    assert plan.count("SortMergeJoin") == 1  # cells of the grid with their sums
    none = df.limit(0)
    assert overtake_counts(none, "x", "y", "x", "n").isEmpty()


def test_late_actions_come_once_with_their_delay(spark):
    rows = [(n, "mark", None if n % 4 == 0 else 2**62 + n, at(9, n % 7), at(10, (n * 11) % 31)) for n in range(-20, 40)]
    log = spark.createDataFrame(rows + rows[::3], "seq long, action string, player_id long, issued_at timestamp, received_at timestamp")
    expected = {}
    for seq, _, player, issued, received in rows:
        if n := sum(s > seq and r < received for s, _, _, _, r in rows):
            expected[seq] = (player, int((received - issued).total_seconds()), n)
    got = history.late_commands(log).collect()
    assert {r.seq: (r.player_id, r.delay_seconds, r.overtaken_by) for r in got} == expected
    assert len(got) == len(expected)


def test_ledger_jobs_continue_from_a_store(spark, tmp_path):
    ledger = ledger_of(spark, [(1, "Ann", None, 0), (2, "Bob", None, 0)])
    log_of(spark, [(1, "sell", 1, "Reds", 70, at(10))]).write.parquet(f"{tmp_path}/commands.parquet")
    ledger.write.parquet(f"{tmp_path}/ledger.parquet")
    store = TableStore.fresh(spark, "continued")
    jobs.replay_command_log(spark, str(tmp_path), store=store)
    state = jobs.backfill_missing_status(spark, str(tmp_path), store=store).orderBy("player_id").collect()
    assert [r.owner for r in state] == ["Reds", None] and store.versions("ledger") == [1, 2]


def test_weights_that_match_the_prices(spark):
    def sold(position, keeper, price, owner="Reds"):
        return (position, "any", None, None, None, keeper, owner, price)

    rows = [sold("Opener", "Yes", 150), sold("Opener", "No", 110), sold("Finisher", "Yes", 70), sold("Finisher", None, 20),
            sold("Opener", None, 100), sold("Opener", "Yes", 9999, None), sold("Opener", "Yes", None)]
    schema = ("position string, skill string, batting_level string, bowling_level string, bowler_type string, "
              "wicket_keeper string, owner string, auction_price long")
    ledger = spark.createDataFrame(rows, schema)
    got = {(r.column, r.value): (r.sales, round(r.paid_weight, 6)) for r in weights_from_sales(ledger).collect()}
    assert len(got) == 19 and {k: v for k, v in got.items() if v != (0, 0)} == {
        ("position", "Opener"): (3, 100), ("position", "Finisher"): (2, 20),
        ("wicket_keeper", "Yes"): (2, 50), ("wicket_keeper", "No"): (1, 10),
    }
    assert {r.paid_weight for r in weights_from_sales(ledger.limit(0)).collect()} == {0}
