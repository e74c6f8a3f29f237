"""Streams give the batch answer under late rows, copies, stops and restarts."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from gavel.operators import ledger as ledger_ops
from gavel.operators.budgets import team_summary
from gavel.operators.draw import priority_pool
from gavel.operators.quality import validate_commands
from gavel.schemas import COMMANDS_SCHEMA
from gavel.sources.store import TableStore, new_folder
from gavel.streaming.check_streams import BID_SCHEMA, read_batches, start_bid_checks, start_quarantine
from gavel.streaming.ledger_stream import LEDGER, read_pool, start_ledger_stream, start_pool_stream
from gavel.streaming.sources import bid_stream, command_stream
from gavel.streaming.volume_stream import VOLUME, kind_expr, start_command_volume, window_start
from tests.conftest import data_root
from tests.test_cases import at, ledger_of


def _split_log(spark, data_dir, parts):
    """Copy the log into ``parts`` files in arrival order, returning their folder."""
    src = tempfile.mkdtemp(prefix="log-parts-")
    log = spark.read.parquet(f"{data_dir}/commands.parquet").withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    chunk = F.floor(F.percent_rank().over(__import__("pyspark.sql").sql.Window.orderBy("_pos")) * parts * 0.999)
    staged = log.withColumn("_part", chunk.cast("int")).persist()
    for i in range(parts):
        staged.where(F.col("_part") == i).drop("_part", "_pos").coalesce(1).write.parquet(f"{src}/part={i:03d}")
    staged.unpersist()
    return src


def test_ledger_stream_survives_restarts(spark):
    data_dir = f"{data_root()}/odd"
    ledger = spark.read.parquet(f"{data_dir}/ledger.parquet")
    budgets = spark.read.parquet(f"{data_dir}/budgets.parquet")
    commands = spark.read.parquet(f"{data_dir}/commands.parquet")
    src = _split_log(spark, data_dir, 6)
    store = TableStore.fresh(spark, "stream-restart")
    checkpoint = f"{store.root}/_checkpoint"
    # Three runs: each stops after the files present, then resumes from the checkpoint.
    for files in (2, 2, 2):
        q = start_ledger_stream(
            ledger, budgets,
            command_stream(spark, f"{src}/part=*/*.parquet", max_files_per_trigger=files),
            store, checkpoint,
        )
        q.awaitTermination()
        assert q.exception() is None
    expected = ledger_ops.replay_command_log(ledger, commands)
    got = store.read("ledger")
    cols = ["player_id", "owner", "auction_price", "auction_status"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0
    summary = team_summary(expected, budgets)
    assert store.read("team_summary").exceptAll(summary).count() == 0
    assert summary.exceptAll(store.read("team_summary")).count() == 0


def _same(got, expected):
    return got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stored_ledger_and_pool_are_current_after_each_batch(spark):
    data_dir = f"{data_root()}/odd"
    ledger, budgets = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("ledger", "budgets"))
    src = _split_log(spark, data_dir, 3)
    books, pool = TableStore.fresh(spark, "each-batch"), TableStore.fresh(spark, "each-pool")
    for seen in range(1, 4):
        files = f"{src}/part=00[0-{seen - 1}]/*.parquet"
        start_ledger_stream(ledger, budgets, command_stream(spark, files), books, f"{books.root}/_checkpoint").awaitTermination()
        start_pool_stream(ledger, command_stream(spark, files), pool, f"{pool.root}/_checkpoint").awaitTermination()
        expected = ledger_ops.replay_command_log(ledger, spark.read.parquet(*[f"{src}/part={n:03d}" for n in range(seen)]))
        assert _same(books.read("ledger").select(ledger.columns), expected)
        assert _same(books.read("team_summary"), team_summary(expected, budgets))
        assert _same(read_pool(pool), priority_pool(expected))


def test_a_small_batch_rewrites_few_parts_and_may_move_the_pool(spark):
    ledger = ledger_of(spark, [(n, f"p{n}", None if n else "Reds", 0) for n in range(200)])
    budgets = spark.createDataFrame([("Reds", 100)], "team string, budget long")
    src, books, pool = (TableStore.fresh(spark, label) for label in ("small-log", "small-books", "small-pool"))
    batches = [
        [(5, "mark", 7, "Prime"), (4, "mark", 8, "prime")],
        [(6, "sell", 7, None), (7, "sell", 8, None)],
        [(2, "undo", 7, None), (8, "undo", 0, None), (8, "undo", 0, None)],
    ]
    pools, pieces = [], []
    for n, batch in enumerate(batches):
        rows = [(s, a, i, "Reds" if a == "sell" else None, 60 if a == "sell" else None, m, at(9), at(9)) for s, a, i, m in batch]
        spark.createDataFrame(rows, COMMANDS_SCHEMA).coalesce(1).write.parquet(f"{src.root}/{n}")
        log = lambda: command_stream(spark, f"{src.root}/*/*.parquet")
        start_pool_stream(ledger, log(), pool, f"{pool.root}/_checkpoint").awaitTermination()
        start_ledger_stream(ledger, budgets, log(), books, f"{books.root}/_checkpoint").awaitTermination()
        pools.append({(r.tier, r.player_id) for r in read_pool(pool).collect()})
        pieces.append(len(list(Path(f"{books.root}/{LEDGER}/parts-v{n + 1}".removeprefix("file:")).glob("part=*"))))
    assert pools[0] == {("prime", 7), ("prime", 8)}
    assert pools[1] == {("regular", n) for n in range(200) if n not in (0, 7, 8)}
    assert pools[2] == {("regular", n) for n in range(200) if n not in (7, 8)}
    assert max(pieces) <= 2 and books.read("ledger").count() == 200
    assert [tuple(r) for r in books.read("team_summary").collect()] == [("Reds", 120, -20)]


def test_volume_counts_every_action_however_late(spark):
    data_dir = f"{data_root()}/odd"
    src = _split_log(spark, data_dir, 4)
    store = TableStore.fresh(spark, "volume-batches")
    start_command_volume(
        command_stream(spark, f"{src}/part=*/*.parquet", max_files_per_trigger=1), store, f"{store.root}/_checkpoint"
    ).awaitTermination()
    commands = spark.read.parquet(f"{data_dir}/commands.parquet").dropDuplicates(["seq"])
    expected = commands.groupBy(window_start().alias("window_start"), kind_expr().alias("kind")).agg(F.count("*").alias("commands"))
    got = store.read(VOLUME)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streams_go_on_after_a_crash_before_the_commit(spark):
    """A crash after the output is written leaves a batch that is planned but not committed."""
    data_dir = f"{data_root()}/odd"
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    ledger, budgets, src = read("ledger"), read("budgets"), _split_log(spark, data_dir, 2)
    log = lambda: command_stream(spark, f"{src}/part=*/*.parquet", max_files_per_trigger=1)
    store, pool = TableStore.fresh(spark, "crash"), TableStore.fresh(spark, "crash-pool")
    starts = {
        "ledger": lambda c: start_ledger_stream(ledger, budgets, log(), store, c),
        "pool": lambda c: start_pool_stream(ledger, log(), pool, c),
        "volume": lambda c: start_command_volume(log(), store, c),
        "bad": lambda c: start_quarantine(log(), ledger, f"{store.root}/bad", c),
    }
    for name, start in starts.items():
        checkpoint = f"{store.root}/_{name}"
        start(checkpoint).awaitTermination()
        folder = Path(checkpoint.removeprefix("file:"))
        for file in (folder / "commits" / "1", folder / "commits" / ".1.crc"):
            file.unlink(missing_ok=True)
        again = start(checkpoint)
        again.awaitTermination()
        assert again.exception() is None
    expected = ledger_ops.replay_command_log(ledger, read("commands"))
    assert store.read("ledger").exceptAll(expected).count() == 0
    assert _same(store.read("team_summary"), team_summary(expected, budgets))
    assert _same(read_pool(pool), priority_pool(expected))
    assert store.read(VOLUME).agg(F.sum("commands")).first()[0] == read("commands").select("seq").distinct().count()
    bad = read_batches(spark, f"{store.root}/bad", "seq long, reason string")
    assert bad.exceptAll(validate_commands(read("commands"), ledger).select("seq", "reason")).count() == 0


def test_checks_start_after_a_kill_during_the_first_write(spark):
    data_dir = f"{data_root()}/odd"
    out = new_folder(spark, "killed")
    (Path(out.removeprefix("file:")) / "checked" / "batch=0" / "_temporary").mkdir(parents=True)
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    start_bid_checks(
        bid_stream(spark, f"{data_dir}/bids*.parquet"), read("ledger"), read("budgets"), f"{out}/checked", f"{out}/_checkpoint"
    ).awaitTermination()
    got = read_batches(spark, f"{out}/checked", BID_SCHEMA)
    assert got.count() == read("bids").select("bid_id").distinct().count()
