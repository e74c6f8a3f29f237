"""Keep the ledger, the team spending and the draw pool current as actions stream in.

The stream keeps, per player, the latest sell/undo and the latest mark/undo by ``seq``
(a streaming ``max_by`` aggregation in update mode). Each micro-batch therefore carries
the complete current answer for every player it touched, so late rows and redelivered
copies cannot move a player backwards. No watermark is needed; the state holds one row
per player ever touched.

The stored ledger is kept in parts by a hash of the player. A batch reads and rewrites
the parts that hold its players and no others. What it changes there is added to the
stored totals per team and per draw tier, so no batch reads the whole ledger. Every
table is written once per batch from the state before that batch: a batch repeated
after a crash gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from gavel.functions.scoring import points_expr
from gavel.operators.draw import tier_rank
from gavel.operators.ledger import apply_changes, latest_changes
from gavel.schemas import AUCTION_COLUMNS, DRAW_TIERS
from gavel.sources.store import TableStore

LEDGER, CHANGES = "ledger", "changes"
TOTALS, SUMMARY = "team_totals", "team_summary"
DRAWABLE, TIERS = "drawable", "tier_sizes"

#: Called after each batch with the version, its parts and their rows before and after.
Refresh = Callable[[int, list[int], DataFrame], None]


def _follow(
    ledger: DataFrame, commands: DataFrame, store: TableStore, checkpoint: str, refresh: Refresh,
    parts: int, trigger: dict,
) -> StreamingQuery:
    """Apply the stream of commands to the stored ledger, calling ``refresh`` at the start and per batch."""
    part = F.pmod(F.xxhash64("player_id"), F.lit(parts)).cast("int")
    was = {f"was_{c}": F.col(c) for c in AUCTION_COLUMNS}

    def write(version: int, touched: list[int], rows: DataFrame) -> None:
        rows = rows.withColumn("part", part)
        store.put_parts(rows.drop(*was), LEDGER, version, touched)
        refresh(version, touched, rows)

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        saved = store.put(changes, CHANGES, version)
        touched = [r["part"] for r in saved.select(part.alias("part")).distinct().collect()]
        before = store.read_parts(LEDGER, touched, before=version).withColumns(was)
        write(version, touched, apply_changes(before, saved))

    if not store.exists(CHANGES):
        write(0, list(range(parts)), ledger.withColumns({c: F.lit(None).cast(ledger.schema[c[4:]].dataType) for c in was}))
    writer = latest_changes(commands).writeStream.outputMode("update").foreachBatch(apply_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _added(store: TableStore, table: str, version: int, key: str, sums: list[str], changes: DataFrame) -> DataFrame:
    """The totals of ``table`` before this version with signed changes added; stored as this version."""
    if version:
        changes = store.read_version_before(table, version).unionByName(changes)
    totals = changes.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.sum(c).alias(c) for c in sums])
    return store.put(totals.where(F.col("players") > 0), table, version)


def start_ledger_stream(
    ledger: DataFrame, budgets: DataFrame, commands: DataFrame, store: TableStore, checkpoint: str,
    parts: int = 32, **trigger,
) -> StreamingQuery:
    """Keep ``ledger`` and ``team_summary`` in ``store`` current; ``commands`` is a stream of the log.

    ``trigger`` is passed to Spark; by default the stream ends once it has read all there is.
    """

    def refresh(version: int, touched: list[int], rows: DataFrame) -> None:
        def side(owner: str, price: str, sign: int) -> Column:
            paid = sign * F.coalesce(F.col(price), F.lit(0))
            return F.struct(F.col(owner).alias("team"), paid.cast("long").alias("expenses"), F.lit(sign).cast("long").alias("players"))

        sides = F.array(side("was_owner", "was_auction_price", -1), side("owner", "auction_price", 1))
        totals = _added(store, TOTALS, version, "team", ["expenses", "players"], rows.select(F.inline(sides)))
        left = (F.col("budget") - F.col("expenses")).cast("long").alias("remaining")
        summary = totals.join(budgets.select("team", "budget"), "team", "left").select("team", "expenses", left)
        store.put(summary, SUMMARY, version)

    return _follow(ledger, commands, store, checkpoint, refresh, parts, trigger or {"availableNow": True})


def start_pool_stream(
    ledger: DataFrame, commands: DataFrame, store: TableStore, checkpoint: str, parts: int = 32, **trigger
) -> StreamingQuery:
    """Keep the pool of the next draw in ``store`` current; see :func:`read_pool`.

    Unsold players of every tier are kept, with the number in each tier. So the pool
    moves to another tier without being rewritten.
    """

    def refresh(version: int, touched: list[int], rows: DataFrame) -> None:
        tier = F.when(F.col("owner").isNull() & tier_rank().isNotNull(), F.col("auction_status"))
        was_tier = F.lit(None).cast("string")
        if version:
            before = store.read_parts(DRAWABLE, touched, before=version).select("player_id", F.col("tier").alias("was_tier"))
            rows, was_tier = rows.join(before, "player_id", "left"), F.col("was_tier")
        now = rows.select(
            tier.alias("tier"), "player_id", "name", "flat_no", points_expr(rows.columns).alias("points"), "part",
            was_tier.alias("was_tier"),
        )
        store.put_parts(now.where(F.col("tier").isNotNull()).drop("was_tier"), DRAWABLE, version, touched)
        one = F.lit(1).cast("long")
        moves = F.array(
            F.struct(F.col("was_tier").alias("tier"), (-one).alias("players")), F.struct(F.col("tier"), one.alias("players"))
        )
        _added(store, TIERS, version, "tier", ["players"], now.select(F.inline(moves)))

    return _follow(ledger, commands, store, checkpoint, refresh, parts, trigger or {"availableNow": True})


def read_pool(store: TableStore) -> DataFrame:
    """The players the next draw chooses from, as the stream has left them."""
    rank = F.array_position(F.array(*map(F.lit, DRAW_TIERS)), F.col("tier"))
    best = store.read(TIERS).agg(F.min_by("tier", rank).alias("tier"))
    return store.read(DRAWABLE).join(F.broadcast(best), "tier", "left_semi")
