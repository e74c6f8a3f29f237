"""Ledger updates: sales, marks, undos, resets and the replay of the action log.

A batch of changes becomes one aggregate per player and one join: for each
player the latest relevant action (by ``seq``) is found with ``max_by``,
which aggregates partially on every task, so a player holding a large share
of the log adds one partial row per task rather than a hot partition. The
result is the next snapshot of the ledger; unknown players add no rows.

Commands are treated as decided: nothing here checks prices or budgets, so
overspending shows as a negative remaining budget in the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.commands import MARK, SELL, UNDO, normalized_action, used_commands
from gavel.functions.scoring import points_expr
from gavel.operators.listings import lookup_first
from gavel.schemas import REGISTRATION_COLUMNS


def _latest(kinds: tuple[str, ...], payload: Column) -> tuple[Column, Column]:
    """(payload, seq) of the largest-seq used command whose kind is in ``kinds``."""
    relevant = F.when(F.col("kind").isin(*kinds), F.col("seq"))
    return F.max_by(payload, relevant), F.max(relevant)


def latest_changes(commands: DataFrame) -> DataFrame:
    """Per player: the owner/price and the status the log leaves it with.

    ``sale_seq`` and ``mark_seq`` are null when the player has no sell/undo
    or mark/undo; owner and price then keep their ledger values.
    """
    used = used_commands(commands)
    sale, sale_seq = _latest(
        (SELL, UNDO),
        F.struct(
            F.when(F.col("kind") == SELL, F.col("team")).alias("owner"),
            F.when(F.col("kind") == SELL, F.col("price"))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("auction_price"),
        ),
    )
    mark, mark_seq = _latest(
        (MARK, UNDO),
        F.when(F.col("kind") == MARK, F.lower(F.col("status"))).otherwise(F.lit("regular")),
    )
    return used.groupBy("player_id").agg(
        sale.alias("sale"),
        sale_seq.alias("sale_seq"),
        mark.alias("mark"),
        mark_seq.alias("mark_seq"),
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """One row per player from several results of :func:`latest_changes`."""
    return changes.groupBy("player_id").agg(
        F.max_by("sale", "sale_seq").alias("sale"),
        F.max("sale_seq").alias("sale_seq"),
        F.max_by("mark", "mark_seq").alias("mark"),
        F.max("mark_seq").alias("mark_seq"),
    )


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Ledger rows with owner/price/status replaced where ``changes`` has them."""
    has_sale = F.col("sale_seq").isNotNull()
    has_mark = F.col("mark_seq").isNotNull()
    updated = {
        "owner": F.when(has_sale, F.col("sale.owner")).otherwise(F.col("owner")),
        "auction_price": F.when(has_sale, F.col("sale.auction_price")).otherwise(
            F.col("auction_price")
        ),
        "auction_status": F.when(has_mark, F.col("mark")).otherwise(F.col("auction_status")),
    }
    joined = ledger.join(changes, "player_id", "left")
    return joined.select(
        *[updated[c].alias(c) if c in updated else F.col(c) for c in ledger.columns]
    )


def replay_command_log(
    ledger: DataFrame, commands: DataFrame, cutoff=None
) -> DataFrame:
    """The ledger after applying the used commands in seq order.

    With ``cutoff`` (a timestamp or timestamp column value), only commands
    issued at or before it are applied.
    """
    if cutoff is not None:
        commands = commands.where(F.col("issued_at") <= F.lit(cutoff).cast("timestamp"))
    return apply_changes(ledger, latest_changes(commands))


def replay_by_name(ledger: DataFrame, commands: DataFrame) -> DataFrame:
    """The ledger after the log, each action landing on the first player of its name.

    An action stands for the name of its player and changes the row with the
    smallest player_id that carries exactly this name. Players without a name are
    never changed. The log is reduced to one row per player before names come in,
    so a busy player costs no large join.
    """
    first = lookup_first(ledger, ledger).select("name", F.col("player_id").alias("_first"))
    target = ledger.select("player_id", "name").join(first, "name").select("player_id", "_first")
    changes = latest_changes(commands).join(target, "player_id")
    return apply_changes(ledger, merge_changes(changes.withColumn("player_id", F.col("_first"))))


def _restrict(commands: DataFrame, kind: str) -> DataFrame:
    return commands.where(normalized_action() == F.lit(kind))


def record_sales(ledger: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply every logged sale (latest per player wins); marks and undos ignored."""
    return apply_changes(ledger, latest_changes(_restrict(commands, SELL)))


def mark_players(ledger: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply every logged mark (latest per player wins), lower-casing the status."""
    return apply_changes(ledger, latest_changes(_restrict(commands, MARK)))


def undo_requests(commands: DataFrame) -> DataFrame:
    """Distinct player_ids the log asks to undo."""
    return (
        _restrict(commands, UNDO)
        .where(F.col("player_id").isNotNull())
        .select("player_id")
        .distinct()
    )


def undo_sales(ledger: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reset owner, price and status of requested players.

    Returns ``(report, ledger)``: ``report`` has one row per requested
    player_id with ``modified`` true when its ledger row had anything to
    clear; the new ledger has the requested rows reset.
    """
    req = requests.select("player_id").distinct().withColumn("_req", F.lit(True))
    dirty = (
        F.col("owner").isNotNull()
        | ~F.col("auction_price").eqNullSafe(F.lit(0))
        | ~F.col("auction_status").eqNullSafe(F.lit("regular"))
    )
    state = ledger.select("player_id", dirty.alias("_dirty"))
    report = req.join(state, "player_id", "left").select(
        "player_id", F.coalesce(F.col("_dirty"), F.lit(False)).alias("modified")
    )
    hit = F.coalesce(F.col("_req"), F.lit(False))
    cleared = {
        "owner": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("owner")),
        "auction_price": F.when(hit, F.lit(0).cast("long")).otherwise(F.col("auction_price")),
        "auction_status": F.when(hit, F.lit("regular")).otherwise(F.col("auction_status")),
    }
    new_ledger = ledger.join(req, "player_id", "left").select(
        *[cleared[c].alias(c) if c in cleared else F.col(c) for c in ledger.columns]
    )
    return report, new_ledger


def backfill_missing_status(ledger: DataFrame) -> DataFrame:
    """Status 'regular' where it is null (or the column is absent); all else unchanged."""
    if "auction_status" not in ledger.columns:
        return ledger.withColumn("auction_status", F.lit("regular"))
    return ledger.withColumn(
        "auction_status", F.coalesce(F.col("auction_status"), F.lit("regular"))
    )


def reset_auction(ledger: DataFrame) -> DataFrame:
    """Every player unsold at price 0 with status 'regular'; attributes kept."""
    return ledger.withColumns(
        {
            "owner": F.lit(None).cast("string"),
            "auction_price": F.lit(0).cast("long"),
            "auction_status": F.lit("regular"),
        }
    )


def reset_budgets(teams: DataFrame, budget: int = 20000) -> DataFrame:
    """The same budget on every team row, duplicates included."""
    return teams.withColumn("budget", F.lit(budget).cast("long"))


def load_late_registrations(registrations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger plus, as unsold 'regular' rows, registrations it does not hold yet."""
    new = registrations.join(ledger.select("player_id"), "player_id", "left_anti").select(
        *REGISTRATION_COLUMNS,
        F.lit(None).cast("string").alias("owner"),
        F.lit(0).cast("long").alias("auction_price"),
        F.lit("regular").alias("auction_status"),
    )
    if "points" in ledger.columns:
        new = new.withColumn("points", points_expr(new.columns))
    return ledger.unionByName(new, allowMissingColumns=True)


def audit_ledger(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Players whose stored owner, price or status the log does not explain.

    The log is applied to the same players, all unsold and 'regular'. One row per
    player with a difference: stored values next to the expected ones. Null equals
    null only, and text compares exactly.
    """
    pairs = {"owner": "expected_owner", "auction_price": "expected_price", "auction_status": "expected_status"}
    stored = ledger.select("player_id", *[F.col(c).alias(f"stored_{c}") for c in pairs])
    expected = replay_command_log(reset_auction(stored), log)
    same = [F.col(f"stored_{c}").eqNullSafe(F.col(c)) for c in pairs]
    return expected.where(~(same[0] & same[1] & same[2])).select(
        "player_id",
        *[column for c, name in pairs.items() for column in (F.col(f"stored_{c}").alias(c), F.col(c).alias(name))],
    )
