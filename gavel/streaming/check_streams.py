"""Per-row checks on streams: bid validity and the quarantine of bad actions.

Both are stateless per row (a stream-static join against small, fixed
lookup tables), so they keep no streaming state at all. Copies are removed
at the sink: a batch writes only rows whose key is not yet in the output,
checking the output only within the batch's key range, and each batch
writes its own folder (``batch=<id>``), replaced if the batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gavel.functions.scoring import points_expr
from gavel.operators.budgets import team_spend
from gavel.operators.quality import failing_commands
from gavel.schemas import DEFAULT_BUDGET
from gavel.sources.store import finished_folders, new_folder


def read_batches(spark: SparkSession, out_dir: str, schema: StructType | str) -> DataFrame:
    """What finished batches have written; folders of interrupted writes are left out."""
    finished = finished_folders(spark, out_dir)
    return spark.read.schema(schema).parquet(*finished) if finished else spark.createDataFrame([], schema)


def _append_new_keys(out_dir: str, key: str, columns: list[str]):
    """foreachBatch function appending rows whose ``key`` is not in ``out_dir`` yet."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{out_dir}/batch={batch_id}"
        rows = batch.select(*columns).dropDuplicates([key]).persist()
        try:
            earlier = [f for f in finished_folders(spark, out_dir) if f != folder]
            new = rows
            if earlier:
                bounds = rows.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
                seen = spark.read.schema(rows.select(key).schema).parquet(*earlier)
                new = rows.join(seen.where(F.col(key).between(*bounds)), key, "left_anti")
            new.select(*columns).write.mode("overwrite").parquet(folder)
        finally:
            rows.unpersist()

    return write


def bid_lookups(ledger: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET):
    """(floors per player, ceilings per known team) from the fixed snapshot."""
    floors = ledger.select("player_id", points_expr(ledger.columns).alias("min_price"))
    spend = team_spend(ledger)
    teams = spend.select("team").union(budgets.select("team")).distinct()
    ceilings = (
        teams.join(budgets.select("team", "budget"), "team", "left")
        .join(spend, "team", "left")
        .select(
            "team",
            (
                F.coalesce(F.col("budget"), F.lit(default))
                - F.coalesce(F.col("expenses"), F.lit(0))
            ).cast("long").alias("_ceiling"),
        )
    )
    return floors, ceilings


def checked_bid_stream(
    bids: DataFrame, ledger: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET
) -> DataFrame:
    """Streaming bids with floor, ceiling and validity, as in the batch check.

    The ledger is fixed while the stream runs, so what bids are checked against is
    worked out and written once, not again in every batch.
    """
    spark, folder = ledger.sparkSession, new_folder(ledger.sparkSession, "bid-lookups")
    for name, lookup in zip(("floors", "ceilings"), bid_lookups(ledger, budgets, default)):
        lookup.write.parquet(f"{folder}/{name}")
    floors, ceilings = (spark.read.parquet(f"{folder}/{n}") for n in ("floors", "ceilings"))
    joined = bids.join(floors, "player_id", "left").join(ceilings, "team", "left")
    max_price = F.when(
        F.col("team").isNotNull(), F.coalesce(F.col("_ceiling"), F.lit(default).cast("long"))
    )
    out = joined.withColumn("max_price", max_price)
    valid = F.coalesce(
        (F.col("price") >= F.col("min_price")) & (F.col("price") <= F.col("max_price")),
        F.lit(False),
    )
    return out.withColumn("is_valid", valid)


BID_SCHEMA = (
    "bid_id long, player_id long, team string, price long, min_price long, max_price long, is_valid boolean"
)
BID_COLUMNS = ["bid_id", "player_id", "team", "price", "min_price", "max_price", "is_valid"]


def start_bid_checks(
    bids: DataFrame,
    ledger: DataFrame,
    budgets: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        checked_bid_stream(bids, ledger, budgets)
        .writeStream.foreachBatch(_append_new_keys(out_dir, "bid_id", BID_COLUMNS))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


QUARANTINE_COLUMNS = [
    "seq", "action", "player_id", "team", "price", "status", "issued_at", "received_at", "reason",
]


def start_quarantine(
    commands: DataFrame,
    ledger: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        failing_commands(commands, ledger)
        .writeStream.foreachBatch(_append_new_keys(out_dir, "seq", QUARANTINE_COLUMNS))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
