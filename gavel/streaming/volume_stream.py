"""Live counts of actions per ten-minute window of issue time and kind.

Redelivered copies share ``seq`` and are removed by it, however late they come, so
the counts hold every action once. The state keeps one key per action of the
auction; there is no watermark, since nobody knows how late an action may arrive.
Rows issued hours before they arrive still land in their own window. The window
counts are few and are upserted into the result table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gavel.functions.commands import ACTIONS, normalized_action
from gavel.sources.store import TableStore

VOLUME = "command_volume"
_WINDOW = 600


def window_start(col: str = "issued_at"):
    secs = F.unix_seconds(F.col(col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(_WINDOW)))


def kind_expr():
    k = normalized_action()
    return F.when(k.isin(*ACTIONS), k).otherwise(F.lit("other"))


def command_volume(commands: DataFrame) -> DataFrame:
    """Streaming counts of distinct seqs per (window_start, kind)."""
    return commands.dropDuplicates(["seq"]).groupBy(window_start().alias("window_start"), kind_expr().alias("kind")).agg(
        F.count(F.lit(1)).alias("commands")
    )


def start_command_volume(
    commands: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    keys = ["window_start", "kind"]

    def upsert(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed.persist()
        try:
            merged = changed
            if store.exists_before(VOLUME, version):
                current = store.read_version_before(VOLUME, version)
                merged = current.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
            store.put(merged, VOLUME, version)
        finally:
            changed.unpersist()

    writer = (
        command_volume(commands)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
