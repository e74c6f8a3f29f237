"""One output folder per listed team.

Folder names are derived from the exact team name (hex of its UTF-8 bytes),
so names that differ only by case, spaces or characters a file system
treats specially never share or break a folder. ``roster_folder`` finds a
team's folder from its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.store import copy_folder, folder_exists, new_folder

_KEY = "team_key"


def team_key(name: str) -> str:
    return name.encode("utf-8").hex().upper()


def roster_folder(root: str, team: str) -> str:
    return f"{root.rstrip('/')}/{_KEY}={team_key(team)}"


def write_rosters(rosters: DataFrame, teams: DataFrame, root: str, rows_per_file: int = 1_000_000) -> str:
    """Write rosters partitioned by team; listed teams owning nobody get an empty folder.

    One distributed job writes all rosters. A large team is cut by ``row_no`` into
    several files, each in order. The team list is a small table that does not grow
    with the players, so its names are read by the driver to create the folders of
    teams without players.
    """
    piece = F.floor(F.col("row_no") / rows_per_file)
    keyed = rosters.withColumn(_KEY, F.hex(F.encode(F.col("team"), "UTF-8")))
    keyed.repartition(_KEY, piece).sortWithinPartitions(_KEY, "row_no").write.partitionBy(_KEY).parquet(root)
    spark = rosters.sparkSession
    empty = new_folder(spark, "empty-roster")
    spark.createDataFrame([], rosters.schema).coalesce(1).write.parquet(empty)
    for row in teams.select("team_name").distinct().toLocalIterator():
        folder = roster_folder(root, row["team_name"])
        if not folder_exists(spark, folder):
            copy_folder(spark, empty, folder)
    return root
