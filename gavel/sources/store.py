"""A folder of Parquet tables that are replaced by whole snapshots.

Plain Parquet has no UPDATE or MERGE, and overwriting a path that a plan is
still reading deletes the input before the job fails. So every write goes to
a new snapshot folder ``{root}/{table}/v{n}``; a snapshot becomes visible once
Spark's commit protocol has written its ``_SUCCESS`` marker, and readers take
the newest committed one. Readers never see a half-written table, an empty
table keeps its schema, and a table may be rewritten from itself. One writer
per table is assumed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SNAPSHOT = re.compile(r"^v(\d+)$")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for snapshots and stream checkpoints.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh temporary folder; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="gavel-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class _Fs:
    """Thin access to the Hadoop file system of a path (local, HDFS, S3...)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._root = self._path_cls(path)
        self._fs = self._root.getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def list_names(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path_cls(path))


def folder_exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).exists(path)


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` whose write has committed, by name."""
    fs = _Fs(spark, root)
    return sorted(f"{root}/{n}" for n in fs.list_names(root) if fs.exists(f"{root}/{n}/_SUCCESS"))


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder within the file systems Spark knows."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    a, b = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(a.getFileSystem(conf), a, b.getFileSystem(conf), b, False, conf)


class TableStore:
    """Named tables under ``root``, each a sequence of immutable snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "auction-store") -> "TableStore":
        """A new, empty store under the session's work folder."""
        return cls(spark, new_folder(spark, label))

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _committed(self, table: str) -> list[int]:
        versions = []
        for name in self._fs.list_names(self._table_dir(table)):
            m = _SNAPSHOT.match(name)
            if m and self._fs.exists(f"{self._table_dir(table)}/{name}/_SUCCESS"):
                versions.append(int(m.group(1)))
        return sorted(versions)

    def _all_versions(self, table: str) -> list[int]:
        names = self._fs.list_names(self._table_dir(table))
        return sorted(int(m.group(1)) for m in map(_SNAPSHOT.match, names) if m)

    def exists(self, table: str) -> bool:
        """Whether the table has at least one committed snapshot."""
        return bool(self._committed(table) or self._committed(self._listing(table)))

    def current_path(self, table: str) -> str | None:
        versions = self._committed(table)
        if not versions:
            return None
        return f"{self._table_dir(table)}/v{versions[-1]}"

    def read(self, table: str) -> DataFrame:
        if self._committed(self._listing(table)):
            return self.read_parts(table)
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table!r} has no snapshot in {self.root}")
        return self.spark.read.parquet(path)

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as the table's next snapshot and return it read back.

        The new folder is written first and becomes current only when the
        write has committed, so a failed write leaves the old contents in
        place. Reading back cuts the lineage of long update chains.
        A table that a stream keeps in parts can't be replaced this way.
        """
        if self._committed(self._listing(table)):
            raise ValueError(f"table {table!r} is kept in parts; write the result to another store")
        versions = self._all_versions(table)
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self._table_dir(table)}/v{nxt}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def put(self, df: DataFrame, table: str, version: int) -> DataFrame:
        """Write ``df`` as snapshot ``version`` exactly once.

        If that snapshot already committed (a retried stream batch), ``df`` is
        still read to its end, since a stream must see its batch consumed, but
        nothing is written; a partial folder from a failed attempt is replaced.
        """
        path = f"{self._table_dir(table)}/v{version}"
        if self._fs.exists(f"{path}/_SUCCESS"):
            df.write.format("noop").mode("overwrite").save()
        else:
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def versions(self, table: str) -> list[int]:
        """Numbers of the committed snapshots, oldest first."""
        return self._committed(table)

    def read_versions(self, table: str, versions: list[int]) -> DataFrame:
        """The rows of several snapshots together."""
        return self.spark.read.parquet(*[f"{self._table_dir(table)}/v{v}" for v in versions])

    def exists_before(self, table: str, version: int) -> bool:
        """Whether the table has a committed snapshot older than ``version``."""
        return any(v < version for v in self._committed(table))

    def read_version_before(self, table: str, version: int) -> DataFrame:
        """The newest committed snapshot older than ``version``."""
        older = [v for v in self._committed(table) if v < version]
        if not older:
            raise FileNotFoundError(f"table {table!r} has no snapshot before v{version}")
        return self.spark.read.parquet(f"{self._table_dir(table)}/v{older[-1]}")

    def put_parts(self, df: DataFrame, table: str, version: int, parts: Iterable[int]) -> None:
        """Write snapshot ``version`` of a table kept in parts, exactly once.

        The rows of ``df``, which names the part of each in a column ``part``, replace
        all rows of ``parts``. Other parts stay as they are and are not copied: the
        snapshot lists which version holds each part.
        """
        listing = self._listing(table)
        if self._fs.exists(f"{self._table_dir(listing)}/v{version}/_SUCCESS"):
            return
        if not self._fs.exists(f"{self._table_dir(table)}/_schema/_SUCCESS"):
            df.drop("part").limit(0).write.mode("overwrite").parquet(f"{self._table_dir(table)}/_schema")
        path = f"{self._table_dir(table)}/parts-v{version}"
        df.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
        written = {int(n.removeprefix("part=")): version for n in self._fs.list_names(path) if n.startswith("part=")}
        held = {p: v for p, v in self._parts(table, version).items() if p not in set(parts)} | written
        rows = self.spark.createDataFrame(list(held.items()), "part int, version long").coalesce(1)
        rows.write.mode("overwrite").parquet(f"{self._table_dir(listing)}/v{version}")

    def read_parts(self, table: str, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of some parts, or of all, as the newest snapshot (older than ``before``) holds them."""
        held = self._parts(table, before)
        wanted = held.keys() if parts is None else held.keys() & set(parts)
        root = self._table_dir(table)
        paths = [f"{root}/parts-v{held[p]}/part={p}" for p in sorted(wanted)] or [f"{root}/_schema"]
        return self.spark.read.parquet(*paths)

    @staticmethod
    def _listing(table: str) -> str:
        return f"{table}-parts"

    def _parts(self, table: str, before: int | None) -> dict[int, int]:
        """The version that holds each part, in the newest snapshot older than ``before``."""
        versions = [v for v in self._committed(self._listing(table)) if before is None or v < before]
        if not versions:
            return {}
        return {r["part"]: r["version"] for r in self.read_versions(self._listing(table), versions[-1:]).collect()}

    def create_if_missing(self, table: str, schema: StructType) -> bool:
        """Create an empty table with this schema; False if it already exists."""
        if self.exists(table):
            return False
        self.overwrite(self.spark.createDataFrame([], schema), table)
        return True

    def is_empty(self, table: str) -> bool:
        return self.read(table).isEmpty()
