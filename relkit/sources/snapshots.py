"""Snapshot locations for jobs that write tables.

Parquet tables are immutable here: every change produces a new snapshot in a
fresh folder, and a table is never overwritten while a plan still reads it.
The root defaults to a ``relkit`` folder under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data, so snapshots survive the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the session names none, a session with a ``local`` master gets a new temporary
    folder, since all its tasks run on this machine. On a cluster that folder would not be
    visible to other executors, so the function raises.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="relkit-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder, or pass an explicit output folder"
        )
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    When the session names ``spark.checkpoint.dir`` but its context has no
    checkpoint folder yet (the setting was made after start-up), the
    context is pointed at that folder first.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


_watched: list[list[SnapshotStore]] = []


@contextmanager
def stores_made() -> Iterator[list[SnapshotStore]]:
    """Collects the stores that are made within the block, so that their tables can be dropped later."""
    stores: list[SnapshotStore] = []
    _watched.append(stores)
    try:
        yield stores
    finally:
        _watched.remove(stores)


class SnapshotStore:
    """Writes, reads and drops the table snapshots of one job run.

    Each run takes its own folder ``<root>/<job>/<run id>``, so reruns never
    collide and a failed run leaves earlier snapshots untouched. Only tables that
    this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else f"{shared_dir(spark)}/relkit"
        self.path = f"{base}/{job}/{uuid.uuid4().hex}"
        for stores in _watched:
            stores.append(self)
        self.written: dict[str, str] = {}
        self.declared: dict[str, StructType] = {}

    def location(self, table: str) -> str:
        if not table or any(part in ("", ".", "..") for part in table.split("/")):
            raise ValueError(f"{table!r} is not a table name inside the run's folder")
        return f"{self.path}/{table}"

    def declare(self, table: str, schema: str) -> bool:
        """Create an empty table with ``schema``, which the next ``write`` fills.

        A table that this object holds already is left as it is; returns whether a new one was created.
        """
        path = self.location(table)
        if table in self.written:
            return False
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("errorifexists").parquet(path)
        self.written[table], self.declared[table] = path, empty.schema
        return True

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot and return a DataFrame reading it back.

        Reading back cuts the lineage, so later steps build on the stored rows
        rather than recomputing the plan that produced them.
        """
        path = self.location(table)
        declared = self.declared.pop(table, None)
        if declared and [(f.name, f.dataType) for f in df.schema] != [(f.name, f.dataType) for f in declared]:
            raise ValueError(f"{table} is declared as {declared.simpleString()}, not {df.schema.simpleString()}")
        writer = df.write.mode("append" if declared else "errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written[table] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.location(table))

    def drop(self, table: str) -> bool:
        """Remove a table's stored data; returns whether there was such a table.

        The caller must no longer read it. A table that this object did not write is left alone, and a
        name that leads out of the run's folder is an error.
        """
        path = self.location(table)
        if self.written.get(table) != path:
            return False
        del self.written[table]
        self.declared.pop(table, None)
        # asked through Hadoop, since the folder may be on storage that only Spark reaches
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)

    def drop_all(self, keep: tuple[str, ...] = ()) -> None:
        """Remove all tables that this object wrote but those in ``keep``, the newest first."""
        for table in reversed([t for t in self.written if t not in keep]):
            self.drop(table)
