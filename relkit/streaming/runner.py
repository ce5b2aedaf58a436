"""Running a stream to the end of its available input, and reading keyed update logs.

Stateful results are kept as *update logs*: each micro-batch appends the new
full value of every key it changed, tagged with the batch id. The current
table is the latest row per key. A batch replayed after a failure appends
the same values again, which the latest-per-key read absorbs, so a restart
neither loses nor double-counts anything. Results that do not replace earlier ones are kept as
*batch tables*, which count one attempt of each micro-batch. Checkpoints live under the job's
snapshot folder in the shared checkpoint location.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from relkit.sources.snapshots import SnapshotStore

BATCH = "_batch"
ATTEMPT = "_attempt"


def job_store(spark: SparkSession, job: str, out_dir: str | None) -> SnapshotStore:
    """The job's folder: a fresh run folder, or ``out_dir`` itself to resume a stopped run."""
    store = SnapshotStore(spark, job, out_dir)
    if out_dir:
        store.path = out_dir.rstrip("/")
    return store


def run_available(
    df: DataFrame,
    checkpoint: str,
    *,
    output_mode: str = "append",
    path: str | None = None,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
) -> None:
    """Process everything available now, then stop (``Trigger.AvailableNow``).

    With ``path`` the rows go to an exactly-once Parquet file sink; with
    ``batch_fn`` each micro-batch is handed to that function.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def append_updates(path: str) -> Callable[[DataFrame, int], None]:
    """A batch function that appends a batch's updated rows to an update log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def append_batch(rows: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append a micro-batch's rows to the batch table at ``path``.

    Each attempt writes under a name of its own and enters it in the table's list of batches last. So an
    attempt that was stopped never counts, and a batch that is replayed counts once.
    """
    attempt = F.lit(f"a{uuid.uuid4().hex}").alias(ATTEMPT)
    rows.select("*", attempt).write.mode("append").partitionBy(ATTEMPT, *partition_by).parquet(f"{path}/rows")
    entry = rows.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias(BATCH), attempt)
    entry.write.mode("append").parquet(f"{path}/batches")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a batch table, whose rows have ``schema``; empty before the first batch."""
    name = StructField(ATTEMPT, StringType())
    rows = read_output(spark, f"{path}/rows", StructType([*schema.fields, name]))
    batches = read_output(spark, f"{path}/batches", StructType([StructField(BATCH, LongType()), name]))
    counted = batches.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return rows.join(counted, ATTEMPT, "left_semi").select(*schema.names)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stream's output folder; a stream that has not written yet reads as empty."""
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, path: str, key: Sequence[str], schema: StructType) -> DataFrame:
    """The current table of an update log: per key, the row of the highest batch id.

    ``schema`` is the schema of the rows the stream emits (without the batch id).
    """
    log = read_output(spark, path, StructType([*schema.fields, StructField(BATCH, LongType())]))
    rest = [c for c in log.columns if c not in key and c != BATCH]
    return (
        log.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_v"))
        .select(*key, "_v.*")
    )
