"""Streaming ingest of the shipment feed and the counters maintained over it.

The feed is read as a file stream with its declared schema. Repeated rows
(same ``load_seq``) are dropped by a streaming de-duplication whose state
keeps every load_seq seen, so copies are caught however far apart they
arrive. Rows are checked against the supplier, part and project keys that
the validated load keeps; those keys are computed once and written. Only a
micro-batch's distinct keys are compared with them, so a supplier or project
with a large share of the feed is never shuffled to one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.plans.common import stored
from relkit.plans.loading import DIMENSION_KEYS, kept_keys, unknown_keys, with_reason
from relkit.sources.reader import read_stream
from relkit.sources.snapshots import SnapshotStore
from relkit.streaming.runner import append_batch, job_store, read_batches, read_output, run_available

OUT_COLS = ["load_seq", "sno", "pno", "jno", "qty", "recorded_at"]


def stored_keys(spark: SparkSession, base_dir: str, store: SnapshotStore) -> dict[str, DataFrame]:
    """The kept dimension keys as static tables, written once per job folder.

    Each attempt writes its keys to a fresh folder and records that folder in
    the manifest last, so a run stopped in between leaves nothing that a later
    run would trust. A resumed run reads the keys of the first recorded
    folder, so every micro-batch of one job checks against the same keys.
    """
    manifest = store.location("kept_keys")
    schema = "written_at timestamp, folder string"
    try:
        first = spark.read.schema(schema).parquet(manifest).orderBy("written_at", "folder").first()
    except AnalysisException:
        first = None
    folder = first["folder"] if first else f"keys_{uuid.uuid4().hex}"
    if first is None:
        for table, key in DIMENSION_KEYS.items():
            store.write(kept_keys(spark, base_dir, table), f"{folder}/{key}")
        row = spark.range(1).select(F.current_timestamp().alias("written_at"), F.lit(folder).alias("folder"))
        row.write.mode("append").parquet(manifest)
    return {table: spark.read.parquet(store.location(f"{folder}/{key}")) for table, key in DIMENSION_KEYS.items()}


def check_stream(
    spark: SparkSession, base_dir: str, store: SnapshotStore, max_files: int | None,
    result: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = (),
) -> DataFrame:
    """Check the feed in one pass, keep ``result`` of each micro-batch, and return all that is kept.

    ``result`` gets a micro-batch's new rows with the ``reason`` for refusing them (null when accepted).
    """
    keys = stored_keys(spark, base_dir, store)
    rows = read_stream(spark, base_dir, "table_spj", max_files).dropDuplicates(["load_seq"]).select(*OUT_COLS)
    table = store.location("checked")

    def check(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        unknown = stored(unknown_keys(batch, keys))  # its real size lets Spark join it without a shuffle
        append_batch(result(with_reason(batch, unknown)), batch_id, table, partition_by)
        batch.unpersist()

    run_available(rows, store.location("_checkpoints/checked"), batch_fn=check)
    schema = result(rows.withColumn("reason", F.lit(None).cast("string"))).schema
    return read_batches(spark, table, schema)


def _outcome(rows: DataFrame) -> DataFrame:
    return rows.withColumn("outcome", F.when(F.col("reason").isNull(), "shipments").otherwise("quarantine"))


def ingest_shipments(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest the feed; returns the accepted ``shipments`` and the ``quarantine`` of refused rows with a reason.

    One pass writes both, each to partitions of its own. Rerunning with the same ``out_dir`` resumes
    where the last run stopped.
    """
    store = job_store(spark, "stream_shipment_ingest", out_dir)
    checked = check_stream(spark, base_dir, store, max_files, _outcome, ["outcome"])
    return (
        checked.where("outcome = 'shipments'").select(*OUT_COLS),
        checked.where("outcome = 'quarantine'").select(*OUT_COLS, "reason"),
    )


def stream_shipment_ingest(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The accepted rows of :func:`ingest_shipments`."""
    return ingest_shipments(spark, base_dir, out_dir, max_files)[0]


def _totals(*keys: Column) -> Callable[[DataFrame], DataFrame]:
    """Count and sum a micro-batch's accepted shipments by ``keys``."""
    return lambda rows: rows.where(F.col("reason").isNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("qty").alias("qty_sum")
    )


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("shipments").alias("shipments"), F.sum("qty_sum").alias("qty_sum"))


def stream_project_quantity_totals(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Shipment count and total quantity per project over the accepted stream."""
    store = job_store(spark, "stream_project_quantity_totals", out_dir)
    return _summed(check_stream(spark, base_dir, store, max_files, _totals(F.col("jno"))), "jno")


def stream_daily_shipped_quantity(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Shipments and quantity per (recording day, project) over the accepted stream.

    Late rows still land in their own day: every day stays open, and each micro-batch adds its own
    part to the days and projects that it touches.
    """
    store = job_store(spark, "stream_daily_shipped_quantity", out_dir)
    by_day = _totals(F.to_date("recorded_at").alias("day"), F.col("jno"))
    return _summed(check_stream(spark, base_dir, store, max_files, by_day), "day", "jno")


def stream_project_match_counts(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, sno: str = "S1",
    max_files: int | None = None,
) -> DataFrame:
    """Streaming division counters: per project, how many of one supplier's parts it receives.

    The stream keeps the distinct facts the counters depend on: which
    (project, part) pairs occur and which parts the supplier ships. Both
    are appended exactly once to a fact table; the counters are a grouped
    count over it, so a part the supplier first ships late still counts for
    projects that received it earlier.

    A streaming join of pairs to divisor parts would instead keep, in one
    state partition, every project that ever received a widely shipped
    part; counting over the fact table joins to the (small, broadcastable)
    divisor and never gathers a part's projects in one task.
    """
    from relkit.operators.quantifiers import divisor_stats, match_counts

    store = job_store(spark, "stream_project_match_counts", out_dir)
    raw = read_stream(spark, base_dir, "table_spj", max_files)
    facts = raw.select(
        "jno", "pno", F.coalesce(F.col("sno") == sno, F.lit(False)).alias("from_supplier")
    ).dropDuplicates(["jno", "pno", "from_supplier"])
    run_available(facts, store.location("_checkpoints/facts"), path=store.location("facts"))
    stored = read_output(spark, store.location("facts"), facts.schema)
    divisor = stored.where(F.col("from_supplier")).select("pno")
    counts = match_counts(stored.select("jno", "pno"), divisor, "jno", "pno")
    stats = divisor_stats(divisor, "pno")
    covers = (F.col("matched") == stats["n"]) & (stats["nulls"] == 0)
    return counts.select("jno", "matched", covers.alias("covers_all"))
