"""Streaming replay of the privilege log.

The log may arrive in any order; what counts is each row's statement
sequence number. Per quadruple the stream keeps three maxima (latest grant,
latest revoke, latest grant with the grant option). Maxima do not depend on
arrival order, so a late row takes its place in statement order, and the
held privileges are read from the maxima at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.grants import QUAD, normalize_grant_log
from relkit.sources.reader import read_stream
from relkit.streaming.runner import append_updates, job_store, latest_per_key, run_available


def stream_current_grants(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Currently held privileges, maintained while the privilege log streams in."""
    store = job_store(spark, "stream_current_grants", out_dir)
    norm = normalize_grant_log(read_stream(spark, base_dir, "grant_log", max_files))
    is_grant = F.col("act") == "GRANT"
    state = norm.groupBy(*QUAD).agg(
        F.max(F.when(is_grant, F.col("stmt_seq"))).alias("last_grant"),
        F.max(F.when(F.col("act") == "REVOKE", F.col("stmt_seq"))).alias("last_revoke"),
        F.max(F.when(is_grant & F.coalesce(F.col("grantable"), F.lit(False)), F.col("stmt_seq"))).alias(
            "last_grantable"
        ),
    )
    run_available(
        state, store.location("_checkpoints/grants"), output_mode="update",
        batch_fn=append_updates(store.location("grant_state_log")),
    )
    current = latest_per_key(spark, store.location("grant_state_log"), QUAD, state.schema)
    g, r, go = F.col("last_grant"), F.col("last_revoke"), F.col("last_grantable")
    held = g.isNotNull() & (r.isNull() | (g > r))
    return current.where(held).select(
        *QUAD, (go.isNotNull() & (r.isNull() | (go > r))).alias("grantable")
    )
