"""Approximate aggregates for very large shipment tables.

These use Spark's built-in mergeable sketches, which combine partially on
each map task, so a group's rows are never gathered in one place:

- distinct counts use the Apache DataSketches HLL sketch
  (``hll_sketch_agg``). It keeps an exact list of hashes while a group is
  small and switches to registers as it grows, so small groups are counted
  exactly and large ones within about ``1.04 / sqrt(2^lg_k)``. (Spark's older
  ``approx_count_distinct`` has no exact small-set mode and errs by several
  percent on groups of a few dozen values.)
- quantiles use the Greenwald-Khanna summary of ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(
    df: DataFrame, group: str, value: str, out_col: str, lg_k: int = 14
) -> DataFrame:
    """Estimated distinct non-null ``value`` per non-null ``group`` (relative error about 0.8% at lg_k 14).

    The sketch gets hashes, since it would skip empty strings.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).cast("double").alias(out_col))
    )


def approx_distinct_tuples(df: DataFrame, cols: Sequence[str], out_col: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct tuples of ``cols`` with every column non-null, as one row.

    Each tuple is first reduced to a 64-bit hash; at 2^64 values, collisions
    are far below the sketch's own error (about 0.4% at lg_k 16).
    """
    filled = F.lit(True)
    for c in cols:
        filled = filled & F.col(c).isNotNull()
    return df.where(filled).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*cols), lg_k)).cast("double").alias(out_col)
    )


def approx_quantiles_per_group(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact count ``n`` of non-null values and approximate quantiles.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    out = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float, out_col: str = "share") -> DataFrame:
    """Values of ``col`` holding more than ``min_share`` of the non-null rows, with their share.

    Per-value counts combine partially on each map task; the total is a
    scalar subquery over those counts.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    share = (F.col("_n") / total).alias(out_col)
    return counts.select(col, share).where(F.col(out_col) > F.lit(min_share))
