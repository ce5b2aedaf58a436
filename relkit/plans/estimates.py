"""Approximate summaries of the shipment feed for very large tables.

Exact answers need every distinct value in one place per group; these jobs
use mergeable sketches that combine on each map task instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.sketches import (
    approx_distinct_per_group,
    approx_distinct_tuples,
    approx_quantiles_per_group,
    heavy_hitters,
)
from relkit.plans.common import shipment_rows, shipments


def approx_distinct_suppliers_per_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct suppliers per project (HLL sketch: exact for small projects, ~0.8% error for large)."""
    return approx_distinct_per_group(shipments(spark, base_dir), "jno", "sno", "est_suppliers")


def approx_part_project_pair_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct (part, project) pairs, as one row."""
    return approx_distinct_tuples(shipments(spark, base_dir), ["pno", "jno"], "est_pairs")


def approx_qty_quantiles_per_part(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per part: exact count of quantities and approximate median and 90th percentile.

    Rows are first reduced to one per load_seq, so repeated rows do not
    count twice; the quantile summaries then combine per map task.
    """
    rows = shipment_rows(spark, base_dir, F.col("pno").isNotNull() & F.col("qty").isNotNull(), ["pno", "qty"])
    return approx_quantiles_per_group(rows, "pno", "qty", [0.5, 0.9], ["qty_p50", "qty_p90"])


def frequent_suppliers(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Suppliers holding more than ``min_share`` of the shipments, with their share."""
    rows = shipment_rows(spark, base_dir, F.col("sno").isNotNull(), ["sno"])
    return heavy_hitters(rows, "sno", min_share, "est_share")


FREQUENT_SUPPLIERS_SQL = (
    "WITH t AS (SELECT DISTINCT load_seq, sno FROM table_spj WHERE sno IS NOT NULL) "
    "SELECT sno, count(*) / (SELECT count(*) FROM t) AS est_share FROM t GROUP BY sno "
    "HAVING count(*) / (SELECT count(*) FROM t) > 0.01"
)
