"""Stored queries and restricting views.

A view is a function from base tables to a DataFrame, or a SQL temporary
view. Restricting views expose a subset of columns or only the rows that
belong to one principal; the restriction is part of the plan, so the
optimizer pushes it into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def define_view(spark: SparkSession, name: str, query: DataFrame | str) -> None:
    """Register ``query`` (a DataFrame or SQL text) as a temporary view.

    A SQL text view resolves its base names each time it is read, so it sees
    a base view that was replaced later; a DataFrame view keeps its plan.
    """
    if isinstance(query, str):
        spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {query}")
    else:
        query.createOrReplaceTempView(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Drop a temporary view if it exists; returns whether it existed."""
    return spark.catalog.dropTempView(name)


def column_view(df: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """Expose only ``allowed`` columns."""
    return df.select(*allowed)


def row_view(df: DataFrame, owner_col: str, principal: str) -> DataFrame:
    """Expose only the rows whose ``owner_col`` equals ``principal`` exactly."""
    return df.where(F.col(owner_col) == F.lit(principal))
