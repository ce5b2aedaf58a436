"""Declaring tables and loading literal rows.

A table is a folder of Parquet files with a declared schema; its keys and
domain rules live in a ``TableSpec`` (see ``relkit.operators.constraints``),
since Parquet itself enforces none of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession


def create_table(spark: SparkSession, path: str, schema: str, if_not_exists: bool = True) -> DataFrame:
    """Create an empty table with ``schema`` at ``path`` and return a reader for it.

    With ``if_not_exists`` an existing table is left as it is; otherwise an
    existing path is an error. Nothing is ever deleted.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("ignore" if if_not_exists else "errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def load_rows(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str,
    target: DataFrame | None,
    key: list[str],
    order_by: str,
    valid: Column | None = None,
) -> DataFrame:
    """A multi-row insert with a column list, applied with insert-ignore rules.

    ``rows`` are literal tuples in ``schema`` column order; the first valid
    row per key wins and keys already in ``target`` are skipped.
    """
    from relkit.operators.mutations import insert_ignore

    batch = spark.createDataFrame(list(rows), schema)
    return insert_ignore(target, batch, key, order_by, valid)
