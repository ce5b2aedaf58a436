"""Batch and stream readers for the raw tables.

A table named ``t`` lives at ``<base_dir>/t.parquet`` (a file or a folder of
part files). Both readers apply the declared schema, so column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from relkit.sources.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    A folder-shaped table is streamed file by file as files land in it. A
    single-file table is streamed from its parent folder through a file-name
    filter, since a file stream source watches folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # asked through Hadoop, since the table may be on storage that only Spark reaches
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)
