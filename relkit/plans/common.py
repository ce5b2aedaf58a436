"""Shared inputs of the supply jobs: raw tables, first rows per key, and parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.rows import distinct_rows, first_rows
from relkit.sources.reader import read_table
from relkit.sources.snapshots import SnapshotStore

# Query parameters of the supply exercises: the city and colours they ask
# about, and the supplier, part and project keys they name.
CITY = "云港"
RED = "红"
BLUE = "蓝"
NAMED_PROJECT = "东岭建工"
SUPPLIER = "S1"
PROJECT = "J1"


def shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw shipment feed, repeats included."""
    return read_table(spark, base_dir, "table_spj")


def shipment_rows(spark: SparkSession, base_dir: str, where=None, cols=None) -> DataFrame:
    """Shipments filtered by ``where``, one row per ``load_seq``.

    The filter runs before the de-duplication: copies are identical, so the
    result is the same, and the shuffle only moves rows that pass.
    """
    df = shipments(spark, base_dir)
    if where is not None:
        df = df.where(where)
    if cols is not None:
        df = df.select("load_seq", *[c for c in cols if c != "load_seq"])
    return distinct_rows(df)


def first_of(spark: SparkSession, base_dir: str, table: str, key: str, cols: list[str]) -> DataFrame:
    """Per key, the listed columns of the row with the smallest load_seq."""
    df = read_table(spark, base_dir, table).select("load_seq", key, *cols)
    return first_rows(df, key).drop("load_seq")


def stored(keys: DataFrame) -> DataFrame:
    """A filtered key set, written and read back.

    Planning then knows its real size instead of estimating it from the whole
    dimension, so a small set becomes a map-side filter and a fact table with
    hot keys is not shuffled on them.
    """
    return SnapshotStore(keys.sparkSession, "key_sets").write(keys, "keys")


def city_suppliers(spark: SparkSession, base_dir: str, city: str = CITY) -> DataFrame:
    """Suppliers whose first row names ``city`` exactly: column ``sno``."""
    return stored(first_of(spark, base_dir, "table_s", "sno", ["city"]).where(F.col("city") == city).select("sno"))


def colored_parts(spark: SparkSession, base_dir: str, color: str = RED) -> DataFrame:
    """Parts whose first row has exactly ``color``: column ``pno``."""
    return stored(first_of(spark, base_dir, "table_p", "pno", ["color"]).where(F.col("color") == color).select("pno"))


def named_projects(spark: SparkSession, base_dir: str, name: str = NAMED_PROJECT) -> DataFrame:
    """Projects whose first row has exactly ``jname = name``: column ``jno``."""
    return stored(first_of(spark, base_dir, "table_j", "jno", ["jname"]).where(F.col("jname") == name).select("jno"))
