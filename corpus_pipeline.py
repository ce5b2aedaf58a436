"""Cleans a corpus in five stages and turns it into SentencePiece ids.

``run(spark, tables_dir)`` reads ``documents`` (and ``labels`` and ``benchmark``) from
``tables_dir``. Each stage is a function of ``(spark, docs, tables_dir)``; its result is written
as Parquet and read again as the next stage's ``docs``, so a lost executor never costs more than
the current stage. All stages but the last return the columns of ``docs``, whatever they are.

A stage's result must be stored before the next stage is called: a stage first drops the tables that the
one before it left, which only that result still read.

Each of these stages first stores its rows with a number and drops rows by it. So rows with null
or repeated ids get their own decision, and exactly one row of each group of duplicates stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm import jobs
from relkit.llm.decontamination import contamination, find_passages
from relkit.llm.exact_dedup import exact_duplicates
from relkit.llm.piece_lattice import encode_texts
from relkit.llm.quality_model import score_quality
from relkit.llm.sketch_join import near_duplicate_groups
from relkit.sources.snapshots import SnapshotStore, checkpointed, stores_made

#: The column of row numbers within a stage.
ROW = "relkit_row"


_left: list[SnapshotStore] = []


def releasing(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage``, which first drops what the stage before it left."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        while _left:
            _left.pop().drop_all()
        with stores_made() as stores:
            result = stage(spark, docs, tables_dir)
        _left.extend(stores)
        return result

    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers, stored so that every later read finds the same ones."""
    store = SnapshotStore(docs.sparkSession, "numbered_rows")
    return store.write(docs.withColumn(ROW, F.monotonically_increasing_id()), "documents")


def by_row(docs: DataFrame) -> DataFrame:
    """The texts with row numbers as their ids."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers are the single column of ``dropped``."""
    rows = dropped.toDF("_dropped")
    return docs.join(rows, docs[ROW] == rows["_dropped"], "left_anti").drop(ROW)


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group in ``groups(row, group)``, the row with the smallest id (null last)."""
    ids = docs.select(F.col(ROW).alias("row"), F.col("doc_id").cast("long").alias("id"))
    members = checkpointed(groups.toDF("row", "group").join(ids, "row"))
    first = members.groupBy("group").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first"))
    return without(docs, members.select("row").join(first.select("first.row"), "row", "left_anti"))


@releasing
def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model rejects go."""
    docs = numbered(docs)
    scores = score_quality(docs, jobs.read(spark, tables_dir, "labels"), row=ROW)
    return without(docs, scores.where("predicted = 0").select(ROW))


@releasing
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that differ in white space at most, the smallest id stays."""
    docs = numbered(docs)
    return one_of_each(docs, exact_duplicates(by_row(docs)).select("doc_id", "keep_id"))


@releasing
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts linked by 75% of their five-word shingles, the smallest id stays."""
    docs = numbered(docs)
    return one_of_each(docs, near_duplicate_groups(by_row(docs)).select("doc_id", "component_id"))


@releasing
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with 5% or more of their words in benchmark passages go."""
    docs = numbered(docs)
    found = find_passages(by_row(docs), jobs.read(spark, tables_dir, "benchmark"))
    return without(docs, contamination(found).where("contaminated").select("doc_id"))


@releasing
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents' ids, and the text that they decode to."""
    return encode_texts(docs, jobs.tokenizer("piece_bpe_32k.model"), decoded=True)


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    store = SnapshotStore(spark, "corpus_pipeline")
    docs, before = jobs.read(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        table = name.replace(" ", "_")
        docs = store.write(stage(spark, docs, tables_dir), table)
        if before:
            store.drop(before)
        before = table
    while _left:
        _left.pop().drop_all()
    return docs
