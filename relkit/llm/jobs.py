"""The package's jobs over a corpus folder: ``(spark, tables_dir)`` in, one result table out.

``<tables_dir>/documents.parquet`` holds ``doc_id`` and ``text``; some jobs also read
``labels`` or ``benchmark``. Each job runs one operator with production settings on
whole tables and derives compact columns (counts, digests) from its output.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.decontamination import contamination, find_passages
from relkit.llm.exact_dedup import exact_duplicates
from relkit.llm.license_scan import scan_licenses
from relkit.llm.neighbour_graph import nearest_neighbours
from relkit.llm.piece_lattice import encode_texts
from relkit.llm.quality_model import score_quality
from relkit.llm.repeated_text import remove_repeats
from relkit.llm.sketch_join import near_duplicate_groups
from relkit.llm.surrogates import replace_personal_data
from relkit.llm.token_alignment import align_tokens
from relkit.llm.token_counts import count_tokens
from relkit.llm.token_store import read_token_store, write_token_store
from relkit.llm.word_runs import find_runs


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE tokenizer."""
    return count_tokens(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to a compressed store and list what it holds."""
    docs = read(spark, tables_dir, "documents")
    folder = write_token_store(docs, tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_store(spark, folder).drop("ids")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat passages of 13 words or more of the benchmark's items."""
    found = find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return contamination(found)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group whose texts differ in white space at most."""
    return exact_duplicates(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality from a model of the labelled ones."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices per document, with the places of the names."""
    found = scan_licenses(read(spark, tables_dir, "documents"))
    names = F.filter("matches", lambda m: m.phrase)
    return found.select(
        "doc_id", "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(names.word).cast("long").alias("first_word"),
        F.array_max(names.word).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names.label)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.col("matches.label"))), ",").alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document when strings of 400 bytes that repeat anywhere are cut."""
    cut = remove_repeats(read(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin)
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced.

    The key comes from the session's ``spark.relkit.surrogate.key``. Without one, each run draws its own,
    so surrogates then differ between runs and nobody can test guesses against them.
    """
    key = spark.conf.get("spark.relkit.surrogate.key", None) or secrets.token_hex(16)
    return replace_personal_data(read(spark, tables_dir, "documents"), key)


def pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    return encode_texts(read(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"), decoded=True)


def periodic_words(docs: DataFrame) -> DataFrame:
    """Runs of at least 4 periods and 6 words in ``docs(doc_id, text)``: the longest one, and digests of
    all runs and of the text without its repetitions.
    """
    found = find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("back"), (-r.period).alias("short"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer and a SentencePiece model line up in every document."""
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    return align_tokens(read(spark, tables_dir, "documents"), *paths, digest=True).withColumnRenamed("groups", "groups_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for each row whose id is divisible by 20."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
