"""Exact duplicate removal through an extendible-hash index on shared files.

Texts are equal when they are identical after each run of white space becomes one space.

1. Texts are grouped by their 64-bit hash *and* their bytes, so different texts that
   share a hash stay apart. Map tasks fold copies before the shuffle: a text that a third
   of all rows repeat costs one row per task.
2. A directory over the leading hash bits starts with one bucket. While a bucket holds
   more than ``capacity`` entries, the directory doubles and the bucket is split by one
   more bit. Hash values are spread evenly, so the depth follows the number of texts.
3. Owner tasks each write a range of buckets, sorted by hash, to the shared folder. Texts
   that share a hash form a chain and are told apart by their position in it.
4. Every document is looked up in the index by hash and SHA-256.

Only DataFrame operations are used. Defined cases: null counts as empty, an id of null never
stays while the group has another, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.sources.snapshots import SnapshotStore, checkpointed

#: Entries of an index bucket, at most; copies of a text are one entry.
BUCKET_ENTRIES = 100_000


def normalised(text: Column | str) -> Column:
    """The text with each run of white space as one space (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def leading_bits(hash_: Column | str, bits: Column) -> Column:
    """The first ``bits`` bits of a 64-bit hash as a number (0 for no bits)."""
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col(hash_) if isinstance(hash_, str) else hash_, (64 - bits).cast("int"))
    )


def build_directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Directory slots of an extendible-hash index over ``entries(hash)``.

    Returns ``slot`` (the leading ``depth`` bits), ``depth`` (of the whole directory),
    ``local_depth`` and ``bucket`` (the bucket's leading bits, as its first slot).
    """
    distinct = entries.select("hash").distinct()
    depth = 0
    slots = checkpointed(
        distinct.agg(F.count("*").alias("n")).select(
            F.lit(0).cast("long").alias("slot"), F.lit(0).alias("local_depth"), F.lit(0).cast("long").alias("prefix"), "n"
        )
    )
    while slots.where(F.col("n") > capacity).limit(1).count():
        depth += 1
        counts = distinct.groupBy(leading_bits("hash", F.lit(depth)).alias("slot")).agg(F.count("*").alias("found"))
        doubled = slots.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("slot", F.col("slot") * 2 + F.col("half"))
        split = F.col("n") > capacity
        slots = checkpointed(
            doubled.join(counts, "slot", "left").select(
                "slot",
                F.when(split, F.lit(depth)).otherwise(F.col("local_depth")).alias("local_depth"),
                F.when(split, F.col("slot")).otherwise(F.col("prefix")).alias("prefix"),
                F.when(split, F.coalesce("found", F.lit(0))).otherwise(F.col("n")).alias("n"),
            )
        )
    first = F.col("prefix") * F.pow(F.lit(2), F.lit(depth) - F.col("local_depth")).cast("long")
    return slots.select("slot", F.lit(depth).alias("depth"), "local_depth", first.alias("bucket"))


def build_index(docs: DataFrame, store: SnapshotStore, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``docs(doc_id, text)``: one entry per distinct text."""
    text = docs.select("doc_id", normalised("text").alias("text"))
    groups = text.groupBy(F.xxhash64("text").alias("hash"), "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    entries = store.write(groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "entries")
    directory = build_directory(entries, capacity)
    depth = directory.agg(F.max("depth")).first()[0]
    chain = F.row_number().over(Window.partitionBy("hash").orderBy("text_sha256")) - 1
    index = (
        entries.withColumn("chain", chain).withColumn("slot", leading_bits("hash", F.lit(depth)))
        .join(directory.select("slot", "bucket"), "slot").drop("slot")
        .repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash", "chain")
    )
    return store.write(index, "index")


def exact_duplicates(docs: DataFrame, out_dir: str | None = None, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: which document of its group stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id of the equal texts), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text), and the entry's ``bucket`` and ``chain``.
    """
    store = SnapshotStore(docs.sparkSession, "exact_dedup", out_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = build_index(docs, store, capacity)
    keys = docs.select("doc_id", normalised("text").alias("text")).select(
        "doc_id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")
    )
    return keys.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), "text_sha256", "bucket", "chain"
    )
