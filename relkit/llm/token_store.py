"""Token ids as compressed files with access to single documents.

Each text's ids, with an end id, are one little-endian array and one zstandard frame.
All frames share a dictionary trained on a bounded sample of such arrays, without which
short documents hardly compress. A store is a folder of Parquet tables:

* ``dictionary``: one row with the dictionary's bytes and their SHA-256 hash.
* ``blocks``: rows of consecutive documents in ascending id order, with the hash of the
  dictionary, the frames in a row (``frames``), and the offset index: per document its
  id, where its frame ends, and its number of ids. ``start`` is the number of ids of all
  documents in earlier blocks of the shard; ``shards`` gives those before the shard.

Defined cases: a null or empty text has the end id alone; rows with a null id come first;
repeated rows are kept, in any order among themselves; an empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.codec import pieces_of
from relkit.llm.textwords import slices
from relkit.sources.snapshots import SnapshotStore

DICTIONARY_BYTES = 65_536
#: Documents whose arrays the dictionary is trained on, at most.
DICTIONARY_SAMPLE = 2_000
#: Bytes of text per shard, about.
SHARD_BYTES = 32_000_000
BLOCK_BYTES = 1_000_000

BLOCKS = "shard int, start long, dictionary string, index binary, frames binary"
INDEX = np.dtype([("doc_id", "<i8"), ("is_null", "<i8"), ("end", "<i8"), ("n_ids", "<i8")])


def _arrays(texts: pa.Array, path: str, end_id: int) -> list[np.ndarray]:
    ids, first = pieces_of(path).encode(texts)
    width = np.uint16 if pieces_of(path).library.get_vocab_size() <= 1 << 16 > end_id else np.uint32
    end = np.array([end_id], width)
    ids = ids.astype(width)
    return [np.concatenate([ids[a:b], end]) for a, b in zip(first[:-1], first[1:], strict=True)]


def train_dictionary(docs: DataFrame, path: str, end_id: int) -> bytes:
    """A dictionary from a bounded sample; empty when there is too little to learn from."""
    sample = docs.select(F.substring("text", 1, 20_000).alias("text")).limit(DICTIONARY_SAMPLE).toArrow()
    samples = [x.tobytes() for x in _arrays(sample["text"].combine_chunks(), path, end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_store(
    docs: DataFrame, tokenizer_path: str, end_id: int, out_dir: str | None = None
) -> str:
    """Encode ``docs(doc_id, text)`` into a new token store and return its folder."""
    spark = docs.sparkSession
    store = SnapshotStore(spark, "token_store", out_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(docs, tokenizer_path, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    store.write(spark.createDataFrame([(name, bytearray(dictionary))], "hash string, bytes binary"), "dictionary")

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size / SHARD_BYTES) + 8
    edges = docs.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) or [0]
    edges = np.unique(np.array(edges, np.int64))

    def compress(batches):
        with_dictionary = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        for batch in batches:
            for part in slices(batch):
                arrays = _arrays(part["text"], tokenizer_path, end_id)
                ids = part["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(edges, ids, side="right"), pa.int32()), part["doc_id"],
                     pa.array([len(x) for x in arrays], pa.int64()),
                     pa.array([with_dictionary.compress(x.tobytes()) for x in arrays], pa.binary())],
                    names=["shard", "doc_id", "n_ids", "frame"],
                )

    def pack(batches):
        """Rows come sorted by shard and id; a block holds rows of one shard."""
        rows, held, shard, start = [], 0, None, 0

        def block():
            index = np.zeros(len(rows), INDEX)
            index["doc_id"], index["is_null"] = [r[0] or 0 for r in rows], [r[0] is None for r in rows]
            index["end"], index["n_ids"] = np.cumsum([len(r[2]) for r in rows]), [r[1] for r in rows]
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "start": start, "dictionary": name, "index": index.tobytes(), "frames": b"".join(r[2] for r in rows)}],
                schema=pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("dictionary", pa.string()), ("index", pa.binary()), ("frames", pa.binary())]),
            )

        for batch in batches:
            for at, *row in zip(*(batch[c].to_pylist() for c in ("shard", "doc_id", "n_ids", "frame")), strict=True):
                if rows and (at != shard or held >= BLOCK_BYTES):
                    yield block()
                    start = start + sum(r[1] for r in rows) if at == shard else 0
                    rows, held = [], 0
                shard = at
                rows.append(row)
                held += len(row[2])
        if rows:
            yield block()

    frames = docs.mapInArrow(compress, "shard int, doc_id long, n_ids long, frame binary")
    # with spare partitions, few shards meet in one task, whose file is later read at once
    ordered = frames.repartition(4 * (len(edges) + 1), "shard").sortWithinPartitions("shard", "doc_id")
    store.write(ordered.mapInArrow(pack, BLOCKS), "blocks")
    return store.path


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and ``ids``."""
    dictionary, name = (lambda r: (bytes(r["bytes"]), r["hash"]))(spark.read.parquet(f"{folder}/dictionary").first())
    blocks = spark.read.parquet(f"{folder}/blocks")

    def decode(batches):
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"block needs dictionary {row['dictionary']}, the store has {name}")
                index = np.frombuffer(row["index"], INDEX)
                frames = [row["frames"][a:b] for a, b in zip([0, *index["end"][:-1]], index["end"], strict=True)]
                ids = [reader.decompress(f) for f in frames]
                ids = [np.frombuffer(x, f"<u{len(x) // n}").astype("<u4") for x, n in zip(ids, index["n_ids"], strict=True)]
                start = row["before"] + row["start"] + np.cumsum(index["n_ids"]) - index["n_ids"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index["doc_id"], mask=index["is_null"] == 1), pa.array(start), pa.array(index["n_ids"]),
                     pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(index["n_ids"])]), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    # one row per shard: the last block's start and size give the shard's number of ids
    sizes = blocks.select("shard", "start", F.length("index").alias("bytes"), "index").mapInArrow(_block_ids, "shard int, n long")
    sizes = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(before), "shard").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    )


def _block_ids(batches):
    for batch in batches:
        n = [int(np.frombuffer(x, INDEX)["n_ids"].sum()) for x in batch["index"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(n, pa.int64())], names=["shard", "n"])
