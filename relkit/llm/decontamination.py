"""Benchmark passages in a training corpus, found with suffix arrays.

Texts are lower-cased (A-Z) and cut into words of letters and digits. Every slice of
documents is a shard with its own suffix array over words. Each suffix of each benchmark
item is located by binary search; where at least ``window`` words agree, the match is
extended to its full length and reported with both positions. An item shorter than the
window must occur whole.

A document's suffix can only match if its first words all occur in the benchmark, so the
array leaves out the others. This changes no result and keeps the arrays small.

Documents are never shuffled. The benchmark goes to the tasks in blocks of bounded size;
with several blocks the corpus is read once for each, from a copy with stored row numbers by
which the blocks' matches come together.

Defined cases: null and wordless texts have no words and match nothing; repeated items
with one id count once; items without an id count as one that no digest names; rows with null
or repeated ids get their own result; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.textwords import ALNUM, slices, split_words
from relkit.sources.snapshots import SnapshotStore

#: Bytes of benchmark text that one pass over the corpus searches for, about.
BLOCK_BYTES = 16_000_000

MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())]))


def suffix_keys(ids: np.ndarray, at: np.ndarray, lengths: np.ndarray, depth: int, fill: int = 0) -> np.ndarray:
    """The first ``depth`` words of the suffixes ``ids[at:]`` as byte strings that sort like them.

    Words past a suffix's length become ``fill``; all word ids lie above 0.
    """
    take = np.arange(depth)
    words = ids[np.minimum(at[:, None] + take, len(ids) - 1)]
    words = np.where(take < lengths[:, None], words, fill).astype(">u4")
    return np.ascontiguousarray(words).view(f"S{4 * depth}").ravel()


class Block:
    """Search keys of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.array([t for _, t in items], pa.string()), ALNUM)
        self.names = np.array([n for n, _ in items], object)
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        counts = words.counts
        self.depth = int(min(window, counts.max(initial=1)))
        windows = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        self.item = np.repeat(np.arange(len(items)), windows)
        self.offset = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = np.minimum(counts, window)[self.item]
        self.shortest = int(self.length.min(initial=window))
        at = words.first[:-1][self.item] + self.offset
        if len(at):
            self.low = suffix_keys(ids + 1, at, self.length, self.depth)
            self.high = suffix_keys(ids + 1, at, self.length, self.depth, 0xFFFFFFFF)

    def find(self, hashes: np.ndarray, first: np.ndarray):
        """Maximal matches in a shard: item, its word, the shard's word, length; sorted by shard word."""
        none = np.empty((0, 4), np.int64)
        if not len(hashes) or not len(self.item):
            return none
        ids = np.searchsorted(self.vocabulary, hashes)
        ids[ids == len(self.vocabulary)] = 0
        ids = np.where(self.vocabulary[ids] == hashes, ids + 1, 0)
        # for each word, the end of the run of known words (within its document) that it is in
        ends = np.union1d(np.flatnonzero(ids == 0), first[1:])
        reach = ends[np.searchsorted(ends, np.arange(len(ids)), side="left")]
        starts = np.zeros(len(ids) + 1, bool)
        starts[first] = True
        at_start = np.flatnonzero(starts[:-1])
        reach[at_start] = ends[np.searchsorted(ends, at_start + (ids[at_start] != 0), side="left")]
        length = reach - np.arange(len(ids))
        at = np.flatnonzero((length >= self.shortest) & (ids > 0))
        if not len(at):
            return none
        keys = suffix_keys(ids, at, length[at], self.depth)
        order = np.argsort(keys, kind="stable")  # the suffix array
        keys, at = keys[order], at[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        n = high - low
        hit = np.repeat(np.arange(len(n)), n)
        word = at[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        # windows that follow each other in both texts are one match
        item, offset = self.item[hit], self.offset[hit]
        order = np.lexsort((word, word - offset, item))
        item, offset, word, size = item[order], offset[order], word[order], self.length[hit][order]
        new = np.ones(len(word), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(word - offset) != 0) | (np.diff(word) != 1) | (np.isin(word[1:], first))
        begin = np.flatnonzero(new)
        runs = np.diff(begin, append=len(word))
        found = np.stack([item[begin], offset[begin], word[begin], size[begin] + runs - 1], axis=1)
        return found[np.argsort(found[:, 2], kind="stable")]


def _blocks(items: DataFrame, window: int):
    held, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna(subset=["text"]).distinct().toLocalIterator():
        held.append((name, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Block(held, window)
            held, size = [], 0
    yield Block(held, window)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, out_dir: str | None = None) -> DataFrame:
    """Verbatim passages of ``items(item_id, text)`` in ``docs(doc_id, text)``.

    Returns per document ``doc_id``, ``n_words`` and ``matches``: each maximal match with the
    item, the first word in the item and in the document, and its number of words.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = [context.broadcast(block) for block in _blocks(items, window)]
    if len(blocks) > 1:
        store = SnapshotStore(docs.sparkSession, "passages", out_dir)
        docs = store.write(docs.withColumn("row", F.monotonically_increasing_id()), "documents")
    else:
        docs = docs.withColumn("row", F.lit(0).cast("long"))

    def search(block):
        def run(batches):
            for batch in batches:
                for part in slices(batch):
                    words = split_words(part["text"], ALNUM)
                    found = block.value.find(words.hashes, words.first)
                    doc = np.searchsorted(words.first, found[:, 2], side="right") - 1
                    edges = np.searchsorted(doc, np.arange(part.num_rows + 1))
                    values = pa.StructArray.from_arrays(
                        [pa.array(block.value.names[found[:, 0]], pa.string()), pa.array(found[:, 1], pa.int32()),
                         pa.array(found[:, 2] - words.first[doc], pa.int32()), pa.array(found[:, 3], pa.int32())],
                        fields=list(MATCH_TYPE.value_type),
                    )
                    yield pa.RecordBatch.from_arrays(
                        [part["row"], part["doc_id"], pa.array(words.counts), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values)],
                        names=["row", "doc_id", "n_words", "matches"],
                    )

        return docs.mapInArrow(run, f"row long, doc_id long, n_words long, matches {MATCHES}")

    found = [search(block) for block in blocks]
    if len(found) == 1:
        return found[0].drop("row")
    return reduce(DataFrame.union, found).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    ).drop("row")


def contamination(found: DataFrame, share: int = 20) -> DataFrame:
    """Judge the result of :func:`find_passages`, document by document.

    A document is contaminated when matches cover at least one word in ``share``. Returns
    ``doc_id, n_words, n_hit, n_items, items_sha256`` (of the sorted item ids, comma-joined)
    and ``contaminated``.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for matches in batch["matches"].to_pylist():
                end = hit = 0
                for m in sorted(matches, key=lambda m: m["doc_word"]):
                    stop = m["doc_word"] + m["n_words"]
                    hit += max(0, stop - max(end, m["doc_word"]))
                    end = max(end, stop)
                items = {m["item_id"] for m in matches}
                named = ",".join(sorted(items - {None}))
                rows.append((hit, len(items), hashlib.sha256(named.encode()).hexdigest()))
            hit, n_items, digest = zip(*rows, strict=True) if rows else ((), (), ())
            hit = np.array(hit, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(hit), pa.array(n_items, pa.int64()), pa.array(digest, pa.string()),
                 pa.array((hit > 0) & (share * hit >= batch["n_words"].to_numpy()))],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
            )

    return found.mapInArrow(
        run, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    )
