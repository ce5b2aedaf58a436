"""Long byte strings that occur more than once in a corpus, and their removal.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere else,
in the same document or another. The corpus's suffixes need to be sorted for that only
where such strings can be, and only to the depth that decides:

1. *Anchors.* Of the short hashes within each ``length``-byte window, the smallest marks
   the window's anchor. Equal windows have equal anchors at equal distance, so only windows
   with a shared anchor can be equal. A count over the anchors (one in some 180 bytes)
   leaves the places worth comparing.
2. *Column-wise construction.* The text around each occurrence of a shared anchor is one
   short document, aligned at the anchor. The Burrows-Wheeler order of this collection is
   built from its last column to its first: each round inserts one symbol per document,
   re-sorts the order by it (stable, so one pass), and updates the common prefixes of
   neighbours. In the round of a window's first byte, a common prefix of ``length`` with a
   neighbour proves that it repeats.
3. Windows found become spans of their documents, whose other bytes are kept.

Tasks pass their tables on through Spark's shuffle and Parquet files. Copies within a slice
of texts are folded into one row, and results are kept per distinct text.

Defined cases: null counts as empty, texts shorter than ``length`` stay whole, copies of a
longer text are removed whole, and rows with null or repeated ids get their own result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.bitmap import bitmap_of, may_hold
from relkit.llm.textwords import mix, powers, slices, text_bytes
from relkit.sources.snapshots import SnapshotStore

#: Bytes of an anchor.
ANCHOR = 32
#: Bytes of surroundings whose order one group of tasks builds, about.
GROUP_BYTES = 16_000_000
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_inverses = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    global _inverses
    if len(_inverses) < n:
        steps = np.full(max(n, 2 * len(_inverses)), _INVERSE, np.uint64)
        steps[0] = 1
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _inverses[:n]


class Hashes:
    """Hashes of any byte ranges of a slice, from one pass over it."""

    def __init__(self, data: np.ndarray):
        values = (data.astype(np.uint64) + np.uint64(1)) * powers(len(data))
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self.scale = _inverse_powers(len(data) + 1)

    def of(self, start, end) -> np.ndarray:
        length = (end - start) if np.ndim(start) else np.uint64(end - start)
        return mix((self.total[end] - self.total[start]) * self.scale[start] + np.asarray(length).astype(np.uint64)) >> np.uint64(1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """The windows of a slice, in runs with the same anchor.

    Returns the slice's hashes and, per run, its text, first byte, end byte, the anchor's
    distance from the first byte, and the anchor's hash.
    """
    hashes = Hashes(data)
    none = np.empty(0, np.int64)
    if len(data) < length:
        return hashes, none, none, none, none, none
    at = np.arange(len(data) - ANCHOR + 1)
    short = mix((hashes.total[ANCHOR:] - hashes.total[:-ANCHOR]) * hashes.scale[: len(at)])
    # the leading hash bits decide, then the last position; 31 bits hold any position
    ordered = (short >> np.uint64(33) << np.uint64(31)) | (np.uint64((1 << 31) - 1) - at.astype(np.uint64))
    best = sliding_minimum(ordered, length - ANCHOR + 1)
    anchor = (1 << 31) - 1 - (best & np.uint64((1 << 31) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= offsets[text + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(text) != 0)
    starts = np.flatnonzero(new & whole)
    # a run ends where the next one starts or where windows would leave the text
    stops = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
    anchor = anchor[starts]
    return hashes, text[starts], starts, stops + length, anchor - starts, (short[anchor] >> np.uint64(1)).astype(np.int64)


def repeated_windows(data, start, size, anchor, group, length: int) -> np.ndarray:
    """For each short document, which of its windows also occur in another of its group.

    ``data[start : start + size]`` is the document and ``anchor`` the distance of its anchor.
    Column 0 of the result is the window at the document's first byte.
    """
    order = np.argsort(group, kind="stable")
    common = np.zeros(len(order) + 1, np.int64)
    found = np.zeros((len(order), max(1, int((size - length).max(initial=0)) + 1)), bool)
    for column in range(int((size - anchor).max()) - 1, -int(anchor.max()) - 1, -1):
        at = column + anchor
        inside = (at >= 0) & (at < size)
        symbol = np.where(inside, data[np.where(inside, start + at, 0)], 256)
        key = (group * 257 + symbol)[order]
        sort = np.argsort(key, kind="stable")
        order, key = order[sort], key[sort]
        grown = np.zeros_like(common)
        same = np.flatnonzero((key[1:] == key[:-1]) & inside[order[1:]]) + 1
        if len(same):
            # neighbours with the same symbol share it and what all between them shared before
            between = np.stack([sort[same - 1] + 1, sort[same] + 1], axis=1).ravel()
            grown[same] = np.minimum.reduceat(common, between)[::2] + 1
        common = grown
        hit = order[(common[:-1] >= length) | (common[1:] >= length)]
        found[hit, at[hit]] = True
    return found


def _repeats(length: int):
    def run(table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["bytes"].combine_chunks())
        size = np.diff(offsets)
        group = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1]
        found = repeated_windows(data, offsets[:-1], size, table["shift"].to_numpy().astype(np.int64), group, length)
        many = table["copies"].to_numpy() > 1
        found[many] |= np.arange(found.shape[1]) <= (size[many] - length)[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1 + length
        return pa.table({"segment": table["segment"].to_numpy()[row], "begin": begin.astype(np.int32), "end": end.astype(np.int32)})

    return run


def _anchor_counts(length: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                anchors, n = np.unique(segments(*text_bytes(part["text"]), length)[5], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(n)], names=["anchor", "n"])

    return run


def _surroundings(length: int, bitmap):
    """Per distinct segment of a slice with a shared anchor: its bytes, copies and places."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                hashes, text, start, end, shift, anchor = segments(data, offsets, length)
                use = may_hold(bitmap.value, anchor)
                text, start, end, shift, anchor = (x[use] for x in (text, start, end, shift, anchor))
                names = (mix(hashes.of(start, end) ^ mix(anchor.astype(np.uint64) + shift.astype(np.uint64))) >> np.uint64(1)).astype(np.int64)
                keys = hashes.of(offsets[:-1], offsets[1:]).astype(np.int64)[text]
                order = np.argsort(names, kind="stable")
                first = np.flatnonzero(np.diff(names[order], prepend=-1))
                copies = np.diff(first, append=len(order))
                places = pa.StructArray.from_arrays([pa.array(keys[order]), pa.array((start - offsets[text])[order])], names=["text", "at"])
                one = order[first]
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[one]), pa.array(names[one]), pa.array(shift[one], pa.int32()), pa.array(copies),
                     pa.array([raw[a:b] for a, b in zip(start[one], end[one], strict=True)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), places)],
                    names=["anchor", "segment", "shift", "copies", "bytes", "places"],
                )

    return run


def _split_affected(bitmap):
    """Results of untouched texts, and the bytes of those that may lose some."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                keys = Hashes(data).of(offsets[:-1], offsets[1:]).astype(np.int64)
                touched = may_hold(bitmap.value, keys)
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(keys, mask=~touched), pa.array(np.diff(offsets)),
                     pa.array([None if t else hashlib.sha256(x).hexdigest() for x, t in zip(texts, touched, strict=True)], pa.string()),
                     pa.array([x if t else None for x, t in zip(texts, touched, strict=True)], pa.binary())],
                    names=["doc_id", "key", "n_bytes", "kept_sha256", "bytes"],
                )

    return run


def _remove(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(batch["bytes"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            removed = []
            for span in sorted(spans or [], key=lambda s: s["begin"]):
                if removed and span["begin"] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], span["end"])
                else:
                    removed.append(span)
            edges = [0, *(x for s in removed for x in (s["begin"], s["end"])), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append({"kept_sha256": hashlib.sha256(kept).hexdigest(), "removed": removed})
        out = pa.RecordBatch.from_pylist(rows, schema=pa.schema([("kept_sha256", pa.string()), ("removed", REMOVED)]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], *out.columns], names=["doc_id", "n_bytes", "kept_sha256", "removed"])


REMOVED = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def remove_repeats(docs: DataFrame, length: int = 400, out_dir: str | None = None) -> DataFrame:
    """Find and cut the repeated strings of ``docs(doc_id, text)``, on UTF-8 bytes.

    Returns per row ``doc_id``, ``n_bytes``, ``kept_sha256`` (of the remaining bytes) and
    ``removed``: the maximal removed byte spans in order.
    """
    context = docs.sparkSession.sparkContext
    store = SnapshotStore(docs.sparkSession, "repeated_text", out_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    counts = docs.mapInArrow(_anchor_counts(length), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    shared = bitmap_of(counts.where("n > 1").select("anchor"))
    around = store.write(
        docs.mapInArrow(
            _surroundings(length, context.broadcast(shared)),
            "anchor long, segment long, shift int, copies long, bytes binary, places array<struct<text:long,at:long>>",
        ),
        "surroundings",
    )
    size = around.agg(F.sum(F.length("bytes"))).first()[0] or 0
    found = (
        around.select(F.pmod("anchor", F.lit(int(size / GROUP_BYTES) + 1)).alias("part"), "anchor", "segment", "shift", "copies", "bytes")
        .groupBy("part").applyInArrow(_repeats(length), "segment long, begin int, end int").distinct()
    )
    places = around.select("segment", F.explode("places").alias("place")).select("segment", "place.*").distinct()
    spans = store.write(
        places.join(found, "segment").select("text", (F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end")).alias("end"))
        .groupBy(F.col("text").alias("key")).agg(F.collect_list(F.struct("begin", "end")).alias("spans")),
        "spans",
    )
    split = docs.mapInArrow(
        _split_affected(context.broadcast(bitmap_of(spans.select("key")))),
        "doc_id long, key long, n_bytes long, kept_sha256 string, bytes binary",
    )
    split = store.write(split, "split")
    whole = split.where("key is null").select("doc_id", "n_bytes", "kept_sha256", F.expr("cast(array() as array<struct<begin:long,end:long>>)").alias("removed"))
    cut = split.where("key is not null").join(spans, "key", "left").select("doc_id", "n_bytes", "bytes", "spans")
    return whole.union(cut.mapInArrow(_remove, "doc_id long, n_bytes long, kept_sha256 string, removed array<struct<begin:long,end:long>>"))
