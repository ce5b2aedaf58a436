"""Jaccard similarity join of texts on word shingles, through parity sketches.

Each text becomes its set of distinct word shingles. Two sets link when
``100 * |A and B| >= similarity * |A or B|``.

A set's sketch has ``k`` words of 64 bits. Every shingle belongs to one word and
flips a random half of its bits (XOR), so each element of the symmetric difference
changes one word at most: the number of unequal words is a lower bound of that
difference. The similarity limits the difference of a linked pair to ``d`` elements.
With more than ``d`` words, some word must be equal in both sketches (pigeonhole),
so an equality join on (word number, word) finds every linked pair.

``d`` grows with the sets, so ``k`` follows the size band (sizes 2^i to 2^(i+1));
sets a little above a band also join with it. A word without shingles says nothing
and is not joined on. A set with so many empty words that the guarantee could fail
also emits the shingles of its prefix (in hash order), which two such sets must
share. No linked pair is lost, whatever the sizes.

Groups that share a word are not joined with the texts pair by pair:

1. Equal sets count as one node; copies cost one row per task.
2. Within a group, dense parity sketches of the whole sets leave the pairs that may link. Of these
   pairs, only as many leave the task as hold the same nodes together (a spanning forest).
3. Nodes that hang together are dealt to tasks in blocks, with their sets. There each pair is
   compared once, by dense sketches and then exactly. A task returns the number of links of each
   node and a spanning forest of the links, never a row for each pair.

Defined cases: null or wordless texts have an empty set and link with nothing, a text
shorter than a shingle is one shingle, repeated rows link, and rows with a null id take
part but are nobody's representative while another id is in the group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.bitmap import bitmap_of, may_hold
from relkit.llm.components import connected_components
from relkit.llm.textwords import mix, shingles, slices, split_words
from relkit.sources.snapshots import SnapshotStore

#: Sketch words per possible difference; more words, fewer sets without the guarantee.
SLACK = 1.1
#: Bytes of (word, node) entries that one group of the join holds, about.
GROUP_BYTES = 24_000_000
#: Rows of a block when the members of one group are compared with each other.
BLOCK = 1024
#: Shingles of the sets on either side of a block of exact comparisons, about.
SIDE_SHINGLES = 1_000_000
#: Pairs that are compared at a time.
PAIRS = 1 << 15
#: Bytes of the bit sets that a block's exact comparisons may use; without them they take longer.
BITS_BYTES = 100_000_000


def shingle_sets(batch: pa.RecordBatch, size: int):
    """Per row of the batch: its sorted distinct shingle hashes."""
    hashes, first = shingles(split_words(batch["text"]), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def node_of(items: np.ndarray) -> int:
    """A 63-bit name of a set; equal sets have equal names. The empty set is -1."""
    if not len(items):
        return -1
    total = np.uint64(len(items)) + np.add.reduce(mix(items ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)
    return int(mix(np.array([total]))[0] >> np.uint64(1))


def sketch_keys(items: np.ndarray, similarity: int) -> np.ndarray:
    """The join keys of a set: its nonempty sketch words per size band, and its prefix if need be."""
    n, p = len(items), similarity
    band = n.bit_length() - 1
    out = []
    for j in range(band, max(band - 2, -1), -1):
        top = (2 << j) - 1  # the largest size that belongs to this band
        if top * 100 < n * p:
            continue
        largest = n * 100 // p if j == band else top
        difference = (100 - p) * (n + largest) // (100 + p)
        k = int(SLACK * (100 - p) * (top + top * 100 // p) / (100 + p)) + 1
        part = ((items >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(k)))
        words = np.bitwise_xor.reduceat(mix(items), starts)
        salt = np.uint64(j * 2 + 1) << np.uint64(40)
        out.append(mix(words ^ mix(part[starts] + salt)))
        if k - len(starts) >= k - difference:
            prefix = items[: n - (n * p + 99) // 100 + 1]
            out.append(mix(prefix + (salt << np.uint64(1))))
    return np.concatenate(out)


def dense_sketch(items: np.ndarray) -> bytes:
    """One bit per parity of the shingles that fall on it; 2 to 4 bits per element, a power of two."""
    bits = max(64, 4 << (len(items).bit_length() - 1))
    at = (mix(items ^ np.uint64(0x51)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=bits) & 1, bitorder="little").tobytes()


def _sets(size: int):
    """(id, n_shingles, node, dense sketch) of each text."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part, size)
                node = pa.array([node_of(s) for s in sets], pa.int64(), mask=np.array([not len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), node,
                     pa.array([dense_sketch(s) if len(s) else None for s in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "node", "dense"],
                )

    return run


def _keyed(size: int, similarity: int, groups: int):
    """Sketch keys of all sets, packed as (key, node) entries per group of keys."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                named = {node_of(s): s for s in shingle_sets(part, size) if len(s)}
                keys = [sketch_keys(s, similarity) for s in named.values()]
                if not keys:
                    continue
                entries = np.empty((sum(map(len, keys)), 2), np.uint64)
                entries[:, 0] = np.concatenate(keys)
                entries[:, 1] = np.repeat(np.array([*named], np.uint64), [len(k) for k in keys])
                group = ((entries[:, 0] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                entries, group = entries[order], group[order]
                starts = np.flatnonzero(np.diff(group, prepend=-1))
                ends = [*starts[1:], len(group)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[starts]), pa.array([entries[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["part", "entries"],
                )

    return run


def _members(table: pa.Table) -> pa.Table:
    """Nodes that share a key, once for each distinct set of nodes."""
    entries = np.frombuffer(b"".join(table["entries"].to_pylist()), np.uint64).reshape(-1, 2)
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
    new = np.any(np.diff(entries, axis=0, prepend=~entries[:1]) != 0, axis=1)
    entries = entries[new]
    starts = np.flatnonzero(np.diff(entries[:, 0], prepend=~entries[:1, 0]))
    sizes = np.diff(starts, append=len(entries))
    names = mix(np.add.reduceat(mix(entries[:, 1]), starts) + sizes.astype(np.uint64))
    shared = np.flatnonzero(sizes > 1)
    shared = shared[np.unique(names[shared], return_index=True)[1]]
    sizes = sizes[shared]
    at = np.repeat(starts[shared] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return pa.table({
        "members": np.repeat(names[shared] >> np.uint64(1), sizes).astype(np.int64),
        "node": entries[at, 1].astype(np.int64),
    })


def _wanted_sets(size: int, bitmap):
    """(node, items) of the sets whose node the bitmap holds."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                named = {node_of(s): s for s in shingle_sets(part, size) if len(s)}
                wanted = may_hold(bitmap.value, np.array([*named], np.int64))
                rows = [(node, s.tobytes()) for (node, s), w in zip(named.items(), wanted, strict=True) if w]
                node, items = zip(*rows, strict=True) if rows else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(items, pa.binary())], names=["node", "items"])

    return run


def near_pairs(n: np.ndarray, dense: list[bytes], similarity: int, side: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets whose sizes ``n`` and dense sketches allow a link; with ``side``, those between sides only."""
    sketches = [np.frombuffer(x, np.uint8) for x in dense]
    length = np.array([len(x) for x in sketches])
    for bits in np.unique(length):
        # sketches of twice the length fold onto the shorter ones
        own, other = np.flatnonzero(length == bits), np.flatnonzero((length == bits) | (length == 2 * bits))
        fold = np.stack([sketches[i] if length[i] == bits else sketches[i][:bits] ^ sketches[i][bits:] for i in other]).view(np.uint64)
        mine = np.stack([sketches[i] for i in own]).view(np.uint64)
        for a in range(0, len(own), BLOCK):
            for b in range(0, len(other), BLOCK):
                i, j = own[a : a + BLOCK, None], other[None, b : b + BLOCK]
                low, high = np.minimum(n[i], n[j]), np.maximum(n[i], n[j])
                use = (100 * low >= similarity * high) & ((i < j) | (length[j] > bits))
                if side is not None:
                    use &= side[i] != side[j]
                r, c = np.nonzero(use)
                for s in range(0, len(r), PAIRS):
                    x, y = a + r[s : s + PAIRS], b + c[s : s + PAIRS]
                    apart = np.bitwise_count(mine[x] ^ fold[y]).sum(axis=1, dtype=np.int64)
                    near = (100 + similarity) * apart <= (100 - similarity) * (n[own[x]] + n[other[y]])
                    yield own[x[near]], other[y[near]]


def spanning_forest(links: Iterable[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of the links between ``size`` nodes, at most ``size - 1`` that connect the same nodes."""
    label = np.arange(size)
    for x, y in links:
        while True:
            a, b = label[x], label[y]
            differ = a != b
            if not differ.any():
                break
            x, y, a, b = x[differ], y[differ], a[differ], b[differ]
            high, one = np.unique(np.maximum(a, b), return_index=True)
            yield x[one], y[one]
            parent = np.arange(size)
            parent[high] = np.minimum(a, b)[one]
            while np.any(parent[parent] != parent):
                parent = parent[parent]
            label = parent[label]


def _candidates(similarity: int):
    """Pairs of one group that connect all nodes whose dense sketches allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        node = table["node"].to_numpy()
        pairs = near_pairs(table["n"].to_numpy(), table["dense"].to_pylist(), similarity)
        for x, y in spanning_forest(pairs, len(node)):
            yield pa.RecordBatch.from_arrays([pa.array(node[x]), pa.array(node[y])], names=["a", "b"])

    return run


class Overlaps:
    """Sizes of the intersections of any pairs of some sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        items, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.cumsum(times > 1) - 1  # items of a single set are in no intersection
        words = int(number[-1]) // 64 + 1
        self.bits = None
        if len(sets) * words * 8 <= BITS_BYTES:
            row, shared = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), times[place] > 1
            row, at = row[shared], number[place[shared]]
            self.bits = np.zeros((len(sets), words), np.uint64)
            np.bitwise_or.at(self.bits, (row, at >> 6), np.uint64(1) << (at & 63).astype(np.uint64))

    def of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.array([len(np.intersect1d(self.sets[i], self.sets[j], True)) for i, j in zip(x.tolist(), y.tolist(), strict=True)], np.int64)
        step = max(1, (1 << 20) // self.bits.shape[1])
        parts = [np.bitwise_count(self.bits[x[a : a + step]] & self.bits[y[a : a + step]]).sum(axis=1, dtype=np.int64) for a in range(0, len(x), step)]
        return np.concatenate([np.empty(0, np.int64), *parts])


def _linked(similarity: int):
    """Compare the sets of each block: links per node, and pairs that connect all linked nodes."""

    def compared(block: pa.Table) -> Iterator[pa.Table]:
        node, copies, side = (block[c].to_numpy() for c in ("node", "copies", "side"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["items"]]
        n, overlaps, linked = np.array([len(s) for s in sets]), Overlaps(sets), np.zeros(len(sets), np.int64)

        def links():
            for x, y in near_pairs(n, [dense_sketch(s) for s in sets], similarity, side if block["cross"][0].as_py() else None):
                both = overlaps.of(x, y)
                use = 100 * both >= similarity * (n[x] + n[y] - both)
                x, y = x[use], y[use]
                np.add.at(linked, x, copies[y])
                np.add.at(linked, y, copies[x])
                yield x, y

        for x, y in spanning_forest(links(), len(sets)):
            yield pa.table({"node": node[x], "other": node[y], "linked": np.zeros(len(x), np.int64)})
        some = linked > 0
        yield pa.table({"node": node[some], "other": pa.nulls(int(some.sum()), pa.int64()), "linked": linked[some]})

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("block", "ascending")])
        component, block = table["component"].to_numpy(), table["block"].to_numpy()
        cuts = np.flatnonzero((np.diff(component, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0)).tolist()
        return pa.concat_tables([x for a, b in zip(cuts, [*cuts[1:], len(table)], strict=True) for x in compared(table.slice(a, b - a))])

    return run


def _links(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, size: int, similarity: int) -> DataFrame:
    """``node, other, linked``: links that connect the same nodes as all do, and per node a number of linked rows.

    ``pairs(a, b)`` connect all nodes that may link, and ``nodes`` has their sizes ``n`` and
    ``copies``. The nodes of a component are split into sides of about ``SIDE_SHINGLES`` shingles, and each
    pair of sides is a block. The texts are read again for the sets, so that no other set is ever moved.
    """
    labels = connected_components(pairs).join(nodes, "node")
    sides = labels.groupBy("component").agg(F.sum("n").alias("all")).select(
        "component", "all", F.floor(F.col("all") / SIDE_SHINGLES + 1).alias("sides")
    )
    parts = int((sides.agg(F.sum(F.col("all") * F.col("sides"))).first()[0] or 0) / SIDE_SHINGLES) + 1
    placed = labels.join(sides, "component").select("component", "node", "copies", "sides", F.pmod("node", "sides").alias("side"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
    block = F.least("side", "with") * F.col("sides") + F.greatest("side", "with")
    placed = placed.select(F.pmod(F.xxhash64("component", block), F.lit(parts)).alias("part"), "component", block.alias("block"), (F.col("side") != F.col("with")).alias("cross"), "side", "node", "copies")
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(labels.select("node")))
    sets = docs.mapInArrow(_wanted_sets(size, bitmap), "node long, items binary").groupBy("node").agg(F.first("items").alias("items"))
    return placed.join(sets, "node").groupBy("part").applyInArrow(_linked(similarity), "node long, other long, linked long")


def near_duplicate_groups(
    docs: DataFrame, size: int = 5, similarity: int = 75, out_dir: str | None = None
) -> DataFrame:
    """Group texts that are linked by shingle similarity, directly or through others.

    ``docs`` has ``doc_id`` (a number) and ``text``. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``n_links`` (the other rows that the text itself is similar enough to, copies included).
    Intermediate tables go to ``out_dir``, or to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    store = SnapshotStore(spark, "near_duplicates", out_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = store.write(docs.mapInArrow(_sets(size), "doc_id long, n_shingles long, node long, dense binary"), "sets")
    sketches = named.dropna(subset=["node"]).groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("dense").alias("dense"))
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    groups = int(total * 16 * 0.6 / GROUP_BYTES) + 1
    keyed = docs.mapInArrow(_keyed(size, similarity, groups), "part int, entries binary")
    members = store.write(
        keyed.groupBy("part").applyInArrow(_members, "members long, node long"), "members"
    )

    candidates = members.join(sketches, "node").groupBy("members").applyInArrow(_candidates(similarity), "a long, b long")
    pairs = store.write(candidates.distinct(), "pairs")
    store.drop("members")
    nodes = named.dropna(subset=["node"]).groupBy("node").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("copies"), F.first("n_shingles").alias("n")
    )
    links = store.write(_links(docs, pairs, nodes.select("node", "n", "copies"), size, similarity), "links")
    store.drop("pairs")
    labels = connected_components(links.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    joined = nodes.join(labels, "node")
    heads = joined.groupBy("component").agg(F.min("smallest").alias("head"))
    degree = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    placed = (
        nodes.join(labels, "node", "left").join(heads, "component", "left").join(degree, "node", "left")
        .select("node", F.coalesce("head", "smallest").alias("component_id"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    )
    return named.join(placed, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
