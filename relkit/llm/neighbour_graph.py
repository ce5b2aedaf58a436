"""Approximate nearest neighbours by inner product, through neighbour graphs.

1. *Parts.* Vectors are dealt evenly to parts by their name, a hash. A part's task holds all of its vectors.
2. *Graph.* Each vector is linked with its nearest ones of the part, in both directions. Every sixteenth
   vector is a start, and each vector is also linked from the starts nearest to it, so a search can reach it.
3. *Greedy search.* Each query goes to every part. There it begins at the nearest starts and visits the
   links of the best vectors found so far, until all of these have been visited.
4. The best ``BEAM`` vectors that a query found in all parts are scored again, in double precision.

So a vector is sent once to be linked, and only queries are sent to several parts. The number of parts grows with the
square root of the table until they hold ``PART`` vectors, and in proportion to it from then on. Equal vectors are one
node of the graph, however many rows share them. Every row is in the graph; what is
approximate is which vectors a search comes upon.

Defined cases: rows with a null id take no part, nor do vectors that are null, zero, or of
another length than most, or that hold null or non-finite numbers. Repeated rows count once. With fewer
candidates than asked for, all are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.sources.snapshots import SnapshotStore

#: Nearest vectors that each vector is linked with.
NEIGHBOURS = 20
#: Vectors that name the same neighbour and that it is linked with in turn, at most.
REVERSE = 60
#: One vector in so many is a start, and so many starts lead to each vector.
START, LEADS = 16, 2
#: Vectors of a part at most, about.
PART = 50_000
#: Vectors that a search keeps, and those that it returns from one part.
BEAM, FOUND = 80, 40
#: Parts that share the work for queries with equal vectors.
SALTS = 8

#: A neighbour: its name, its inner product, and whether it is new since the last round.
NEAR = np.dtype([("node", "<i8"), ("score", "<f4"), ("new", "?")])
GRAPH = "part int, node long, vector binary, near binary"
FOUNDS = "query long, near array<struct<score:float,node:long>>"


def pack(node, score=0.0, new=True) -> np.ndarray:
    out = np.empty(len(node), NEAR)
    out["node"], out["score"], out["new"] = node, score, new
    return out


def unpack(column) -> tuple[np.ndarray, np.ndarray]:
    """All neighbours of a column, and the row of each."""
    raw = [b"" if x is None else x for x in column.to_pylist()]
    entries = np.frombuffer(b"".join(raw), NEAR)
    return entries, np.repeat(np.arange(len(raw)), [len(x) // NEAR.itemsize for x in raw])


def vectors(column) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.float16) for x in column.to_pylist()]).astype(np.float32)


def batch_of(schema: str, *columns) -> pa.Table:
    """An Arrow table with the columns of a Spark schema such as ``"part int, node long"``."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def best_of(owner: np.ndarray, entries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best distinct neighbours of each owner. One that was there before is not new."""
    order = np.lexsort((entries["new"], entries["node"], owner))
    owner, entries = owner[order], entries[order]
    first = np.ones(len(owner), bool)
    first[1:] = (np.diff(owner) != 0) | (np.diff(entries["node"]) != 0)
    owner, entries = owner[first], entries[first]
    order = np.lexsort((entries["node"], -entries["score"], owner))
    owner, entries = owner[order], entries[order]
    use = _rank(owner) < most
    return owner[use], entries[use]


def _rank(keys: np.ndarray) -> np.ndarray:
    """The number of earlier entries with the same key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] - 1))
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))
    return out


def named_back(parts: int):
    """Each node's row, and one row for each of its neighbours that gives the neighbour its name.

    So the number of rows follows the links alone, not how the graph is dealt to batches.
    """

    def run(batches):
        for batch in batches:
            yield batch
            entries, row = unpack(batch["near"])
            order = np.lexsort((entries["score"] * -1, entries["node"]))
            target, back = entries["node"][order], pack(batch["node"].to_numpy()[row], 0, entries["new"])[order]
            use = _rank(target) < REVERSE
            target, back = target[use], back[use]
            near = pa.FixedSizeBinaryArray.from_buffers(pa.binary(NEAR.itemsize), len(back), [None, pa.py_buffer(back.tobytes())])
            yield from batch_of(GRAPH, target % parts, target, pa.nulls(len(target), pa.binary()), near.cast(pa.binary())).to_batches()

    return run


def nearest_of(x: np.ndarray, among: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of ``x``, the places and inner products of the ``most`` nearest of ``among``."""
    places, scores = [], []
    for a in range(0, len(x), 512):
        product = x[a : a + 512] @ among.T
        at = np.argpartition(product, -most, axis=1)[:, -most:] if most < len(among) else np.tile(np.arange(len(among)), (len(product), 1))
        places.append(at)
        scores.append(np.take_along_axis(product, at, axis=1))
    return np.concatenate(places), np.concatenate(scores)


class PartGraph:
    """The vectors of one part with the links between them."""

    def __init__(self, table: pa.Table):
        self.name, self.x = table["node"].to_numpy(), vectors(table["vector"])
        n = len(self.x)
        near, scores = nearest_of(self.x, self.x, min(NEIGHBOURS + 1, n))
        own = [pack(i, s).tobytes() for i, s in zip(near, scores, strict=True)]
        links = pa.Table.from_batches(named_back(1)(batch_of(GRAPH, np.zeros(n, np.int32), np.arange(n), pa.nulls(n, pa.binary()), own).to_batches()))
        entries, row = unpack(links["near"])
        self.starts = np.arange(0, n, START)
        leads, _ = nearest_of(self.x, self.x[self.starts], min(LEADS, len(self.starts)))
        source = np.concatenate([links["node"].to_numpy()[row], self.starts[leads.ravel()]])
        target = np.concatenate([entries["node"], np.repeat(np.arange(n), leads.shape[1])])
        source, self.target = np.divmod(np.unique(source * n + target), n)
        self.first = np.searchsorted(source, np.arange(n + 1))

    def search(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best vectors that a greedy search finds for each query: the query's place, and the neighbour."""
        at, scores = nearest_of(q, self.x[self.starts], min(BEAM, len(self.starts)))
        owner, found = best_of(np.repeat(np.arange(len(q)), at.shape[1]), pack(self.starts[at.ravel()], scores.ravel()), BEAM)
        seen = np.zeros((len(q), len(self.x)), bool)
        seen[:, self.starts] = True
        while found["new"].any():
            query, node = owner[found["new"]], found["node"][found["new"]]
            found["new"] = False
            n = self.first[node + 1] - self.first[node]
            link = np.arange(n.sum()) + np.repeat(self.first[node] - np.cumsum(n) + n, n)
            query, node = np.repeat(query, n), self.target[link]
            linked = np.zeros_like(seen)
            linked[query, node] = True
            query, node = np.nonzero(linked & ~seen)
            seen |= linked
            scores = [np.einsum("ij,ij->i", self.x[node[a : a + 65536]], q[query[a : a + 65536]]) for a in range(0, len(node), 65536)]
            scores = np.concatenate([np.empty(0, np.float32), *scores])
            # the last one of a query is its worst, which a new one has to beat once there are enough
            last = np.searchsorted(owner, np.arange(len(q)), side="right") - 1
            better = scores > np.where(np.bincount(owner, minlength=len(q)) < BEAM, -np.inf, found["score"][last])[query]
            new = pack(node[better], scores[better])
            owner, found = best_of(np.concatenate([owner, query[better]]), np.concatenate([found, new]), BEAM)
        return owner, found


def _searched(batches):
    """What each query finds in each part. A part's vectors come first, then the queries."""
    part, held, graph = None, [], None
    for batch in batches:
        kind = batch["part"].to_numpy().astype(np.int64) * 2 + batch["asks"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(kind)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(kind)], strict=True):
            if a == b:
                continue
            if kind[a] // 2 != part:
                part, held, graph = kind[a] // 2, [], None
            if not kind[a] % 2:
                held.append(batch.slice(a, b - a))
                continue
            if not held:
                continue
            graph = graph or PartGraph(pa.Table.from_batches(held))
            for at in range(a, b, 128):
                asked = batch.slice(at, min(128, b - at))
                owner, found = graph.search(vectors(asked["vector"]))
                use = _rank(owner) < FOUND
                owner, found = owner[use], found[use]
                near = pa.StructArray.from_arrays([pa.array(found["score"].copy()), pa.array(graph.name[found["node"]])], names=["score", "node"])
                ends = np.searchsorted(owner, np.arange(len(asked) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([asked["node"], pa.ListArray.from_arrays(pa.array(ends), near)], names=["query", "near"])


def dealt(nodes: DataFrame, queries: DataFrame, parts: int) -> DataFrame:
    """Each vector of ``nodes(node, vector)`` in its own part, and those in ``queries(node)`` in every part, to ask."""
    part = F.pmod("node", F.lit(parts)).cast("int").alias("part")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    asked = nodes.join(queries, "node", "left_semi").select(every, F.lit(True).alias("asks"), "node", "vector")
    return nodes.select(part, F.lit(False).alias("asks"), "node", "vector").union(asked)


def search_parts(nodes: DataFrame, queries: DataFrame, parts: int) -> DataFrame:
    """Search the graphs of all parts of ``nodes(node, vector)``: ``query``, ``node`` of the best ``BEAM`` nodes found."""
    rows = dealt(nodes, queries, parts).repartitionByRange(parts, "part").sortWithinPartitions("part", "asks", "node")
    found = rows.mapInArrow(_searched, FOUNDS)
    best = F.slice(F.sort_array(F.flatten(F.collect_list("near")), asc=False), 1, BEAM)
    return found.groupBy("query").agg(best.alias("near")).select("query", F.explode("near.node").alias("node"))


def _halves(batches):
    """Names and vectors in half precision."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = batch["values"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array([v.tobytes() for v in x], pa.binary())], names=["node", "vector"])


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", out_dir: str | None = None
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product found for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product; ties go to the
    smaller id. A query is no candidate of its own. Intermediate tables go to ``out_dir``, or to the
    shared checkpoint folder, and are dropped but for the last ones.
    """
    store = SnapshotStore(table.sparkSession, "neighbour_graph", out_dir)
    values = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), values.alias("values"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = "id is not null and forall(values, x -> x is not null and abs(x) < double('infinity')) and exists(values, x -> x != 0)"
    rows = rows.where(usable)
    length = rows.groupBy(F.size("values").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = length["length"] if length else 0
    name = F.shiftrightunsigned(F.xxhash64("values"), 1)
    rows = store.write(rows.where(F.size("values") == length).withColumn("node", name).distinct(), "rows")
    nodes = store.write(rows.groupBy("node").agg(F.first("values").alias("values")), "nodes")
    n = nodes.count()
    if not n:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    parts = max(int((n / 1000) ** 0.5), n // PART) + 1
    top = nodes.agg(F.max(F.array_max(F.transform("values", F.abs)))).first()[0]
    halves = nodes.select("node", F.transform("values", lambda x: x / F.lit(top)).alias("values")).mapInArrow(_halves, "node long, vector binary")
    found = search_parts(store.write(halves, "halves"), rows.where("asks").select("node").distinct(), parts)

    ours = nodes.select(F.col("node").alias("query"), F.col("values").alias("wanted"))
    product = F.expr("aggregate(zip_with(wanted, values, (a, b) -> a * b), 0D, (s, x) -> s + x)")
    pairs = found.join(ours, "query").join(nodes, "node").select("query", "node", product.alias("score"))
    # of equal vectors only the smallest ids can be among the nearest; salted, as very many rows may share one
    salted = rows.select("node", "id").withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["node", "salt"], ["node"]):
        salted = salted.withColumn("at", F.row_number().over(Window.partitionBy(*keys).orderBy("id"))).where(F.col("at") <= k + 1)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    answers = pairs.join(salted.select("node", "id"), "node").withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
    answers = answers.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("at", "id", "score"))).alias("found"))
    answers = answers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    asking = rows.where("asks").select(F.col("node").alias("query"), F.col("id").alias("query_id"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"))
    others = F.slice(F.filter("found", lambda x: x.id != F.col("query_id")), 1, k)
    return asking.join(answers, ["query", "salt"]).select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("vec_id"), F.col("x.score").alias("score")
    )
