"""Neighbour search against all inner products, on vectors that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from relkit.llm.neighbour_graph import GRAPH, batch_of, dealt, named_back, nearest_neighbours, pack

SCHEMA = "vec_id long, embedding array<float>, rank int, node string"


def every_product(rows, k):
    """Each query's candidates by descending inner product, then id."""
    usable = sorted({(i, tuple(v)) for i, v, *_ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 8})
    ids, x = np.array([i for i, _ in usable]), np.array([v for _, v in usable], np.float32).astype(float)
    out = {}
    for i, v in zip(ids.tolist(), x):
        if i % 5 == 0:
            scores = x @ v
            order = [j for j in np.lexsort((ids, -scores.round(9))) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), round(float(scores[j]), 6)) for j in order]
    return out


def found(spark, rows, k, partitions=3):
    table = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    out = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 5 == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
        assert r.rank == len(out[r.query_id])
    return out


def test_small_tables_are_exact_with_copies_and_odd_rows(spark):
    draw = np.random.default_rng(1).standard_normal
    rows = [(i, draw(8).astype(np.float32).tolist(), 1, "x") for i in range(60)]
    rows += [(i, rows[0][1], 1, "x") for i in range(100, 160)]  # equal vectors
    rows += rows[:3]
    nan, infinite = float("nan"), float("inf")
    rows += [(200, None, 0, "x"), (205, [], 0, "x"), (210, [0.0] * 8, 0, "x"), (215, [nan] * 8, 0, "x"), (220, [infinite] * 8, 0, "x"),
             (225, [1.0] * 7 + [None], 0, "x"), (230, [1.0] * 3, 0, "x"), (None, [1.0] * 8, 0, "x")]
    assert found(spark, rows, 7) == every_product(rows, 7)


def test_few_or_no_candidates(spark):
    two = [(0, [1.0] * 8, 1, "x"), (1, [2.0] * 8, 1, "x")]
    assert found(spark, two, 20, 1) == {0: [(1, 16.0)]}
    assert found(spark, two[:1], 20, 1) == {}
    assert found(spark, [(5, None, 1, "x")], 20, 1) == {}


@pytest.mark.parametrize("near_copies", [0, 2000])
def test_recall_over_several_parts(spark, near_copies):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((9000, 24)).astype(np.float32)
    x[:near_copies] = x[0] + 0.01 * x[:near_copies]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    queries = np.arange(0, 9000, 20)
    scores = x[queries].astype(float) @ x.T.astype(float)
    scores[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :10]
    assert len(got) == len(queries)
    assert np.mean([len(set(r.ids) & set(nearest[r.query_id // 20].tolist())) / 10 for r in got]) >= 0.9


def test_links_make_as_many_rows_however_the_graph_is_dealt():
    near = [pack([(i + k) % 100 for k in range(1, 6)]).tobytes() for i in range(100)]
    graph = batch_of(GRAPH, [0] * 100, range(100), [b""] * 100, near)
    made = [sum(b.num_rows for b in named_back(3)(graph.to_batches(max_chunksize=size))) for size in (100, 10)]
    assert made == [600, 600]


def test_only_queries_go_to_several_parts(spark):
    nodes = spark.range(200).select(F.col("id").alias("node"), F.lit(b"x").alias("vector"))
    rows = dealt(nodes, nodes.where("node % 20 = 0").select("node"), 7)
    assert {(r.asks, r["count"]) for r in rows.groupBy("asks").count().collect()} == {(False, 200), (True, 70)}
    assert rows.where("not asks").groupBy("node").count().where("count > 1").isEmpty()
