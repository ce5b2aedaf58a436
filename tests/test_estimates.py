"""Approximate jobs stay within their stated error of the exact answer."""

import math
import os

import pytest
from pyspark.sql import functions as F

from relkit.plans import estimates, supply
from relkit.sources.reader import read_table


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("tables not present")
    return path


def test_distinct_suppliers_within_five_percent(spark, base):
    exact = (
        read_table(spark, base, "table_spj").where(F.col("jno").isNotNull())
        .groupBy("jno").agg(F.count_distinct("sno").alias("n"))
    )
    est = estimates.approx_distinct_suppliers_per_project(spark, base)
    rows = est.join(exact, "jno", "full").collect()
    assert all(r.n is not None and r.est_suppliers is not None for r in rows)
    assert all(abs(r.est_suppliers - r.n) <= 0.05 * r.n for r in rows)


def test_pair_count_within_two_percent(spark, base):
    exact = supply.part_project_pairs(spark, base).count()
    est = estimates.approx_part_project_pair_count(spark, base).collect()
    assert len(est) == 1 and abs(est[0].est_pairs - exact) <= 0.02 * exact


def test_quantiles_hold_a_rank_near_the_target(spark, base):
    rows = (
        read_table(spark, base, "table_spj").where(F.col("pno").isNotNull() & F.col("qty").isNotNull())
        .dropDuplicates(["load_seq"]).groupBy("pno").agg(F.sort_array(F.collect_list("qty")).alias("v"))
    )
    exact = {r.pno: r.v for r in rows.collect()}
    got = estimates.approx_qty_quantiles_per_part(spark, base).collect()
    assert {r.pno for r in got} == set(exact)
    for r in got:
        v = exact[r.pno]
        n = len(v)
        assert r.n == n
        for q, value in ((0.5, r.qty_p50), (0.9, r.qty_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_suppliers(spark, base):
    rows = read_table(spark, base, "table_spj").where(F.col("sno").isNotNull()).dropDuplicates(["load_seq"])
    total = rows.count()
    share = {r.sno: r["count"] / total for r in rows.groupBy("sno").count().collect()}
    got = {r.sno: r.est_share for r in estimates.frequent_suppliers(spark, base).collect()}
    assert {s for s, v in share.items() if v > 0.01} <= set(got)
    assert all(share[s] >= 0.009 and abs(got[s] - share[s]) <= 0.001 for s in got)
