"""Restarts after a badly timed stop, and values at the edge of what the tables allow."""

import datetime
import os
from relkit.operators.sketches import approx_distinct_per_group
from relkit.plans import changes, loading, supply
from relkit.sources.snapshots import SnapshotStore
from relkit.streaming import shipments as S
from tests.helpers import bag, write_tables

DAY = datetime.datetime(2026, 1, 1)


def supply_tables(spark, folder, shipments, suppliers=((1, "S1", "a", 1, "云港"),)):
    """A small made-up supply database."""
    return write_tables(spark, str(folder), {
        "table_s": list(suppliers), "table_p": [(1, "P1", "p", "红", 1)], "table_j": [(1, "J1", "j", "x")],
        "table_spj": [(seq, None, sno, "P1", "J1", 1, DAY) for seq, sno in shipments],
    })


def test_half_written_keys_are_not_trusted(spark, sf001, tmp_path):
    store = SnapshotStore(spark, "stream", str(tmp_path))
    spark.createDataFrame([("S1",)], "sno string").write.parquet(store.location("keys_stopped/sno"))
    os.makedirs(store.location("kept_keys/_temporary/0"))
    expected = {t: bag(loading.kept_keys(spark, sf001, t).collect()) for t in loading.DIMENSION_KEYS}
    for _ in range(2):  # the second call reads what the first recorded
        assert {t: bag(k.collect()) for t, k in S.stored_keys(spark, sf001, store).items()} == expected
    assert spark.read.parquet(store.location("kept_keys")).count() == 1


def test_cascade_removes_shipments_of_an_absent_supplier(spark, tmp_path):
    base = supply_tables(spark, tmp_path / "in", [(1, "S1"), (2, "S2"), (3, None)])
    assert changes.delete_supplier_cascade(spark, base, str(tmp_path / "out")).count() == 1
    (run,) = os.listdir(tmp_path / "out" / "delete_supplier_cascade")
    left = spark.read.parquet(str(tmp_path / "out" / "delete_supplier_cascade" / run / "shipments"))
    assert sorted(r.load_seq for r in left.collect()) == [1, 3]


def test_distinct_estimate_counts_empty_strings(spark):
    rows = [("J1", ""), ("J1", "S1"), ("J2", ""), ("J3", None)]
    got = approx_distinct_per_group(spark.createDataFrame(rows, "jno string, sno string"), "jno", "sno", "n")
    assert {r.jno: round(r.n) for r in got.collect()} == {"J1": 2, "J2": 1, "J3": 0}


def test_statement_numbers_of_large_positions(spark, tmp_path):
    seqs = [2**60 + 9, -1, -10, 15]
    base = supply_tables(spark, tmp_path, [(s, "S1") for s in seqs])
    assert {r.load_seq: r.stmt for r in loading.insert_statements(spark, base).collect()} == {s: s // 10 for s in seqs}


def test_city_filter_does_not_shuffle_shipments(spark, data_dir):
    base, name = os.path.join(data_dir, "sf0.01"), "spark.sql.autoBroadcastJoinThreshold"
    assert os.path.getsize(os.path.join(base, "table_s.parquet")) > 4_000
    before = spark.conf.get(name)
    spark.conf.set(name, "4000")
    try:
        result = supply.projects_with_city_supplier(spark, base)
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
