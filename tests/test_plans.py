"""Physical-plan checks: built-in expressions only, no hidden products, pushdown reaches the scan."""

import contextlib
import datetime
import io
import os

import pytest

from relkit.operators import constraints, quantifiers
from relkit.plans import audits, loading, supply
from relkit.streaming import shipments as streams
from tests.helpers import write_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_filter_and_projection_reach_the_scan(spark, base):
    text = plan(supply.suppliers_of_part_to_project(spark, base))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(jno,J1)" in pushed[0] and "EqualTo(pno,P1)" in pushed[0]
    assert "ReadSchema: struct<sno:string,pno:string,jno:string>" in text


def test_not_in_is_a_hash_anti_join(spark, base):
    text = plan(supply.projects_without_city_red_part(spark, base))
    assert "LeftAnti" in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """8000 shipments, most of them of one supplier, with a few unknown keys, repeated ids and copies."""
    day = datetime.datetime(2026, 3, 5)
    shipments = [(i, i // 2 if i % 100 < 2 else i, f"S{9 if i % 1000 == 0 else 1}", f"P{i % 50}", f"J{i % 70}", i * 7919 % 1000, day) for i in range(8000)]
    tables = {
        "table_s": [(1, "S1", "a", 1, "x")],
        "table_p": [(i, f"P{i}", "bolt", "red", 3) for i in range(50)],
        "table_j": [(i, f"J{i}", "bridge", "u") for i in range(70)],
        "table_spj": [*shipments, *shipments[:20]],
    }
    return write_tables(spark, str(tmp_path_factory.mktemp("feed")), tables)


@pytest.fixture
def small_broadcasts(spark):
    """Only tables of a few rows count as small, so that the shipments here are planned like a large feed."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    yield
    spark.conf.set(name, before)


def test_orphans_are_found_where_the_shipments_are_read(spark, feed, small_broadcasts):
    assert "SortMergeJoin" not in plan(audits.orphan_shipments(spark, feed))


def test_a_streams_rows_are_not_shuffled_by_key(spark, feed, small_broadcasts, monkeypatch):
    plans, append = [], streams.append_batch

    def kept(rows, *args):
        plans.append(plan(rows))
        append(rows, *args)

    monkeypatch.setattr(streams, "append_batch", kept)
    streams.stream_shipment_ingest(spark, feed)
    assert plans and not any("SortMergeJoin" in text for text in plans)


def test_repeated_ids_are_looked_up(spark, feed, small_broadcasts):
    accepted = loading.accept_shipments(loading.check_shipments(spark, feed))
    assert "SortMergeJoin" not in plan(accepted.keep_id)
    assert "SortMergeJoin" not in plan(accepted.repeated)


def test_only_repeated_shipments_are_shuffled(spark, feed):
    text = plan(loading.check_shipments(spark, feed).rows)
    assert "LeftAnti" in text and "LeftSemi" in text


def test_the_quality_report_finds_orphans_where_the_shipments_are_read(spark, feed, small_broadcasts, monkeypatch):
    plans, write = {}, audits.SnapshotStore.write

    def kept(store, rows, table, *args):
        plans[table] = plan(rows)
        return write(store, rows, table, *args)

    monkeypatch.setattr(audits.SnapshotStore, "write", kept)
    audits.supply_quality_report(spark, feed)
    assert "SortMergeJoin" not in plans["orphan_shipments"]


def test_pairs_take_little_room_when_stored(spark, tmp_path):
    suppliers = [(i, f"S{i}", "a", 1, "云港") for i in range(100)]
    parts = [(i, f"P{i}", "a", "红", 1) for i in range(30_000)]
    pairs = supply.city_supplier_red_part_pairs(spark, write_tables(spark, str(tmp_path), {"table_s": suppliers, "table_p": parts}))
    pairs.write.parquet(f"{tmp_path}/pairs")
    assert spark.read.parquet(f"{tmp_path}/pairs").distinct().count() == 3_000_000
    assert sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet")) < 1_500_000


def test_keys_without_a_rare_item_are_not_joined_to_all_items(spark):
    """Each key has one item that only few have, and lacks the group's other rare ones."""
    items = spark.createDataFrame([("g", i) for i in range(200)] + [("h", 0)], "grp string, item int")
    pairs = spark.createDataFrame([(k, 0) for k in range(50)] + [(50, i) for i in range(200)], "key int, item int")
    found = quantifiers.divide_per_group(pairs, items, "key", "grp", "item")
    assert {tuple(r) for r in found.collect()} == {("g", 50, 200), *(("h", k, 1) for k in range(51))}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == quantifiers.RARE_ITEMS


def test_keys_are_dealt_out_before_they_are_grouped(spark, feed):
    audit = constraints.check_primary_key(spark.read.parquet(f"{feed}/table_spj.parquet"), "id")
    text = audit._jdf.queryExecution().executedPlan().toString()
    assert text.rindex("Exchange") > text.rindex("HashAggregate")
