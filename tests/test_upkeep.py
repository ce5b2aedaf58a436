"""Reloads, rebuilds, repairs and reports on small tables that the tests make up."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F
from relkit.plans import changes, loading, reports, upkeep
from relkit.sources.schemas import RAW_SCHEMAS
from relkit.sources.snapshots import SnapshotStore
from tests.helpers import write_tables

DAY = datetime.datetime(2026, 3, 5)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Suppliers with look-alike keys, corrections, and shipments for the change script."""
    suppliers = [(1, "S1", "a", 1, "x"), (2, "s1", "b", 1, "y"), (3, "S2", "c", 1, "x"), (4, "S3", "d", 1, "x"), (5, "S4", "e", 1, "y"),
                 (6, "S1", "a", 2, "x "), (7, "S3", "dd", 1, "x"), (8, "S3", "d", 1, "x"), (9, "S4", None, 7, "z"), (9, "S4", None, 7, "z")]
    parts = [(1, "P1", "bolt", "红", 3), (2, "P4", "nut", "绿", 2), (3, "P6", "bolt", "蓝", 3), (4, "P1", "bolt", "白", 3)]
    projects = [(1, "J1", "东岭建工", "u"), (2, "J4", "东岭建工", "v"), (3, "J6", "other", "u")]
    spj = [("S4", "P6", "J1", 5), ("S4", "P6", "J4", 7), ("S2", "P1", "J1", 11), ("S1", "P1", "J6", 13), ("ｓ1", "P1", "J1", 17), ("S1 ", "p6", "J1", 19),
           (" S2", "P1", "J1", 23), ("S2 ", "P1", "J1", -1), ("S9", "P1", "J1", 1), (None, "P1 ", "J1", 1), ("s1", "P4", "J6", 29), ("Š3", "P4 ", "j6", 31)]
    rows = [(i, 40 if i == 3 else None, *r, DAY) for i, r in enumerate(spj, 1)]
    folder = str(tmp_path_factory.mktemp("tables"))
    return write_tables(spark, folder, {"table_s": suppliers, "table_p": parts, "table_j": projects, "table_spj": [*rows, rows[0], rows[4]]})


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_only_the_named_projects_shipments_move(spark, base):
    moved = {r.jno: r.sno for r in changes.repoint_shipments(spark, base).where("pno = 'P6' and qty in (5, 7)").collect()}
    assert moved == {"J1": "S4", "J4": "S3"}


def test_repaired_keys(spark, base):
    got = rows_of(upkeep.repair_shipment_keys(spark, base))
    # both S1 and s1 are kept; a value that equals neither gets the one loaded first
    assert got == [(12, "S3", "P4", "J6", 31), (5, "S1", "P1", "J1", 17), (6, "S1", "P6", "J1", 19)]
    passing = loading.check_shipments(spark, base).passing
    assert not {r[0] for r in got} & {r.load_seq for r in passing.collect()}


def test_loading_again_keeps_rows_and_continues_ids(spark, base):
    once = rows_of(loading.load_supply_tables(spark, base))
    twice = rows_of(upkeep.rerun_supply_load(spark, base))
    assert set(once) < set(twice)
    added = sorted(set(twice) - set(once))
    assert [r[0] for r in added] == [max(r[0] for r in once) + i for i in range(1, len(added) + 1)]
    assert [r[1:] for r in added] == [r[1:] for r in sorted(once) if r[0] != 40]


def test_loading_other_feeds_into_filled_tables(spark, base, tmp_path):
    later = {"table_s": [(1, "S1", "new", 9, "new"), (2, "S9", "i", 1, "x")], "table_p": [], "table_j": []}
    later["table_spj"] = [(1, 40, "S1", "P1", "J1", 1, DAY), (2, 90, "S9", "P1", "J1", 2, DAY), (3, None, "S9", "P1", "J1", 3, DAY)]
    store = SnapshotStore(spark, "job", str(tmp_path))
    load = loading.load_supply(spark, base, store)
    before = rows_of(load.shipments, *upkeep.SHIPMENT_COLUMNS)
    after = rows_of(upkeep.load_more(spark, write_tables(spark, str(tmp_path / "later"), later), load, store))
    assert sorted(set(after) - set(before)) == [(90, "S9", "P1", "J1", 2), (91, "S9", "P1", "J1", 3)] and set(before) < set(after)
    assert rows_of(store.read("suppliers_reloaded"), "sno", "sname")[0] == ("S1", "a")


def test_rebuild_leaves_only_the_tables_and_is_repeatable(spark, base, tmp_path):
    other = tmp_path / "other"
    spark.range(1).write.parquet(str(other))
    first = rows_of(upkeep.rebuild_supply_tables(spark, base, str(tmp_path)))
    assert first == rows_of(upkeep.rebuild_supply_tables(spark, base, str(tmp_path)))
    assert first == [("table_j", 3, 3), ("table_p", 3, 3), ("table_s", 5, 5), ("table_spj", 9, 5)]
    for run in (tmp_path / "rebuild_supply_tables").iterdir():
        assert sorted(os.listdir(run)) == ["parts", "projects", "rejected", "shipments", "suppliers"]
        assert spark.read.parquet(str(run / "shipments")).count() == 5
    assert other.exists()


def test_declared_tables_refuse_other_columns(spark, tmp_path):
    store = SnapshotStore(spark, "job", str(tmp_path))
    assert store.declare("t", RAW_SCHEMAS["table_j"]) and not store.declare("t", "other int")
    assert store.read("t").count() == 0
    with pytest.raises(ValueError):
        store.write(spark.range(3), "t")


def test_corrections(spark, base):
    got = rows_of(upkeep.apply_dimension_corrections(spark, base))
    # S3's correction was undone, and S4's later row is not valid
    assert got == [("table_p", "P1", "color", "红", "白"), ("table_s", "S1", "city", "x", "x "), ("table_s", "S1", "status", "1", "2")]


def test_change_report_reads_one_view_twice(spark, base):
    got = rows_of(reports.named_project_change_report(spark, base))
    assert got == [("S2", "P1", 11, 0), ("S3", "P6", 0, 7), ("S4", "P6", 12, 5)]
    assert not [t.name for t in spark.catalog.listTables() if t.name in (reports.PROJECT_VIEW, reports.STATE_VIEW, reports.NAMED_VIEW)]


def test_merged_parts_keep_all_shipments(spark, base):
    assert rows_of(upkeep.merge_duplicate_parts(spark, base)) == [("P6", "P1", 2, 12)]


def test_monthly_report_adds_up(spark, base):
    report = reports.monthly_supply_report(spark, base).collect()
    assert sum(r.shipments for r in report) == loading.load_supply_tables(spark, base).count()
    assert sum(r.weight_sum for r in report) == 3 * (5 + 7 + 11 + 13) + 2 * 29


def made_log(spark, seed):
    """A log with many events for few privileges, some in one statement."""
    rng, rows = random.Random(seed), []
    for entry in range(160):
        act = rng.choice(["GRANT", " grant", "REVOKE"])
        option = None if act == "REVOKE" else rng.choice([True, False, None])
        rows.append((entry, rng.randrange(90), DAY, act, rng.choice(["u1", "public"]), "t", rng.choice(["select", "ALL"]), rng.choice([None, "c"]), option))
    return rows, spark.createDataFrame([*rows, rows[0]], RAW_SCHEMAS["grant_log"])


def test_key_repair_joins_on_the_loose_key(spark, base):
    left, right = (spark.createDataFrame([("S1 ",)], f"{c} string").select(upkeep.loose_key(c).alias("loose"), c) for c in "ab")
    plan = left.join(right, "loose")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert left.join(right.where(F.lit(True)), "loose").count() == 1
