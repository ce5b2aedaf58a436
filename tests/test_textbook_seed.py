"""The classic supplier-part-project exercise data (5 suppliers, 6 parts, 7 projects, 19 shipments)
and the answers worked out by hand for its exercises."""

import pytest
from pyspark.sql import functions as F

from relkit.plans import changes, loading, supply
from tests.helpers import bag, write_tables

TIANJIN, BEIJING, SHANGHAI = "天津", "北京", "上海"

SUPPLIERS = [
    ("S1", "精益", 20, TIANJIN), ("S2", "盛锡", 10, BEIJING), ("S3", "东方红", 30, BEIJING),
    ("S4", "丰泰盛", 20, TIANJIN), ("S5", "为民", 30, SHANGHAI),
]
PARTS = [
    ("P1", "螺母", "红", 12), ("P2", "螺栓", "绿", 17), ("P3", "螺丝刀", "蓝", 14),
    ("P4", "螺丝刀", "红", 14), ("P5", "凸轮", "蓝", 40), ("P6", "齿轮", "红", 30),
]
PROJECTS = [
    ("J1", "三建", BEIJING), ("J2", "一汽", "长春"), ("J3", "弹簧厂", TIANJIN), ("J4", "造船厂", TIANJIN),
    ("J5", "机车厂", "唐山"), ("J6", "无线电厂", "常州"), ("J7", "半导体厂", "南京"),
]
SHIPMENTS = [
    ("S1", "P1", "J1", 200), ("S1", "P1", "J3", 100), ("S1", "P1", "J4", 700), ("S1", "P2", "J2", 100),
    ("S2", "P3", "J1", 400), ("S2", "P3", "J2", 200), ("S2", "P3", "J4", 500), ("S2", "P3", "J5", 400),
    ("S2", "P5", "J1", 400), ("S2", "P5", "J2", 100), ("S3", "P1", "J1", 200), ("S3", "P3", "J1", 200),
    ("S4", "P5", "J1", 100), ("S4", "P6", "J3", 300), ("S4", "P6", "J4", 200), ("S5", "P2", "J4", 100),
    ("S5", "P3", "J1", 200), ("S5", "P6", "J2", 200), ("S5", "P6", "J4", 500),
]


def seed_tables(shipment_copies=1):
    spj = []
    for copy in range(shipment_copies):
        for i, (s, p, j, q) in enumerate(SHIPMENTS):
            spj.append((copy * 100 + i + 1, None, s, p, j, q, None))
    return {
        "table_s": [(i + 1, *r) for i, r in enumerate(SUPPLIERS)],
        "table_p": [(i + 1, *r) for i, r in enumerate(PARTS)],
        "table_j": [(i + 1, *r) for i, r in enumerate(PROJECTS)],
        "table_spj": spj,
    }


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("seed")), seed_tables())


def values(df, col):
    return sorted(r[col] for r in df.collect())


def test_selections(spark, seed):
    assert values(supply.suppliers_of_project(spark, seed), "sno") == ["S1", "S2", "S3", "S4", "S5"]
    assert values(supply.suppliers_of_part_to_project(spark, seed), "sno") == ["S1", "S3"]
    assert values(supply.projects_of_supplier(spark, seed), "jno") == ["J1", "J2", "J3", "J4"]
    assert supply.supplier_listing(spark, seed).count() == 5


def test_red_part_suppliers_of_j1(spark, seed):
    assert values(supply.red_part_suppliers_of_project(spark, seed, "J1", "红"), "sno") == ["S1", "S3"]


def test_tianjin_and_red(spark, seed):
    pairs = supply.city_supplier_red_part_pairs(spark, seed, TIANJIN, "红")
    assert bag(pairs.collect()) == bag((s, p) for s in ("S1", "S4") for p in ("P1", "P4", "P6"))
    assert values(supply.projects_with_city_red_part(spark, seed, TIANJIN, "红"), "jno") == ["J1", "J3", "J4"]
    assert values(supply.projects_without_city_red_part(spark, seed, TIANJIN, "红"), "jno") == ["J2", "J5"]
    assert values(supply.projects_without_city_supplier(spark, seed, TIANJIN), "jno") == ["J5"]


def test_division(spark, seed):
    assert supply.supplier_part_kind_count(spark, seed).collect()[0].part_kinds == 2
    assert supply.part_project_pairs(spark, seed).count() == 14
    counts = {r.jno: r.matched for r in supply.project_match_counts(spark, seed).collect()}
    assert counts == {"J1": 1, "J2": 1, "J3": 1, "J4": 2, "J5": 0}
    assert values(supply.projects_using_all_supplier_parts(spark, seed), "jno") == ["J4"]
    assert values(supply.projects_having_both_parts(spark, seed, ("P1", "P2")), "jno") == ["J4"]


def test_aggregates_and_views(spark, seed):
    by_name = {r.pname: r.qty_sum for r in supply.project_quantity_by_part_name(spark, seed, "J2").collect()}
    assert by_name == {"螺栓": 100, "螺丝刀": 200, "凸轮": 100, "齿轮": 200}
    assert values(supply.parts_from_city_suppliers(spark, seed, SHANGHAI), "pno") == ["P2", "P3", "P6"]
    names = supply.project_names_with_city_supplier(spark, seed, SHANGHAI)
    assert values(names, "jname") == sorted(["三建", "一汽", "造船厂"])
    assert supply.named_project_view(spark, seed, "三建").count() == 7
    per_part = {r.pno: r.qty_sum for r in supply.named_project_quantity_by_part(spark, seed, "三建").collect()}
    assert per_part == {"P1": 400, "P3": 800, "P5": 500}
    assert bag(supply.named_project_rows_of_supplier(spark, seed, "S1", "三建").collect()) == [("P1", 200)]


def test_load_generates_ids_in_load_order(spark, seed):
    loaded = loading.load_supply_tables(spark, seed).collect()
    assert bag((r.id, r.sno, r.pno, r.jno, r.qty) for r in loaded) == bag(
        (i + 1, *row) for i, row in enumerate(SHIPMENTS)
    )


def test_loading_twice_doubles_shipments(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), seed_tables(shipment_copies=2))
    loaded = loading.load_supply_tables(spark, base)
    assert loaded.count() == 38
    assert sorted(r.id for r in loaded.collect()) == list(range(1, 39))
    assert loading.accepted_suppliers(spark, base).count() == 5


def test_changes(spark, seed):
    parts = changes.recolor_parts(spark, seed)
    assert {r.color for r in parts.collect()} == {"蓝", "绿"} and parts.where(F.col("color") == "蓝").count() == 5
    left = changes.delete_supplier_shipments(spark, seed)
    assert left.count() == 13 and left.agg(F.sum("qty")).collect()[0][0] == 3100
    assert changes.supplier_delete_blockers(spark, seed).count() == 6
    assert values(changes.delete_supplier_cascade(spark, seed), "sno") == ["S1", "S3", "S4", "S5"]


def test_textbook_change_script(spark, seed):
    from relkit.sources.snapshots import SnapshotStore

    store = SnapshotStore(spark, "textbook_changes")
    final, rejected = changes.apply_changes(
        spark, seed, store, move=("S4", "S3", "P6", "J4"), deleted="S2", late_insert=("S2", "P4", "J6", 200)
    )
    rows = {r.id: (r.sno, r.pno, r.jno, r.qty) for r in final.collect()}
    assert len(rows) == 13 and sum(r[3] for r in rows.values()) == 3100
    assert rows[15] == ("S3", "P6", "J4", 200)
    assert [(r.sno, r.reason) for r in rejected.collect()] == [("S2", "unknown_sno")]
    sanjian = final.where(F.col("jno") == "J1")
    assert sanjian.count() == 5
    assert {r.pno: r.q for r in sanjian.groupBy("pno").agg(F.sum("qty").alias("q")).collect()} == {
        "P1": 400, "P3": 400, "P5": 100,
    }


def test_same_named_parts_merge(spark, tmp_path):
    tables = seed_tables()
    tables["table_spj"].append((99, None, "S1", "P4", "J2", 50, None))
    base = write_tables(spark, str(tmp_path), tables)
    by_name = {r.pname: r.qty_sum for r in supply.project_quantity_by_part_name(spark, base, "J2").collect()}
    assert by_name["螺丝刀"] == 250 and len(by_name) == 4


def test_same_named_departments_stay_apart(spark, tmp_path):
    from decimal import Decimal

    # Made-up staff: departments 1 and 2 share a name, department 3 has no staff,
    # one employee row is stored twice and one has an unknown department.
    base = write_tables(spark, str(tmp_path), {
        "department": [(1, "Sales", None, None, None), (2, "Sales", None, None, None), (3, "Idle", None, None, None),
                       (1, "Sales", None, None, None)],
        "employee": [(1, "a", 30, "x", Decimal("100.00"), 1), (1, "a", 30, "x", Decimal("100.00"), 1),
                     (2, "b", 31, "x", Decimal("300.00"), 1), (3, "c", 32, "x", Decimal("-50.00"), 2),
                     (4, "d", 33, "x", None, 2), (5, "e", 34, "x", Decimal("70.00"), 9)],
    })
    got = {(r.dno, r.name): (r.avg_salary, r.max_salary, r.min_salary) for r in supply.department_salary_stats(spark, base).collect()}
    assert got == {
        (1, "Sales"): (200.0, Decimal("300.00"), Decimal("100.00")),
        (2, "Sales"): (-50.0, Decimal("-50.00"), Decimal("-50.00")),
    }
