"""The change script: updates, deletes and inserts on immutable snapshots.

Every step reads the current snapshots and writes the next ones to a new
location, never over a table that a plan still reads. Deletes of a parent
write the children first, so no stored snapshot has a child without its
parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.mutations import (
    delete_where,
    delete_with_dependents,
    number_rows,
    rows_referencing,
    update_where,
)
from relkit.plans.common import BLUE, NAMED_PROJECT, RED, first_of, shipment_rows
from relkit.plans.loading import SupplyLoad, load_supply
from relkit.sources.reader import read_table
from relkit.sources.snapshots import SnapshotStore


class ChangeRefused(Exception):
    """A change that a constraint forbids; nothing was written for it."""


def recolor(parts: DataFrame, old: str = RED, new: str = BLUE) -> DataFrame:
    """Parts whose colour is exactly ``old`` get ``new``; others, nulls included, are unchanged."""
    return update_where(parts, {"color": F.lit(new)}, F.col("color") == old)


def recolor_parts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every red part (first row per part) becomes blue; writes the new parts snapshot."""
    parts = first_of(spark, base_dir, "table_p", "pno", ["pname", "color", "weight"])
    store = SnapshotStore(spark, "recolor_parts", out_dir)
    return store.write(recolor(parts).select("pno", "pname", "color", "weight"), "parts")


RECOLOR_PARTS_SQL = (
    "SELECT pno, pname, CASE WHEN color = '红' THEN '蓝' ELSE color END AS color, weight FROM "
    "(SELECT * FROM table_p QUALIFY row_number() OVER (PARTITION BY pno ORDER BY load_seq) = 1)"
)


def repoint(rows: DataFrame, new_sno: str, where) -> DataFrame:
    """Set ``sno = new_sno`` on rows matching ``where``."""
    return update_where(rows, {"sno": F.lit(new_sno)}, where)


def supplier_exists(suppliers: DataFrame, sno: str) -> bool:
    """Whether ``sno`` is a key of ``suppliers`` (one small action)."""
    return not suppliers.where(F.col("sno") == sno).isEmpty()


def repoint_shipments(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    old: str = "S4",
    new: str = "S3",
    pno: str = "P6",
    jno: str = "J4",
) -> DataFrame:
    """Move matching shipments from one supplier to another, only if the new one exists.

    The existence check runs before any row changes; if it fails the
    shipments are written back unchanged.
    """
    rows = shipment_rows(spark, base_dir)
    if supplier_exists(read_table(spark, base_dir, "table_s"), new):
        cond = (F.col("sno") == old) & (F.col("pno") == pno) & (F.col("jno") == jno)
        rows = repoint(rows, new, cond)
    store = SnapshotStore(spark, "repoint_shipments", out_dir)
    return store.write(
        rows.select("load_seq", "id", "sno", "pno", "jno", "qty", "recorded_at"), "shipments"
    )


REPOINT_SHIPMENTS_SQL = (
    "SELECT load_seq, id, CASE WHEN sno = 'S4' AND pno = 'P6' AND jno = 'J4' "
    "AND EXISTS (SELECT 1 FROM table_s WHERE sno = 'S3') THEN 'S3' ELSE sno END AS sno, "
    "pno, jno, qty, recorded_at FROM (SELECT DISTINCT * FROM table_spj)"
)


def delete_supplier_shipments(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, sno: str = "S2"
) -> DataFrame:
    """Remove one supplier's shipments; near misses and null suppliers stay."""
    rows = delete_where(shipment_rows(spark, base_dir), F.col("sno") == sno)
    store = SnapshotStore(spark, "delete_supplier_shipments", out_dir)
    return store.write(rows, "shipments")


DELETE_SUPPLIER_SHIPMENTS_SQL = (
    "SELECT * FROM (SELECT DISTINCT * FROM table_spj) WHERE sno IS DISTINCT FROM 'S2'"
)


def delete_supplier_cascade(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, sno: str = "S2"
) -> DataFrame:
    """Delete a supplier and its shipments, children first; return the remaining suppliers.

    The supplier's shipments go even if the supplier itself is not in the table.
    """
    suppliers = first_of(spark, base_dir, "table_s", "sno", ["sname", "status", "city"])
    store = SnapshotStore(spark, "delete_supplier_cascade", out_dir)
    store.write(delete_where(shipment_rows(spark, base_dir), F.col("sno") == sno), "shipments")
    return store.write(delete_where(suppliers, F.col("sno") == sno).select("sno", "sname", "status", "city"), "suppliers")


DELETE_SUPPLIER_CASCADE_SQL = (
    "SELECT sno, sname, status, city FROM (SELECT * FROM table_s QUALIFY row_number() OVER "
    "(PARTITION BY sno ORDER BY load_seq) = 1) WHERE sno <> 'S2'"
)


def supplier_delete_blockers(spark: SparkSession, base_dir: str, sno: str = "S2") -> DataFrame:
    """Shipments that still reference a supplier and so block a restricted delete."""
    target = spark.createDataFrame([(sno,)], "sno string")
    rows = shipment_rows(spark, base_dir, F.col("sno") == sno)
    return rows_referencing(rows, "sno", target, "sno").select("load_seq", "id", "pno", "jno", "qty")


SUPPLIER_DELETE_BLOCKERS_SQL = (
    "SELECT DISTINCT load_seq, id, pno, jno, qty FROM table_spj WHERE sno = 'S2'"
)


def delete_supplier_restricted(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, sno: str = "S2"
) -> DataFrame:
    """Delete a supplier only if no shipment references it; otherwise refuse and write nothing."""
    blockers = supplier_delete_blockers(spark, base_dir, sno)
    if not blockers.isEmpty():
        raise ChangeRefused(f"supplier {sno} is still referenced by shipments")
    suppliers = first_of(spark, base_dir, "table_s", "sno", ["sname", "status", "city"])
    store = SnapshotStore(spark, "delete_supplier_restricted", out_dir)
    return store.write(delete_where(suppliers, F.col("sno") == sno), "suppliers")


# Blocks that projects are numbered in.
BLOCKS = 4096


def project_counters(spark: SparkSession, base_dir: str, blocks: int = BLOCKS) -> DataFrame:
    """Each project of the shipments with a zero counter and an id from 1 to n.

    Projects are spread over hash blocks and numbered within each block after
    a running offset, so no task sees every project.
    """
    projects = (
        read_table(spark, base_dir, "table_spj").select("jno").where(F.col("jno").isNotNull()).distinct()
    )
    block = F.pmod(F.xxhash64("jno"), F.lit(blocks))
    numbered = number_rows(projects, "jno", 1, "id", block=block)
    return numbered.select("id", F.lit(0).cast("long").alias("cnt"), "jno")


def materialize_project_counters(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the counter table of the division routine and return it for reuse."""
    store = SnapshotStore(spark, "materialize_project_counters", out_dir)
    return store.write(project_counters(spark, base_dir), "cnt_table")


# The shipments the change script moves: (from sno, to sno, pno, jno).
MOVE = ("S4", "S3", "P6", "J4")
# The supplier whose shipments and row the change script deletes.
DELETED_SUPPLIER = "S2"
# The row the change script tries to insert last: (sno, pno, jno, qty).
LATE_INSERT = ("S2", "P4", "J6", 200)


def apply_changes(
    spark: SparkSession,
    base_dir: str,
    store: SnapshotStore,
    move: tuple[str, str, str, str] = MOVE,
    deleted: str = DELETED_SUPPLIER,
    late_insert: tuple[str, str, str, int] = LATE_INSERT,
    load: SupplyLoad | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the change script on ``load``, or on freshly loaded tables; return (shipments, rejected inserts).

    1. red parts become blue;
    2. shipments (from sno, pno, jno) of ``move`` go to its target supplier
       if that supplier is kept (by default S4's (P6, J4) shipments go to S3);
    3. the ``deleted`` supplier's shipments are deleted, then the supplier;
    4. ``late_insert`` is inserted with the next id (above every id issued
       so far) if its three keys are kept at that point, else it is reported
       as rejected (by default (S2, P4, J6, 200), refused since S2 is gone).

    Steps 2-4 on the shipments are one plan over the loaded snapshot, written
    once as ``shipments`` before the ``suppliers`` snapshot without S2.
    """
    load = load or load_supply(spark, base_dir, store)
    suppliers, parts, projects = load.suppliers, load.parts, load.projects
    store.write(recolor(parts).select("pno", "pname", "color", "weight"), "parts_recolored")

    rows = load.shipments.select("id", "sno", "pno", "jno", "qty")
    old, new, move_pno, move_jno = move
    if supplier_exists(suppliers, new):
        cond = (F.col("sno") == old) & (F.col("pno") == move_pno) & (F.col("jno") == move_jno)
        rows = repoint(rows, new, cond)
    suppliers_next, (rows,) = delete_with_dependents(
        suppliers.select("sno", "sname", "status", "city"), "sno", [(rows, "sno")], F.col("sno") == deleted
    )

    sno, pno, jno, qty = late_insert
    batch = spark.createDataFrame([(sno, pno, jno, qty)], "sno string, pno string, jno string, qty bigint")
    reason = (
        F.when(F.col("_s").isNull(), F.lit("unknown_sno"))
        .when(F.col("_p").isNull(), F.lit("unknown_pno"))
        .when(F.col("_j").isNull(), F.lit("unknown_jno"))
    )
    # each table is read for the one key only
    checked = (
        batch.join(suppliers_next.where(F.col("sno") == sno).select("sno", F.lit(1).alias("_s")), "sno", "left")
        .join(parts.where(F.col("pno") == pno).select("pno", F.lit(1).alias("_p")), "pno", "left")
        .join(projects.where(F.col("jno") == jno).select("jno", F.lit(1).alias("_j")), "jno", "left")
        .withColumn("reason", reason)
    )
    next_id = load.shipments.agg(F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).scalar()
    inserted = checked.where(F.col("reason").isNull()).select(next_id.alias("id"), "sno", "pno", "jno", "qty")
    final = store.write(rows.unionByName(inserted), "shipments_changed")
    store.write(suppliers_next, "suppliers_changed")
    rejected = store.write(
        checked.where(F.col("reason").isNotNull()).select("sno", "pno", "jno", "qty", "reason"), "rejected_inserts"
    )
    return final, rejected


def apply_supply_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the change script and return the final shipments table."""
    store = SnapshotStore(spark, "apply_supply_changes", out_dir)
    final, _ = apply_changes(spark, base_dir, store)
    return final


def named_project_quantity_after_changes(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, name: str = NAMED_PROJECT
) -> DataFrame:
    """The named-project view's quantity per part, read after the change script."""
    final = apply_supply_changes(spark, base_dir, out_dir)
    projects = first_of(spark, base_dir, "table_j", "jno", ["jname"]).where(F.col("jname") == name)
    return (
        final.join(projects.select("jno"), "jno", "left_semi")
        .groupBy("pno")
        .agg(F.sum("qty").alias("qty_sum"))
    )


def _after_changes_sql() -> str:
    from relkit.plans.loading import SHIPMENTS_WITH_IDS_SQL, _KEPT_KEYS_SQL

    return (
        f"WITH {_KEPT_KEYS_SQL}, l AS ({SHIPMENTS_WITH_IDS_SQL}) "
        "SELECT id, CASE WHEN sno = 'S4' AND pno = 'P6' AND jno = 'J4' AND 'S3' IN (SELECT sno FROM s) "
        "THEN 'S3' ELSE sno END AS sno, pno, jno, qty FROM l WHERE sno <> 'S2'"
    )


APPLY_SUPPLY_CHANGES_SQL = _after_changes_sql()

NAMED_PROJECT_QUANTITY_AFTER_CHANGES_SQL = (
    f"SELECT pno, CAST(sum(qty) AS BIGINT) AS qty_sum FROM ({APPLY_SUPPLY_CHANGES_SQL}) WHERE jno IN "
    "(SELECT jno FROM table_j WHERE jname = '东岭建工' QUALIFY row_number() OVER "
    "(PARTITION BY jno ORDER BY load_seq) = 1) GROUP BY pno"
)


def division_counters(spark: SparkSession, base_dir: str, sno: str = "S1") -> DataFrame:
    """The division routine's counter table after its loop: (id, cnt, jno).

    Starts from the zero counters of ``project_counters`` and adds one for
    every distinct (part, project) pair whose part the supplier ships, as
    one batched increment instead of a row-at-a-time cursor loop. ``cnt``
    then equals the project's match count, and a project covers the
    supplier's parts exactly when ``cnt`` equals the number of part kinds.
    """
    from relkit.operators.mutations import increment_by_key

    spj = read_table(spark, base_dir, "table_spj")
    divisor = spj.where(F.col("sno") == sno).select("pno").where(F.col("pno").isNotNull()).distinct()
    hits = (
        spj.select("pno", "jno")
        .where(F.col("pno").isNotNull() & F.col("jno").isNotNull())
        .distinct()
        .join(divisor, "pno", "left_semi")
    )
    return increment_by_key(project_counters(spark, base_dir), hits.select("jno"), "jno", "cnt")
