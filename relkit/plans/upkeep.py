"""Upkeep of loaded supply tables: loading again, rebuilding, corrections and repairs.

Tables are snapshots of the run's own folder. A step that replaces a table writes the new one
first; a rebuild drops tables before those that they refer to and declares each before it is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.columns import in_uint32
from relkit.functions.rows import distinct_rows
from relkit.operators.mutations import insert_ignore, number_rows
from relkit.plans.changes import apply_changes, recolor
from relkit.plans.loading import (
    DIMENSION_KEYS,
    LOAD_SUPPLY_TABLES_SQL,
    SHIPMENTS_WITH_IDS_SQL,
    SUPPLY_SPECS,
    TABLE_NAMES,
    ShipmentCheck,
    SupplyLoad,
    accept_shipments,
    check_shipments,
    kept_rows,
    load_supply,
    unknown_keys,
    valid_sql,
)
from relkit.sources.reader import read_table
from relkit.sources.schemas import RAW_SCHEMAS
from relkit.sources.snapshots import SnapshotStore

SHIPMENT_COLUMNS = ["id", "sno", "pno", "jno", "qty"]


def load_more(spark: SparkSession, base_dir: str, load: SupplyLoad, store: SnapshotStore) -> DataFrame:
    """Load the feeds in ``base_dir`` into the filled tables of ``load``; returns all shipments.

    Stored rows win: known keys and ids are skipped. Shipments without an id are added with ids
    above every stored one. The earlier check of the feed is used again unless a new supplier, part or
    project came in. Writes the shipments as ``shipments_reloaded``.
    """
    changed, kept = False, {}
    for table, key in DIMENSION_KEYS.items():
        stored = load.dimensions[table]
        kept[table] = insert_ignore(stored, read_table(spark, base_dir, table), key, "load_seq", SUPPLY_SPECS[table].valid())
        changed |= not kept[table].join(stored.select(key), key, "left_anti").isEmpty()
        if changed:
            kept[table] = store.write(kept[table], f"{TABLE_NAMES[table]}_reloaded")
    check = check_shipments(spark, base_dir, kept).rows if changed else load.checked
    accepted = accept_shipments(ShipmentCheck(check), store, "repeated_ids_reloaded")
    stored = load.shipments.select("load_seq", *SHIPMENT_COLUMNS)
    unseen = store.write(accepted.keep_id.select("id").join(stored.select("id"), "id", "left_anti").distinct(), "new_ids")
    new = accepted.keep_id.join(unseen, "id", "left_semi").select(*stored.columns)
    held = stored.unionByName(new)
    start = held.agg(F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).scalar()
    added = number_rows(accepted.need_id.drop("id"), "load_seq", start, "new_id", store=store).withColumnRenamed("new_id", "id")
    return store.write(held.unionByName(added.select(*stored.columns)).select(*SHIPMENT_COLUMNS), "shipments_reloaded")


def rerun_supply_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the same feeds twice without dropping anything, and return the shipments.

    Suppliers, parts, projects and shipments with an id stay as they are; shipments that arrived
    without one are there twice, as after a load script that ran again.
    """
    store = SnapshotStore(spark, "rerun_supply_load", out_dir)
    return _loaded_twice(spark, base_dir, store)[1]


def _loaded_twice(spark: SparkSession, base_dir: str, store: SnapshotStore) -> tuple[SupplyLoad, DataFrame]:
    declare_tables(store)
    load = load_supply(spark, base_dir, store)
    declare_tables(store)  # the tables exist now, so this leaves them as they are
    return load, load_more(spark, base_dir, load, store)


def declare_tables(store: SnapshotStore) -> None:
    """Declare each supply table that the run does not hold yet, parents first."""
    for table, name in TABLE_NAMES.items():
        store.declare(name, RAW_SCHEMAS[table])


RERUN_SUPPLY_LOAD_SQL = (
    f"WITH l AS ({SHIPMENTS_WITH_IDS_SQL}) SELECT id, sno, pno, jno, qty FROM l UNION ALL "
    "SELECT (SELECT max(id) FROM l) + row_number() OVER (ORDER BY load_seq), sno, pno, jno, qty FROM l WHERE generated"
)


def rebuild_supply_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop the four supply tables, declare them anew and load them; returns the rows of each before and after.

    Starts from tables that were loaded twice. A rebuild leaves the same tables however often it runs,
    where another load would add shipments. Only the tables and the rejected rows remain in the run's folder.
    """
    store = SnapshotStore(spark, "rebuild_supply_tables", out_dir)
    load, shipments = _loaded_twice(spark, base_dir, store)
    dropped = {table: rows.count() for table, rows in {**load.dimensions, "table_spj": shipments}.items()}
    store.drop_all()  # the newest first: shipments before the tables that they refer to
    declare_tables(store)
    load = load_supply(spark, base_dir, store)
    loaded = {table: rows.count() for table, rows in {**load.dimensions, "table_spj": load.shipments}.items()}
    store.drop_all(keep=(*TABLE_NAMES.values(), "rejected"))
    return spark.createDataFrame(
        [(table, dropped[table], loaded[table]) for table in TABLE_NAMES], "tbl string, rows_dropped bigint, rows_loaded bigint"
    )


REBUILD_SUPPLY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS tbl, count(DISTINCT {key}) AS rows_dropped, count(DISTINCT {key}) AS rows_loaded FROM {table} WHERE {valid_sql(table)}"
    for table, key in DIMENSION_KEYS.items()
) + (
    f" UNION ALL SELECT 'table_spj', (SELECT count(*) FROM ({RERUN_SUPPLY_LOAD_SQL})), "
    f"(SELECT count(*) FROM ({LOAD_SUPPLY_TABLES_SQL}))"
)


def apply_dimension_corrections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring suppliers, parts and projects up to date with their last valid row; returns each changed value.

    One pass per table finds the first valid row, which a load keeps, and the last one. Writes the
    corrected tables.
    """
    store = SnapshotStore(spark, "apply_dimension_corrections", out_dir)
    changes = None
    for table, key in DIMENSION_KEYS.items():
        rows = read_table(spark, base_dir, table).where(SUPPLY_SPECS[table].valid())
        columns = [c for c in rows.columns if c not in (key, "load_seq")]
        row = F.struct("load_seq", *columns)
        both = rows.groupBy(key).agg(F.min_by(row, "load_seq").alias("loaded"), F.max_by(row, "load_seq").alias("current"))
        both = store.write(both, f"{table}_versions")
        store.write(both.select("current.load_seq", key, *[f"current.{c}" for c in columns]), TABLE_NAMES[table])
        values = F.array(*[
            F.struct(F.lit(c).alias("col"), *[F.col(f"{side}.{c}").cast("string").alias(f"{age}_value") for side, age in (("loaded", "old"), ("current", "new"))])
            for c in columns
        ])
        differing = F.filter(values, lambda v: v.old_value != v.new_value)
        found = both.select(F.lit(table).alias("tbl"), F.col(key).alias("row_key"), F.explode(differing).alias("v")).select("tbl", "row_key", "v.*")
        changes = changes.unionByName(found) if changes else found
    return changes


def _corrections_sql(table: str, key: str, columns: list[str]) -> str:
    picked = ", ".join(f"CAST(arg_min({c}, load_seq) AS VARCHAR) AS old_{c}, CAST(arg_max({c}, load_seq) AS VARCHAR) AS new_{c}" for c in columns)
    versions = f"SELECT {key}, {picked} FROM {table} WHERE {valid_sql(table)} GROUP BY {key}"
    return " UNION ALL ".join(
        f"SELECT '{table}' AS tbl, {key} AS row_key, '{c}' AS col, old_{c} AS old_value, new_{c} AS new_value "
        f"FROM ({versions}) WHERE old_{c} <> new_{c}"
        for c in columns
    )


APPLY_DIMENSION_CORRECTIONS_SQL = " UNION ALL ".join([
    _corrections_sql("table_s", "sno", ["sname", "status", "city"]),
    _corrections_sql("table_p", "pno", ["pname", "color", "weight"]),
    _corrections_sql("table_j", "jno", ["jname", "city"]),
])


def loose_key(c: str) -> Column:
    """A key that compares without case, accents, width and trailing blanks; leading blanks count."""
    return F.collate(F.rtrim(c), "UNICODE_CI_AI")


def repair_shipment_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shipments that a load rejects only for the spelling of a key, with the kept keys in place.

    Only the distinct unknown key values are compared with the kept keys; of several that match, the first
    loaded one is taken. The feed is read once more, for the rows that hold a repaired value.
    """
    store = SnapshotStore(spark, "repair_shipment_keys", out_dir)
    kept = {t: store.write(kept_rows(spark, base_dir, t).select("load_seq", key), f"{key}_kept") for t, key in DIMENSION_KEYS.items()}
    feed = read_table(spark, base_dir, "table_spj")
    unknown = store.write(unknown_keys(feed, kept), "unknown_keys")
    repairs = None
    for table, key in DIMENSION_KEYS.items():
        keys = kept[table].select("load_seq", F.col(key).alias("repaired"), loose_key(key).alias("loose"))
        values = unknown.where(F.col("fk") == key).select("fk", "value", loose_key("value").alias("loose"))
        found = values.join(keys, "loose").groupBy("fk", "value").agg(F.min_by("repaired", "load_seq").alias("repaired"))
        repairs = repairs.unionByName(found) if repairs else found
    verdicts = store.write(unknown.join(repairs, ["fk", "value"], "left"), "repairs")
    rows = feed.where(in_uint32("qty"))
    for key in DIMENSION_KEYS.values():
        found = verdicts.where(F.col("fk") == key).select(F.col("value").alias(key), F.col("repaired").alias(f"_{key}"), F.lit(True).alias(f"_{key}_unknown"))
        rows = rows.join(found, key, "left")
    settled = {key: F.when(F.col(f"_{key}_unknown"), F.col(f"_{key}")).otherwise(F.col(key)) for key in DIMENSION_KEYS.values()}
    repaired = F.coalesce(*[f"_{key}" for key in DIMENSION_KEYS.values()]).isNotNull()
    rows = rows.where(repaired).select("load_seq", *[c.alias(key) for key, c in settled.items()], "qty")
    return distinct_rows(rows.dropna(subset=list(settled)))


def merge_duplicate_parts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge parts that differ in their number only, after the change script; returns each retired part.

    Of parts with equal name, colour and weight, the first loaded one stays and gets the shipments of the
    others. Writes the shipments, then the parts without the retired ones.
    """
    store = SnapshotStore(spark, "merge_duplicate_parts", out_dir)
    load = load_supply(spark, base_dir, store)
    shipments, _ = apply_changes(spark, base_dir, store, load=load)
    parts, kind = recolor(load.parts), ["pname", "color", "weight"]
    heads = parts.groupBy(*kind).agg(F.min_by("pno", "load_seq").alias("kept_pno"))
    retired = parts.join(heads, kind).where("pno <> kept_pno").select("pno", "kept_pno")
    retired = store.write(retired, "retired_parts")
    moved = shipments.join(retired, "pno", "left")
    store.write(moved.withColumn("pno", F.coalesce("kept_pno", "pno")).select(*SHIPMENT_COLUMNS), "shipments_merged")
    store.write(parts.join(retired, "pno", "left_anti").select("pno", *kind), "parts_merged")
    sums = moved.where("kept_pno is not null").groupBy("pno").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"))
    return retired.join(sums, "pno", "left").select(
        "pno", "kept_pno", F.coalesce("n", F.lit(0)).alias("shipments"), F.coalesce("qty", F.lit(0)).alias("qty_sum")
    )


def _merged_parts_sql() -> str:
    from relkit.plans.changes import APPLY_SUPPLY_CHANGES_SQL

    parts = (
        "SELECT load_seq, pno, pname, CASE WHEN color = '红' THEN '蓝' ELSE color END AS color, weight FROM table_p "
        f"WHERE {valid_sql('table_p')} QUALIFY row_number() OVER (PARTITION BY pno ORDER BY load_seq) = 1"
    )
    return (
        f"WITH p AS ({parts}), k AS (SELECT pno, first_value(pno) OVER (PARTITION BY pname, color, weight ORDER BY load_seq) AS kept_pno FROM p), "
        f"c AS ({APPLY_SUPPLY_CHANGES_SQL}) "
        "SELECT k.pno, kept_pno, count(id) AS shipments, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty_sum "
        "FROM k LEFT JOIN c ON c.pno = k.pno WHERE k.pno <> kept_pno GROUP BY k.pno, kept_pno"
    )


MERGE_DUPLICATE_PARTS_SQL = _merged_parts_sql()
