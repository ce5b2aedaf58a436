"""Validated loads of the raw supply and school feeds.

A load keeps, per key, the first valid row in ``load_seq`` order (later
corrections and repeats never replace it), checks shipments against the kept
keys, assigns surrogate ids, and writes the kept and rejected rows as new
snapshots. Rejected rows carry the reason they were refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.functions.columns import char_trimmed, in_uint32
from relkit.functions.rows import distinct_rows, first_rows
from relkit.operators.constraints import TableSpec
from relkit.operators.mutations import insert_ignore, number_rows
from relkit.plans.common import stored
from relkit.sources.reader import read_table
from relkit.sources.snapshots import SnapshotStore, checkpointed

# Declared rules of the supply tables: keys, NOT NULL columns, string limits
# in characters, unsigned quantity.
SUPPLY_SPECS = {
    "table_s": TableSpec(
        "table_s", ("sno",), ("sno", "sname", "status", "city"), {"sno": 10, "sname": 20, "city": 20}
    ),
    "table_p": TableSpec(
        "table_p", ("pno",), ("pno", "pname", "color", "weight"), {"pno": 10, "pname": 20, "color": 10}
    ),
    "table_j": TableSpec("table_j", ("jno",), ("jno", "jname", "city"), {"jno": 10, "jname": 30, "city": 10}),
    "table_spj": TableSpec(
        "table_spj", ("id",), ("sno", "pno", "jno", "qty"), {"sno": 10, "pno": 10, "jno": 10}, ("qty",)
    ),
}

# Declared rules of the school tables: CHAR(n) strings, unsigned numbers and
# the 0/1 sex flag; every column NOT NULL.
SCHOOL_SPECS = {
    "school_class": TableSpec(
        "school_class",
        ("classno",),
        ("classno", "cname", "teacher", "monitor"),
        {"cname": 20, "teacher": 20, "monitor": 20},
        ("classno",),
        char_columns=True,
    ),
    "student": TableSpec(
        "student",
        ("sno",),
        ("sno", "sname", "age", "sex", "address", "classno"),
        {"sname": 20, "address": 50},
        ("sno", "age", "classno"),
        {"sex": (0, 1)},
        char_columns=True,
    ),
}

DIMENSION_KEYS = {"table_s": "sno", "table_p": "pno", "table_j": "jno"}
# Stored row numbers or ids up to this many are sent to every task, which then looks them up.
LOOKED_UP = 4_000_000
# The loaded tables' names; a table comes after those that it refers to.
TABLE_NAMES = {"table_s": "suppliers", "table_p": "parts", "table_j": "projects", "table_spj": "shipments"}


def kept_rows(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Per key, the valid row with the smallest load_seq (``load_seq`` kept).

    This is an insert-ignore of the whole raw load into an empty keyed
    table, rows tried in load_seq order.
    """
    spec = SUPPLY_SPECS.get(table) or SCHOOL_SPECS[table]
    raw = read_table(spark, base_dir, table)
    return insert_ignore(None, raw, list(spec.key), "load_seq", spec.valid())


def kept_keys(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The keys a validated load keeps: every key with at least one valid row.

    Cheaper than ``kept_rows`` when only the keys matter (a hash
    de-duplication of one column instead of picking each key's first row).
    """
    spec = SUPPLY_SPECS.get(table) or SCHOOL_SPECS[table]
    key = list(spec.key)
    return read_table(spark, base_dir, table).where(spec.valid()).select(*key).distinct()


def accepted_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-ignore of the supplier load into an empty keyed table."""
    return kept_rows(spark, base_dir, "table_s").select("sno", "sname", "status", "city")


@dataclass
class ShipmentCheck:
    """Shipment rows (one per load_seq) with the reason each one fails, or null."""

    rows: DataFrame

    @property
    def passing(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNull()).drop("reason")

    @property
    def failing(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNotNull())


def unknown_keys(feed: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Distinct (fk, value) pairs of the feed's non-null foreign keys that no kept key matches.

    The three foreign keys are unpivoted in one scan and reduced to distinct
    pairs (a hot supplier folds map-side), then anti-joined to the kept keys,
    so only distinct values, never the feed's rows, are shuffled against the
    dimensions.
    """
    refs = feed.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("fk"), F.col(k).alias("value")) for k in DIMENSION_KEYS.values()])
        ).alias("r")
    ).select("r.fk", "r.value").where(F.col("value").isNotNull()).distinct()
    keys = None
    for table, key in DIMENSION_KEYS.items():
        part = kept[table].select(F.lit(key).alias("fk"), F.col(key).alias("value"))
        keys = part if keys is None else keys.unionByName(part)
    return refs.join(keys, ["fk", "value"], "left_anti")


def with_reason(rows: DataFrame, unknown: DataFrame) -> DataFrame:
    """Shipments with the ``reason`` for refusing them (null when accepted).

    ``unknown`` is the stored result of :func:`unknown_keys`. It is usually small, and adaptive
    execution broadcasts it then, so no shipment is shuffled.
    """
    for key in DIMENSION_KEYS.values():
        bad = unknown.where(F.col("fk") == key).select(F.col("value").alias(f"_{key}"), F.lit(True).alias(f"_bad_{key}"))
        rows = rows.join(bad, rows[key] == bad[f"_{key}"], "left").drop(f"_{key}")

    def missing(key: str):
        return F.col(key).isNull() | F.col(f"_bad_{key}").isNotNull()

    reason = (
        F.when(~F.coalesce(in_uint32("qty"), F.lit(False)), F.lit("qty_out_of_range"))
        .when(missing("sno"), F.lit("unknown_sno"))
        .when(missing("pno"), F.lit("unknown_pno"))
        .when(missing("jno"), F.lit("unknown_jno"))
    )
    return rows.withColumn("reason", reason).drop("_bad_sno", "_bad_pno", "_bad_jno")


def looked_up(keys: DataFrame) -> DataFrame:
    """A stored key set, broadcast unless it is very large."""
    return F.broadcast(keys) if keys.count() <= LOOKED_UP else keys


def shipments_once(feed: DataFrame, store: SnapshotStore | None = None) -> DataFrame:
    """The feed without its copies; only rows whose load_seq is repeated are shuffled.

    Row numbers are narrow, so the repeated ones are found first. If there are very many, all rows are compared.
    """
    repeated = feed.groupBy("load_seq").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 and load_seq is not null")
    repeated = kept_set(repeated.select(F.col("load_seq").alias("_seq")), store, "repeated_rows")
    if repeated.count() > LOOKED_UP:
        return distinct_rows(feed)
    same = F.col("load_seq") == F.col("_seq")
    single = feed.where(F.col("load_seq").isNotNull()).join(F.broadcast(repeated), same, "left_anti")
    copies = feed.where(F.col("load_seq").isNotNull()).join(F.broadcast(repeated), same, "left_semi")
    return single.unionByName(distinct_rows(copies.unionByName(feed.where(F.col("load_seq").isNull()))))


def kept_set(keys: DataFrame, store: SnapshotStore | None, table: str) -> DataFrame:
    """A small key set, written as a table of ``store`` or of a folder of its own, so that its size is known."""
    return store.write(keys, table) if store else stored(keys)


def check_shipments(
    spark: SparkSession, base_dir: str, kept: dict[str, DataFrame] | None = None, store: SnapshotStore | None = None
) -> ShipmentCheck:
    """Check each shipment (one per load_seq) against the quantity range and the kept keys.

    Rows are flagged by a left join to the (usually small) set of unknown key
    values, which adaptive execution broadcasts when it is small; the feed
    is never shuffled against a dimension table, however large.
    """
    kept = kept or {t: kept_keys(spark, base_dir, t) for t in DIMENSION_KEYS}
    feed = read_table(spark, base_dir, "table_spj")
    # Stored so the three lookups below read one set instead of each re-scanning the feed.
    unknown = kept_set(unknown_keys(feed, kept), store, "unknown_keys")
    return ShipmentCheck(with_reason(shipments_once(feed, store), unknown))


@dataclass
class Accepted:
    """Passing shipments split by how their id is settled."""

    keep_id: DataFrame  # rows keeping their supplied id (its smallest load_seq)
    need_id: DataFrame  # rows that arrived without an id
    repeated: DataFrame  # rows repeating an id already kept, with reason
    start: Column  # scalar subquery: the first id to generate


def accept_shipments(check: ShipmentCheck, store: SnapshotStore | None = None, table: str = "repeated_ids") -> Accepted:
    """Settle the ids of passing shipments.

    A supplied id stays on its smallest load_seq. Only rows that carry an id
    are grouped by id, so the many rows asking for a generated id never
    gather in one partition. Of the ids, only the repeated ones are matched back
    to the rows; they are stored as ``table`` of ``store``. Generated ids start one above the
    largest supplied id of an accepted row, which is the largest supplied id
    of any passing row, since rows repeating an id repeat its value.
    """
    passing = check.passing
    with_id = passing.where(F.col("id").isNotNull())
    firsts = with_id.groupBy("id").agg(F.min("load_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeats = kept_set(firsts.where("_n > 1").drop("_n"), store, table)
    with_id = with_id.join(looked_up(repeats), "id", "left")
    keep = with_id.where(F.col("load_seq") == F.coalesce("_first", "load_seq")).drop("_first")
    repeated = (
        with_id.where(F.col("load_seq") != F.col("_first"))
        .drop("_first")
        .withColumn("reason", F.lit("duplicate_id"))
    )
    start = passing.agg(F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).scalar()
    return Accepted(keep, passing.where(F.col("id").isNull()), repeated, start)


def generated_ids(accepted: Accepted, store: SnapshotStore | None = None) -> DataFrame:
    """Accepted rows that arrived without an id, numbered consecutively in load_seq order.

    The start is a scalar subquery, so the numbering plan never collects
    anything to the driver.
    """
    return number_rows(accepted.need_id.drop("id"), "load_seq", accepted.start, "id", store=store)


def shipment_id_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated ids of accepted shipments that arrived without one.

    The checked feed is checkpointed once: the id start, the block width and
    the numbering all read it, and would otherwise each re-check the feed.
    """
    checked = ShipmentCheck(checkpointed(check_shipments(spark, base_dir).rows))
    accepted = accept_shipments(checked)
    return generated_ids(accepted).select("load_seq", "id")


def loaded_shipments(accepted: Accepted, store: SnapshotStore | None = None) -> DataFrame:
    """Accepted shipments with every id filled (supplied or generated)."""
    cols = accepted.keep_id.columns
    return accepted.keep_id.unionByName(generated_ids(accepted, store).select(*cols))


@dataclass
class SupplyLoad:
    """Snapshots written by one validated load of the supply feeds."""

    suppliers: DataFrame
    parts: DataFrame
    projects: DataFrame
    shipments: DataFrame
    rejected: DataFrame
    checked: DataFrame  # every shipment once, with the reason it fails or null

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        return {"table_s": self.suppliers, "table_p": self.parts, "table_j": self.projects}


def load_supply(spark: SparkSession, base_dir: str, store: SnapshotStore) -> SupplyLoad:
    """Load the supply feeds into keyed tables, writing every table as a snapshot.

    Writes ``suppliers``, ``parts``, ``projects`` (kept rows), the
    ``checked_shipments`` (every shipment once, with its reason or null),
    ``shipments`` (accepted rows with every id filled) and ``rejected``
    (table, load_seq, reason). The feed is checked once; the accepted
    rows, ids and rejects are all derived from the stored check,
    and the same input always gives the same tables.
    """
    kept = {t: store.write(kept_rows(spark, base_dir, t), TABLE_NAMES[t]) for t in DIMENSION_KEYS}
    checked = ShipmentCheck(store.write(check_shipments(spark, base_dir, kept, store).rows, "checked_shipments"))
    accepted = accept_shipments(checked, store)
    loaded = store.write(
        loaded_shipments(accepted, store).select("load_seq", "id", "sno", "pno", "jno", "qty", "recorded_at"),
        "shipments",
    )
    rejects = [
        checked.failing.unionByName(accepted.repeated).select(F.lit("table_spj").alias("tbl"), "load_seq", "reason")
    ]
    for table in DIMENSION_KEYS:
        spec = SUPPLY_SPECS[table]
        rejects.append(
            distinct_rows(read_table(spark, base_dir, table))
            .join(kept[table].select("load_seq"), "load_seq", "left_anti")
            .select(
                F.lit(table).alias("tbl"),
                "load_seq",
                F.when(spec.valid(), F.lit("key_conflict")).otherwise(F.lit("invalid")).alias("reason"),
            )
        )
    rejected = store.write(_union(rejects), "rejected")
    return SupplyLoad(kept["table_s"], kept["table_p"], kept["table_j"], loaded, rejected, checked.rows)


def load_supply_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the supply feeds into validated keyed tables and return the loaded shipments."""
    load = load_supply(spark, base_dir, SnapshotStore(spark, "load_supply_tables", out_dir))
    return load.shipments.select("id", "sno", "pno", "jno", "qty")


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def insert_statements(spark: SparkSession, base_dir: str, rows_per_stmt: int = 10) -> DataFrame:
    """Shipment rows with their statement number and whether the whole statement applies.

    A statement is the rows with equal ``floor(load_seq / rows_per_stmt)``
    (exact for negative numbers too); it
    applies only when all its rows pass. The window is partitioned by
    statement, so each window partition holds at most ``rows_per_stmt`` rows.
    """
    rows = check_shipments(spark, base_dir).rows
    stmt = Window.partitionBy("stmt")
    n = int(rows_per_stmt)
    stmt_no = F.expr(f"(load_seq - pmod(load_seq, {n})) div {n}")
    return rows.withColumn("stmt", stmt_no).withColumn(
        "applied", F.count("reason").over(stmt) == 0
    )


def insert_shipment_batches_strict(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed as all-or-nothing statements; return rows of applied statements.

    Writes ``rejected_statements`` (stmt, rows, bad_rows, first reason).
    """
    stmts = insert_statements(spark, base_dir)
    store = SnapshotStore(spark, "insert_shipment_batches_strict", out_dir)
    report = (
        stmts.where(~F.col("applied"))
        .groupBy("stmt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("reason").alias("bad_rows"),
            F.min_by("reason", F.when(F.col("reason").isNotNull(), F.col("load_seq"))).alias("reason"),
        )
    )
    store.write(report, "rejected_statements")
    return stmts.where(F.col("applied")).select("load_seq", "stmt", "sno", "pno", "jno", "qty")


def _trimmed(df: DataFrame) -> DataFrame:
    """CHAR semantics: trailing U+0020 blanks removed from every string column."""
    return df.select(
        *[
            char_trimmed(f.name).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def school_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Kept class rows, then kept student rows (classes are loaded first)."""
    classes = first_rows(
        _trimmed(read_table(spark, base_dir, "school_class")).where(SCHOOL_SPECS["school_class"].valid()),
        "classno",
    )
    students = _trimmed(read_table(spark, base_dir, "student")).where(SCHOOL_SPECS["student"].valid())
    students = students.join(classes.select("classno"), "classno", "left_semi")
    return classes, first_rows(students, "sno")


def _student_out(students: DataFrame) -> DataFrame:
    return students.select(
        "sno", "sname", "age", (F.col("sex") == 1).alias("sex"), "address", "classno"
    )


def load_school_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load classes, then students; return the kept students.

    Writes ``classes``, ``students`` and ``rejected`` (table, load_seq, reason).
    """
    store = SnapshotStore(spark, "load_school_tables", out_dir)
    classes, _ = school_rows(spark, base_dir)
    classes = store.write(classes, "classes")
    students = _trimmed(read_table(spark, base_dir, "student"))
    spec = SCHOOL_SPECS["student"]
    known = classes.select("classno", F.lit(True).alias("_known"))
    students = students.join(known, "classno", "left")
    ok = spec.valid() & F.col("_known").isNotNull()
    kept = first_rows(students.where(ok).drop("_known"), "sno")
    kept = store.write(kept, "students_kept")
    out = store.write(_student_out(kept), "students")
    reason = (
        F.when(~spec.valid(), F.lit("invalid"))
        .when(F.col("_known").isNull(), F.lit("unknown_classno"))
        .otherwise(F.lit("key_conflict"))
    )
    class_raw = distinct_rows(read_table(spark, base_dir, "school_class"))
    rejected = (
        students.distinct()
        .join(kept.select("load_seq"), "load_seq", "left_anti")
        .select(F.lit("student").alias("tbl"), "load_seq", reason.alias("reason"))
        .unionByName(
            class_raw.join(classes.select("load_seq"), "load_seq", "left_anti").select(
                F.lit("school_class").alias("tbl"), "load_seq", F.lit("invalid_or_key_conflict").alias("reason")
            )
        )
    )
    store.write(rejected, "rejected")
    return out


def valid_sql(table: str) -> str:
    """A table's validity rules as SQL."""
    spec = SUPPLY_SPECS[table]
    rules = [f"{c} IS NOT NULL" for c in spec.not_null] + [f"length({c}) <= {n}" for c, n in spec.max_len.items()]
    return " AND ".join(rules)


_KEPT_KEYS_SQL = (
    "s AS (SELECT DISTINCT sno FROM table_s WHERE sname IS NOT NULL AND status IS NOT NULL "
    "AND city IS NOT NULL AND length(sno) <= 10 AND length(sname) <= 20 AND length(city) <= 20), "
    "p AS (SELECT DISTINCT pno FROM table_p WHERE pname IS NOT NULL AND color IS NOT NULL "
    "AND weight IS NOT NULL AND length(pno) <= 10 AND length(pname) <= 20 AND length(color) <= 10), "
    "j AS (SELECT DISTINCT jno FROM table_j WHERE jname IS NOT NULL AND city IS NOT NULL "
    "AND length(jno) <= 10 AND length(jname) <= 30 AND length(city) <= 10), "
    "pass AS (SELECT * FROM (SELECT DISTINCT * FROM table_spj) WHERE qty BETWEEN 0 AND 4294967295 "
    "AND sno IN (SELECT sno FROM s) AND pno IN (SELECT pno FROM p) AND jno IN (SELECT jno FROM j))"
)

# Accepted shipments with their final id, as SQL (used by the tests).
SHIPMENTS_WITH_IDS_SQL = (
    f"WITH {_KEPT_KEYS_SQL}, "
    "acc AS (SELECT * FROM pass QUALIFY id IS NULL OR load_seq = min(load_seq) OVER (PARTITION BY id)), "
    "st AS (SELECT coalesce(max(id), 0) + 1 AS st FROM acc) "
    "SELECT load_seq, coalesce(id, (SELECT st FROM st) + row_number() OVER "
    "(PARTITION BY id IS NULL ORDER BY load_seq) - 1) AS id, id IS NULL AS generated, sno, pno, jno, qty FROM acc"
)

LOAD_SUPPLY_TABLES_SQL = f"SELECT id, sno, pno, jno, qty FROM ({SHIPMENTS_WITH_IDS_SQL})"

SHIPMENT_ID_ASSIGNMENT_SQL = f"SELECT load_seq, id FROM ({SHIPMENTS_WITH_IDS_SQL}) WHERE generated"

ACCEPTED_SUPPLIERS_SQL = (
    "SELECT sno, sname, status, city FROM table_s WHERE sname IS NOT NULL AND status IS NOT NULL "
    "AND city IS NOT NULL AND length(sno) <= 10 AND length(sname) <= 20 AND length(city) <= 20 "
    "QUALIFY row_number() OVER (PARTITION BY sno ORDER BY load_seq) = 1"
)

INSERT_SHIPMENT_BATCHES_STRICT_SQL = (
    f"WITH {_KEPT_KEYS_SQL}, t AS (SELECT DISTINCT * FROM table_spj) "
    "SELECT load_seq, CAST(floor(load_seq / 10) AS BIGINT) AS stmt, sno, pno, jno, qty FROM t "
    "WHERE floor(load_seq / 10) NOT IN (SELECT floor(load_seq / 10) FROM t "
    "WHERE load_seq NOT IN (SELECT load_seq FROM pass))"
)

LOAD_SCHOOL_TABLES_SQL = (
    "WITH c AS (SELECT DISTINCT classno FROM school_class WHERE classno BETWEEN 0 AND 4294967295 "
    "AND length(rtrim(cname, ' ')) <= 20 AND length(rtrim(teacher, ' ')) <= 20 "
    "AND length(rtrim(monitor, ' ')) <= 20) "
    "SELECT sno, rtrim(sname, ' ') AS sname, age, sex = 1 AS sex, rtrim(address, ' ') AS address, classno "
    "FROM student WHERE sno BETWEEN 0 AND 4294967295 AND age BETWEEN 0 AND 4294967295 "
    "AND classno IN (SELECT classno FROM c) AND sex IN (0, 1) AND length(rtrim(sname, ' ')) <= 20 "
    "AND length(rtrim(address, ' ')) <= 50 "
    "QUALIFY row_number() OVER (PARTITION BY sno ORDER BY load_seq) = 1"
)
