"""Key, reference and domain audits of the raw loads.

Each audit returns the violations as rows, so a data team can count, join or
store them like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.constraints import check_domain, check_foreign_key, check_primary_key, orphan_values
from relkit.plans.common import stored
from relkit.plans.loading import SCHOOL_SPECS, SUPPLY_SPECS
from relkit.sources.reader import read_table
from relkit.sources.snapshots import SnapshotStore

# Table and key column of each primary-key audit.
KEYED_TABLES = [
    ("table_s", "sno"),
    ("table_p", "pno"),
    ("table_j", "jno"),
    ("table_spj", "id"),
    ("school_class", "classno"),
    ("student", "sno"),
]

# Foreign keys of the shipment feed: (column, parent table, parent key).
SHIPMENT_FKS = [("sno", "table_s", "sno"), ("pno", "table_p", "pno"), ("jno", "table_j", "jno")]


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def duplicate_keys(spark: SparkSession, base_dir: str, tables=KEYED_TABLES) -> DataFrame:
    """Key values stored on more than one row: tbl, key_value, n_rows, n_distinct."""
    parts = []
    for table, key in tables:
        df = read_table(spark, base_dir, table).select("load_seq", key)
        parts.append(
            check_primary_key(df, key).select(
                F.lit(table).alias("tbl"), F.col(key).cast("string").alias("key_value"), "n_rows", "n_distinct"
            )
        )
    return _union(parts)


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows, "
    f"count(DISTINCT load_seq) AS n_distinct FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in KEYED_TABLES
)


def orphan_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipment rows whose supplier, part or project key has no parent row at all.

    The three foreign keys are unpivoted to (load_seq, fk, value) rows in one
    scan. Orphan values are found among the distinct (fk, value) pairs, so a
    hot supplier folds map-side, and the (usually small) orphan set is stored
    and then matched back to the rows where they are read. Copies are dropped by
    row number, never by key value, so no task gets all rows of a hot supplier.
    """
    spj = read_table(spark, base_dir, "table_spj")
    refs = spj.select(
        "load_seq",
        F.explode(F.array(*[F.struct(F.lit(fk).alias("fk"), F.col(fk).alias("value")) for fk, _, _ in SHIPMENT_FKS])).alias("r"),
    ).select("load_seq", "r.fk", "r.value").where(F.col("value").isNotNull())
    parents = _union(
        [read_table(spark, base_dir, parent).select(F.lit(fk).alias("fk"), F.col(pk).alias("value")) for fk, parent, pk in SHIPMENT_FKS]
    ).distinct()
    orphans = stored(refs.select("fk", "value").distinct().join(parents, ["fk", "value"], "left_anti"))
    found = refs.join(orphans, ["fk", "value"], "left_semi").select("load_seq", "fk", "value")
    return found.repartition("load_seq").distinct()


ORPHAN_SHIPMENTS_SQL = " UNION ".join(
    f"SELECT load_seq, '{fk}' AS fk, {fk} AS value FROM table_spj "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent})"
    for fk, parent, pk in SHIPMENT_FKS
)


def supply_domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, over-long strings and out-of-range quantities in the raw supply tables."""
    return _union([check_domain(read_table(spark, base_dir, t), spec) for t, spec in SUPPLY_SPECS.items()])


def _domain_sql(table: str, rules: list[tuple[str, str]]) -> str:
    checks = ", ".join(f"{{'col': '{c}', 'rule': {r}}}" for c, r in rules)
    return (
        f"SELECT DISTINCT '{table}' AS tbl, load_seq, v.col AS col, v.rule AS rule FROM "
        f"(SELECT load_seq, unnest([{checks}]) AS v FROM {table}) WHERE v.rule IS NOT NULL"
    )


def _rule(c: str, limit: int | None = None, uint: bool = False, allowed=None, trim: bool = False) -> tuple[str, str]:
    val = f"rtrim({c}, ' ')" if trim else c
    parts = [f"WHEN {c} IS NULL THEN 'null'"]
    if limit:
        parts.append(f"WHEN length({val}) > {limit} THEN 'too_long'")
    if uint:
        parts.append(f"WHEN {c} NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range'")
    if allowed:
        parts.append(f"WHEN {c} NOT IN ({', '.join(map(str, allowed))}) THEN 'out_of_range'")
    return c, "CASE " + " ".join(parts) + " END"


SUPPLY_DOMAIN_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _domain_sql("table_s", [_rule("sno", 10), _rule("sname", 20), _rule("status"), _rule("city", 20)]),
        _domain_sql("table_p", [_rule("pno", 10), _rule("pname", 20), _rule("color", 10), _rule("weight")]),
        _domain_sql("table_j", [_rule("jno", 10), _rule("jname", 30), _rule("city", 10)]),
        _domain_sql(
            "table_spj", [_rule("sno", 10), _rule("pno", 10), _rule("jno", 10), _rule("qty", uint=True)]
        ),
    ]
)


def student_domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """CHAR length, unsigned range, 0/1 flag and NOT NULL violations of class and student rows."""
    return _union([check_domain(read_table(spark, base_dir, t), spec) for t, spec in SCHOOL_SPECS.items()])


STUDENT_DOMAIN_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _domain_sql(
            "school_class",
            [_rule("classno", uint=True)] + [_rule(c, 20, trim=True) for c in ("cname", "teacher", "monitor")],
        ),
        _domain_sql(
            "student",
            [
                _rule("sno", uint=True),
                _rule("sname", 20, trim=True),
                _rule("age", uint=True),
                _rule("sex", allowed=(0, 1)),
                _rule("address", 50, trim=True),
                _rule("classno", uint=True),
            ],
        ),
    ]
)


def student_class_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student rows whose class number matches no class row."""
    students = read_table(spark, base_dir, "student").select("load_seq", "sno", "classno")
    classes = read_table(spark, base_dir, "school_class")
    return check_foreign_key(students, "classno", classes, "classno").distinct()


STUDENT_CLASS_ORPHANS_SQL = (
    "SELECT DISTINCT load_seq, sno, classno FROM student WHERE classno IS NOT NULL "
    "AND classno NOT IN (SELECT classno FROM school_class)"
)


def negative_salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct employee rows with a salary below zero."""
    emp = read_table(spark, base_dir, "employee")
    return emp.where(F.col("salary") < 0).select("eno", "name", "salary", "dno").distinct()


NEGATIVE_SALARIES_SQL = "SELECT DISTINCT eno, name, salary, dno FROM employee WHERE salary < 0"


SUPPLY_TABLES = ["table_s", "table_p", "table_j", "table_spj"]


def quality_summary(dups: DataFrame, orphans: DataFrame, domain: DataFrame, rows_in: DataFrame) -> DataFrame:
    """Counts per (tbl, rule) of the three detailed audits, with the table's row count."""
    counts = _union(
        [
            dups.groupBy("tbl").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", F.lit("duplicate_key")),
            orphans.agg(F.count(F.lit(1)).alias("n"))
            .withColumn("tbl", F.lit("table_spj"))
            .withColumn("rule", F.lit("orphan")),
            domain.groupBy("tbl", "rule").agg(F.count(F.lit(1)).alias("n")),
        ]
    )
    return counts.where(F.col("n") > 0).join(rows_in, "tbl").select("tbl", "rule", "n", "rows_in")


def supply_quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary row per supply table and rule; writes the three detailed audits."""
    store = SnapshotStore(spark, "supply_quality_report", out_dir)
    dups = store.write(duplicate_keys(spark, base_dir, KEYED_TABLES[:4]), "duplicate_keys")
    orphans = store.write(orphan_shipments(spark, base_dir), "orphan_shipments")
    domain = store.write(supply_domain_violations(spark, base_dir), "domain_violations")
    rows_in = _union(
        [
            # dealt out before they are counted, so that no task holds all row numbers of a large file
            read_table(spark, base_dir, t).select("load_seq").repartition("load_seq")
            .agg(F.count_distinct("load_seq").alias("rows_in")).withColumn("tbl", F.lit(t))
            for t in SUPPLY_TABLES
        ]
    )
    return quality_summary(dups, orphans, domain, rows_in)


SUPPLY_QUALITY_REPORT_SQL = (
    f"WITH d AS ({' UNION ALL '.join(DUPLICATE_KEYS_SQL.split(' UNION ALL ')[:4])}), "
    f"o AS ({ORPHAN_SHIPMENTS_SQL}), v AS ({SUPPLY_DOMAIN_VIOLATIONS_SQL}), "
    "c AS (SELECT tbl, 'duplicate_key' AS rule, count(*) AS n FROM d GROUP BY tbl "
    "UNION ALL SELECT 'table_spj', 'orphan', count(*) FROM o "
    "UNION ALL SELECT tbl, rule, count(*) FROM v GROUP BY tbl, rule), "
    "r AS (" + " UNION ALL ".join(
        f"SELECT '{t}' AS tbl, count(DISTINCT load_seq) AS rows_in FROM {t}" for t in SUPPLY_TABLES
    ) + ") SELECT c.tbl, c.rule, c.n, r.rows_in FROM c JOIN r ON c.tbl = r.tbl WHERE c.n > 0"
)
