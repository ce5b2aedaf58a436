"""Reports over the loaded tables: monthly flows, sourcing, changes of a project's supply, and classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.views import define_view, drop_view
from relkit.plans.changes import APPLY_SUPPLY_CHANGES_SQL, apply_changes
from relkit.plans.common import NAMED_PROJECT, named_projects
from relkit.plans.loading import (
    DIMENSION_KEYS,
    LOAD_SCHOOL_TABLES_SQL,
    LOAD_SUPPLY_TABLES_SQL,
    SHIPMENTS_WITH_IDS_SQL,
    ShipmentCheck,
    accept_shipments,
    check_shipments,
    kept_rows,
    load_supply,
    school_rows,
    valid_sql,
)
from relkit.sources.snapshots import SnapshotStore


def accepted_shipments(spark: SparkSession, base_dir: str, store: SnapshotStore) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The shipments that a load accepts, without generated ids, and the kept supplier, part and project rows."""
    kept = {t: store.write(kept_rows(spark, base_dir, t), f"{key}_rows") for t, key in DIMENSION_KEYS.items()}
    checked = check_shipments(spark, base_dir, kept, store).rows
    accepted = accept_shipments(ShipmentCheck(store.write(checked, "checked_shipments")), store)
    return accepted.keep_id.unionByName(accepted.need_id), kept


def monthly_supply_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per month, supplier city and project city: shipments, pieces and weight.

    Shipments are added up by their three keys before they meet the suppliers, parts and projects, so a
    supplier with a large share of all rows is folded before any join. Weights are exact decimals.
    """
    rows, kept = accepted_shipments(spark, base_dir, SnapshotStore(spark, "monthly_supply_report", out_dir))
    month = F.trunc(F.to_date("recorded_at"), "month").alias("month")
    sums = rows.groupBy(month, "sno", "pno", "jno").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"))
    weight = (F.col("qty").cast("decimal(19,0)") * F.col("weight").cast("decimal(10,0)")).alias("heavy")
    weighed = sums.join(kept["table_p"].select("pno", "weight"), "pno").select("month", "sno", "jno", "n", "qty", weight)
    return (
        weighed.join(kept["table_s"].select("sno", F.col("city").alias("s_city")), "sno")
        .join(kept["table_j"].select("jno", F.col("city").alias("j_city")), "jno")
        .groupBy("month", "s_city", "j_city")
        .agg(F.sum("n").alias("shipments"), F.sum("qty").alias("qty_sum"), F.sum("heavy").cast("decimal(38,0)").alias("weight_sum"))
    )


def _kept_sql(table: str, key: str, column: str) -> str:
    first = f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_seq) = 1"
    return f"(SELECT {key}, {column} FROM {table} WHERE {valid_sql(table)} {first})"


MONTHLY_SUPPLY_REPORT_SQL = (
    f"WITH l AS ({SHIPMENTS_WITH_IDS_SQL}), t AS (SELECT DISTINCT load_seq, recorded_at FROM table_spj), "
    f"s AS {_kept_sql('table_s', 'sno', 'city')}, p AS {_kept_sql('table_p', 'pno', 'weight')}, j AS {_kept_sql('table_j', 'jno', 'city')}"
    + " SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS month, s.city AS s_city, j.city AS j_city, count(*) AS shipments, "
    "CAST(sum(qty) AS BIGINT) AS qty_sum, CAST(sum(CAST(qty AS HUGEINT) * weight) AS DECIMAL(38,0)) AS weight_sum "
    "FROM l JOIN t USING (load_seq) JOIN s USING (sno) JOIN p USING (pno) JOIN j USING (jno) GROUP BY ALL"
)


def project_part_sourcing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per project and part: how many suppliers deliver it, the main one, its quantity, and the total.

    Each supplier's shipments are added up first; of equal sums, the first supplier number by code points wins.
    """
    rows, _ = accepted_shipments(spark, base_dir, SnapshotStore(spark, "project_part_sourcing", out_dir))
    sums = rows.groupBy("jno", "pno", "sno").agg(F.sum("qty").alias("qty"))
    main = F.min(F.struct((-F.col("qty")).alias("less"), "sno"))
    return sums.groupBy("jno", "pno").agg(F.count(F.lit(1)).alias("suppliers"), main.alias("main"), F.sum("qty").alias("qty_sum")).select(
        "jno", "pno", "suppliers", F.col("main.sno").alias("main_sno"), (-F.col("main.less")).alias("main_qty"), "qty_sum"
    )


PROJECT_PART_SOURCING_SQL = (
    f"WITH b AS (SELECT jno, pno, sno, CAST(sum(qty) AS BIGINT) AS qty FROM ({LOAD_SUPPLY_TABLES_SQL}) GROUP BY ALL) "
    "SELECT jno, pno, count(*) AS suppliers, first(sno ORDER BY qty DESC, sno) AS main_sno, max(qty) AS main_qty, "
    "CAST(sum(qty) AS BIGINT) AS qty_sum FROM b GROUP BY jno, pno"
)

# The view of one project name's shipments, and the view of the state that it is read over.
PROJECT_VIEW, STATE_VIEW, NAMED_VIEW = "named_project_supply", "shipments_as_they_are", "projects_of_that_name"


def named_project_change_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, name: str = NAMED_PROJECT) -> DataFrame:
    """Quantities per supplier and part of the projects called ``name``, before and after the change script.

    One stored view answers for both states: its text names the shipments, and is resolved each time it is read.
    """
    store = SnapshotStore(spark, "named_project_change_report", out_dir)
    load = load_supply(spark, base_dir, store)
    after, _ = apply_changes(spark, base_dir, store, load=load)
    drop_view(spark, PROJECT_VIEW)
    define_view(spark, NAMED_VIEW, named_projects(spark, base_dir, name))
    define_view(spark, STATE_VIEW, load.shipments.select(*after.columns))
    define_view(spark, PROJECT_VIEW, f"SELECT sno, pno, qty FROM {STATE_VIEW} WHERE jno IN (SELECT jno FROM {NAMED_VIEW})")
    try:
        before = _quantities(spark, "qty", "0L")
        define_view(spark, STATE_VIEW, after)
        now = _quantities(spark, "0L", "qty")
        found = before.unionByName(now).groupBy("sno", "pno").agg(F.sum("qty_before").alias("qty_before"), F.sum("qty_after").alias("qty_after"))
        return store.write(found, "report")
    finally:
        for view in (PROJECT_VIEW, STATE_VIEW, NAMED_VIEW):
            drop_view(spark, view)


def _quantities(spark: SparkSession, before: str, after: str) -> DataFrame:
    return spark.table(PROJECT_VIEW).selectExpr("sno", "pno", f"{before} AS qty_before", f"{after} AS qty_after")


_NAMED_SQL = (
    "jno IN (SELECT jno FROM (SELECT jno, jname FROM table_j QUALIFY row_number() OVER (PARTITION BY jno ORDER BY load_seq) = 1) "
    f"WHERE jname = '{NAMED_PROJECT}')"
)
NAMED_PROJECT_CHANGE_REPORT_SQL = (
    "SELECT sno, pno, CAST(coalesce(b.qty, 0) AS BIGINT) AS qty_before, CAST(coalesce(a.qty, 0) AS BIGINT) AS qty_after FROM "
    f"(SELECT sno, pno, sum(qty) AS qty FROM ({LOAD_SUPPLY_TABLES_SQL}) WHERE {_NAMED_SQL} GROUP BY sno, pno) b FULL JOIN "
    f"(SELECT sno, pno, sum(qty) AS qty FROM ({APPLY_SUPPLY_CHANGES_SQL}) WHERE {_NAMED_SQL} GROUP BY sno, pno) a USING (sno, pno)"
)


def class_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every class with its teacher and monitor, its students by sex, and their average age."""
    classes, students = school_rows(spark, base_dir)
    sums = students.groupBy("classno").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sex") == 1).alias("m"), F.count_if(F.col("sex") == 0).alias("f"), F.sum("age").alias("ages")
    )
    number = lambda c: F.coalesce(c, F.lit(0))
    return classes.join(sums, "classno", "left").select(
        "classno", "cname", "teacher", "monitor",
        number("n").alias("students"), number("m").alias("male"), number("f").alias("female"), (F.col("ages") / F.col("n")).alias("avg_age"),
    )


CLASS_OVERVIEW_SQL = (
    "WITH c AS (SELECT classno, rtrim(cname, ' ') AS cname, rtrim(teacher, ' ') AS teacher, rtrim(monitor, ' ') AS monitor FROM school_class "
    "WHERE classno BETWEEN 0 AND 4294967295 AND length(rtrim(cname, ' ')) <= 20 AND length(rtrim(teacher, ' ')) <= 20 "
    "AND length(rtrim(monitor, ' ')) <= 20 QUALIFY row_number() OVER (PARTITION BY classno ORDER BY load_seq) = 1), "
    f"s AS ({LOAD_SCHOOL_TABLES_SQL}) "
    "SELECT c.classno, cname, teacher, monitor, count(s.sno) AS students, count(*) FILTER (WHERE sex) AS male, "
    "count(*) FILTER (WHERE NOT sex) AS female, sum(age) / nullif(count(s.sno), 0) AS avg_age "
    "FROM c LEFT JOIN s ON s.classno = c.classno GROUP BY ALL"
)
