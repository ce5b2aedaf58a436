"""Selection, join, aggregate and quantified queries over the supply tables.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame. Keys
compare exactly: case, blanks and Unicode variants are different keys. Where
a supplier, part or project attribute is needed, it comes from that key's
row with the smallest ``load_seq`` (the first load; later corrections do not
change it).

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests run it on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.quantifiers import (
    divide,
    divide_per_group,
    having_all,
    match_counts,
    not_exists,
    not_in,
    semi_join,
)
from relkit.plans.common import (
    CITY,
    NAMED_PROJECT,
    PROJECT,
    RED,
    SUPPLIER,
    city_suppliers,
    colored_parts,
    first_of,
    named_projects,
    shipment_rows,
    shipments,
)
from relkit.plans.loading import looked_up
from relkit.sources.reader import read_table

#: Suppliers of a block, about, that is paired with all parts.
PAIRED = 100


def _first(table: str, key: str) -> str:
    """SQL for the first row (smallest load_seq) of each key of ``table``."""
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY load_seq) = 1)"
    )


_CITY_S = f"(SELECT sno FROM {_first('table_s', 'sno')} WHERE city = '{CITY}')"
_RED_P = f"(SELECT pno FROM {_first('table_p', 'pno')} WHERE color = '{RED}')"
_NAMED_J = f"(SELECT jno FROM {_first('table_j', 'jno')} WHERE jname = '{NAMED_PROJECT}')"
_SPJ = "(SELECT DISTINCT * FROM table_spj)"


def _distinct_nonnull(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


# ---------------------------------------------------------------- selection


def suppliers_of_project(spark: SparkSession, base_dir: str, jno: str = PROJECT) -> DataFrame:
    """Distinct suppliers shipping to one project."""
    return _distinct_nonnull(shipments(spark, base_dir).where(F.col("jno") == jno), "sno")


SUPPLIERS_OF_PROJECT_SQL = (
    f"SELECT DISTINCT sno FROM table_spj WHERE jno = '{PROJECT}' AND sno IS NOT NULL"
)


def suppliers_of_part_to_project(
    spark: SparkSession, base_dir: str, pno: str = "P1", jno: str = PROJECT
) -> DataFrame:
    """Distinct suppliers shipping one part to one project (a conjunctive filter)."""
    rows = shipments(spark, base_dir).where((F.col("jno") == jno) & (F.col("pno") == pno))
    return _distinct_nonnull(rows, "sno")


SUPPLIERS_OF_PART_TO_PROJECT_SQL = (
    f"SELECT DISTINCT sno FROM table_spj WHERE jno = '{PROJECT}' AND pno = 'P1' AND sno IS NOT NULL"
)


def projects_of_supplier(spark: SparkSession, base_dir: str, sno: str = SUPPLIER) -> DataFrame:
    """Project number of every shipment of one supplier, duplicates kept."""
    return shipment_rows(spark, base_dir, F.col("sno") == sno, ["jno"]).select("jno")


PROJECTS_OF_SUPPLIER_SQL = f"SELECT jno FROM {_SPJ} WHERE sno = '{SUPPLIER}'"


def supplier_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name and city of every supplier (its first row), duplicates kept."""
    return first_of(spark, base_dir, "table_s", "sno", ["sname", "city"]).select("sname", "city")


SUPPLIER_LISTING_SQL = f"SELECT sname, city FROM {_first('table_s', 'sno')}"


def part_project_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (part, project) pairs that occur in the shipments."""
    return (
        shipments(spark, base_dir)
        .select("pno", "jno")
        .where(F.col("pno").isNotNull() & F.col("jno").isNotNull())
        .distinct()
    )


PART_PROJECT_PAIRS_SQL = (
    "SELECT DISTINCT pno, jno FROM table_spj WHERE pno IS NOT NULL AND jno IS NOT NULL"
)


def supplier_part_kind_count(spark: SparkSession, base_dir: str, sno: str = SUPPLIER) -> DataFrame:
    """How many distinct parts one supplier ships, as one row (0 when none)."""
    rows = shipments(spark, base_dir).where(F.col("sno") == sno)
    return rows.agg(F.count_distinct("pno").alias("part_kinds"))


SUPPLIER_PART_KIND_COUNT_SQL = (
    f"SELECT count(DISTINCT pno) AS part_kinds FROM table_spj WHERE sno = '{SUPPLIER}'"
)


def parts_by_color_collated(spark: SparkSession, base_dir: str, color: str = "red") -> DataFrame:
    """Parts whose colour equals ``color`` ignoring case, accents, width and trailing blanks.

    Uses Spark's ICU collation at primary strength (``UNICODE_CI_AI``) after
    removing trailing U+0020 blanks; leading blanks and other characters
    still count.
    """
    parts = first_of(spark, base_dir, "table_p", "pno", ["color"])
    same = F.collate(F.rtrim("color"), "UNICODE_CI_AI") == F.lit(color)
    return parts.where(same).select("pno", "color")


# ---------------------------------------------------------------- joins


def red_part_suppliers_of_project(
    spark: SparkSession, base_dir: str, jno: str = PROJECT, color: str = RED
) -> DataFrame:
    """Distinct suppliers shipping a red part to one project (``IN`` as a semi join)."""
    rows = shipments(spark, base_dir).where(F.col("jno") == jno).select("sno", "pno")
    return _distinct_nonnull(semi_join(rows, colored_parts(spark, base_dir, color), "pno"), "sno")


RED_PART_SUPPLIERS_OF_PROJECT_SQL = (
    f"SELECT DISTINCT sno FROM table_spj WHERE jno = '{PROJECT}' AND sno IS NOT NULL "
    f"AND pno IN {_RED_P}"
)


def projects_with_city_supplier(spark: SparkSession, base_dir: str, city: str = CITY) -> DataFrame:
    """Distinct projects receiving a shipment from a supplier in the city.

    The semi join comes first: when the city's supplier set is small,
    adaptive execution broadcasts it and the join is a map-side filter, so
    only the surviving project keys are shuffled (partially aggregated).
    """
    rows = shipments(spark, base_dir).select("sno", "jno").where(F.col("jno").isNotNull())
    return semi_join(rows, city_suppliers(spark, base_dir, city), "sno").select("jno").distinct()


PROJECTS_WITH_CITY_SUPPLIER_SQL = (
    f"SELECT DISTINCT jno FROM table_spj WHERE jno IS NOT NULL AND sno IN {_CITY_S}"
)


def projects_with_city_red_part(
    spark: SparkSession, base_dir: str, city: str = CITY, color: str = RED
) -> DataFrame:
    """Distinct projects receiving a red part from a supplier in the city (a star join)."""
    return _city_red_projects(spark, base_dir, city, color).where(F.col("jno").isNotNull()).distinct()


def _city_red_projects(spark: SparkSession, base_dir: str, city: str = CITY, color: str = RED) -> DataFrame:
    """jno of shipments whose supplier is in the city and whose part is red (null kept)."""
    rows = shipments(spark, base_dir).select("sno", "pno", "jno")
    rows = semi_join(rows, city_suppliers(spark, base_dir, city), "sno")
    rows = semi_join(rows, colored_parts(spark, base_dir, color), "pno")
    return rows.select("jno")


PROJECTS_WITH_CITY_RED_PART_SQL = (
    f"SELECT DISTINCT jno FROM table_spj WHERE jno IS NOT NULL AND sno IN {_CITY_S} "
    f"AND pno IN {_RED_P}"
)


def city_supplier_red_part_pairs(
    spark: SparkSession, base_dir: str, city: str = CITY, color: str = RED
) -> DataFrame:
    """Every (supplier in the city, red part) pair, shipped or not.

    The result is by definition the product of the two key sets, so its
    size is the product of theirs; both sides are de-duplicated first.
    Suppliers are paired in blocks: each part comes with a whole block, then the next part with the
    same block. Such short repeating sequences take a columnar file far less than a byte a pair.
    """
    suppliers, parts = city_suppliers(spark, base_dir, city), colored_parts(spark, base_dir, color)
    n = suppliers.count() // PAIRED + 1
    block = F.pmod(F.xxhash64("sno"), F.lit(n))
    blocks = suppliers.groupBy(block.alias("block")).agg(F.collect_list(F.struct("sno")).alias("rows"))
    return blocks.repartition(n).crossJoin(looked_up(parts)).select(F.explode("rows").alias("row"), "pno").select("row.sno", "pno")


CITY_SUPPLIER_RED_PART_PAIRS_SQL = f"SELECT s.sno, p.pno FROM {_CITY_S} s, {_RED_P} p"


def parts_from_city_suppliers(spark: SparkSession, base_dir: str, city: str = CITY) -> DataFrame:
    """Distinct parts shipped by suppliers in the city."""
    rows = shipments(spark, base_dir).select("sno", "pno").where(F.col("pno").isNotNull())
    return semi_join(rows, city_suppliers(spark, base_dir, city), "sno").select("pno").distinct()


def project_parts_not_from_city(spark: SparkSession, base_dir: str, city: str = CITY) -> DataFrame:
    """(jno, pno) pairs that no supplier in the city ships (an anti join on two columns).

    Shipments of unknown suppliers count as coming from outside. Both sides are
    distinct pairs, so a hot project or part is folded on the map tasks first.
    """
    rows = shipments(spark, base_dir).select("jno", "pno", "sno").dropna(subset=["jno", "pno"])
    inside = semi_join(rows, city_suppliers(spark, base_dir, city), "sno").select("jno", "pno").distinct()
    return not_exists(rows.select("jno", "pno").distinct(), inside, ["jno", "pno"])


PROJECT_PARTS_NOT_FROM_CITY_SQL = (
    "SELECT DISTINCT jno, pno FROM table_spj WHERE jno IS NOT NULL AND pno IS NOT NULL EXCEPT "
    f"SELECT jno, pno FROM table_spj WHERE sno IN {_CITY_S}"
)


def supplier_city_suppliers_of_part(
    spark: SparkSession, base_dir: str, city: str = CITY, pno: str = "P1"
) -> DataFrame:
    """Suppliers in the city that ship one part to any project, with their names."""
    suppliers = first_of(spark, base_dir, "table_s", "sno", ["sname", "city"]).where(F.col("city") == city)
    shippers = _distinct_nonnull(shipments(spark, base_dir).where(F.col("pno") == pno), "sno")
    return semi_join(suppliers, shippers, "sno").select("sno", "sname")


SUPPLIER_CITY_SUPPLIERS_OF_PART_SQL = (
    f"SELECT sno, sname FROM {_first('table_s', 'sno')} WHERE city = '{CITY}' "
    "AND sno IN (SELECT sno FROM table_spj WHERE pno = 'P1')"
)


PARTS_FROM_CITY_SUPPLIERS_SQL = (
    f"SELECT DISTINCT pno FROM table_spj WHERE pno IS NOT NULL AND sno IN {_CITY_S}"
)


def project_names_with_city_supplier(spark: SparkSession, base_dir: str, city: str = CITY) -> DataFrame:
    """Projects (number and first-row name) that use parts of a supplier in the city.

    A chain of ``IN`` subqueries: projects IN (shipments whose sno IN city suppliers).
    """
    projects = first_of(spark, base_dir, "table_j", "jno", ["jname"])
    return semi_join(projects, projects_with_city_supplier(spark, base_dir, city), "jno")


PROJECT_NAMES_WITH_CITY_SUPPLIER_SQL = (
    f"SELECT jno, jname FROM {_first('table_j', 'jno')} WHERE jno IN "
    f"(SELECT jno FROM table_spj WHERE sno IN {_CITY_S})"
)


def projects_without_city_red_part(
    spark: SparkSession, base_dir: str, city: str = CITY, color: str = RED
) -> DataFrame:
    """Projects in the shipments that use no red part from the city, by ``NOT IN``.

    Candidates include a null project; SQL ``NOT IN`` rules decide what a
    null on either side does.
    """
    candidates = shipments(spark, base_dir).select("jno").distinct()
    return not_in(candidates, "jno", _city_red_projects(spark, base_dir, city, color), "jno")


PROJECTS_WITHOUT_CITY_RED_PART_SQL = (
    "SELECT DISTINCT jno FROM table_spj WHERE jno NOT IN "
    f"(SELECT jno FROM table_spj WHERE sno IN {_CITY_S} AND pno IN {_RED_P})"
)


def projects_without_city_supplier(spark: SparkSession, base_dir: str, city: str = CITY) -> DataFrame:
    """Projects in the shipments that receive nothing from the city, by ``NOT EXISTS``."""
    candidates = shipments(spark, base_dir).select("jno").distinct()
    return not_exists(candidates, projects_with_city_supplier(spark, base_dir, city), "jno")


PROJECTS_WITHOUT_CITY_SUPPLIER_SQL = (
    "SELECT DISTINCT jno FROM table_spj t WHERE NOT EXISTS (SELECT 1 FROM table_spj u "
    f"WHERE u.jno = t.jno AND u.sno IN {_CITY_S})"
)


def idle_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered projects without any shipment."""
    projects = first_of(spark, base_dir, "table_j", "jno", ["jname"])
    shipped = shipments(spark, base_dir).select("jno").where(F.col("jno").isNotNull()).distinct()
    return not_exists(projects, shipped, "jno")


IDLE_PROJECTS_SQL = (
    f"SELECT jno, jname FROM {_first('table_j', 'jno')} j WHERE NOT EXISTS "
    "(SELECT 1 FROM table_spj s WHERE s.jno = j.jno)"
)


def denormalized_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shipment (one per load_seq) with its supplier, part and project attributes.

    Left joins keep orphans; the dimension sides are first rows per key, so
    no join multiplies a shipment.
    """
    s = first_of(spark, base_dir, "table_s", "sno", ["sname", "city"]).withColumnRenamed("city", "s_city")
    p = first_of(spark, base_dir, "table_p", "pno", ["pname", "color", "weight"])
    j = first_of(spark, base_dir, "table_j", "jno", ["jname", "city"]).withColumnRenamed("city", "j_city")
    rows = shipment_rows(spark, base_dir)
    return (
        rows.join(s, "sno", "left")
        .join(p, "pno", "left")
        .join(j, "jno", "left")
        .select(
            "load_seq", "id", "sno", "pno", "jno", "qty", "recorded_at",
            "sname", "s_city", "pname", "color", "weight", "jname", "j_city",
        )
    )


def denormalized_shipments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide shipment table as a snapshot and return it."""
    from relkit.sources.snapshots import SnapshotStore

    store = SnapshotStore(spark, "denormalized_shipments", out_dir)
    return store.write(denormalized_rows(spark, base_dir), "shipments_wide")


DENORMALIZED_SHIPMENTS_SQL = (
    "SELECT t.load_seq, t.id, t.sno, t.pno, t.jno, t.qty, t.recorded_at, s.sname, s.city AS s_city, "
    "p.pname, p.color, p.weight, j.jname, j.city AS j_city "
    f"FROM {_SPJ} t LEFT JOIN {_first('table_s', 'sno')} s ON t.sno = s.sno "
    f"LEFT JOIN {_first('table_p', 'pno')} p ON t.pno = p.pno "
    f"LEFT JOIN {_first('table_j', 'jno')} j ON t.jno = j.jno"
)


# ---------------------------------------------------------------- aggregates


def project_quantity_by_part_name(spark: SparkSession, base_dir: str, jno: str = "J2") -> DataFrame:
    """Total quantity per part name for one project; same-named parts merge."""
    rows = shipment_rows(spark, base_dir, F.col("jno") == jno, ["pno", "qty"])
    names = first_of(spark, base_dir, "table_p", "pno", ["pname"])
    return rows.join(names, "pno").groupBy("pname").agg(F.sum("qty").alias("qty_sum"))


PROJECT_QUANTITY_BY_PART_NAME_SQL = (
    f"SELECT p.pname, CAST(sum(t.qty) AS BIGINT) AS qty_sum FROM {_SPJ} t "
    f"JOIN {_first('table_p', 'pno')} p ON t.pno = p.pno WHERE t.jno = 'J2' GROUP BY p.pname"
)


def named_project_view(spark: SparkSession, base_dir: str, name: str = NAMED_PROJECT) -> DataFrame:
    """The view of shipments (sno, pno, qty; one per load_seq) to projects with that name."""
    rows = shipments(spark, base_dir).select("load_seq", "sno", "pno", "jno", "qty")
    rows = semi_join(rows, named_projects(spark, base_dir, name), "jno")
    return rows.distinct().select("sno", "pno", "qty")


def named_project_quantity_by_part(spark: SparkSession, base_dir: str, name: str = NAMED_PROJECT) -> DataFrame:
    """Through the named-project view: total quantity per part."""
    return named_project_view(spark, base_dir, name).groupBy("pno").agg(F.sum("qty").alias("qty_sum"))


NAMED_PROJECT_QUANTITY_BY_PART_SQL = (
    f"SELECT pno, CAST(sum(qty) AS BIGINT) AS qty_sum FROM {_SPJ} WHERE jno IN {_NAMED_J} GROUP BY pno"
)


def named_project_rows_of_supplier(
    spark: SparkSession, base_dir: str, sno: str = SUPPLIER, name: str = NAMED_PROJECT
) -> DataFrame:
    """Through the named-project view: part and quantity of one supplier's rows."""
    return named_project_view(spark, base_dir, name).where(F.col("sno") == sno).select("pno", "qty")


NAMED_PROJECT_ROWS_OF_SUPPLIER_SQL = (
    f"SELECT pno, qty FROM {_SPJ} WHERE jno IN {_NAMED_J} AND sno = '{SUPPLIER}'"
)


def repeated_shipment_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sno, pno, jno) triples shipped on two or more distinct load_seq."""
    filled = F.col("sno").isNotNull() & F.col("pno").isNotNull() & F.col("jno").isNotNull()
    rows = shipment_rows(spark, base_dir, filled, ["sno", "pno", "jno", "qty"])
    return (
        rows.groupBy("sno", "pno", "jno")
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum("qty").alias("qty_sum"))
        .where(F.col("shipments") >= 2)
    )


REPEATED_SHIPMENT_TRIPLES_SQL = (
    "SELECT sno, pno, jno, count(*) AS shipments, CAST(sum(qty) AS BIGINT) AS qty_sum FROM "
    f"{_SPJ} WHERE sno IS NOT NULL AND pno IS NOT NULL AND jno IS NOT NULL "
    "GROUP BY sno, pno, jno HAVING count(*) >= 2"
)


# ---------------------------------------------------------------- division


def _supplier_parts(spark: SparkSession, base_dir: str, sno: str) -> DataFrame:
    return shipments(spark, base_dir).where(F.col("sno") == sno).select("pno")


def project_match_counts(spark: SparkSession, base_dir: str, sno: str = SUPPLIER) -> DataFrame:
    """Per project, how many of one supplier's part kinds it receives, zeros included."""
    pairs = shipments(spark, base_dir).select("jno", "pno")
    return match_counts(pairs, _supplier_parts(spark, base_dir, sno), "jno", "pno")


PROJECT_MATCH_COUNTS_SQL = (
    "WITH d AS (SELECT DISTINCT pno FROM table_spj WHERE sno = 'S1' AND pno IS NOT NULL), "
    "c AS (SELECT DISTINCT jno FROM table_spj WHERE jno IS NOT NULL) "
    "SELECT c.jno, (SELECT count(*) FROM d WHERE EXISTS (SELECT 1 FROM table_spj t "
    "WHERE t.jno = c.jno AND t.pno = d.pno)) AS matched FROM c"
)


def projects_using_all_supplier_parts(spark: SparkSession, base_dir: str, sno: str = SUPPLIER) -> DataFrame:
    """Relational division: projects receiving every part kind one supplier ships."""
    pairs = shipments(spark, base_dir).select("jno", "pno")
    return divide(pairs, _supplier_parts(spark, base_dir, sno), "jno", "pno")


PROJECTS_USING_ALL_SUPPLIER_PARTS_SQL = (
    "SELECT DISTINCT jno FROM table_spj c WHERE jno IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM (SELECT DISTINCT pno FROM table_spj WHERE sno = 'S1') d WHERE NOT EXISTS ("
    "SELECT 1 FROM table_spj t WHERE t.jno = c.jno AND t.pno = d.pno))"
)


def projects_having_both_parts(spark: SparkSession, base_dir: str, parts=("P1", "P2")) -> DataFrame:
    """Projects receiving each of a fixed list of parts, by self semi join."""
    return having_all(shipments(spark, base_dir), "jno", "pno", list(parts))


PROJECTS_HAVING_BOTH_PARTS_SQL = (
    "SELECT DISTINCT jno FROM table_spj WHERE pno = 'P1' AND jno IS NOT NULL "
    "AND jno IN (SELECT jno FROM table_spj WHERE pno = 'P2')"
)


def supplier_part_containment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Division for every supplier at once: (sno, jno, n_parts) where jno gets all of sno's parts."""
    rows = shipments(spark, base_dir)
    return divide_per_group(rows.select("jno", "pno"), rows.select("sno", "pno"), "jno", "sno", "pno")


SUPPLIER_PART_CONTAINMENT_SQL = (
    "WITH sp AS (SELECT DISTINCT sno, pno FROM table_spj WHERE sno IS NOT NULL AND pno IS NOT NULL), "
    "jp AS (SELECT DISTINCT jno, pno FROM table_spj WHERE jno IS NOT NULL AND pno IS NOT NULL), "
    "n AS (SELECT sno, count(*) AS n_parts FROM sp GROUP BY sno) "
    "SELECT sp.sno, jp.jno, n.n_parts FROM sp JOIN jp ON sp.pno = jp.pno JOIN n ON n.sno = sp.sno "
    "GROUP BY sp.sno, jp.jno, n.n_parts HAVING count(*) = n.n_parts"
)


def project_supply_summary(spark: SparkSession, base_dir: str, sno: str = SUPPLIER) -> DataFrame:
    """Per project: shipments, distinct suppliers and parts, total quantity, and division flag.

    Each measure is its own aggregate over the smallest input that answers
    it (rows per load_seq, distinct supplier pairs, distinct part pairs), and
    the per-project results are joined on jno. This avoids expanding every
    row once per distinct aggregate.
    """
    raw = shipments(spark, base_dir).where(F.col("jno").isNotNull())
    rows = (
        shipment_rows(spark, base_dir, F.col("jno").isNotNull(), ["jno", "qty"])
        .groupBy("jno")
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum("qty").alias("qty_sum"))
    )
    suppliers = (
        raw.select("jno", "sno").distinct().groupBy("jno").agg(F.count("sno").alias("suppliers"))
    )
    parts = raw.select("jno", "pno").distinct().groupBy("jno").agg(F.count("pno").alias("parts"))
    covers = projects_using_all_supplier_parts(spark, base_dir, sno).withColumn("covers_s1", F.lit(True))
    return (
        rows.join(suppliers, "jno")
        .join(parts, "jno")
        .join(covers, "jno", "left")
        .select(
            "jno", "shipments", "suppliers", "parts", "qty_sum",
            F.coalesce(F.col("covers_s1"), F.lit(False)).alias("covers_s1"),
        )
    )


PROJECT_SUPPLY_SUMMARY_SQL = (
    f"WITH r AS {_SPJ}, cov AS ({PROJECTS_USING_ALL_SUPPLIER_PARTS_SQL}) "
    "SELECT jno, count(*) AS shipments, count(DISTINCT sno) AS suppliers, count(DISTINCT pno) AS parts, "
    "CAST(sum(qty) AS BIGINT) AS qty_sum, jno IN (SELECT jno FROM cov) AS covers_s1 "
    "FROM r WHERE jno IS NOT NULL GROUP BY jno"
)


# ---------------------------------------------------------------- staff


def department_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, highest and lowest salary per (dno, name) department row.

    Grouped by key and name, so same-named departments stay apart; the
    average is the exact decimal sum over the count, returned as a double.
    Salaries are aggregated per department number before the join, so a
    department with a large share of the staff costs one row in the join,
    and each same-numbered (dno, name) row receives the same figures.
    """
    emp = read_table(spark, base_dir, "employee").distinct().select("dno", "salary")
    dept = read_table(spark, base_dir, "department").select("dno", "name").distinct()
    per_dno = (
        emp.where(F.col("dno").isNotNull())
        .groupBy("dno")
        .agg(
            F.sum("salary").alias("_sum"),
            F.count("salary").alias("_n"),
            F.max("salary").alias("max_salary"),
            F.min("salary").alias("min_salary"),
        )
    )
    return per_dno.join(dept, "dno").select(
        "dno",
        "name",
        (F.col("_sum").cast("double") / F.col("_n")).alias("avg_salary"),
        "max_salary",
        "min_salary",
    )


DEPARTMENT_SALARY_STATS_SQL = (
    "SELECT d.dno, d.name, CAST(sum(e.salary) AS DOUBLE) / count(e.salary) AS avg_salary, "
    "max(e.salary) AS max_salary, min(e.salary) AS min_salary "
    "FROM (SELECT DISTINCT * FROM employee) e JOIN (SELECT DISTINCT dno, name FROM department) d "
    "ON e.dno = d.dno GROUP BY d.dno, d.name"
)
