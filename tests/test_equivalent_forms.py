"""Different formulations of one question give the same rows (the semi join, inner join and view join
of red-part suppliers; the star join and the composite-key join; DISTINCT and GROUP BY)."""

import os

import pytest
from pyspark.sql import functions as F

from relkit.operators.views import define_view, drop_view
from relkit.plans import common, supply
from relkit.sources.reader import read_table
from relkit.sources.tables import create_table, load_rows
from tests.helpers import bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("tables not present")
    return path


def test_semi_inner_and_view_join_agree(spark, base):
    semi = supply.red_part_suppliers_of_project(spark, base)
    spj = read_table(spark, base, "table_spj")
    red = common.colored_parts(spark, base)
    inner = spj.where(F.col("jno") == "J1").join(red, "pno").select("sno").where(F.col("sno").isNotNull()).distinct()
    define_view(spark, "shipments_v", spj)
    define_view(spark, "red_parts_v", red)
    via_view = spark.sql(
        "SELECT DISTINCT s.sno FROM shipments_v s, red_parts_v r "
        "WHERE s.pno = r.pno AND s.jno = 'J1' AND s.sno IS NOT NULL"
    )
    assert bag(semi.collect()) == bag(inner.collect()) == bag(via_view.collect())
    assert drop_view(spark, "shipments_v") and drop_view(spark, "red_parts_v")


def test_star_join_equals_composite_key_join(spark, base):
    star = supply.projects_with_city_red_part(spark, base)
    pairs = supply.city_supplier_red_part_pairs(spark, base)
    composite = (
        read_table(spark, base, "table_spj").join(pairs, ["sno", "pno"]).select("jno").where(F.col("jno").isNotNull()).distinct()
    )
    assert bag(star.collect()) == bag(composite.collect())


def test_distinct_equals_group_by_keys(spark, base):
    spj = read_table(spark, base, "table_spj").where(F.col("jno") == "J1")
    assert bag(spj.select("sno").distinct().collect()) == bag(spj.groupBy("sno").count().select("sno").collect())


def test_create_table_and_load_rows(spark, tmp_path):
    path = str(tmp_path / "suppliers")
    schema = "sno string, sname string, seq long"
    target = create_table(spark, path, schema)
    assert target.count() == 0
    assert create_table(spark, path, schema).count() == 0
    # Made-up rows: a repeated key and a row failing its rule.
    out = load_rows(spark, [("S1", "a", 2), ("S1", "b", 1), ("S2", None, 3)], schema, target, ["sno"], "seq",
                    F.col("sname").isNotNull())
    assert bag(out.collect()) == bag([("S1", "b", 1)])
