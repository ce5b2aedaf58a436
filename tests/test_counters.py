"""Jobs whose generated ids have no fixed assignment: check them against exact properties."""

import os

import pytest

from relkit.plans import changes
from relkit.plans.supply import PROJECT_MATCH_COUNTS_SQL
from tests.helpers import bag, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("tables not present")
    return path


def test_project_counters_number_each_project_once(spark, base):
    rows = changes.materialize_project_counters(spark, base).collect()
    projects = duck(base).sql("SELECT DISTINCT jno FROM table_spj WHERE jno IS NOT NULL").fetchall()
    assert sorted(r.id for r in rows) == list(range(1, len(projects) + 1))
    assert sorted(r.jno for r in rows) == sorted(p[0] for p in projects)
    assert {r.cnt for r in rows} == {0}


def test_division_counters_equal_match_counts(spark, base):
    rows = changes.division_counters(spark, base).collect()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    want = duck(base).sql(PROJECT_MATCH_COUNTS_SQL).fetchall()
    assert bag((r.jno, r.cnt) for r in rows) == bag(want)
