"""Random small inputs (with nulls and repeats) against brute-force Python versions of the operators."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relkit.operators.mutations import number_rows
from relkit.operators.quantifiers import divide, match_counts, not_exists, not_in

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
ITEMS = st.one_of(st.none(), st.sampled_from(["p1", "p2", "p3"]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@SETTINGS
@given(left=st.lists(KEYS, max_size=8), right=st.lists(KEYS, max_size=6))
def test_not_in_matches_sql_rules(spark, left, right):
    got = sorted(
        (r.k for r in not_in(frame(spark, [(k,) for k in left], "k string"), "k",
                             frame(spark, [(k,) for k in right], "e string"), "e").collect()),
        key=repr,
    )
    if not right:
        want = left
    elif None in right:
        want = []
    else:
        want = [k for k in left if k is not None and k not in right]
    assert got == sorted(want, key=repr)


@SETTINGS
@given(left=st.lists(KEYS, max_size=8), right=st.lists(KEYS, max_size=6))
def test_not_exists_keeps_unmatched_and_null(spark, left, right):
    got = sorted(
        (r.k for r in not_exists(frame(spark, [(k,) for k in left], "k string"),
                                 frame(spark, [(k,) for k in right], "k string"), "k").collect()),
        key=repr,
    )
    want = [k for k in left if k is None or k not in right]
    assert got == sorted(want, key=repr)


@SETTINGS
@given(pairs=st.lists(st.tuples(KEYS, ITEMS), max_size=12), divisor=st.lists(ITEMS, max_size=3))
def test_division_and_counts_match_brute_force(spark, pairs, divisor):
    p = frame(spark, pairs, "jno string, pno string")
    d = frame(spark, [(x,) for x in divisor], "pno string")
    keys = {k for k, _ in pairs if k is not None}
    wanted = {x for x in divisor if x is not None}
    have = {(k, i) for k, i in pairs}
    counts = {k: sum((k, i) in have for i in wanted) for k in keys}
    assert {r.jno: r.matched for r in match_counts(p, d, "jno", "pno").collect()} == counts
    covering = set() if None in divisor else {k for k in keys if counts[k] == len(wanted)}
    assert {r.jno for r in divide(p, d, "jno", "pno").collect()} == covering


@SETTINGS
@given(values=st.sets(st.integers(min_value=-50, max_value=10_000), max_size=40), parts=st.integers(1, 5))
def test_number_rows_is_dense_and_ordered(spark, values, parts):
    df = frame(spark, [(v,) for v in values], "load_seq long").repartition(parts)
    got = sorted((r.load_seq, r.id) for r in number_rows(df, "load_seq", 7, target_blocks=4).collect())
    assert got == [(v, 7 + i) for i, v in enumerate(sorted(values))]


@pytest.mark.parametrize("rows", [[("S2", "P1")], []])
def test_restricted_delete_refuses_while_referenced(spark, tmp_path, rows):
    from relkit.plans.changes import ChangeRefused, delete_supplier_restricted
    from tests.helpers import write_tables

    base = write_tables(spark, str(tmp_path / "t"), {
        "table_s": [(1, "S1", "a", 1, "c"), (2, "S2", "b", 1, "c")],
        "table_spj": [(i, None, s, p, "J1", 1, None) for i, (s, p) in enumerate(rows)] or [(0, None, "S1", "P1", "J1", 1, None)],
    })
    if rows:
        with pytest.raises(ChangeRefused):
            delete_supplier_restricted(spark, base, str(tmp_path / "out"))
    else:
        left = delete_supplier_restricted(spark, base, str(tmp_path / "out"))
        assert sorted(r.sno for r in left.collect()) == ["S1"]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 30), st.sampled_from(["x", "y", None])),
                     max_size=15, unique_by=lambda r: r[1]))
def test_first_valid_row_per_key(spark, rows):
    from pyspark.sql import functions as F

    from relkit.operators.mutations import insert_ignore

    df = frame(spark, rows, "k string, seq long, v string")
    got = sorted(map(tuple, insert_ignore(None, df, ["k"], "seq", F.col("v").isNotNull()).collect()))
    best = {}
    for k, seq, v in rows:
        if v is not None and (k not in best or seq < best[k][1]):
            best[k] = (k, seq, v)
    assert got == sorted(best.values())
