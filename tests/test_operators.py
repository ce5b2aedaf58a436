"""Edge cases of the operators on small hand-built tables."""

import pytest
from pyspark.sql import functions as F
from relkit.operators.constraints import TableSpec, check_domain, check_primary_key
from relkit.operators.mutations import (
    delete_where,
    delete_with_dependents,
    increment_by_key,
    insert_ignore,
    number_rows,
    update_where,
)
from relkit.operators.quantifiers import (
    divide,
    divide_per_group,
    having_all,
    match_counts,
    not_exists,
    not_in,
)
from relkit.sources.snapshots import SnapshotStore
from tests.helpers import bag


def keys(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def col_set(df, c):
    return sorted((r[c] for r in df.collect()), key=repr)


class TestNotIn:
    def test_null_on_right_returns_nothing(self, spark):
        out = not_in(keys(spark, ["1", "2", None]), "k", keys(spark, ["1", None], "e"), "e")
        assert out.count() == 0

    def test_null_on_left_dropped_unless_right_empty(self, spark):
        out = not_in(keys(spark, ["1", "2", None]), "k", keys(spark, ["1"], "e"), "e")
        assert col_set(out, "k") == ["2"]
        out = not_in(keys(spark, ["1", "2", None]), "k", keys(spark, [], "e"), "e")
        assert col_set(out, "k") == ["1", "2", None]

    def test_not_exists_keeps_null_left_key(self, spark):
        out = not_exists(keys(spark, ["1", "2", None]), keys(spark, ["1", None]), "k")
        assert col_set(out, "k") == ["2", None]


def pairs(spark, rows):
    return spark.createDataFrame(rows, "jno string, pno string")


class TestDivision:
    def test_counts_keep_zeros_and_ignore_repeats(self, spark):
        p = pairs(spark, [("J1", "P1"), ("J1", "P1"), ("J1", "P2"), ("J2", "P3"), ("J3", None)])
        d = keys(spark, ["P1", "P2", "P2"], "pno")
        got = {r.jno: r.matched for r in match_counts(p, d, "jno", "pno").collect()}
        assert got == {"J1": 2, "J2": 0, "J3": 0}

    def test_empty_divisor_keeps_every_candidate(self, spark):
        p = pairs(spark, [("J1", "P1"), ("J2", "P3"), (None, "P1")])
        assert col_set(divide(p, keys(spark, [], "pno"), "jno", "pno"), "jno") == ["J1", "J2"]

    def test_null_in_divisor_keeps_nothing(self, spark):
        p = pairs(spark, [("J1", "P1"), ("J2", "P3")])
        assert divide(p, keys(spark, ["P1", None], "pno"), "jno", "pno").count() == 0

    def test_null_key_never_returned(self, spark):
        p = pairs(spark, [(None, "P1"), ("J1", "P1")])
        assert col_set(divide(p, keys(spark, ["P1"], "pno"), "jno", "pno"), "jno") == ["J1"]

    def test_having_all(self, spark):
        p = pairs(spark, [("J1", "P1"), ("J1", "P2"), ("J2", "P1"), (None, "P1"), (None, "P2")])
        assert col_set(having_all(p, "jno", "pno", ["P1", "P2"]), "jno") == ["J1"]

    def test_per_group_matches_brute_force(self, spark):
        import random

        rnd = random.Random(7)
        rows = [
            (rnd.choice("ABCD"), rnd.choice(["P1", "P2", "P3", "P4"]), rnd.choice(["J1", "J2", "J3", "J4", "J5"]))
            for _ in range(60)
        ]
        df = spark.createDataFrame(rows, "sno string, pno string, jno string")
        got = bag(divide_per_group(df.select("jno", "pno"), df.select("sno", "pno"), "jno", "sno", "pno").collect())
        sp = {}
        jp = set()
        for s, p, j in rows:
            sp.setdefault(s, set()).add(p)
            jp.add((j, p))
        want = bag(
            (s, j, len(ps))
            for s, ps in sp.items()
            for j in {j for _, _, j in rows}
            if all((j, p) in jp for p in ps)
        )
        assert got == want


class TestMutations:
    def test_null_condition_neither_updates_nor_deletes(self, spark):
        df = spark.createDataFrame([("P1", "红"), ("P2", None), ("P3", "蓝")], "pno string, color string")
        up = update_where(df, {"color": F.lit("蓝")}, F.col("color") == "红")
        assert bag(up.collect()) == bag([("P1", "蓝"), ("P2", None), ("P3", "蓝")])
        kept = delete_where(df, F.col("color") == "红")
        assert col_set(kept, "pno") == ["P2", "P3"]

    def test_insert_ignore_first_valid_row_wins(self, spark):
        target = spark.createDataFrame([("S1", "old", 1)], "sno string, sname string, seq long")
        batch = spark.createDataFrame(
            [("S1", "new", 2), ("S2", None, 3), ("S2", "b", 5), ("S2", "a", 4)], "sno string, sname string, seq long"
        )
        out = insert_ignore(target, batch, "sno", "seq", F.col("sname").isNotNull())
        assert bag(out.collect()) == bag([("S1", "old", 1), ("S2", "a", 4)])

    def test_number_rows_ignores_partitioning(self, spark):
        df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("load_seq"))
        a = number_rows(df.repartition(1), "load_seq", 101, target_blocks=3)
        b = number_rows(df.repartition(13), "load_seq", 101, max_block_size=64)
        rows_a = sorted(map(tuple, a.collect()))
        assert rows_a == sorted(map(tuple, b.collect()))
        assert [r[1] for r in rows_a] == list(range(101, 5101))

    def test_number_rows_moves_no_row_when_places_are_stored(self, spark, tmp_path):
        values = [-4097, -64, -1, 0, 1, 62, 63, 64, 127, 4095, 4096, 9000, 1 << 40]
        df = spark.createDataFrame([(v, "x") for v in values], "load_seq long, word string").repartition(3)
        out = number_rows(df, "load_seq", 7, store=SnapshotStore(spark, "numbers", str(tmp_path)))
        assert sorted((r.load_seq, r.id) for r in out.collect()) == [(v, 7 + i) for i, v in enumerate(values)]
        assert "row_number" not in out._jdf.queryExecution().toString()

    def test_number_rows_with_hash_blocks_gives_one_to_n(self, spark):
        df = keys(spark, [f"J{i}" for i in range(300)], "jno")
        out = number_rows(df, "jno", 1, block=F.pmod(F.xxhash64("jno"), F.lit(7)))
        assert sorted(r.id for r in out.collect()) == list(range(1, 301))

    def test_cascade_and_increment(self, spark):
        s = keys(spark, ["S1", "S2"], "sno")
        spj = spark.createDataFrame([("S1", 1), ("S2", 2), (None, 3), (" S2", 4)], "sno string, n int")
        new_s, (new_spj,) = delete_with_dependents(s, "sno", [(spj, "sno")], F.col("sno") == "S2")
        assert col_set(new_s, "sno") == ["S1"]
        assert sorted(r.n for r in new_spj.collect()) == [1, 3, 4]
        cnt = spark.createDataFrame([("J1", 0), ("J2", 0)], "jno string, cnt long")
        hits = keys(spark, ["J1", "J1", "J3"], "jno")
        assert bag(increment_by_key(cnt, hits, "jno", "cnt").collect()) == bag([("J1", 2), ("J2", 0)])


class TestConstraints:
    def test_lengths_count_characters_and_uint_range(self, spark):
        spec = TableSpec("t", ("sno",), ("sno", "qty"), {"sno": 10}, ("qty",))
        # Made-up rows: 10 and 11 Chinese characters, and quantities just outside the range.
        df = spark.createDataFrame(
            [(1, "天" * 10, 0), (2, "天" * 11, 4294967295), (3, "S1", -1), (4, None, 4294967296), (4, None, 4294967296)],
            "load_seq long, sno string, qty long",
        )
        got = bag(check_domain(df, spec).collect())
        assert got == bag(
            [("t", 2, "sno", "too_long"), ("t", 3, "qty", "out_of_range"), ("t", 4, "sno", "null"), ("t", 4, "qty", "out_of_range")]
        )

    def test_char_columns_ignore_trailing_blanks(self, spark):
        spec = TableSpec("c", ("k",), ("name",), {"name": 3}, char_columns=True)
        df = spark.createDataFrame([(1, "abc   "), (2, "abcd"), (3, " ab")], "load_seq long, name string")
        assert bag(check_domain(df, spec).collect()) == bag([("c", 2, "name", "too_long")])

    def test_primary_key_counts_rows_and_distinct_ids(self, spark):
        df = spark.createDataFrame(
            [(1, "S1"), (1, "S1"), (2, "S2"), (3, "S2"), (4, None), (5, None), (6, "S1 ")], "load_seq long, sno string"
        )
        assert bag(check_primary_key(df, "sno").collect()) == bag([("S1", 2, 1), ("S2", 2, 2)])


def log(spark, rows):
    schema = (
        "entry_id long, stmt_seq long, issued_at timestamp_ntz, act string, grantee string, "
        "obj string, priv string, col string, grantable boolean"
    )
    return spark.createDataFrame([(i, s, None, a, g, o, p, c, go) for i, (s, a, g, o, p, c, go) in enumerate(rows)], schema)


def roles(spark, rows):
    schema = "entry_id long, stmt_seq long, issued_at timestamp_ntz, act string, rol string, member string, admin boolean"
    return spark.createDataFrame([(i, s, None, a, r, m, None) for i, (s, a, r, m) in enumerate(rows)], schema)


def test_collated_colour_match(spark, tmp_path):
    from relkit.plans.supply import parts_by_color_collated
    from tests.helpers import write_tables

    colours = ["Red", "RED ", "ｒｅｄ", " red", "reds", "红", "réd", None, "red"]
    rows = [(i, f"P{i}", "n", c, 1) for i, c in enumerate(colours)] + [(99, "P0", "n", "blue", 1)]
    base = write_tables(spark, str(tmp_path), {"table_p": rows})
    got = col_set(parts_by_color_collated(spark, base), "color")
    assert got == sorted(["Red", "RED ", "ｒｅｄ", "réd", "red"], key=repr)


def test_insert_statements_floor_negative_sequence_numbers(spark, tmp_path):
    from relkit.plans.loading import insert_statements
    from tests.helpers import write_tables

    base = write_tables(spark, str(tmp_path), {
        "table_s": [(1, "S1", "a", 1, "c")],
        "table_p": [(1, "P1", "a", "red", 1)],
        "table_j": [(1, "J1", "a", "c")],
        # Made-up feed: statement -1 holds -10..-1, statement 0 holds 0..9; row 5 has a bad quantity.
        "table_spj": [
            (-11, None, "S1", "P1", "J1", 1, None), (-1, None, "S1", "P1", "J1", 1, None),
            (-10, None, "S1", "P1", "J1", 1, None), (0, None, "S1", "P1", "J1", 1, None),
            (5, None, "S1", "P1", "J1", -1, None),
        ],
    })
    got = {(r.load_seq, r.stmt, r.applied) for r in insert_statements(spark, base).collect()}
    assert got == {(-11, -2, True), (-10, -1, True), (-1, -1, True), (0, 0, False), (5, 0, False)}


def test_having_all_with_no_items_holds_for_every_key(spark):
    p = spark.createDataFrame([("J1", "P1"), (None, "P2"), ("J2", None)], "jno string, pno string")
    assert sorted(r.jno for r in having_all(p, "jno", "pno", []).collect()) == ["J1", "J2"]
