"""Quantified queries: "some", "none" and "all".

- *some* is a semi join (``IN`` / ``EXISTS``);
- *none* is an anti join (``NOT EXISTS``) or the null-aware ``NOT IN``;
- *all* is relational division, computed by counting matches.

Every function returns a lazy plan. None of them builds a cartesian product:
division compares per-key match counts with the divisor size, and the
all-suppliers form prunes candidates by each supplier's rarest part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rare items of a group that a key must have before all of the group's items are looked up.
RARE_ITEMS = 4


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right``; never multiplies rows."""
    return left.join(right, on, "left_semi")


def not_exists(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right``; a null key matches nothing."""
    return left.join(right, on, "left_anti")


def _set_stats(values: DataFrame, col: str) -> Column:
    """One scalar subquery: the number of values and of nulls in ``values.col``."""
    return values.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(col).isNull()).alias("nulls"),
        )
    ).scalar()


def not_in(left: DataFrame, col: str, excluded: DataFrame, excluded_col: str) -> DataFrame:
    """``left WHERE col NOT IN (SELECT excluded_col FROM excluded)`` with SQL null rules.

    An empty ``excluded`` keeps every row, null keys included; a null in
    ``excluded`` keeps nothing; otherwise non-null keys without a match stay.
    Written as a guarded hash anti join rather than Spark's null-aware anti
    join, which must broadcast the whole excluded side.
    """
    ex = excluded.select(F.col(excluded_col).alias("_ex")).distinct()
    stats = _set_stats(ex, "_ex")
    guarded = left.where((stats["n"] == 0) | ((stats["nulls"] == 0) & F.col(col).isNotNull()))
    return guarded.join(
        ex.where(F.col("_ex").isNotNull()), F.col(col) == F.col("_ex"), "left_anti"
    )


def having_all(df: DataFrame, key: str, item: str, values: Sequence) -> DataFrame:
    """Distinct non-null keys that occur with every one of a fixed list of items.

    One self semi join per extra value; each side is reduced to distinct keys
    first, so the joins move keys rather than rows. An empty list holds for
    every key.
    """
    if not values:
        return df.where(F.col(key).isNotNull()).select(key).distinct()
    def keys_with(v) -> DataFrame:
        return df.where(F.col(item) == F.lit(v)).where(F.col(key).isNotNull()).select(key).distinct()

    out = keys_with(values[0])
    for v in values[1:]:
        out = out.join(keys_with(v), key, "left_semi")
    return out


def match_counts(pairs: DataFrame, divisor: DataFrame, key: str, item: str) -> DataFrame:
    """Per non-null key of ``pairs``, how many distinct divisor items it has, zeros included.

    ``pairs`` holds (key, item) rows, repeats allowed; ``divisor`` holds an
    ``item`` column. Distinct pairs flag their divisor items through a left
    join (the divisor is a set of items, usually broadcast by adaptive
    execution) and one grouped count keeps keys with no match at 0.
    """
    d = (
        divisor.select(item)
        .where(F.col(item).isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    return (
        pairs.select(key, item)
        .where(F.col(key).isNotNull())
        .distinct()
        .join(d, item, "left")
        .groupBy(key)
        .agg(F.count("_hit").alias("matched"))
    )


def divisor_stats(divisor: DataFrame, item: str) -> Column:
    """Scalar struct (n, nulls): distinct non-null items and whether a null occurs."""
    d = divisor.select(item).distinct()
    return d.agg(
        F.struct(
            F.count(F.col(item)).alias("n"),
            F.count_if(F.col(item).isNull()).alias("nulls"),
        )
    ).scalar()


def divide(pairs: DataFrame, divisor: DataFrame, key: str, item: str) -> DataFrame:
    """Relational division by counting: keys whose pairs cover every divisor item.

    Candidates are the distinct non-null keys of ``pairs``. An empty divisor
    keeps every candidate; a divisor holding null keeps none.
    """
    stats = divisor_stats(divisor, item)
    counts = match_counts(pairs, divisor, key, item)
    return counts.where(
        (F.col("matched") == stats["n"]) & (stats["nulls"] == 0)
    ).select(key)


def divide_per_group(
    pairs: DataFrame, group_items: DataFrame, key: str, group: str, item: str, size_col: str = "n_parts"
) -> DataFrame:
    """Division for every group at once: (group, key) where key covers the group's items.

    ``group_items`` holds (group, item) rows, each group's divisor;
    ``pairs`` holds (key, item) rows. Returns (group, key, size_col), the
    last being the size of the group's divisor.

    A key can only cover a group if it has the group's rarest item (the item
    held by the fewest keys), so candidates come from joining each group's
    rarest item to the keys holding it. Most of them lack another rare item,
    so they are first tried with a few of these, the rarest of each of
    ``RARE_ITEMS`` parts of the group's items. Only what is left is joined to
    all of the group's items and checked by counting the matched ones against
    the group's size. So the rows that are shuffled follow the candidates, not
    the candidates times their groups' items.
    """
    gi = (
        group_items.select(group, item)
        .where(F.col(group).isNotNull() & F.col(item).isNotNull())
        .distinct()
    )
    ki = pairs.select(key, item).where(F.col(key).isNotNull() & F.col(item).isNotNull()).distinct()
    item_freq = ki.groupBy(item).agg(F.count(F.lit(1)).alias("_keys"))
    rarest = F.min(F.struct(F.coalesce(F.col("_keys"), F.lit(0)).alias("keys"), F.col(item).alias("item")))
    groups = (
        gi.join(item_freq, item, "left")
        .groupBy(group, F.pmod(F.xxhash64(item), F.lit(RARE_ITEMS)).alias("_part"))
        .agg(rarest.alias("_rarest"), F.count(F.lit(1)).alias("_n"))
        .groupBy(group)
        .agg(F.array_sort(F.collect_list("_rarest")).alias("_rare"), F.sum("_n").alias(size_col))
    )
    candidates = groups.withColumn(item, F.col("_rare")[0]["item"]).join(ki, item)
    for i in range(1, RARE_ITEMS):
        # a group with fewer rare items is tried with its rarest one again
        tried = F.coalesce(F.get("_rare", F.lit(i))["item"], F.col("_rare")[0]["item"])
        candidates = candidates.withColumn(item, tried).join(ki, [key, item], "left_semi")
    return (
        candidates.select(group, key, size_col)
        .join(gi, group)
        .join(ki, [key, item], "left_semi")
        .groupBy(group, key, size_col)
        .agg(F.count(F.lit(1)).alias("_matched"))
        .where(F.col("_matched") == F.col(size_col))
        .select(group, key, size_col)
    )
