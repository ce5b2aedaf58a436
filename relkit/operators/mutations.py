"""Table mutations on immutable snapshots.

Plain Parquet tables cannot be updated in place, so every mutation is a pure
function from one snapshot to the next; callers write the result to a new
location. Conditions follow SQL: a row whose condition is null is neither
updated nor deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.functions.rows import first_rows
from relkit.sources.snapshots import SnapshotStore


# Blocks of rows whose running offsets one task computes.
BLOCKS_AT_ONCE = 1024
# Ranges of 4096 order values that are sent to every task, at most; each takes about 1 KB.
RANGES_SENT = 200_000


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """``UPDATE df SET col = value WHERE where`` as a single projection."""
    hit = _true(where)
    return df.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM df WHERE where``; rows whose condition is null stay."""
    return df.where(~_true(where))


def rows_referencing(child: DataFrame, fk: str, parents: DataFrame, pk: str) -> DataFrame:
    """Child rows that reference one of ``parents``: the rows that block a restricted delete."""
    keys = parents.select(F.col(pk).alias("_pk")).distinct()
    return child.join(keys, child[fk] == keys["_pk"], "left_semi")


def delete_with_dependents(
    parent: DataFrame,
    pk: str,
    children: Sequence[tuple[DataFrame, str]],
    where: Column,
) -> tuple[DataFrame, list[DataFrame]]:
    """Cascade delete: drop the matching parents and every child row referencing them.

    Returns the next parent snapshot and the next snapshot of each child, in
    the order given. Callers write the children first, so no snapshot ever
    holds a child without its parent.
    """
    doomed = parent.where(_true(where)).select(F.col(pk).alias("_pk")).distinct()
    new_children = [
        child.join(doomed, child[fk] == doomed["_pk"], "left_anti") for child, fk in children
    ]
    return delete_where(parent, where), new_children


def insert_ignore(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str] | str,
    order_by: str,
    valid: Column | None = None,
) -> DataFrame:
    """``INSERT IGNORE``: invalid rows and key conflicts are skipped.

    Rows are tried in ``order_by`` order: a key already in ``target`` keeps
    the existing row, otherwise the first valid row of the batch wins.
    """
    key = [key] if isinstance(key, str) else list(key)
    rows = batch if valid is None else batch.where(_true(valid))
    first = first_rows(rows, key, order_by)
    if target is None:
        return first
    return target.unionByName(first.join(target.select(*key), key, "left_anti"))


def increment_by_key(target: DataFrame, hits: DataFrame, key: str, col: str) -> DataFrame:
    """``col = col + 1`` once per row of ``hits`` with an equal key, as one batch update."""
    counts = hits.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (
        target.join(counts, key, "left")
        .withColumn(col, F.col(col) + F.coalesce(F.col("_n"), F.lit(0)))
        .select(*target.columns)
    )


def number_dense_rows(df: DataFrame, order_by: str, start: Column | int, out_col: str, places: DataFrame) -> DataFrame:
    """Number rows like :func:`number_rows`, without moving them.

    ``places`` is the stored result of :func:`taken_places`. A row's number is the count of taken places before its own.
    """
    sizes = places.select("_range", "_n").withColumn("_top", F.floor(F.col("_range") / BLOCKS_AT_ONCE))
    offsets = _running_offsets(sizes, "_range")
    value = F.col(order_by).cast("long")
    at = F.array_position("_words", F.shiftright(value, 6)) - 1
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), value.bitwiseAND(63).cast("int")))
    within = F.get("_before", at.cast("int")) + F.bit_count(F.get("_bits", at.cast("int")).bitwiseAND(lower))
    start = start if isinstance(start, Column) else F.lit(start)
    sent = F.broadcast(places.drop("_n").join(offsets, "_range"))
    return (
        df.withColumn("_range", F.shiftright(value, 12)).join(sent, "_range")
        .withColumn(out_col, start + F.col("_off") + within)
        .drop("_range", "_words", "_bits", "_before", "_off")
    )


def taken_places(df: DataFrame, order_by: str) -> DataFrame:
    """Which integers ``order_by`` takes: per range of 4096, words of 64 bits and the count before each word."""
    value = F.col(order_by).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))
    words = df.groupBy(F.shiftright(value, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    words = words.withColumn("_range", F.shiftright("_word", 6)).withColumn("_n", F.bit_count("_bits").cast("long"))
    before = F.sum("_n").over(Window.partitionBy("_range").orderBy("_word")) - F.col("_n")
    ranges = words.withColumn("_before", before).groupBy("_range").agg(
        F.sum("_n").alias("_n"), F.array_sort(F.collect_list(F.struct("_word", "_bits", "_before"))).alias("_w")
    )
    return ranges.select("_range", "_n", F.col("_w._word").alias("_words"), F.col("_w._bits").alias("_bits"), F.col("_w._before").alias("_before"))


def _running_offsets(sizes: DataFrame, block: str) -> DataFrame:
    """The rows before each block, in two levels, so that no task sees the whole block list."""
    tops = sizes.groupBy("_top").agg(F.sum("_n").alias("_all"))
    tops = tops.select("_top", (F.sum("_all").over(Window.orderBy("_top")) - F.col("_all")).alias("_before"))
    running = F.sum("_n").over(Window.partitionBy("_top").orderBy(block))
    return sizes.withColumn("_run", running).join(tops, "_top").select(
        block, (F.col("_before") + F.col("_run") - F.col("_n")).alias("_off")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str] | str,
    start: Column | int,
    out_col: str = "id",
    block: Column | None = None,
    target_blocks: int = 256,
    max_block_size: int = 1 << 20,
    store: SnapshotStore | None = None,
) -> DataFrame:
    """Number rows consecutively from ``start`` in ``order_by`` order, deterministically.

    ``order_by`` must be unique per row. Rows are cut into blocks that
    follow the order; block sizes are counted with one small aggregate,
    turned into running offsets, and rows are
    numbered within their block, so no task sees more than one block. By
    default the first order column (an integer) is cut into ranges of
    equal width, about ``target_blocks`` of them and none wider than
    ``max_block_size`` values; the width comes from the data's own range, so the numbers
    depend only on the data, never on how it is split into files or
    partitions. A ``block`` expression that does not follow the order still
    gives each row a distinct number in ``start .. start + n - 1``, just not
    in ``order_by`` order.

    With a ``store``, and one integer to order by that leaves few gaps, the values taken are written there as
    ``<out_col>_places`` and sent to every task, and no row is shuffled.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    if store and block is None and len(order_by) == 1:
        places = store.write(taken_places(df, order_by[0]), f"{out_col}_places")
        if places.count() <= RANGES_SENT:
            return number_dense_rows(df, order_by[0], start, out_col, places)
    if block is None:
        first = F.col(order_by[0])
        width = df.agg(
            F.least(
                F.greatest(F.ceil((F.max(first) - F.min(first) + 1) / F.lit(target_blocks)), F.lit(1)),
                F.lit(max_block_size),
            ).cast("long")
        ).scalar()
        block = F.floor(first / width)
    start = start if isinstance(start, Column) else F.lit(start)
    blocked = df.withColumn("_blk", block.cast("long"))
    sizes = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _running_offsets(sizes.withColumn("_top", F.floor(F.col("_blk") / BLOCKS_AT_ONCE)), "_blk")
    in_block = Window.partitionBy("_blk").orderBy(*order_by)
    return (
        blocked.join(offsets, "_blk")
        .withColumn(out_col, start + F.col("_off") + F.row_number().over(in_block) - F.lit(1))
        .drop("_blk", "_off")
    )
