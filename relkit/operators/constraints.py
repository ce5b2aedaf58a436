"""Key, reference and domain audits.

Parquet tables enforce no primary key, foreign key or NOT NULL constraint, so
the declared rules are checked as data-quality jobs that return the
violations. ``TableSpec`` holds a table's declared rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relkit.functions.columns import char_trimmed, in_uint32, too_long


@dataclass(frozen=True)
class TableSpec:
    """Declared rules of one table.

    ``max_len`` limits strings in characters; ``uint`` columns must fit an
    unsigned 32-bit integer; ``allowed`` columns must hold one of the listed
    values; ``not_null`` columns must be filled. With ``char_columns`` set,
    strings are CHAR columns whose trailing blanks do not count.
    """

    name: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_len: dict[str, int] = field(default_factory=dict)
    uint: tuple[str, ...] = ()
    allowed: dict[str, tuple] = field(default_factory=dict)
    char_columns: bool = False
    row_id: str = "load_seq"

    @property
    def checked(self) -> list[str]:
        cols: list[str] = []
        for c in (*self.not_null, *self.max_len, *self.uint, *self.allowed):
            if c not in cols:
                cols.append(c)
        return cols

    def string(self, c: str) -> Column:
        return char_trimmed(c) if self.char_columns else F.col(c)

    def rule(self, c: str) -> Column:
        """The violated rule of column ``c`` (null, too_long, out_of_range) or null."""
        expr = F.when(F.lit(False), F.lit(None))
        if c in self.not_null:
            expr = F.when(F.col(c).isNull(), F.lit("null"))
        if c in self.max_len:
            expr = expr.when(too_long(self.string(c), self.max_len[c]), F.lit("too_long"))
        if c in self.uint:
            expr = expr.when(~in_uint32(c), F.lit("out_of_range"))
        if c in self.allowed:
            expr = expr.when(~F.col(c).isin(*self.allowed[c]), F.lit("out_of_range"))
        return expr

    def valid(self) -> Column:
        """True when the row breaks no rule of this spec."""
        ok = F.lit(True)
        for c in self.checked:
            ok = ok & self.rule(c).isNull()
        return ok


def check_domain(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per violated (row id, column): ``tbl, <row_id>, col, rule``.

    A single pass builds each row's violations as an array and explodes it;
    only violating rows reach the final de-duplication, so exact repeated
    rows are folded on a small shuffle instead of a shuffle of the table.
    """
    checks = F.array(
        *[F.struct(F.lit(c).alias("col"), spec.rule(c).alias("rule")) for c in spec.checked]
    )
    return (
        df.select(F.col(spec.row_id), F.explode(F.filter(checks, lambda x: x["rule"].isNotNull())).alias("v"))
        .select(F.lit(spec.name).alias("tbl"), spec.row_id, "v.col", "v.rule")
        .distinct()
    )


def check_primary_key(df: DataFrame, key: Sequence[str] | str, row_id: str = "load_seq") -> DataFrame:
    """Key values stored on two or more rows, with the number of rows and of distinct row ids.

    Nearly all keys differ, so the rows are dealt out before they are grouped: a task that
    reads a large file would otherwise hold a group for each of its rows.
    """
    key = [key] if isinstance(key, str) else list(key)
    filled = F.lit(True)
    for k in key:
        filled = filled & F.col(k).isNotNull()
    return (
        df.where(filled)
        .repartition(*key, row_id)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row_id).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def orphan_values(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-null ``child.fk`` values with no equal ``parent.pk``.

    The child side is reduced to its distinct key values before the anti
    join, so a hot key is folded map-side and never lands whole in one task.
    """
    values = child.select(F.col(fk).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keys = parent.select(F.col(pk).alias("_v")).distinct()
    return values.join(keys, "_v", "left_anti")


def check_foreign_key(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no parent key.

    Orphans are found among distinct key values first; the child rows are
    then semi-joined to that (usually small) set.
    """
    orphans = orphan_values(child, fk, parent, pk)
    rows = child.select(*(keep or child.columns))
    return rows.join(orphans, rows[fk] == orphans["_v"], "left_semi")
