"""Row-level helpers for raw loads with repeats and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of exact copies.

    The raw loads promise that rows equal in ``load_seq`` are equal in every
    column, so de-duplicating on all columns keeps exactly one row per
    ``load_seq``. Planned as a hash aggregate that also folds copies on each
    map task (a ``dropDuplicates`` on one column of a row with string
    columns would instead sort the whole table).
    """
    return df.distinct()


def first_rows(df: DataFrame, key: Sequence[str] | str, order: str = "load_seq") -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value (rows with a null key form one group).

    A grouped ``min_by`` rather than a ranking window: the aggregate keeps
    one candidate row per key on each map task before the shuffle, so even
    a key holding a third of all rows sends at most one row per task to its
    reducer. Ties on ``order`` are exact copies, so which one is kept does
    not matter.
    """
    key = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in key]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_first")
    return df.groupBy(*key).agg(picked).select(*key, "_first.*").select(*df.columns)
