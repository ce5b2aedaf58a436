"""Column expressions for the declared types.

All of these are built-in Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value of a declared unsigned 32-bit column.
UINT32_MAX = 4294967295


def in_uint32(c: str | Column) -> Column:
    """True when the value fits an unsigned 32-bit column (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(F.lit(0), F.lit(UINT32_MAX))


def too_long(c: str | Column, limit: int) -> Column:
    """True when a string holds more than ``limit`` characters (code points)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(c) > F.lit(limit)


def char_trimmed(c: str | Column) -> Column:
    """A CHAR column as it reads back: trailing U+0020 blanks removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rtrim(c)


def keyword(c: str | Column) -> Column:
    """A keyword compared without surrounding blanks or case: ``' Grant '`` -> ``'GRANT'``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))
