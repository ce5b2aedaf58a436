"""Column expressions and row helpers shared by the operators."""

from relkit.functions.columns import (
    UINT32_MAX,
    char_trimmed,
    in_uint32,
    keyword,
    too_long,
)
from relkit.functions.rows import distinct_rows, first_rows

__all__ = [
    "UINT32_MAX",
    "char_trimmed",
    "in_uint32",
    "keyword",
    "too_long",
    "distinct_rows",
    "first_rows",
]
