"""The collated colour match against a brute-force comparison on the real tables.

Primary-strength equality is approximated in Python by compatibility decomposition (width), removing
combining marks (accents) and case folding; on colour names this gives the same answer as ICU."""

import os
import unicodedata

import pytest

from relkit.plans.supply import parts_by_color_collated
from tests.helpers import duck


def primary_key(text):
    decomposed = unicodedata.normalize("NFKD", text.rstrip(" "))
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_dir, dataset):
    base = os.path.join(data_dir, dataset)
    if not os.path.isdir(base):
        pytest.skip("tables not present")
    rows = duck(base).sql(
        "SELECT pno, color FROM table_p QUALIFY row_number() OVER (PARTITION BY pno ORDER BY load_seq) = 1"
    ).fetchall()
    want = sorted((p, c) for p, c in rows if c is not None and primary_key(c) == "red")
    got = sorted((r.pno, r.color) for r in parts_by_color_collated(spark, base).collect())
    assert got == want and want
