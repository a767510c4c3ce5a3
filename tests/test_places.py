"""Place name groups equal a comparison of all names."""

from __future__ import annotations

from collections import Counter

import pytest

from callgrid.plans import places
from tests.conftest import data_dir


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def groups_by_hand(stored: list) -> list:
    rows = Counter(name for text in stored if text is not None and (name := text.strip(" ").upper()))
    left, found = set(rows), []
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {b for b in left if any(one_edit_apart(a, b) for a in new)}
            left -= new
        best = min(group, key=lambda name: (-rows[name], name))
        found += [(name, rows[name], best, len(group)) for name in group]
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_places(spark, scale):
    stored = [r.location for r in places.locations(spark, data_dir(scale)).collect()]
    got = places.place_name_variants(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, got)) == groups_by_hand(stored)


def test_chains_swaps_and_single_letters(spark):
    # Made up for the test: a chain of slips, swapped letters (two edits), an accent, one-letter names.
    stored = ["bern", "BERN ", "BERM", "BEAM", "BREN", "NYON", "NYÓN", "NYN", "A", "B", "", " ", None, "THUN 😀", "THUN"]
    got = places.group_variants(spark.createDataFrame([(s,) for s in stored], "location string"))
    assert sorted(map(tuple, got.collect())) == groups_by_hand(stored)
    assert places.group_variants(spark.createDataFrame([], "location string")).collect() == []
