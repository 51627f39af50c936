"""Two copies of a table differ exactly where a comparison of all rows says so."""

from __future__ import annotations

from collections import Counter

import pytest

from latelake.operators.difference import table_difference

COLUMNS = "id string, a string, b string"


def plain_difference(left, right):
    ids = {r[0] for r in left + right}
    of = {i: (Counter(r for r in left if r[0] == i), Counter(r for r in right if r[0] == i)) for i in ids}
    return {i: (x.total(), y.total()) for i, (x, y) in of.items() if x != y}


def test_equals_a_comparison_of_all_rows(spark):
    same = [(f"k{i}", str(i % 7), None if i % 5 else "") for i in range(3000)]
    left = same + [("moved", None, "x"), ("empty", "", None), ("twice", "1", "1"), ("gone", "1", "1"), (None, "1", "1"),
                   ("swapped", "a", "a"), ("swapped", "a", "a"), ("swapped", "b", "b"), ("partly", "1", "1"), ("partly", "2", "2")]
    right = same[::-1] + [("moved", "x", None), ("empty", None, None), ("twice", "1", "1"), ("twice", "1", "1"), (None, "1", "2"),
                          ("swapped", "c", "c"), ("swapped", "c", "c"), ("swapped", "b", "b"), ("partly", "1", "1"), ("partly", "2", "3")]
    original, copy = spark.createDataFrame(left, COLUMNS), spark.createDataFrame(right, COLUMNS)
    found = {r.id: (r.original_rows, r.copy_rows) for r in table_difference(original, copy, "id").collect()}
    assert found == plain_difference(left, right)
    swapped = {r.id: (r.copy_rows, r.original_rows) for r in table_difference(copy, original, "id").collect()}
    assert swapped == found
    assert table_difference(original, original.select("b", "id", "a").repartition(5), "id").isEmpty()


def test_empty_and_unlike_tables(spark):
    rows, none = spark.createDataFrame([("x", "1", "1")], COLUMNS), spark.createDataFrame([], COLUMNS)
    assert [tuple(r) for r in table_difference(rows, none, "id").collect()] == [("x", 1, 0)]
    assert table_difference(none, none, "id").isEmpty()
    with pytest.raises(ValueError, match="different columns"):
        table_difference(rows, rows.drop("a"), "id")
