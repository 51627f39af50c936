"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from latelake.llm.components import connected_components


def least_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    groups: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            joined = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items()}


def _chain() -> list[tuple[int, int]]:
    links = [(i, i + 1) for i in range(200)]
    random.Random(1).shuffle(links)
    return links


def _sparse() -> list[tuple[int, int]]:
    rng = random.Random(2)
    return [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(80)]


@pytest.mark.parametrize("links", [
    _chain(), _sparse(), [(0, i) for i in range(1, 100)], [(5, 5)], [(2, 1), (1, 2), (2, 1)], [],
], ids=["chain", "sparse", "star", "self", "repeated", "empty"])
def test_components_match_a_plain_union(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.root for row in found} == least_reachable(links)
