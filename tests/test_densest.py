"""The densest part of small graphs, against all groups of their vertices."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from coreshell.operators import densest, graph


def largest_density(pairs: set[frozenset]) -> float:
    ids = sorted(set().union(*pairs))
    groups = (set(g) for n in range(1, len(ids) + 1) for g in combinations(ids, n))
    return max(sum(p <= g for p in pairs) / len(g) for g in groups)


def edges_of(case: str) -> list[tuple]:
    rng = random.Random(case)
    if case == "star":
        return [(0, i) for i in range(1, 9)]
    if case == "clique with a tail":
        return [*combinations(range(5), 2), (4, 5), (5, 6), (6, 6), (1, 0), (7, None)]
    return [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(22)]


@pytest.mark.parametrize("case", ["star", "clique with a tail", "random"])
def test_density_and_its_limit(spark, case):
    edges = edges_of(case)
    rows = densest.densest_part(graph.simple_arcs(spark.createDataFrame(edges, "src long, dst long"))).collect()
    pairs = {frozenset(e) for e in edges if None not in e and e[0] != e[1]}
    group = {r["id"]: r["neighbors_inside"] for r in rows}
    inside = [p for p in pairs if p <= set(group)]
    assert group == {i: sum(i in p for p in inside) for i in group}
    (density, limit), = {(r["density"], r["density_limit"]) for r in rows}
    best = largest_density(pairs)
    assert density == len(inside) / len(group) and 0.9 * best <= density <= best <= limit <= density / 0.9


def test_no_links_have_no_densest_part(spark):
    loops = spark.createDataFrame([(1, 1), (2, None)], "src long, dst long")
    assert densest.densest_part(graph.simple_arcs(loops)).isEmpty()
