"""Trussness, circles and peeling layers, compared with plain versions on small graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from coreshell.operators import graph
from coreshell.operators.cores import core_numbers
from coreshell.operators.layers import onion_layers

SCHEMA = "src long, dst long"


def some_edges(seed: int) -> list[tuple[int, int]]:
    """Dense groups that overlap, a hub, a chain, repeats, both directions and self-loops."""
    draw = random.Random(seed)
    edges = [(draw.randrange(24), draw.randrange(24)) for _ in range(90)]
    for start in (0, 5, 30):
        edges += combinations(range(start, start + draw.randint(4, 7)), 2)
    edges += [(0, n) for n in range(1, 40)] + [(n, n + 1) for n in range(40, 48)] + [(99, 99)]
    return edges + [(b, a) for a, b in edges[:20]] + edges[:10]


def plain_truss(edges: list[tuple[int, int]]) -> tuple[dict, dict]:
    """Trussness by removing edges with too few triangles, level by level."""
    left = {(min(e), max(e)) for e in edges if e[0] != e[1]}

    def shared(pair: tuple[int, int], among: set) -> set:
        near = [{b if a == v else a for a, b in among if v in (a, b)} for v in pair]
        return near[0] & near[1]

    common, truss, k = {p: len(shared(p, left)) for p in left}, {}, 2
    while left:
        weak = {p for p in left if len(shared(p, left)) < k - 1}
        truss |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    return common, truss


def plain_circles(truss: dict) -> set:
    out = set()
    for k in range(3, max(truss.values(), default=2) + 1):
        own = {p: p for p, t in truss.items() if t >= k}

        def root(p: tuple) -> tuple:
            return p if own[p] == p else root(own[p])

        for a, b, c in combinations(sorted({v for p in own for v in p}), 3):
            if {(a, b), (a, c), (b, c)} <= own.keys():
                for side in ((a, c), (b, c)):
                    x, y = sorted([root((a, b)), root(side)])
                    own[y] = x
        groups: dict = {}
        for p in own:
            groups.setdefault(root(p), []).append(p)
        for members in groups.values():
            for v in {v for p in members for v in p}:
                out.add((k, *min(members), v, sum(v in p for p in members)))
    return out


def plain_layers(edges: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    near: dict[int, set] = {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, k, out = set(near), 0, {}
    while left:
        number = 0
        while weak := {v for v in left if len(near[v] & left) <= k}:
            number += 1
            out |= dict.fromkeys(weak, (k, number))
            left -= weak
        k += 1
    return out


def test_layers_are_the_passes_of_peeling(spark):
    edges = some_edges(3)
    rows = spark.createDataFrame(edges, SCHEMA)
    cores = core_numbers(rows).result.select("id", "coreness")
    found = onion_layers(cores, graph.simple_arcs(rows)).collect()
    assert {r.id: (r.coreness, r.layer) for r in found} == plain_layers(edges) and len(found) == len(plain_layers(edges))
    nothing = rows.limit(0)
    assert onion_layers(cores.limit(0), graph.simple_arcs(nothing)).collect() == []
