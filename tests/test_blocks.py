"""Decomposition rounds on several blocks of a graph, and what a round costs."""

from __future__ import annotations

import random

from coreshell.operators import blocks
from coreshell.operators.cores import core_numbers


def _plain_rounds(edges: list[tuple[int, int]]) -> dict[int, tuple]:
    """Coreness, messages received, degree and changes of every vertex, all vertices at once."""
    near: dict[int, set] = {}
    for a, b in edges:
        near.setdefault(a, set()).update({b} - {a})
        near.setdefault(b, set()).update({a} - {b})
    bound, changes = {v: len(n) for v, n in near.items()}, dict.fromkeys(near, 1)
    while True:
        new = {}
        for v, others in near.items():
            heard = sorted((bound[u] for u in others), reverse=True)
            new[v] = min(bound[v], max((min(x, i) for i, x in enumerate(heard, 1)), default=0))
        if new == bound:
            return {v: (bound[v], sum(changes[u] for u in n), len(n), changes[v]) for v, n in near.items()}
        changes = {v: changes[v] + (new[v] < bound[v]) for v in near}
        bound = new


def test_many_blocks_give_the_values_of_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LINKS_IN_BLOCK", 60)
    monkeypatch.setattr(blocks, "ROUNDS_KEPT", 3)
    draw = random.Random(4)
    edges = [(draw.randrange(70), draw.randrange(70)) for _ in range(160)]
    edges += [(0, n) for n in range(50, 120)] + [(n, n + 1) for n in range(119, 140)] + [(500, 500)]
    run = core_numbers(spark.createDataFrame(edges, "src long, dst long"))
    assert {r[0]: tuple(r)[1:] for r in run.result.collect()} == _plain_rounds(edges)


def test_a_round_is_one_job(spark):
    context = spark.sparkContext
    chain = spark.createDataFrame([(n, n + 1) for n in range(80)], "src long, dst long")
    context.setJobGroup("chain", "rounds of a chain")
    try:
        run = core_numbers(chain)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert run.rounds == 41
    assert len(context.statusTracker().getJobIdsForGroup("chain")) < 2 * run.rounds
