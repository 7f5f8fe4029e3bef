"""Mixes of sources in which a few documents hold much of the text."""

from __future__ import annotations

import random

import pytest

from coreshell.llm import mixing

SIZED = "doc_id long, size long, sources array<string>"


@pytest.mark.parametrize("seed", range(4))
def test_a_very_long_document_does_not_spoil_the_target(spark, seed):
    rows = [(i, 20, ["a"]) for i in range(2000)] + [(2000, 20_000, ["a"])]
    rows += [(3000 + i, 30, [None]) for i in range(500)] + [(None, 25, [None]), (7, 0, ["none"])]
    sized = spark.createDataFrame(rows, SIZED)
    amounts = {("a",): 35_000, (None,): 15_025 + 4_000}
    picked = mixing.select_documents(sized, amounts, seed).collect()
    assert len(picked) == len(rows)
    for source, amount in amounts.items():
        taken = sum(r["size"] * r["copies"] for r in picked if tuple(r["sources"]) == source)
        assert abs(taken - amount) <= 15
    assert {r["copies"] for r in picked if r["sources"] == [None]} == {1, 2}
    assert [r["copies"] for r in picked if r["sources"] == ["none"]] == [0]


def test_best_subset_against_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        low, goal, high = sorted(rng.randint(0, 120) for _ in range(3))
        worth = lambda n: (max(low - n, n - high, 0), abs(n - goal))
        sums = [sum(s for k, s in enumerate(sizes) if at >> k & 1) for at in range(1 << len(sizes))]
        chosen = mixing.best_subset(sizes, goal, low, high)
        assert worth(sum(sizes[k] for k in chosen)) == min(map(worth, sums))
