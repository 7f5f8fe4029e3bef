"""Clustering and hard negatives, compared with plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coreshell.llm import hard_negatives
from coreshell.llm.centroids import cluster_vectors
from coreshell.llm.hard_negatives import mine_hard_negatives
from coreshell.llm.split_tree import SplitTree

SCHEMA = "vec_id long, embedding array<float>, label int, x string"
WIDTH = 4


def groups(count: int, seed: int) -> list[tuple]:
    """Vectors around a few centres; ``x`` is a column that clashes with internal names."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(WIDTH)] for _ in range(5)]
    return [
        (i, [c + draw.gauss(0, 0.2) for c in centres[i % 5]], (i + i // 50) % 5, "own")
        for i in range(count)
    ]


ODD = [
    (None, [0.5] * WIDTH, 1, None), (9001, None, 1, None), (9002, [0.1, None, 0.2, 0.3], 1, None),
    (9003, [float("nan")] * WIDTH, 2, None), (9004, [float("inf")] * WIDTH, 2, None),
    (9005, [1.0], 2, None), (9006, [], 2, None), (9007, [0.0] * WIDTH, None, None),
]


def whole(vector: list, scale: int) -> list[int]:
    return [math.floor(scale * float(np.float32(x))) for x in vector]


def usable(vector: list | None) -> bool:
    return vector is not None and len(vector) == WIDTH and all(x is not None and math.isfinite(x) for x in vector)


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    kept = [(r[0], whole(r[1], 1024)) for r in rows if usable(r[1])]
    first = sorted(kept, key=lambda r: (
        r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]
    ))
    centres = [v for _, v in first[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for k in range(len(centres)):
            members = [v for (_, v), c in zip(kept, own) if c == k]
            if members:
                centres[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    return [
        (i, k, d, sum(e for _, e, c in found if c == k), sum(e for _, e, _ in found),
         hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
        for i, d, k in found
    ]


@pytest.mark.parametrize("rows", [
    groups(300, 1) + ODD, groups(200, 2) + groups(200, 2), groups(3, 3), [(i, [0.25] * WIDTH, 0, None) for i in range(40)],
])
def test_clusters_are_those_of_plain_k_means(spark, rows):
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), dimension=WIDTH)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_clusters(rows, 8, 10), key=str)


def test_no_vectors_give_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame(ODD[1:7], SCHEMA), dimension=WIDTH).collect() == []
    with pytest.raises(Exception, match="component over"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * WIDTH, 0, "")], SCHEMA), dimension=WIDTH)


def plain_negatives(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    kept: dict[int, tuple] = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and usable(v):
            kept[i] = min(kept.get(i, (label, whole(v, 256))), (label, whole(v, 256)))
    out = []
    for anchor in (i for i in kept if i % 10 == 0):
        label, q = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, o) for i, (o, v) in kept.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(i, -s) for s, i, o in scored if o != label and -30 * score <= -100 * s <= -90 * score]
            out += [(anchor, positive, n, i, -score, s) for n, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows", [
    groups(600, 4) + ODD, groups(80, 5) + groups(90, 6),
    groups(200, 7) + [(1000 + i, groups(1, 7)[0][1], i % 2, None) for i in range(150)],
])
def test_hard_negatives_are_those_of_a_full_search(spark, rows, monkeypatch):
    # Small slices and groups, so that a search has to put several parts together.
    monkeypatch.setattr(hard_negatives, "SLICE", 20)
    monkeypatch.setattr(hard_negatives, "GROUP", 30)
    found = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0,
        positives=3, negatives=4, dimension=WIDTH,
    )
    expected = plain_negatives(rows, 3, 4)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_no_anchor_and_no_rows_give_no_negatives(spark):
    rows = spark.createDataFrame(groups(20, 8), SCHEMA)
    assert mine_hard_negatives(rows, F.lit(False), dimension=WIDTH).collect() == []
    assert mine_hard_negatives(rows.limit(0), F.lit(True), dimension=WIDTH).collect() == []


def test_the_tree_rules_out_leaves_but_never_a_vector_within_the_bounds():
    points = np.array([whole(v, 256) for _, v, *_ in groups(2000, 9)])
    tree = SplitTree.grow(points[:500], 64)
    ranges = tree.no_ranges()
    leaf = tree.place(points, ranges)
    tree.low, tree.high = ranges
    low, high = tree.score_bounds(points[:50])
    scores = points[:50] @ points.T
    assert (low[:, leaf] <= scores).all() and (scores <= high[:, leaf]).all()
    best = np.sort(scores, axis=1)[:, -10]
    assert (high < best[:, None]).mean() > 0.5
