"""Decomposition: small graphs with known answers, regressions, peeling, properties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from coreshell import storage
from coreshell.operators import cores, graph
from coreshell.operators.cores import core_numbers

MIN64, MAX64 = -(2**63), 2**63 - 1

# name: (edges, coreness, degree, received, iterations, rounds), lists in ascending id order.
SMALL = {
    "edge": ([(1, 2)], [1, 1], [1, 1], [1, 1], [1, 1], 1),
    "triangle": ([(1, 2), (2, 3), (1, 3)], [2, 2, 2], [2, 2, 2], [2, 2, 2], [1, 1, 1], 1),
    "path3": ([(1, 2), (2, 3)], [1, 1, 1], [1, 2, 1], [2, 2, 2], [1, 2, 1], 2),
    "path4": ([(1, 2), (2, 3), (3, 4)], [1] * 4, [1, 2, 2, 1], [2, 3, 3, 2], [1, 2, 2, 1], 2),
    "path7": (
        [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)],
        [1] * 7, [1, 2, 2, 2, 2, 2, 1], [2, 3, 4, 4, 4, 3, 2], [1, 2, 2, 2, 2, 2, 1], 4,
    ),
    "star": ([(1, 2), (1, 3), (1, 4), (1, 5)], [1] * 5, [4, 1, 1, 1, 1], [4, 2, 2, 2, 2],
             [2, 1, 1, 1, 1], 2),
    "layers": (
        [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (5, 1), (5, 2), (6, 5)],
        [3, 3, 3, 3, 2, 1], [4, 4, 3, 3, 3, 1], [6, 6, 5, 5, 5, 2], [2, 2, 1, 1, 2, 1], 2,
    ),
    "caterpillar": (
        [(1, 2), (2, 3), (3, 4), (4, 5), (1, 6), (1, 7), (2, 8), (3, 9), (4, 10), (5, 11),
         (5, 12)],
        [1] * 12, [3, 3, 3, 3, 3, 1, 1, 1, 1, 1, 1, 1], [5, 6, 7, 6, 5, 2, 2, 3, 3, 3, 2, 2],
        [2, 3, 3, 3, 2, 1, 1, 1, 1, 1, 1, 1], 4,
    ),
    "two_parts": ([(1, 2), (2, 3), (1, 3), (8, 9)], [2, 2, 2, 1, 1], [2, 2, 2, 1, 1],
                  [2, 2, 2, 1, 1], [1, 1, 1, 1, 1], 1),
    "both_ways": ([(1, 2), (2, 1)], [1, 1], [1, 1], [1, 1], [1, 1], 1),
    "loop": ([(1, 1)], [0], [0], [0], [1], 1),
    "extreme": ([(MIN64, 0), (0, MAX64)], [1, 1, 1], [1, 2, 1], [2, 2, 2], [1, 2, 1], 2),
}


def _edges(spark, by_name):
    rows = [(name, s, d) for name, edges in by_name.items() for s, d in edges]
    return spark.createDataFrame(rows, "g string, src long, dst long")


@pytest.fixture(scope="module")
def small_run(spark):
    return core_numbers(_edges(spark, {k: v[0] for k, v in SMALL.items()}), keys=["g"])


def _by_graph(result):
    out: dict[str, list] = {}
    for r in result.orderBy("g", "id").collect():
        out.setdefault(r["g"], []).append(r)
    return out


def test_small_graphs(small_run):
    got = _by_graph(small_run.result)
    for name, (_, core, deg, recv, iters, _rounds) in SMALL.items():
        rows = got[name]
        assert [r.coreness for r in rows] == core, name
        assert [r.degree for r in rows] == deg, name
        assert [r.received_messages for r in rows] == recv, name
        assert [r.iterations_to_converge for r in rows] == iters, name
        assert sum(recv) == sum(d * i for d, i in zip(deg, iters)), name


def test_rounds_per_graph(small_run):
    got = {r.g: (r.rounds, r.converged) for r in small_run.graph_rounds().collect()}
    for name, spec in SMALL.items():
        assert got[name] == (spec[5], True), name
    assert small_run.rounds == max(spec[5] for spec in SMALL.values())
    assert small_run.converged


def test_hub_salting_gives_the_same_result(spark, small_run):
    salted = core_numbers(_edges(spark, {k: v[0] for k, v in SMALL.items()}), keys=["g"],
                          hub_threshold=1)
    cols = ["g", "id", "coreness", "received_messages", "degree", "iterations_to_converge"]
    assert sorted(map(tuple, salted.result.select(cols).collect())) == sorted(
        map(tuple, small_run.result.select(cols).collect())
    )


@pytest.mark.parametrize(
    "cap,bounds,converged",
    [
        (1, [1, 1, 2, 2, 2, 1, 1], False),
        (2, [1, 1, 1, 2, 1, 1, 1], False),
        (3, [1] * 7, False),
        (4, [1] * 7, True),
    ],
)
def test_path7_capped(spark, cap, bounds, converged):
    edges = spark.createDataFrame(SMALL["path7"][0], "src long, dst long")
    run = core_numbers(edges, max_iterations=cap)
    assert [r.coreness for r in run.result.orderBy("id").collect()] == bounds
    assert run.converged is converged
    assert run.rounds == cap


def test_rejects_cap_below_one(spark):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    with pytest.raises(ValueError):
        core_numbers(edges, max_iterations=0)


def _peel(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Sequential peeling (Batagelj-Zaversnik style), for checking only."""
    nbrs: dict[int, set] = {}
    for s, d in edges:
        nbrs.setdefault(s, set())
        nbrs.setdefault(d, set())
        if s != d:
            nbrs[s].add(d)
            nbrs[d].add(s)
    deg = {v: len(n) for v, n in nbrs.items()}
    core, k, left = {}, 0, set(nbrs)
    while left:
        v = min(left, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        left.remove(v)
        for u in nbrs[v]:
            if u in left:
                deg[u] -= 1
    return core


def test_agrees_with_peeling_on_random_graphs(spark):
    rng = random.Random(11)
    graphs = {}
    for g in range(12):
        n = rng.randint(2, 40)
        m = rng.randint(1, 4 * n)
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
        if g % 3 == 0:  # a hub joined to many others, plus repeats both ways
            edges += [(0, rng.randrange(n)) for _ in range(3 * n)] + [(b, a) for a, b in edges[:5]]
        graphs[f"r{g}"] = edges
    run = core_numbers(_edges(spark, graphs), keys=["g"], hub_threshold=4)
    got = {(r.g, r.id): r.coreness for r in run.result.collect()}
    for name, edges in graphs.items():
        for v, c in _peel(edges).items():
            assert got[(name, v)] == c, (name, v)


def test_result_ignores_direction_repeats_order_and_partitioning(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(120)]
    base = core_numbers(spark.createDataFrame(edges, "src long, dst long")).result
    shuffled = [(d, s) for s, d in edges] + edges[:40]
    rng.shuffle(shuffled)
    other = core_numbers(
        spark.createDataFrame(shuffled, "src long, dst long").repartition(7)
    ).result
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, other.collect()))
    for r in base.collect():
        assert 0 <= r.coreness <= r.degree


def test_null_endpoint_fails(spark):
    edges = spark.createDataFrame([(1, None)], "src long, dst long")
    with pytest.raises(Exception):
        core_numbers(edges)


def _clique_with_tail(spark):
    pairs = [(i, j) for i in range(8) for j in range(i)] + [(i, i + 1) for i in range(7, 20)]
    return spark.createDataFrame(pairs, "src long, dst long")


def test_a_run_leaves_the_session_as_it_was(spark):
    before = dict(spark.conf.getAll)
    core_numbers(_clique_with_tail(spark))
    assert dict(spark.conf.getAll) == before


def test_resume_with_another_hub_threshold(spark, scratch):
    edges = _clique_with_tail(spark)
    whole = core_numbers(edges)
    core_numbers(edges, max_iterations=2, state_dir=scratch)
    resumed = core_numbers(edges, hub_threshold=2, state_dir=scratch)
    assert resumed.rounds == whole.rounds and resumed.converged
    assert sorted(map(tuple, resumed.result.collect())) == sorted(map(tuple, whole.result.collect()))


def test_resume_with_another_graph_raises(spark, scratch):
    core_numbers(_clique_with_tail(spark), max_iterations=1, state_dir=scratch)
    with pytest.raises(ValueError, match="another graph"):
        core_numbers(spark.createDataFrame([(1, 2)], "src long, dst long"), state_dir=scratch)


def test_known_bounds_give_the_same_coreness_in_no_more_rounds(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)] + [(n, n + 1) for n in range(60, 90)]
    smaller = spark.createDataFrame(edges[20:], "src long, dst long")
    whole = core_numbers(spark.createDataFrame(edges, "src long, dst long"))
    cold = core_numbers(smaller)
    warm = core_numbers(smaller, upper=whole.result.select("id", F.col("coreness").alias("bound")))
    assert warm.rounds < cold.rounds and warm.converged
    assert {r.id: r.coreness for r in warm.result.collect()} == {r.id: r.coreness for r in cold.result.collect()}


def test_late_rounds_write_only_what_they_reach(spark, scratch, monkeypatch):
    monkeypatch.setattr(cores, "MERGE_AFTER", 4)
    edges = _clique_with_tail(spark)
    whole = core_numbers(edges)
    kept = core_numbers(edges, state_dir=scratch)
    assert sorted(map(tuple, kept.result.collect())) == sorted(map(tuple, whole.result.collect()))
    rows = [
        (name.split("-")[1], spark.read.parquet(f"{scratch}/{name}").count())
        for name in storage.list_dirs(spark, scratch) if name.startswith("round=")
    ]
    vertices = whole.result.count()
    assert all(n == vertices for kind, n in rows if kind == "all")
    # From some round on, only the end of the tail still changes.
    assert [n for kind, n in rows if kind == "changes"][-8:] == [2] * 8


def test_rounds_read_the_arcs_where_they_lie(spark):
    graph_ = cores.prepare_graph(_clique_with_tail(spark))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        base = cores.refine_bounds(graph_, cores.initial_bounds(graph_), 1).checkpoint()
        late = cores.refine_bounds(graph_, base, 2, merge=False)
        plan = late._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        graph_.release()
    scan = next(n for n, line in enumerate(plan) if "InMemoryTableScan" in line and "dst" in line)
    join = max(n for n in range(scan) if "SortMergeJoin" in plan[n])
    assert not any("Exchange" in line or "Sort " in line for line in plan[join + 1:scan])


def test_a_hub_tells_only_neighbors_whom_its_fall_concerns(spark):
    # The hub falls from 24 to 4, as it shares a clique of five; its 20 leaves have one link each.
    pairs = [(i, j) for i in range(5) for j in range(i)] + [(0, leaf) for leaf in range(100, 120)]
    graph_ = cores.prepare_graph(spark.createDataFrame(pairs, "src long, dst long"))
    try:
        base = cores.refine_bounds(graph_, cores.initial_bounds(graph_), 1).checkpoint()
        assert base.where("last_change = 1").select("id", "coreness").collect() == [(0, 4)]
        assert cores.refine_bounds(graph_, base, 2, merge=False).count() == 0
    finally:
        graph_.release()
