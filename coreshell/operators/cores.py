"""Coreness by iterated neighborhood h-index.

A vertex's *coreness* is the largest ``k`` such that it lies in a subgraph
whose vertices all have at least ``k`` neighbors inside it.  Starting from the
degree, replacing every vertex's bound by ``min(bound, h-index of the
neighbors' bounds)`` - all vertices at once, from the previous round's bounds -
only ever lowers bounds, never below coreness, and stops exactly at coreness.

Rounds run on blocks of the graph, see :mod:`coreshell.operators.blocks`.  A run that keeps
its rounds, so that it can be stopped and resumed, writes them as tables instead.

What a kept round costs
-----------------------
Every vertex keeps how many of its neighbors have each bound.  A vertex whose
bound fell tells its neighbors the old and the new value, they correct their
counts, and the h-index of the counts is their new bound.  Neighbors whose own
degree is below both values need not hear of it: a fall from 900 to 800 changes
nothing for an account with five links.  So a round

1. joins the vertices that changed with the arcs, which were deduplicated,
   hash-partitioned by ``(*keys, src, salt)`` and persisted once and are read
   in place;
2. shuffles one message per such arc of a changed vertex, added up by receiver and
   value before the shuffle, so a hub receives one row per value;
3. joins the receivers with their rows and writes only these.

The state is a *base* of all vertices plus the *changes* of each round since.
They are merged into a new base after :data:`MERGE_AFTER` rounds, or when a
round is about to reach a large part of the graph anyway.

A source vertex of degree ``d`` above ``hub_threshold`` spreads its arcs over
``ceil(d / hub_threshold)`` salts, so no join group is larger than the
threshold however skewed the graph is.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coreshell import storage
from coreshell.operators.blocks import BlockRounds
from coreshell.operators.graph import neighbor_pairs

RESULT_COLUMNS = ["id", "coreness", "received_messages", "degree", "iterations_to_converge"]

# Arcs per join group above which a vertex is treated as a hub.
DEFAULT_HUB_THRESHOLD = 10_000

# Rounds whose changes are kept apart from the base.
MERGE_AFTER = 8


@dataclass
class PreparedGraph:
    """Simple arcs laid out for the rounds, plus every vertex with its degree."""

    arcs: DataFrame
    seed: DataFrame
    keys: tuple[str, ...]
    hub_threshold: int
    plain_arcs: DataFrame
    partitions: int

    def release(self) -> None:
        self.arcs.unpersist()
        self.seed.unpersist()

    def senders(self, rows: DataFrame, *values: str) -> DataFrame:
        """``rows`` of vertices as they meet their arcs: once per salt of the vertex."""
        salts = f"explode(sequence(0, int(ceil(degree / {self.hub_threshold})) - 1)) AS salt"
        return rows.where("degree > 0").selectExpr(*self.names, "id AS src", *values, salts)

    @property
    def names(self) -> list[str]:
        """The key columns, quoted for SQL expressions."""
        return [f"`{key}`" for key in self.keys]


def _checked(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``edges`` as pairs of bigints; a null endpoint raises."""
    return edges.select(
        *keys,
        F.when(F.col("src").isNull() | F.col("dst").isNull(),
               F.raise_error(F.lit("edge with a null endpoint")))
        .otherwise(F.col("src")).cast("bigint").alias("src"),
        F.col("dst").cast("bigint").alias("dst"),
    )


def prepare_graph(
    edges: DataFrame,
    keys: Sequence[str] = (),
    hub_threshold: int = DEFAULT_HUB_THRESHOLD,
    partitions: int | None = None,
    persist: bool = True,
) -> PreparedGraph:
    """Build the simple undirected graph of ``edges`` and lay its arcs out for rounds.

    ``edges`` holds ``(*keys, src, dst)``; null endpoints raise.  Every
    endpoint becomes a vertex, including ids seen only on self-loops, which get
    degree 0.  ``persist=False`` is for plans that use the arcs once.
    """
    if hub_threshold < 1:
        raise ValueError("hub_threshold must be at least 1")
    keys = tuple(keys)
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = neighbor_pairs(_checked(edges, keys), keys)
    other = F.col("src") != F.col("dst")
    arcs = ends.where(other)
    seed = ends.groupBy(*keys, F.col("src").alias("id")).agg(F.count_if(other).alias("degree"))
    if persist:
        seed = seed.persist(StorageLevel.MEMORY_AND_DISK)
    hubs = seed.where(F.col("degree") > hub_threshold).select(
        *keys, F.col("id").alias("src"), F.ceil(F.col("degree") / F.lit(hub_threshold)).alias("salts")
    )
    laid_out = (
        arcs.join(seed.select(*keys, F.col("id").alias("dst"), F.col("degree").alias("dst_degree")), [*keys, "dst"])
        .join(hubs, [*keys, "src"], "left")
        .select(
            *keys,
            "src",
            F.coalesce(F.pmod(F.xxhash64("dst"), F.col("salts")), F.lit(0)).cast("int").alias("salt"),
            "dst",
            "dst_degree",
        )
        .repartition(parts, *keys, "src", "salt")
        .sortWithinPartitions(*keys, "src", "salt")
    )
    if persist:
        laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedGraph(laid_out, seed, keys, hub_threshold, arcs, parts)


def initial_bounds(graph: PreparedGraph, upper: DataFrame | None = None) -> DataFrame:
    """The state before the first round: every vertex's bound is its degree.

    With ``upper`` (``*keys, id, bound``), known upper bounds of coreness, a bound
    starts at the smaller of the two.  A vertex counts as changed in round 0, from no
    previous bound; ``neighbor_bounds``, how many neighbors have each bound (one above the
    vertex's degree counts as that), is empty until the first round.
    """
    seed, bound = graph.seed, F.col("degree")
    if upper is not None:
        seed = seed.join(upper.select(*graph.keys, "id", "bound"), [*graph.keys, "id"], "left")
        bound = F.least("degree", "bound")
    return seed.select(
        *graph.keys,
        "id",
        bound.cast("bigint").alias("coreness"),
        F.lit(None).cast("bigint").alias("previous"),
        "degree",
        F.lit(1).cast("bigint").alias("iterations_to_converge"),
        F.lit(0).cast("bigint").alias("last_change"),
        F.create_map().cast("map<bigint,bigint>").alias("neighbor_bounds"),
        F.lit(0).alias("written"),
    )


_ROW = ["coreness", "previous", "degree", "iterations_to_converge", "last_change", "neighbor_bounds"]

_PACKED = f"struct({', '.join(_ROW)})"

# A message takes a neighbor's previous value away and adds the present one.
# Above a receiver's degree all values are alike to it, as its own bound never exceeds that.
_HEARD_AS = ["if(previous IS NULL, NULL, least(previous, dst_degree)) AS previous",
             "least(coreness, dst_degree) AS coreness"]
_MOVES = "inline(array(struct(previous AS value, -1L AS n), struct(coreness AS value, 1L AS n)))"

_CORRECTED = """
if(messages IS NULL, row.neighbor_bounds, map_filter(
  map_zip_with(row.neighbor_bounds, messages, (value, had, n) -> coalesce(had, 0L) + coalesce(n, 0L)),
  (value, n) -> n > 0)) AS neighbor_bounds
"""

# The h-index of the counts: the largest i with at least i values of i or more.
_BOUND = """
if(messages IS NULL, row.coreness, least(row.coreness, aggregate(
  sort_array(map_entries(neighbor_bounds), false), struct(0L AS seen, 0L AS h),
  (so_far, e) -> struct(so_far.seen + e.value AS seen,
                        greatest(so_far.h, least(e.key, so_far.seen + e.value)) AS h),
  end -> end.h))) AS bound
"""


def refine_bounds(
    graph: PreparedGraph, base: DataFrame, round_no: int, latest: DataFrame | None = None,
    changes: DataFrame | None = None, merge: bool = True,
) -> DataFrame:
    """One round: every bound becomes ``min(bound, h-index of neighbors' bounds)``.

    ``base`` holds all vertices and ``changes`` the rows written by the rounds since;
    ``latest`` are those of the previous round, from which only vertices that changed send
    their values.  With ``merge`` the result holds all vertices, a new base; without, only
    the vertices with a changed neighbor, the next changes.
    """
    names, ids = graph.names, [*graph.keys, "id"]
    changed = (base if latest is None else latest).where(f"last_change = {round_no - 1}")
    heard = (
        graph.arcs.join(graph.senders(changed, "previous", "coreness"), [*graph.keys, "src", "salt"])
        .selectExpr(*names, "dst AS id", *_HEARD_AS)
        .where("previous IS NULL OR previous > coreness")
        .selectExpr(*names, "id", _MOVES)
        .where("value IS NOT NULL")
        .groupBy(*ids, "value").agg(F.sum("n").alias("n"))
        .selectExpr(*names, "id", "struct(value, n) AS message")
    )
    last_row = []
    if changes is not None:
        rows = changes.selectExpr(*names, "id", f"{_PACKED} AS row", "written")
        heard, last_row = heard.unionByName(rows, allowMissingColumns=True), [F.max_by("row", "written").alias("row")]
    heard = heard.groupBy(*ids).agg(F.map_from_entries(F.collect_list("message")).alias("messages"), *last_row)
    if not merge:
        heard = heard.where("size(messages) > 0")
    return (
        base.selectExpr(*names, "id", f"{_PACKED} AS old")
        .join(heard, ids, "left" if merge else "inner")
        .selectExpr(*names, "id", "if(size(messages) > 0, messages, NULL) AS messages",
                    f"{'coalesce(row, old)' if last_row else 'old'} AS row")
        .selectExpr(*names, "id", "messages", "row", _CORRECTED)
        .selectExpr(*names, "id", "messages", "row", "neighbor_bounds", _BOUND)
        .selectExpr(
            *names, "id", "bound AS coreness", "if(bound < row.coreness, row.coreness, row.previous) AS previous",
            "row.degree", "row.iterations_to_converge + int(bound < row.coreness) AS iterations_to_converge",
            f"if(bound < row.coreness, {round_no}L, row.last_change) AS last_change",
            "neighbor_bounds", f"if(messages IS NULL, -1, {round_no}) AS written",
        )
    )


def with_received_messages(graph: PreparedGraph, state: DataFrame, rounds: int) -> DataFrame:
    """Add ``received_messages``: estimates heard from neighbors in ``rounds`` rounds.

    A vertex sends its bound before the first round and after each one that lowered it;
    what the last round lowered is not sent any more.
    """
    ids = [*graph.keys, "id"]
    sent = f"iterations_to_converge - int(last_change = {rounds}) AS sent"
    received = (
        graph.arcs.join(graph.senders(state, sent), [*graph.keys, "src", "salt"])
        .groupBy(*graph.keys, F.col("dst").alias("id")).agg(F.sum("sent").alias("received_messages"))
    )
    return state.join(received, ids, "left").withColumn(
        "received_messages", F.coalesce("received_messages", F.lit(0)).cast("bigint")
    )


@dataclass
class RoundStats:
    round: int
    changed_vertices: int
    messages: int
    bound_sum: int
    changed_degree: int = 0


@dataclass
class CoreRun:
    """Outcome of a decomposition.

    ``state`` also has the round of each vertex's ``last_change``; ``result`` has
    the report columns.  ``rounds`` counts every round run, including the final
    quiet one.
    """

    state: DataFrame
    rounds: int
    converged: bool
    keys: tuple[str, ...]
    trace: list[RoundStats] = field(default_factory=list)
    state_dir: str = ""

    @property
    def result(self) -> DataFrame:
        return self.state.select(*self.keys, *RESULT_COLUMNS)

    def graph_rounds(self) -> DataFrame:
        """Per graph: rounds it needed (its last change plus the quiet round) and
        whether it converged within the rounds run."""
        last = F.max("last_change")
        return self.state.groupBy(*self.keys).agg(
            F.least(last + 1, F.lit(self.rounds)).alias("rounds"),
            (last < F.lit(self.rounds)).alias("converged"),
        )


class _RoundStore:
    """The state of a run: a base of all vertices, and the changes of the rounds since.

    Every round is a Parquet folder in ``state_dir`` and is kept.
    """

    def __init__(self, graph: PreparedGraph, state_dir: str):
        self.graph = graph
        self.spark = graph.arcs.sparkSession
        self.root = state_dir.rstrip("/")
        self.schema = initial_bounds(graph).schema
        self.paths: list[str] = []  # the base, then the changes
        self.laid_out: DataFrame | None = None
        self.vertices = self.changed_rows = self.bound_sum = self.reached = 0

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, frame: DataFrame, round_no: int, merged: bool) -> RoundStats:
        """Write what a round gives, and count what it changed on the way."""
        # A fresh name per attempt: a folder half-written by a stopped run is left
        # alone, and readers only take folders whose write committed.
        kind = "all" if merged else "changes"
        path = f"{self.root}/round={round_no:06d}-{kind}-{uuid.uuid4().hex[:8]}"
        counts = Observation()
        frame.observe(counts, *_round_counts(round_no)).write.parquet(path)
        return self._take(path, round_no, counts.get)

    def load(self, path: str, round_no: int) -> RoundStats:
        """Take a round that an earlier run wrote."""
        return self._take(path, round_no, self._read(path).agg(*_round_counts(round_no)).collect()[0].asDict())

    def _take(self, path: str, round_no: int, counts: dict) -> RoundStats:
        counts = {name: counts.get(name) or 0 for name in ("rows", "reached", "changed", "degree", "fallen", "total")}
        self.reached = counts["reached"]
        if "-all-" in path.rsplit("/", 1)[1]:
            self.release()
            self.paths = [path]
            self.vertices, self.changed_rows, self.bound_sum = counts["rows"], 0, counts["total"]
        else:
            self.paths.append(path)
            self.changed_rows += counts["rows"]
            self.bound_sum -= counts["fallen"]
        return RoundStats(round_no, counts["changed"], 0, self.bound_sum, counts["degree"])

    def next_round(self, round_no: int, messages: int) -> tuple[DataFrame, bool]:
        """The rows that a round with so many messages writes, and whether these are all vertices."""
        # Many messages of a hub tell their receivers nothing, so the last round's reach counts as well.
        reach = max(min(messages, self.reached), self.changed_rows)
        merge = len(self.paths) > MERGE_AFTER or 2 * reach >= self.vertices
        if not merge and self.laid_out is None:
            # Rounds that reach few vertices find them where they lie.
            self.laid_out = self._read(self.paths[0]).repartition(
                self.graph.partitions, *self.graph.keys, "id"
            ).persist(StorageLevel.MEMORY_AND_DISK)
        base = self._read(self.paths[0]) if self.laid_out is None else self.laid_out
        changes = self._read(*self.paths[1:]) if self.paths[1:] else None
        return refine_bounds(self.graph, base, round_no, self._read(self.paths[-1]), changes, merge), merge

    def merged(self) -> DataFrame:
        """Every vertex's present row."""
        base = self._read(self.paths[0])
        if not self.paths[1:]:
            return base
        names, ids = self.graph.names, [*self.graph.keys, "id"]
        latest = self._read(*self.paths[1:]).selectExpr(*names, "id", f"{_PACKED} AS row", "written").groupBy(
            *ids
        ).agg(F.max_by("row", "written").alias("row"))
        return (
            base.selectExpr(*names, "id", f"{_PACKED} AS old").join(latest, ids, "left")
            .selectExpr(*names, "id", "coalesce(row, old) AS row").selectExpr(*names, "id", "row.*")
        )

    def release(self) -> None:
        """Let go of the base and its changes."""
        if self.laid_out is not None:
            self.laid_out.unpersist()
            self.laid_out = None
        self.paths = []


def _round_counts(round_no: int) -> list[Column]:
    fell = F.col("last_change") == round_no
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("written") == round_no).alias("reached"),
        F.count_if(fell).alias("changed"),
        F.sum(F.when(fell, F.col("degree"))).alias("degree"),
        F.sum(F.when(fell, F.col("previous") - F.col("coreness"))).alias("fallen"),
        F.sum("coreness").alias("total"),
    ]


def _committed_rounds(spark: SparkSession, state_dir: str) -> dict[int, str]:
    done: dict[int, str] = {}
    for name in storage.list_dirs(spark, state_dir):
        if not name.startswith("round="):
            continue
        path = f"{state_dir.rstrip('/')}/{name}"
        number = int(name.split("=", 1)[1].split("-", 1)[0])
        if number not in done and storage.is_committed(spark, path):
            done[number] = path
    return done


def _check_same_graph(graph: PreparedGraph, state_dir: str, has_rounds: bool) -> None:
    """Record which graph ``state_dir`` belongs to, or raise if it is another one."""
    def digest(rows: DataFrame, columns: list[str]) -> str:
        hashed = F.xxhash64(*columns).cast("decimal(38,0)")
        row = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(hashed), F.lit(0))).collect()[0]
        return f"{row[0]}:{row[1]}"

    spark = graph.arcs.sparkSession
    own = " ".join([
        digest(graph.seed, [*graph.keys, "id", "degree"]),
        digest(graph.arcs, [*graph.keys, "src", "dst"]),
    ])
    root = state_dir.rstrip("/")
    known = [
        f"{root}/{name}" for name in storage.list_dirs(spark, state_dir)
        if name.startswith("graph-") and storage.is_committed(spark, f"{root}/{name}")
    ]
    if known:
        if any(r["digest"] != own for r in spark.read.parquet(*known).collect()):
            raise ValueError(f"{state_dir} holds the rounds of another graph")
    elif has_rounds:
        raise ValueError(f"{state_dir} does not say which graph its rounds belong to")
    else:
        spark.createDataFrame([(own,)], "digest string").write.parquet(
            f"{root}/graph-{uuid.uuid4().hex[:8]}"
        )


def _core_numbers_in_blocks(
    edges: DataFrame, max_iterations: int | None, keys: tuple[str, ...], upper: DataFrame | None
) -> CoreRun:
    """The decomposition with its rounds on blocks of the graph, none of them kept."""
    spark = edges.sparkSession
    pairs_path, vertices_path = (storage.new_run_dir(spark, name) for name in ("core-pairs", "core-vertices"))
    rounds = None
    try:
        _checked(edges, keys).select(
            *keys, F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        ).distinct().write.parquet(pairs_path)
        pairs = spark.read.parquet(pairs_path)
        vertices = pairs.select(*keys, F.explode(F.array("low", "high")).alias("id"), "low", "high").groupBy(
            *keys, "id"
        ).agg(F.count_if(F.col("low") != F.col("high")).alias("degree"))
        bound = F.col("degree")
        if upper is not None:
            vertices = vertices.join(upper.select(*keys, "id", "bound"), [*keys, "id"], "left")
            bound = F.least("degree", "bound")
        # Written before they are used, as a vertex must keep its number.
        vertices.select(
            *keys, "id", "degree", bound.cast("bigint").alias("first_bound"),
            F.monotonically_increasing_id().alias("number"),
        ).write.parquet(vertices_path)
        vertices = spark.read.parquet(vertices_path)
        count, bound_sum = vertices.agg(F.sum("degree"), F.sum("first_bound")).collect()[0]
        links = pairs.where(F.col("low") != F.col("high"))
        for end, name in (("low", "a"), ("high", "b")):
            links = links.join(vertices.select(
                *keys, F.col("id").alias(end), F.col("number").alias(name), F.col("first_bound").alias(f"{name}_bound")
            ), [*keys, end])
        rounds = BlockRounds(links, count or 0)
        trace, messages, round_no, converged = [], count or 0, 0, False
        bound_sum = bound_sum or 0
        while not converged and (max_iterations is None or round_no < max_iterations):
            round_no += 1
            changed, degree, fallen = rounds.next(round_no)
            bound_sum -= fallen
            trace.append(RoundStats(round_no, changed, messages, bound_sum, degree))
            messages, converged = degree, changed == 0
        # Vertices without neighbors are in no block.
        state = vertices.join(rounds.result(round_no), "number", "left").select(*keys, "id", "degree", *[
            F.coalesce(name, F.lit(alone)).cast("bigint").alias(name) for name, alone in
            (("coreness", 0), ("iterations_to_converge", 1), ("last_change", 0), ("received_messages", 0))
        ])
        return CoreRun(storage.Steps(spark, "core-numbers").write(state), round_no, converged, keys, trace)
    finally:
        if rounds is not None:
            rounds.release()
        for path in (pairs_path, vertices_path):
            storage.remove_own_dir(spark, path)


def core_numbers(
    edges: DataFrame,
    max_iterations: int | None = None,
    keys: Sequence[str] = (),
    hub_threshold: int = DEFAULT_HUB_THRESHOLD,
    state_dir: str | None = None,
    upper: DataFrame | None = None,
) -> CoreRun:
    """Decompose the simple undirected graph of ``edges`` into cores.

    Runs rounds until one lowers nothing (that round counts) or until
    ``max_iterations`` rounds, whichever is first; with a cap the bounds are
    upper bounds and ``converged`` tells whether they are final.  With several
    graphs (``keys``) every graph runs until all are quiet; extra quiet rounds
    change nothing.

    With ``upper`` (``*keys, id, bound``) bounds start at the smaller of degree and
    the given value, which saves rounds.  It must not be below a vertex's coreness;
    vertices without a row start at their degree.

    With ``state_dir`` every round is written there as Parquet and kept, and a
    later call with the same input and folder continues from the last completed
    round; a call after completion writes nothing.  ``hub_threshold`` concerns
    these runs only: without kept rounds, a hub sends a value once to each block.
    The folder remembers its graph: another one raises, and so does a folder
    that has rounds but no such record.
    """
    if max_iterations is not None and max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    spark = edges.sparkSession
    keys = tuple(keys)
    storage.checkpoint_root(spark)
    if hub_threshold < 1:
        raise ValueError("hub_threshold must be at least 1")
    if state_dir is None:
        return _core_numbers_in_blocks(edges, max_iterations, keys, upper)
    graph = prepare_graph(edges, keys, hub_threshold)
    store = _RoundStore(graph, state_dir)
    try:
        done = _committed_rounds(spark, state_dir)
        _check_same_graph(graph, state_dir, bool(done))
        if max_iterations is not None:
            done = {n: path for n, path in done.items() if n <= max_iterations}
        trace: list[RoundStats] = []
        round_no = max(done, default=0)
        if done:
            first = max(n for n, path in done.items() if "-all-" in path.rsplit("/", 1)[1])
            for n in range(first, round_no + 1):
                last = store.load(done[n], n)
        else:
            last = store.add(initial_bounds(graph, upper), 0, True)
        converged = round_no > 0 and last.changed_vertices == 0
        while not converged and (max_iterations is None or round_no < max_iterations):
            round_no += 1
            refined, merged = store.next_round(round_no, last.changed_degree)
            stats = store.add(refined, round_no, merged)
            stats.messages = last.changed_degree
            trace.append(stats)
            last = stats
            converged = stats.changed_vertices == 0
        state = storage.Steps(spark, "core-numbers").write(
            with_received_messages(graph, store.merged().drop("neighbor_bounds"), round_no)
        )
        return CoreRun(state, round_no, converged, keys, trace, state_dir)
    finally:
        store.release()
        graph.release()
