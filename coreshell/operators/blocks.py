"""Rounds of a decomposition on blocks of a graph.

Every vertex belongs to one block.  A block keeps the links of its vertices as arrays,
and the last value heard from each neighbor, so a round sends only the values that fell:
once to every block with a neighbor whom the fall concerns, however many neighbors the
vertex has there.  Each round is one Spark job with one shuffle of these values.  Links stay
where they lie; a vertex with many of them takes 30 bytes for each in its block.

Links may have weights.  Neighbors then support a value by the weight of their links, not by
their number.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coreshell import storage

LINKS_IN_BLOCK = 2_000_000
# Below this, more blocks cost more than they share out.
LEAST_IN_BLOCK = 50_000
# Rounds after which values are written to the checkpoint folder, to cut their lineage.
ROUNDS_KEPT = 25

_LOW = np.int64((1 << 32) - 1)
# The last digits of a sum of fractions depend on their order; such a difference is no fall.
_ROUNDING = 1e-12


@dataclass
class Links:
    """What stays the same: vertices, their neighbors, and the blocks that hear of them."""

    own: np.ndarray  # numbers of the block's vertices
    starts: np.ndarray  # where each one's links start; one more for the end
    others: np.ndarray  # numbers of all their neighbors
    neighbor: np.ndarray  # per link, the place of the neighbor in ``others``
    teller: np.ndarray  # per vertex and block with neighbors of it, ordered by block: the vertex
    listener: np.ndarray  # the block
    concern: np.ndarray  # the highest first bound of its neighbors there
    weight: np.ndarray | None = None  # per link, if they have weights

    def of(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The links of some vertices: their places, whose they are, and where each vertex's start."""
        sizes = self.starts[vertices + 1] - self.starts[vertices]
        begins = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[vertices] - begins, sizes)
        return places, np.repeat(np.arange(len(vertices)), sizes), begins


@dataclass
class Values:
    """What rounds change, and the messages of the last one by receiving block."""

    bound: np.ndarray
    changes: np.ndarray
    last_change: np.ndarray
    heard: np.ndarray  # per neighbor in ``Links.others``
    messages: list[tuple[int, tuple[np.ndarray, np.ndarray]]]
    counts: tuple[int, int, int]  # vertices that fell, their links, by how much in all


def tell(links: Links, values: np.ndarray, chosen: np.ndarray) -> list:
    """Messages to the blocks of the ``chosen`` listeners: numbers of vertices and their values."""
    chosen = np.flatnonzero(chosen)
    blocks, teller = links.listener[chosen], links.teller[chosen]
    cuts = np.flatnonzero(np.diff(blocks)) + 1
    return [
        (int(links.listener[chosen[at]]), (links.own[part], values[part]))
        for at, part in zip([0, *cuts.tolist()], np.split(teller, cuts)) if len(part)
    ]


def h_indexes(values: np.ndarray, group: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per group of ``values``, the largest i with at least i values of i or more."""
    downward = np.sort(group.astype(np.int64) << 32 | _LOW - values)
    rank = np.arange(1, len(values) + 1) - begins[group]
    return np.maximum.reduceat(np.minimum(_LOW - (downward & _LOW), rank), begins)


def weighted_indexes(values: np.ndarray, weights: np.ndarray, group: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per group, the largest number that its ``values`` of that or more reach with their weights."""
    order = np.lexsort((-values, group))
    reached = np.cumsum(weights[order], dtype=np.longdouble)
    before = np.append(np.longdouble(0), reached)[begins]
    return np.maximum.reduceat(np.minimum(values[order], (reached - before[group]).astype(np.float64)), begins)


def lower(links: Links, now: Values, inbox: list[tuple[np.ndarray, np.ndarray]], round_no: int) -> Values:
    """One round: every bound becomes ``min(bound, h-index of the neighbors' bounds)``."""
    bound, changes, last_change, heard = (
        a.copy() for a in (now.bound, now.changes, now.last_change, now.heard)
    )
    if round_no == 1:
        reached = np.arange(len(bound))
    else:
        news = np.zeros(len(heard), bool)
        for numbers, values in inbox:
            at = np.searchsorted(links.others, numbers)
            heard[at], news[at] = values, True
        told = np.flatnonzero(news[links.neighbor]) if inbox else np.empty(0, np.int64)
        reached = np.unique(np.searchsorted(links.starts, told, "right") - 1)
    fell, low = reached, np.empty(0, np.int64)
    if len(reached):
        places, group, begins = links.of(reached)
        holds = heard[links.neighbor[places]] >= bound[reached][group]
        if links.weight is None:
            support = np.add.reduceat(holds, begins, dtype=np.int64)
        else:
            support = np.add.reduceat(holds * links.weight[places], begins) / (1 - _ROUNDING)
        fell = reached[support < bound[reached]]
    if len(fell):
        places, group, begins = links.of(fell)
        values = heard[links.neighbor[places]]
        if links.weight is None:
            low = h_indexes(values.astype(np.int64), group, begins)
        else:
            low = weighted_indexes(values, links.weight[places], group, begins)
    counts = (len(fell), int((links.starts[fell + 1] - links.starts[fell]).sum()), int((bound[fell] - low).sum()))
    bound[fell], last_change[fell] = low, round_no
    changes[fell] += 1
    new = np.zeros(len(bound), bool)
    new[fell] = True
    messages = tell(links, bound, new[links.teller] & (bound[links.teller] < links.concern))
    return Values(bound, changes, last_change, heard, messages, counts)


def _build(blocks: int) -> Callable[[pa.Table], pa.Table]:
    def build(table: pa.Table) -> pa.Table:
        own, other, own_bound, other_bound = (
            table.column(name).to_numpy() for name in ("own", "other", "own_bound", "other_bound")
        )
        order = np.argsort(own, kind="stable")
        weight = table.column("weight").to_numpy()[order] if "weight" in table.column_names else None
        own, other, own_bound, other_bound = own[order], other[order], own_bound[order], other_bound[order]
        numbers, first = np.unique(own, return_index=True)
        starts = np.append(first, len(own))
        others, neighbor = np.unique(other, return_inverse=True)
        heard = np.empty(len(others), other_bound.dtype)
        heard[neighbor] = other_bound
        pair = other % blocks * len(numbers) + np.repeat(np.arange(len(numbers)), np.diff(starts))
        order = np.argsort(pair, kind="stable")
        pairs, first = np.unique(pair[order], return_index=True)
        links = Links(
            numbers, starts, others, neighbor.astype(np.int32), (pairs % len(numbers)).astype(np.int32),
            (pairs // len(numbers)).astype(np.int32), np.maximum.reduceat(other_bound[order], first), weight,
        )
        bound = own_bound[starts[:-1]]
        changes = np.ones(len(bound), np.int32)
        values = Values(bound, changes, np.zeros_like(changes), heard, [], (0, 0, 0))
        return pa.table({
            "block": table.column("block").slice(0, 1),
            "links": pa.array([pickle.dumps(links, 5)], pa.binary()),
            "start": pa.array([pickle.dumps(values, 5)], pa.binary()),
        })
    return build


def _own_block(block: int) -> int:
    return block


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column if column.dtype == np.float64 else column.astype(np.int64))
                 for column in pickle.loads(packed.as_py())],
                names=["number", "coreness", "iterations_to_converge", "last_change", "received_messages"],
            )


class BlockRounds:
    """The rounds of one graph.

    ``links`` has each pair of neighbors once, as ``a`` and ``b``, numbers of the two
    vertices from 0, with their first bounds ``a_bound`` and ``b_bound``; ``count`` is the
    number of links seen from both sides.  With a column ``weight``, bounds and coreness are
    doubles, sums of weights.
    """

    # What a block is made of and does in a round; its links are of ``links_type``.
    links_type = Links
    build = staticmethod(_build)
    lower = staticmethod(lower)

    def __init__(self, links: DataFrame, count: int):
        self.spark = links.sparkSession
        context = self.spark.sparkContext
        self.blocks = max(1, -(-count // LINKS_IN_BLOCK), min(context.defaultParallelism, count // LEAST_IN_BLOCK))
        weight = ["weight"] if "weight" in links.columns else []
        others = [name for name in ("weight", "stage") if name in links.columns]
        self.bound_type = "double" if weight else "bigint"
        kept_as = "double" if weight else "int"
        both = links.select(F.inline(F.array(*[
            F.struct(F.col(x).alias("own"), F.col(y).alias("other"),
                     F.col(f"{x}_bound").cast(kept_as).alias("own_bound"),
                     F.col(f"{y}_bound").cast(kept_as).alias("other_bound"), *others)
            for x, y in (("a", "b"), ("b", "a"))
        ])))
        self.path = storage.new_run_dir(self.spark, "blocks")
        both.withColumn("block", F.pmod("own", F.lit(self.blocks)).cast("int")).groupBy("block").applyInArrow(
            self.build(self.blocks), "block int, links binary, start binary"
        ).write.parquet(self.path)
        self.links = self._read("links").persist(StorageLevel.MEMORY_AND_DISK)
        self.values = self._read("start").persist(StorageLevel.MEMORY_AND_DISK)
        self.checkpoint: str | None = None

    def _read(self, column: str) -> RDD:
        rows = self.spark.read.schema("block int, links binary, start binary").parquet(self.path)
        return rows.select("block", column).rdd.map(
            lambda row: (row[0], bytes(row[1]))
        ).partitionBy(self.blocks, _own_block).mapValues(pickle.loads)

    def _exchange(self, messages: RDD, act: Callable[[Links, Values, list], object]) -> RDD:
        """What ``act`` makes of every block and the messages to it."""
        links_type = self.links_type

        def run(items: Iterator[tuple[int, object]]) -> Iterator[tuple[int, object]]:
            block, links, values, inbox = 0, None, None, []
            for block, item in items:
                if isinstance(item, links_type):
                    links = item
                elif isinstance(item, tuple):
                    inbox.append(item)
                else:
                    values = item
            if links is not None:
                yield block, act(links, values, inbox)

        sent = messages.partitionBy(self.blocks, _own_block)
        return self.links.union(self.values).union(sent).mapPartitions(run, preservesPartitioning=True)

    def next(self, round_no: int) -> tuple[int, int, int]:
        """Run a round; how many vertices fell, how many links they have, and by how much they fell."""
        before, act = self.values, self.lower
        self.values = self._exchange(
            before.flatMap(lambda item: item[1].messages),
            lambda links, values, inbox: act(links, values, inbox, round_no),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        if round_no % ROUNDS_KEPT == 0:
            self.values.checkpoint()
        counts = self.values.map(lambda item: item[1].counts).collect()
        before.unpersist()
        if round_no % ROUNDS_KEPT == 0:
            if self.checkpoint:
                storage.remove_own_dir(self.spark, self.checkpoint)
            self.checkpoint = self.values.getCheckpointFile()
            self.spark.sparkContext._jvm.System.gc()
        return tuple(map(sum, zip(*counts))) if counts else (0, 0, 0)

    def result(self, rounds: int) -> DataFrame:
        """``number``, ``coreness`` and counters of every vertex with neighbors.

        A vertex sends its bound before the first round and after each one that lowered it;
        what the last round lowered is not sent any more.
        """
        def sent(values: Values) -> np.ndarray:
            return values.changes - (values.last_change == rounds)

        def tell_times(links: Links, values: Values, _: list) -> list:
            return tell(links, sent(values), sent(values)[links.teller] > 1)

        def add_up(links: Links, values: Values, inbox: list) -> bytes:
            from_others = np.ones(len(links.others), np.int64)
            for numbers, times in inbox:
                from_others[np.searchsorted(links.others, numbers)] = times
            received = np.add.reduceat(from_others[links.neighbor], links.starts[:-1])
            return pickle.dumps((links.own, values.bound, values.changes, values.last_change, received), 5)

        nothing = self.spark.sparkContext.emptyRDD()
        told = self._exchange(nothing, tell_times).flatMap(lambda item: item[1])
        packed = self._exchange(told, add_up).map(lambda item: (item[1],))
        return self.spark.createDataFrame(packed, "block binary").mapInArrow(
            _rows, f"number bigint, coreness {self.bound_type}, iterations_to_converge bigint, last_change bigint, "
            "received_messages bigint"
        )

    def release(self) -> None:
        self.links.unpersist()
        self.values.unpersist()
        for path in filter(None, (self.path, self.checkpoint)):
            storage.remove_own_dir(self.spark, path)
