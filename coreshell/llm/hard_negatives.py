"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

For every anchor, its best-scoring rows of the same label are positives.  For every pair of
anchor and positive, the best rows of other labels whose score lies in a window below the
positive's are the negatives.  Scores are inner products of whole-number vectors, so results
are exact and equal on every run.

Both searches use a :class:`~coreshell.llm.split_tree.SplitTree`: the score window is a ring
of distances around the anchor, and only leaves that the ring can reach are searched.  The
most promising leaf comes first; the scores found there narrow the window for the others.
Leaves are cut into slices of a bounded number of vectors, and anchors into groups, so that
a task compares one slice with one group, however many vectors are alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coreshell.llm.split_tree import SplitTree
from coreshell.llm.vectors import matrix, usable, whole_vector
from coreshell.storage import cut_lineage

SAMPLE = 10_000  # vectors that split points are chosen from
LEAVES = 64
SLICE = 4_096  # vectors of a leaf that are searched together
GROUP = 4_096  # searches that look at a slice together
SCORES_AT_ONCE = 1 << 20
NO_LIMIT = 1 << 60


def _ranges(batches: Iterator[pa.RecordBatch], tree: SplitTree, width: int) -> Iterator[pa.RecordBatch]:
    """What a task's vectors add to the tree's ranges, and their number by leaf."""
    ranges, counts = tree.no_ranges(), np.zeros(tree.leaves, np.int64)
    for batch in batches:
        leaf = tree.place(matrix(batch.column("x"), width), ranges)
        counts += np.bincount(leaf, minlength=tree.leaves)
    low, high = (r.ravel() for r in ranges)
    seen, held = np.flatnonzero(low <= high), np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([seen, ~held])),
        pa.array(np.concatenate([low[seen], np.zeros(len(held))])),
        pa.array(np.concatenate([high[seen], np.zeros(len(held))])),
        pa.array(np.concatenate([np.zeros(len(seen), np.int64), counts[held]])),
    ], names=["at", "low", "high", "n"])


def _leaf_of(batches: Iterator[pa.RecordBatch], tree: SplitTree, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf = tree.place(matrix(batch.column("x"), width))
        yield batch.append_column("leaf", pa.array(leaf.astype(np.int32)))


def _reachable(
    batches: Iterator[pa.RecordBatch], tree: SplitTree, width: int, first: bool
) -> Iterator[pa.RecordBatch]:
    """Every search once per leaf that it has to visit: its ``first`` one, or all others."""
    for batch in batches:
        for begin in range(0, len(batch), 1_000):
            part = batch.slice(begin, 1_000)
            lowest, highest = tree.score_bounds(matrix(part.column("x"), width))
            low, high, reached = (part.column(c).to_numpy()[:, None] for c in ("low", "high", "reached"))
            open_leaf = (highest >= low) & (lowest <= high)
            promise = np.where(open_leaf, np.minimum(highest, high) + np.minimum(lowest, high), -np.inf)
            best = np.arange(tree.leaves) == promise.argmax(axis=1)[:, None]
            search, leaf = np.nonzero(open_leaf & (best if first else ~best & (highest >= reached)))
            yield part.take(pa.array(search)).append_column("leaf", pa.array(leaf.astype(np.int32)))


def _best_of_slice(rows: pa.Table, searches: pa.Table, width: int, same_label: bool, count: int) -> pa.Table:
    """The best ``count`` rows of a slice for every search, ties by lower id."""
    rows = rows.sort_by("vec_id")
    x, label = matrix(rows.column("x"), width).astype(float), rows.column("label").to_numpy()
    ids, own = rows.column("vec_id").to_numpy(), searches.column("anchor_label").to_numpy()
    anchor = searches.column("anchor_id").to_numpy()
    q = matrix(searches.column("x"), width).astype(float)
    low = np.maximum(searches.column("low").to_numpy(), searches.column("reached").to_numpy())
    high = searches.column("high").to_numpy()
    found = [np.empty((0, 3), np.int64)]
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for begin in range(0, len(q) if len(ids) else 0, step):
        part = slice(begin, begin + step)
        score = (q[part] @ x.T).astype(np.int64)
        wanted = (score >= low[part, None]) & (score <= high[part, None])
        wanted &= (label == own[part, None]) == same_label
        wanted &= ids != anchor[part, None]
        # One number orders by score, then by id, as the rows lie in order of their ids.
        order = np.where(wanted, score * len(ids) + np.arange(len(ids))[::-1], np.iinfo(np.int64).min)
        if len(ids) > count:
            order = np.partition(order, len(ids) - count, axis=1)[:, -count:]
        search, at = np.nonzero(order > np.iinfo(np.int64).min)
        value = order[search, at]
        found.append(np.column_stack([search + begin, len(ids) - 1 - value % len(ids), value // len(ids)]))
    search, row, score = np.concatenate(found).T
    return pa.table({
        "anchor_id": searches.column("anchor_id").take(pa.array(search)),
        "positive_id": searches.column("positive_id").take(pa.array(search)),
        "vec_id": rows.column("vec_id").take(pa.array(row)),
        "score": pa.array(score),
    })


class VectorIndex:
    """Vectors with labels, laid out by leaf and slice of a split tree."""

    def __init__(self, rows: DataFrame, width: int):
        """``rows`` holds ``vec_id`` and ``label`` as whole numbers and the vector ``x``."""
        self.width = width
        total = rows.count()
        share = F.lit(SAMPLE / max(total, 1) * 2.0**32)
        picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(2**32)) < share)
        sample = np.array([r["x"] for r in picked.select("x").collect()], np.int64).reshape(-1, width)
        self.tree = SplitTree.grow(sample, LEAVES)
        low, high = self.tree.no_ranges()
        slices = np.ones(self.tree.leaves, np.int64)
        measured = rows.select("x").mapInArrow(
            partial(_ranges, tree=self.tree, width=width), "at bigint, low double, high double, n bigint"
        ).groupBy("at").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
        for row in measured.collect():
            if row["at"] < 0:
                slices[~row["at"]] = math.ceil(row["n"] / SLICE)
            else:
                low.flat[row["at"]], high.flat[row["at"]] = row["low"], row["high"]
        self.tree.low, self.tree.high = low, high
        self.slices = F.get(F.lit(slices.tolist()), F.col("leaf"))
        schema = rows.schema.simpleString()[len("struct<"):-1]
        self.rows = (
            rows.mapInArrow(partial(_leaf_of, tree=self.tree, width=width), f"{schema},leaf:int")
            .withColumn("slice", F.pmod(F.xxhash64("vec_id"), self.slices))
            .transform(cut_lineage)
        )

    def best(self, searches: DataFrame, same_label: bool, count: int) -> DataFrame:
        """For every search the best ``count`` rows with a score from ``low`` to ``high``.

        ``searches`` holds ``anchor_id``, ``anchor_label``, ``positive_id``, ``x``, ``low`` and
        ``high``; the first and third tell searches apart.  Returns these two, ``vec_id``,
        ``score`` and ``rank``.
        """
        key = ["anchor_id", "positive_id"]
        searches = searches.withColumn("reached", F.lit(-NO_LIMIT)).transform(cut_lineage)
        groups = math.ceil(searches.count() / GROUP) or 1
        schema = searches.schema.simpleString()[len("struct<"):-1]

        def visit(searches: DataFrame, first: bool) -> DataFrame:
            planned = (
                searches.mapInArrow(
                    partial(_reachable, tree=self.tree, width=self.width, first=first), f"{schema},leaf:int"
                )
                .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), self.slices - 1)))
                .withColumn("group", F.pmod(F.xxhash64(*key), F.lit(groups)))
            )
            place = ["leaf", "slice", "group"]
            visited = planned.select(*[F.col(c).alias(c) for c in place]).distinct()
            rows = self.rows.join(visited, ["leaf", "slice"])
            work = partial(_best_of_slice, width=self.width, same_label=same_label, count=count)
            return rows.groupBy(*place).cogroup(planned.groupBy(*place)).applyInArrow(
                lambda left, right: work(left, right),
                "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint",
            ).transform(cut_lineage)

        by_score = Window.partitionBy(*key).orderBy(F.col("score").desc(), "vec_id")
        ranked = lambda found: found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)
        seen = visit(searches, True)
        full = ranked(seen).where(F.col("rank") == count).select(*key, F.col("score").alias("full"))
        same = [searches[c].eqNullSafe(full[c]) for c in key]
        narrowed = searches.join(full, same[0] & same[1], "left").select(
            *[searches[c] for c in searches.columns if c != "reached"],
            F.coalesce("full", "reached").alias("reached"),
        )
        return ranked(seen.unionByName(visit(narrowed, False)))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
    window: tuple[int, int] = (30, 90), dimension: int = 64, scale: int = 256,
) -> DataFrame:
    """Negatives for the rows of ``vectors`` for which ``anchors`` is true.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``.  Components become
    ``floor(scale * x)`` and a score is their inner product with the anchor's; higher ones
    come first, ties by lower id.  An anchor's positives are its first ``positives`` other
    rows of the same label.  Its negatives for each of them are the first ``negatives`` rows
    of other labels with a score of ``window`` percent of the positive's, both ends included.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Rows with a null id, label or vector, with another number of components, or with one that
    is null or not finite take no part.  Of rows that repeat an id, one takes part: the one
    with the lowest label, then the lowest vector.  An anchor without other rows of its label,
    or with none in the window, has no rows.
    """
    rows = (
        vectors.where(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"), dimension)
        )
        .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                whole_vector(F.col("embedding"), scale).alias("x"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*")
        .transform(cut_lineage)
    )
    index = VectorIndex(rows, dimension)
    asked = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "x")
    alike = index.best(
        asked.select(
            "*", F.lit(None).cast("bigint").alias("positive_id"),
            F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high"),
        ),
        same_label=True, count=positives,
    ).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    alike = alike.transform(cut_lineage)

    def percent(share: int) -> Column:
        """``share`` percent of the positive's score, rounded down."""
        value = F.col("positive_score") * share
        return ((value - F.pmod(value, F.lit(100))) / 100).cast("bigint")

    found = index.best(
        asked.join(alike, "anchor_id").select(
            "anchor_id", "anchor_label", "x", "positive_id",
            (-percent(-window[0])).alias("low"), percent(window[1]).alias("high"),
        ),
        same_label=False, count=negatives,
    )
    return found.join(alike, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
