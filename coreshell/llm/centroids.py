"""Centroid clustering (k-means) with an incremental distance matrix.

The squared distance of a vector ``x`` to a centroid ``c`` is ``x.x - 2 x.c + c.c``.
Every vector keeps its dot products ``x.c`` with all centroids.  When a centroid moves,
only the components that changed are multiplied and added to them, so late rounds, in
which centroids hardly move, cost little more than reading the vectors.  Components are
whole numbers, so the products stay exact however many rounds update them.

A round is one pass over the persisted vectors and an aggregate of one row per centroid
and component; the driver only ever holds the centroids.  A lost executor's part is
computed again from the vectors and the few centroid moves since, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coreshell.llm.vectors import lists, matrix, usable, whole_vector
from coreshell.storage import cut_lineage

# (components that changed, by how much), for every centroid
Moves = list[tuple[np.ndarray, np.ndarray]]


def centroid_moves(before: np.ndarray, after: np.ndarray) -> Moves:
    change = after - before
    return [(np.flatnonzero(row), row[np.flatnonzero(row)]) for row in change]


def _update_products(batches: Iterator[pa.RecordBatch], moves: Moves, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = matrix(batch.column("x"), width).astype(np.int64)
        products = matrix(batch.column("products"), len(moves)).copy()
        for centroid, (at, by) in enumerate(moves):
            if len(at):
                products[:, centroid] += x[:, at] @ by
        yield batch.set_column(batch.schema.get_field_index("products"), "products", lists(products))


def _nearest(batch: pa.RecordBatch, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the lowest of equally near ones, and its squared distance."""
    partly = squares - 2 * matrix(batch.column("products"), len(squares))
    cluster = partly.argmin(axis=1)
    return cluster, partly[np.arange(len(cluster)), cluster] + batch.column("square").to_numpy()


def _sum_clusters(batches: Iterator[pa.RecordBatch], squares: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """Vectors and sum of each component of a task's clusters; the count comes last."""
    totals = np.zeros((len(squares), width + 1), np.int64)
    for batch in batches:
        cluster, _ = _nearest(batch, squares)
        x = matrix(batch.column("x"), width)
        for centroid in np.unique(cluster):
            own = x[cluster == centroid]
            totals[centroid, :width] += own.sum(axis=0, dtype=np.int64)
            totals[centroid, width] += len(own)
    found = np.flatnonzero(totals[:, width])
    yield pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)), lists(totals[found])], names=["cluster", "totals"]
    )


def _assign(batches: Iterator[pa.RecordBatch], squares: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = _nearest(batch, squares)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
            names=["vec_id", "cluster", "distance"],
        )


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of every cluster's componentwise mean; an empty cluster keeps its centroid."""
    width = centroids.shape[1]
    sums = (
        state.mapInArrow(
            partial(_sum_clusters, squares=(centroids**2).sum(axis=1), width=width),
            "cluster int, totals array<bigint>",
        )
        .select("cluster", F.posexplode("totals").alias("component", "total"))
        .groupBy("cluster", "component").agg(F.sum("total").alias("total"))
        .collect()
    )
    totals = np.zeros((len(centroids), width + 1), np.int64)
    for row in sums:
        totals[row["cluster"], row["component"]] = row["total"]
    counts = totals[:, width:]
    return np.where(counts > 0, totals[:, :width] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
    dimension: int = 64, scale: int = 1024,
) -> DataFrame:
    """Cluster the ``embedding`` column of ``vectors`` in ``rounds`` rounds of k-means.

    Components become ``floor(scale * x)``.  The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``, equal ids in order of their vectors.  Returns
    for every vector ``vec_id``, ``cluster``, its squared ``distance`` to the centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid_sha256`` of the centroid's components joined by commas.

    Vectors that are null, have another number of components or hold one that is null or
    not finite are left out.  Rows that repeat an id count as vectors of their own, and
    rows without an id are clustered but seed no centroid unless there are too few others.
    With fewer vectors than ``clusters`` there are fewer centroids; without any, no rows.
    """
    if clusters < 1 or rounds < 0:
        raise ValueError("clusters must be at least 1 and rounds at least 0")
    known = vectors.where(usable(F.col("embedding"), dimension)).select(
        "vec_id", whole_vector(F.col("embedding"), scale).alias("x")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = known.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, dimension)
    square = F.aggregate("x", F.lit(0).cast("bigint"), lambda total, v: total + v.cast("bigint") * v)
    state = known.select(
        "vec_id", "x", square.alias("square"),
        F.array_repeat(F.lit(0).cast("bigint"), len(centroids)).alias("products"),
    )
    schema = state.schema
    held: list[DataFrame] = []

    def moved(state: DataFrame, moves: Moves) -> DataFrame:
        after = state.mapInArrow(partial(_update_products, moves=moves, width=dimension), schema)
        held.append(after.persist(StorageLevel.MEMORY_AND_DISK))
        return after

    # All products are zero for centroids at the origin, from where they move to their first place.
    try:
        if len(centroids):
            state = moved(state, centroid_moves(np.zeros_like(centroids), centroids))
            for _ in range(rounds):
                means = _means(state, centroids)
                if (means == centroids).all():
                    break
                for old in held[:-1]:
                    old.unpersist()
                del held[:-1]
                state = moved(state, centroid_moves(centroids, means))
                centroids = means
        assigned = state.mapInArrow(
            partial(_assign, squares=(centroids**2).sum(axis=1)),
            f"vec_id {known.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint",
        ).transform(cut_lineage)
    finally:
        for old in held:
            old.unpersist()
    inertia = {
        row["cluster"]: row["inertia"]
        for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    }
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list, kind: str):
        return F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
