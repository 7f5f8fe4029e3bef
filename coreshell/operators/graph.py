"""Graph construction from a table of id pairs.

Every operator takes an ``edges`` DataFrame with ``src`` and ``dst`` (bigint)
and, optionally, graph key columns ``keys`` so that many graphs can be handled
in one job: vertex identity is then ``(*keys, id)`` and nothing crosses from
one graph to another.  All of them are single-pass DataFrame plans; the only
shuffles are the aggregations they name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _k(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def symmetrize(edges: DataFrame, simple: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Both directed arcs of every input row, ``(src, dst)`` and ``(dst, src)``.

    The raw form is a bag with exactly two arcs per row, so repeats and
    self-loops survive (a self-loop gives two equal arcs).  ``simple=True``
    drops self-loops and repeats, giving each neighbor relation once per
    direction.  One scan produces both directions through ``inline``.
    """
    if simple:
        return neighbor_pairs(edges.where(F.col("src") != F.col("dst")), keys)
    return edges.select(*_k(keys), _both_ways("src", "dst"))


def _both_ways(a: str, b: str) -> Column:
    return F.inline(
        F.array(
            F.struct(F.col(a).alias("src"), F.col(b).alias("dst")),
            F.struct(F.col(b).alias("src"), F.col(a).alias("dst")),
        )
    )


def neighbor_pairs(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every joined pair once per direction; a self-loop gives two rows from a vertex to itself.

    Repeats are dropped before the directions are made, so only half as many rows are shuffled.
    """
    pairs = edges.select(*_k(keys), F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
    return pairs.distinct().select(*_k(keys), _both_ways("low", "high"))


def simple_arcs(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Arcs of the simple undirected graph: no self-loops, no repeats."""
    return symmetrize(edges, simple=True, keys=keys)


def endpoints(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One ``id`` row per endpoint of every row (two per row, repeats kept)."""
    return edges.select(*_k(keys), F.explode(F.array("src", "dst")).alias("id"))


def vertices(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every id that occurs as ``src`` or ``dst``, once; self-loop-only ids included."""
    return endpoints(edges, keys).distinct()


def raw_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Arcs ending at each vertex after the raw symmetrization.

    A repeated row counts every time and a self-loop twice, so the degrees sum
    to twice the number of rows.  Counting endpoints gives the same numbers
    without materializing the arcs; the count is partially aggregated before
    the shuffle, so a hub costs no more than any other key.
    """
    return (
        endpoints(edges, keys)
        .groupBy(*keys, "id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The seed degree of the raw undirected graph: the same as :func:`raw_degrees`."""
    return raw_degrees(edges, keys)


def neighbor_counts(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct other vertices joined to each vertex in either direction.

    Mutual and repeated rows count once and self-loops not at all; a vertex
    seen only on self-loops keeps a row with degree 0.
    """
    pairs = edges.select(
        *_k(keys),
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr")),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr")),
            )
        ),
    )
    return pairs.groupBy(*keys, "id").agg(
        F.count_distinct(F.when(F.col("nbr") != F.col("id"), F.col("nbr"))).alias("degree")
    )


def repeated_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ordered pairs recorded on more than one row, with their number of copies."""
    return (
        edges.groupBy(*keys, "src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def edge_count(arcs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unordered neighbor pairs of simple arcs, per graph."""
    return (
        arcs.where(F.col("src") < F.col("dst"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("simple_edges"))
    )
