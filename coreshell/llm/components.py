"""Connected components of a table of links, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coreshell.storage import cut_lineage


def _to_lowest(links: DataFrame, toward_all: bool) -> DataFrame:
    """Relink neighbors of every node ``u`` to the lowest of them.

    With ``toward_all`` the higher neighbors move to the lowest of the whole
    neighborhood; otherwise the node and its lower neighbors move to the lowest.
    """
    if toward_all:
        links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = links.groupBy("u").agg(F.min("v").alias("low")).select(
        "u", F.least("u", "low").alias("low")
    )
    moved = links.join(lowest, "u")
    if toward_all:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select("u", F.col("low").alias("v"))
        )
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the lowest id reachable) of every id in ``links``.

    ``links`` holds two id columns.  Alternating relinking turns every component
    into a star around its lowest id in a logarithmic number of rounds.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).distinct().transform(cut_lineage)
    state = None
    while True:
        seen = links.agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")
        ).collect()[0]
        if not seen["n"] or seen == state:
            break
        state = seen
        links = _to_lowest(_to_lowest(links, True), False).transform(cut_lineage)
    members = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())
