"""The part of a graph with the most links per member, and a proof of how good it is.

Every link has one unit to share between its two ends, and a vertex's load is what it is
given.  The links inside any group are shared among its members alone or given away, so a
group of ``n`` members has at most the sum of the ``n`` largest loads as links.  That limits
the density of every group, and the limit gets close to the truth as loads even out: in each
round a link shifts its unit away from its heavier end, in proportion to the loads.  Dense
groups keep high loads, so the vertices above some load are the group sought.

A member of the densest group has at least as many neighbors in it as the group has links per
member.  Vertices with fewer neighbors than the best density so far are therefore left out of
later rounds, which soon work on a small part of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coreshell.storage import Steps

# Loads of one level differ by half a percent at most, so levels are few however large the graph.
LEVELS_PER_E = 200
# No end of a link gives up its share for good.
LEAST_SHARE = 1e-9


def _ends(links: DataFrame) -> DataFrame:
    """Both ends of every link, each with its share."""
    return links.select(F.inline(F.array(
        F.struct(F.col("low").alias("id"), F.col("share").alias("share")),
        F.struct(F.col("high").alias("id"), (1 - F.col("share")).alias("share")),
    )))


def _best_level(members: dict[int, tuple[int, float]], links: dict[int, int], top: float) -> tuple:
    """Density of the best group of the vertices from some level up, its sizes and level; the limit."""
    n, m, load, limit, best = 0, 0, 0.0, 0.0, (0.0, 1, 0, 0)
    for level in sorted(members, reverse=True):
        # Of groups that end in this level, none is larger than n, and the mean of so many
        # largest loads only falls.
        mean = load / n if n else top
        n, load, m = n + members[level][0], load + members[level][1], m + links.get(level, 0)
        limit = max(limit, min((n - 1) / 2, mean))
        best = max(best, (m / n, n, m, level))
    return best, limit


def densest_part(arcs: DataFrame, closeness: float = 0.9) -> DataFrame:
    """A group whose density is at least ``closeness`` times the largest of any group.

    Density is the number of links inside divided by that of members.  ``arcs`` are the simple
    arcs.  Returns a row per member: ``id``, ``neighbors_inside``, and the group's ``density``
    and ``density_limit``, which no group exceeds.  Without arcs there are no rows.
    """
    spark = arcs.sparkSession
    link_steps, load_steps = Steps(spark, "shared-links"), Steps(spark, "loads")
    links = link_steps.write(arcs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("low"), F.col("dst").alias("high"), F.lit(0.5).alias("share"), F.lit(0).alias("level")
    ))
    density, limit, members, inside = 0.0, float("inf"), 1, 0
    while not links.isEmpty():
        # Whole numbers decide who stays: neighbors >= inside / members.
        loads = load_steps.write(_ends(links).groupBy("id").agg(
            F.sum("share").alias("load"), F.count(F.lit(1)).alias("neighbors")
        ).where(F.col("neighbors") * members >= inside).select(
            "id", "load", F.floor(F.log(F.greatest("load", F.lit(LEAST_SHARE))) * LEVELS_PER_E).cast("int").alias("level")
        ))
        low, high = (
            loads.select(F.col("id").alias(end), F.col("load").alias(f"load_{end}"), F.col("level").alias(f"level_{end}"))
            for end in ("low", "high")
        )
        mine, other = F.col("share") * F.col("load_high"), (1 - F.col("share")) * F.col("load_low")
        links = link_steps.write(links.drop("level").join(low, "low").join(high, "high").select(
            "low", "high",
            F.greatest(F.lit(LEAST_SHARE), F.least(F.lit(1 - LEAST_SHARE), mine / (mine + other))).alias("share"),
            F.least("level_low", "level_high").alias("level"),
        ))
        levels = loads.groupBy("level").agg(
            F.count(F.lit(1)).alias("n"), F.sum("load").alias("load"), F.max("load").alias("top")
        ).collect()
        counts = {r["level"]: r["count"] for r in links.groupBy("level").count().collect()}
        found, no_more = _best_level(
            {r["level"]: (r["n"], r["load"]) for r in levels}, counts, max(r["top"] for r in levels)
        )
        # Sums of shares are rounded in their last digits.
        limit = min(limit, no_more * (1 + 1e-9))
        if found[0] > density:
            density, members, inside = found[:3]
        if found[0] >= closeness * limit:
            group = _ends(links.where(F.col("level") >= found[3])).groupBy("id").agg(
                F.count(F.lit(1)).alias("neighbors_inside")
            )
            # Vertices without a neighbor in the group are not in it.
            size = group.count()
            density = found[2] / size
            return group.select(
                "id", "neighbors_inside", F.lit(density).alias("density"),
                F.lit(max(limit, density)).alias("density_limit"),
            )
    return spark.createDataFrame([], "id bigint, neighbors_inside bigint, density double, density_limit double")
