"""Peeling layers inside the shells of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coreshell.storage import Steps, new_run_dir


def onion_layers(cores: DataFrame, arcs: DataFrame) -> DataFrame:
    """``id``, ``coreness`` and ``layer``: the pass in which a vertex is peeled off its core.

    The core of level ``k`` loses, pass by pass and all at once, its vertices with at most
    ``k`` neighbors left, until those of coreness ``k`` are gone.  Neighbors of lower
    coreness have no part in this and those of higher coreness stay, so all shells are
    peeled together, and a pass only tells neighbors in the same shell.  ``cores`` holds
    ``id`` and ``coreness``, ``arcs`` the simple arcs.
    """
    spark = cores.sparkSession
    ends = [cores.select(F.col("id").alias(end), F.col("coreness").alias(f"core_{end}")) for end in ("src", "dst")]
    inward = Steps(spark, "shell-arcs").write(
        arcs.join(ends[0], "src").join(ends[1], "dst").where(F.col("core_src") >= F.col("core_dst"))
        .select("src", "dst", (F.col("core_src") == F.col("core_dst")).alias("same"))
    )
    shell = inward.where("same").select("src", "dst")
    staying = inward.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("neighbors"))
    steps, peeled, layer = Steps(spark, "unpeeled"), new_run_dir(spark, "layers"), 0
    left = steps.write(cores.join(staying, "id", "left").select(
        "id", "coreness", F.coalesce("neighbors", F.lit(0)).cast("bigint").alias("neighbors")
    ))
    schema = "id bigint, coreness bigint, layer bigint"
    while not left.isEmpty():
        layer += 1
        path = f"{peeled}/layer={layer}"
        left.where(F.col("neighbors") <= F.col("coreness")).select("id", "coreness").write.parquet(path)
        gone = spark.read.schema("id bigint").parquet(path)
        lost = shell.join(gone.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.count(F.lit(1)).alias("lost")
        )
        left = steps.write(
            left.where(F.col("neighbors") > F.col("coreness")).join(lost, "id", "left").select(
                "id", "coreness", (F.col("neighbors") - F.coalesce("lost", F.lit(0))).alias("neighbors")
            )
        )
    return spark.read.schema(schema).parquet(peeled) if layer else spark.createDataFrame([], schema)
