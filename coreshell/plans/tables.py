"""Edge tables read from a folder of Parquet tables.

``data_dir`` is a folder holding one ``<name>.parquet`` per table.  Each reader
selects only the columns the graph needs, so the scan reads nothing else, and
filters that apply (such as a dataset name) are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def follows_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow events as id pairs: ``src`` follows ``dst``."""
    return table(spark, data_dir, "follows").select("src", "dst")


def friendships_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendships as id pairs, in either order."""
    return table(spark, data_dir, "friendships").select("src", "dst")


def order_part_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bipartite order-part graph of line items: even ids orders, odd ids parts."""
    li = table(spark, data_dir, "lineitem")
    return li.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()).select(
        (F.col("l_orderkey") * 2).alias("src"), (F.col("l_partkey") * 2 + 1).alias("dst")
    )


def part_supp_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-supplier graph of line items; equal numbers are one vertex."""
    li = table(spark, data_dir, "lineitem")
    return li.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull()).select(
        F.col("l_partkey").cast("bigint").alias("src"), F.col("l_suppkey").cast("bigint").alias("dst")
    )


def order_cust_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-customer graph; overlapping id ranges chain orders and customers."""
    o = table(spark, data_dir, "orders")
    return o.where(F.col("o_orderkey").isNotNull() & F.col("o_custkey").isNotNull()).select(
        F.col("o_orderkey").cast("bigint").alias("src"), F.col("o_custkey").cast("bigint").alias("dst")
    )


def edge_lines(spark: SparkSession, data_dir: str, graph_name: str | None = None) -> DataFrame:
    """Delivered lines of edge-list files, optionally of one dataset."""
    lines = table(spark, data_dir, "edge_lines")
    if graph_name is not None:
        lines = lines.where(F.col("graph_name") == F.lit(graph_name))
    return lines
