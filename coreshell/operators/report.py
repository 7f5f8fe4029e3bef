"""The per-vertex report: global order by coreness, text lines, part files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coreshell.functions.columns import REPORT_LINE, report_line

__all__ = ["REPORT_LINE", "format_report", "report_line", "sort_by_coreness", "write_report"]

def format_report(result: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """``(*keep, value)``: one labeled, tab-separated text line per vertex.

    A projection only, so a sorted input stays sorted.
    """
    return result.select(*keep, report_line().alias("value"))


def sort_by_coreness(result: DataFrame) -> DataFrame:
    """``result`` in global order by coreness, then id, with a 1-based ``position``.

    The rows are range-partitioned and sorted, and each partition's row count
    (one number per partition) gives its offset, so positions are computed in
    parallel without one task seeing all rows.  The output keeps the sorted
    partitioning: written as files, the order holds across part files read in
    name order.
    """
    ordered = (
        result.orderBy("coreness", "id")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r["_part"], r["n"])
        for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    spark = result.sparkSession
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    # The offsets table has one row per partition, so broadcasting it is safe.
    positioned = ordered.join(F.broadcast(offset_df), "_part").withColumn(
        "position",
        (
            F.col("_offset")
            + (F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33))
            + F.lit(1)
        ).cast("bigint"),
    )
    return positioned.drop("_part", "_row", "_offset")


def write_report(lines: DataFrame, path: str) -> str:
    """Write the ``value`` column as text part files into a new folder ``path``.

    The folder must not exist yet; the write fails rather than mixing two runs.
    """
    lines.select("value").write.mode("errorifexists").text(path)
    return path
