"""Structured Streaming jobs over arriving edges and edge-list lines.

* :func:`start_neighbor_counts` keeps each vertex's number of distinct
  neighbors current.  A streaming ``dropDuplicates`` on ``(low, high)``, the
  lower and the higher id of a link, holds every link seen so far once in the
  state store, so repeats, both directions and redeliveries count once; the
  running count per vertex is a streaming aggregation in update mode.  No watermark is used because
  rows count however late they arrive.
* :func:`start_core_numbers` appends each micro-batch's edges to a durable
  edge folder and decomposes the accumulated graph, starting from what the
  batch before it published, and publishes the coreness of every vertex.
* :func:`start_line_ingest` parses edge-list lines, appends every distinct
  valid line once to an edge table and every distinct malformed line to a
  quarantine table; both are file sinks, which are exactly-once with their
  checkpoints.

Every query takes its checkpoint folder as an argument; restarting with the
same folder continues without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from coreshell.operators.cores import core_numbers
from coreshell.operators.graph import neighbor_counts
from coreshell.sources import edge_text
from coreshell.streaming import batch_table

# Declared schemas of the streamed sources.
FOLLOWS_SCHEMA = StructType(
    [
        StructField("src", LongType()),
        StructField("dst", LongType()),
        StructField("followed_at", TimestampType()),
        StructField("via", StringType()),
    ]
)
EDGE_LINES_SCHEMA = StructType(
    [
        StructField("graph_name", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

DEGREES_SCHEMA = "id long, degree long"
EDGES_SCHEMA = "src long, dst long"
CORES_SCHEMA = "id long, coreness long, degree long"


def _both_ends(links: DataFrame) -> DataFrame:
    """``(id, neighbor)`` both ways; a self-loop gives ``(id, null)`` so the id still counts."""
    other = F.col("low") != F.col("high")
    return links.select(
        F.inline(
            F.array(
                F.struct(F.col("low").alias("id"), F.when(other, F.col("high")).alias("neighbor")),
                F.struct(F.col("high").alias("id"), F.when(other, F.col("low")).alias("neighbor")),
            )
        )
    )


def start_neighbor_counts(
    follows: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the distinct-neighbor count over the ``follows`` stream.

    After each micro-batch the vertices whose count changed are written as
    one batch folder under ``out_root``; :func:`read_neighbor_counts` gives
    the current counts.  Old output with a fresh checkpoint raises.
    """
    batch_table.check_progress(follows.sparkSession, out_root, checkpoint)
    swap = F.col("src") > F.col("dst")
    counts = (
        follows.select(F.when(swap, F.col("dst")).otherwise(F.col("src")).alias("low"),
                       F.when(swap, F.col("src")).otherwise(F.col("dst")).alias("high"))
        .dropDuplicates(["low", "high"])
        .transform(_both_ends)
        .groupBy("id")
        .agg(F.count("neighbor").alias("degree"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_table.write_batch(batch.select("id", "degree"), out_root, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_neighbor_counts(spark, out_root: str) -> DataFrame:
    """Current distinct-neighbor count of every vertex seen so far.

    Counts only grow, so the latest update of a vertex is its largest.
    """
    updates = batch_table.read_batches(spark, out_root, DEGREES_SCHEMA)
    return updates.groupBy("id").agg(F.max("degree").alias("degree"))


def start_core_numbers(
    follows: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the coreness of the ``follows`` stream's graph current.

    Each micro-batch's ``(src, dst)`` rows are appended under
    ``out_root/edges``; then the graph of all edges so far is decomposed and
    its result written as that batch under ``out_root/cores``.  Old output with
    a fresh checkpoint raises.
    """
    spark = follows.sparkSession
    edges_root = f"{out_root.rstrip('/')}/edges"
    cores_root = f"{out_root.rstrip('/')}/cores"
    batch_table.check_progress(spark, edges_root, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id in batch_table.committed(spark, cores_root):
            return
        batch_table.write_batch(batch.select("src", "dst"), edges_root, batch_id)
        edges = batch_table.read_batches(spark, edges_root, EDGES_SCHEMA, upto=batch_id)
        known = batch_table.latest_batch(spark, cores_root, CORES_SCHEMA)
        result = core_numbers(edges, upper=bounds_after_growth(known, edges)).result.select(
            "id", "coreness", "degree"
        )
        batch_table.write_batch(result, cores_root, batch_id)

    writer = follows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def bounds_after_growth(known: DataFrame, edges: DataFrame) -> DataFrame:
    """Upper bounds of coreness, ``id`` and ``bound``, once a graph has grown to ``edges``.

    ``known`` has the ``coreness`` and ``degree`` of the smaller graph's vertices.  Without
    its new neighbors, each member of a new core has lost at most as many as any vertex
    gained, so coreness has grown by no more than that.
    """
    grown = neighbor_counts(edges).select("id", F.col("degree").alias("now")).join(known, "id", "left")
    most = grown.agg(F.max(F.col("now") - F.coalesce("degree", F.lit(0)))).collect()[0][0] or 0
    return known.select("id", (F.col("coreness") + F.lit(most)).alias("bound"))


def read_core_numbers(spark, out_root: str) -> DataFrame:
    """The coreness published after the latest completed micro-batch."""
    return batch_table.latest_batch(spark, f"{out_root.rstrip('/')}/cores", CORES_SCHEMA)


def start_line_ingest(
    lines: DataFrame,
    edges_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse a stream of delivered lines into an edge table and a quarantine table.

    A line is identified by ``(file_name, line_no, line)``: redeliveries and
    repeated rows land once.  Malformed lines keep their file, line number,
    reason and arrival time.
    """
    parsed = edge_text.classify_lines(lines)
    key = ["file_name", "line_no", "line"]
    edges = (
        parsed.where(F.col("status") == F.lit(edge_text.EDGE))
        .dropDuplicates(key)
        .select("graph_name", "file_name", "line_no", "line", "src", "dst")
    )
    bad = (
        parsed.where(F.col("status") == F.lit(edge_text.MALFORMED))
        .dropDuplicates(key)
        .select("graph_name", "file_name", "line_no", "line", "reason", "arrived_at")
    )
    root = checkpoint_root.rstrip("/")
    started = []
    for frame, path, name in ((edges, edges_path, "edges"), (bad, quarantine_path, "quarantine")):
        writer = frame.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{root}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        started.append(writer.start(path))
    return started[0], started[1]
