"""Streaming jobs over a folder of Parquet tables, run until the tables are read.

Spark streams each table as it lies there: a table may be one file or a folder of
files.  They are read oldest first, in micro-batches of up to :data:`BATCH_BYTES`, as each
batch has a cost of its own however few rows it brings.  The results are those of the
batch queries over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coreshell import storage
from coreshell.plans.core_queries import CORE_NUMBERS_FOLLOWS_SQL
from coreshell.plans.graph_queries import CLASSIFIED_LINES_CTE, NEIGHBOR_COUNTS_FOLLOWS_SQL
from coreshell.streaming import graph_streams

# Files that wait are read together up to this size; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    # A file stream reads folders; the wildcard also lets it read a table that is one file.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")
    )


def stream_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbors of every account, counted while follows arrive."""
    follows = _stream(spark, data_dir, "follows", graph_streams.FOLLOWS_SCHEMA)
    out = storage.new_run_dir(spark, "neighbor-counts")
    graph_streams.start_neighbor_counts(
        follows, out, storage.new_run_dir(spark, "neighbor-counts-progress")
    ).awaitTermination()
    return graph_streams.read_neighbor_counts(spark, out)


def stream_core_numbers_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coreness of every account, refreshed with every batch of follows."""
    follows = _stream(spark, data_dir, "follows", graph_streams.FOLLOWS_SCHEMA)
    out = storage.new_run_dir(spark, "stream-cores")
    graph_streams.start_core_numbers(
        follows, out, storage.new_run_dir(spark, "stream-cores-progress")
    ).awaitTermination()
    return graph_streams.read_core_numbers(spark, out)


def stream_ingest_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table filled from delivered lines; malformed ones go to a quarantine table."""
    lines = _stream(spark, data_dir, "edge_lines", graph_streams.EDGE_LINES_SCHEMA)
    edges_path = storage.new_run_dir(spark, "ingested-edges")
    for query in graph_streams.start_line_ingest(
        lines, edges_path, storage.new_run_dir(spark, "quarantine"),
        storage.new_run_dir(spark, "ingest-progress"),
    ):
        query.awaitTermination()
    return spark.read.parquet(edges_path).select(
        "graph_name", "file_name", "line_no", "line", "src", "dst"
    )


STREAM_NEIGHBOR_COUNTS_SQL = NEIGHBOR_COUNTS_FOLLOWS_SQL

STREAM_CORE_NUMBERS_FOLLOWS_SQL = CORE_NUMBERS_FOLLOWS_SQL.rsplit("SELECT id, coreness", 1)[0] + (
    "SELECT id, coreness, degree FROM result"
)

STREAM_INGEST_EDGE_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT DISTINCT graph_name, file_name, line_no, line, src, dst
FROM classified WHERE status = 'edge'
"""
