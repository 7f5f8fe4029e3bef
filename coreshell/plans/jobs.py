"""Whole jobs: the edge-file report, publishing results, resumable runs.

The file job reads one dataset's edge-list text, decomposes its graph, writes
the report sorted by coreness into a new folder named by dataset and start
time, and prints the total number of messages.  ``publish`` keeps a durable
result table keyed by source and vertex; ``resume`` keeps every round so a
stopped run continues where it stopped.

Output folders are arguments.  The ``(spark, data_dir)`` query functions at
the bottom place their output in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coreshell import storage
from coreshell.operators import report
from coreshell.operators.cores import RESULT_COLUMNS, CoreRun, core_numbers
from coreshell.plans import tables
from coreshell.plans.core_queries import CORE_NUMBERS_FOLLOWS_SQL
from coreshell.plans.graph_queries import CLASSIFIED_LINES_CTE
from coreshell.plans.oracle import CORENESS_CTE, NO_CAP
from coreshell.sources import edge_text

log = logging.getLogger("coreshell")


@dataclass
class FileJobSummary:
    """What the file job returns: where the report is and what the run did."""

    graph_name: str
    report_path: str
    vertices: int
    simple_edges: int
    rounds: int
    converged: bool
    max_coreness: int | None
    total_messages: int
    report: DataFrame

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.graph_name, self.vertices, self.simple_edges, self.rounds, self.converged,
              self.max_coreness, self.total_messages)],
            "graph_name string, vertices long, simple_edges long, rounds long, "
            "converged boolean, max_coreness long, total_messages long",
        )


def decompose_edges(
    edges: DataFrame,
    out_root: str,
    dataset: str,
    max_iterations: int | None = None,
    started_ms: int | None = None,
) -> FileJobSummary:
    """Decompose ``edges`` and write the sorted report to ``out_root/<dataset>-<start ms>``.

    The report folder must not exist; the run fails rather than overwrite one.
    """
    spark = edges.sparkSession
    started_ms = started_ms if started_ms is not None else int(time.time() * 1000)
    path = f"{out_root.rstrip('/')}/{dataset}-{started_ms}"
    if storage.path_exists(spark, path):
        raise FileExistsError(f"report folder already exists: {path}")
    run: CoreRun = core_numbers(edges, max_iterations=max_iterations)
    result = run.result
    ordered = report.sort_by_coreness(result)
    positioned = report.format_report(ordered, keep=("position",))
    report.write_report(positioned.select("value"), path)
    totals = result.agg(
        F.count(F.lit(1)).alias("v"),
        (F.coalesce(F.sum("degree"), F.lit(0)) / 2).cast("bigint").alias("e"),
        F.max("coreness").alias("k"),
        F.coalesce(F.sum("received_messages"), F.lit(0)).cast("bigint").alias("m"),
    ).collect()[0]
    total = int(totals["m"])
    print(f"Total messages: {total}")
    print(f"{dataset}: {run.rounds} rounds, converged={run.converged}, report in {path}")
    return FileJobSummary(
        dataset, path, int(totals["v"]), int(totals["e"]), run.rounds, run.converged,
        None if totals["k"] is None else int(totals["k"]), total, positioned,
    )


def decompose_file(
    spark: SparkSession,
    path: str,
    out_root: str,
    dataset: str,
    max_iterations: int | None = None,
) -> FileJobSummary:
    """The whole job from edge-list text files at ``path``."""
    return decompose_edges(edge_text.read_edge_list(spark, path), out_root, dataset, max_iterations)


def decompose_lines(
    lines: DataFrame,
    out_root: str,
    dataset: str,
    max_iterations: int | None = None,
) -> FileJobSummary:
    """The whole job from a table of delivered lines (``line``, ``file_name``, ``line_no``)."""
    edges = edge_text.parse_lines(lines, "line", ("file_name", "line_no"))
    return decompose_edges(edges, out_root, dataset, max_iterations)


# Publishing -------------------------------------------------------------------


def publish(result: DataFrame, table_path: str, source: str) -> str:
    """Replace the rows of ``source`` in the result table at ``table_path``.

    Every publish writes a new version folder ``source=<s>/version=<n>-<id>``;
    readers take, per source, the highest version whose write committed.  A
    failed publish therefore leaves the previous rows in place, other sources
    are never touched, and nothing is deleted.
    """
    spark = result.sparkSession
    base = f"{table_path.rstrip('/')}/source={source}"
    versions = [_version_no(n) for n in storage.list_dirs(spark, base) if n.startswith("version=")]
    nxt = max(versions, default=0) + 1
    path = f"{base}/version={nxt:06d}-{uuid.uuid4().hex[:8]}"
    result.select(*RESULT_COLUMNS).write.mode("errorifexists").parquet(path)
    return path


def _version_no(name: str) -> int:
    return int(name.split("=", 1)[1].split("-", 1)[0])


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """The current result table: the latest committed version of every source."""
    frames = []
    for entry in storage.list_dirs(spark, table_path):
        if not entry.startswith("source="):
            continue
        source = entry.split("=", 1)[1]
        base = f"{table_path.rstrip('/')}/{entry}"
        done = [
            n for n in storage.list_dirs(spark, base)
            if n.startswith("version=") and storage.is_committed(spark, f"{base}/{n}")
        ]
        if done:
            latest = max(done, key=_version_no)
            frames.append(
                spark.read.parquet(f"{base}/{latest}").select(
                    F.lit(source).alias("source"), *RESULT_COLUMNS
                )
            )
    if not frames:
        return spark.createDataFrame(
            [], "source string, id long, coreness long, received_messages long, degree long, "
            "iterations_to_converge long"
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Query functions ------------------------------------------------------------


def decompose_edge_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file job on the ``follow_net`` text; returns the report with positions."""
    lines = tables.edge_lines(spark, data_dir, "follow_net")
    out_root = storage.new_run_dir(spark, "reports")
    return decompose_lines(lines, out_root, "follow_net").report


def decompose_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row summary the file job returns for ``follow_net``."""
    lines = tables.edge_lines(spark, data_dir, "follow_net")
    out_root = storage.new_run_dir(spark, "reports")
    summary = decompose_lines(lines, out_root, "follow_net")
    return summary.as_frame(spark)


def publish_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish follows, then friendships, then follows again into one result table."""
    table_path = storage.new_run_dir(spark, "published")
    follows = core_numbers(tables.follows_edges(spark, data_dir)).result
    friendships = core_numbers(tables.friendships_edges(spark, data_dir)).result
    publish(follows, table_path, "follows")
    publish(friendships, table_path, "friendships")
    publish(follows, table_path, "follows")
    return read_published(spark, table_path)


def resume_core_numbers(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Follows coreness with every round kept in ``state_dir``, resuming a stopped run."""
    state_dir = state_dir or storage.new_run_dir(spark, "resumable")
    return core_numbers(tables.follows_edges(spark, data_dir), state_dir=state_dir).result


# What the queries return, in DuckDB SQL -------------------------------------

_FOLLOW_NET = (
    CLASSIFIED_LINES_CTE.rstrip()
    + """,
net AS (SELECT 0 AS g, src, dst FROM classified WHERE graph_name = 'follow_net' AND status = 'edge')
"""
)


def _follow_net_sql(select: str) -> str:
    body = CORENESS_CTE.replace("WITH RECURSIVE", ",", 1).format(
        edges="SELECT g, src, dst FROM net", cap=NO_CAP
    )
    return (_FOLLOW_NET + body + select).replace("WITH trimmed", "WITH RECURSIVE trimmed", 1)


DECOMPOSE_EDGE_FILE_SQL = _follow_net_sql(
    "SELECT CAST(row_number() OVER (ORDER BY coreness, id) AS BIGINT) AS position, "
    "'(' || id || ',\tCoreness:\t' || coreness || '\tReceived messages:\t' || received_messages "
    "|| '\tDegree:\t' || degree || '\tIterations to converge:\t' || iterations_to_converge || ')' "
    "AS value FROM result"
)

DECOMPOSE_RUN_SUMMARY_SQL = _follow_net_sql(
    "SELECT 'follow_net' AS graph_name, count(*) AS vertices, "
    "CAST(sum(degree) / 2 AS BIGINT) AS simple_edges, "
    "CAST((SELECT rounds FROM runinfo) AS BIGINT) AS rounds, true AS converged, "
    "max(coreness) AS max_coreness, "
    "CAST(sum(degree * iterations_to_converge) AS BIGINT) AS total_messages FROM result"
)

PUBLISH_CORE_NUMBERS_SQL = CORENESS_CTE.format(
    edges="SELECT 'follows' AS g, src, dst FROM follows "
    "UNION ALL SELECT 'friendships' AS g, src, dst FROM friendships",
    cap=NO_CAP,
) + (
    "SELECT g AS source, id, coreness, received_messages, degree, iterations_to_converge "
    "FROM result"
)

RESUME_CORE_NUMBERS_SQL = CORE_NUMBERS_FOLLOWS_SQL
