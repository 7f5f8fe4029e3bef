"""Graph building blocks over the follow table, and edge-list text checks.

Each function takes the session and a folder of Parquet tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state in DuckDB SQL, over the same
tables registered as views, what each query returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coreshell.operators import graph
from coreshell.plans import tables
from coreshell.sources import edge_text


def symmetrize_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arcs of every follow row, repeats and self-loops kept (a bag)."""
    return graph.symmetrize(tables.follows_edges(spark, data_dir))


def simple_arcs_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs of the simple undirected follow graph."""
    return graph.simple_arcs(tables.follows_edges(spark, data_dir))


def vertex_ids_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that occurs in a follow row, once."""
    return graph.vertices(tables.follows_edges(spark, data_dir))


def raw_degrees_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw undirected degree: rows touching the account, self-loops twice."""
    return graph.raw_degrees(tables.follows_edges(spark, data_dir))


def neighbor_counts_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct other accounts linked to each account in either direction."""
    return graph.neighbor_counts(tables.follows_edges(spark, data_dir))


def repeated_edges_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered follow pairs recorded more than once, with their copies."""
    return graph.repeated_edges(tables.follows_edges(spark, data_dir))


def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge pairs of every delivered ``follow_net`` line; a malformed line fails."""
    lines = tables.edge_lines(spark, data_dir, "follow_net")
    return edge_text.parse_lines(lines, "line", ("file_name", "line_no"))


def raw_degrees_web_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw undirected degree of each page of the ``web_links`` link text."""
    lines = tables.edge_lines(spark, data_dir, "web_links")
    return graph.raw_degrees(edge_text.parse_lines(lines, "line", ("file_name", "line_no")))


def validate_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line of every dataset as an edge, a skipped or a malformed line."""
    lines = tables.edge_lines(spark, data_dir)
    return edge_text.classify_lines(lines).select(
        "graph_name", "file_name", "line_no", "arrived_at", "status", "src", "dst"
    )


def quarantine_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct malformed line once, with its reason and first arrival."""
    return edge_text.quarantine(tables.edge_lines(spark, data_dir))


SYMMETRIZE_FOLLOWS_SQL = """
SELECT src, dst FROM follows
UNION ALL
SELECT dst AS src, src AS dst FROM follows
"""

SIMPLE_ARCS_FOLLOWS_SQL = """
SELECT src, dst FROM follows WHERE src <> dst
UNION
SELECT dst, src FROM follows WHERE src <> dst
"""

VERTEX_IDS_FOLLOWS_SQL = """
SELECT src AS id FROM follows UNION SELECT dst FROM follows
"""

RAW_DEGREES_FOLLOWS_SQL = """
SELECT id, count(*) AS degree
FROM (SELECT src AS id FROM follows UNION ALL SELECT dst FROM follows)
GROUP BY id
"""

NEIGHBOR_COUNTS_FOLLOWS_SQL = """
SELECT id, count(DISTINCT CASE WHEN nbr <> id THEN nbr END) AS degree
FROM (SELECT src AS id, dst AS nbr FROM follows UNION ALL SELECT dst, src FROM follows)
GROUP BY id
"""

REPEATED_EDGES_FOLLOWS_SQL = """
SELECT src, dst, count(*) AS copies FROM follows GROUP BY src, dst HAVING count(*) > 1
"""

# Classification of every edge_lines row, shared by the text queries below.
CLASSIFIED_LINES_CTE = """
WITH trimmed AS (
  SELECT *, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS body FROM edge_lines),
tokens AS (
  SELECT *, regexp_split_to_array(body, '[ \\t]+') AS toks FROM trimmed),
pieces AS (
  SELECT *, toks[1] AS t1, toks[2] AS t2 FROM tokens),
reasoned AS (
  SELECT *,
    CASE
      WHEN body = '' OR starts_with(t1, '#') THEN NULL
      WHEN t2 IS NULL THEN 'one_token'
      WHEN NOT (regexp_full_match(t1, '[+-]?[0-9]+') AND regexp_full_match(t2, '[+-]?[0-9]+'))
        THEN 'not_integer'
      WHEN TRY_CAST(t1 AS BIGINT) IS NULL OR TRY_CAST(t2 AS BIGINT) IS NULL THEN 'out_of_range'
    END AS reason,
    body = '' OR starts_with(t1, '#') AS skipped
  FROM pieces),
classified AS (
  SELECT *,
    CASE WHEN skipped THEN 'skipped' WHEN reason IS NULL THEN 'edge' ELSE 'malformed' END AS status,
    CASE WHEN NOT skipped AND reason IS NULL THEN TRY_CAST(t1 AS BIGINT) END AS src,
    CASE WHEN NOT skipped AND reason IS NULL THEN TRY_CAST(t2 AS BIGINT) END AS dst
  FROM reasoned)
"""

PARSE_EDGE_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT src, dst FROM classified WHERE graph_name = 'follow_net' AND status = 'edge'
"""

RAW_DEGREES_WEB_LINKS_SQL = CLASSIFIED_LINES_CTE + """
SELECT id, count(*) AS degree FROM (
  SELECT src AS id FROM classified WHERE graph_name = 'web_links' AND status = 'edge'
  UNION ALL
  SELECT dst FROM classified WHERE graph_name = 'web_links' AND status = 'edge')
GROUP BY id
"""

VALIDATE_EDGE_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT graph_name, file_name, line_no, arrived_at, status, src, dst FROM classified
"""

QUARANTINE_EDGE_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT min(graph_name) AS graph_name, file_name, line_no, line, min(reason) AS reason,
       min(arrived_at) AS first_arrived_at
FROM classified WHERE status = 'malformed'
GROUP BY file_name, line_no, line
"""
