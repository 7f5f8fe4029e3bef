"""Coreness of the typed graphs and what follows from it.

Each function takes the session and a folder of Parquet tables and returns a
DataFrame.  Decompositions run eagerly (their rounds are Spark jobs) and log
the rounds run and whether they converged; everything after them is lazy.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coreshell.operators import graph, neighbors, report, shells
from coreshell.operators.cores import (
    CoreRun,
    core_numbers,
    initial_bounds,
    prepare_graph,
    refine_bounds,
    with_received_messages,
)
from coreshell.plans import tables
from coreshell.plans.oracle import FOLLOWS_EDGES, FRIENDSHIPS_EDGES, coreness_sql

# Round limit of the capped run: bounds after at most this many rounds.
CAPPED_ROUNDS = 50


def decompose(edges: DataFrame, label: str, **options) -> CoreRun:
    run = core_numbers(edges, **options)
    print(f"{label}: {run.rounds} rounds, converged={run.converged}")
    return run


def core_numbers_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact coreness, degree and convergence counters of every follows account."""
    return decompose(tables.follows_edges(spark, data_dir), "follows").result


def core_numbers_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact coreness of the friendship graph, however many rounds it takes."""
    return decompose(tables.friendships_edges(spark, data_dir), "friendships").result


def core_numbers_order_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each order and part sits in the order-part network of line items."""
    return decompose(tables.order_part_edges(spark, data_dir), "order_part").result


def core_numbers_part_supp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coreness of the part-supplier graph of line items."""
    return decompose(tables.part_supp_edges(spark, data_dir), "part_supp").result


def core_numbers_order_cust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coreness of the order-customer graph, whose long chains need many rounds."""
    return decompose(tables.order_cust_edges(spark, data_dir), "order_cust").result


def core_bounds_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendship bounds after at most 50 rounds, flagged final or not."""
    run = decompose(
        tables.friendships_edges(spark, data_dir), "friendships capped",
        max_iterations=CAPPED_ROUNDS,
    )
    return run.result.withColumn("converged", F.lit(run.converged))


def total_messages_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total neighbor estimates received over the follows decomposition."""
    return shells.total_messages(core_numbers_follows(spark, data_dir))


def sort_by_coreness_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All follows accounts in order of coreness, then id, with their position."""
    ordered = report.sort_by_coreness(core_numbers_follows(spark, data_dir))
    return ordered.select("position", "id", "coreness")


def format_report_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report line of every friendship vertex."""
    return report.format_report(core_numbers_friendships(spark, data_dir))


def iterations_histogram_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per iterations-to-converge value in the friendship graph."""
    return shells.iterations_histogram(core_numbers_friendships(spark, data_dir))


def convergence_trace_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round of the friendship decomposition: bounds that fell, estimates sent, bound total."""
    run = decompose(tables.friendships_edges(spark, data_dir), "friendships")
    rows = [(s.round, s.changed_vertices, s.messages, s.bound_sum) for s in run.trace]
    return spark.createDataFrame(
        rows, "round long, changed_vertices long, messages long, bound_sum long"
    )


def decomposition_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, size and largest coreness of the follows and friendship graphs.

    Both graphs run in one decomposition keyed by table name; each graph's
    rounds are its last change plus the quiet round, exactly as if it ran alone.
    """
    edges = tables.follows_edges(spark, data_dir).withColumn(
        "table_name", F.lit("follows")
    ).unionByName(
        tables.friendships_edges(spark, data_dir).withColumn("table_name", F.lit("friendships"))
    )
    run = decompose(edges, "follows and friendships", keys=["table_name"])
    sizes = run.state.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("vertices"),
        (F.sum("degree") / 2).cast("bigint").alias("simple_edges"),
        F.max("coreness").alias("max_coreness"),
    )
    # An empty table still has its row: one quiet round over nothing.
    names = spark.createDataFrame([("follows",), ("friendships",)], "table_name string")
    found = sizes.join(run.graph_rounds(), "table_name")
    return names.join(found, "table_name", "left").select(
        "table_name",
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce("simple_edges", F.lit(0)).cast("bigint").alias("simple_edges"),
        F.coalesce("rounds", F.lit(1)).cast("bigint").alias("rounds"),
        F.coalesce("converged", F.lit(True)).alias("converged"),
        "max_coreness",
    )


# Per-round building blocks on friendships -----------------------------------


def _friendship_rounds(spark: SparkSession, data_dir: str):
    prepared = prepare_graph(tables.friendships_edges(spark, data_dir), persist=False)
    zero = initial_bounds(prepared)
    return prepared, zero


def initial_bounds_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-zero state of the friendship decomposition."""
    _, zero = _friendship_rounds(spark, data_dir)
    return zero.select(
        "id", "coreness", F.lit(0).cast("bigint").alias("received_messages"), "degree",
        "iterations_to_converge", F.lit(True).alias("changed"),
    )


def refine_bounds_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """State after exactly one refinement round from the degree seed."""
    prepared, zero = _friendship_rounds(spark, data_dir)
    return with_received_messages(prepared, refine_bounds(prepared, zero, 1), 1).select(
        "id", "coreness", "received_messages", "degree", "iterations_to_converge",
        (F.col("last_change") == 1).alias("changed"),
    )


def neighbor_degree_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each friendship vertex hears every neighbor's degree."""
    prepared, zero = _friendship_rounds(spark, data_dir)
    values = zero.select("id", F.col("degree").alias("value"))
    return neighbors.neighbor_values(prepared.plain_arcs, values)


def changed_neighbor_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-two inbox: round-one bounds, only from neighbors whose bound fell."""
    prepared, zero = _friendship_rounds(spark, data_dir)
    one = refine_bounds(prepared, zero, 1).select(
        "id", F.col("coreness").alias("value"), "last_change"
    )
    return neighbors.neighbor_values(prepared.plain_arcs, one, where=F.col("last_change") == 1)


def neighbor_estimate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, the lowest estimate heard from each neighbor over rounds zero and one."""
    prepared, zero = _friendship_rounds(spark, data_dir)
    one = refine_bounds(prepared, zero, 1)
    heard = neighbors.neighbor_values(
        prepared.plain_arcs, zero.select("id", F.col("coreness").alias("value"))
    ).unionByName(
        neighbors.neighbor_values(
            prepared.plain_arcs, one.select("id", F.col("coreness").alias("value"))
        )
    )
    return neighbors.neighbor_map(heard)


def neighborhood_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """h-index of each follows account's neighbor degrees."""
    edges = tables.follows_edges(spark, data_dir)
    arcs = graph.simple_arcs(edges)
    degrees = arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("value"))
    return neighbors.h_index(neighbors.neighbor_values(arcs, degrees))


# Shells of the follows graph ------------------------------------------------


def _follows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = tables.follows_edges(spark, data_dir)
    return core_numbers_follows(spark, data_dir), graph.simple_arcs(edges)


def coreness_histogram_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every k-shell of the follows graph."""
    return shells.coreness_histogram(core_numbers_follows(spark, data_dir))


def innermost_core_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows accounts at the graph's largest coreness."""
    return shells.innermost_core(core_numbers_follows(spark, data_dir))


def k_core_edges_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the innermost core of the follows graph."""
    result, arcs = _follows(spark, data_dir)
    return shells.k_core_edges(result, arcs)


def shell_edge_matrix_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links between each pair of coreness shells of follows."""
    result, arcs = _follows(spark, data_dir)
    return shells.shell_edge_matrix(result, arcs)


def top_coreness_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most deeply embedded follows accounts."""
    return shells.top_coreness(core_numbers_follows(spark, data_dir))


def top_degree_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 follows accounts with the most distinct neighbors."""
    return shells.top_degree(core_numbers_follows(spark, data_dir))


def shell_degree_profile_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree range and mean of each coreness shell of follows."""
    return shells.shell_degree_profile(core_numbers_follows(spark, data_dir))


def message_load_by_shell_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received estimates and slowest convergence per shell of follows."""
    return shells.message_load_by_shell(core_numbers_follows(spark, data_dir))


def core_certificate_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbor counts at and above each follows account's coreness."""
    result, arcs = _follows(spark, data_dir)
    return shells.core_certificate(result, arcs)


# What the queries return, in DuckDB SQL -------------------------------------

_RESULT = (
    "SELECT id, coreness, received_messages, degree, iterations_to_converge FROM result"
)

CORE_NUMBERS_FOLLOWS_SQL = coreness_sql(FOLLOWS_EDGES, _RESULT)
CORE_NUMBERS_FRIENDSHIPS_SQL = coreness_sql(FRIENDSHIPS_EDGES, _RESULT)
CORE_NUMBERS_ORDER_PART_SQL = coreness_sql(
    "SELECT 0 AS g, l_orderkey * 2 AS src, l_partkey * 2 + 1 AS dst FROM lineitem "
    "WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL",
    _RESULT,
)
CORE_NUMBERS_PART_SUPP_SQL = coreness_sql(
    "SELECT 0 AS g, CAST(l_partkey AS BIGINT) AS src, CAST(l_suppkey AS BIGINT) AS dst "
    "FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL",
    _RESULT,
)
CORE_NUMBERS_ORDER_CUST_SQL = coreness_sql(
    "SELECT 0 AS g, CAST(o_orderkey AS BIGINT) AS src, CAST(o_custkey AS BIGINT) AS dst "
    "FROM orders WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL",
    _RESULT,
)
CORE_BOUNDS_CAPPED_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    "SELECT id, coreness, received_messages, degree, iterations_to_converge, "
    "(SELECT converged FROM runinfo) AS converged FROM result",
    cap=CAPPED_ROUNDS,
)
TOTAL_MESSAGES_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT CAST(coalesce(sum(degree * iterations_to_converge), 0) AS BIGINT) AS total_messages "
    "FROM result",
)
SORT_BY_CORENESS_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT CAST(row_number() OVER (ORDER BY coreness, id) AS BIGINT) AS position, id, coreness "
    "FROM result",
)
FORMAT_REPORT_FRIENDSHIPS_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    "SELECT id, '(' || id || ',\tCoreness:\t' || coreness || '\tReceived messages:\t' || "
    "received_messages || '\tDegree:\t' || degree || '\tIterations to converge:\t' || "
    "iterations_to_converge || ')' AS value FROM result",
)
ITERATIONS_HISTOGRAM_FRIENDSHIPS_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    "SELECT iterations_to_converge, count(*) AS vertices FROM result "
    "GROUP BY iterations_to_converge",
)
CONVERGENCE_TRACE_FRIENDSHIPS_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    """,
    rounds AS (SELECT range AS round FROM range(1, (SELECT rounds FROM runinfo) + 1)),
    per_step AS (
      SELECT step, count(*) FILTER (WHERE changed) AS changed_vertices, sum(bound) AS bound_sum
      FROM trace GROUP BY step),
    changed_degree AS (
      SELECT t.step, sum(r.degree) AS degree_sum
      FROM trace t JOIN result r ON r.id = t.id WHERE t.changed GROUP BY t.step),
    final_sum AS (
      SELECT bound_sum FROM per_step WHERE step = (SELECT max(step) FROM per_step))
    SELECT CAST(rounds.round AS BIGINT) AS round,
           CAST(coalesce(p.changed_vertices, 0) AS BIGINT) AS changed_vertices,
           CAST(coalesce(c.degree_sum, 0) AS BIGINT) AS messages,
           CAST(coalesce(p.bound_sum, (SELECT bound_sum FROM final_sum), 0) AS BIGINT) AS bound_sum
    FROM rounds
    LEFT JOIN per_step p ON p.step = rounds.round
    LEFT JOIN changed_degree c ON c.step = rounds.round - 1""",
)
DECOMPOSITION_ROUNDS_SQL = coreness_sql(
    "SELECT 'follows' AS g, src, dst FROM follows "
    "UNION ALL SELECT 'friendships' AS g, src, dst FROM friendships",
    "SELECT g AS table_name, count(*) AS vertices, CAST(sum(degree) / 2 AS BIGINT) AS simple_edges, "
    "CAST(max(last_change) + 1 AS BIGINT) AS rounds, true AS converged, max(coreness) AS max_coreness "
    "FROM result GROUP BY g",
)
INITIAL_BOUNDS_FRIENDSHIPS_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    "SELECT id, degree AS coreness, CAST(0 AS BIGINT) AS received_messages, degree, "
    "CAST(1 AS BIGINT) AS iterations_to_converge, true AS changed FROM result",
    cap=1,
)
REFINE_BOUNDS_ONE_ROUND_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    "SELECT id, coreness, degree AS received_messages, degree, iterations_to_converge, "
    "coreness < degree AS changed FROM result",
    cap=1,
)
NEIGHBOR_DEGREE_OBSERVATIONS_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    "SELECT arcs.dst AS id, arcs.src AS neighbor, r.degree AS value "
    "FROM arcs JOIN result r ON r.id = arcs.src",
    cap=1,
)
CHANGED_NEIGHBOR_OBSERVATIONS_SQL = coreness_sql(
    FRIENDSHIPS_EDGES,
    "SELECT arcs.dst AS id, arcs.src AS neighbor, r.coreness AS value "
    "FROM arcs JOIN result r ON r.id = arcs.src WHERE r.coreness < r.degree",
    cap=1,
)
NEIGHBORHOOD_H_INDEX_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT id, coreness AS h FROM result WHERE degree > 0",
    cap=1,
)
CORENESS_HISTOGRAM_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES, "SELECT coreness, count(*) AS vertices FROM result GROUP BY coreness"
)
INNERMOST_CORE_MEMBERS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT id, coreness, degree FROM result "
    "WHERE coreness = (SELECT coalesce(max(coreness), 0) FROM result)",
)
K_CORE_EDGES_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT a.src AS lo, a.dst AS hi FROM arcs a "
    "JOIN result x ON x.id = a.src JOIN result y ON y.id = a.dst "
    "WHERE a.src < a.dst AND x.coreness = (SELECT max(coreness) FROM result) "
    "AND y.coreness = (SELECT max(coreness) FROM result)",
)
SHELL_EDGE_MATRIX_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT least(x.coreness, y.coreness) AS shell_low, greatest(x.coreness, y.coreness) "
    "AS shell_high, count(*) AS edges FROM arcs a "
    "JOIN result x ON x.id = a.src JOIN result y ON y.id = a.dst WHERE a.src < a.dst "
    "GROUP BY 1, 2",
)
TOP_CORENESS_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY coreness DESC, degree DESC, id) "
    "AS BIGINT) AS rank, id, coreness, degree FROM result) WHERE rank <= 100",
)
TOP_DEGREE_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS BIGINT) "
    "AS rank, id, degree, coreness FROM result) WHERE rank <= 100",
)
SHELL_DEGREE_PROFILE_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT coreness, count(*) AS vertices, min(degree) AS min_degree, max(degree) AS max_degree, "
    "CAST(avg(degree) AS DOUBLE) AS avg_degree FROM result GROUP BY coreness",
)
MESSAGE_LOAD_BY_SHELL_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT coreness, count(*) AS vertices, CAST(sum(received_messages) AS BIGINT) AS "
    "received_messages, max(iterations_to_converge) AS max_iterations FROM result "
    "GROUP BY coreness",
)
CORE_CERTIFICATE_FOLLOWS_SQL = coreness_sql(
    FOLLOWS_EDGES,
    "SELECT r.id, r.coreness, "
    "CAST(count(n.id) FILTER (WHERE n.coreness >= r.coreness) AS BIGINT) AS support, "
    "CAST(count(n.id) FILTER (WHERE n.coreness > r.coreness) AS BIGINT) AS support_above "
    "FROM result r LEFT JOIN arcs a ON a.dst = r.id LEFT JOIN result n ON n.id = a.src "
    "GROUP BY r.id, r.coreness",
)
