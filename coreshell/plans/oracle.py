"""SQL statements of what the coreness queries return, for checking them.

The statements are written for DuckDB, whose recursive CTEs accept an
aggregate over the recursive reference (Spark's do not), so the round
recurrence can be stated directly: bounds start at the degree and each step
replaces every bound by the h-index of the neighbors' previous bounds, for
as long as some bound falls and fewer than ``cap`` steps have run.

``CORENESS_CTE`` defines, over an ``edges(g, src, dst)`` query:

* ``arcs(g, src, dst)``: simple arcs;
* ``trace(step, g, id, bound, changed)``: every round that lowered a bound;
* ``runinfo(rounds, converged)``: rounds run, counting the quiet one;
* ``result(g, id, coreness, received_messages, degree, iterations_to_converge,
  last_change)``.
"""

from __future__ import annotations

CORENESS_CTE = """
WITH RECURSIVE
edges AS ({edges}),
pairs AS (SELECT g, src, dst FROM edges UNION SELECT g, dst, src FROM edges),
arcs AS (SELECT g, src, dst FROM pairs WHERE src <> dst),
trace(step, g, id, bound, changed) AS (
  SELECT 0, g, dst, count(*), true FROM arcs GROUP BY g, dst
  UNION ALL
  SELECT step + 1, g, id, h, h < previous FROM (
    SELECT step, g, id, previous, max(least(estimate, rn)) AS h FROM (
      SELECT v.step, v.g, v.id, v.bound AS previous, u.bound AS estimate,
             row_number() OVER (PARTITION BY v.g, v.id ORDER BY u.bound DESC) AS rn
      FROM arcs
      JOIN trace u ON u.g = arcs.g AND u.id = arcs.src
      JOIN trace v ON v.g = arcs.g AND v.id = arcs.dst
      WHERE v.step < {cap})
    GROUP BY step, g, id, previous)
  QUALIFY bool_or(h < previous) OVER ()),
runinfo AS (
  SELECT CASE WHEN coalesce(max(step), 0) >= {cap} THEN {cap}
              ELSE coalesce(max(step), 0) + 1 END AS rounds,
         coalesce(max(step), 0) < {cap} AS converged
  FROM trace),
settled AS (
  SELECT g, id, min(bound) AS coreness, max(bound) AS degree,
         count(*) FILTER (WHERE changed) AS changes,
         count(*) FILTER (WHERE changed AND step < (SELECT rounds FROM runinfo)) AS sent,
         coalesce(max(step) FILTER (WHERE changed AND step > 0), 0) AS last_change
  FROM trace GROUP BY g, id),
inbox AS (
  SELECT arcs.g, arcs.dst AS id, sum(sent) AS received
  FROM arcs JOIN settled ON settled.g = arcs.g AND settled.id = arcs.src
  GROUP BY arcs.g, arcs.dst),
result AS (
  SELECT g, id,
         CAST(coalesce(coreness, 0) AS BIGINT) AS coreness,
         CAST(coalesce(received, 0) AS BIGINT) AS received_messages,
         CAST(coalesce(degree, 0) AS BIGINT) AS degree,
         CAST(coalesce(changes, 1) AS BIGINT) AS iterations_to_converge,
         CAST(coalesce(last_change, 0) AS BIGINT) AS last_change
  FROM (SELECT DISTINCT g, src AS id FROM pairs)
  LEFT JOIN settled USING (g, id) LEFT JOIN inbox USING (g, id))
"""

# Stands for "no round limit": far above the rounds any test graph needs.
NO_CAP = 1_000_000


def coreness_sql(edges: str, select: str, cap: int = NO_CAP) -> str:
    """A full statement: the coreness CTE over ``edges``, then ``select``."""
    return CORENESS_CTE.format(edges=edges, cap=cap) + select


FOLLOWS_EDGES = "SELECT 0 AS g, src, dst FROM follows"
FRIENDSHIPS_EDGES = "SELECT 0 AS g, src, dst FROM friendships"
