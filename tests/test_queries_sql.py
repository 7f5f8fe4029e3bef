"""Each query against the SQL statement of what it returns, on the small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from coreshell.plans import core_queries as q
from coreshell.plans import graph_queries as gq
from coreshell.plans import stream_queries as sq

from .conftest import assert_matches_sql

CHEAP = [
    (gq.symmetrize_follows, gq.SYMMETRIZE_FOLLOWS_SQL),
    (gq.simple_arcs_follows, gq.SIMPLE_ARCS_FOLLOWS_SQL),
    (gq.vertex_ids_follows, gq.VERTEX_IDS_FOLLOWS_SQL),
    (gq.raw_degrees_follows, gq.RAW_DEGREES_FOLLOWS_SQL),
    (gq.neighbor_counts_follows, gq.NEIGHBOR_COUNTS_FOLLOWS_SQL),
    (gq.repeated_edges_follows, gq.REPEATED_EDGES_FOLLOWS_SQL),
    (gq.parse_edge_lines, gq.PARSE_EDGE_LINES_SQL),
    (gq.raw_degrees_web_links, gq.RAW_DEGREES_WEB_LINKS_SQL),
    (gq.validate_edge_lines, gq.VALIDATE_EDGE_LINES_SQL),
    (gq.quarantine_edge_lines, gq.QUARANTINE_EDGE_LINES_SQL),
    (sq.stream_neighbor_counts, sq.STREAM_NEIGHBOR_COUNTS_SQL),
    (sq.stream_ingest_edge_lines, sq.STREAM_INGEST_EDGE_LINES_SQL),
    (q.initial_bounds_friendships, q.INITIAL_BOUNDS_FRIENDSHIPS_SQL),
    (q.refine_bounds_one_round, q.REFINE_BOUNDS_ONE_ROUND_SQL),
    (q.neighbor_degree_observations, q.NEIGHBOR_DEGREE_OBSERVATIONS_SQL),
    (q.changed_neighbor_observations, q.CHANGED_NEIGHBOR_OBSERVATIONS_SQL),
    (q.neighborhood_h_index, q.NEIGHBORHOOD_H_INDEX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CHEAP, ids=[f.__name__ for f, _ in CHEAP])
def test_cheap_queries(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_order_part_flagship_numbers(spark, small_dir):
    result = q.core_numbers_order_part(spark, small_dir)
    row = result.agg(
        F.count(F.lit(1)), F.max("coreness"), F.sum("coreness"), F.sum("received_messages")
    ).collect()[0]
    assert tuple(row) == (1673, 6, 6835, 22569)


def test_neighbor_estimate_map(spark, small_dir):
    maps = q.neighbor_estimate_map(spark, small_dir)
    one = q.refine_bounds_one_round(spark, small_dir).select("id", "coreness", "degree")
    bounds = {r.id: r.coreness for r in one.collect()}
    degree = {r.id: r.degree for r in one.collect()}
    for r in maps.collect():
        assert len(r.estimates) == degree[r.id]
        for neighbor, value in r.estimates.items():
            assert value == bounds[neighbor]
    assert maps.count() == sum(1 for d in degree.values() if d > 0)
