"""Streaming jobs: results after every batch, restarts without loss or repeats."""

from __future__ import annotations

import os
import time
from unittest import mock

import pandas as pd
import pytest

from coreshell.operators.cores import core_numbers
from coreshell.operators.graph import neighbor_counts
from coreshell.plans import stream_queries
from coreshell.streaming import graph_streams


def _drop(folder: str, name: str, frame: pd.DataFrame, at: float) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    frame.to_parquet(path, index=False)
    os.utime(path, (at, at))


def _follows(rows):
    return pd.DataFrame(
        {
            "src": pd.array([r[0] for r in rows], dtype="int64"),
            "dst": pd.array([r[1] for r in rows], dtype="int64"),
            "followed_at": pd.Series([None] * len(rows), dtype="datetime64[us, UTC]"),
            "via": pd.Series([None] * len(rows), dtype="string"),
        }
    )


def _source(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


FIRST = [(1, 2), (2, 1), (2, 3), (4, 4)]
SECOND = [(1, 2), (3, 1), (5, 1), (1, 3)]


def test_neighbor_counts_survive_a_restart(spark, scratch):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    now = time.time() - 100
    _drop(feed, "a.parquet", _follows(FIRST), now)
    q = graph_streams.start_neighbor_counts(
        _source(spark, feed, graph_streams.FOLLOWS_SCHEMA), out, ckpt
    )
    q.awaitTermination()
    got = dict(map(tuple, graph_streams.read_neighbor_counts(spark, out).collect()))
    assert got == {1: 1, 2: 2, 3: 1, 4: 0}
    _drop(feed, "b.parquet", _follows(SECOND), now + 1)
    q = graph_streams.start_neighbor_counts(
        _source(spark, feed, graph_streams.FOLLOWS_SCHEMA), out, ckpt
    )
    q.awaitTermination()
    got = dict(map(tuple, graph_streams.read_neighbor_counts(spark, out).collect()))
    batch = spark.createDataFrame(FIRST + SECOND, "src long, dst long")
    assert got == dict(map(tuple, neighbor_counts(batch).collect()))
    # With a fresh checkpoint, new batches would pass for replays of the old ones.
    source = _source(spark, feed, graph_streams.FOLLOWS_SCHEMA)
    with pytest.raises(ValueError, match="another checkpoint"):
        graph_streams.start_neighbor_counts(source, out, f"{scratch}/fresh")


def test_core_numbers_refresh_after_each_batch(spark, scratch):
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    now = time.time() - 100
    _drop(feed, "a.parquet", _follows(FIRST), now)
    graph_streams.start_core_numbers(
        _source(spark, feed, graph_streams.FOLLOWS_SCHEMA), out, ckpt
    ).awaitTermination()
    first = sorted(map(tuple, graph_streams.read_core_numbers(spark, out).collect()))
    assert first == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 0, 0)]
    _drop(feed, "b.parquet", _follows(SECOND), now + 1)
    graph_streams.start_core_numbers(
        _source(spark, feed, graph_streams.FOLLOWS_SCHEMA), out, ckpt
    ).awaitTermination()
    got = sorted(map(tuple, graph_streams.read_core_numbers(spark, out).collect()))
    whole = core_numbers(spark.createDataFrame(FIRST + SECOND, "src long, dst long")).result
    assert got == sorted(map(tuple, whole.select("id", "coreness", "degree").collect()))


def test_line_ingest_lands_each_line_once(spark, scratch):
    feed = f"{scratch}/feed"
    now = time.time() - 100
    t = pd.Timestamp("2020-01-01", tz="UTC")

    def lines(rows):
        return pd.DataFrame(
            {
                "graph_name": [r[0] for r in rows],
                "file_name": [r[1] for r in rows],
                "line_no": pd.array([r[2] for r in rows], dtype="int64"),
                "line": [r[3] for r in rows],
                "arrived_at": pd.Series([t] * len(rows)).astype("datetime64[us, UTC]"),
            }
        )

    # Made-up lines; "1;2" is deliberately malformed.
    first = [("g", "g/e1", 1, "1 2"), ("g", "g/e1", 2, "# c"), ("g", "g/e1", 3, "1;2")]
    again = first + [("g", "g/e2", 1, "1 2"), ("g", "g/e2", 2, "3 4 5")]
    _drop(feed, "a.parquet", lines(first), now)
    edges_path, bad_path, ckpt = f"{scratch}/edges", f"{scratch}/bad", f"{scratch}/ckpt"
    src = _source(spark, feed, graph_streams.EDGE_LINES_SCHEMA)
    for q in graph_streams.start_line_ingest(src, edges_path, bad_path, ckpt):
        q.awaitTermination()
    _drop(feed, "b.parquet", lines(again), now + 1)
    src = _source(spark, feed, graph_streams.EDGE_LINES_SCHEMA)
    for q in graph_streams.start_line_ingest(src, edges_path, bad_path, ckpt):
        q.awaitTermination()
    edges = sorted(map(tuple, spark.read.parquet(edges_path).collect()))
    assert edges == [("g", "g/e1", 1, "1 2", 1, 2), ("g", "g/e2", 1, "1 2", 1, 2),
                     ("g", "g/e2", 2, "3 4 5", 3, 4)]
    bad = spark.read.parquet(bad_path).collect()
    assert [(r.file_name, r.line_no, r.reason) for r in bad] == [("g/e1", 3, "one_token")]


def test_waiting_files_share_micro_batches(spark, scratch):
    """Six small files wait: they are one batch, not six, and larger ones are split up."""
    for at in range(6):
        _drop(f"{scratch}/follows.parquet", f"{at}.parquet", _follows([(at, at + 1), (at + 1, at)]), time.time() - 100 + at)

    def batches() -> list[int]:
        seen = []
        source = stream_queries._stream(spark, scratch, "follows", graph_streams.FOLLOWS_SCHEMA)
        source.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())).trigger(
            availableNow=True
        ).start().awaitTermination()
        return seen

    assert batches() == [12]
    with mock.patch.object(stream_queries, "BATCH_BYTES", 1):
        assert batches() == [2] * 6


def test_state_holds_every_link_once(spark, scratch):
    """A link told from both sides and repeated takes one row of state."""
    _drop(f"{scratch}/feed", "a.parquet", _follows(FIRST + SECOND), time.time() - 100)
    query = graph_streams.start_neighbor_counts(
        _source(spark, f"{scratch}/feed", graph_streams.FOLLOWS_SCHEMA), f"{scratch}/out", f"{scratch}/ckpt"
    )
    query.awaitTermination()
    held = {state["operatorName"]: state["numRowsTotal"] for state in query.lastProgress["stateOperators"]}
    assert held["dedupe"] == len({frozenset(link) for link in FIRST + SECOND})
