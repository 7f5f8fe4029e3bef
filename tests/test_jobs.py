"""Whole jobs: the file report, the published result table, resumable runs."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from coreshell import storage
from coreshell.operators import report
from coreshell.operators.cores import core_numbers
from coreshell.plans import jobs

LAYERS = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (5, 1), (5, 2), (6, 5)]


def _write_text(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_file_job_writes_sorted_report(spark, scratch, capsys):
    src = f"{scratch}/in"
    _write_text(src, "a.txt", ["# layers", *[f"{s} {d}" for s, d in LAYERS[:5]]])
    _write_text(src, "b.txt", ["", *[f"{s}\t{d}" for s, d in LAYERS[5:]]])
    out = f"{scratch}/out"
    summary = jobs.decompose_file(spark, src, out, "layers")
    assert "Total messages: 29" in capsys.readouterr().out
    assert (summary.vertices, summary.simple_edges, summary.max_coreness) == (6, 9, 3)
    assert summary.converged and summary.rounds == 2 and summary.total_messages == 29
    assert os.path.basename(summary.report_path).startswith("layers-")
    lines = []
    for part in sorted(glob.glob(f"{summary.report_path}/part-*")):
        with open(part) as f:
            lines += f.read().splitlines()
    assert lines[0] == "(6,\tCoreness:\t1\tReceived messages:\t2\tDegree:\t1\tIterations to converge:\t1)"
    ids = [int(x[1:].split(",")[0]) for x in lines]
    assert ids == [6, 5, 1, 2, 3, 4]
    positions = [r.position for r in summary.report.orderBy("position").collect()]
    assert positions == list(range(1, 7))


def test_file_job_refuses_an_existing_folder(spark, scratch):
    src = f"{scratch}/in"
    _write_text(src, "a.txt", ["1 2"])
    jobs.decompose_edges(spark.createDataFrame([(1, 2)], "src long, dst long"), scratch, "g",
                         started_ms=5)
    with pytest.raises(FileExistsError):
        jobs.decompose_edges(spark.createDataFrame([(1, 2)], "src long, dst long"), scratch, "g",
                             started_ms=5)


def test_file_job_fails_on_a_malformed_line(spark, scratch):
    src = f"{scratch}/in"
    # Made-up input with one deliberately broken line.
    _write_text(src, "a.txt", ["1 2", "2,3"])
    with pytest.raises(Exception) as err:
        jobs.decompose_file(spark, src, f"{scratch}/out", "broken")
    assert "2,3" in str(err.value)


def test_file_job_with_a_cap_reports_no_convergence(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 7)], "src long, dst long")
    summary = jobs.decompose_edges(edges, scratch, "path7", max_iterations=2)
    assert not summary.converged and summary.rounds == 2


def test_publish_replaces_only_its_source(spark, scratch):
    table = f"{scratch}/published"
    a = core_numbers(spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")).result
    b = core_numbers(spark.createDataFrame([(7, 8)], "src long, dst long")).result
    c = core_numbers(spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "src long, dst long")).result
    jobs.publish(a, table, "follows")
    jobs.publish(b, table, "friendships")
    jobs.publish(c, table, "follows")
    got = sorted((r.source, r.id, r.coreness) for r in jobs.read_published(spark, table).collect())
    assert got == [("follows", 1, 2), ("follows", 2, 2), ("follows", 3, 2),
                   ("friendships", 7, 1), ("friendships", 8, 1)]
    failing = c.withColumn("coreness", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        jobs.publish(failing, table, "follows")
    again = sorted((r.source, r.id, r.coreness) for r in jobs.read_published(spark, table).collect())
    assert again == got


def test_resume_continues_from_the_last_round(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 12)], "src long, dst long")
    whole = sorted(map(tuple, core_numbers(edges).result.collect()))
    state_dir = f"{scratch}/state"
    first = core_numbers(edges, max_iterations=2, state_dir=state_dir)
    assert not first.converged
    # A round folder left half-written by a stop during a write.
    os.makedirs(f"{state_dir}/round=000003-deadbeef")
    resumed = core_numbers(edges, state_dir=state_dir)
    assert resumed.converged
    assert sorted(map(tuple, resumed.result.collect())) == whole
    kept = storage.list_dirs(spark, state_dir)
    finished = core_numbers(edges, state_dir=state_dir)
    assert storage.list_dirs(spark, state_dir) == kept
    assert sorted(map(tuple, finished.result.collect())) == whole
    assert finished.rounds == resumed.rounds


def test_a_report_of_several_files_is_in_order(spark, scratch):
    rows = [(n, n * 7919 % 50, 0, 1, 1) for n in range(2000)]
    result = spark.createDataFrame(
        rows, "id long, coreness long, received_messages long, degree long, iterations_to_converge long"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = report.format_report(report.sort_by_coreness(result))
        path = report.write_report(lines, f"{scratch}/report")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [open(part).read().splitlines() for part in sorted(glob.glob(f"{path}/part-*"))]
    assert len([part for part in parts if part]) >= 3
    written = [tuple(map(int, re.findall(r"\d+", line)[:2])) for part in parts for line in part]
    assert written == [(n, core) for core, n in sorted((core, n) for n, core, *_ in rows)]
