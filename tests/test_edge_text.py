import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from coreshell.sources import edge_text

# Made-up lines for the test; many are deliberately malformed.
CASES = [
    ("1 2", "edge", None, 1, 2),
    ("1\t2", "edge", None, 1, 2),
    ("1 2 ", "edge", None, 1, 2),
    ("1 2 9", "edge", None, 1, 2),
    ("1 2 1388534400 # note", "edge", None, 1, 2),
    ("-1 +2", "edge", None, -1, 2),
    ("007 +0", "edge", None, 7, 0),
    ("9223372036854775807 1", "edge", None, 9223372036854775807, 1),
    ("-9223372036854775808 0", "edge", None, -9223372036854775808, 0),
    ("1  2", "edge", None, 1, 2),
    (" \t1 \t 2\t", "edge", None, 1, 2),
    ("# c", "skipped", None, None, None),
    ("#1 2", "skipped", None, None, None),
    ("", "skipped", None, None, None),
    (" \t  ", "skipped", None, None, None),
    ("1", "malformed", "one_token", None, None),
    ("1,2", "malformed", "one_token", None, None),
    ("1;2 3", "malformed", "not_integer", None, None),
    ("1.5 2", "malformed", "not_integer", None, None),
    ("a 2", "malformed", "not_integer", None, None),
    ("1 2\r", "malformed", "not_integer", None, None),
    ("１ 2", "malformed", "not_integer", None, None),
    ("1 2", "malformed", "one_token", None, None),
    ("1　2 3", "malformed", "not_integer", None, None),
    ("1​ 2", "malformed", "not_integer", None, None),
    ("9223372036854775808 1", "malformed", "out_of_range", None, None),
    ("1 -9223372036854775809", "malformed", "out_of_range", None, None),
]


def test_line_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    got = {r.line: (r.status, r.reason, r.src, r.dst) for r in edge_text.classify_lines(df).collect()}
    for line, status, reason, src, dst in CASES:
        assert got[line] == (status, reason, src, dst), repr(line)


def test_parse_fails_naming_the_line(spark):
    df = spark.createDataFrame(
        [("a.txt", 1, "1 2"), ("a.txt", 2, "1.5 2")], "file_name string, line_no long, line string"
    )
    with pytest.raises((PySparkException, CapturedException)) as err:
        edge_text.parse_lines(df, "line", ("file_name", "line_no")).collect()
    assert "line_no=2" in str(err.value) and "1.5 2" in str(err.value)


def test_parse_keeps_repeats_and_skips_comments(spark):
    df = spark.createDataFrame([("1 2",), ("1 2",), ("# x",), ("",)], "line string")
    assert sorted(map(tuple, edge_text.parse_lines(df).collect())) == [(1, 2), (1, 2)]


def test_read_edge_list_from_text_files(spark, scratch):
    path = f"{scratch}/edges"
    import os

    os.makedirs(path)
    with open(f"{path}/part-a.txt", "w") as f:
        f.write("# header\n1 2\n2\t3\n\n")
    with open(f"{path}/part-b.txt", "w") as f:
        f.write("3 1 99\n")
    got = sorted(map(tuple, edge_text.read_edge_list(spark, path).collect()))
    assert got == [(1, 2), (2, 3), (3, 1)]


def test_quarantine_lists_each_line_once_with_first_arrival(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    rows = [
        ("g", "g/f1", 1, "1,2", t2),
        ("g", "g/f1", 1, "1,2", t1),
        ("g", "g/f1", 2, "1 2", t1),
        ("g", "g/f1", 3, "x y", t1),
    ]
    df = spark.createDataFrame(
        rows, "graph_name string, file_name string, line_no long, line string, arrived_at timestamp"
    )
    got = sorted(tuple(r) for r in edge_text.quarantine(df).collect())
    assert got == [
        ("g", "g/f1", 1, "1,2", "one_token", t1),
        ("g", "g/f1", 3, "x y", "not_integer", t1),
    ]


@pytest.mark.parametrize("use", [lambda e: e.count(), lambda e: e.select("dst").collect()])
def test_a_malformed_line_fails_whatever_is_read(spark, use):
    lines = spark.createDataFrame([("1 2",), ("3;4",)], "line string")
    with pytest.raises(Exception, match="3;4"):
        use(edge_text.parse_lines(lines))
