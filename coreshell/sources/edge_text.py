"""Edge-list text: one edge per line, two 64-bit ids separated by blanks.

Lines are split on runs of ASCII spaces and tabs, ignoring leading and
trailing ones.  A line with no token, or whose first token starts with ``#``,
is *skipped* (blank lines and comments).  Otherwise the line is an *edge* when
its first two tokens are each an optional ``+`` or ``-`` followed by ASCII
digits with a value inside the signed 64-bit range; later tokens (timestamps,
weights, notes) are ignored.  Anything else is *malformed*, with one of the
reasons ``one_token``, ``not_integer`` or ``out_of_range``.  Unicode digits
and spaces, carriage returns and zero-width characters are never blanks or
digits here, so they make a line malformed.

Parsing is a handful of built-in string expressions, so it runs inside
whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE = "edge"
SKIPPED = "skipped"
MALFORMED = "malformed"

# One integer token: optional sign, then ASCII digits to the very end (``\z``,
# because ``$`` would also match before a trailing line terminator).
_INTEGER = r"^[+-]?[0-9]+\z"
_OUTER_BLANKS = r"^[ \t]+|[ \t]+\z"
_BLANKS = r"[ \t]+"


def line_fields(line: Column) -> Column:
    """Struct ``(status, reason, src, dst)`` for one line of edge-list text."""
    trimmed = F.regexp_replace(line, _OUTER_BLANKS, "")
    tokens = F.split(trimmed, _BLANKS)
    first = F.get(tokens, 0)
    second = F.get(tokens, 1)
    src = first.try_cast("bigint")
    dst = second.try_cast("bigint")
    skipped = (trimmed == F.lit("")) | first.startswith("#")
    integers = first.rlike(_INTEGER) & second.rlike(_INTEGER)
    reason = (
        F.when(skipped, F.lit(None))
        .when(second.isNull(), F.lit("one_token"))
        .when(~integers, F.lit("not_integer"))
        .when(src.isNull() | dst.isNull(), F.lit("out_of_range"))
    )
    status = (
        F.when(skipped, F.lit(SKIPPED))
        .when(reason.isNull(), F.lit(EDGE))
        .otherwise(F.lit(MALFORMED))
    )
    is_edge = status == F.lit(EDGE)
    return F.struct(
        status.alias("status"),
        reason.alias("reason"),
        F.when(is_edge, src).alias("src"),
        F.when(is_edge, dst).alias("dst"),
    )


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status``, ``reason``, ``src`` and ``dst`` to every row of ``lines``."""
    return lines.withColumn("_parsed", line_fields(F.col(line))).select(
        "*", "_parsed.status", "_parsed.reason", "_parsed.src", "_parsed.dst"
    ).drop("_parsed")


def _where(cols: list[str]) -> Column:
    parts: list[Column] = []
    for c in cols:
        parts += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    return F.concat(*parts) if parts else F.lit("")


def parse_lines(lines: DataFrame, line: str = "line", locate: tuple[str, ...] = ()) -> DataFrame:
    """``(src, dst)`` for every edge line, as a bag; skipped lines give nothing.

    A malformed line fails the job, and the error names the line: its text and
    the ``locate`` columns (for example the file name and line number).
    """
    parsed = classify_lines(lines, line)
    failure = F.raise_error(
        F.concat(
            F.lit("malformed edge-list line"),
            _where(list(locate)),
            F.lit(" ("),
            F.col("reason"),
            F.lit("): "),
            F.to_json(F.struct(F.col(line).alias("line"))),
        )
    )
    # The error sits in the filter, so no choice of columns and no count can skip it.
    is_edge = F.when(F.col("status") == F.lit(MALFORMED), failure.cast("boolean")).otherwise(
        F.col("status") != F.lit(SKIPPED)
    )
    return parsed.where(is_edge).select("src", "dst")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Scan edge-list text files at ``path`` (a file, folder or glob) into ``(src, dst)``."""
    text = spark.read.text(path).select(
        F.col("value").alias("line"), F.input_file_name().alias("file_name")
    )
    return parse_lines(text, "line", ("file_name",))


def quarantine(lines: DataFrame) -> DataFrame:
    """Each distinct malformed line once, with its reason and first arrival.

    ``lines`` needs ``graph_name, file_name, line_no, line, arrived_at``; a
    line delivered many times is listed once per ``(file_name, line_no, line)``.
    """
    bad = classify_lines(lines).where(F.col("status") == F.lit(MALFORMED))
    return bad.groupBy("file_name", "line_no", "line").agg(
        F.min("graph_name").alias("graph_name"),
        F.min("reason").alias("reason"),
        F.min("arrived_at").alias("first_arrived_at"),
    ).select("graph_name", "file_name", "line_no", "line", "reason", "first_arrived_at")
