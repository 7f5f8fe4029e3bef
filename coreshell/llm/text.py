"""What counts as a word, and white space, for every operator of this package."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, SEPARATORS, "")


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]
