"""Column expressions shared by the operators that stay in Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def total(values: Column) -> Column:
    """Sum of an array of longs."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running_starts(lengths: Column, chunk: int = 128) -> Column:
    """For an array of longs, the sum of all elements before each. Sums of chunks keep long arrays fast."""
    def by_chunk(parts: Column) -> Column:
        return let(F.transform(parts, total), lambda sums: F.flatten(F.transform(parts, lambda part, k: let(
            total(F.slice(sums, 1, k)), lambda base: F.transform(part, lambda _, i: base + total(F.slice(part, 1, i))),
        ))))
    return let(lengths, lambda all_: let(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(chunk)), lambda at: F.slice(all_, at + 1, chunk)), by_chunk,
    ))
