"""Comparing texts line by line, inside each row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def lines(text: Column) -> Column:
    """The lines of a text; a final line feed starts no further line, and null or '' has none."""
    split = F.split(F.coalesce(text, F.lit("")), "\n")
    return _let(split, lambda all_: F.when(F.element_at(all_, -1) == "", F.slice(all_, 1, F.size(all_) - 1)).otherwise(all_))


def _numbered(text: Column) -> Column:
    """Every line with a number that tells apart its repeats, so that lines form a set."""

    def number(ordered: Column) -> Column:
        n = F.size(ordered)
        at = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(at, lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), F.array(n))
        runs = F.zip_with(starts, ends, lambda a, b: F.transform(F.sequence(a, b - 1), lambda i: F.concat((i - a).cast("string"), F.lit(":"), F.get(ordered, i))))
        return F.when(n > 0, F.flatten(runs)).otherwise(F.array().cast("array<string>"))

    return _let(F.array_sort(lines(text)), number)


def line_changes(old: Column, new: Column) -> Column:
    """``(added, removed)``: how many lines ``new`` holds more often than ``old``, and the reverse.

    Repeated lines count as often as they occur; a line that only moved
    counts in neither.
    """

    def compare(both: Column) -> Column:
        count = lambda a, b: F.size(F.array_except(both[a], both[b])).cast("long")
        return F.struct(count("new", "old").alias("added"), count("old", "new").alias("removed"))

    return _let(F.struct(_numbered(old).alias("old"), _numbered(new).alias("new")), compare)
