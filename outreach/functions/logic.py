"""Column helpers for boolean conditions and arrays."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR. Requires at least one condition."""
    return reduce(or_, conditions)


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum `count_col` over the rows matching the condition, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(count_col))))


def labels_where(conditions: dict[str, Column]) -> Column:
    """Build an array with one element per condition: its label if true, otherwise null."""
    return F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty.

    Spark's built-in median does not support sliding window frames.
    """
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower, upper = (F.get(sorted_values, F.shiftright(n, 1)) for n in (size - 1, size))
    return (lower + upper) / 2
