"""Helpers for expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array's non-null doubles, or 0 if there are none."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array using the associative ``combine(left, right)``.

    Each pass doubles the prefix length (Hillis-Steele scan). Appending to an accumulator array
    instead would take quadratic time.
    """

    def scan_step(prefixes: Column, level: Column) -> Column:
        def combine_with_previous(prefix: Column, index: Column) -> Column:
            prev_index = index - F.pow(2, level).cast("int")
            return F.when(prev_index < 0, prefix).otherwise(
                combine(prefixes[prev_index], prefix)
            )

        return F.transform(prefixes, combine_with_previous)

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
        return F.aggregate(levels, values, scan_step)

    return let(values, scan)
