"""Price arithmetic and statistics that return null when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point tolerance: computed values this close to zero are treated as zero.
EPSILON = 1e-9


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_valid_price(price: Column) -> Column:
    """Return whether a price is finite and positive. The result is never null."""
    return price.isNotNull() & (price > 0) & (price < math.inf)


def positive_or_null(value: Column) -> Column:
    """Replace zero and negative values with null."""
    return F.when(value > 0, value)


def pct_change(before: Column, after: Column) -> Column:
    """Return the percentage change, or null if ``before`` is zero or either price is not finite."""
    is_defined = is_finite(before) & is_finite(after) & (before != 0)
    return F.when(is_defined, (after - before) / before * 100)


def exceeds_threshold(value: Column, threshold: float) -> Column:
    """Return whether the absolute value exceeds ``threshold`` by more than `EPSILON`."""
    return F.abs(value) > threshold + EPSILON


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if the standard deviation is effectively zero."""
    return F.when(stddev > EPSILON, (value - mean) / stddev)


def has_variance(value: Column) -> Column:
    """Aggregate: whether a group has at least three values and non-zero variance."""
    return (F.count(value) >= 3) & (F.stddev_samp(value) > EPSILON)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation; null unless both columns satisfy `has_variance`."""
    stddev_product = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(
        has_variance(x) & has_variance(y), F.covar_samp(x, y) / stddev_product
    )
