"""Exact quantiles computed without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.operators.combine import lookup_join


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    *,
    weight: Column | None = None,
    band: Column | None = None,
) -> DataFrame:
    """Return each group's ``total_weight`` and weighted quantiles of ``column``.

    ``probabilities`` maps output column names to values strictly between 0 and 1. A quantile that
    falls exactly between two values is their mean, so 0.5 gives the usual median. Null values are
    skipped; keys must not be null.

    Equal values are aggregated before the shuffle, so only distinct values are sorted. If those
    may still be too many for one task, pass a ``band``: a coarse, non-decreasing bucketing of
    ``column``. Only the bands that contain a target rank are then sorted.
    """
    value_weights = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("_weight"))
    )
    ranks = {
        name: probability * F.col("total_weight")
        for name, probability in probabilities.items()
    }
    if band is None:
        ranked = _with_cumulative_weights(value_weights, keys, column)
    else:
        ranked = _with_banded_cumulative_weights(
            value_weights.withColumn("_band", band), keys, column, ranks.values()
        )

    def quantile(rank: Column) -> Column:
        lower = F.min(F.when(F.col("_through") >= rank, F.col(column)))
        upper = F.min(F.when(F.col("_through") > rank, F.col(column)))
        return lower / 2 + upper / 2

    return ranked.groupBy(*keys).agg(
        F.max("total_weight").alias("total_weight"),
        *(quantile(rank).alias(name) for name, rank in ranks.items()),
    )


def _with_cumulative_weights(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add each row's inclusive cumulative weight and its group's total weight."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "_through": F.sum("_weight").over(window),
            "total_weight": F.sum("_weight").over(group_window),
        }
    )


def _with_banded_cumulative_weights(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Sequence[Column]
) -> DataFrame:
    """Like `_with_cumulative_weights`, but only for bands that contain or border a target rank."""
    band_weights = df.groupBy(*keys, "_band").agg(F.sum("_weight").alias("_weight"))
    preceding_weight = F.col("_through") - F.col("_weight")
    target_bands = (
        _with_cumulative_weights(band_weights, keys, "_band")
        .filter(
            reduce(
                or_,
                (rank.between(preceding_weight, F.col("_through")) for rank in ranks),
            )
        )
        .select(*keys, "_band", "total_weight", preceding_weight.alias("_before"))
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(column)
    return lookup_join(df, target_bands, [*keys, "_band"]).withColumn(
        "_through", F.col("_before") + F.sum("_weight").over(band_window)
    )
