"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradestream.functions.numbers import EPSILON
from tradestream.operators.combine import lookup_join
from tradestream.storage import materialize, release

_RESULT_COLUMNS = ("size", "kept", "mean", "deviation", "passes")


def sigma_clip(df: DataFrame, key: str, column: str, sigmas: float = 3.0) -> DataFrame:
    """Iteratively drop values more than ``sigmas`` sample standard deviations from the group mean.

    Returns each group's original ``size``, the number of values ``kept``, their ``mean`` and
    ``deviation``, and the number of ``passes`` that removed outliers. The retained values always
    form a range, so each pass is one aggregation that tightens the lower and upper bounds, and no
    task holds a whole group in memory.
    """
    values, _ = materialize(
        df.select(key, F.col(column).alias("_value")).dropna(), "values"
    )
    threshold = sigmas + EPSILON
    value = F.col("_value")
    mean = F.col("mean")
    stddev = F.col("deviation")
    initial_state = {
        "_floor": F.lit(-math.inf),
        "_ceiling": F.lit(math.inf),
        "passes": F.lit(0),
    }
    remaining = values.withColumns({"size": F.lit(None).cast("long"), **initial_state})
    max_distance = F.greatest(F.col("_greatest") - mean, mean - F.col("_least"))
    has_outliers = F.coalesce(
        (stddev > EPSILON) & (max_distance > threshold * stddev), F.lit(False)
    )
    in_bounds = value.between(F.col("_floor"), F.col("_ceiling"))
    converged = []
    while True:
        statistics = remaining.groupBy(key, "size", *initial_state).agg(
            F.count("*").alias("kept"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("deviation"),
            F.min(value).alias("_least"),
            F.max(value).alias("_greatest"),
        )
        observation = Observation()
        statistics = statistics.withColumn("size", F.coalesce("size", "kept"))
        statistics = statistics.observe(
            observation, F.count_if(has_outliers).alias("groups")
        )
        statistics, _ = materialize(statistics, "clipping")
        converged.append(statistics.filter(~has_outliers).select(key, *_RESULT_COLUMNS))
        if not observation.get["groups"]:
            release(values)
            return reduce(DataFrame.unionByName, converged)
        bounds = statistics.filter(has_outliers).select(
            key,
            "size",
            F.greatest("_floor", mean - threshold * stddev).alias("_floor"),
            F.least("_ceiling", mean + threshold * stddev).alias("_ceiling"),
            (F.col("passes") + 1).alias("passes"),
        )
        remaining = lookup_join(values, bounds, [key]).filter(in_bounds)
