"""Forecast each minute's absolute price move from trailing averages of earlier moves."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.functions.clock import DAY, MINUTE, floor_to
from tradestream.functions.numbers import EPSILON
from tradestream.operators.trailing import TrailingAggregate, with_trailing_aggregates
from tradestream.storage import materialize


class MoveForecast(NamedTuple):
    """A linear model on the mean absolute moves over trailing 5- and 30-minute windows."""

    intercept: float
    short: float
    long: float

    def predict(self) -> Column:
        return self.intercept + self.short * F.col("short") + self.long * F.col("long")


def examples(bars: DataFrame) -> DataFrame:
    """Build the ``actual`` target and both features for bars with a prior bar within 5 minutes."""
    trailing_aggs = {
        "short": TrailingAggregate(F.avg("actual"), 5 * MINUTE, MINUTE),
        "long": TrailingAggregate(F.avg("actual"), 30 * MINUTE, MINUTE),
    }
    abs_moves = bars.select(*schemas.BAR_KEY, F.abs("pct_move").alias("actual"))
    return with_trailing_aggregates(abs_moves, trailing_aggs).filter(
        F.col("short").isNotNull()
    )


def fit(train_df: DataFrame) -> MoveForecast | None:
    """Fit ordinary least squares in one aggregation. Return None if there is no unique solution."""
    columns = ["short", "long", "actual"]
    count, means, covariances = train_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.array(*(F.covar_pop(a, b) for b in columns)) for a in columns[:2])),
    ).first()
    if count < len(columns):
        return None
    feature_cov = np.array(covariances)[:, :2]
    target_cov = np.array(covariances)[:, 2]
    variances = np.diag(feature_cov)
    if (
        variances.min() <= EPSILON**2
        or np.linalg.det(feature_cov) <= EPSILON * variances.prod()
    ):
        return None
    coefficients = np.linalg.solve(feature_cov, target_cov)
    return MoveForecast(
        float(means[2] - coefficients @ means[:2]), *coefficients.tolist()
    )


def forecast_last_day(bars: DataFrame) -> DataFrame:
    """Train on all UTC days except the last, and return a ``forecast`` for that day's examples."""
    examples_df, _ = materialize(examples(bars), "forecast-examples")
    start_ms = F.unix_millis("window_start")
    last_day_ms = examples_df.agg(floor_to(F.max(start_ms), DAY)).first()[0] or 0
    model = fit(examples_df.filter(start_ms < last_day_ms))
    forecast = model.predict() if model else F.lit(None).cast("double")
    test_df = examples_df.filter(start_ms >= last_day_ms)
    return test_df.select(*schemas.BAR_KEY, "actual", forecast.alias("forecast"))


def mean_absolute_error(forecasts: DataFrame) -> float | None:
    """Return the mean absolute error, or None if there are no forecasts."""
    return forecasts.agg(F.avg(F.abs(F.col("forecast") - F.col("actual")))).first()[0]
