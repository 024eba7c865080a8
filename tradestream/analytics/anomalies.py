"""Detect minute bars that deviate from their ticker's recent baseline.

Input bars must have a ``pct_move`` column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.news import with_recent_news
from tradestream.functions.clock import MINUTE, add_millis
from tradestream.functions.messages import format_anomaly_headline
from tradestream.functions.numbers import exceeds_threshold, z_score
from tradestream.operators.trailing import TrailingAggregate, with_trailing_aggregates

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
MAHALANOBIS_LIMIT = 16.27


@dataclass(frozen=True)
class AnomalyRule:
    """Flags moves more than ``threshold`` sample standard deviations from the baseline mean.

    The baseline consists of the ticker's bars that started more than ``exclude`` and at most
    ``lookback`` before the evaluation time.
    """

    lookback: int = 35 * MINUTE
    exclude: int = MINUTE
    threshold: float = 2.0

    def in_baseline(self, age: Column) -> Column:
        return (age > self.exclude) & (age <= self.lookback)

    def over_baseline(self, aggregate: Column) -> TrailingAggregate:
        return TrailingAggregate(aggregate, self.lookback, self.exclude + 1)

    def is_anomaly(self) -> Column:
        """Return whether a row's ``z_score`` exceeds the threshold. The result is never null."""
        return F.coalesce(
            exceeds_threshold(F.col("z_score"), self.threshold), F.lit(False)
        )


def baseline_aggregates(move: Column) -> dict[str, Column]:
    """Return aggregate expressions for the baseline mean and sample standard deviation."""
    return {"avg_move": F.avg(move), "stddev_move": F.stddev_samp(move)}


def with_z_score(df: DataFrame) -> DataFrame:
    """Add the ``z_score`` of ``pct_move``, using the row's `baseline_aggregates` columns."""
    score = z_score(F.col("pct_move"), F.col("avg_move"), F.col("stddev_move"))
    return df.withColumn("z_score", score)


def to_alerts(anomalies: DataFrame, event_time: Column) -> DataFrame:
    """Add the alert table's columns to scored bars."""
    return anomalies.withColumns(
        {
            "price": F.col("close"),
            "headline": format_anomaly_headline(),
            "event_time": event_time,
            "alert_type": F.lit(schemas.ANOMALY_ALERT),
        }
    )


def score_latest(
    bars: DataFrame,
    as_of: int,
    rule: AnomalyRule = AnomalyRule(),
    exclude_self: bool = False,
) -> DataFrame:
    """Score each ticker's latest bar as of a time in epoch milliseconds.

    Tickers with no bar in the lookback window are omitted. A latest bar older than
    ``rule.exclude`` is included in its own baseline unless ``exclude_self`` is set.
    """
    start = F.col("window_start")
    as_of_time = F.timestamp_millis(F.lit(as_of))
    recent_bars = bars.filter(
        start.between(add_millis(as_of_time, -rule.lookback), as_of_time)
    )
    in_baseline = rule.in_baseline(as_of - F.unix_millis(start))
    if exclude_self:
        recent_bars = with_trailing_aggregates(
            recent_bars, {"_later": TrailingAggregate(F.count("*"), -1, -rule.lookback)}
        )
        in_baseline &= F.col("_later") > 0
    statistics = baseline_aggregates(F.when(in_baseline, F.col("pct_move")))
    return with_z_score(
        recent_bars.groupBy("ticker").agg(
            F.max(start).alias("window_start"),
            F.max_by("close", start).alias("close"),
            F.max_by("pct_move", start).alias("pct_move"),
            *(aggregate.alias(name) for name, aggregate in statistics.items()),
        )
    )


def score_history(bars: DataFrame, rule: AnomalyRule = AnomalyRule()) -> DataFrame:
    """Score every bar against the baseline as of its start time, avoiding lookahead bias."""
    move = F.col("pct_move")
    statistics = {"baseline_bars": F.count(move), **baseline_aggregates(move)}
    baselines = with_trailing_aggregates(
        bars.select(*schemas.BAR_KEY, "close", "pct_move"),
        {name: rule.over_baseline(aggregate) for name, aggregate in statistics.items()},
    )
    return with_z_score(baselines).withColumn("is_anomaly", rule.is_anomaly())


def replay_checks(bars: DataFrame, rule: AnomalyRule = AnomalyRule()) -> DataFrame:
    """Return the bars `score_latest` would flag if run every minute, using a single query."""
    start = F.col("window_start")
    # A bar is checked until the ticker's next bar starts, the lookback expires or the data ends.
    last_check = F.least(
        add_millis(F.col("_next_start"), -MINUTE),
        add_millis(start, rule.lookback),
        bars.agg(F.max(start)).scalar(),
    )
    check_times = F.sequence(
        F.unix_millis(start), F.unix_millis("_last_check"), F.lit(MINUTE)
    )
    checks = (
        with_trailing_aggregates(
            bars, {"_next_start": TrailingAggregate(F.min(start), -1, -rule.lookback)}
        )
        .withColumn("_last_check", last_check)
        .select(
            *schemas.BAR_KEY,
            "close",
            "pct_move",
            F.explode(check_times).alias("checked_at"),
        )
        .withColumn("checked_at", F.timestamp_millis("checked_at"))
    )
    # Use only the check at each bar's start time, so baselines count the bar once.
    statistics = baseline_aggregates(
        F.when(F.col("checked_at") == start, F.col("pct_move"))
    )
    baselines = {
        name: rule.over_baseline(aggregate) for name, aggregate in statistics.items()
    }
    return (
        with_z_score(with_trailing_aggregates(checks, baselines, at="checked_at"))
        .filter(rule.is_anomaly())
        .groupBy(*schemas.BAR_KEY)
        .agg(
            F.max("close").alias("close"),
            F.max("pct_move").alias("pct_move"),
            F.min("checked_at").alias("first_flagged_at"),
            F.min_by("z_score", "checked_at").alias("z_score"),
            F.count("*").alias("times_flagged"),
        )
    )


def backtest(
    bars: DataFrame,
    news: DataFrame,
    lookback_minutes: Sequence[int] = (15, 35, 60),
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 4.0),
) -> DataFrame:
    """Count flagged bars, and how many follow news, for each lookback and threshold pair."""
    baselines = {
        f"{name}_{minutes}": AnomalyRule(minutes * MINUTE).over_baseline(aggregate)
        for minutes in lookback_minutes
        for name, aggregate in baseline_aggregates(F.col("pct_move")).items()
    }
    scored = with_trailing_aggregates(
        with_recent_news(bars.select(*schemas.BAR_KEY, "pct_move"), news), baselines
    )

    # Aggregate all parameter combinations as columns in one pass, then unpivot them into rows.
    ticker_aggregates, result_structs = [], []
    for index, (minutes, threshold) in enumerate(product(lookback_minutes, thresholds)):
        score = z_score(
            *map(F.col, ("pct_move", f"avg_move_{minutes}", f"stddev_move_{minutes}"))
        )
        is_flagged = exceeds_threshold(score, threshold)
        ticker_aggregates += [
            F.count(score).alias(f"scored_{index}"),
            F.count_if(is_flagged).alias(f"flagged_{index}"),
            F.count_if(is_flagged & (F.col("news_count") > 0)).alias(
                f"after_news_{index}"
            ),
        ]
        result_structs.append(
            F.struct(
                F.lit(minutes).alias("lookback_minutes"),
                F.lit(float(threshold)).alias("threshold"),
                F.sum(f"scored_{index}").alias("scored_bars"),
                F.sum(f"flagged_{index}").alias("flagged_bars"),
                F.count_if(F.col(f"flagged_{index}") > 0).alias("flagged_tickers"),
                F.sum(f"after_news_{index}").alias("flagged_after_news"),
            )
        )
    totals = (
        scored.groupBy("ticker")
        .agg(*ticker_aggregates)
        .agg(F.array(*result_structs).alias("settings"))
    )
    return totals.select(F.inline("settings")).fillna(0)


def attribute_to_news(
    bars: DataFrame, articles: DataFrame, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Return anomalous bars with a ``cause``: 'news' after a recent article, else 'unknown'."""
    anomalies = score_history(bars, rule).filter("is_anomaly")
    anomalies = anomalies.select(*schemas.BAR_KEY, "pct_move", "z_score")
    cause = F.when(F.col("news_count") > 0, "news").otherwise("unknown")
    return with_recent_news(anomalies, articles).withColumn("cause", cause)


def multivariate_scores(
    bars: DataFrame,
    min_bars: int = 30,
    ridge: float = 1e-6,
    threshold: float = MAHALANOBIS_LIMIT,
) -> DataFrame:
    """Score bars by squared Mahalanobis distance from the ticker's mean move, range and volume."""
    features = {
        "move": F.col("pct_move"),
        "range": (F.col("high") - F.col("low")) / F.col("open") * 100,
        "size": F.log1p("total_volume"),
    }
    feature_names = list(features)
    bar_features = bars.select(
        *schemas.BAR_KEY, *(value.alias(name) for name, value in features.items())
    )
    ticker_stats = bar_features.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        *(F.avg(name).alias(f"mean_{name}") for name in feature_names),
        *(
            (F.covar_samp(a, b) + (ridge if a == b else 0)).alias(f"cov_{a}_{b}")
            for a, b in combinations_with_replacement(feature_names, 2)
        ),
    )
    centered = bar_features.join(
        ticker_stats.filter(F.col("bars") >= min_bars), "ticker"
    ).withColumns({name: F.col(name) - F.col(f"mean_{name}") for name in feature_names})
    # Gaussian elimination: regressing each pivot feature out of the remaining ones leaves
    # uncorrelated residuals, whose squared z-scores sum to the squared distance.
    for index, pivot in enumerate(feature_names[:-1]):
        remaining = feature_names[index + 1 :]
        slope = {
            a: F.col(f"cov_{pivot}_{a}") / F.col(f"cov_{pivot}_{pivot}")
            for a in remaining
        }
        residuals = {a: F.col(a) - slope[a] * F.col(pivot) for a in remaining}
        covariances = {
            f"cov_{a}_{b}": F.col(f"cov_{a}_{b}") - slope[a] * F.col(f"cov_{pivot}_{b}")
            for a, b in combinations_with_replacement(remaining, 2)
        }
        centered = centered.withColumns(residuals | covariances)
    distance_sq = sum(
        F.try_divide(F.col(name) ** 2, f"cov_{name}_{name}") for name in feature_names
    )
    return centered.select(
        *schemas.BAR_KEY, distance_sq.alias("distance_sq")
    ).withColumn(
        "is_anomaly", F.coalesce(F.col("distance_sq") > threshold, F.lit(False))
    )
