"""Watchlist basket analytics: equal-weight index, pairwise correlations and betas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.trades import in_basket
from tradestream.functions.clock import DAY, floor_to
from tradestream.functions.numbers import correlation, has_variance
from tradestream.operators.correlation_matrix import correlation_matrix
from tradestream.operators.running import (
    EARLIEST,
    LATEST,
    SUM,
    with_lagged_aggregates,
    with_running_aggregates,
)


def equal_weight_index(bars: DataFrame) -> DataFrame:
    """Compute the index per window: 100 times the tickers' mean ratio of latest to first close.

    Each bar contributes the delta in its ticker's relative price, and the index is the running sum
    of those deltas. This avoids forward-filling tickers across windows with no trades.
    """
    start = F.unix_millis("window_start")
    aggregates = {"base": EARLIEST, "prior_close": LATEST}
    closes = bars.select(
        *schemas.BAR_KEY, "close", *(F.col("close").alias(name) for name in aggregates)
    )

    current, previous = (
        _running_sum_components(
            F.zeroifnull(F.col(price) / F.coalesce("base", "close"))
        )
        for price in ("close", "prior_close")
    )
    window_deltas = (
        with_lagged_aggregates(closes, ["ticker"], start, 1, aggregates, block=DAY)
        .groupBy(start.alias("start"))
        .agg(
            F.count_if(F.col("prior_close").isNull()).alias("members"),
            F.count("*").alias("traded"),
            *(
                F.sum(current[component] - previous[component]).alias(component)
                for component in current
            ),
        )
    )
    sums = dict.fromkeys(["members", *current], SUM)
    overflow_sum = F.when(F.col("huge_count") > 0, F.col("huge")).otherwise(0)
    return with_running_aggregates(
        window_deltas, [], "start", floor_to(F.col("start"), DAY), sums
    ).select(
        F.timestamp_millis("start").alias("window_start"),
        "members",
        "traded",
        (100 * (F.col("exact").cast("double") + overflow_sum) / F.col("members")).alias(
            "index_level"
        ),
    )


def _running_sum_components(value: Column) -> dict[str, Column]:
    """Split a value into components that can be subtracted from a running sum without drift.

    Decimals cancel exactly. Values too large for the decimal sum are summed and counted separately.
    """
    is_overflow = value >= 1e16
    return {
        "exact": F.when(is_overflow, 0).otherwise(value).cast("decimal(36, 14)"),
        "huge": F.when(is_overflow, value).otherwise(0),
        "huge_count": is_overflow.cast("int"),
    }


def pairwise_correlation(bars: DataFrame, basket: DataFrame) -> DataFrame:
    """Given the basket's bars, correlate each ticker pair over the windows where both traded."""
    moves = bars.select(
        F.col("ticker").alias("member"),
        F.unix_millis("window_start").alias("slot"),
        F.col("pct_move").alias("value"),
    )
    matrix = correlation_matrix(moves, basket.count(), floor_to(F.col("slot"), DAY))
    return matrix.toDF("ticker_a", "ticker_b", "shared_bars", "correlation")


def betas(bars: DataFrame, basket: DataFrame) -> DataFrame:
    """Regress each ticker's moves on the mean move of the basket in the same window."""
    ticker_move = F.col("pct_move")
    market_move = F.col("market_move")
    market_moves = (
        in_basket(bars, basket)
        .groupBy("window_start")
        .agg(F.avg(ticker_move).alias("market_move"))
    )
    beta = F.when(
        has_variance(market_move),
        F.covar_samp(ticker_move, market_move) / F.var_samp(market_move),
    )
    return (
        bars.join(market_moves, "window_start")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            beta.alias("beta"),
            (F.avg(ticker_move) - beta * F.avg(market_move)).alias("alpha"),
            (correlation(ticker_move, market_move) ** 2).alias("r_squared"),
        )
    )
