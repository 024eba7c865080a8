"""Realized and EWMA volatility, intraday profiles and long-term baselines."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.trades import filter_priced_trades
from tradestream.functions import clock
from tradestream.functions.arrays import array_scan
from tradestream.functions.clock import DAY, MINUTE, floor_to
from tradestream.functions.numbers import EPSILON
from tradestream.operators.clipping import sigma_clip
from tradestream.operators.combine import lookup_join
from tradestream.operators.trailing import TrailingAggregate, with_trailing_aggregates
from tradestream.schemas import DOUBLE, LONG, TEXT

_PRICE_RUN_SCHEMA = schemas.record(
    ticker=TEXT,
    trade_timestamp=LONG,
    trade_id=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    trade_count=LONG,
    total_volume=LONG,
    turnover=DOUBLE,
    squared_returns=DOUBLE,
    drawdown=DOUBLE,
)


def price_runs(trades: DataFrame) -> DataFrame:
    """Summarise priced trades as runs: consecutive trades of one ticker within one minute.

    Each run has OHLCV values and two order-dependent metrics, both based on percentages: the sum
    of ``squared_returns`` and the maximum ``drawdown``. Runs are ordered by their first trade's
    ``(trade_timestamp, trade_id)``. Run boundaries are arbitrary, which lets range partitioning
    avoid skew even if most trades share one ticker and millisecond.
    """
    sort_keys = ["ticker", "trade_timestamp", "trade_id"]
    return (
        filter_priced_trades(trades)
        .select(*sort_keys, "price", F.coalesce("volume", F.lit(0)).alias("volume"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_summarise_runs, _PRICE_RUN_SCHEMA)
    )


def _summarise_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ticker = batch["ticker"].dictionary_encode().indices.to_numpy()
        minute = batch["trade_timestamp"].to_numpy() // MINUTE
        price = batch["price"].to_numpy()
        volume = batch["volume"].to_numpy()

        is_run_start = np.r_[True, (np.diff(ticker) != 0) | (np.diff(minute) != 0)]
        starts = np.flatnonzero(is_run_start)
        ends = np.r_[starts[1:], len(price)]
        returns = np.where(is_run_start, 0, 100 * np.log(price / np.roll(price, 1)))
        peak = pd.Series(price).groupby(is_run_start.cumsum()).cummax().to_numpy()
        yield pa.record_batch(
            {
                "ticker": batch["ticker"].take(starts),
                "trade_timestamp": batch["trade_timestamp"].take(starts),
                "trade_id": batch["trade_id"].take(starts),
                "open": price[starts],
                "high": np.maximum.reduceat(price, starts),
                "low": np.minimum.reduceat(price, starts),
                "close": price[ends - 1],
                "trade_count": ends - starts,
                "total_volume": np.add.reduceat(volume, starts),
                "turnover": np.add.reduceat(price * volume, starts),
                "squared_returns": np.add.reduceat(returns**2, starts),
                "drawdown": np.maximum.reduceat((peak - price) / peak * 100, starts),
            }
        )


def daily_runs_window() -> Window:
    """Return a window over `price_runs` by ticker and UTC day (about one row per minute)."""
    day = floor_to(F.col("trade_timestamp"), DAY)
    return Window.partitionBy("ticker", day).orderBy("trade_timestamp", "trade_id")


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute the square root of summed squared trade-to-trade log returns per ticker and minute.

    ``volatility_30min`` covers the current minute and the previous 29. Returns never span UTC days.
    """
    entry_return = 100 * F.log(F.col("open") / F.lag("close").over(daily_runs_window()))
    minute = clock.window_start(F.col("trade_timestamp"), MINUTE)
    minute_stats = (
        price_runs(trades)
        .withColumn("entry_return", entry_return)
        .groupBy("ticker", minute.alias("window_start"))
        .agg(
            (F.sum(F.col("trade_count") - 1) + F.count("entry_return")).alias(
                "return_count"
            ),
            F.sum(F.col("squared_returns") + F.zeroifnull("entry_return") ** 2).alias(
                "squares"
            ),
        )
    )
    return with_trailing_aggregates(
        minute_stats,
        {"squares_30min": TrailingAggregate(F.sum("squares"), 29 * MINUTE)},
    ).select(
        *schemas.BAR_KEY,
        "return_count",
        F.sqrt("squares").alias("volatility"),
        F.sqrt("squares_30min").alias("volatility_30min"),
    )


def ewma_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the exponentially weighted volatility of each ticker's minute moves.

    ``shock`` is each move divided by the previous bar's volatility. The recurrence is linear, so a
    day's final variance is ``fade * inherited + own``: its decayed initial variance plus its own
    contribution. Days are computed independently, and only the two coefficients per day are
    combined in a prefix scan.
    """
    if not 0.7 <= decay < 1:
        raise ValueError(
            "decay must be at least 0.7, or a day's weights overflow, and below 1"
        )
    squared_move = F.col("pct_move") ** 2
    cum_decay = F.col("fade")
    day_window = Window.partitionBy("ticker", "day").orderBy("window_start")
    bar_coeffs = (
        bars.select(*schemas.BAR_KEY, "pct_move")
        .withColumn("day", floor_to(F.unix_millis("window_start"), DAY))
        .withColumn("fade", F.pow(decay, F.row_number().over(day_window)))
        .withColumn(
            "own",
            cum_decay * F.sum((1 - decay) * squared_move / cum_decay).over(day_window),
        )
        .withColumn("own_before", F.lag("own", default=0.0).over(day_window))
    )
    daily_coeffs = bar_coeffs.groupBy("ticker", "day").agg(
        F.min("fade").alias("fade"),
        F.max_by("own", "window_start").alias("own"),
        F.min_by(squared_move, "window_start").alias("first_square"),
        F.min("window_start").alias("opened"),
    )

    def combine_coeffs(earlier: Column, later: Column) -> Column:
        offset = later["fade"] * earlier["own"] + later["own"]
        return later.withField("fade", later["fade"] * earlier["fade"]).withField(
            "own", offset
        )

    def get_initial_state(day: Column, index: Column) -> Column:
        first = F.col("chain")[0]
        previous = F.get("chain", index - 1)
        seed = first["first_square"]
        variance = F.coalesce(previous["fade"] * seed + previous["own"], seed).alias(
            "inherited"
        )
        return F.struct(
            day["day"].alias("day"), variance, first["opened"].alias("debut")
        )

    history = F.sort_array(
        F.collect_list(F.struct("day", "fade", "own", "first_square", "opened"))
    )
    ticker_coeffs = daily_coeffs.groupBy("ticker").agg(history.alias("chain"))
    ticker_coeffs = ticker_coeffs.withColumn(
        "chain", array_scan(F.col("chain"), combine_coeffs)
    )
    initial_states = ticker_coeffs.select(
        "ticker", F.inline(F.transform("chain", get_initial_state))
    )
    prev_volatility = F.sqrt(
        cum_decay / decay * F.col("inherited") + F.col("own_before")
    )
    has_baseline = (F.col("window_start") > F.col("debut")) & (
        prev_volatility > EPSILON
    )
    return lookup_join(bar_coeffs, initial_states, ["ticker", "day"]).select(
        *schemas.BAR_KEY,
        "pct_move",
        F.sqrt(cum_decay * F.col("inherited") + F.col("own")).alias("volatility"),
        F.when(has_baseline, F.col("pct_move") / prev_volatility).alias("shock"),
    )


def intraday_profile(bars: DataFrame, zone: str = clock.EXCHANGE_ZONE) -> DataFrame:
    """Compute each ticker's mean move, standard deviation and volume share by local half hour."""
    local_millis = clock.to_local_millis(F.unix_millis("window_start"), zone)
    half_hour = (
        (clock.time_of_day(local_millis) / (30 * MINUTE)).cast("int").alias("half_hour")
    )
    ticker_volume = F.sum(F.col("total_volume").cast("double")).over(
        Window.partitionBy("ticker")
    )
    return (
        bars.groupBy("ticker", half_hour)
        .agg(
            F.count("*").alias("bars"),
            F.avg("pct_move").alias("avg_move"),
            F.stddev_samp("pct_move").alias("stddev_move"),
            F.sum("total_volume").alias("total_volume"),
        )
        .withColumn("volume_share", F.try_divide("total_volume", ticker_volume))
    )


def clipped_baseline(bars: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each ticker's mean move and standard deviation after sigma clipping converges."""
    return sigma_clip(bars, "ticker", "pct_move", sigmas).toDF(
        "ticker", "bars", "kept_bars", "avg_move", "stddev_move", "rounds"
    )
