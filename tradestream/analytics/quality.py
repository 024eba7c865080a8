"""Data quality checks for the feeds: late events, gaps, duplicates and bad prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.analytics.trades import has_ticker_and_time, filter_valid_trades
from tradestream.functions.clock import DAY, MINUTE, SECOND, floor_to
from tradestream.functions.numbers import exceeds_threshold, is_valid_price, pct_change
from tradestream.operators.combine import lookup_join
from tradestream.operators.quantiles import weighted_quantiles
from tradestream.operators.running import (
    MAX,
    SUM,
    as_of_join,
    with_running_aggregates_by_id,
)
from tradestream.storage import materialize

ALLOWANCES_S = (0, 30, 120, 300, 1200, 3600)

_CONTENT = ("ticker", "price", "volume", "trade_timestamp")


def lateness(
    df: DataFrame,
    id_column: str,
    millis: Column,
    allowances_s: Sequence[int] = ALLOWANCES_S,
) -> DataFrame:
    """Count late rows and affected ticker-minutes for each allowed lateness threshold.

    A row's lag is the maximum event time seen so far, in id order, minus its own event time.
    """
    events = df.select(
        id_column, "ticker", millis.alias("at"), millis.alias("frontier")
    )
    lag = F.col("frontier") - F.col("at")
    minute_counts = (
        with_running_aggregates_by_id(events, id_column, {"frontier": MAX})
        .groupBy("ticker", floor_to(F.col("at"), MINUTE))
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(lag > limit * SECOND).alias(f"late_{limit}")
                for limit in allowances_s
            ),
        )
    )
    totals = [
        F.struct(
            F.lit(limit).alias("allowance_s"),
            F.sum("rows").alias("total_rows"),
            F.sum(f"late_{limit}").alias("late_rows"),
            F.count_if(F.col(f"late_{limit}") > 0).alias("minutes_touched"),
        )
        for limit in allowances_s
    ]
    return (
        minute_counts.agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
        .fillna(0)
    )


def feed_gaps(trades: DataFrame, threshold_ms: int = 5 * MINUTE) -> DataFrame:
    """Find each ticker's gaps within a UTC day and count the other trades during each gap."""
    valid_trades = filter_valid_trades(trades)
    millis = F.col("trade_timestamp")
    # Gaps over the threshold span buckets, so only each bucket's first and last trade matter.
    buckets = valid_trades.groupBy(
        "ticker", floor_to(millis, DAY).alias("day"), floor_to(millis, threshold_ms)
    ).agg(F.min(millis).alias("end"), F.max(millis).alias("last"))
    gaps = buckets.select(
        "ticker",
        F.lag("last")
        .over(Window.partitionBy("ticker", "day").orderBy("end"))
        .alias("start"),
        "end",
    ).filter(F.col("end") - F.col("start") > threshold_ms)

    trade_counts = valid_trades.groupBy(millis.alias("at")).agg(
        F.count("*").alias("trades")
    )
    gap_bounds = gaps.withColumn("at", F.explode(F.array("start", F.col("end") - 1)))
    return (
        as_of_join(
            gap_bounds, trade_counts, [], "at", {"trades": SUM}, block=10 * MINUTE
        )
        .groupBy(
            "ticker",
            F.timestamp_millis("start").alias("gap_start"),
            F.timestamp_millis("end").alias("gap_end"),
            (F.col("end") - F.col("start")).alias("gap_ms"),
        )
        .agg((F.max("trades") - F.min("trades")).alias("other_trades"))
    )


def duplicate_trades(trades: DataFrame) -> DataFrame:
    """Find trades delivered more than once and the extra volume their duplicates add."""
    return (
        filter_valid_trades(trades)
        .groupBy(*_CONTENT)
        .agg(
            F.min("trade_id").alias("first_trade_id"),
            F.count("*").alias("copies"),
            F.try_subtract(F.max("received_at"), F.min("received_at")).alias(
                "spread_ms"
            ),
        )
        .filter(F.col("copies") > 1)
        .withColumn("extra_volume", F.try_multiply("volume", F.col("copies") - 1))
        .select("first_trade_id", *_CONTENT, "copies", "extra_volume", "spread_ms")
    )


def bad_prints(
    trades: DataFrame,
    width: int = 5 * MINUTE,
    threshold_pct: float = 3.0,
    min_prices: int = 5,
) -> DataFrame:
    """Find trades whose price is invalid or too far from the median for their ticker and window."""
    keys = ["window", "ticker"]
    price = F.col("price")
    median = F.col("median_price")
    windowed = filter_valid_trades(trades).withColumn(
        "window", floor_to(F.col("trade_timestamp"), width)
    )
    medians = weighted_quantiles(
        windowed.filter(is_valid_price(price)), keys, "price", {"median_price": 0.5}
    ).filter(F.col("total_weight") >= min_prices)
    reason = F.when(~is_valid_price(price), "unusable").when(
        exceeds_threshold(pct_change(median, price), threshold_pct), "outlier"
    )
    return (
        lookup_join(windowed, medians, keys, "left")
        .select("trade_id", "ticker", price, median, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_rejected_trades(trades: DataFrame) -> DataFrame:
    """Return the ``trade_id`` and ``reason`` of each trade rejected during cleaning.

    Checks run in order: missing ticker or invalid time ('unplaced'), duplicates ('repeated'), then
    `bad_prints` on the remaining trades. Both intermediate results are materialized because they
    are small relative to the input and are read several times.
    """
    first_ids = duplicate_trades(trades).select(*_CONTENT, "first_trade_id")
    is_duplicate = F.col("trade_id") > F.col("first_trade_id")
    reason = (
        F.when(~has_ticker_and_time(), "unplaced")
        .when(is_duplicate, "repeated")
        .alias("reason")
    )
    rejected = (
        lookup_join(trades, first_ids, _CONTENT, "left")
        .select("trade_id", reason)
        .dropna()
    )
    rejected, _ = materialize(rejected, "surplus-trades")
    bad_prices = bad_prints(trades.join(rejected, "trade_id", "left_anti")).select(
        "trade_id", "reason"
    )
    return rejected.unionByName(materialize(bad_prices, "bad-prints")[0])
