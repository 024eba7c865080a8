"""Quantiles, distinct counts and top-k keys for large groups, computed in bounded memory."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.analytics.trades import filter_priced_trades
from tradestream.functions.clock import (
    HOUR,
    SECOND,
    millis_to_date,
    is_valid_epoch,
    window_start,
)
from tradestream.functions.text import has_text
from tradestream.operators.quantiles import weighted_quantiles

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The count error is at most 3.5 / TRACKED_KEYS of the total count.
TRACKED_KEYS = 2000


def latency_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of trade latency per arrival hour."""
    received_at = F.col("received_at")
    traded_at = F.col("trade_timestamp")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        received_at - traded_at, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        trades.filter(is_valid_epoch(received_at) & is_valid_epoch(traded_at))
        .groupBy(window_start(received_at, HOUR).alias("window_start"))
        .agg(
            F.count("*").alias("trade_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(received_at - traded_at).alias("max_ms"),
        )
    )


def daily_url_sketches(news: DataFrame) -> DataFrame:
    """Build a record count and mergeable HLL URL sketch per UTC day, by ticker and by source."""
    dimensions = F.create_map(F.lit("ticker"), "ticker", F.lit("source"), "source")
    return (
        news.filter(
            is_valid_epoch(F.col("published_at"), SECOND) & has_text(F.col("url"))
        )
        .select(
            F.explode(dimensions).alias("dimension", "member"),
            millis_to_date(F.col("published_at") * SECOND).alias("day"),
            "url",
        )
        .filter(F.col("member").isNotNull())
        .groupBy("dimension", "member", "day")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("url", DISTINCT_PRECISION).alias("urls"),
        )
    )


def distinct_urls_per_day(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct URL count for each row of `daily_url_sketches`."""
    estimate = F.hll_sketch_estimate("urls").alias("distinct_urls")
    return sketches.select("dimension", "member", "day", "records", estimate)


def distinct_urls_between(
    sketches: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Estimate distinct URL counts over an inclusive date range, defaulting to all days.

    A URL seen on several days is counted once.
    """
    if start_date:
        sketches = sketches.filter(F.col("day") >= start_date)
    if end_date:
        sketches = sketches.filter(F.col("day") <= end_date)
    return sketches.groupBy("dimension", "member").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("distinct_urls"),
    )


def heavy_keys(messages: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find hot keys estimated to hold at least ``min_share`` of a topic partition's messages."""
    # At most 1 / min_share keys can reach the threshold.
    candidates = F.expr(f"approx_top_k(msg_key, {int(2 / min_share)}, {TRACKED_KEYS})")
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("topic_partition")
        .agg(F.count("*").alias("partition_messages"), candidates.alias("candidates"))
        .select(
            "topic_partition",
            F.inline("candidates").alias("msg_key", "estimated_messages"),
            "partition_messages",
        )
        .filter(F.col("estimated_messages") >= min_share * F.col("partition_messages"))
    )


def volume_price_bands(trades: DataFrame) -> DataFrame:
    """Compute the volume-weighted 15th, 50th and 85th price percentiles per ticker and day."""
    trades_with_volume = (
        filter_priced_trades(trades)
        .filter(F.col("volume").isNotNull())
        .withColumn("trade_day", millis_to_date(F.col("trade_timestamp")))
    )
    return weighted_quantiles(
        trades_with_volume,
        ["ticker", "trade_day"],
        "price",
        {"band_low": 0.15, "band_mid": 0.5, "band_high": 0.85},
        weight=F.col("volume"),
        band=F.floor(F.log("price") * 1000),
    ).withColumnRenamed("total_weight", "total_volume")
