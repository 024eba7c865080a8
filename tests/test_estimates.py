"""Check that approximate plans stay within their error bounds relative to exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import to_pandas, to_sorted_tuples, view
from tradestream.analytics import sketches
from tradestream.functions.clock import HOUR
from tradestream.plans import news, trades


def assert_is_quantile(estimate, quantile, tolerance, values, weights=None):
    weights = np.ones(len(values)) if weights is None else weights
    assert weights[values < estimate].sum() <= (quantile + tolerance) * weights.sum()
    assert weights[values <= estimate].sum() >= (quantile - tolerance) * weights.sum()


def test_latency_quantiles(spark, data_dir):
    trades_pdf = view("trades", data_dir).dropna(
        subset=["received_at", "trade_timestamp"]
    )
    hour = trades_pdf.received_at // HOUR * HOUR * 1000
    latencies_by_hour = (trades_pdf.received_at - trades_pdf.trade_timestamp).groupby(
        hour
    )
    result = to_pandas(trades.approx_latency_quantiles(spark, data_dir))
    assert sorted(result.window_start) == list(latencies_by_hour.groups)
    for row in result.itertuples():
        latencies = latencies_by_hour.get_group(row.window_start).to_numpy()
        assert (row.trade_count, row.max_ms) == (len(latencies), latencies.max())
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert estimate in latencies
            assert_is_quantile(estimate, quantile, 0.001, latencies)


def test_volume_price_bands(spark, data_dir):
    trades_pdf = view("priced", data_dir).query("volume > 0")
    ticker_days = trades_pdf.groupby(
        ["ticker", pd.to_datetime(trades_pdf.ms, unit="ms").dt.date.map(str)]
    )
    result = to_pandas(trades.approx_volume_price_bands(spark, data_dir))
    assert len(result) == ticker_days.ngroups
    for row in result.itertuples():
        day = ticker_days.get_group((row.ticker, str(row.trade_day)))
        assert row.total_volume == day.volume.sum()
        assert (
            day.price.min()
            <= row.band_low
            <= row.band_mid
            <= row.band_high
            <= day.price.max()
        )
        for estimate, quantile in (
            (row.band_low, 0.15),
            (row.band_mid, 0.5),
            (row.band_high, 0.85),
        ):
            assert_is_quantile(estimate, quantile, 1e-9, day.price, day.volume)


def test_distinct_articles(spark, data_dir):
    records = view("news_articles", data_dir).dropna(subset=["published_at", "url"])
    day = pd.to_datetime(records.published_at, unit="s").dt.strftime("%Y-%m-%d")
    unpivoted = pd.concat(
        [records.assign(period_name=day), records.assign(period_name="all")]
    ).melt(["period_name", "url"], ["ticker", "source"], "dimension", "member")
    keys = ["dimension", "member", "period_name"]
    exact = unpivoted.query("url != ''").groupby(keys).url.agg(["size", "nunique"])
    result = (
        to_pandas(news.approx_distinct_articles(spark, data_dir))
        .set_index(keys)
        .sort_index()
    )
    assert result.records.to_dict() == exact["size"].to_dict()
    assert list(result.distinct_urls) == pytest.approx(
        list(exact["nunique"]), rel=0.05, abs=2
    )


def test_daily_sketches_merge_over_date_range(spark):
    # Three days of 40,000 URLs each, with a 50% overlap between consecutive days.
    records = spark.range(120_000).selectExpr(
        "'A' AS ticker",
        "string(NULL) AS source",
        "id div 40000 * 86400 AS published_at",
        "string(id - id div 40000 * 20000) AS url",
    )
    second_day = pd.Timestamp("1970-01-02").date()
    merged_df = sketches.distinct_urls_between(
        sketches.daily_url_sketches(records), second_day
    )
    expected = (80_000, pytest.approx(60_000, rel=0.03))
    assert to_sorted_tuples(merged_df, "records", "distinct_urls") == [expected]


def assert_finds_heavy_keys(result, messages):
    counts = messages.groupby(["topic_partition", "msg_key"]).size()
    totals = counts.groupby("topic_partition").transform("sum")
    heavy_hitters = to_pandas(result).set_index(["topic_partition", "msg_key"])
    assert set(counts[counts >= 0.02 * totals].index) <= set(heavy_hitters.index)
    for key, row in heavy_hitters.iterrows():
        assert row.partition_messages == totals[key]
        assert counts[key] >= 0.01 * totals[key]
        assert abs(row.estimated_messages - counts[key]) <= 0.005 * totals[key]


def test_heavy_tickers(spark, data_dir):
    result = trades.approx_heavy_tickers(spark, data_dir)
    assert_finds_heavy_keys(result, view("trade_messages", data_dir))


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, "HOT").when(id_col % 48 == 1, "WARM")
    messages = spark.range(60_000).select(
        F.lit(0).alias("topic_partition"),
        key.otherwise(id_col.cast("string")).alias("msg_key"),
    )
    assert_finds_heavy_keys(sketches.heavy_keys(messages), to_pandas(messages))
