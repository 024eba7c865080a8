"""Check that synthetic extreme values neither fail a job nor corrupt other rows."""

import pytest

from tests.builders import create_df, trade
from tests.compare import to_sorted_tuples
from tradestream import schemas
from tradestream.analytics.bars import build_bars_with_pct_move
from tradestream.analytics.basket import equal_weight_index
from tradestream.analytics.correlate import trade_news_pairs
from tradestream.analytics.news import stories
from tradestream.functions.clock import MIN_EPOCH_MS, MAX_EPOCH_MS, MINUTE

OUT_OF_RANGE_TIMESTAMPS = [-(2**63), 2**63 - 1]


def trades(spark, records):
    rows = [{"trade_id": trade_id, **record} for trade_id, record in enumerate(records)]
    return create_df(spark, schemas.TRADES, rows)


def news(spark, timestamps):
    rows = [
        {"news_id": news_id, "ticker": "A", "headline": "same", "published_at": ts}
        for news_id, ts in enumerate(timestamps)
    ]
    return create_df(spark, schemas.ARTICLES, rows)


@pytest.fixture
def trades_at_the_ends_of_time(spark):
    timestamps = [MIN_EPOCH_MS, MAX_EPOCH_MS, *OUT_OF_RANGE_TIMESTAMPS]
    return trades(spark, [trade(0, 1.0) | {"trade_timestamp": ts} for ts in timestamps])


def test_bars_exclude_only_out_of_range_timestamps(trades_at_the_ends_of_time):
    window_starts = to_sorted_tuples(
        build_bars_with_pct_move(trades_at_the_ends_of_time), "window_start"
    )
    assert window_starts == [
        (MIN_EPOCH_MS * 1000,),
        ((MAX_EPOCH_MS + 1 - MINUTE) * 1000,),
    ]


def test_trade_news_pairs_exclude_only_out_of_range_timestamps(
    spark, trades_at_the_ends_of_time
):
    articles = news(
        spark, [MIN_EPOCH_MS // 1000, MAX_EPOCH_MS // 1000, *OUT_OF_RANGE_TIMESTAMPS]
    )
    pairs = trade_news_pairs(trades_at_the_ends_of_time, articles)
    assert to_sorted_tuples(pairs, "trade_id", "news_id", "news_age_ms") == [
        (0, 0, 0),
        (1, 1, 999),
    ]


def test_articles_with_out_of_range_publish_times_are_not_clustered(spark):
    stories_df = stories(news(spark, [0, 86_399, -1, *OUT_OF_RANGE_TIMESTAMPS]))
    assert to_sorted_tuples(stories_df, "news_id", "story_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_equal_weight_index_recovers_from_extreme_prices(spark):
    prices = {"A": [3.0, 1e14, 3e300, 3.0, 3.3], "B": [7.0, 7.0, 7e30, 7e300, 7.0]}
    records = [
        trade(60 * i, p, ticker)
        for ticker in prices
        for i, p in enumerate(prices[ticker])
    ]
    index = equal_weight_index(build_bars_with_pct_move(trades(spark, records)))
    expected = [50 * (a / 3 + b / 7) for a, b in zip(*prices.values())]
    assert [row[-1] for row in to_sorted_tuples(index)] == pytest.approx(
        expected, rel=1e-12
    )
