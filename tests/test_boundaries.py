"""Boundary tests for plans, using small synthetic inputs and hand-computed expected results.

Times are offsets in seconds from 14:00 UTC on a Friday, which is 09:00 in New York.
"""

import json
import math
from datetime import date

import pytest

from tests.awkward_data import write_tables
from tests.builders import alert, article, bar, micros, trade
from tests.compare import to_sorted_tuples
from tradestream.plans import all_plans

MIDNIGHT, DAY = 10 * 3600, 24 * 3600
# Percentage moves keyed by minute, with a mean of 0 and a sample standard deviation of 1.
BASELINE_MOVES = {0: 1, 1: -1, 2: 0}


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given tables. Trades and articles get sequential IDs starting at 1."""

    def run_plan(plan_name, columns, **tables):
        for name, id_col in ("trades", "trade_id"), ("news_articles", "news_id"):
            tables[name] = [
                {id_col: n, **row} for n, row in enumerate(tables.get(name, []), 1)
            ]
        rows = to_sorted_tuples(
            all_plans()[plan_name](spark, write_tables(tmp_path, tables)),
            *columns.split(),
        )
        return [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_plan


def make_trades_from_moves(moves_by_minute, ticker="A"):
    """Build trades that open each minute at 100 and close it after the given percentage move."""
    return [
        trade(60 * minute + second, price, ticker)
        for minute, move in moves_by_minute.items()
        for second, price in ((0, 100.0), (59.999, 100.0 + move))
    ]


def news(*seconds, ticker="A"):
    return [article(second, "text", ticker, f"{ticker}/{second}") for second in seconds]


def test_zscore_baseline_uses_bars_from_2_to_35_minutes_earlier(run):
    trades = make_trades_from_moves({0: 50, 1: 1, 20: -1, 34: 0, 35: 50, 36: 2})
    trades += make_trades_from_moves(
        {**BASELINE_MOVES, 4: 2.001}, "B"
    ) + make_trades_from_moves({0: 1, 1: 1, 3: 9}, "C")
    rows = run(
        "zscore_history",
        "ticker window_start baseline_bars z_score is_anomaly",
        trades=trades,
    )
    assert ("A", micros(36 * 60), 3, 2.0, False) in rows
    assert ("B", micros(4 * 60), 3, 2.001, True) in rows
    assert ("C", micros(3 * 60), 2, None, False) in rows


def test_anomaly_replay_flags_bar_until_it_enters_baseline_window(run):
    def make_bars(moves_by_minute, ticker):
        return [
            bar(60 * minute, 100.0 + move, ticker)
            for minute, move in moves_by_minute.items()
        ]

    bars = make_bars({**BASELINE_MOVES, 10: 5}, "A") + make_bars(
        {**BASELINE_MOVES, 10: 2}, "B"
    )
    bars += make_bars({0: 1, 1: -1, 35: 9}, "C") + make_bars({0: 1, 1: -1, 36: 9}, "D")
    rows = run(
        "anomaly_check_replay",
        "ticker first_flagged_at z_score times_flagged",
        stored_bars=bars,
    )
    assert rows == [
        ("A", micros(600), 5.0, 2),
        ("C", micros(2100), 9 / math.sqrt(2), 1),
    ]


def test_backtest_counts_anomalies_per_lookback_and_threshold(run):
    trades = []
    for ticker, minute, z_score in (
        ("A", 15, 2.5),
        ("B", 35, 3),
        ("C", 60, 4),
        ("D", 61, 9),
    ):
        trades += make_trades_from_moves(
            {0: 1, 1: -1, minute: z_score * math.sqrt(2)}, ticker
        )
    rows = run("anomaly_threshold_backtest", "*", trades=trades, news_articles=news(0))
    flagged_by_lookback = {15: (1, 0, 0, 0), 35: (2, 1, 0, 0), 60: (3, 2, 1, 0)}
    for scored_count, (lookback, counts) in enumerate(flagged_by_lookback.items(), 1):
        for threshold, count in zip((2, 2.5, 3, 4), counts):
            assert (
                lookback,
                threshold,
                scored_count,
                count,
                count,
                int(threshold == 2),
            ) in rows


def test_news_attribution_window_spans_15_minutes_before_bar_to_bar_end(run):
    trades = make_trades_from_moves({**BASELINE_MOVES, 20: 5}) + make_trades_from_moves(
        {**BASELINE_MOVES, 20: 5}, "B"
    )
    articles = news(299, 300, 1259, 1260) + news(299, 1260, ticker="B")
    rows = run(
        "anomaly_news_attribution",
        "ticker news_count news_id cause",
        trades=trades,
        news_articles=articles,
    )
    assert rows == [("A", 2, 3, "news"), ("B", 0, None, "unknown")]


def test_realized_volatility_uses_30_minute_window_and_excludes_overnight_returns(run):
    log_prices = {0: 0, 1: 0.03, 29 * 60: 0.07, 30 * 60: 0.07, MIDNIGHT: 1}
    trades = [
        trade(second, math.exp(log_price)) for second, log_price in log_prices.items()
    ]
    columns = "window_start return_count volatility volatility_30min"
    assert run("bar_realized_volatility", columns, trades=trades) == [
        (micros(0), 1, 3.0, 3.0),
        (micros(29 * 60), 1, 4.0, 5.0),
        (micros(30 * 60), 1, 0.0, 4.0),
        (micros(MIDNIGHT), 0, 0.0, 0.0),
    ]


def test_ewma_volatility_carries_across_days_without_decay(run):
    second_variance = 0.94 * 4 + 0.06 * 100
    third_variance = 0.94 * 9.76 + 0.06
    trades = make_trades_from_moves({0: 2, 2000: 10, 9000: -1})
    assert run("ewma_volatility", "window_start volatility shock", trades=trades) == [
        (micros(0), 2.0, None),
        (micros(2000 * 60), math.sqrt(second_variance), 5.0),
        (micros(9000 * 60), math.sqrt(third_variance), -1 / math.sqrt(second_variance)),
    ]


def test_intraday_buckets_follow_new_york_dst(run):
    monday = 3 * 24 * 60
    trades = make_trades_from_moves({29: 5, 30: 1, monday - 30: 3, monday: 7})
    rows = run(
        "intraday_profile", "half_hour bars avg_move volume_share", trades=trades
    )
    assert rows == [(18, 1, 5.0, 0.25), (19, 2, 2.0, 0.5), (20, 1, 7.0, 0.25)]


def test_daily_summary_compares_with_previous_trading_day(run):
    first_day = [
        (0, 100.0, 1),
        (1, 80.0, 3),
        (61, 200.0, 0),
        (MIDNIGHT - 0.001, 150.0, -5),
    ]
    trades = [
        trade(second, price, volume=volume) for second, price, volume in first_day
    ]
    trades += [trade(MIDNIGHT, 75.0, volume=0), trade(5 * DAY, 90.0)]
    columns = "trade_day vwap change_pct max_drawdown_pct"
    assert run("daily_ticker_summary", columns, trades=trades) == [
        (date(2026, 3, 6), 85.0, None, 25.0),
        (date(2026, 3, 7), None, -50.0, 0.0),
        (date(2026, 3, 11), 90.0, 20.0, 0.0),
    ]


def test_top_movers_keeps_five_per_side_and_breaks_near_ties_by_ticker(run):
    changes = {
        "A": 1,
        "B": 1 + 1e-8,
        "C": 2,
        "D": 3,
        "E": 4,
        "F": 4 + 1e-5,
        "G": 0,
        "H": -1,
    }
    trades = [
        row
        for ticker, move in changes.items()
        for row in make_trades_from_moves({59: move}, ticker)
    ]
    rows = run("top_movers_hourly", "side place ticker", trades=trades)
    assert rows == [
        *(("gainer", n, t) for n, t in enumerate("FEDCA", 1)),
        ("loser", 1, "H"),
    ]


def test_volume_spike_requires_five_bars_in_30_minutes_and_over_3x_baseline(run):
    last_bars = {
        "spike": (30, 31),
        "equal": (30, 30),
        "too late": (31, 99),
        "next minute": (5, 31),
    }
    trades = [
        trade(60 * minute, 1.0, ticker, 10)
        for ticker in last_bars
        for minute in range(5)
    ]
    trades += [
        trade(60 * minute, None, ticker, volume)
        for ticker, (minute, volume) in last_bars.items()
    ]
    rows = run("volume_spikes", "ticker baseline_bars ratio", trades=trades)
    assert rows == [("next minute", 5, 3.1), ("spike", 5, 3.1)]


def test_beta_requires_three_windows_with_market_return(run):
    trades = make_trades_from_moves({0: 1, 5: 2, 10: 3}) + make_trades_from_moves(
        {0: 3, 5: 5, 14: 7, 15: 50}, "B"
    )
    trades += make_trades_from_moves({0: 1, 5: 2}, "C") + make_trades_from_moves(
        {0: 4, 5: 4, 10: 4}, "D"
    )
    assert run(
        "ticker_beta", "*", trades=trades, ticker_basket=[{"ticker": "A"}] * 2
    ) == [
        ("A", 3, 1.0, 0.0, 1.0),
        ("B", 3, 2.0, 1.0, 1.0),
        ("C", 2, None, None, None),
        ("D", 3, 0.0, 4.0, None),
    ]


def test_regular_session_bounds_are_inclusive(run):
    seconds = (
        -1800.001,
        -1800,
        1799.999,
        1800,
        21_600,
        21_600.001,
        25_200,
        25_200.001,
        54_000,
    )
    trades = [trade(second, 1.0) for second in seconds]
    rows = run(
        "session_totals_new_york",
        "session_name trade_count utc_rule_trades",
        trades=trades,
    )
    assert rows == [
        ("after", 1, 0),
        ("before", 3, 2),
        ("regular", 4, 2),
        ("weekend", 1, 0),
    ]


def test_lag_equal_to_allowed_lateness_is_not_late(run):
    limits = 0, 30, 120, 300, 1200, 3600
    lags = [0, *(limit + offset for limit in limits for offset in (0, 0.001))]
    rows = run(
        "lateness_audit",
        "feed allowance_s late_rows",
        trades=[trade(-lag, 1.0) for lag in lags],
    )
    assert rows[6:] == [("trades", limit, 11 - 2 * i) for i, limit in enumerate(limits)]


def test_feed_gap_exceeds_five_minutes_and_counts_trades_strictly_inside(run):
    trades = [trade(second, 1.0) for second in (0, 300, 600.001, MIDNIGHT)]
    trades += [trade(second, None, "B") for second in (300, 300.001, 600, 600.001)]
    assert run("feed_gaps", "*", trades=trades) == [
        ("A", micros(300), micros(600.001), 300_001, 2)
    ]


def test_duplicate_trades_match_on_all_fields_except_arrival_time(run):
    duplicates = [
        trade(0, None, volume=7) | {"received_at": ts} for ts in (5, None, 45)
    ]
    unique = [
        trade(0.001, None, volume=7),
        trade(0, None, volume=8),
        trade(0, None, "A ", 7),
    ]
    rows = run(
        "duplicate_trades",
        "first_trade_id copies extra_volume spread_ms",
        trades=unique + duplicates,
    )
    assert rows == [(4, 3, 14, 40)]


def test_outlier_requires_five_prices_and_over_3_percent_deviation_from_median(run):
    full_window = [
        trade(299.999, price) for price in (100.0, 100.0, 103.0, 96.99, 100.0, 0.0)
    ]
    sparse_window = [trade(300, price) for price in (100.0, 100.0, 100.0, 900.0)]
    rows = run(
        "bad_price_prints",
        "trade_id median_price reason",
        trades=full_window + sparse_window,
    )
    assert rows == [(4, 100.0, "outlier"), (6, 100.0, "unusable")]


def test_cleaning_deduplicates_before_outlier_detection(run):
    trades = [trade(0, 100.0)] * 5 + [
        trade(1, 900.0),
        trade(2, -1.0),
        trade(3, 1.0, None),
    ]
    columns = (
        "raw_trades repeated_trades bad_trades clean_trades last_close news_alerts"
    )
    rows = run("market_rebuild_clean", columns, trades=trades, news_articles=news(1, 1))
    assert rows == [(7, 4, 1, 2, 900.0, 1)]


def test_trade_joins_latest_news_within_preceding_15_minutes(run):
    trades = [
        trade(second, 1.0) for second in (-0.001, 0, 900, 900.001, 1000, 1000.001)
    ]
    rows = run(
        "trade_latest_news",
        "trade_id news_count news_id",
        trades=trades,
        news_articles=news(100, 0),
    )
    assert rows == [
        (1, 0, None),
        (2, 1, 2),
        (3, 2, 1),
        (4, 1, 1),
        (5, 1, 1),
        (6, 0, None),
    ]


def test_news_impact_15_minute_window_bounds_are_inclusive(run):
    prices = {-900.001: 1.0, -900: 2.0, -0.001: 4.0, 0: 8.0, 900: 5.0, 900.001: 9.0}
    trades = [
        trade(ts, price, volume=2**n) for n, (ts, price) in enumerate(prices.items())
    ]
    columns = "return_pct trades_after volume_before volume_after"
    rows = run("news_price_impact", columns, trades=trades, news_articles=news(0))
    assert rows == [(25.0, 2, 6, 24)]


def test_url_counts_as_new_in_first_successful_poll(run):
    responses = [
        (0, 400, "ab"),
        (0, 399, ["a", "a", "", None]),
        (300, 200, "ab"),
        (300, None, "c"),
    ]
    polls = [
        {
            "poll_id": poll_id,
            "round_started_at": micros(second),
            "http_status": status,
            "body_text": json.dumps([{"url": url} for url in urls]),
        }
        for poll_id, (second, status, urls) in enumerate(responses)
    ]
    rows = run("news_poll_counts", "*", news_polls=polls)
    assert rows == [(micros(0), 2, 1, 4, 2, 1), (micros(300), 2, 1, 2, 0, 1)]


def test_deduplicates_articles_per_ticker_ignoring_url_query_and_fragment(run):
    urls = [("B", "u#x?y"), ("A", "u?x"), ("A", "u"), ("A", "U"), ("A", "?u")]
    records = [article(0, "text", ticker, url) for ticker, url in urls]
    rows = run(
        "news_dedup_per_ticker",
        "news_id copies ticker_count first_for_url",
        news_articles=records,
    )
    assert rows == [(1, 1, 2, True), (2, 2, 2, False), (4, 1, 1, True)]


def test_alert_episode_ends_after_gap_over_five_minutes(run):
    alerts = [alert(4, 0), alert(3, 300), alert(2, 600.001), alert(1, 600.001)]
    rows = run(
        "alert_episodes",
        "started_at ended_at alerts first_alert_id",
        stored_alerts=alerts,
    )
    assert rows == [
        (micros(0), micros(300), 2, 4),
        (micros(600.001), micros(600.001), 2, 1),
    ]


def test_dashboard_daily_totals_use_date_of_latest_bar(run):
    bars = [
        bar(MIDNIGHT - 60, 1.0) | {"total_volume": 1},
        bar(MIDNIGHT, 150.0) | {"total_volume": 2},
    ]
    seconds = -0.001, 0, DAY - 0.001, DAY
    alerts = [
        alert(alert_id, MIDNIGHT + second) for alert_id, second in enumerate(seconds)
    ]
    columns = "ticker in_basket last_move volume_today news_alerts_today last_headline"
    tables = {
        "stored_bars": bars,
        "stored_alerts": alerts,
        "ticker_basket": [{"ticker": "B"}],
    }
    rows = run("ticker_dashboard", columns, **tables)
    assert rows == [("A", False, 50.0, 2, 2, "alert 3"), ("B", True, None, 0, 0, None)]
