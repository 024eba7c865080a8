"""Edge cases for decoding, time handling and message formatting, with synthetic malformed JSON."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_data import FRIDAY
from tests.builders import micros, create_df, trade
from tests.compare import assert_tables_equal, to_sorted_tuples
from tradestream import schemas
from tradestream.analytics import feeds, topics
from tradestream.analytics.bars import build_ohlc_bars
from tradestream.analytics.news import deduplicate
from tradestream.analytics.trades import filter_market_hours
from tradestream.functions.clock import DAY, HOUR, MINUTE
from tradestream.functions.messages import format_anomaly_headline, format_notification

NULL_ROW = (None, None, None)
DECODE_CASES = {
    '{"ticker": "A", "price": 2.5, "volume": 3}': ("A", 2.5, 3),
    ' { "volume":3,"extra":[{}],"price":2,"ticker":"A " }\n': ("A ", 2.0, 3),
    '{"ticker": "A", "price": 2.5, "volume": 1.5}': ("A", 2.5, None),
    '{"ticker": "A", "price": "2.5", "volume": 3}': ("A", None, 3),
    '{"ticker": "NaN", "price": "NaN", "volume": 3}': ("NaN", None, 3),
    '{"ticker": "A", "price": "-Infinity", "volume": 3}': ("A", None, 3),
    '{"price": {"price": 1}, "ticker": "A", "volume": 3}': ("A", None, 3),
    '{"ticker": "A", "price": NaN}': ("A", math.nan, None),
    '{"ticker": 7, "Price": 1}': ("7", None, None),
    '{"ticker": "\\ud83d\\ude00"}': ("😀", None, None),
    '{"ticker": "A", "price": 2.5': NULL_ROW,
    '{"ticker": "A"} trailing': NULL_ROW,
    '{"ticker": "A"}, {"ticker": "B"}': NULL_ROW,
    '{"ticker": "A"},{"ticker": "B"}]': NULL_ROW,
    '{"ticker": "A"},null]x': NULL_ROW,
    '{"ticker": "A"},null],[1': NULL_ROW,
    '[{"ticker": "A"}]': NULL_ROW,
    "{'ticker': 'A'}": NULL_ROW,
    "": NULL_ROW,
    None: NULL_ROW,
}

LONGS = st.none() | st.integers(-(2**63), 2**63 - 1)
TRADES = st.fixed_dictionaries(
    {
        "ticker": st.none() | st.text() | st.just('"price": "NaN"'),
        "price": st.none() | st.floats(),
        "volume": LONGS,
        "trade_timestamp": LONGS,
        "received_at": LONGS,
    }
)


def test_decode_nulls_field_on_type_mismatch_and_row_on_malformed_json(spark):
    messages = [
        {"message_id": i, "msg_value": payload}
        for i, payload in enumerate(DECODE_CASES)
    ]
    decoded = topics.decode(
        create_df(spark, schemas.MESSAGES, messages), topics.TRADE_TOPIC
    )
    for payload, *fields in to_sorted_tuples(
        decoded, "msg_value", "ticker", "price", "volume"
    ):
        assert tuple(fields) == pytest.approx(
            DECODE_CASES[payload], nan_ok=True
        ), payload


def test_field_type_counts_include_every_parseable_message(spark):
    payloads = (
        '{"ticker": "A", "price": 1, "x": {"k": 1, "k": 2}, "volume": "{\\"", "received_at": []}',
        '{"ticker": null, "price": 1, "price": 1e2, "x": true, "volume": "7", "received_at": NaN}',
        '{"ticker": "A"},{}]',
    )
    messages = create_df(
        spark, schemas.MESSAGES, [{"msg_value": payload} for payload in payloads]
    )
    counts = topics.count_field_types(messages, topics.TRADE_TOPIC)
    assert to_sorted_tuples(counts, "field_name", "json_type", "messages") == [
        ("price", "integer", 1),
        ("price", "number", 1),
        ("received_at", "array", 1),
        ("received_at", "number", 1),
        ("ticker", "null", 1),
        ("ticker", "string", 1),
        ("trade_timestamp", "missing", 2),
        ("volume", "string", 2),
        ("x", "boolean", 1),
        ("x", "object", 1),
    ]
    reasons = to_sorted_tuples(topics.validate(messages, topics.TRADE_TOPIC), "reason")
    assert reasons == [("no_ticker",), ("no_time",), ("unreadable",)]


def test_double_encoded_json_is_not_parsed_as_trade_or_article(spark):
    elements = (
        r'["{\"s\":\"X\",\"t\":1,\"url\":\"x\"}", {"s": "A", "t": 2, "url": "a"}, 7]'
    )
    frame = {"frame_text": f'{{"type": "trade", "data": {elements}}}'}
    trades = feeds.unpack_frames(create_df(spark, schemas.FRAMES, [frame]))
    assert to_sorted_tuples(trades, "element_index", "ticker") == [
        (0, None),
        (1, "A"),
        (2, None),
    ]
    poll = {"http_status": 200, "body_text": elements}
    articles = feeds.unpack_polls(create_df(spark, schemas.POLLS, [poll]))
    assert to_sorted_tuples(articles, "element_index", "url") == [
        (0, None),
        (1, "a"),
        (2, None),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(TRADES, min_size=10, max_size=30))
def test_trade_encode_decode_round_trip(spark, records):
    rows = [{"trade_id": trade_id, **record} for trade_id, record in enumerate(records)]
    trades = create_df(spark, schemas.TRADES, rows)
    messages = topics.encode(trades, topics.TRADE_TOPIC, "trade_id")
    decoded = topics.decode(messages, topics.TRADE_TOPIC)
    assert repr(to_sorted_tuples(decoded, "message_id", *schemas.TRADE.names)) == repr(
        to_sorted_tuples(trades)
    )


@pytest.mark.parametrize(
    "zone, opens",
    [(None, 13 * HOUR + 30 * MINUTE), ("America/New_York", 14 * HOUR + 30 * MINUTE)],
)
def test_market_hours_bounds_are_inclusive(spark, zone, opens):
    open_ms = FRIDAY + opens
    close_ms = FRIDAY + opens + 390 * MINUTE
    timestamps = [
        open_ms - 1,
        open_ms,
        close_ms,
        close_ms + 1,
        open_ms + DAY,
        None,
        2**63 - 1,
    ]
    trades = create_df(
        spark, schemas.TRADES, [{"trade_timestamp": ts} for ts in timestamps]
    )
    assert to_sorted_tuples(filter_market_hours(trades, zone), "trade_timestamp") == [
        (open_ms,),
        (close_ms,),
    ]


def test_open_and_close_order_by_timestamp_then_trade_id(spark):
    ids_and_seconds = [
        (2**63 - 1, 0),
        (-(2**63), 1),
        (5, 59.999),
        (2**50, 59.999),
        (-1, 59.999),
    ]
    rows = [
        {"trade_id": id_, **trade(second, float(i))}
        for i, (id_, second) in enumerate(ids_and_seconds)
    ]
    trades = create_df(spark, schemas.TRADES, rows)
    assert to_sorted_tuples(build_ohlc_bars(trades)) == [
        ("A", micros(0), micros(60), 0.0, 4.0, 0.0, 3.0, 5, 5)
    ]
    assert to_sorted_tuples(build_ohlc_bars(trades, 24 * DAY), "open", "close") == [
        (0.0, 3.0)
    ]
    assert_tables_equal(
        build_ohlc_bars(trades.repartition(3)), build_ohlc_bars(trades.coalesce(1))
    )


def test_deduplicate_keeps_first_record_per_non_empty_url(spark):
    urls = [
        "https://news.example/1",
        "https://news.example/1",
        None,
        "",
        "https://news.example/2",
    ]
    records = [{"news_id": news_id, "url": url} for news_id, url in enumerate(urls)]
    deduplicated_df = deduplicate(create_df(spark, schemas.ARTICLES, records))
    assert to_sorted_tuples(deduplicated_df, "news_id", "copies") == [(0, 2), (4, 1)]


def test_notifications(spark):
    alerts = [
        {
            "ticker": "A",
            "price": 1234.5,
            "headline": '5% "up"',
            "event_time": micros(0),
        },
        {"ticker": "B", "price": math.nan, "headline": None, "event_time": -1},
    ]
    assert to_sorted_tuples(
        create_df(spark, schemas.ALERTS, alerts).select(
            format_notification().alias("text")
        )
    ) == [
        (
            '🚨 A @ $1234.50 - possible news-driven move: "5% "up"" (2026-03-06 14:00:00)',
        ),
        (
            '🚨 B @ $n/a - possible news-driven move: "n/a" (1969-12-31 23:59:59.999999)',
        ),
    ]


def test_anomaly_headline_matches_python_number_formatting(spark):
    numbers = [(2.675, -0.001), (0.125, 1e15), (-1.005, 0.0)]
    df = spark.createDataFrame(numbers, "pct_move double, z_score double")
    for move, score, headline in to_sorted_tuples(
        df.withColumn("headline", format_anomaly_headline())
    ):
        assert (
            headline == f"Statistical anomaly: {move:.2f}% move (z-score {score:.2f})"
        )
