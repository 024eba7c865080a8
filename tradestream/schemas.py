"""Explicit schemas for all messages, feeds and tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# JSON payloads of topic messages. trade_timestamp and received_at are epoch milliseconds,
# published_at is epoch seconds.
TRADE = record(
    ticker=TEXT, price=DOUBLE, volume=LONG, trade_timestamp=LONG, received_at=LONG
)
NEWS = record(
    ticker=TEXT,
    headline=TEXT,
    summary=TEXT,
    source=TEXT,
    url=TEXT,
    published_at=LONG,
    received_at=LONG,
)

# JSON sent by the market data provider.
PROVIDER_TRADE = record(s=TEXT, p=DOUBLE, v=LONG, t=LONG)
PROVIDER_FRAME = record(type=TEXT, data=ArrayType(PROVIDER_TRADE))
PROVIDER_ARTICLE = record(
    headline=TEXT, summary=TEXT, source=TEXT, url=TEXT, datetime=LONG
)

# Raw provider feeds, as recorded on arrival.
FRAMES = record(frame_id=LONG, received_at=LONG, frame_text=TEXT)
POLLS = record(
    poll_id=LONG,
    round_started_at=INSTANT,
    ticker=TEXT,
    received_at=LONG,
    http_status=INT,
    body_text=TEXT,
)

# A message's position in its topic. Messages exploded from the same frame or poll share its ID
# and are distinguished by element_index, which is 0 for all other messages.
POSITION = record(message_id=LONG, element_index=INT)
MESSAGES = record(
    POSITION, topic_partition=INT, msg_key=TEXT, msg_value=TEXT, appended_at=INSTANT
)

# Archives and configuration.
TRADES = record(record(trade_id=LONG), TRADE)
ARTICLES = record(record(news_id=LONG), NEWS)
LABELS = record(news_id=LONG, label=TEXT)
BASKET = record(ticker=TEXT)
LEXICON = record(term=TEXT, kind=TEXT, valence=DOUBLE)

# Output tables.
BARS = record(
    ticker=TEXT,
    window_start=INSTANT,
    window_end=INSTANT,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    total_volume=LONG,
    trade_count=LONG,
)
BAR_KEY = ("ticker", "window_start")
STORED_BARS = record(BARS, updated_at=INSTANT)
# opened and closed are the sort keys of a version's first and last trades, used to merge in
# trades that arrive later.
BAR_VERSIONS = record(
    record(
        ticker=TEXT,
        window_start=INSTANT,
        version=INT,
        valid_from=INSTANT,
        valid_to=INSTANT,
    ),
    BARS[3:],
    opened=DecimalType(38),
    closed=DecimalType(38),
)
SCORED_NEWS = record(
    ticker=TEXT, headline=TEXT, sentiment_score=DOUBLE, published_at=LONG
)
ALERTS = record(
    ticker=TEXT, price=DOUBLE, headline=TEXT, event_time=INSTANT, alert_type=TEXT
)
STORED_ALERTS = record(record(alert_id=LONG), ALERTS)

# Streaming job outputs.
SCORED_MESSAGES = record(POSITION, SCORED_NEWS)
CLEAN_NEWS = record(POSITION, NEWS)
LANDED_TRADES = record(POSITION, record(msg_key=TEXT), TRADE)
PAIR_KEY = record(
    trade_message_id=LONG,
    trade_element_index=INT,
    news_message_id=LONG,
    news_element_index=INT,
)
PAIR_ALERTS = record(PAIR_KEY, ALERTS)
BAR_ALERTS = record(ALERTS, window_start=INSTANT, pct_move=DOUBLE, z_score=DOUBLE)
FLAGGED_BARS = record(BAR_ALERTS, times_flagged=LONG)
PRICE_ALERTS = record(
    ticker=TEXT,
    window_start=INSTANT,
    close=DOUBLE,
    prior_start=INSTANT,
    prior_close=DOUBLE,
    change_pct=DOUBLE,
)
SLIDING_VOLATILITY = record(
    ticker=TEXT,
    window_start=INSTANT,
    window_end=INSTANT,
    trade_count=LONG,
    avg_price=DOUBLE,
    stddev_price=DOUBLE,
    vwap=DOUBLE,
)
QUOTES = record(
    ticker=TEXT,
    last_price=DOUBLE,
    last_trade_at=INSTANT,
    last_message_id=LONG,
    high=DOUBLE,
    low=DOUBLE,
    trade_count=LONG,
    total_volume=LONG,
)
NEWS_REACTIONS = record(
    news_message_id=LONG,
    news_element_index=INT,
    ticker=TEXT,
    news_time=INSTANT,
    trade_count=LONG,
    total_volume=LONG,
    first_trade_at=INSTANT,
)
SENTIMENT_MOVES = record(
    ticker=TEXT,
    window_start=INSTANT,
    pct_move=DOUBLE,
    news_count=LONG,
    avg_score=DOUBLE,
)
OUTBOX = record(alert_id=LONG, ticker=TEXT, event_time=INSTANT, message=TEXT)
DELIVERIES = record(record(alert_id=LONG, send_order=LONG), ALERTS)

# Quarantine and metrics tables.
REJECTED_FRAMES = record(
    record(frame_id=LONG, element_index=INT), TRADE, reason=TEXT, frame_text=TEXT
)
REJECTED_MESSAGES = record(MESSAGES, reason=TEXT)
FAILED_POLLS = record(
    poll_id=LONG,
    round_started_at=INSTANT,
    ticker=TEXT,
    received_at=LONG,
    http_status=INT,
)
TRADES_SENT = record(window_start=INSTANT, messages=LONG, rejected=LONG)
HEADLINES_SENT = record(round_started_at=INSTANT, new_headlines=LONG)
THROUGHPUT = record(
    topic=TEXT,
    topic_partition=INT,
    window_start=INSTANT,
    messages=LONG,
    value_bytes=LONG,
)

# Allowed values of alert_type.
NEWS_ALERT = "news_correlated"
ANOMALY_ALERT = "statistical_anomaly"
