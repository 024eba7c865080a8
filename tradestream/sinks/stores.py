"""Default layout of all topics, tables and checkpoints under one root directory."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradestream import schemas
from tradestream.sinks.alert_table import FileAlertTable, AlertLedger
from tradestream.sinks.bar_table import FileBarTable
from tradestream.sinks.notifications import Cursor
from tradestream.sinks.tables import (
    AppendTable,
    KeyedTable,
    hash_partition,
    hour_partition,
)

_QUOTE_PARTITIONS = 4


class Stores:
    """File-backed topics and tables under ``root``. Files are created on first use.

    Override an attribute to use another backend for that store, such as Kafka or a database.
    """

    def __init__(self, root: str):
        self.root = root

        self.trade_topic = self._appended("topics/trades", schemas.MESSAGES)
        self.news_topic = self._appended("topics/news", schemas.MESSAGES)

        self.bars = FileBarTable(f"{root}/tables/bars")
        self.sentiment = self._appended("tables/sentiment", schemas.SCORED_MESSAGES)
        self.alerts = FileAlertTable(f"{root}/tables/alerts")

        self.pair_alerts = self._appended("tables/pair_alerts", schemas.PAIR_ALERTS)
        self.bar_alerts = self._appended("tables/bar_alerts", schemas.BAR_ALERTS)
        self.alerted_bars = AlertLedger(f"{root}/tables/alerted_bars")
        check_dedup_keys = [*schemas.BAR_KEY, "event_time"]
        self.alerted_checks = AlertLedger(
            f"{root}/tables/alerted_checks", check_dedup_keys
        )
        self.flagged_bars = self._appended("tables/flagged_bars", schemas.FLAGGED_BARS)
        self.price_alerts = self._appended("tables/price_alerts", schemas.PRICE_ALERTS)
        self.landed_trades = self._appended(
            "tables/landed_trades", schemas.LANDED_TRADES
        )
        self.clean_news = self._appended("tables/clean_news", schemas.CLEAN_NEWS)
        self.news_reactions = self._appended(
            "tables/news_reactions", schemas.NEWS_REACTIONS
        )
        self.sentiment_moves = self._windowed(
            "tables/sentiment_moves", schemas.SENTIMENT_MOVES
        )
        self.volatility = self._windowed(
            "tables/volatility", schemas.SLIDING_VOLATILITY
        )
        ticker_partition = hash_partition("ticker", _QUOTE_PARTITIONS)
        self.quotes = KeyedTable(
            f"{root}/tables/quotes", schemas.QUOTES, ticker_partition, ["ticker"]
        )

        self.outbox = self._appended("outgoing/messages", schemas.OUTBOX)
        self.deliveries = self._appended("outgoing/alerts", schemas.DELIVERIES)

        self.rejected_frames = self._appended(
            "quarantine/frames", schemas.REJECTED_FRAMES
        )
        self.rejected_trades = self._appended(
            "quarantine/trades", schemas.REJECTED_MESSAGES
        )
        self.failed_polls = self._appended("quarantine/polls", schemas.FAILED_POLLS)

        self.trades_sent = self._appended("reports/trades_sent", schemas.TRADES_SENT)
        self.headlines_sent = self._appended(
            "reports/headlines_sent", schemas.HEADLINES_SENT
        )
        self.throughput = self._windowed("reports/throughput", schemas.THROUGHPUT)

    def checkpoint(self, job_name: str) -> str:
        return f"{self.root}/checkpoints/{job_name}"

    def cursor(self, consumer_name: str) -> Cursor:
        return Cursor(f"{self.root}/cursors/{consumer_name}.json")

    def _appended(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(f"{self.root}/{name}", schema)

    def _windowed(self, name: str, schema: StructType) -> KeyedTable:
        """Return an hourly partitioned table keyed by its leading columns through ``window_start``."""
        key_columns = schema.names[: schema.names.index("window_start") + 1]
        hour = hour_partition(F.unix_millis("window_start"))
        return KeyedTable(f"{self.root}/{name}", schema, hour, key_columns)
