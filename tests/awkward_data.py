"""A small market that is made up for the tests, with deliberately corrupted values and messages.

Times sit on and next to the borders of windows, days, the epoch and a change of clocks. One
ticker holds over a third of the rows, and ids span most of the 64-bit range.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tradestream.functions.clock import DAY, HOUR, MINUTE
from tradestream.sources.tables import TABLE_SCHEMAS

# 2026-03-06, the Friday before daylight saving time starts in New York.
FRIDAY = 1_772_755_200_000
BURST_START_TIMES = (
    0,
    FRIDAY + 13 * HOUR + 30 * MINUTE,
    FRIDAY + DAY,
    FRIDAY + 3 * DAY + 20 * HOUR,
)

TICKERS = ["HOT"] * 5 + ["HOT ", "hot", "", "Ａ", "😀", "FLAT"]
LEXICON = [
    ("good", "valence", 1.875),
    ("bad", "valence", -2.5),
    ("ok", "valence", 0.125),
    ("meh", "valence", 0.0),
    ("unknown", "valence", None),
    ("very", "booster", None),
    ("slightly", "dampener", None),
    ("not", "negation", None),
    ("isn't", "negation", None),
]
# The last word ends in a Kelvin sign, which lowercases to the ASCII letter k.
WORDS = [term for term, _, _ in LEXICON] + [
    "GOOD",
    "Bad",
    "but",
    "BUT",
    "goodé",
    "'ok'",
    "oK",
]
MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    '[{"ticker": "HOT"}]',
    "{'ticker': 'HOT'}",
    "{}",
]


class _MarketDataGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def ids(self, count):
        unique_ids = {
            self.randrange(-(2**62), 2**62) >> self.choice([0, 20, 45])
            for _ in range(count)
        }
        return sorted(unique_ids)

    def millis(self, burst_starts=BURST_START_TIMES):
        offset_ms = self.choice([0, 0, 0, 1, 999, 1000, 30_000, 59_999])
        return self.choice(burst_starts) + self.randrange(-25, 25) * MINUTE + offset_ms

    def price(self, ticker):
        valid_price = (
            50.0 if ticker == "FLAT" else round(self.gauss(100, self.rarely(0.4, 6)), 3)
        )
        return self.rarely(valid_price, None, math.nan, math.inf, 0.0, -1.0)

    def text(self):
        parts = [
            self.choice(WORDS) + self.choice("    !?\n")
            for _ in range(self.randrange(9))
        ]
        return self.rarely("".join(parts), None, ' Same\t"Title" ', 'same "title"')

    def trade(self):
        ticker = self.choice(TICKERS)
        event_ms = self.millis()
        return {
            "ticker": self.rarely(ticker, None),
            "price": self.price(ticker),
            "volume": self.rarely(self.randrange(1, 4), None, 0, -5, 2**40),
            "trade_timestamp": self.rarely(event_ms, None),
            "received_at": self.rarely(event_ms + self.randrange(-5, 900), None),
        }

    def article(self):
        event_ms = self.millis()
        url = f"https://news.example/{self.rarely(self.randrange(150), 0)}"
        return {
            "ticker": self.rarely(self.choice(TICKERS), None, "QUIET"),
            "headline": self.text(),
            "summary": self.text(),
            "source": self.rarely(self.choice(["Wire", "wire", "Post"]), None, ""),
            "url": self.rarely(url, None, "", "?a", f"{url}?a#b", f"{url}#a?b"),
            "published_at": self.rarely(event_ms // 1000, None, 0),
            "received_at": self.rarely(event_ms + self.randrange(25) * MINUTE, None),
        }

    def mistyped(self, record):
        fields = {name: value for name, value in record.items() if self.random() > 0.02}
        name = self.choice(list(record))
        return self.rarely(
            fields,
            *(
                {**fields, name: bad_value}
                for bad_value in ("2", "NaN", 1.5, True, [1])
            ),
        )

    def as_json(self, value):
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        return self.rarely(
            text,
            text[:-1],
            text[:14],
            f"{text} x",
            f"{text},{text}",
            *MALFORMED_MESSAGES,
        )

    def message(self, position, record):
        return {
            "topic_partition": self.randrange(2),
            "msg_key": self.rarely(record["ticker"], None, "OTHER"),
            "msg_value": self.as_json(self.mistyped(record)),
            "appended_at": (BURST_START_TIMES[1] + position * 500) * 1000
            + self.randrange(2),
        }

    def topic(self, records, get_event_time):
        """Build messages sorted by event time plus jitter to simulate out-of-order arrival."""
        records.sort(
            key=lambda record: get_event_time(record) + self.gauss(0, 8 * MINUTE)
        )
        return [
            self.message(i * 1200 // len(records), record)
            for i, record in enumerate(records)
        ]

    def frame(self):
        trades = [
            dict(zip("spvt", self.trade().values())) for _ in range(self.randrange(12))
        ]
        data = [self.mistyped(trade) for trade in trades] + self.rarely(
            [], [7], [None], [[1]]
        )
        frame = {
            "type": self.rarely("trade", "ping", "Trade"),
            "data": self.rarely(data, None, 1),
        }
        return {"received_at": self.millis(), "frame_text": self.as_json(frame)}

    def poll(self):
        articles = [self.article() for _ in range(self.randrange(6))]
        payload = [
            self.mistyped({**a, "datetime": a["published_at"]}) for a in articles
        ]
        return {
            "round_started_at": (FRIDAY + self.randrange(9) * 5 * MINUTE) * 1000,
            "ticker": self.choice(TICKERS),
            "received_at": self.millis(),
            "http_status": self.rarely(200, None, 399, 400),
            "body_text": self.as_json(self.rarely([], [7], [None], ["x"]) + payload),
        }

    def bar(self, ticker, start_ms):
        return {
            "ticker": ticker,
            "window_start": start_ms * 1000,
            "window_end": (start_ms + MINUTE) * 1000,
            **{name: self.price(ticker) for name in ("open", "high", "low", "close")},
            "total_volume": self.rarely(self.randrange(1, 4), None),
            "trade_count": self.randrange(1, 3),
            "updated_at": (start_ms + MINUTE) * 1000 + 7,
        }

    def alert(self):
        return {
            "ticker": self.choice(TICKERS),
            "price": self.rarely(
                self.choice([2.675, 1234.5]), None, math.nan, -math.inf, -0.001
            ),
            "headline": self.rarely(self.choice(["100% up", 'a "b"']), None, ""),
            "event_time": self.millis() * 1000 + self.rarely(0, 1, 120),
            "alert_type": self.choice(["news_correlated", "statistical_anomaly", None]),
        }

    def numbered(self, id_column, rows):
        return [{id_column: id_, **row} for id_, row in zip(self.ids(len(rows)), rows)]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _MarketDataGenerator(seed)

    def generate(factory, count):
        return [factory() for _ in range(count)]

    trades = generate(gen.trade, 2500)
    articles = gen.numbered("news_id", generate(gen.article, 300))
    labels = ["positive", "positive", "negative", "negative", "neutral", "Positive"]
    bar_keys = generate(
        lambda: (gen.choice(TICKERS), gen.millis() // MINUTE * MINUTE), 700
    )
    trade_topic = gen.topic(
        generate(gen.trade, 2000), lambda t: t["trade_timestamp"] or 0
    )
    news_topic = gen.topic(
        generate(gen.article, 250), lambda a: (a["published_at"] or 0) * 1000
    )
    return {
        "trades": gen.numbered("trade_id", trades + gen.choices(trades, k=100)),
        "news_articles": articles,
        "news_labels": [
            {"news_id": gen.rarely(article["news_id"], 5), "label": gen.choice(labels)}
            for article in gen.choices(articles, k=300)
        ],
        "trade_messages": gen.numbered("message_id", trade_topic),
        "news_messages": gen.numbered("message_id", news_topic),
        "trade_frames": gen.numbered("frame_id", generate(gen.frame, 400)),
        "news_polls": gen.numbered("poll_id", generate(gen.poll, 150)),
        "stored_bars": [gen.bar(*key) for key in sorted(set(bar_keys))],
        "stored_alerts": gen.numbered("alert_id", generate(gen.alert, 600)),
        "ticker_basket": [
            {"ticker": t} for t in ("HOT", "HOT", "FLAT", "Ａ", "😀", "NEVER")
        ],
        "sentiment_lexicon": [
            dict(zip(("term", "kind", "valence"), entry)) for entry in LEXICON
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
