"""End-to-end tests for live runs, settings files and the CLI."""

import queue
from dataclasses import replace
from pathlib import Path

import pytest
import yaml
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.awkward_data import LEXICON, write_tables
from tests.builders import alert, article, bar, build_messages, create_df, trade
from tests.compare import (
    assert_tables_equal,
    run_sql,
    to_pandas,
    to_sorted_tuples,
    view,
)
from tradestream import schemas
from tradestream.__main__ import main
from tradestream.analytics.sentiment import Lexicon
from tradestream.config import load_system
from tradestream.plans import all_plans, duckdb_sql, system, trades
from tradestream.session import temporary_settings
from tradestream.sources.basket import read_basket
from tradestream.streaming.jobs import Job
from tradestream.streaming.system import MarketSystem

PROJECT_ROOT = Path(__file__).parent.parent


@pytest.fixture
def settings_file(tmp_path, data_root):
    def write_settings(**overrides):
        input_dir = f"{data_root}/sf0.001"
        defaults = {
            "root": f"{tmp_path}/market",
            "sentiment": {
                "lexicon": f"{input_dir}/sentiment_lexicon.parquet",
                "rules": "plain",
            },
            "frames": f"{input_dir}/trade_frames.parquet",
            "polls": f"{input_dir}/news_polls.parquet",
        }
        (tmp_path / "market.yaml").write_text(yaml.safe_dump(defaults | overrides))
        return str(tmp_path / "market.yaml")

    return write_settings


@pytest.fixture
def command_line(spark):
    """Yield a CLI runner, then restore the shared session's time zone, which the CLI sets."""
    with temporary_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield lambda *args: main(args)


def test_live_trades_trigger_news_and_anomaly_notifications(
    spark, stores, send_trades, send_news
):
    messages = queue.Queue()
    market = MarketSystem(
        spark,
        stores,
        Lexicon(spark.createDataFrame(LEXICON, schemas.LEXICON)),
        notifier=messages.put,
        starting="latest",
        batch_period=100,
        check_period=1000,
        poll_period=500,
    )
    send_news(article(0, "before the start"))
    send_trades(trade(1, 1.0))
    with market.live():
        send_trades(trade(2, 2.0))
        assert 'A @ $2.00 - possible news-driven move: "before' in messages.get(
            timeout=120
        )
        closes = {0: 101.0, 60: 99.0, 120: 100.0, 600: 110.0}
        send_trades(
            *(trade(ts, price, "B") for ts in closes for price in (100.0, closes[ts]))
        )
        assert "Statistical anomaly: 10.00% move" in messages.get(timeout=120)
    assert messages.empty() and not spark.streams.active
    summary = to_sorted_tuples(
        market.summary(), "ticker", "trade_count", "news_alerts", "anomaly_alerts"
    )
    assert summary == [("A", 1, 1, 0), ("B", 8, 0, 1)]


def test_replay_from_midpoint_adds_second_half_to_stores(spark, awkward_dir):
    midpoint = view("halfway", awkward_dir).us[0]
    new_trades = view("topic_placed", awkward_dir).query(f"appended_at > {midpoint}")
    news = view("topic_news", awkward_dir)
    counts = (
        view("stored_moves", awkward_dir).set_index(["ticker", "start_ms"]).trade_count
    )
    counts = (
        counts.to_dict() | new_trades.groupby(["ticker", "minute_ms"]).size().to_dict()
    )
    pairs = new_trades.merge(news, on="ticker").query("0 <= ms - news_ms <= 900000")
    stored_alerts = view("alerts", awkward_dir).query("kind == 'news_correlated'")

    summary = to_pandas(system.market_run_live(spark, awkward_dir))
    assert summary.bars.sum() == len(counts)
    for row in summary.itertuples():
        ticker = row.ticker
        assert row.trade_count == sum(
            count for key, count in counts.items() if key[0] == ticker
        )
        assert (
            row.articles
            == ((news.ticker == ticker) & (news.appended_at > midpoint)).sum()
        )
        assert (
            row.news_alerts
            == (pairs.ticker == ticker).sum() + (stored_alerts.ticker == ticker).sum()
        )


def test_live_run_stores_and_sends_each_anomaly_once(spark, tmp_path):
    baseline_bars = [
        bar(60 * i, close, t)
        for i, close in enumerate([101.0, 99.0, 100.0])
        for t in "ABC"
    ]
    closes = {"A": 110.0, "B": 90.0, "C": 102.0}
    new_trades = [
        trade(600, price, t) for t, close in closes.items() for price in (100.0, close)
    ]
    tables = {
        "stored_bars": baseline_bars,
        "stored_alerts": [alert(1, 0) | {"alert_type": schemas.ANOMALY_ALERT}],
        "trade_messages": build_messages([trade(0, 1.0)])
        + build_messages(new_trades, 2, appended=600),
    }
    sent = []
    summary = system.market_run_live(
        spark, write_tables(tmp_path, tables), notifier=sent.append
    )
    assert to_sorted_tuples(summary, "ticker", "anomaly_alerts") == [
        ("A", 2),
        ("B", 1),
        ("C", 0),
    ]
    assert sorted(message.split()[1] for message in sent) == ["A", "B"]


def test_run_once_from_latest_offset_skips_only_existing_messages(
    spark, data_root, settings_file
):
    sent = []
    market = replace(
        load_system(spark, settings_file(starting="latest")), notifier=sent.append
    )
    existing_messages = build_messages([trade(0, 1.0, "SKIPPED")], first_id=-1)
    market.stores.trade_topic.write(
        create_df(spark, schemas.MESSAGES, existing_messages), "earlier"
    )
    market.run_once()
    expected = run_sql(duckdb_sql(system.market_run_end_to_end), f"{data_root}/sf0.001")
    assert_tables_equal(market.summary(), expected)
    assert len(sent) == market.stores.alerts.read(spark).count() > 20


def test_only_join_reads_kafka_news_from_earliest_offset(
    spark, settings_file, monkeypatch
):
    load_calls = []
    original_load = DataStreamReader.load

    def fake_kafka_load(reader, **options):
        load_calls.append(
            (options["format"], options["subscribe"], options["startingOffsets"])
        )
        return original_load(reader, format="rate").selectExpr(
            "'' AS key", "'' AS value", "0 AS partition", "value AS offset", "timestamp"
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_kafka_load)
    monkeypatch.setattr(Job, "drain", lambda job: [])
    kafka = {"servers": "none", "trades": "t", "news": "n"}
    path = settings_file(kafka=kafka, starting="latest", frames=None, polls=None)
    load_system(spark, path).run_once()
    expected_offsets = [
        ("t", "latest"),
        ("n", "latest"),
        ("t", "latest"),
        ("n", "earliest"),
    ]
    assert load_calls == [("kafka", *topic_offset) for topic_offset in expected_offsets]


def test_selected_stages_publish_only_basket_tickers(
    spark, data_root, tmp_path, settings_file, command_line
):
    ticker, count = next(
        view("feed_trades", f"{data_root}/sf0.001").ticker.value_counts().items()
    )
    (tmp_path / "basket.yaml").write_text(f"tickers: [{ticker}, {ticker}]")
    path = settings_file(basket=f"{tmp_path}/basket.yaml")
    command_line("system", path, "--once", "--only", "trade-ingest")
    stores = load_system(spark, path).stores
    assert to_sorted_tuples(
        stores.trade_topic.read(spark).groupBy("msg_key").count()
    ) == [(ticker, count)]
    assert stores.news_topic.read(spark).isEmpty() and stores.bars.read(spark).isEmpty()


def test_example_settings_load(spark, monkeypatch):
    monkeypatch.chdir(PROJECT_ROOT)
    settings = yaml.safe_load(Path("config/market.yaml").read_text())
    assert Path(settings["sentiment"]["lexicon"]).is_file()
    basket = read_basket(spark, str(PROJECT_ROOT / settings["basket"]))
    assert basket.where(F.col("ticker").rlike("^[A-Z]+$")).count() == 8


def test_secrets_are_read_from_environment_and_hidden_from_repr(
    spark, settings_file, monkeypatch
):
    # Dummy password used only by this test.
    monkeypatch.setenv("BROKER_PASSWORD", "not-a-secret")
    kafka = {
        "servers": "none",
        "trades": "t",
        "news": "n",
        "options": {"p": "${BROKER_PASSWORD}"},
    }
    topic = load_system(spark, settings_file(kafka=kafka)).stores.trade_topic
    assert topic.options == {"p": "not-a-secret"}
    assert "not-a-secret" not in repr(topic)


def test_unknown_setting_raises_error(spark, settings_file):
    with pytest.raises(TypeError, match="notifer"):
        load_system(spark, settings_file(notifer="builtins:print"))


def test_boolean_and_number_like_tickers_are_parsed_as_strings(spark, tmp_path):
    (tmp_path / "basket.yaml").write_text("tickers: [ON, 0700]")
    assert to_sorted_tuples(read_basket(spark, f"{tmp_path}/basket.yaml")) == [
        ("0700",),
        ("ON",),
    ]


def test_cli_lists_and_runs_plans(spark, awkward_dir, tmp_path, capsys, command_line):
    command_line("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )
    command_line(
        "run", "basket_trades", "--data", awkward_dir, "--save", f"{tmp_path}/result"
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        trades.basket_trades(spark, awkward_dir),
    )
