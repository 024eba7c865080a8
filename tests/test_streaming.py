"""Streaming tests across micro-batches and restarts: late data, state recovery and eviction."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_data import LEXICON
from tests.builders import FailAfterWriteSink, article, micros, trade
from tests.compare import to_sorted_tuples, view
from tradestream import schemas
from tradestream.analytics.sentiment import Lexicon
from tradestream.analytics.topics import NEWS_TOPIC, decode
from tradestream.session import temporary_settings
from tradestream.sinks.tables import AppendTable
from tradestream.sources.tables import read_table
from tradestream.streaming import correlate, ingest, monitoring, news, prices, replay
from tradestream.streaming.jobs import CLUSTER_DEFAULTS

SECONDS_PER_HOUR = 3600


@pytest.fixture(params=["heap", "rocksdb"])
def each_state_store(request, spark):
    with temporary_settings(
        spark, CLUSTER_DEFAULTS if request.param == "rocksdb" else {}
    ):
        yield


def count_state_rows(queries):
    return sum(
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    )


def split_into_thirds(df, id_column):
    lower_cutoff, upper_cutoff = df.agg(
        F.percentile_approx(id_column, [1 / 3, 2 / 3])
    ).first()[0]
    bucket = (F.col(id_column) > lower_cutoff).cast("int") + (
        F.col(id_column) > upper_cutoff
    ).cast("int")
    return [df.filter(bucket == i).coalesce(1) for i in range(3)]


def test_open_bars_update_and_closed_bars_drop_late_trades(
    spark, stores, checkpoint, send_trades, each_state_store
):
    def run_job():
        return prices.bar_job(
            spark, stores.trade_topic, stores.bars, checkpoint
        ).drain()

    def read_bars():
        return to_sorted_tuples(
            stores.bars.read(spark), "window_start", "open", "close", "trade_count"
        )

    send_trades(trade(5, 10.0), trade(1, 12.0), trade(30, 11.0))
    run_job()
    assert read_bars() == [(micros(0), 12.0, 11.0, 3)]
    send_trades(trade(59, 9.0), trade(300, 20.0))
    run_job()
    # The watermark is at second 180: the third minute is closed, and the fourth is still open.
    send_trades(trade(2, 1.0), trade(179.999, 1.0), trade(180, 7.0), trade(301, 21.0))
    assert count_state_rows(run_job()) == 2
    assert read_bars() == [
        (micros(0), 12.0, 9.0, 4),
        (micros(180), 7.0, 7.0, 1),
        (micros(300), 20.0, 21.0, 2),
    ]


def test_invalid_trades_are_quarantined_and_only_changed_bars_refresh_updated_at(
    spark, stores, checkpoint, send_trades
):
    job = prices.bar_job(
        spark,
        stores.trade_topic,
        stores.bars,
        checkpoint,
        quarantine=stores.rejected_trades,
    )
    send_trades(trade(0, 1.0), trade(0, 1.0, "B"), trade(0, 1.0, None), {"ticker": "A"})
    job.drain()
    before = dict(to_sorted_tuples(stores.bars.read(spark), "ticker", "updated_at"))
    send_trades(trade(1, 2.0), {"ticker": "A", "trade_timestamp": 2**62})
    job.drain()
    after = dict(to_sorted_tuples(stores.bars.read(spark), "ticker", "updated_at"))
    assert after["A"] > before["A"] and after["B"] == before["B"]
    rejected = to_sorted_tuples(
        stores.rejected_trades.read(spark), "message_id", "reason"
    )
    assert rejected == [(3, "no_ticker"), (4, "no_time"), (6, "no_time")]


def test_bar_job_reads_topic_once_avoids_sort_and_evicts_rejects_from_state(
    spark, stores, checkpoint, send_trades, capsys
):
    job = prices.bar_job(
        spark,
        stores.trade_topic,
        stores.bars,
        checkpoint,
        quarantine=stores.rejected_trades,
    )
    send_trades(trade(0, 1.0), trade(1, 2.0), trade(99 * SECONDS_PER_HOUR, 1.0, None))
    (query,) = job.drain()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    query.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan

    send_trades(trade(2, 3.0), trade(25 * SECONDS_PER_HOUR, 4.0))
    assert count_state_rows(job.drain()) == 1
    assert to_sorted_tuples(stores.bars.read(spark), "close") == [(3.0,), (4.0,)]
    assert to_sorted_tuples(stores.rejected_trades.read(spark), "message_id") == [(3,)]


def test_stream_join_emits_each_match_once_and_evicts_expired_state(
    spark, stores, checkpoint, send_trades, send_news, each_state_store
):
    def run_job(sink=stores.pair_alerts, **options):
        topics = stores.trade_topic, stores.news_topic
        return correlate.news_alert_job(
            spark, *topics, sink, checkpoint, **options
        ).drain()

    send_news(article(0, "first"))
    send_trades(
        trade(-0.001, 1.0), trade(0, 2.0), trade(600, 3.0), trade(600, 4.0, "B")
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job(FailAfterWriteSink(stores.pair_alerts))
    run_job()
    send_news(article(500, "second"), article(-1300, "too late"))
    send_trades(trade(900, 5.0), trade(900.001, 6.0), trade(-1000, 7.0))
    run_job(salt_ways=7)
    assert to_sorted_tuples(stores.pair_alerts.read(spark), "headline", "price") == [
        *(("first", price) for price in (2.0, 3.0, 5.0)),
        *(("second", price) for price in (3.0, 5.0, 6.0)),
    ]

    send_news(article(9 * SECONDS_PER_HOUR, "much later", "B"))
    send_trades(trade(9 * SECONDS_PER_HOUR, 8.0))
    # State holds one copy of an article per salt value in each of the two time buckets it spans.
    state_rows_per_article = 2 * int(Path(checkpoint, "salt-ways").read_text())
    assert count_state_rows(run_job()) == 1 + state_rows_per_article


def test_partitions_beyond_core_count_do_not_increase_salt_factor(spark, stores):
    def get_salt_factor(num_partitions):
        checkpoint = stores.checkpoint(f"over-{num_partitions}")
        topics = stores.trade_topic, stores.news_topic
        with patch.object(correlate, "state_partitions", return_value=num_partitions):
            correlate.news_alert_job(spark, *topics, stores.pair_alerts, checkpoint)
        return int(Path(checkpoint, "salt-ways").read_text())

    num_cores = spark.sparkContext.defaultParallelism
    assert get_salt_factor(100 * num_cores) == get_salt_factor(num_cores)


def test_anomaly_job_scores_only_complete_bars_against_recovered_baseline(
    spark, stores, checkpoint, send_trades
):
    job = prices.anomaly_job(spark, stores.trade_topic, stores.bar_alerts, checkpoint)
    closes = {0: 101.0, 60: 99.0, 120: 100.0, 600: 150.0}
    send_trades(
        *(
            t
            for ts, close in closes.items()
            for t in (trade(ts, 100.0), trade(ts, close))
        )
    )
    job.drain()
    assert to_sorted_tuples(stores.bar_alerts.read(spark)) == []
    send_trades(trade(659, 110.0))
    job.finish()
    assert to_sorted_tuples(
        stores.bar_alerts.read(spark), "event_time", "headline"
    ) == [(micros(660), "Statistical anomaly: 10.00% move (z-score 10.00)")]


def test_previous_closes_are_recovered_after_restart(
    spark, stores, checkpoint, send_trades
):
    job = prices.price_change_job(
        spark, stores.trade_topic, stores.price_alerts, checkpoint
    )
    send_trades(trade(0, 100.0), trade(0, 100.0, "B"), trade(299, 200.0))
    job.drain()
    send_trades(trade(300, 150.0), trade(36 * 60, 150.0, "B"))
    job.finish()
    alerts = to_sorted_tuples(stores.price_alerts.read(spark))
    assert alerts == [("A", micros(300), 150.0, micros(0), 100.0, 50.0)]


def test_each_article_is_reported_once_after_its_15_minute_window_closes(
    spark, stores, checkpoint, send_trades, send_news
):
    topics = stores.trade_topic, stores.news_topic
    job = correlate.news_reaction_job(spark, *topics, stores.news_reactions, checkpoint)

    def read_reactions():
        return to_sorted_tuples(
            stores.news_reactions.read(spark), "ticker", "trade_count", "first_trade_at"
        )

    send_news(article(0, "traded on"), article(0, "ignored", "B"))
    send_trades(trade(-0.001, 1.0), trade(10.5, None))
    job.drain()
    assert read_reactions() == []
    send_news(article(2 * SECONDS_PER_HOUR, "still open", "C"))
    send_trades(
        trade(900, 1.0), trade(900.001, 1.0), trade(2 * SECONDS_PER_HOUR, 1.0, "C")
    )
    job.drain()
    completed_reactions = [("A", 2, micros(10.5)), ("B", 0, None)]
    assert read_reactions() == completed_reactions
    job.finish()
    assert read_reactions() == [
        *completed_reactions,
        ("C", 1, micros(2 * SECONDS_PER_HOUR)),
    ]


def test_late_arriving_news_joins_its_bar(
    spark, stores, checkpoint, send_trades, send_news
):
    scorer = Lexicon(spark.createDataFrame(LEXICON, schemas.LEXICON))
    scores = stores.sentiment
    moves = stores.sentiment_moves

    def run_jobs():
        news.sentiment_job(
            spark, stores.news_topic, scores, checkpoint, scorer=scorer
        ).drain()
        correlate.sentiment_move_job(
            spark, stores.trade_topic, scores, moves, checkpoint
        ).drain()

    send_trades(trade(60, 100.0), trade(61, 150.0), trade(1000, 1.0, "B"))
    send_news(article(0, "meh"), article(1000, "meh", "C"))
    run_jobs()
    send_news(article(119, "bad"), article(120, "good"))
    run_jobs()
    assert to_sorted_tuples(moves.read(spark)) == [
        ("A", micros(60), 50.0, 2, pytest.approx(-0.5423 / 2))
    ]


def test_sliding_windows_and_message_counts_resume_after_restart(
    spark, stores, send_trades
):
    topic = stores.trade_topic
    checkpoint = stores.checkpoint
    jobs = prices.sliding_volatility_job(
        spark, topic, stores.volatility, checkpoint("windows")
    )
    jobs += monitoring.throughput_job(
        spark, {"t": topic}, stores.throughput, checkpoint("counts")
    )
    for record in trade(10, 1.0), trade(20, 3.0, volume=3):
        send_trades(record)
        jobs.drain()
    windows = to_sorted_tuples(
        stores.volatility.read(spark), "trade_count", "stddev_price", "vwap"
    )
    assert windows == [(2, pytest.approx(2**0.5), 2.5)] * 6
    assert to_sorted_tuples(
        stores.throughput.read(spark), "window_start", "messages"
    ) == [(micros(0), 2)]


def test_url_dedup_state_is_retained_for_two_days_and_evicted_later(
    spark, stores, checkpoint, send_news
):
    job = news.news_dedup_job(spark, stores.news_topic, stores.clean_news, checkpoint)
    for hour, urls in (
        (0, ["a", "a", "", None, "b"]),
        (48, ["a", "c", "c"]),
        (300, ["d"]),
    ):
        send_news(
            *(article(0, "text", url=url) for url in urls),
            appended=hour * SECONDS_PER_HOUR,
        )
        queries = job.drain()
    deduplicated = to_sorted_tuples(stores.clean_news.read(spark), "message_id", "url")
    assert deduplicated == [(1, "a"), (5, "b"), (7, "c"), (9, "d")]
    assert count_state_rows(queries) == 2


def test_news_ingest_deduplicates_urls_across_restarts(
    spark, stores, checkpoint, awkward_dir
):
    polls = AppendTable(f"{stores.root}/polls", schemas.POLLS)
    report_sinks = {"failures": stores.failed_polls, "report": stores.headlines_sent}
    batches = split_into_thirds(read_table(spark, awkward_dir, "news_polls"), "poll_id")
    for batch_id, batch_df in enumerate(batches):
        polls.write(batch_df, str(batch_id))
        ingest.news_ingest_job(
            spark, polls, stores.news_topic, checkpoint, **report_sinks
        ).drain()

    expected = view("feed_news", awkward_dir)
    published_df = decode(stores.news_topic.read(spark), NEWS_TOPIC)
    assert to_sorted_tuples(published_df, "url", "message_id") == sorted(
        zip(expected.url, expected.poll_id)
    )
    assert stores.headlines_sent.read(spark).agg(F.sum("new_headlines")).first()[
        0
    ] == len(expected)
    assert (
        stores.failed_polls.read(spark).count()
        == (~view("polls", awkward_dir).succeeded).sum()
    )


@pytest.mark.parametrize("starting, first_id", [("earliest", 1), (1, 2), ("latest", 3)])
def test_starting_offset_applies_only_without_checkpoint(
    spark, stores, checkpoint, send_trades, starting, first_id
):
    topic = stores.trade_topic
    sink = stores.landed_trades
    for _ in range(2):
        send_trades(trade(0, 1.0), trade(0, 2.0))
        replay.trade_landing_job(
            spark, topic, sink, checkpoint, starting=starting
        ).drain()
    assert to_sorted_tuples(sink.read(spark), "message_id") == [
        (id_,) for id_ in range(first_id, 5)
    ]
