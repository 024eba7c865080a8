"""Tests for anomaly checks, alert polling and cursor-based alert delivery."""

import threading
from pathlib import Path

import pytest

from tests.builders import FailAfterWriteSink, alert, bar, micros, millis, create_df
from tests.compare import to_sorted_tuples
from tradestream import schemas
from tradestream.analytics.anomalies import score_latest
from tradestream.analytics.bars import with_pct_move
from tradestream.sinks.tables import AppendTable
from tradestream.streaming import alerting
from tradestream.streaming.jobs import periodically


def alerts(spark, *rows):
    return create_df(spark, schemas.STORED_ALERTS, list(rows))


@pytest.fixture
def bars(spark):
    """Return bars where, at second 2100, only JUMP's latest is anomalous against a valid baseline."""
    closes = {
        "JUMP": {-60: 900.0, 0: 101.0, 60: 99.0, 1980: 100.0, 2040: 900.0, 2100: 103.0},
        "BORDER": {0: 101.0, 60: 99.0, 120: 100.0, 2100: 102.0},
        "FLAT": {0: 100.0, 60: 100.0, 2100: 150.0},
        "SINGLE": {0: 101.0, 2100: 150.0},
        "UNPRICED": {0: 101.0, 60: 99.0, 2040: 150.0, 2100: None},
        "STALE": {0: 101.0, 60: 99.0, 120: 100.0, 180: 108.0},
    }
    rows = [
        bar(second, close, ticker)
        for ticker in closes
        for second, close in closes[ticker].items()
    ]
    return create_df(spark, schemas.STORED_BARS, rows)


def test_anomaly_check_appends_alerts_once_with_increasing_ids(spark, stores, bars):
    stores.alerts.restore(alerts(spark, alert(500, 0)))
    for _ in range(2):
        alerting.check_anomalies(bars, stores.alerts, stores.alerted_checks)
    (old_id, *_), (new_id, *new_fields) = to_sorted_tuples(stores.alerts.read(spark))
    headline = "Statistical anomaly: 3.00% move (z-score 3.00)"
    assert new_id > old_id == 500
    assert new_fields == ["JUMP", 103.0, headline, micros(2100), "statistical_anomaly"]


def test_stale_bar_alerts_once_when_deduplicated_by_bar(spark, stores):
    baseline_bars = [bar(60 * minute, 100.0 + minute % 2) for minute in range(20)]
    stale_df = create_df(spark, schemas.STORED_BARS, [*baseline_bars, bar(1200, 150.0)])
    for second in (1200, 1200, 1260, 1320):
        alerting.check_anomalies(
            stale_df, stores.bar_alerts, stores.alerted_checks, millis(second)
        )
        alerting.check_anomalies(
            stale_df, stores.alerts, stores.alerted_bars, millis(second)
        )
    assert stores.bar_alerts.read(spark).count() == 3
    assert to_sorted_tuples(stores.alerts.read(spark), "event_time") == [
        (micros(1200),)
    ]


def make_price_jump_bars(ticker, start=0):
    closes = {0: 101.0, 60: 99.0, 120: 100.0, 600: 110.0}
    return [bar(start + offset, close, ticker) for offset, close in closes.items()]


def test_rechecking_same_minute_stores_only_new_anomalies(spark, stores):
    for tickers in "A", "AB", "AB":
        bars_df = create_df(
            spark,
            schemas.STORED_BARS,
            [row for t in tickers for row in make_price_jump_bars(t)],
        )
        anomalies_df = alerting.check_anomalies(
            bars_df, stores.alerts, stores.alerted_bars
        )
        assert to_sorted_tuples(anomalies_df, "ticker") == list(zip(tickers))
        assert to_sorted_tuples(stores.alerts.read(spark), "ticker") == list(
            zip(tickers)
        )


@pytest.mark.parametrize("written", [False, True])
def test_anomaly_check_recovers_from_previous_crash(spark, stores, written):
    failing_sink = FailAfterWriteSink(stores.alerts if written else stores.bar_alerts)
    first, second = (
        create_df(spark, schemas.STORED_BARS, make_price_jump_bars("A") + extra_bars)
        for extra_bars in ([], make_price_jump_bars("B"))
    )
    with pytest.raises(OSError):
        alerting.check_anomalies(first, failing_sink, stores.alerted_bars)
    alerting.check_anomalies(second, stores.alerts, stores.alerted_bars, millis(660))
    assert to_sorted_tuples(stores.alerts.read(spark), "ticker") == [("A",), ("B",)]


def test_backlog_is_not_rescanned_per_page(spark, stores):
    stores.alerts.restore(alerts(spark, *(alert(id_, 0) for id_ in range(60))))
    sc = spark.sparkContext

    def count_spark_jobs(page_size):
        sent = []
        cursor = stores.cursor(f"pages-of-{page_size}")
        cursor.save(spark, alert_id=None)
        sc.setLocalProperty("spark.jobGroup.id", cursor.path)
        try:
            alerting.notify_new_alerts(
                spark, stores.alerts, cursor, sent.append, page_size
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert len(sent) == 60
        return len(sc.statusTracker().getJobIdsForGroup(cursor.path))

    assert 0 < count_spark_jobs(page_size=2) <= 2 * count_spark_jobs(page_size=60)


def test_backlog_order_is_preserved_across_fetches_and_crash(
    spark, stores, monkeypatch
):
    monkeypatch.setattr(alerting, "_MESSAGES_PER_FETCH", 20)
    ids = [n**5 for n in range(-40, 60)]
    stores.alerts.restore(alerts(spark, *(alert(id_, 0) for id_ in ids)).repartition(4))
    sent, cursor = [], stores.cursor("all")
    cursor.save(spark, alert_id=ids[9])

    def send_and_crash_once(message):
        sent.append(int(message.split('"')[1].split()[1]))
        if len(sent) == 37:
            raise SystemExit("made-up crash")

    with pytest.raises(SystemExit):
        alerting.notify_new_alerts(
            spark, stores.alerts, cursor, send_and_crash_once, 15
        )
    alerting.notify_new_alerts(spark, stores.alerts, cursor, send_and_crash_once, 15)
    assert sent == ids[10:47] + ids[40:]


def test_polling_and_anomaly_check_read_only_recent_partitions(spark, stores):
    alerts_table = AppendTable(f"{stores.root}/tables/alerts", schemas.STORED_ALERTS)
    alerted_bars_table = AppendTable(
        f"{stores.root}/tables/alerted_bars", schemas.BAR_ALERTS
    )
    past_seconds = [-3600 * hours for hours in range(8, 1, -1)]
    for index, second in enumerate([*past_seconds, 0]):
        for table in alerts_table, alerted_bars_table:
            rows = create_df(spark, table.schema, [alert(index, second)])
            table.write(rows, f"batch-{index}", now=millis(second))
    jump_bars = [
        row
        for second in [*past_seconds, 0]
        for row in make_price_jump_bars("A", second)
    ]
    stores.bars.write(create_df(spark, schemas.STORED_BARS, jump_bars), "all")
    sent, cursor = [], stores.cursor("all")
    alerting.notify_new_alerts(spark, stores.alerts, cursor, sent.append)

    # Corrupt the files in old partitions so that any attempt to read them fails.
    old_files = [
        file for file in Path(stores.root).rglob("*.parquet") if "T14" not in str(file)
    ]
    assert len(old_files) == 3 * len(past_seconds)
    for file in old_files:
        file.write_text("spoiled for the test")
    as_of = stores.bars.newest_start(spark)
    with stores.bars.snapshot(spark, millis(600 - 2100)) as recent_df:
        alerting.check_anomalies(recent_df, stores.alerts, stores.alerted_bars, as_of)
    alerting.notify_new_alerts(spark, stores.alerts, cursor, sent.append)
    assert len(sent) == 1 and "10.00% move (z-score 10.00)" in sent[0]


@pytest.mark.parametrize("exclude_self, mean", [(False, 2.0), (True, 0.0)])
def test_baseline_includes_stale_bar_unless_excluded(bars, exclude_self, mean):
    scored_df = score_latest(
        with_pct_move(bars), millis(2100), exclude_self=exclude_self
    )
    assert dict(to_sorted_tuples(scored_df, "ticker", "avg_move"))[
        "STALE"
    ] == pytest.approx(mean)


def test_poll_initializes_cursor_then_sends_latest_alerts_chronologically(
    spark, stores
):
    sent, cursor = [], stores.cursor("watcher")
    alerts_df = alerts(spark, *(alert(id_, -id_) for id_ in range(30)))
    assert (
        to_sorted_tuples(alerting.poll_alerts(alerts_df, cursor, sent.append))
        == sent
        == []
    )
    assert cursor.load(spark) == {"event_micros": micros(0), "alert_id": 0}

    def send_and_fail(message):
        sent.append(message.split('"')[1])
        raise ConnectionError("made-up outage")

    alerting.poll_alerts(alerts_df, cursor, send_and_fail)
    assert sent == [f"alert {id_}" for id_ in reversed(range(20))]


def test_poll_with_only_new_skips_already_sent_alerts(spark, stores):
    def poll(*rows):
        sent_df = alerting.poll_alerts(
            alerts(spark, *rows), stores.cursor("watcher"), only_new=True
        )
        return [id_ for _, id_ in to_sorted_tuples(sent_df, "send_order", "alert_id")]

    assert poll() == []
    assert poll(alert(1, 5)) == [1]
    assert poll(alert(1, 5), alert(2, 6), alert(3, 5)) == [3, 2]
    assert poll(alert(1, 5), alert(2, 6), alert(3, 5)) == []


def test_delivers_alerts_exactly_once_after_crash(spark, stores):
    cursor = stores.cursor("deliveries")
    initial_alerts = [alert(1, 0), alert(4, 0)]
    with pytest.raises(OSError):
        failing_sink = FailAfterWriteSink(stores.deliveries)
        alerting.deliver_new_alerts(
            alerts(spark, *initial_alerts), cursor, failing_sink
        )
    assert cursor.load(spark)["alert_id"] is None

    all_alerts_df = alerts(spark, *initial_alerts, alert(9, -5000))
    for expected in [(1, 1), (4, 2)], [(9, 1)], []:
        delivered_df = alerting.deliver_new_alerts(
            all_alerts_df, cursor, stores.deliveries
        )
        assert to_sorted_tuples(delivered_df, "alert_id", "send_order") == expected
    assert to_sorted_tuples(stores.deliveries.read(spark), "alert_id") == [
        (1,),
        (4,),
        (9,),
    ]


def test_feed_writes_each_alert_to_outbox_exactly_once(spark, stores, checkpoint):
    for batch_id in ("first", "second", "second"):
        stores.alerts.write(create_df(spark, schemas.ALERTS, [alert(0, 0)]), batch_id)
        alerting.alert_feed_job(spark, stores.alerts, stores.outbox, checkpoint).drain()
    stored_ids = to_sorted_tuples(stores.alerts.read(spark), "alert_id")
    assert len(stored_ids) == 2
    assert to_sorted_tuples(stores.outbox.read(spark), "alert_id") == stored_ids


def test_periodic_job_continues_after_failures(spark, checkpoint):
    calls = threading.Semaphore(0)

    def fail():
        calls.release()
        raise OSError("made-up outage")

    with periodically(spark, "work", 100, fail, checkpoint):
        assert all(calls.acquire(timeout=60) for _ in range(3))
    assert not spark.streams.active
