"""Tests for the output and idempotency of plans that write tables."""

import logging
from datetime import date

import pytest

from tests.awkward_data import write_tables
from tests.builders import millis, trade
from tests.compare import assert_tables_equal, to_sorted_tuples, view
from tradestream.analytics.bars import build_ohlc_bars
from tradestream.analytics.topics import TRADE_TOPIC, decode
from tradestream.plans import (
    alerts,
    ingest,
    rebuild,
    sentiment,
    system,
)
from tradestream.sinks.stores import Stores
from tradestream.sources.tables import read_table


def test_end_to_end_run_accounts_for_input_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    sent = []
    first_result = system.market_run_end_to_end(
        spark, awkward_dir, str(tmp_path), sent.append
    ).toArrow()
    assert len(sent) == 20
    assert_tables_equal(
        system.market_run_end_to_end(spark, awkward_dir, str(tmp_path), sent.append),
        first_result,
    )
    assert len(sent) == 20

    stores = Stores(str(tmp_path))
    reported_count = sum(
        count
        for (count,) in to_sorted_tuples(stores.trades_sent.read(spark), "messages")
    )
    assert reported_count == len(view("feed_trades", awkward_dir))
    reasons = set(to_sorted_tuples(stores.rejected_frames.read(spark), "reason"))
    assert reasons == {("unreadable",), ("no_ticker",), ("no_time",)}


def test_rebuild_accounts_for_every_trade(spark, awkward_dir, tmp_path):
    rebuild.market_rebuild_clean(spark, awkward_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/tables/clean_trades")
    removed_df = spark.read.parquet(f"{tmp_path}/quarantine/removed_trades")
    trade_ids = sorted(
        to_sorted_tuples(clean_df, "trade_id")
        + to_sorted_tuples(removed_df, "trade_id")
    )
    assert trade_ids == to_sorted_tuples(
        read_table(spark, awkward_dir, "trades"), "trade_id"
    )
    assert set(to_sorted_tuples(removed_df, "reason")) == set(
        zip(["unplaced", "repeated", "unusable", "outlier"])
    )


def test_alert_compaction_is_idempotent(spark, awkward_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tradestream")
    compacted_df = alerts.alert_store_compaction(spark, awkward_dir)
    compacted_df.write.parquet(f"{tmp_path}/stored_alerts.parquet")
    assert_tables_equal(
        alerts.alert_store_compaction(spark, str(tmp_path)), compacted_df
    )
    removed_count = len(view("stored_alerts", awkward_dir)) - compacted_df.count()
    assert [record.args for record in caplog.records] == [(removed_count,), (0,)]


def test_passed_and_failed_message_counts_sum_to_total(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "tradestream")
    failed_counts = dict(
        to_sorted_tuples(
            ingest.message_rejects(spark, awkward_dir).groupBy("topic").count()
        )
    )
    logged_counts = caplog.records[-1].args
    for topic, total in view("messages", awkward_dir).topic.value_counts().items():
        assert logged_counts[f"{topic}_failed"] == failed_counts[topic]
        assert logged_counts[f"{topic}_passed"] == total - failed_counts[topic]
