"""Check physical plans and task distribution for scalability on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, to_sorted_tuples
from tradestream.analytics import alerts, correlate, quality, volatility
from tradestream.analytics.topics import TRADE_TOPIC, decode
from tradestream.analytics.trades import in_basket, filter_priced_trades
from tradestream.operators.combine import lookup_join
from tradestream.plans import all_plans
from tradestream.session import temporary_settings
from tradestream.sources.basket import read_basket
from tradestream.sources.tables import read_table

PLANS = all_plans()


@pytest.fixture
def explain(spark, sample_dir, capsys):
    """Yield a function that returns a query's physical plan, with auto-broadcast disabled."""

    def get_physical_plan(query):
        df = PLANS[query](spark, sample_dir) if isinstance(query, str) else query
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with temporary_settings(spark, settings):
        yield get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "trade_news_pairs",
        "trade_latest_news",
        "price_change_5min",
        "news_driven_moves",
        "news_price_impact",
        "anomaly_news_attribution",
        "anomaly_threshold_backtest",
        "basket_correlation",
        "basket_index",
        "feed_gaps",
        "alert_cooldown",
        "ticker_dashboard",
    ],
)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(explain, name):
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange", explain(name))


@pytest.mark.parametrize(
    "name", ["trade_news_pairs", "trade_latest_news", "zscore_history", "volume_spikes"]
)
def test_each_ticker_is_partitioned_by_time(explain, name):
    plan = explain(name)
    assert "hashpartitioning(" in plan
    assert not re.search(r"hashpartitioning\(ticker, \d+\)|SinglePartition", plan)


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample_dir, explain):
    decoded_df = decode(read_table(spark, sample_dir, "trade_messages"), TRADE_TOPIC)
    parse_nodes = [
        node
        for node in explain(filter_priced_trades(decoded_df)).splitlines()
        if "from_json" in node
    ]
    assert len(parse_nodes) == 1 and "Generate" in parse_nodes[0]


@pytest.mark.parametrize("name", ["sentiment_rule_scores", "sentiment_full_rules"])
def test_lexicon_scoring_avoids_python_udfs_and_shuffles(explain, name):
    assert not re.search("Python|Exchange", explain(name))


def test_lateness_audit_scans_feed_once_for_blocks_and_once_for_rows(
    spark, sample_dir, explain
):
    trades = read_table(spark, sample_dir, "trades")
    audit_df = quality.lateness(trades, "trade_id", F.col("trade_timestamp"))
    audit_df.collect()
    assert explain(audit_df).partition("== Initial Plan ==")[0].count("FileScan") == 2


def test_anomaly_check_scans_only_recent_bars(explain):
    assert "GreaterThanOrEqual(window_start," in explain("latest_zscores")


def test_configured_basket_filter_avoids_shuffle(spark, sample_dir, tmp_path, capsys):
    (tmp_path / "basket.yaml").write_text("tickers: [A, B]")
    basket = read_basket(spark, f"{tmp_path}/basket.yaml")
    in_basket(read_table(spark, sample_dir, "trades"), basket).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_reads_partitioned_input_tables(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "news_labels")
    writer = labels.withColumn("year", F.lit(2026)).write.partitionBy("year", "label")
    writer.parquet(f"{tmp_path}/news_labels.parquet")
    assert_tables_equal(read_table(spark, str(tmp_path), "news_labels"), labels)


@pytest.fixture
def burst(spark):
    """Return skewed trades (also usable as alerts), half sharing one ticker and millisecond."""
    return spark.range(80_000, numPartitions=8).selectExpr(
        "id AS trade_id",
        "'HOT' AS ticker",
        "if(id % 2 = 0, 0, id * 1000) AS trade_timestamp",
        "double(1 + id % 7) AS price",
        "1L AS volume",
        "id AS alert_id",
        "timestamp_millis(trade_timestamp) AS event_time",
        "string(NULL) AS headline",
        "string(NULL) AS alert_type",
    )


def test_skewed_sort_is_distributed_across_tasks(spark, burst):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        runs = volatility.price_runs(burst).withColumn("task", F.spark_partition_id())
        trades_per_task = dict(
            to_sorted_tuples(runs.groupBy("task").sum("trade_count"))
        ).values()
    assert sum(trades_per_task) == 80_000 and max(trades_per_task) < 20_000


def with_group_sizes(trades):
    return lookup_join(
        trades, trades.groupBy("trade_timestamp").count(), ["trade_timestamp"]
    )


def with_hourly_news(trades):
    news = trades.sparkSession.range(30).selectExpr(
        "id AS news_id",
        "'HOT' AS ticker",
        "'text' AS headline",
        "id * 3600 AS published_at",
    )
    return correlate.trade_news_pairs(trades, news)


@pytest.mark.parametrize(
    "query",
    [
        with_group_sizes,
        with_hourly_news,
        quality.bad_prints,
        correlate.price_changes,
        alerts.episodes,
    ],
)
def test_aqe_splits_skewed_join_partitions(spark, burst, explain, query):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_settings):
        result_df = query(burst)
        result_df.toArrow()
        assert "skew=true" in explain(result_df)
