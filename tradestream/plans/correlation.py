"""Plans that correlate trades with preceding news and prices."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.analytics import correlate
from tradestream.analytics.bars import build_bars_with_pct_move
from tradestream.analytics.news import distinct_articles
from tradestream.analytics.sentiment import Lexicon
from tradestream.models import news_models
from tradestream.sinks.stores import Stores
from tradestream.sources.streams import Source
from tradestream.sources.tables import read_table, table_source
from tradestream.storage import materialize, unique_folder_path, unique_work_path
from tradestream.streaming import replay
from tradestream.streaming.correlate import (
    news_alert_job,
    news_reaction_job,
    sentiment_move_job,
)
from tradestream.streaming.news import sentiment_job

log = logging.getLogger(__name__)

_ELEMENT_INDEXES = ("trade_element_index", "news_element_index")


def _read_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trades"), read_table(
        spark, data_dir, "news_articles"
    )


def _load_trades_and_scored_articles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    # Score before deduplicating: scoring duplicates is cheaper than shuffling the article text.
    scored_df = lexicon.score(read_table(spark, data_dir, "news_articles"))
    return read_table(spark, data_dir, "trades"), distinct_articles(
        scored_df, "sentiment_score"
    )


def _get_topic_sources(data_dir: str) -> tuple[Source, Source]:
    return table_source(data_dir, "trade_messages"), table_source(
        data_dir, "news_messages"
    )


def trade_news_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived trade to all news for its ticker from the preceding 15 minutes."""
    return correlate.trade_news_pairs(*_read_archives(spark, data_dir))


def trade_latest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with the latest article in the preceding 15 minutes and its sentiment."""
    return correlate.tag_with_latest_news(
        *_load_trades_and_scored_articles(spark, data_dir)
    )


def price_change_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the price five minutes earlier."""
    return correlate.price_changes(read_table(spark, data_dir, "trades"))


def news_driven_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with a significant price move that recent news could explain."""
    trades_df, news_df = _read_archives(spark, data_dir)
    return correlate.news_driven_moves(
        build_bars_with_pct_move(trades_df), distinct_articles(news_df, "headline")
    )


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price and volume in the 15 minutes after each article with their prior levels."""
    trades_df, news_df = _read_archives(spark, data_dir)
    return (
        correlate.price_impact(trades_df, distinct_articles(news_df))
        .withColumn("published_at", F.timestamp_seconds("published_at"))
        .withColumnRenamed("published_at", "news_time")
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between news sentiment and subsequent returns per ticker."""
    return correlate.sentiment_return_correlation(
        *_load_trades_and_scored_articles(spark, data_dir)
    )


def news_direction_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model on past price reactions to predict whether the price rises after an article."""
    out_dir = out_dir or unique_work_path(spark, "direction-model")
    outcomes_df, _ = materialize(
        news_models.with_outcomes(*_read_archives(spark, data_dir)), "outcomes"
    )
    model_path = unique_folder_path(f"{out_dir}/models", "direction")
    model = news_models.fit_direction(outcomes_df, model_path)
    predictions_df = news_models.predict_direction(model, outcomes_df).drop(
        "headline", "summary"
    )
    auc = news_models.held_out_auc(predictions_df)
    log.info(
        "saved the model in %s; its test area under the ROC curve is %s",
        model_path,
        auc,
    )
    return predictions_df


def stream_news_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the trade and news topics, writing alerts for trades within 15 minutes after news."""
    stores = Stores(out_dir or unique_work_path(spark, "news-alerts"))
    checkpoint = stores.checkpoint("pairs")
    news_alert_job(
        spark, *_get_topic_sources(data_dir), stores.pair_alerts, checkpoint
    ).drain()
    return stores.pair_alerts.read(spark).drop(*_ELEMENT_INDEXES)


def stream_news_alerts_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay both topics, restarting the join from its checkpoint halfway through.

    Rows buffered in the join state still match after the restart; late rows do not.
    """
    stores = Stores(out_dir or unique_work_path(spark, "news-alerts-restart"))
    trades_df = read_table(spark, data_dir, "trade_messages")
    midpoint = replay.halfway(trades_df)
    news_batches = replay.cut(read_table(spark, data_dir, "news_messages"), midpoint)
    for batch_name, trade_batch_df in replay.cut(trades_df, midpoint).items():
        stores.trade_topic.write(trade_batch_df, batch_name)
        stores.news_topic.write(news_batches[batch_name], batch_name)
        topics = stores.trade_topic, stores.news_topic
        news_alert_job(
            spark, *topics, stores.pair_alerts, stores.checkpoint("pairs")
        ).drain()
    return stores.pair_alerts.read(spark).drop(*_ELEMENT_INDEXES, "alert_type")


def stream_news_reaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the streamed trades that follow each article, including articles with no trades."""
    stores = Stores(out_dir or unique_work_path(spark, "news-reactions"))
    checkpoint = stores.checkpoint("news-reactions")
    news_reaction_job(
        spark, *_get_topic_sources(data_dir), stores.news_reactions, checkpoint
    ).finish()
    return stores.news_reactions.read(spark).drop(*_ELEMENT_INDEXES)


def stream_sentiment_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join per-minute price moves from the trade topic with the sentiment of preceding news."""
    stores = Stores(out_dir or unique_work_path(spark, "sentiment-moves"))
    trade_source, news_source = _get_topic_sources(data_dir)
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    scores_table = stores.sentiment
    moves_table = stores.sentiment_moves
    sentiment_job(
        spark, news_source, scores_table, stores.checkpoint("sentiment"), scorer=lexicon
    ).drain()
    sentiment_move_job(
        spark,
        trade_source,
        scores_table,
        moves_table,
        stores.checkpoint("sentiment-moves"),
    ).drain()
    return moves_table.read(spark)
