"""Plans for news sentiment scoring, evaluation and model training."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradestream import schemas
from tradestream.analytics import sentiment
from tradestream.analytics.news import distinct_articles
from tradestream.analytics.sentiment import Lexicon, ModelScorer, Scorer
from tradestream.functions.text import article_text
from tradestream.functions.tone import CORE_RULES, FULL_RULES, PLAIN_SUM, ScoringRules
from tradestream.models import news_models
from tradestream.sinks.stores import Stores
from tradestream.sinks.tables import replace_snapshot
from tradestream.sources.tables import read_table, table_source
from tradestream.storage import unique_folder_path, unique_work_path
from tradestream.streaming.news import sentiment_job

log = logging.getLogger(__name__)


def _load_lexicon(
    spark: SparkSession, data_dir: str, rules: ScoringRules = PLAIN_SUM
) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "sentiment_lexicon"), rules)


def _score_archive(
    spark: SparkSession, data_dir: str, rules: ScoringRules = PLAIN_SUM
) -> DataFrame:
    return _load_lexicon(spark, data_dir, rules).score(
        read_table(spark, data_dir, "news_articles")
    )


def stream_news_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each message in the news topic and append it to the sentiment table."""
    stores = Stores(out_dir or unique_work_path(spark, "sentiment"))
    sentiment_job(
        spark,
        table_source(data_dir, "news_messages"),
        stores.sentiment,
        stores.checkpoint("sentiment"),
        scorer=_load_lexicon(spark, data_dir),
    ).drain()
    return stores.sentiment.read(spark).drop("element_index")


def sentiment_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scorer: Lexicon | ModelScorer | None = None,
) -> DataFrame:
    """Score the full archive and overwrite its sentiment table, e.g. after a lexicon change.

    If provided, ``scorer`` (such as a pretrained model) overrides the lexicon in ``data_dir``.
    """
    out_dir = out_dir or unique_work_path(spark, "sentiment-backfill")
    scorer = scorer or _load_lexicon(spark, data_dir)
    scored_df = scorer.score(read_table(spark, data_dir, "news_articles"))
    output_df = scored_df.select("news_id", *schemas.SCORED_NEWS.names)
    return replace_snapshot(output_df, f"{out_dir}/tables/archived_sentiment")


def sentiment_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles with capitalisation, booster, negation, contrast and punctuation rules."""
    return _score_archive(spark, data_dir, CORE_RULES).select(
        "news_id", "sentiment_score"
    )


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles with all rules, including idioms, emoticons and special negation phrases."""
    return _score_archive(spark, data_dir, FULL_RULES).select(
        "news_id", "sentiment_score"
    )


def brief_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score informal market comments with the full rule set and a lexicon that includes slang."""
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_full_lexicon"), FULL_RULES)
    scored_df = lexicon.score(read_table(spark, data_dir, "news_briefs"))
    return scored_df.select("news_id", *schemas.SCORED_NEWS.names)


def sentiment_custom_scorer(
    spark: SparkSession,
    data_dir: str,
    load_scorer: Callable[[], Scorer] = lambda: sentiment.punctuation_balance,
) -> DataFrame:
    """Score articles with a caller-supplied text model."""
    scored_df = ModelScorer(load_scorer).score(
        read_table(spark, data_dir, "news_articles")
    )
    return scored_df.select(
        "news_id", article_text().alias("scored_text"), "sentiment_score"
    )


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lexicon's agreement with human labels and how often it detects no sentiment."""
    labels_df = read_table(spark, data_dir, "news_labels")
    return sentiment.label_agreement(_score_archive(spark, data_dir), labels_df)


def ticker_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per ticker and hour, with a trailing 24-hour mean."""
    articles_df = distinct_articles(_score_archive(spark, data_dir), "sentiment_score")
    return sentiment.hourly_sentiment(articles_df)


def news_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare publishers by article count, latency and sentiment."""
    return sentiment.source_scorecard(_score_archive(spark, data_dir))


def learned_finance_lexicon(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn term weights from labelled news to find finance terms missing from the lexicon."""
    out_dir = out_dir or unique_work_path(spark, "learned-lexicon")
    weights_df = sentiment.learn_lexicon(
        read_table(spark, data_dir, "news_articles"),
        read_table(spark, data_dir, "news_labels"),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )
    return replace_snapshot(weights_df, f"{out_dir}/tables/learned_lexicon")


def finance_sentiment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled news, save it, and apply it to the whole archive."""
    out_dir = out_dir or unique_work_path(spark, "tone-model")
    labelled_df = news_models.with_labels(
        read_table(spark, data_dir, "news_articles"),
        read_table(spark, data_dir, "news_labels"),
    )
    model_path = unique_folder_path(f"{out_dir}/models", "tone")
    model = news_models.fit_tone(labelled_df, model_path)
    predictions_df = news_models.predict_tone(model, labelled_df).select(
        "news_id", "split_name", "label", "predicted", "confidence"
    )
    predictions_df = replace_snapshot(
        predictions_df, f"{out_dir}/tables/predicted_tone"
    )
    accuracy = news_models.held_out_accuracy(predictions_df)
    log.info("saved the model in %s; its test accuracy is %s", model_path, accuracy)
    return predictions_df
