"""Score news sentiment with a lexicon or a user-supplied model, and report on the scores."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.analytics.news import published_millis
from tradestream.functions import tone
from tradestream.functions.clock import DAY, HOUR, SECOND, window_start
from tradestream.functions.text import article_text, has_text, lowercase_tokens, words
from tradestream.operators.quantiles import weighted_quantiles
from tradestream.operators.trailing import TrailingAggregate, with_trailing_aggregates

LABELS = ("negative", "neutral", "positive")
# Scores with an absolute value strictly below this threshold agree with a neutral label.
NEUTRAL_BAND = 0.3
# Maximum number of terms to compile into the query plan (about 5 MB).
MAX_TERMS = 100_000

# Takes a batch of texts and returns one score per text.
Scorer = Callable[[pd.Series], ArrayLike]


class Lexicon:
    """Sentiment scorer that applies scoring rules to a table of ``term``, ``kind`` and ``valence``.

    The terms are compiled into a single expression, which avoids a shuffle and works in both batch
    and streaming queries. The expression is sent to every task, so a table with more than
    ``max_terms`` terms raises ``ValueError``.
    """

    def __init__(
        self,
        terms: DataFrame,
        rules: tone.ScoringRules = tone.PLAIN_SUM,
        max_terms: int = MAX_TERMS,
    ):
        rows = terms.take(max_terms + 1)
        if len(rows) > max_terms:
            raise ValueError(f"the lexicon has more than max_terms={max_terms} terms")
        entries = {row.term: tone.LexiconEntry(row.kind, row.valence) for row in rows}
        self._rules = rules
        self._entries = {**rules.vocabulary, **entries}

    def score(self, news: DataFrame) -> DataFrame:
        """Add a ``sentiment_score`` column computed from ``headline`` and ``summary``."""
        tokens = F.col("_tokens")
        lookup_entry = tone.build_entry_lookup(self._entries)
        df = news.withColumn(
            "_tokens", self._rules.tokenize(article_text(), self._entries)
        )
        df = df.withColumn(
            "_entries", F.transform(lowercase_tokens(tokens), lookup_entry)
        )
        total = self._rules.total(article_text(), tokens, F.col("_entries"))
        return df.select(
            *news.columns, tone.compound_score(total).alias("sentiment_score")
        )


class ModelScorer:
    """Sentiment scorer backed by a user-supplied model. ``load_scorer`` runs once per task."""

    def __init__(self, load_scorer: Callable[[], Scorer]):
        self._load = load_scorer

    def score(self, news: DataFrame) -> DataFrame:
        """Add a ``sentiment_score`` column from ``headline`` and ``summary``, as `Lexicon` does."""
        load_scorer = self._load

        @F.pandas_udf("double")
        def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scorer = load_scorer()
            for texts in batches:
                yield pd.Series(np.asarray(scorer(texts), dtype=float))

        return news.withColumn("sentiment_score", score_batches(article_text()))


def punctuation_balance(texts: pd.Series) -> pd.Series:
    """Score texts by comparing exclamation and question mark counts (a minimal `Scorer`)."""
    exclamations = texts.str.count("!")
    questions = texts.str.count(r"\?")
    return (exclamations - questions) / (exclamations + questions + 1)


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return the ``label`` of each article on which all annotators agree."""
    return (
        labels.groupBy("news_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where((F.col("label") == F.col("other")) & F.col("label").isin(*LABELS))
        .drop("other")
    )


def label_agreement(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Report how often scores agree with each label and how often they are exactly zero."""
    label = F.col("label")
    score = F.col("sentiment_score")
    matches_label = (
        F.when(label == "positive", score > 0)
        .when(label == "negative", score < 0)
        .otherwise(F.abs(score) < NEUTRAL_BAND)
    )
    return (
        scored.join(labels.where(label.isin(*LABELS)).distinct(), "news_id")
        .groupBy(label)
        .agg(
            F.count("*").alias("articles"),
            F.count_if(matches_label).alias("agreeing"),
            F.count_if(score == 0).alias("zero_scored"),
            (F.count_if(matches_label) / F.count("*")).alias("agreement"),
            F.avg(score).alias("avg_score"),
        )
    )


def hourly_sentiment(scored_articles: DataFrame) -> DataFrame:
    """Aggregate sentiment by ticker and UTC hour, with a trailing 24-hour mean over articles."""
    score = F.col("sentiment_score")
    hourly_stats = scored_articles.groupBy(
        "ticker", window_start(published_millis(), HOUR).alias("window_start")
    ).agg(
        F.count("*").alias("articles"),
        F.count_if(score > 0).alias("positive_articles"),
        F.count_if(score < 0).alias("negative_articles"),
        F.avg(score).alias("avg_score"),
    )
    trailing_aggs = {
        "_total": TrailingAggregate(
            F.sum(F.col("avg_score") * F.col("articles")), 23 * HOUR
        ),
        "_articles": TrailingAggregate(F.sum("articles"), 23 * HOUR),
    }
    return with_trailing_aggregates(hourly_stats, trailing_aggs, block=30 * DAY).select(
        *hourly_stats.columns,
        (F.col("_total") / F.col("_articles")).alias("avg_score_24h"),
    )


def source_scorecard(scored: DataFrame, late_after_s: int = 1200) -> DataFrame:
    """Summarise record counts, ingestion delay and average sentiment for each publisher."""
    delay = F.col("delay_s")
    records = scored.where(F.col("source").isNotNull()).withColumn(
        "delay_s",
        (F.col("received_at") - F.col("published_at") * float(SECOND)) / SECOND,
    )
    totals = records.groupBy("source").agg(
        F.count("*").alias("records"),
        F.count_distinct(F.when(has_text(F.col("url")), F.col("url"))).alias(
            "distinct_urls"
        ),
        F.count_if(delay > late_after_s).alias("late_records"),
        F.avg("sentiment_score").alias("avg_score"),
    )
    delay_minutes = F.floor(delay / 60)
    medians = weighted_quantiles(
        records, ["source"], "delay_s", {"median_delay_s": 0.5}, band=delay_minutes
    )
    return totals.join(medians, "source", "left").select(
        "source",
        "records",
        "distinct_urls",
        "median_delay_s",
        "late_records",
        "avg_score",
    )


def learn_lexicon(
    news: DataFrame, labels: DataFrame, known_terms: DataFrame, min_articles: int = 5
) -> DataFrame:
    """Weight terms by the smoothed log ratio of their rates in positive and negative articles."""
    non_neutral_labels = get_unanimous_labels(labels).where(F.col("label") != "neutral")
    labelled = news.join(non_neutral_labels, "news_id")
    label_counts = [
        F.count_if(F.col("label") == label).alias(f"{label}_articles")
        for label in ("positive", "negative")
    ]
    totals = labelled.agg(F.struct(*label_counts)).scalar()

    def log_rate(name: str) -> Column:
        return F.log((F.col(name) + 1) / (totals[name] + 2))

    return (
        labelled.withColumn(
            "term", F.explode(F.array_distinct(lowercase_tokens(words(article_text()))))
        )
        .groupBy("term")
        .agg(*label_counts)
        .where(F.col("positive_articles") + F.col("negative_articles") >= min_articles)
        .withColumn(
            "weight", log_rate("positive_articles") - log_rate("negative_articles")
        )
        .join(
            known_terms.select("term", F.lit(True).alias("in_lexicon")), "term", "left"
        )
        .fillna({"in_lexicon": False})
    )
