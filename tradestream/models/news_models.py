"""News classifiers for sentiment (trained on reader labels) and direction (trained on prices)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestream.analytics.correlate import price_impact
from tradestream.analytics.news import distinct_articles
from tradestream.analytics.sentiment import LABELS, get_unanimous_labels
from tradestream.models.text_classifier import TextClassifier, split_name

# Price moves are far noisier than reader labels, so the direction model is regularised more.
TONE_PENALTY = 0.003
DIRECTION_PENALTY = 0.1


def with_labels(news: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the unanimous ``label`` and a ``split_name`` of 'train', 'test' or 'unlabelled'."""
    split = F.when(F.col("label").isNull(), "unlabelled").otherwise(split_name())
    return news.join(get_unanimous_labels(labels), "news_id", "left").withColumn(
        "split_name", split
    )


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split_name") == "train")


def fit_tone(labelled_news: DataFrame, path: str) -> TextClassifier:
    """Fit a text classifier for ``label`` on the 'train' rows and save it to ``path``."""
    target = F.array_position(F.lit(list(LABELS)), F.col("label")) - 1
    return TextClassifier.fit(
        _filter_training_rows(labelled_news), target, len(LABELS), TONE_PENALTY, path
    )


def predict_tone(model: TextClassifier, news: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its probability as ``confidence``. Supports streaming."""
    confidence = F.array_max("probabilities")
    label_position = F.array_position("probabilities", confidence).cast("int")
    return model.predict(news).select(
        *news.columns,
        F.element_at(F.lit(list(LABELS)), label_position).alias("predicted"),
        confidence.alias("confidence"),
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the 'test' rows, or None if there are none."""
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    return (
        predictions.filter(F.col("split_name") == "test")
        .agg(F.avg(is_correct))
        .first()[0]
    )


def with_outcomes(trades: DataFrame, news: DataFrame) -> DataFrame:
    """Return distinct articles that have before and after prices, with ``went_up`` and their split."""
    return (
        price_impact(trades, distinct_articles(news, "headline", "summary"))
        .dropna(subset=["price_before", "price_after"])
        .select(
            "news_id",
            "ticker",
            "headline",
            "summary",
            split_name().alias("split_name"),
            (F.col("price_after") > F.col("price_before")).alias("went_up"),
        )
    )


def fit_direction(outcomes: DataFrame, path: str) -> TextClassifier:
    """Fit a text classifier for ``went_up`` on the 'train' rows and save it to ``path``."""
    return TextClassifier.fit(
        _filter_training_rows(outcomes), F.col("went_up"), 2, DIRECTION_PENALTY, path
    )


def predict_direction(model: TextClassifier, news: DataFrame) -> DataFrame:
    """Add ``up_probability``. Supports streaming."""
    up_probability = F.col("probabilities")[1].alias("up_probability")
    return model.predict(news).select(*news.columns, up_probability)


def held_out_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on the 'test' rows, or None unless both classes are present.

    Probabilities are rounded to four decimal places, so the curve has at most 10,001 points.
    """
    score_bins = (
        predictions.filter(F.col("split_name") == "test")
        .groupBy("split_name", F.round("up_probability", 4).alias("level"))
        .agg(
            F.count_if("went_up").alias("ups"),
            F.count_if(~F.col("went_up")).alias("downs"),
        )
    )
    score_window = Window.partitionBy("split_name").orderBy("level")
    negatives_below = F.sum("downs").over(score_window) - F.col("downs") / 2
    total_pairs = F.sum("ups").cast("double") * F.sum("downs")
    concordant_counts = score_bins.withColumn("wins", F.col("ups") * negatives_below)
    return concordant_counts.agg(F.try_divide(F.sum("wins"), total_pairs)).first()[0]
