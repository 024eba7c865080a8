"""Compare statistical models with NumPy references and evaluate classifiers on held-out data."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_tables
from tests.compare import assert_tables_equal, to_pandas, view
from tradestream.functions.clock import DAY, MINUTE
from tradestream.models import behaviour, forecast, news_models
from tradestream.models.text_classifier import TextClassifier
from tradestream.plans import anomalies, correlation, sentiment
from tradestream.sources.tables import read_table

BAR_KEY = ["ticker", "window_start"]


def index_by_bar_key(df):
    return to_pandas(df).set_index(BAR_KEY).sort_index()


def test_mahalanobis_distances_match_numpy(spark, data_dir):
    expected = []
    for _, bars in view("minute_bars", data_dir).set_index(BAR_KEY).groupby("ticker"):
        if len(bars) >= 30:
            range_pct = (bars.high - bars.low) / bars.open * 100
            features = np.c_[bars.pct_move, range_pct, np.log1p(bars.total_volume)]
            centred = features - features.mean(axis=0)
            inverse_cov = np.linalg.inv(np.cov(features.T) + 1e-6 * np.eye(3))
            expected.append(
                pd.Series((centred @ inverse_cov * centred).sum(axis=1), bars.index)
            )
    expected = pd.concat(expected).sort_index()

    result = index_by_bar_key(anomalies.multivariate_bar_anomalies(spark, data_dir))
    assert result.distance_sq.to_dict() == pytest.approx(expected.to_dict())
    assert list(result.is_anomaly) == list(expected > 16.27)


def test_forecast_matches_least_squares(spark, data_dir):
    examples = []
    for _, bars in view("minute_bars", data_dir).set_index(BAR_KEY).groupby("ticker"):
        lag = np.subtract.outer(*[bars.start_ms.to_numpy()] * 2) // MINUTE
        masks = {
            name: (lag >= 1) & (lag <= lookback)
            for name, lookback in (("a", 5), ("b", 30))
        }
        actual = bars.pct_move.abs()
        means = {
            name: mask @ actual / mask.sum(axis=1).clip(1)
            for name, mask in masks.items()
        }
        rows = bars.assign(actual=actual, one=1.0, day=bars.start_ms // DAY, **means)
        examples.append(rows[masks["a"].any(axis=1)])
    examples = pd.concat(examples).sort_index()
    train = examples.query("day < day.max()")
    test = examples.query("day == day.max()")
    weights = np.linalg.lstsq(train[["one", "a", "b"]], train.actual)[0]

    result = index_by_bar_key(anomalies.volatility_forecast(spark, data_dir))
    assert result.actual.to_dict() == pytest.approx(test.actual.to_dict())
    assert list(result.forecast) == pytest.approx(
        list(test[["one", "a", "b"]] @ weights)
    )


def test_fit_returns_none_for_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id / 7 AS short", "id / 3 + 1 AS long", "id % 5 AS actual"
    )
    assert forecast.fit(df) is None


def test_clusters_are_compact_and_converged(spark, data_dir):
    bars = view("minute_bars", data_dir)
    ticker_days = bars.assign(size=bars.pct_move.abs()).groupby(
        ["ticker", bars.start_ms // DAY]
    )
    trade_counts = ticker_days.trade_count.sum()
    avg_trade_size = ticker_days.total_volume.sum() / trade_counts
    features = np.c_[
        np.log(trade_counts), np.log1p(avg_trade_size), ticker_days["size"].mean()
    ]
    features = features[ticker_days.size() >= 10]

    result = to_pandas(anomalies.ticker_behaviour_clusters(spark, data_dir))
    result = result.sort_values(["ticker", "trade_day"])
    np.testing.assert_allclose(result[list(behaviour.FEATURES)], features, atol=1e-9)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = result.cluster_id.to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert ((scaled - centroids[cluster_ids]) ** 2).sum() <= 0.65 * (scaled**2).sum()


def test_sentiment_model_is_accurate_on_held_out_data_and_can_be_reloaded(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.1"
    predictions = sentiment.finance_sentiment_model(spark, data_dir, str(tmp_path))
    test = to_pandas(predictions).query("split_name == 'test'")
    accuracy = (test.predicted == test.label).mean()
    assert accuracy >= 0.75
    assert news_models.held_out_accuracy(predictions) == pytest.approx(accuracy)

    (model_path,) = (tmp_path / "models").iterdir()
    articles = read_table(spark, data_dir, "news_articles")
    reloaded_predictions = news_models.predict_tone(
        TextClassifier.load(spark, str(model_path)), articles
    )
    columns = ["news_id", "predicted", "confidence"]
    assert_tables_equal(
        reloaded_predictions.select(columns), predictions.select(columns)
    )


def test_sentiment_model_fits_only_on_unanimous_training_labels(spark, tmp_path):
    headlines = {
        1: "up",
        2: "down",
        3: None,
        4: "up",
        5: "up",
        6: "up",
        7: "up",
        10: "up",
    }
    labels = [
        (1, "positive"),
        (1, "positive"),
        (2, "negative"),
        (5, "negative"),
        (10, "negative"),
    ]
    labels += [(4, "negative"), (4, "neutral"), (6, "Negative"), (99, "neutral")]
    tables = {
        "news_articles": [
            {"news_id": id_, "headline": text} for id_, text in headlines.items()
        ],
        "news_labels": [{"news_id": id_, "label": label} for id_, label in labels],
    }
    result = to_pandas(
        sentiment.finance_sentiment_model(spark, write_tables(tmp_path, tables))
    )
    result = result.set_index("news_id").sort_index()
    splits = {name: list(rows.index) for name, rows in result.groupby("split_name")}
    assert splits == {"train": [1, 2], "test": [5, 10], "unlabelled": [3, 4, 6, 7]}
    assert set(result.predicted[[1, 4, 5, 6, 7, 10]]) == {"positive"}
    assert result.confidence.between(1 / 3, 1).all()


def test_direction_model_meets_auc_threshold_on_held_out_data(spark, data_root, caplog):
    caplog.set_level(logging.INFO, "tradestream")
    predictions = correlation.news_direction_model(spark, f"{data_root}/sf0.1")
    test = to_pandas(predictions.where(F.col("split_name") == "test"))
    pos_scores = test.up_probability[test.went_up]
    neg_scores = test.up_probability[~test.went_up]
    auc = (
        np.sign(np.subtract.outer(pos_scores.to_numpy(), neg_scores.to_numpy())).mean()
        + 1
    ) / 2
    assert auc >= 0.58
    assert caplog.records[-1].args[-1] == pytest.approx(auc, abs=1e-3)


def test_direction_model_scores_articles_with_prices_before_and_after(
    spark, awkward_dir
):
    impacts = (
        view("impacts", awkward_dir).dropna(subset="return_pct").set_index("news_id")
    )
    result = to_pandas(correlation.news_direction_model(spark, awkward_dir)).set_index(
        "news_id"
    )
    assert (
        result.went_up.to_dict()
        == (impacts.price_after > impacts.price_before).to_dict()
    )
    assert list(result.split_name == "test") == list(result.index % 5 == 0)
    assert result.up_probability.between(0, 1).all()
