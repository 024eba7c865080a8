"""Clustering of ticker-days by trading behaviour."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.functions.clock import millis_to_date
from tradestream.functions.numbers import EPSILON
from tradestream.storage import materialize

log = logging.getLogger(__name__)

FEATURES = ("log_trades", "log_size", "avg_abs_move")


def build_ticker_day_features(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Compute activity, trade size and volatility for each ticker-day with enough minute bars."""
    total_trades = F.sum("trade_count")
    return (
        bars.groupBy(
            "ticker", millis_to_date(F.unix_millis("window_start")).alias("trade_day")
        )
        .agg(
            F.count("*").alias("bars"),
            F.log(total_trades).alias("log_trades"),
            F.log1p(F.sum(F.col("total_volume").cast("double")) / total_trades).alias(
                "log_size"
            ),
            F.avg(F.abs("pct_move")).alias("avg_abs_move"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )


def assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    num_clusters: int = 4,
    seed: int = 1,
    max_iterations: int = 100,
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the standardised features."""
    df, row_count = materialize(df, "cluster-points")
    if not row_count:
        return df.withColumn("cluster_id", F.lit(0))
    feature_stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev if stddev > EPSILON else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    features_df = df.withColumn("features", array_to_vector(F.array(*standardised)))
    # Use more initialisation steps than the default, which can miss a centroid on small datasets.
    kmeans = KMeans(
        k=num_clusters, seed=seed, initSteps=5, maxIter=max_iterations, tol=2e-3
    )
    model = kmeans.setPredictionCol("cluster_id").fit(features_df)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "the clusters were still moving after %d iterations", max_iterations
        )
    return model.transform(features_df).drop("features")
