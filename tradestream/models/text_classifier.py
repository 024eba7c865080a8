"""A linear bag-of-words classifier for news articles."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.functions.text import article_text, lowercase_tokens, words

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 1 << 15
# Each iteration is a full pass over the training data. Training stops early once the loss converges.
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def split_name() -> Column:
    """Hold out every fifth article as 'test', by id so that the split is deterministic."""
    return F.when(F.col("news_id") % 5 == 0, "test").otherwise("train")


def _with_features(news: DataFrame, num_features: int) -> DataFrame:
    """Add hashed binary word features, with extra terms that give headline words more weight."""
    headline_terms = F.transform(
        words(F.coalesce("headline", F.lit(""))),
        lambda word: F.concat(F.lit("headline "), word),
    )
    terms_df = news.withColumn(
        "_terms", lowercase_tokens(F.concat(words(article_text()), headline_terms))
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(terms_df)


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression that predicts a zero-based class from ``headline`` and ``summary``."""

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        news: DataFrame,
        target: Column,
        num_classes: int,
        penalty: float,
        path: str,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "TextClassifier":
        """Train with an L2 ``penalty``, save to the new directory ``path`` and reload the model.

        Unlike the freshly fitted model, the reloaded one does not serialise its training data into
        every task.
        """
        spark = news.sparkSession
        # One empty example per class acts as a prior, so that every class has a
        # probability even if it is missing from the training data.
        prior_df = spark.range(num_classes, numPartitions=1).toDF("label")
        train_df = news.select(
            "headline", "summary", target.cast("long").alias("label")
        )
        # Every iteration scans all partitions, so rebalance them to an even, reasonable size.
        train_df = train_df.unionByName(prior_df, allowMissingColumns=True).hint(
            "rebalance"
        )
        estimator = LogisticRegression(
            regParam=penalty,
            standardization=False,
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        model = estimator.fit(_with_features(train_df, NUM_FEATURES))
        if model.summary.totalIterations >= max_iterations:
            log.warning(
                "the classifier was still improving after %d iterations", max_iterations
            )
        model.save(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        return cls(LogisticRegressionModel.read().session(spark).load(path))

    def predict(self, news: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array of per-class probabilities."""
        scored = self.model.transform(_with_features(news, self.model.numFeatures))
        return scored.select(
            *news.columns, vector_to_array("probability").alias("probabilities")
        )
