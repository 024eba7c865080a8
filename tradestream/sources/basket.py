"""Load the ticker watchlist from a configuration file."""

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.storage import SharedPath


def read_basket(spark: SparkSession, path: str) -> DataFrame:
    """Read the list under ``tickers`` in a YAML file as a basket table."""
    # BaseLoader keeps all scalars as strings; other loaders parse the ticker ON as a boolean.
    config = yaml.load(SharedPath(spark, path).read_text(), yaml.BaseLoader)
    # A literal gives Spark a small size estimate, so filtering by it does not shuffle the feed.
    tickers = F.lit(config["tickers"]).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(tickers).alias("ticker"))
