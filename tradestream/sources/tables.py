"""Input tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradestream import schemas
from tradestream.sources.streams import FileSource

TABLE_SCHEMAS = {
    "trades": schemas.TRADES,
    "news_articles": schemas.ARTICLES,
    "news_briefs": schemas.ARTICLES,
    "news_labels": schemas.LABELS,
    "trade_frames": schemas.FRAMES,
    "news_polls": schemas.POLLS,
    "trade_messages": schemas.MESSAGES,
    "news_messages": schemas.MESSAGES,
    "stored_bars": schemas.STORED_BARS,
    "stored_alerts": schemas.STORED_ALERTS,
    "ticker_basket": schemas.BASKET,
    "sentiment_lexicon": schemas.LEXICON,
    "sentiment_full_lexicon": schemas.LEXICON,
}


def table_source(data_dir: str, table_name: str) -> FileSource:
    """Return a streaming source for an input table."""
    return FileSource(f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name])


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return table_source(data_dir, table_name).read(spark)
