"""Plans for news deduplication, story clustering and co-mention analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics import news, sketches
from tradestream.sinks.stores import Stores
from tradestream.sinks.tables import PartitionedTable
from tradestream.sources.tables import read_table, table_source
from tradestream.storage import unique_work_path
from tradestream.streaming.news import news_dedup_job


def news_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the news archive, keeping the first record for each URL."""
    return news.deduplicate(read_table(spark, data_dir, "news_articles"))


def news_dedup_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles per ticker, ignoring tracking suffixes in URLs."""
    return news.deduplicate_per_ticker(read_table(spark, data_dir, "news_articles"))


def stream_news_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate republished articles in the news topic using bounded state."""
    stores = Stores(out_dir or unique_work_path(spark, "news-dedup"))
    news_source = table_source(data_dir, "news_messages")
    news_dedup_job(
        spark, news_source, stores.clean_news, stores.checkpoint("news-dedup")
    ).drain()
    fields = [name for name in schemas.NEWS.names if name != "url"]
    return stores.clean_news.read(spark).select("message_id", "url", *fields)


def news_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster republished, retitled and syndicated articles into stories."""
    return news.stories(read_table(spark, data_dir, "news_articles"))


def ticker_comention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by centrality in the news co-mention graph."""
    return news.comention_rank(read_table(spark, data_dir, "news_articles"))


def approx_distinct_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and total distinct articles per ticker and publisher from stored sketches."""
    out_dir = out_dir or unique_work_path(spark, "url-sketches")
    sketches_df = sketches.daily_url_sketches(
        read_table(spark, data_dir, "news_articles")
    )
    day = F.col("day").cast("string")
    table = PartitionedTable(f"{out_dir}/tables/url_sketches", sketches_df.schema, day)
    table.replace_partitions(sketches_df)

    stored_df = table.read(spark)
    daily_df = sketches.distinct_urls_per_day(stored_df).withColumn("day", day)
    overall_df = sketches.distinct_urls_between(stored_df).withColumn(
        "day", F.lit("all")
    )
    return daily_df.unionByName(overall_df).withColumnRenamed("day", "period_name")
