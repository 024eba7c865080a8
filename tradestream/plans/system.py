"""Plans that run the end-to-end pipeline on recorded feeds and topics."""

from pyspark.sql import DataFrame, SparkSession

from tradestream.analytics.sentiment import Lexicon
from tradestream.functions.clock import SECOND
from tradestream.sinks.notifications import Notifier
from tradestream.sinks.stores import Stores
from tradestream.sources.tables import read_table, table_source
from tradestream.storage import unique_work_path
from tradestream.streaming import replay
from tradestream.streaming.alerting import poll_alerts
from tradestream.streaming.system import STAGES, MarketSystem


def market_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    notifier: Notifier | None = None,
) -> DataFrame:
    """Run the provider's feeds through every stage and summarise the output tables per ticker.

    Because the feeds are recorded, only the latest 20 new alerts are sent to the notifier.
    """
    stores = Stores(out_dir or unique_work_path(spark, "market"))
    system = MarketSystem(
        spark,
        stores,
        Lexicon(read_table(spark, data_dir, "sentiment_lexicon")),
        frames=table_source(data_dir, "trade_frames"),
        polls=table_source(data_dir, "news_polls"),
        stages=set(STAGES) - {"alert-poll"},
    )
    cursor = stores.cursor("watcher")
    if cursor.load(spark) is None:
        cursor.save(spark)
    system.run_once()
    poll_alerts(stores.alerts.read(spark), cursor, notifier, only_new=True)
    return system.summary()


def market_run_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    notifier: Notifier | None = None,
) -> DataFrame:
    """Run all jobs live on the second half of the recorded topics and summarise the output tables.

    The bar and alert tables are seeded with copies of the stored data, and the jobs start from the
    latest offsets. Only the trade-news join also reads the earlier news.
    """
    stores = Stores(out_dir or unique_work_path(spark, "market-live"))
    stores.bars.restore(read_table(spark, data_dir, "stored_bars"))
    stores.alerts.restore(read_table(spark, data_dir, "stored_alerts"))
    trades_df = read_table(spark, data_dir, "trade_messages")
    midpoint = replay.halfway(trades_df)
    trade_batches = replay.cut(trades_df, midpoint)
    news_batches = replay.cut(read_table(spark, data_dir, "news_messages"), midpoint)

    def publish_batch(batch_name: str) -> None:
        stores.news_topic.write(news_batches[batch_name], batch_name)
        stores.trade_topic.write(trade_batches[batch_name], batch_name)

    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    system = MarketSystem(
        spark,
        stores,
        lexicon,
        notifier=notifier,
        starting="latest",
        batch_period=SECOND // 4,
    )
    publish_batch("early")
    with system.live() as streams:
        publish_batch("late")
        streams.catch_up()
    return system.summary()
