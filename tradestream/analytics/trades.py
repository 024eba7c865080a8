"""Filter trades by validity, watch list and market hours, and aggregate them by session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.functions import clock
from tradestream.functions.numbers import is_valid_price, positive_or_null
from tradestream.operators.combine import lookup_join


def has_ticker_and_time() -> Column:
    """Return whether a trade has both a ticker and a valid timestamp. Never null."""
    return F.col("ticker").isNotNull() & clock.is_valid_epoch(F.col("trade_timestamp"))


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a ticker and a valid timestamp, regardless of price."""
    return trades.filter(has_ticker_and_time())


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep valid trades with a finite positive price, and set non-positive volumes to null."""
    priced_trades = trades.filter(
        has_ticker_and_time() & is_valid_price(F.col("price"))
    )
    return priced_trades.withColumn("volume", positive_or_null(F.col("volume")))


def in_basket(df: DataFrame, basket: DataFrame) -> DataFrame:
    """Keep rows whose ticker is on the watch list. Duplicate list entries do not duplicate rows."""
    return lookup_join(df, basket.select("ticker").dropna(), ["ticker"], "left_semi")


def filter_market_hours(trades: DataFrame, zone: str | None = None) -> DataFrame:
    """Keep trades in market hours, using local time in ``zone`` if given, else fixed UTC hours."""
    millis = F.col("trade_timestamp")
    if zone:
        is_open = clock.in_session(
            clock.to_local_millis(millis, zone), clock.EXCHANGE_HOURS
        )
    else:
        is_open = clock.in_session(millis)
    return trades.filter(clock.is_valid_epoch(millis) & is_open)


def session_totals(trades: DataFrame, zone: str = clock.EXCHANGE_ZONE) -> DataFrame:
    """Aggregate trade count and volume by ticker, local day and session.

    ``utc_rule_trades`` counts the trades that fall within the fixed UTC market hours.
    """
    millis = F.col("trade_timestamp")
    return (
        filter_valid_trades(trades)
        .withColumn("local", clock.to_local_millis(millis, zone))
        .groupBy(
            "ticker",
            clock.millis_to_date(F.col("local")).alias("local_day"),
            clock.session_name(F.col("local")).alias("session_name"),
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("total_volume"),
            F.count_if(clock.in_session(millis)).alias("utc_rule_trades"),
        )
    )
