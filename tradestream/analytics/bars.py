"""Build, roll up, gap-fill and reconcile OHLC bars."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.topics import TRADE_TOPIC, decode
from tradestream.analytics.trades import filter_valid_trades, filter_priced_trades
from tradestream.functions.clock import DAY, MINUTE, floor_to, add_millis, window_start
from tradestream.functions.numbers import finite_or_null, pct_change
from tradestream.operators.combine import lookup_join


def trade_to_bar_columns() -> dict[str, Column]:
    """Return the column expressions that represent a trade as a single-trade bar."""
    prices = dict.fromkeys(("open", "high", "low", "close"), F.col("price"))
    return {**prices, "total_volume": F.col("volume"), "trade_count": F.lit(1)}


def bar_aggregates(open_order: Column, close_order: Column) -> dict[str, Column]:
    """Return aggregates that merge bars, choosing open and close by the given sort keys."""
    return {
        "open": F.min_by("open", open_order),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": F.max_by("close", close_order),
        "total_volume": F.sum("total_volume"),
        "trade_count": F.sum("trade_count"),
    }


def aliased_bar_aggregates(open_order: Column, close_order: Column) -> list[Column]:
    """Return `bar_aggregates` as a list of aliased columns."""
    return [
        aggregate.alias(name)
        for name, aggregate in bar_aggregates(open_order, close_order).items()
    ]


def bar_sort_key(width: int = MINUTE) -> Column:
    """Return a sort key that orders a bar's messages by trade time, then by topic position.

    The key is packed into a 126-bit number, as ordering by a struct makes Spark sort every trade.
    """
    if not 0 < width < 1 << 31:
        raise ValueError(
            "bars from trades are at most 24 days wide; roll them up for longer ones"
        )
    offset, message_id, element_index = (
        part.cast("decimal(38, 0)")
        for part in (
            F.pmod("trade_timestamp", F.lit(width)),
            *map(F.col, schemas.POSITION.names),
        )
    )
    return offset * Decimal(1 << 95) + message_id * Decimal(1 << 31) + element_index


def build_ohlc_bars(
    trades: DataFrame, width: int = MINUTE, id_column: str = "trade_id"
) -> DataFrame:
    """Build one OHLC bar for each ticker and epoch-aligned window that contains trades.

    Open and close are determined by ``(trade_timestamp, id)``, regardless of arrival order.
    """
    if not 0 < width < 1 << 31:
        raise ValueError(
            "bars from trades are at most 24 days wide; roll them up for longer ones"
        )
    # Ordering by a struct would make Spark sort every trade, while a single long allows hash
    # aggregation. Pack the time offset within the bar and the low bits of the id into one long,
    # then resolve the high bits in a second, much smaller aggregation.
    low_bits = 63 - width.bit_length()
    millis = F.col("trade_timestamp")
    trade_id = F.col(id_column).cast("long")
    offset = F.pmod(millis, F.lit(width))
    sort_key = F.shiftleft(offset, low_bits) + trade_id.bitwiseAND((1 << low_bits) - 1)
    partial_bars = (
        filter_valid_trades(trades)
        .withColumns({**trade_to_bar_columns(), "_order": sort_key})
        .groupBy(
            "ticker",
            window_start(millis, width).alias("window_start"),
            F.shiftright(trade_id, low_bits).alias("_high_bits"),
        )
        .agg(
            *aliased_bar_aggregates(F.col("_order"), F.col("_order")),
            F.min(offset).alias("_opened"),
            F.max(offset).alias("_closed"),
        )
    )
    open_order, close_order = (
        F.shiftleft(offset_column, 64 - low_bits) + F.col("_high_bits")
        for offset_column in ("_opened", "_closed")
    )
    return (
        partial_bars.groupBy("window_start", "ticker")
        .agg(*aliased_bar_aggregates(open_order, close_order))
        .withColumn("window_end", add_millis(F.col("window_start"), width))
        .select(*schemas.BARS.names)
    )


def with_pct_move(bars: DataFrame) -> DataFrame:
    """Add ``pct_move``, the percentage change from open to close."""
    return bars.withColumn("pct_move", pct_change(F.col("open"), F.col("close")))


def build_bars_with_pct_move(trades: DataFrame, width: int = MINUTE) -> DataFrame:
    """Build bars with ``pct_move`` from trades with valid prices, for statistical analysis."""
    return with_pct_move(build_ohlc_bars(filter_priced_trades(trades), width)).fillna(
        {"total_volume": 0}
    )


def roll_up(bars: DataFrame, minutes: Sequence[int] = (5, 60, 1440)) -> DataFrame:
    """Aggregate minute bars into bars of each given duration in a single pass."""
    start = F.col("_start")
    width = F.col("bar_minutes").cast("long") * MINUTE
    return (
        bars.withColumn("_start", F.unix_millis("window_start"))
        .withColumn("bar_minutes", F.explode(F.lit(list(minutes))))
        .groupBy(
            "bar_minutes", "ticker", window_start(start, width).alias("window_start")
        )
        .agg(*aliased_bar_aggregates(start, start), F.count("*").alias("minute_bars"))
        .withColumn("window_end", add_millis(F.col("window_start"), width))
        .select("bar_minutes", *schemas.BARS.names, "minute_bars")
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each ticker."""
    value_columns = [name for name in bars.columns if name != "ticker"]
    latest = F.max_by(F.struct(*value_columns), "window_start").alias("latest")
    return bars.groupBy("ticker").agg(latest).select("ticker", "latest.*")


def newest_start(bars: DataFrame) -> int:
    """Return the latest ``window_start`` in epoch milliseconds, or 0 if there are no bars."""
    return bars.agg(F.unix_millis(F.max("window_start"))).first()[0] or 0


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Fill missing minutes between bars for each ticker and UTC day, forward-filling the close."""
    start = F.unix_millis("window_start")
    daily_window = Window.partitionBy("ticker", floor_to(start, DAY)).orderBy(
        "window_start"
    )
    expanded = bars.withColumns(
        {
            "close": F.last(finite_or_null(F.col("close")), ignorenulls=True).over(
                daily_window
            ),
            "_last": F.coalesce(F.lead(start).over(daily_window) - MINUTE, start),
        }
    ).withColumn("_minute", F.explode(F.sequence(start, "_last", F.lit(MINUTE))))
    is_filled = F.col("_minute") > start
    return expanded.select(
        "ticker",
        F.timestamp_millis("_minute").alias("window_start"),
        "close",
        F.when(is_filled, 0).otherwise(F.col("total_volume")).alias("total_volume"),
        F.when(is_filled, 0).otherwise(F.col("trade_count")).alias("trade_count"),
        is_filled.alias("is_filled"),
    )


def reconcile(bars: DataFrame, trade_messages: DataFrame) -> DataFrame:
    """Compare stored minute bars with the trade topic over their overlapping time range."""
    first_minute = trade_messages.agg(
        window_start(F.unix_millis(F.min("appended_at")), MINUTE)
    ).scalar()
    last_minute = bars.agg(F.max("window_start")).scalar()
    in_overlap = F.col("window_start").between(first_minute, last_minute)

    stored_totals = bars.filter(in_overlap).select(
        *schemas.BAR_KEY,
        F.col("trade_count").alias("stored_count"),
        F.col("total_volume").alias("stored_volume"),
    )
    topic_totals = (
        filter_valid_trades(decode(trade_messages, TRADE_TOPIC))
        .withColumn("window_start", window_start(F.col("trade_timestamp"), MINUTE))
        .filter(in_overlap)
        .groupBy(*schemas.BAR_KEY)
        .agg(F.count("*").alias("topic_count"), F.sum("volume").alias("topic_volume"))
    )
    same_count = F.col("stored_count") == F.col("topic_count")
    status = (
        F.when(F.col("stored_count").isNull(), "missing")
        .when(F.col("topic_count").isNull(), "extra")
        .when(same_count & F.equal_null("stored_volume", "topic_volume"), "equal")
        .otherwise("different")
    )
    return stored_totals.join(topic_totals, list(schemas.BAR_KEY), "full").select(
        *schemas.BAR_KEY,
        status.alias("status"),
        "stored_count",
        "topic_count",
        "stored_volume",
        "topic_volume",
    )


def find_corrections(bars: DataFrame, trade_messages: DataFrame) -> DataFrame:
    """Rebuild minute bars from the topic and return those that are missing or differ in storage.

    Minutes that began before the topic's first message are excluded, because the topic may be
    missing their earlier trades.
    """
    topic_start = trade_messages.agg(F.min("appended_at")).scalar()
    rebuilt = build_ohlc_bars(
        decode(trade_messages, TRADE_TOPIC), id_column="message_id"
    )
    rebuilt, stored = (
        df.filter(F.col("window_start") >= topic_start) for df in (rebuilt, bars)
    )
    return lookup_join(rebuilt, stored, schemas.BARS.names, "left_anti")
