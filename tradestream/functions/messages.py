"""Formatting of user-facing messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestream.functions.clock import format_utc
from tradestream.functions.numbers import is_finite

# Notification and anomaly headline templates. Downstream consumers may match on the exact wording.
NOTIFICATION_FORMAT = '🚨 %s @ $%s - possible news-driven move: "%s" (%s)'
ANOMALY_FORMAT = "Statistical anomaly: %s%% move (z-score %s)"
NOT_AVAILABLE = "n/a"


def format_two_decimals(col_name: str) -> Column:
    """Format a column to two decimals, rounding the exact binary value as C and Python do."""
    return F.call_function("format_number", F.col(col_name), F.lit("0.00"))


def format_notification() -> Column:
    """Format an alert message from ``ticker``, ``price``, ``headline`` and ``event_time``."""
    price = F.when(is_finite(F.col("price")), format_two_decimals("price"))
    return F.format_string(
        NOTIFICATION_FORMAT,
        "ticker",
        price.otherwise(NOT_AVAILABLE),
        F.coalesce("headline", F.lit(NOT_AVAILABLE)),
        format_utc(F.col("event_time")),
    )


def format_anomaly_headline() -> Column:
    """Format an anomaly headline from a bar's ``pct_move`` and ``z_score``."""
    return F.format_string(
        ANOMALY_FORMAT, format_two_decimals("pct_move"), format_two_decimals("z_score")
    )
