"""Time arithmetic on epoch milliseconds, independent of the Spark session time zone.

Durations throughout the library are integer milliseconds, e.g. ``15 * MINUTE``.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Market hours as inclusive (open, close) times of day, in fixed UTC and in exchange local time.
UTC_HOURS = (13 * HOUR + 30 * MINUTE, 20 * HOUR)
EXCHANGE_HOURS = (9 * HOUR + 30 * MINUTE, 16 * HOUR)
EXCHANGE_ZONE = "America/New_York"


def is_valid_epoch(epoch: Column, unit: int = 1) -> Column:
    """Return whether ``epoch``, in units of ``unit`` milliseconds, falls in the years 1 to 9999.

    The result is never null. Jobs treat out-of-range values as missing so that a single bad value
    cannot fail them with an overflow.
    """
    return epoch.isNotNull() & epoch.between(MIN_EPOCH_MS // unit, MAX_EPOCH_MS // unit)


def epoch_to_timestamp(epoch: Column, unit: int = 1) -> Column:
    """Convert ``epoch``, in units of ``unit`` milliseconds, to a timestamp, or null if invalid."""
    return F.when(is_valid_epoch(epoch, unit), F.timestamp_millis(epoch * unit))


def floor_to(value: Column, width: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``width``, including negative (pre-1970) values."""
    return value - F.pmod(value, F.lit(width))


def window_start(millis: Column, width: Column | int) -> Column:
    """Return the start timestamp of the epoch-aligned window containing ``millis``."""
    return F.timestamp_millis(floor_to(millis, width))


def add_millis(timestamp: Column, duration: Column | int) -> Column:
    """Add elapsed milliseconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(duration).cast("long") * 1000
    )


def interval(duration: int) -> Column:
    """Convert a duration to an interval literal, which lets Spark bound streaming join state."""
    return F.lit(timedelta(milliseconds=duration))


def millis_to_date(millis: Column) -> Column:
    """Return the UTC date of ``millis``, or the local date if it comes from `to_local_millis`."""
    return F.date_from_unix_date((floor_to(millis, DAY) / DAY).cast("int"))


def is_on_day(millis: Column, day: date) -> Column:
    """Return whether a time falls on a UTC day, using a range to allow predicate pushdown."""
    midnight = (day - date(1970, 1, 1)).days * DAY
    return millis.between(midnight, midnight + DAY - 1)


def time_of_day(millis: Column) -> Column:
    """Return the milliseconds since midnight."""
    return F.pmod(millis, F.lit(DAY))


def to_local_millis(millis: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Shift epoch milliseconds by the UTC offset of ``zone`` to represent local time."""
    return F.unix_millis(F.from_utc_timestamp(epoch_to_timestamp(millis), zone))


def is_weekday(millis: Column) -> Column:
    """Return whether a time falls on Monday to Friday."""
    return F.weekday(millis_to_date(millis)) < 5


def in_session(millis: Column, hours: tuple[int, int] = UTC_HOURS) -> Column:
    """Return whether a time falls within ``hours`` on a weekday. Holidays are ignored."""
    return is_weekday(millis) & time_of_day(millis).between(*hours)


def session_name(millis: Column, hours: tuple[int, int] = EXCHANGE_HOURS) -> Column:
    """Classify a local time by market session: 'weekend', 'before', 'regular' or 'after'."""
    open_time, close_time = hours
    return (
        F.when(~is_weekday(millis), "weekend")
        .when(time_of_day(millis) < open_time, "before")
        .when(time_of_day(millis) > close_time, "after")
        .otherwise("regular")
    )


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, with microseconds if non-zero."""
    millis = F.unix_millis(timestamp)
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))

    def format_time_part(unit: int, modulus: int) -> Column:
        return F.lpad(
            F.floor(F.pmod(millis, F.lit(modulus)) / unit).cast("string"), 2, "0"
        )

    return F.concat(
        millis_to_date(millis).cast("string"),
        F.lit(" "),
        F.concat_ws(
            ":",
            format_time_part(HOUR, DAY),
            format_time_part(MINUTE, HOUR),
            format_time_part(SECOND, MINUTE),
        ),
        F.when(fraction == 0, "").otherwise(
            F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
        ),
    )
