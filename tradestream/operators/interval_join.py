"""Bucketed point-in-interval range join."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.functions.clock import floor_to


class Salt(NamedTuple):
    """Spread the points of one key and bucket over ``ways`` tasks, by a hash of ``columns``."""

    ways: int
    columns: Sequence[str]


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    start: Column,
    end: Column,
    bucket: int,
    how: str = "inner",
    salt: Salt | None = None,
) -> DataFrame:
    """Join each point to the intervals with equal ``keys`` and ``start <= at <= end`` (timestamps).

    Joining on the keys alone would compare every point with every interval of the same key.
    Instead, each interval is exploded into the time buckets it overlaps, and the bucket is added
    to the join key. The cost then scales with the output size, and hot keys are split by time.

    Adaptive execution splits any bucket that is still too large. It does not run in stateful
    streams, where all current rows fall into one bucket, so those should pass a ``salt``.

    ``how`` is "inner" or "left". Apart from the keys, the sides must not share column names.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"interval_join supports inner and left joins, not {how!r}")

    def to_bucket(timestamp: Column) -> Column:
        return floor_to(F.unix_millis(timestamp), bucket)

    buckets = F.sequence(to_bucket(start), to_bucket(end), F.lit(bucket).cast("long"))
    output_columns = [
        *points.columns,
        *(name for name in intervals.columns if name not in keys),
    ]
    join_keys = [*keys, "_bucket"]
    points = points.withColumn("_bucket", to_bucket(at))
    intervals = intervals.withColumn(
        "_bucket", F.explode(F.when(start <= end, buckets))
    )
    if salt:
        join_keys.append("_salt")
        points = points.withColumn(
            "_salt", F.pmod(F.hash(*salt.columns), F.lit(salt.ways))
        )
        intervals = intervals.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt.ways - 1)))
        )

    intervals = intervals.withColumnsRenamed(
        {name: f"_span_{name}" for name in join_keys}
    )
    conditions = [F.col(name) == F.col(f"_span_{name}") for name in join_keys]
    return points.join(intervals, [*conditions, at >= start, at <= end], how).select(
        *output_columns
    )
