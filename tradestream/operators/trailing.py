"""Rolling aggregates over a time window relative to each row."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.clock import DAY, floor_to


class TrailingAggregate(NamedTuple):
    """An aggregate over rows ``oldest`` to ``newest`` milliseconds before the current row.

    Both bounds are inclusive. Negative offsets look ahead.
    """

    aggregate: Column
    oldest: int
    newest: int = 0


def with_trailing_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, TrailingAggregate],
    keys: Sequence[str] = ("ticker",),
    at: str = "window_start",
    block: int = DAY,
) -> DataFrame:
    """Add trailing window aggregates per key, ordered by the timestamp column ``at``.

    Each key's history is partitioned into time blocks, and rows near a boundary are replicated to
    the neighbouring blocks that need them, so task size does not grow with the history's length.
    """
    offsets = [
        0,
        *(
            offset
            for spec in aggregates.values()
            for offset in (spec.oldest, spec.newest)
        ),
    ]
    millis = F.col("_millis")
    blocks = F.sequence(
        floor_to(millis + min(offsets), block),
        floor_to(millis + max(offsets), block),
        F.lit(block).cast("long"),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(millis)
    window_columns = {
        name: spec.aggregate.over(window.rangeBetween(-spec.oldest, -spec.newest))
        for name, spec in aggregates.items()
    }
    return (
        df.withColumn("_millis", F.unix_millis(at))
        .withColumn("_block", F.explode(blocks))
        .withColumns(window_columns)
        .filter(F.col("_block") == floor_to(millis, block))
        .drop("_millis", "_block")
    )
