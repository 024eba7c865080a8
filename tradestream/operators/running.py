"""Running aggregates and as-of joins that avoid sorting all of a key's rows in one task.

This is a parallel prefix scan. Rows are split into blocks along the sort order, and each block is
aggregated to one summary row. A window over the summaries computes each block's prefix (the
aggregate of all preceding blocks), and the blocks are then scanned independently.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradestream.functions.clock import HOUR, floor_to
from tradestream.operators.combine import union_by_name

# A 64-bit id is split into three fields, low to high: offset in block, block in span, and span.
_BLOCK_BITS = 20
_SPAN_BITS = 22


class RunningAggregate(NamedTuple):
    """An aggregate in two forms: group-by (given a value and its sort key) and ordered window."""

    unordered: Callable[[Column, Column], Column]
    ordered: Callable[[Column], Column]


SUM = RunningAggregate(lambda value, _: F.sum(value), F.sum)
MAX = RunningAggregate(lambda value, _: F.max(value), F.max)
EARLIEST = RunningAggregate(
    lambda value, sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
    lambda value: F.first(value, ignorenulls=True),
)
LATEST = RunningAggregate(
    lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    lambda value: F.last(value, ignorenulls=True),
)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per key.

    ``order_by`` must not be null, and ``block`` must be a non-decreasing function of it. Rows tied
    on ``order_by`` are included in each other's window frame. Aggregates ignore nulls.
    """
    df = df.withColumn("_block", block)
    block_key = [*keys, "_block"]
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = _aggregate_blocks(df, block_key, order_by, aggregates).withColumns(
        _window_aggregates(prefix_window, aggregates)
    )
    return _scan_blocks(df, prefixes, block_key, order_by, aggregates).drop("_block")


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    aggregates: Mapping[str, RunningAggregate],
    block: int = HOUR,
) -> DataFrame:
    """Add to each probe row the ``aggregates`` of its key's history at or before its time.

    The lookback is unbounded. ``time_column`` is an integer column on both sides. Deduplicate both
    by key and time first, so that ``block`` bounds the number of rows per key in a task.
    """
    merged = union_by_name(
        history.select(*keys, time_column, *aggregates),
        probes.withColumn("_probe", F.lit(True)),
    )
    scanned = with_running_aggregates(
        merged, keys, time_column, floor_to(F.col(time_column), block), aggregates
    )
    return scanned.filter("_probe").select(*probes.columns, *aggregates)


def with_lagged_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    lag: int,
    aggregates: Mapping[str, RunningAggregate],
    block: int = HOUR,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its per-key aggregate as of ``lag`` earlier.

    Equivalent to an `as_of_join` of ``df`` with itself, but computes ``df`` only once.
    """
    is_probe = F.col("_probe")
    exploded = df.withColumn("_probe", F.explode(F.lit([False, True]))).withColumns(
        {
            "_at": F.when(is_probe, event_time - lag).otherwise(event_time),
            **{name: F.when(~is_probe, F.col(name)) for name in aggregates},
        }
    )
    scanned = with_running_aggregates(
        exploded, keys, "_at", floor_to(F.col("_at"), block), aggregates
    )
    return scanned.filter(is_probe).select(*df.columns)


def with_running_aggregates_by_id(
    df: DataFrame, id_column: str, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute running aggregates over a whole table ordered by a unique id of any distribution.

    Blocks are derived from the id's high bits, so no extra pass is needed to find their bounds.
    Each covers about a million ids. Sparse ids produce many blocks, so the block summaries are
    also scanned in blocks.
    """
    df = df.withColumn(
        "_range", F.shiftright(F.col(id_column).cast("long"), _BLOCK_BITS)
    )
    summaries = _aggregate_blocks(df, ["_range"], id_column, aggregates)
    prefixes = with_lagged_aggregates(
        summaries, [], F.col("_range"), 1, aggregates, block=1 << _SPAN_BITS
    )
    return _scan_blocks(df, prefixes, ["_range"], id_column, aggregates).drop("_range")


def _aggregate_blocks(
    df: DataFrame,
    block_key: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.groupBy(*block_key).agg(
        *(
            agg.unordered(F.col(name), F.col(order_by)).alias(name)
            for name, agg in aggregates.items()
        )
    )


def _window_aggregates(
    window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    return {
        name: agg.ordered(F.col(name)).over(window) for name, agg in aggregates.items()
    }


def _scan_blocks(
    df: DataFrame,
    prefixes: DataFrame,
    block_key: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # A prefix row has a null sort key, so it sorts first in its block.
    block_window = Window.partitionBy(*block_key).orderBy(F.asc_nulls_first(order_by))
    return (
        union_by_name(df, prefixes)
        .withColumns(_window_aggregates(block_window, aggregates))
        .filter(F.isnotnull(order_by))
    )
