"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the first row per key by ``order_by``, adding ``aggregates`` computed over its group.

    Partial aggregation collapses a hot key's duplicates before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *(agg.alias(name) for name, agg in aggregates.items()))
        .select(*keys, "_first.*", *aggregates)
    )
