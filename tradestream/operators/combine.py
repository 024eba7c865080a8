"""Skew-resistant joins and a union that is correct regardless of input partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_MASK_COLUMN = "_salts"

_SALT_BITS = 64
_MAX_INT = 2**31 - 1


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregated lookup table on ``keys``, using null-safe equality.

    A plain join would reuse the aggregation's shuffle, and adaptive execution cannot split a
    partition that is still to be aggregated, so all rows of a hot key would go to one task. A
    null-safe join gets its own shuffle. It also adds no not-null filters, so both sides can reuse
    a common upstream plan.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salt_mask_agg(column: str) -> Column:
    """Aggregate a group's salts, hashed from ``column``, into the bitmask `SALT_MASK_COLUMN`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(column))
    ).alias(SALT_MASK_COLUMN)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    column: str,
    how: str = "inner",
) -> DataFrame:
    """Run `lookup_join` with each key salted into 64 buckets by a hash of ``column``.

    ``lookup`` must include the `salt_mask_agg` of that column, so its rows are replicated only
    for the salts in use. This splits hot keys without adaptive execution, at no extra cost for
    rare keys. The lookup table is never broadcast, because its size on disk is a poor estimate of
    its size after replication.
    """
    all_salts = F.sequence(F.lit(0), F.lit(_SALT_BITS - 1))
    replicated = lookup.withColumn("_salt", F.explode(all_salts))
    replicated = (
        replicated.filter(F.getbit(SALT_MASK_COLUMN, "_salt") == 1)
        .drop(SALT_MASK_COLUMN)
        .hint("shuffle_hash")
    )
    salted = df.withColumn("_salt", _salt(column))
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), _SALT_BITS).cast("int")


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, filling missing columns with nulls.

    Spark 4.1 can assume that a union preserves a partitioning shared by both inputs, then lose it
    during adaptive execution. A no-op coalesce hides one side's partitioning from the planner.
    """
    return left.unionByName(right.coalesce(_MAX_INT), allowMissingColumns=True)
