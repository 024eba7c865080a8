"""Pairwise Pearson correlations for a set of sparse series.

A self-join would emit every pair in every time slot. Instead, members are hash-partitioned into
tiles and time is split into blocks. Each task pivots two tiles of one block into a matrix and
emits one row of moments per pair, so task size is independent of both the number of members and
the length of the history.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.numbers import EPSILON
from tradestream.schemas import DOUBLE, LONG, TEXT, record

TILE_SIZE = 128

_MOMENTS_SCHEMA = record(
    a=TEXT,
    b=TEXT,
    shared=LONG,
    mean_a=DOUBLE,
    mean_b=DOUBLE,
    aa=DOUBLE,
    bb=DOUBLE,
    ab=DOUBLE,
)


def correlation_matrix(
    series: DataFrame, num_members: int, block: Column, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``shared`` slot count and ``correlation`` over those slots for each pair ``a < b``.

    ``series`` has one finite ``value`` per ``member`` and ``slot``. ``num_members`` may be an
    estimate. ``block`` maps each slot to a coarser time block. The correlation is null if there
    are fewer than three shared slots, or if either series is constant over them.
    """
    num_tiles = max(math.ceil(num_members / tile_size), 1)
    moments = (
        series.withColumn("tile", F.pmod(F.hash("member"), F.lit(num_tiles)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .groupBy(block, F.least("tile", "other"), F.greatest("tile", "other"))
        .applyInPandas(_compute_pair_moments, _MOMENTS_SCHEMA)
    )

    # Each block's sums are centred on its own means, so re-centre them on the pair's overall means.
    shared_count = F.col("shared")
    pair_window = Window.partitionBy("a", "b")

    def mean_offset(mean_column: str) -> Column:
        return F.col(mean_column) - F.sum(shared_count * F.col(mean_column)).over(
            pair_window
        ) / F.sum(shared_count).over(pair_window)

    def pool_moments(x: str, y: str) -> Column:
        return F.sum(
            F.col(x + y) + shared_count * F.col(f"offset_{x}") * F.col(f"offset_{y}")
        )

    totals = (
        moments.withColumns(
            {"offset_a": mean_offset("mean_a"), "offset_b": mean_offset("mean_b")}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(shared_count).alias("shared"),
            *(pool_moments(*xy).alias(xy) for xy in ("aa", "bb", "ab")),
        )
    )
    is_defined = (shared_count >= 3) & (
        F.least("aa", "bb") > EPSILON**2 * (shared_count - 1)
    )
    correlation = F.when(is_defined, F.col("ab") / (F.sqrt("aa") * F.sqrt("bb")))
    return totals.select("a", "b", shared_count, correlation.alias("correlation"))


def _compute_pair_moments(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute the moments of every pair with one member in each of the two tiles."""
    matrix = rows.pivot(index="slot", columns="member", values="value")
    members = matrix.columns.to_numpy()
    values = matrix.to_numpy()
    tiles = rows.groupby("member")[["tile", "other"]].first().loc[members]
    pair_moments = []
    for i, other_tile in enumerate(tiles["other"]):
        observed = values[~np.isnan(values[:, i])]
        shared_counts = (~np.isnan(observed)).sum(axis=0)
        pair_mask = (
            (tiles["tile"].to_numpy() == other_tile)
            & (members > members[i])
            & (shared_counts > 0)
        )
        b = observed[:, pair_mask]
        a = np.where(np.isnan(b), np.nan, observed[:, [i]])
        mean_a = np.nanmean(a, axis=0)
        mean_b = np.nanmean(b, axis=0)
        a, b = a - mean_a, b - mean_b
        sums = [np.nansum(product, axis=0) for product in (a * a, b * b, a * b)]
        columns = [
            members[i],
            members[pair_mask],
            shared_counts[pair_mask],
            mean_a,
            mean_b,
            *sums,
        ]
        pair_moments.append(pd.DataFrame(dict(zip(_MOMENTS_SCHEMA.names, columns))))
    return pd.concat(pair_moments)
