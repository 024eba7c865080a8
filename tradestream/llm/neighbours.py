"""Approximate nearest neighbours by inner product.

The corpus is hash-partitioned by id into shards, and the queries into blocks, so duplicate vectors
do not cause skew. Each task indexes one shard and searches it for one query block (see
`projected_index`), then the per-shard top-k results are merged. Nothing is broadcast, and task size
is independent of table size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestream.llm.frames import arrow_schema
from tradestream.llm.projected_index import ProjectedIndex, chi_square_quantile
from tradestream.llm.texts import Ragged, find_run_starts

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Recall and partitioning settings for nearest-neighbour search.

    Each true neighbour is found with probability at least ``confidence``. The kd-tree has
    ``projections`` dimensions. A task holds about ``shard_rows`` corpus rows and ``block_rows``
    queries.
    """

    projections: int = 12
    confidence: float = 0.97
    shard_rows: int = 16_384
    block_rows: int = 2048


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the exact
    inner product in double precision, and ties go to the smaller id. A query never matches its own
    id or vectors of a different dimension. Null ids are skipped, as are vectors that are null,
    empty or zero or have a null or non-finite component. Repeated ids are deduplicated, keeping the
    lexicographically smallest vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_shards = max(1, math.ceil(corpus.count() / settings.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / settings.block_rows))
    quantile = chi_square_quantile(settings.projections, settings.confidence)
    schema = arrow_schema(_NEIGHBOUR_SCHEMA)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        ids, vectors = _limit_duplicate_vectors(
            *_deduplicate_by_id(shard), needed=k + 1
        )
        index = ProjectedIndex(ids, vectors, settings.projections)
        return pa.table(
            list(index.search(*_deduplicate_by_id(block), k, quantile)), schema=schema
        )

    tile_keys = "block", "shard", "length"
    query_tiles = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).repartition(num_blocks * num_shards, *tile_keys)
    corpus_tiles = _partition_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).repartition(num_blocks * num_shards, *tile_keys)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_tiles.groupBy(*tile_keys)
        .cogroup(corpus_tiles.groupBy(*tile_keys))
        .applyInArrow(search_shard, _NEIGHBOUR_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition valid vectors by id and replicate each across the other side's partitions."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        vectors.select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
        )
        .filter(F.isnotnull("id") & is_finite & F.exists(vector, lambda x: x != 0))
        .withColumns(
            {
                partition_col: F.pmod(F.xxhash64("id"), num_partitions).cast("int"),
                "length": F.size(vector),
            }
        )
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = table["id"].to_numpy()
    vectors = (
        Ragged.of_lists(table["vector"]).values.reshape(len(ids), -1).astype(np.float64)
    )
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[find_run_starts(ids[order])]
    return ids[order], vectors[order]


def _limit_duplicate_vectors(ids: np.ndarray, vectors: np.ndarray, needed: int):
    """Keep the first ``needed`` copies of each vector, as later ones always lose the tie-break."""
    _, group_ids = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    keep_indices = np.sort(
        order[
            np.arange(len(ids)) - group_ids[order].searchsorted(group_ids[order])
            < needed
        ]
    )
    return ids[keep_indices], vectors[keep_indices]
