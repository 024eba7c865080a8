"""Connected components of an undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.operators.combine import (
    SALT_MASK_COLUMN,
    lookup_join,
    salted_lookup_join,
    salt_mask_agg,
)
from tradestream.storage import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` of the edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each iteration merges every node into its
    lowest-ranked neighbour, itself included. When ranking by id, a star centred on its smallest
    node contracts in one iteration, whatever its size. If an iteration fails to halve the edge
    count, the next ranks by hash, which shrinks any graph by a constant factor on average
    (Bögeholz, Brand and Todor, 2020). Even a long chain therefore takes O(log n) progressively
    cheaper iterations. Adjacency lists are never collected, and joins are salted to handle
    high-degree nodes.
    """
    mappings, seed = [], None
    edges, edge_count = materialize(_simplify_edges(edges), "edges")
    while edge_count or not mappings:
        edges_with_id = edges.withColumn("edge", F.xxhash64("a", "b"))
        mapping, _ = materialize(_pick_neighbours(edges_with_id, seed), "merges")
        mappings.append(mapping.drop(SALT_MASK_COLUMN))
        contracted, contracted_count = materialize(
            _contract_edges(edges_with_id, mapping), "edges"
        )
        release(edges)
        seed = len(mappings) if contracted_count > edge_count / 2 else None
        edges, edge_count = contracted, contracted_count

    # Compose in reverse, starting from the smallest mapping, so the largest is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _compose_mappings(mapping, labels)
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _pick_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank(column: str) -> Column:
        return F.col(column) if seed is None else F.xxhash64(F.lit(seed), column)

    candidates = edges.select(
        "edge",
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    lowest_ranked = F.min_by("offer", rank("offer")).alias("component")
    return candidates.groupBy("node").agg(lowest_ranked, salt_mask_agg("edge"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component in ``mapping``, then simplify the edges."""
    for endpoint in ("a", "b"):
        edges = salted_lookup_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "edge"
        )
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return _simplify_edges(edges)


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Relabel the components in ``mapping`` using ``next_mapping``, keeping unmatched labels."""
    joined = lookup_join(
        mapping, next_mapping.toDF("component", "joined"), ["component"], "left"
    )
    return joined.select("node", F.coalesce("joined", "component").alias("component"))
