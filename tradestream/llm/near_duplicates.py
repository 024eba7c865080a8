"""Near-duplicate document detection with SuperMinHash and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Signatures are split into bands. Documents that match in a band share a bucket. Buckets with the
   same minimum document id, the *pivot*, form a *candidate cluster* (the ``circles`` column).
3. A task compares a cluster's full shingle sets and merges the similar ones. It emits one edge per
   document rather than all pairs. Large clusters are split into blocks, with the pivot replicated
   to each.
4. In a split cluster, documents still outside its largest component are compared against all its
   blocks, unless too many of their shingles are unique. This keeps the cost linear for very large
   duplicate groups and widely shared passages, without skipping any candidate.

Joins between documents and per-set, per-bucket, per-cluster or per-component aggregates are salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.llm.frames import (
    ROW_KEY,
    row_key,
    checkpoint_step,
    hint_hash_join,
    with_text_columns,
)
from tradestream.llm.shingles import (
    compute_band_keys,
    group_similar,
    compute_set_digests,
    build_shingle_sets,
    super_minhash,
)
from tradestream.llm.texts import Ragged
from tradestream.operators.combine import (
    SALT_MASK_COLUMN,
    salted_lookup_join,
    salt_mask_agg,
    union_by_name,
)
from tradestream.operators.components import connected_components
from tradestream.storage import release

_DIGEST_COLUMNS = ("digest_high", "digest_low")
# Fixed cost added to each document's shingle count; this caps the number of documents per block.
_DOCUMENT_OVERHEAD = 512


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false-negative rate at a similarity of exactly 0.8 is below 3e-6.
    ``block_shingles`` is the target number of shingles per block; it does not affect the matches.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 42
    band_slots: int = 6
    block_shingles: int = 1 << 19


def group_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum id
    reachable through verified matches, and ``kept`` is true when it equals the row's own id. A text
    shorter than a shingle yields a single shingle. Rows with no words or a null id never match and
    are kept. Rows that share an id are treated as one document, with the matches of all their
    texts. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(docs, rule).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the full rows that `group_near_duplicates` keeps, deduplicated by id and text.

    Texts are shuffled once, keyed by id and text, so null or repeated ids do not cause skew.
    """
    duplicate_keys = (
        _assign_components(docs, rule).filter(~F.col("kept")).select(*ROW_KEY)
    )
    return (
        docs.select(*row_key(), F.struct("*").alias("row"))
        .join(hint_hash_join(duplicate_keys), list(ROW_KEY), "left_anti")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("doc_id"))
        )
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def _assign_components(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    texts = docs.select(*row_key(), "text")
    signatures, _ = checkpoint_step(_compute_signatures(texts, rule), "signatures")
    eligible = signatures.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    digest_groups = _with_group_aggregates(
        eligible, _DIGEST_COLUMNS, F.min("doc_id").alias("first")
    )
    is_first = F.col("doc_id") == F.col("first")
    exact_edges = digest_groups.filter(~is_first).select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")
    )

    members, _ = checkpoint_step(
        _find_candidate_clusters(digest_groups.filter(is_first)), "circles"
    )
    shingle_sets, _ = checkpoint_step(
        _candidate_sets(texts.drop("text_hash"), members, rule), "shingles"
    )
    edges, _ = checkpoint_step(
        _verify_candidate_pairs(_assign_pivot_tiles(shingle_sets), rule), "links"
    )
    components, _ = checkpoint_step(
        connected_components(union_by_name(edges, exact_edges)), "groups"
    )
    release(members, edges)

    split_sets = shingle_sets.withColumn(
        "circles", F.filter("circles", lambda cluster: cluster["blocks"] > 1)
    )
    split_sets = split_sets.filter(F.size("circles") > 0)
    if not split_sets.isEmpty():
        edges, num_edges = checkpoint_step(
            _verify_candidate_pairs(
                _assign_unmatched_tiles(split_sets, components, rule), rule
            ),
            "links",
        )
        if num_edges:
            all_edges = union_by_name(edges, components.toDF("a", "b"))
            components, _ = checkpoint_step(connected_components(all_edges), "groups")
    release(shingle_sets, edges)

    min_ids = _with_group_aggregates(
        components.toDF("doc_id", "group"), ["group"], F.min("doc_id").alias("least")
    )
    return (
        signatures.join(hint_hash_join(min_ids), "doc_id", "left")
        .select(
            *ROW_KEY, "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, having: str = "true"
) -> DataFrame:
    """Join per-group aggregates onto each row, keeping only the groups that satisfy ``having``."""
    aggregates = (
        df.groupBy(*keys).agg(*agg_exprs, salt_mask_agg("doc_id")).filter(having)
    )
    return salted_lookup_join(df, aggregates, keys, "doc_id")


def _compute_signatures(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def hash_batch(batch: pa.Array):
        shingle_sets = build_shingle_sets(batch, rule.shingle_words)
        band_keys = compute_band_keys(
            super_minhash(shingle_sets, rule.bands * rule.band_slots), rule.bands
        )
        buckets = Ragged.of_sizes(
            band_keys.ravel(), np.full(len(shingle_sets), rule.bands)
        )
        return (
            shingle_sets.sizes,
            *compute_set_digests(shingle_sets),
            buckets.to_lists(),
        )

    ddl = "n_shingles long, digest_high long, digest_low long, buckets array<long>"
    return with_text_columns(texts, hash_batch, ddl).drop("text")


def _find_candidate_clusters(signatures: DataFrame) -> DataFrame:
    """Return ``(pivot, doc_id, n_shingles)`` for documents that share an LSH bucket."""
    entries = signatures.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    id_bounds = F.min("doc_id").alias("pivot"), F.max("doc_id").alias("greatest")
    collisions = _with_group_aggregates(
        entries, ["bucket"], *id_bounds, having="pivot < greatest"
    )
    return collisions.select("pivot", "doc_id", "n_shingles").distinct()


def _block_count(num_shingles: Column, rule: SimilarityRule) -> Column:
    return F.ceil(F.sum(num_shingles + _DOCUMENT_OVERHEAD) / rule.block_shingles)


def _block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _candidate_sets(
    texts: DataFrame, members: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return each candidate's ``shingles`` and its clusters (``circles``), at most one per band."""

    def shingle_batch(batch: pa.Array):
        shingle_sets = build_shingle_sets(batch, rule.shingle_words)
        return (
            shingle_sets.sizes,
            Ragged(shingle_sets.values.view(np.int64), shingle_sets.offsets).to_lists(),
        )

    doc_clusters = (
        _with_group_aggregates(
            members, ["pivot"], _block_count(F.col("n_shingles"), rule).alias("blocks")
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("pivot", "blocks")).alias("circles"))
    )
    candidates = texts.join(hint_hash_join(doc_clusters), "doc_id")
    return with_text_columns(
        candidates, shingle_batch, "n_shingles long, shingles array<long>"
    ).drop("text")


def _assign_pivot_tiles(shingle_sets: DataFrame) -> DataFrame:
    is_pivot = F.col("doc_id") == F.col("pivot")
    tiles = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
        F.array(_block_id("blocks"))
    )
    return shingle_sets.select("doc_id", "shingles", F.inline("circles")).withColumn(
        "tiles", tiles
    )


def _assign_unmatched_tiles(
    shingle_sets: DataFrame, components: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Assign tiles that pair members outside a cluster's largest component with all its blocks."""
    members = (
        shingle_sets.select("doc_id", "n_shingles", F.inline("circles"))
        .filter(F.col("doc_id") != F.col("pivot"))
        .join(
            hint_hash_join(_find_low_overlap_ids(shingle_sets, rule)),
            "doc_id",
            "left_anti",
        )
        .join(hint_hash_join(components.toDF("doc_id", "group")), "doc_id", "left")
        .withColumn("group", F.coalesce("group", "doc_id"))
    )
    members, _ = checkpoint_step(members, "members")
    component_sizes = members.groupBy("pivot", "group").agg(
        F.count("*").alias("size"), salt_mask_agg("doc_id")
    )
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("size", "group"))["group"].alias("main"),
        F.bit_or(SALT_MASK_COLUMN).alias(SALT_MASK_COLUMN),
    )
    members = salted_lookup_join(members, largest_components, ["pivot"], "doc_id")
    members, _ = checkpoint_step(
        members.withColumn("stray", F.col("group") != F.col("main")), "strays"
    )

    grid_dims = (
        _block_count(F.when(F.col("stray"), F.col("n_shingles")), rule).alias("height"),
        _block_count(F.col("n_shingles"), rule).alias("width"),
    )
    width = F.col("width")
    column_tiles = F.transform(
        _all_block_ids("height"), lambda row: row * width + _block_id("width")
    )
    row_tiles = F.transform(
        _all_block_ids("width"), lambda block: _block_id("height") * width + block
    )
    tiles = F.when(F.col("stray"), F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    assignments = _with_group_aggregates(
        members, ["pivot"], *grid_dims, having="height > 0"
    )
    assignments = assignments.select("pivot", "doc_id", tiles.alias("tiles"))
    return shingle_sets.join(hint_hash_join(assignments), "doc_id")


def _find_low_overlap_ids(shingle_sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the ids of documents with too few shared shingles to match any other document."""
    unique_counts = (
        shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .count()
    )
    sizes = shingle_sets.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("smallest")
    )
    scaled_overlap = (F.col("total") - F.col("count")) * rule.threshold.denominator
    return unique_counts.join(sizes, "doc_id").filter(
        scaled_overlap < F.col("smallest") * rule.threshold.numerator
    )


def _verify_candidate_pairs(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return edges ``(a, b)`` that span the groups of similar documents within each tile."""

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        roots = ids[group_similar(Ragged.of_lists(tile["shingles"]), rule.threshold)]
        return pa.table({"a": roots[roots != ids], "b": ids[roots != ids]})

    return (
        candidates.select(
            "pivot", F.explode("tiles").alias("tile"), "doc_id", "shingles"
        )
        .groupBy("pivot", "tile")
        .applyInArrow(build_edges, "a long, b long")
    )
