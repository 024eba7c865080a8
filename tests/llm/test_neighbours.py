"""Test nearest-neighbour search against brute-force pairwise inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import read_sample_rows
from tradestream.llm import queries
from tradestream.llm.neighbours import SearchSettings, nearest_neighbours
from tradestream.llm.projected_index import KdTree, ProjectedIndex, chi_square_quantile


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def recall_at_k(results, rows, k):
    ids = [id_ for id_, _ in rows]
    matrix = np.array([vector for _, vector in rows])
    scores = dict(zip(ids, matrix @ matrix.T))
    for query, _, id_, score in results:
        assert (
            score == pytest.approx(scores[query][ids.index(id_)], abs=1e-12)
            and id_ != query
        )
    ground_truth = {
        (query, id_)
        for query in {row[0] for row in results}
        for id_ in [ids[i] for i in np.argsort(-scores[query]) if ids[i] != query][:k]
    }
    return len(ground_truth & {(query, id_) for query, _, id_, _ in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(
    "degrees, share, value", [(1, 0.95, 3.841), (6, 0.5, 5.348), (12, 0.99, 26.217)]
)
def test_chi_square_quantiles_match_reference_values(degrees, share, value):
    assert chi_square_quantile(degrees, share) == pytest.approx(value, abs=1e-3)


def test_leaf_distance_is_lower_bound_on_point_distances():
    points, query_points = np.split(
        np.random.default_rng(0).normal(size=(1050, 4)), [1000]
    )
    tree = KdTree(points)
    assert sorted(np.concatenate(tree.leaves)) == list(range(1000))
    for leaf, bounds in zip(tree.leaves, tree.leaf_distances(query_points).T):
        assert (
            ((query_points[:, None] - points[leaf]) ** 2).sum(axis=2).min(axis=1)
            >= bounds
        ).all()


def test_early_stopping_recall_meets_target_and_increases_with_confidence():
    matrix = np.random.default_rng(0).normal(size=(3000, 32))
    ids = np.arange(3000)
    index = ProjectedIndex(ids, matrix, 12)
    recalls = []
    for confidence in 0.1, 0.5, 0.97:
        results = index.search(
            ids[:50], matrix[:50], 10, chi_square_quantile(12, confidence)
        )
        rows = [(query, None, id_, score) for query, id_, score in zip(*results)]
        recalls.append(recall_at_k(rows, list(enumerate(matrix)), 10))
        assert recalls[-1] > confidence - 0.06
    assert recalls[0] < recalls[1] < recalls[2]


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))).tolist()
        )
    )
    df = create_embeddings_df(spark, rows)
    settings = SearchSettings(shard_rows=600, block_rows=40)
    results = to_sorted_tuples(
        nearest_neighbours(df.filter("vec_id < 100"), df, 10, settings)
    )
    assert [row[:2] for row in results] == [
        (q, rank) for q in range(100) for rank in range(1, 11)
    ]
    assert recall_at_k(results, rows, 10) >= 0.95


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [9.0, 9.0, 9.0])]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 3)]
    df = create_embeddings_df(spark, rows).withColumns(
        {"score": F.lit("mine"), "shard": F.lit("mine")}
    )
    assert to_sorted_tuples(nearest_neighbours(df, df, 5)) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]
    assert nearest_neighbours(df, df.limit(0), 5).collect() == []
    assert nearest_neighbours(df.limit(0), df, 5).collect() == []


def test_breaks_ties_by_smallest_id(spark):
    df = create_embeddings_df(spark, [(id_, [0.1, 0.7, 0.3]) for id_ in range(900)])
    query_df = df.filter("vec_id IN (1, 500)")
    settings = SearchSettings(shard_rows=400)
    results = to_sorted_tuples(nearest_neighbours(query_df, df, 3, settings))
    assert [id_ for _, _, id_, _ in results] == [0, 2, 3, 0, 1, 2]


def test_recall_on_sample_data(spark, data_root):
    rows = read_sample_rows(f"{data_root}/sf0.1", "embeddings", "vec_id", "embedding")
    results = to_sorted_tuples(
        queries.embedding_neighbours(spark, f"{data_root}/sf0.1")
    )
    assert len(results) == 20 * sum(id_ % 20 == 0 for id_, _ in rows)
    assert recall_at_k(results, rows, 20) >= 0.95
