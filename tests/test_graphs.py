"""Compare story clustering and ticker centrality with in-memory reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from tests.compare import to_pandas, to_sorted_tuples, view
from tradestream.operators.centrality import shared_group_centrality
from tradestream.operators.components import connected_components
from tradestream.plans import news
from tradestream.storage import materialize


def get_link_keys(record):
    url = "" if pd.isna(record.url) else re.split("[?#]", record.url)[0]
    headline = "" if pd.isna(record.headline) else record.headline
    normalized_headline = re.sub(rb"[ \t\r\n]+", b" ", headline.encode().lower()).strip(
        b" "
    )
    if url:
        yield url
    if normalized_headline and not pd.isna(record.published_at):
        yield normalized_headline, record.published_at // 86_400


def test_stories_match_union_find(spark, data_dir):
    records = view("news_articles", data_dir)
    parent = {news_id: news_id for news_id in records.news_id}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    first_id_by_key = {}
    for record in records.itertuples():
        for key in get_link_keys(record):
            roots = find_root(record.news_id), find_root(
                first_id_by_key.setdefault(key, record.news_id)
            )
            parent[max(roots)] = min(roots)
    sizes = Counter(map(find_root, parent))
    expected = sorted(
        (node, find_root(node), sizes[find_root(node)]) for node in parent
    )
    assert to_sorted_tuples(news.news_story_clusters(spark, data_dir)) == expected


def test_connected_components_on_long_chain_and_star_with_max_id_hub(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(999, leaf) for leaf in range(500, 999)]
    edges = spark.createDataFrame([*chain, *star, *star, (-1, -1)], "a long, b long")
    components = (
        to_pandas(connected_components(edges)).groupby("component").node.agg(sorted)
    )
    assert sorted(components) == [list(range(201)), list(range(500, 1000))]


def assert_matches_pagerank(result, memberships):
    incidence = pd.crosstab(*memberships.to_numpy().T)
    weights = incidence @ incidence.T - np.diag(incidence.sum(axis=1))
    weights = weights.loc[weights.any(), weights.any()]
    node_count = len(weights)
    coefficients = np.eye(node_count) - 0.85 * weights / weights.sum()
    expected = np.linalg.solve(coefficients, np.full(node_count, 0.15 / node_count))

    members, neighbours, total_weight, centrality = map(
        list, zip(*to_sorted_tuples(result))
    )
    assert members == list(weights.index)
    assert neighbours == list((weights > 0).sum())
    assert total_weight == list(weights.sum())
    np.testing.assert_allclose(centrality, expected, rtol=1e-8)


def test_comention_rank_matches_exact_pagerank(spark, data_dir):
    mentions = (
        view("news_articles", data_dir)[["ticker", "url"]].dropna().query("url != ''")
    )
    assert_matches_pagerank(
        news.ticker_comention_rank(spark, data_dir), mentions.drop_duplicates()
    )


def test_centrality_with_large_group_leaf_node_and_disconnected_component(spark):
    rows = [(member, "everyone") for member in range(150)]
    rows += [(member, "some") for member in random.Random(1).sample(range(150), 20)]
    rows += [
        (149, "tail"),
        (150, "tail"),
        (200, "island"),
        (201, "island"),
        (300, "alone"),
    ]
    result = shared_group_centrality(
        spark.createDataFrame(rows, "member long, group string")
    )
    assert_matches_pagerank(result, pd.DataFrame(rows))


def test_groups_with_the_same_members_are_merged_before_iterating(spark, monkeypatch):
    member_sets = [(1, 2)] * 300 + [(2, 3, 4)] * 200 + [(1, 4)]
    rows = [
        (member, group)
        for group, members in enumerate(member_sets)
        for member in members
    ]
    row_counts = []

    def materialize_spy(df, name):
        materialized_df, count = materialize(df, name)
        row_counts.append(count)
        return materialized_df, count

    monkeypatch.setattr("tradestream.operators.centrality.materialize", materialize_spy)
    result = shared_group_centrality(
        spark.createDataFrame(rows, "member long, group long")
    )
    assert_matches_pagerank(result, pd.DataFrame(rows))
    assert max(row_counts) == 7
