"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, prose, read_sample_rows
from tradestream.llm import queries
from tradestream.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    group_near_duplicates,
)
from tradestream.llm.shingles import random_draws, build_shingle_sets, super_minhash
from tradestream.llm.texts import Ragged


def brute_force_groups(rows, shingle_size):
    shingles = {}
    for id_, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[id_] = {tuple(words[start : start + shingle_size]) for start in starts}
    group_ids = {id_: id_ for id_ in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                id_: low if group == high else group for id_, group in group_ids.items()
            }
    return [
        (id_, len(shingles[id_]), group_ids[id_], id_ == group_ids[id_])
        for id_ in sorted(shingles)
    ]


def test_super_minhash_early_stopping_matches_full_permutations():
    num_slots = 24
    shingle_sets = build_shingle_sets(
        pa.array([prose(n, n) for n in (1, 0, 3, 20, 400)]), 1
    )
    for row, signature in enumerate(super_minhash(shingle_sets, num_slots)):
        expected = np.full(num_slots, np.iinfo(np.uint64).max)
        for element in shingle_sets[row]:
            order = list(range(num_slots))
            for rank in range(num_slots):
                (swap_index,), (hash_value,) = random_draws(
                    np.array([element]), rank, num_slots
                )
                order[rank], order[swap_index] = order[swap_index], order[rank]
                expected[order[rank]] = min(expected[order[rank]], hash_value)
        assert list(signature) == list(expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**64, (600, 60), np.uint64)
    left, right = (
        super_minhash(Ragged.of_sizes(subset.ravel(), np.full(600, 45)), 128)
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * 0.25 / 128


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(first, last):
        return " ".join(f"w{i}" for i in range(first, last + 1))

    chain = [make_text(10 * step, 10 * step + 90) for step in range(12)]
    below_threshold = [make_text(1000, 1089), make_text(1010, 1099)]
    edge_cases = [
        "One\tTWO",
        "one two",
        "É x",
        "é x",
        "one",
        "ONE",
        "",
        " \n",
        None,
        None,
    ]
    texts = [*reversed(chain), *below_threshold, *edge_cases]
    groups = to_sorted_tuples(
        group_near_duplicates(documents(spark, texts), SimilarityRule(shingle_words=2))
    )
    assert groups == brute_force_groups(enumerate(texts), 2)
    assert [group for _, _, group, _ in groups[:14]] == [0] * 12 + [12, 13]


def test_clusters_spanning_multiple_blocks_match_brute_force(spark):
    base, passage = prose(0, 200), prose(1, 150)
    variants_then_base = [replace_random_words(base, seed, 4) for seed in range(60)] + [
        base
    ]
    dense_cluster = [replace_random_words(prose(2, 300), seed, 1) for seed in range(60)]
    shared_prefix_texts = [
        f"{passage} {prose(seed, 10 + seed % 50)}" for seed in range(100, 170)
    ]
    texts = (
        variants_then_base + dense_cluster + shared_prefix_texts + [prose(3, 50)] * 60
    )
    groups_df = group_near_duplicates(
        documents(spark, texts), SimilarityRule(block_shingles=6000)
    )
    assert to_sorted_tuples(groups_df) == brute_force_groups(enumerate(texts), 5)


def test_handles_edge_case_rows(spark):
    text, long_text = prose(0, 100), prose(1, 200_000)
    texts = [
        text,
        text,
        text,
        text,
        None,
        None,
        "",
        long_text,
        replace_random_words(long_text, 0, 500),
    ]
    docs = documents(spark, texts, [1, 1, 2, None, 3, 4, 5, 7, 6])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "row", "copy", "buckets")}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (id_, "mine") for id_ in (1, 3, 4, 5, 6, None)
    ]


def test_handles_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, data_root):
    rows = read_sample_rows(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    groups_df = queries.near_duplicate_groups(spark, f"{data_root}/sf0.001")
    assert to_sorted_tuples(groups_df) == brute_force_groups(rows, 2)
