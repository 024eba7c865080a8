"""Test that verbatim and paraphrased benchmark items are detected without false positives."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
)
from tradestream.llm import latent_space, queries
from tradestream.llm.decontamination import LeakRule, lcs_length, find_leaks, flag_leaks
from tradestream.llm.texts import hash_normalized_words

BENCHMARK_ITEMS = [prose(1000 + i, 12 + i % 70) for i in range(300)]


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def wrap_in_prose(text, seed):
    return f"{prose(seed, seed % 41)} {text} {prose(seed + 5000, seed % 37)}"


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
        )
    assert lcs_length(left, right) == dp[-1, -1]


def test_latent_basis_matches_dense_svd(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghijkl", range(1, 13), k=n)) for n in range(40)
    ]
    docs = documents(spark, texts)
    item_hashes = hash_normalized_words(pa.array(["a b c d e", "e f g h i i"]))
    vocabulary = latent_space.Vocabulary.of(
        item_hashes, latent_space.compute_idf(docs, 4)
    )
    item_tfidf = latent_space.TfidfMatrix(item_hashes, vocabulary)

    passages = latent_space.Passages(hash_normalized_words(pa.array(texts)), 4)
    counts = np.eye(10)[vocabulary.columns[passages.blocks]].sum(axis=1)
    scales = passages.inverse_lengths(vocabulary)
    corpus = (counts[:-1] + counts[1:]) * vocabulary.weights().T * scales[:, None]
    matrix = np.vstack(
        [corpus * np.sqrt(2 / np.count_nonzero(scales)), item_tfidf.times(np.eye(10))]
    )
    basis = latent_space.latent_basis(docs, item_tfidf, vocabulary, 4, rank=3)
    np.testing.assert_allclose(
        np.abs(np.linalg.svd(matrix)[2][:3] @ basis), np.eye(3), atol=1e-3
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 30_000], ids=["one block", "three blocks"]
)
def test_flags_copies_and_paraphrases_without_false_positives(spark, block_bytes):
    def insert_filler_words(item):
        return " ".join(
            w if n % 5 else f"{w} indeed" for n, w in enumerate(item.split())
        )

    def sort_words(item):
        return " ".join(sorted(item.split()))

    transforms = [
        lambda item: item,
        lambda item: item.upper().replace(" ", "!! \n"),
        lambda item: replace_random_words(item, 0, len(item.split()) // 6),
        insert_filler_words,
    ]
    contaminated = [
        wrap_in_prose(fn(item), n)
        for fn in transforms
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    clean = [prose(seed, 300) for seed in range(300)] + [
        sort_words(item) for item in BENCHMARK_ITEMS[20:60]
    ]
    docs = documents(spark, contaminated + clean)
    flagged_df = flag_leaks(
        docs, items(spark, BENCHMARK_ITEMS), LeakRule(block_bytes=block_bytes)
    )
    assert collect_by_doc_id(flagged_df, "leaked_items") == [
        [n] for n in range(300)
    ] * 4 + [[]] * len(clean)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = " ".join(f"q{i}" for i in range(20))
    paraphrase = " ".join(
        word if n % 5 < 3 else "the" for n, word in enumerate(question.split())
    )
    benchmark_df = items(spark, [question]).withColumn("answer", F.lit("Forty-two"))
    texts = [
        f"{paraphrase}? It is forty two.",
        f"{paraphrase}? Forty or two.",
        prose(0, 3000),
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark_df)
    assert to_sorted_tuples(
        leaks_df, "doc_id", "item_id", "overlap", "answer_found"
    ) == [(0, 0, 0.6, True)]


def test_handles_edge_case_rows(spark):
    item = BENCHMARK_ITEMS[30]
    rows = [
        (1, item),
        (1, item),
        (None, BENCHMARK_ITEMS[31]),
        (2, None),
        (3, ""),
        (4, "the of"),
    ]
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    texts = [
        None,
        "",
        "the of",
        item,
        item,
        f"{prose(0, 200_000)} {item}",
        BENCHMARK_ITEMS[31],
    ]
    docs = documents(spark, texts, [0, 1, 3, 3, 3, 5, None])
    docs = docs.withColumns({"contaminated": F.lit("mine"), "item_id": F.lit("mine")})
    actual = to_sorted_tuples(
        flag_leaks(docs, benchmark_df), "doc_id", "contaminated", "item_id"
    )
    expected = zip([0, 1, 3, 3, 3, 5, None], [False] * 3 + [True] * 4, ["mine"] * 7)
    assert actual == list(expected)


def test_handles_empty_tables(spark):
    assert (
        flag_leaks(documents(spark, []), items(spark, BENCHMARK_ITEMS[:3])).collect()
        == []
    )
    assert collect_by_doc_id(
        flag_leaks(documents(spark, ["a"]), items(spark, [])), "contaminated"
    ) == [False]


def test_sample_contamination_matches_brute_force_search(spark, sample_dir):
    def normalize(text):
        return re.sub(r"[\W_]+", " ", f" {text.casefold()} ")

    benchmark = [
        (id_, normalize(text))
        for id_, text in read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    texts = [
        normalize(text)
        for _, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [[id_ for id_, item in benchmark if item in text] for text in texts]
    assert any(expected)
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, sample_dir), "leaked_items"
        )
        == expected
    )
