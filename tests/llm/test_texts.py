"""Tests for batched word hashing against per-text tokenization, and for DataFrame helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents
from tradestream.llm.frames import labelled_sample, slice_batches, sum_over_texts
from tradestream.llm.texts import hash_normalized_words, hash_whitespace_tokens

TEXTS = st.lists(st.none() | st.text("abAB ,\n\0éÉß—\u00a0語", max_size=40), max_size=6)


def assert_hashes_match_words(hashes, words):
    assert list(hashes.sizes) == list(map(len, words))
    pairs = set(zip(hashes.values, sum(words, [])))
    assert len(pairs) == len(set(hashes.values)) == len({word for _, word in pairs})


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_tokens_split_on_ascii_whitespace_only(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = [(text or "").encode().lower().split() for text in texts]
    assert_hashes_match_words(hash_whitespace_tokens(column, lower_ascii=True), words)


@settings(deadline=None)
@given(TEXTS)
def test_normalized_words_ignore_case_and_punctuation(texts):
    words = [re.findall(r"\w+", (text or "").casefold()) for text in texts]
    assert_hashes_match_words(
        hash_normalized_words(pa.array(texts, pa.string())), words
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert len(set(hash_normalized_words(pa.array(words)).values)) == 41


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = ["aaaa", None, "", "b" * 30, "cc", "dddddddd", "e"]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=8)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(filter(None, batch[:-1]))) < 8 for batch in batches)


def test_sum_over_texts_aggregates_all_partitions(spark):
    def count_texts(acc, texts):
        acc[1, -1] += len(texts)

    total = sum_over_texts(
        documents(spark, ["a", None] * 9).repartition(5), (2, 20_000), count_texts
    )
    assert total[1, -1] == total.sum() == 18


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, ["a"] * 50 + ["b"], [*range(50), None])
    rows = [(id_, id_ % 2) for id_ in range(5, 90)] * 2 + [
        (None, 1),
        (1, None),
        (2, -1),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, good int")
    first, second = (
        labelled_sample(df, labels, "good", 10) for df in (docs, docs.repartition(7))
    )
    assert len(first.collect()) == 10 and sorted(first.collect()) == sorted(
        second.collect()
    )
    all_labelled_ids = labelled_sample(docs, labels, "good", 99).toArrow()["doc_id"]
    assert list(np.sort(all_labelled_ids)) == list(range(5, 50))
