"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
)
from tradestream.llm import queries
from tradestream.llm.repeated_passages import remove_repeats
from tradestream.llm.suffix_sorting import multikey_quicksort


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [hash(t[pos : pos + length]) for pos in range(len(t) - length + 1)]
        for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(texts, windows):
        covered = np.zeros(len(text), bool)
        for pos in (
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        ):
            covered[pos : pos + length] = True
        spans = [match.span() for match in re.finditer(b"\x01+", covered.tobytes())]
        yield spans, np.frombuffer(text, np.uint8)[~covered].tobytes()


def brute_force_repeat_flags(texts, length, ngram_size):
    """Flag each text that has bytes removed or shares a word n-gram with another text."""
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        {tuple(t[i : i + ngram_size]) for i in range(len(t) - ngram_size + 1)}
        for t in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    return [
        bool(spans) or any(counts[ngram] > 1 for ngram in doc_ngrams)
        for doc_ngrams, (spans, _) in zip(
            ngrams, brute_force_remove_repeats(texts, length)
        )
    ]


def assert_matches_brute_force(spark, texts, length, **options):
    rows = sorted(remove_repeats(documents(spark, texts), length, **options).collect())
    actual = [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]
    assert actual == list(brute_force_remove_repeats(texts, length))


@settings(deadline=None)
@given(
    arrays(
        np.uint64,
        array_shapes(min_dims=2, max_dims=2, max_side=30),
        elements=st.integers(0, 2),
    )
)
def test_multikey_quicksort_orders_rows(tokens):
    assert tokens[multikey_quicksort(tokens)].tolist() == sorted(tokens.tolist())


@pytest.mark.parametrize("length", [1, 13])
def test_small_alphabet_with_many_bucket_boundaries(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(80))) for _ in range(90)]
    assert_matches_brute_force(
        spark, [*texts, "xyz"], length, bucket_rows=400 // length + 10
    )


def test_repeats_near_length_threshold_and_periodic_texts(spark):
    rng = random.Random(0)
    passage = "".join(rng.choices("abcdefgh ", k=900))
    texts = [
        f"<{size}{prose(size, 200).encode()[:size].hex()[:size]}"
        for size in range(395, 406)
    ]
    texts += [f"[{text[4:]}]" for text in texts]
    for seed in range(60):
        start = rng.randrange(480)
        texts.append(
            prose(seed, 30) + passage[start : start + 405] + prose(-seed - 999, 30)
        )
    texts += [replace_random_words(prose(77, 400), seed, 5) for seed in range(8)]
    texts += [
        "é" * 200,
        "ü" * 201,
        "word " * 2000 + prose(88, 200) + "word " * 79,
        "ab" * 300 + "a",
    ]
    assert_matches_brute_force(spark, texts, 400, bucket_rows=40)


def test_removes_periodic_run_unique_to_one_document(spark):
    # Synthetic data: each text repeats a unique word and is truncated at a varying offset.
    texts = [(f" w{i:05}" * 70)[: 400 + i % 49] for i in range(490)]
    assert_matches_brute_force(spark, [*texts, " ederou" * 201], 400)


def test_frequent_passage_with_similar_prefixes(spark):
    rng = random.Random(1)
    passage = prose(1, 200)[:330]
    texts = [
        passage.join("".join(rng.choices("ab", k=n)) for n in (60, 9))
        for _ in range(300)
    ]
    assert_matches_brute_force(
        spark, texts + [prose(2, 150)] * 100, len(passage.encode()) + 17, bucket_rows=90
    )


def test_finds_all_repeats_when_shards_are_sorted_separately(spark):
    texts = [replace_random_words(prose(seed % 3, 300), seed, 4) for seed in range(24)]
    assert_matches_brute_force(spark, texts, 120, bucket_rows=150, share_buckets=2)


def test_preserves_remaining_bytes_of_split_utf8_characters(spark):
    # The characters before the passage share their last byte; those after it share their first.
    passage = prose(0, 30)
    assert_matches_brute_force(spark, [f"é{passage}ü", f"©{passage}ö"], 40)


def test_handles_edge_case_rows(spark):
    duplicate = prose(1, 120)
    long_text = prose(2, 300_000)
    texts = [
        None,
        "",
        "short",
        "short",
        duplicate,
        duplicate,
        prose(3, 120),
        long_text + "x" * 100_000,
    ]
    docs = documents(spark, texts, [0, 1, 2, None, 4, 4, 4, None])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "start", "text_hash")}
    )
    result = remove_repeats(docs)
    assert result.columns == ["doc_id", "text", "start", "text_hash", "removed", "kept"]
    expected = ["", "", "short", "short", "", "", prose(3, 120), long_text]
    assert to_sorted_tuples(result, "kept", "start") == sorted(
        (text.encode(), "mine") for text in expected
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


@pytest.mark.parametrize("words", [1, 11])
def test_flags_shared_ngrams_with_small_vocabulary(spark, words):
    rng = random.Random(words)
    texts = [" ".join(rng.choices("aé", k=rng.randrange(24))) for _ in range(120)]
    texts += ["only here", "b " * 15, "c " * 40]
    flagged_df = remove_repeats(documents(spark, texts), 40, words=words)
    assert collect_by_doc_id(flagged_df, "repeated") == brute_force_repeat_flags(
        texts, 40, words
    )


def test_repeated_flag_handles_edge_case_rows(spark):
    short_duplicate = prose(1, 9)
    long_duplicate = prose(2, 200)
    quote = "\n\t".join(long_duplicate.split()[50:59])
    texts = [
        None,
        "",
        short_duplicate,
        short_duplicate,
        prose(3, 9),
        long_duplicate,
        long_duplicate,
        quote,
        quote.upper(),
    ]
    docs = documents(spark, texts, [0, 1, 2, 2, 2, None, 3, None, None])
    result = remove_repeats(
        docs.withColumn("repeated", F.lit("mine")), words=9
    ).collect()
    expected = Counter(
        (text, text in (short_duplicate, long_duplicate, quote)) for text in texts
    )
    assert Counter((row.text, row.repeated) for row in result) == expected
    assert remove_repeats(documents(spark, []), words=9).collect() == []


def test_report_flags_over_50_shared_words_below_removal_threshold(spark, tmp_path):
    passages = [prose(1, 51), prose(1, 51), prose(2, 50), prose(2, 50), prose(3, 51)]
    texts = [
        f"{prose(n + 9, 70)} {n} {passage} {n}" for n, passage in enumerate(passages)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.repeated_passage_removal(spark, str(tmp_path))
    assert collect_by_doc_id(report, "n_removed") == [0] * 5
    assert collect_by_doc_id(report, "repeated") == [True, True, False, False, False]


def test_report_matches_brute_force_on_sample_data(spark, data_root):
    ids, texts = zip(
        *read_sample_rows(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    )
    sizes = [len(text.encode()) for text in texts]
    flags = brute_force_repeat_flags(texts, 400, 51)
    expected = [
        (
            id_,
            size,
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
            flag,
        )
        for id_, size, (spans, kept), flag in zip(
            ids, sizes, brute_force_remove_repeats(texts, 400), flags
        )
    ]
    assert (
        to_sorted_tuples(
            queries.repeated_passage_removal(spark, f"{data_root}/sf0.001")
        )
        == expected
    )
