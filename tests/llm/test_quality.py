"""Test the subword quality classifier's features, bounds and holdout accuracy."""

import zlib
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import collect_by_doc_id, documents, prose, read_sample_rows
from tradestream.llm import queries
from tradestream.llm.quality import (
    QualityTrainingConfig,
    SubwordHasher,
    fit_quality,
    score_quality,
)
from tradestream.llm.resources import read_corpus_table

FAST_TRAINING_CONFIG = QualityTrainingConfig(steps=2000)


def junk(seed, words):
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [(junk, prose)[seed % 2](seed, 60) for seed in range(80)]
    labels = [(seed, seed % 2) for seed in range(81)] + [(1, 1), (2, None), (None, 0)]
    return documents(spark, [*texts, None]), spark.createDataFrame(
        labels, "doc_id long, good int"
    )


def test_extracts_word_and_character_ngram_features():
    texts = ["naïve naïve\nox", None, "ox"]
    end_markers, words, repeats, trigrams, fourgrams = SubwordHasher().of(
        pa.array(texts)
    )
    sizes = [
        list(group.sizes)
        for group in (end_markers, words, repeats, trigrams, fourgrams)
    ]
    assert sizes == [[1, 1, 1], [3, 0, 1], [1, 0, 0], [12, 0, 2], [9, 0, 1]]
    assert list(trigrams[0][-2:]) == list(trigrams[2]) and len(set(trigrams[0])) == 7


def test_handles_edge_case_rows(spark, examples):
    model = fit_quality(*examples, "good", FAST_TRAINING_CONFIG)
    good_text = prose(100, 200)
    texts = [
        None,
        "",
        good_text,
        good_text,
        prose(101, 200_000),
        f"{good_text} {junk(102, 200_000)}",
    ]
    docs = documents(spark, texts, [0, 1, 2, 2, 3, None]).withColumn(
        "score", F.lit("mine")
    )
    null, empty, good, duplicate, long, mostly_junk = collect_by_doc_id(
        score_quality(docs, model), "score"
    )
    assert (
        0 <= null == empty <= 1
        and good == duplicate > 0.9
        and long > 0.9
        and mostly_junk < 0.1
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_scores_default_to_half_without_labels_or_features(spark, examples):
    docs, labels_df = examples
    for model in (
        fit_quality(docs, labels_df.limit(0), "good", FAST_TRAINING_CONFIG),
        fit_quality(
            docs, labels_df, "good", replace(FAST_TRAINING_CONFIG, max_features=0)
        ),
    ):
        assert set(collect_by_doc_id(score_quality(docs, model), "score")) == {0.5}


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    rows = to_sorted_tuples(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % id_) % 3 == 1) for id_, held_out, _, _ in rows
    )
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    correct = [
        predicted == true_labels[id_]
        for id_, held_out, _, predicted in rows
        if held_out and id_ in true_labels
    ]
    assert sum(correct) / len(correct) > 0.92

    is_holdout = F.col("doc_id").isin([id_ for id_, held_out, _, _ in rows if held_out])
    flipped_label = F.when(is_holdout, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(queries.quality_scores(spark, str(tmp_path))) == rows
