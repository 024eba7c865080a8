"""Ordinal regression on held-out rows. The insults are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_doc_id, documents, prose
from tradestream.llm import queries
from tradestream.llm.resources import read_corpus_table
from tradestream.llm.toxicity import fit_severity, score_severity

INSULTS = {0: "", 1: "grumpish", 2: "snarlwit", 5: "vilegrot"}
GRADES = list(INSULTS) * 100


def graded(spark, grades):
    return spark.createDataFrame(list(enumerate(grades)), "doc_id long, harm int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"{prose(seed, 40)} {INSULTS[grade]}" for seed, grade in enumerate(GRADES)]
    return fit_severity(
        documents(spark, [*texts, None]), graded(spark, [*GRADES, 0, None]), "harm"
    )


def test_predicts_grades_of_unseen_texts_with_shared_weights(spark, model):
    texts = [
        f"{prose(-n - 999, 40)} {INSULTS[grade].upper()}!"
        for n, grade in enumerate(GRADES)
    ]
    scored_df = score_severity(documents(spark, texts), model)
    assert collect_by_doc_id(scored_df, "grade") == GRADES
    assert collect_by_doc_id(scored_df, "severity") == pytest.approx(GRADES, abs=0.3)
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.diff(model.exceedance(pa.array(texts))) <= 0).all()


def test_distinguishes_unseen_insult_variants_from_benign_words_with_same_prefix(spark):
    stems = "snarlnet", "snarlwit"
    texts = [f"{prose(seed, 40)} {stems[seed % 2]}{seed}" for seed in range(120)]
    model = fit_severity(
        documents(spark, texts[:100]), graded(spark, [0, 1] * 50), "harm"
    )
    assert (
        collect_by_doc_id(score_severity(documents(spark, texts[100:]), model), "grade")
        == [0, 1] * 10
    )


def test_fitted_probabilities_match_grade_frequencies(spark):
    grades = [0] * 50 + [1] * 30 + [2] * 20
    model = fit_severity(
        documents(spark, ["same"] * 100), graded(spark, grades), "harm"
    )
    assert model.exceedance(pa.array(["same"]))[0] == pytest.approx(
        [0.5, 0.2], abs=0.005
    )


def test_handles_edge_case_rows(spark, model):
    long_text = prose(0, 200_000)
    texts = [None, "", long_text, "vilegrot", "vilegrot", f"{long_text} snarlwit"]
    docs = documents(spark, texts, [0, 1, 2, 3, 3, None]).withColumn(
        "toxic", F.lit("mine")
    )
    assert (
        collect_by_doc_id(score_severity(docs, model), "toxic")
        == [False] * 3 + [True] * 3
    )
    assert score_severity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("grades, expected", [([], 0), ([2, 2], 2)])
def test_predicts_constant_with_fewer_than_two_distinct_grades(spark, grades, expected):
    docs = documents(spark, ["a", "b"])
    model = fit_severity(docs, graded(spark, grades), "harm")
    assert collect_by_doc_id(score_severity(docs, model), "severity") == [expected] * 2


def test_recall_and_false_positive_rate_on_held_out_sample(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, f"{data_root}/sf0.1", t)
        for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_severity(docs, labels.where(~is_held_out), "toxic")
    ground_truth_df = labels.where(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    rows = (
        score_severity(docs.join(ground_truth_df, "doc_id"), model)
        .select("toxic", "truth")
        .toPandas()
    )
    assert rows.toxic[rows.truth].mean() > 0.9 and rows.toxic[~rows.truth].mean() < 0.01


def test_report_includes_every_document(spark, sample_dir):
    severities = collect_by_doc_id(
        queries.toxicity_severity(spark, sample_dir), "severity"
    )
    assert len(severities) == read_corpus_table(spark, sample_dir, "documents").count()
    assert 0 <= min(severities) < 0.1 and 0.9 < max(severities) <= 1
