"""Test that each stage drops only the documents it targets. All test text is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, prose
from tradestream.llm.frames import checkpoint_step

ITEM = prose(900, 40)
CLASHING = ("toxic", "contaminated", "overlap", "pii_kinds", "row", "rest")
TEXTS = {
    **{id_: prose(id_, 150) for id_ in range(40)},
    **{id_: f"{prose(id_, 150)} snarlwit" for id_ in range(40, 52)},
    60: prose(0, 150),
    61: replace_random_words(prose(1, 150), 0, 1),
    62: f"{prose(62, 80)} {ITEM}",
    63: "born on September 30, 1980, at 192.0.2.15",
    64: None,
    65: "",
    66: prose(66, 100_000),
    None: prose(67, 50),
}


def write_tables(spark, output_dir, docs):
    labels_df = spark.range(50).selectExpr("id AS doc_id", "int(id >= 40) AS toxic")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.fixture
def docs(spark):
    df = documents(spark, [*TEXTS.values(), TEXTS[2]], [*TEXTS, 2])
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return df.withColumns(metadata_cols | dict.fromkeys(CLASHING, F.lit("mine")))


def test_each_stage_processes_previous_stage_output(spark, docs, tmp_path):
    sf_dir = write_tables(spark, tmp_path, docs)
    expected_ids = [*TEXTS, 2]
    dropped_ids = {
        "toxicity": range(40, 52),
        "near_duplicates": [2, 60, 61],
        "decontamination": [62],
    }
    df = docs
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == docs.dtypes
        df, _ = checkpoint_step(stage(spark, df, sf_dir), name)
        for id_ in dropped_ids.get(name, []):
            expected_ids.remove(id_)
        assert sorted((row.doc_id for row in df.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    assert set(to_sorted_tuples(df, "round_trip", *CLASHING)) == {
        (True, *["mine"] * len(CLASHING))
    }
    for id_, text, n_chars in to_sorted_tuples(df, "doc_id", "text", "n_chars"):
        assert (text == TEXTS[id_]) == (id_ != 63)
        assert n_chars == (None if text is None else len(text))


def test_handles_empty_corpus(spark, docs, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs.limit(0)))
    assert "token_ids" in tokens_df.columns and tokens_df.collect() == []
