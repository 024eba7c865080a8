"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the output of the previous stage, and the data directory that
holds the auxiliary tables. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm import tokenization
from tradestream.llm.decontamination import flag_leaks
from tradestream.llm.frames import checkpoint_step, drop_flagged
from tradestream.llm.near_duplicates import drop_near_duplicates
from tradestream.llm.pseudonyms import pseudonymise
from tradestream.llm.resources import (
    read_corpus_table,
    get_pseudonym_key,
    load_tokenizer,
)
from tradestream.llm.toxicity import fit_severity, score_severity
from tradestream.storage import release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document it flags."""
    model = fit_severity(docs, read_corpus_table(spark, sf_dir, "labels"), "toxic")
    return drop_flagged(docs, lambda df: score_severity(df, model), "toxic")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_flagged(docs, lambda df: flag_leaks(df, benchmark_df), "contaminated")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in ``text`` and adjust ``n_chars``, if present, by the change in length."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return (
        pseudonymise(packed_df, get_pseudonym_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids to each document and check that they decode back to its text."""
    return tokenization.encode(docs, load_tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed to shared storage. A checkpoint is deleted once the next
    one is written, so no intermediate copy containing PII is left behind.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df, _ = checkpoint_step(stage(spark, docs, sf_dir), name)
        release(docs)
        docs = result_df
    return docs
