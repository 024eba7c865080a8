"""Helpers for building synthetic text and the edge-case rows every corpus operator must handle."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñç" for vowel in "aeioué"
]
_STOP_WORDS = "the of and a to in is it".split()


def prose(seed: int, words: int) -> str:
    """Generate synthetic text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a (``doc_id``, ``text``) DataFrame with up to three partitions.

    By default, ids are sequential from 0.
    """
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read ``columns`` from a sample table without Spark, sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(columns[0])
    return list(zip(*(table[name].to_pylist() for name in columns)))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
