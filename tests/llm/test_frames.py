"""Test that the DataFrame helpers shared by the corpus operators preserve unrelated columns."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tradestream.llm.frames import with_text_columns


@pytest.mark.parametrize(
    "names", [("meta.url", "a`b"), ("_1", "_0"), ("twice", "twice")]
)
def test_preserves_columns_with_special_or_duplicate_names(spark, names):
    extra_cols = (F.lit(i).alias(name) for i, name in enumerate(names))
    docs = documents(spark, ["abc"], [7]).select(
        *extra_cols, "*", F.lit("mine").alias("size")
    )
    result_df = with_text_columns(
        docs, lambda texts: [pc.utf8_length(texts)], "size int"
    )
    assert result_df.columns == [*names, "doc_id", "text", "size"]
    assert result_df.collect() == [(0, 1, 7, "abc", 3)]
