"""Encode documents as SentencePiece token ids and decode them, without a shuffle."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.llm.frames import with_computed_columns, with_text_columns
from tradestream.llm.texts import Ragged
from tradestream.llm.unigram import UnigramModel


def encode(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to ``text``).

    Null and empty texts produce no tokens. Out-of-vocabulary characters fall back to byte tokens,
    so encoding is lossless. Rows are processed independently, including duplicates. Existing
    columns are preserved unless they share a name with an output column.
    """

    def encode_batch(texts: pa.Array):
        tokens = model.encode(texts)
        round_trip = pc.equal(
            pa.array(model.decode(tokens), texts.type), texts.fill_null("")
        )
        return tokens.to_lists(), tokens.sizes, round_trip

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_text_columns(docs, encode_batch, schema)


def decode(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace ``text`` by decoding ``token_ids``.

    A null or empty list decodes to an empty string. Control tokens are skipped, and null or
    unknown ids decode to " ⁇ ". Other columns pass through.
    """
    docs = docs.withColumn("token_ids", F.col("token_ids").try_cast("array<int>"))
    return with_computed_columns(
        docs,
        "token_ids",
        lambda ids: [model.decode(Ragged.of_lists(ids))],
        "text string",
    )
