"""Load external inputs for the predefined corpus jobs: tables, tokenizer and pseudonym key."""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradestream.llm.unigram import UnigramModel, load_model

PSEUDONYM_KEY_CONF = "spark.tradestream.pseudonym.secret"
TOKENIZER_MODEL_CONF = "spark.tradestream.sentencepiece.model"

_DEMO_KEY = "a public key, only for trying things out"
_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key in `PSEUDONYM_KEY_CONF`, or warn and fall back to an insecure demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or _DEMO_KEY


def load_tokenizer(spark: SparkSession, path: str | None = None) -> UnigramModel:
    """Load the model from ``path``, falling back to `TOKENIZER_MODEL_CONF`, then $TOKENIZER_DIR."""
    path = path or spark.conf.get(TOKENIZER_MODEL_CONF, None)
    if not path and "TOKENIZER_DIR" in os.environ:
        path = f"file:{Path(os.environ['TOKENIZER_DIR'], 'piece_bpe_32k.model').absolute()}"
    if not path:
        raise ValueError(
            f"name a SentencePiece model in {TOKENIZER_MODEL_CONF}, or set TOKENIZER_DIR"
        )
    return load_model(spark, path)
