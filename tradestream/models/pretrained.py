"""News scoring with a pretrained language model exported to ONNX.

Requires the ``onnxruntime`` and ``tokenizers`` packages on the executors, and a sequence
classifier with its ``tokenizer.json``. No model is bundled with the library.
"""

import os
from collections import defaultdict
from functools import partial

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tradestream.analytics.sentiment import ModelScorer

INFERENCE_BATCH_SIZE = 32

# Maps each ONNX model input name to the corresponding attribute of a tokenizer encoding.
_MODEL_INPUT_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def pretrained_scorer(
    spark: SparkSession,
    model: str,
    tokenizer: str,
    *,
    positive: int = 0,
    negative: int = 1,
    max_tokens: int = 512,
) -> ModelScorer:
    """Build a scorer that returns the probability of class ``positive`` minus that of ``negative``.

    Spark distributes the ``model`` and ``tokenizer`` files to the executors. Texts longer than
    ``max_tokens`` are scored as a length-weighted average over chunks, so nothing is truncated.
    """
    for path in (model, tokenizer):
        spark.sparkContext.addFile(path)
    filenames = os.path.basename(model), os.path.basename(tokenizer)
    return ModelScorer(partial(_Classifier, *filenames, positive, negative, max_tokens))


class _Classifier:
    """A per-task tokenizer and ONNX inference session."""

    def __init__(
        self, model: str, tokenizer: str, positive: int, negative: int, max_tokens: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        self._positive = positive
        self._negative = negative
        self._tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer))
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(max_tokens)
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._model = onnxruntime.InferenceSession(SparkFiles.get(model), options)

    def __call__(self, texts: pd.Series) -> np.ndarray:
        # Bucket chunks by length to avoid padding, so no score depends on the rest of its batch.
        chunks_by_length = defaultdict(list)
        for row, text in enumerate(texts):
            encoding = self._tokenizer.encode(text)
            for chunk in filter(len, (encoding, *encoding.overflowing)):
                chunks_by_length[len(chunk)].append((row, chunk))

        weighted_sums = np.zeros(len(texts))
        token_counts = np.zeros(len(texts))
        for length, bucket in chunks_by_length.items():
            for start in range(0, len(bucket), INFERENCE_BATCH_SIZE):
                rows, chunks = map(
                    list, zip(*bucket[start : start + INFERENCE_BATCH_SIZE])
                )
                np.add.at(weighted_sums, rows, length * self._score(chunks))
                np.add.at(token_counts, rows, length)
        return weighted_sums / np.maximum(token_counts, 1)

    def _score(self, chunks: list) -> np.ndarray:
        input_feed = {
            spec.name: np.array(
                [getattr(chunk, _MODEL_INPUT_FIELDS[spec.name]) for chunk in chunks],
                np.int64,
            )
            for spec in self._model.get_inputs()
        }
        logits = self._model.run(None, input_feed)[0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            exp_logits[:, self._positive] - exp_logits[:, self._negative]
        ) / exp_logits.sum(axis=1)
