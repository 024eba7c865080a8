"""Text quality scoring with fastText-style supervised subword embeddings (Joulin et al., 2017).

Words and their character n-grams are hashed into an embedding table. A text is represented by the
mean of its embeddings, which a softmax layer maps to label probabilities. Both layers are trained
by stochastic gradient descent on a bounded sample; scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.llm.frames import labelled_sample, checkpoint_step, with_text_columns
from tradestream.llm.texts import SPACE, Ragged, hash_whitespace_tokens
from tradestream.storage import release

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Two buckets are reserved: one for end-of-text and one for a consecutively repeated word.
_END, _REPEAT, _RESERVED = 0, 1, 2


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes words and their n-grams of ``shortest`` to ``longest`` characters to ``bits`` bits.

    Case and punctuation are preserved because they are strong quality signals. N-grams include
    word boundaries.
    """

    shortest: int = 3
    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return (1 << self.bits) + _RESERVED

    def of(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the hash buckets of each text, one feature type at a time."""
        yield Ragged(np.full(len(texts), _END), np.arange(len(texts) + 1))

        words = hash_whitespace_tokens(texts, lower_ascii=False)
        buckets = (words.values >> np.uint64(64 - self.bits)).astype(
            np.uint32
        ) + _RESERVED
        yield Ragged(buckets, words.offsets)
        repeats = np.flatnonzero(words.values[1:] == words.values[:-1]) + 1
        repeats = repeats[~np.isin(repeats, words.offsets)]
        yield Ragged(
            np.full(len(repeats), _REPEAT), np.searchsorted(repeats, words.offsets)
        )

        texts = texts.fill_null("")
        joined = "".join(f" {text} " for text in texts.to_pylist())
        code_points = np.maximum(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), SPACE
        )
        offsets = Ragged.of_sizes(
            code_points, pc.utf8_length(texts).to_numpy() + 2
        ).offsets
        hashes = (
            code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
        ) * _HASH_MULTIPLIER
        within_word = code_points > 0
        for size in range(3, self.longest + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
            within_word = within_word[: len(hashes)] & (
                code_points[size - 2 : -1] != SPACE
            )
            if size >= self.shortest:
                starts = np.flatnonzero(within_word)
                buckets = (hashes[starts] >> np.uint32(32 - self.bits)) + _RESERVED
                yield Ragged(buckets, np.searchsorted(starts, offsets))


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sampling limits and hyperparameters for training the quality model.

    At most ``max_rows`` labelled documents are sampled by id hash. The sample is truncated if its
    per-document distinct features, at 8 bytes each, would total more than ``max_features``. SGD
    runs for ``steps`` single-document steps while ``learning_rate`` decays linearly to 0.
    """

    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 16
    max_rows: int = 6000
    max_features: int = 8_000_000
    steps: int = 20_000
    learning_rate: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A binary text quality classifier.

    ``logits`` holds each bucket's embedding multiplied by the output layer, which can be
    precomputed because mean pooling is linear.
    """

    subwords: SubwordHasher
    logits: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probabilities of labels 0 and 1 for each text."""
        logit_sums = np.zeros((len(texts), 2))
        counts = np.zeros(len(texts))
        for features in self.subwords.of(texts):
            non_empty = np.flatnonzero(features.sizes)
            logits = self.logits.take(features.values, axis=0)
            logit_sums[non_empty] += np.add.reduceat(
                logits, features.offsets[non_empty]
            )
            counts += features.sizes
        return _softmax(logit_sums / counts[:, None])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model to predict from ``text`` alone whether ``label_col`` in ``labels`` is above 0.

    The inputs are joined on ``doc_id``. Null ids and labels are ignored, and an id with several
    labels uses the maximum. With no labelled documents, the model scores every text 0.5.
    """

    def featurise(texts: pa.Array):
        packed_keys = [
            features.rows() << 32 | features.values
            for features in config.subwords.of(texts)
        ]
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        rows = packed_keys >> 32
        weights = (counts / np.bincount(rows, counts)[rows]).astype(np.float32)
        buckets = packed_keys.astype(np.int32)
        sizes = np.bincount(rows)
        return (
            Ragged.of_sizes(values, sizes).to_lists() for values in (buckets, weights)
        )

    sample = labelled_sample(docs, labels, label_col, config.max_rows)
    sample = with_text_columns(
        sample, featurise, "buckets array<int>, shares array<float>"
    )
    sample, _ = checkpoint_step(
        sample.withColumn("draw", F.xxhash64("doc_id")).drop("text"), "examples"
    )

    sizes = (
        sample.select("draw", F.size("buckets").alias("size")).toArrow().sort_by("draw")
    )
    sampled_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"]) <= config.max_features
    ]
    examples = sample.filter(
        F.col("draw") <= F.lit(max(sampled_hashes.tolist(), default=None))
    ).toArrow()
    release(sample)
    if not len(examples):
        return QualityModel(
            config.subwords, np.zeros((config.subwords.buckets, 2), np.float32)
        )
    return QualityModel(config.subwords, _train_sgd(examples, config))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 given the full ``text``.

    A null text is treated as empty and scored by the end-of-text embedding alone. Rows are scored
    independently, including duplicates, and other columns pass through.
    """
    return with_text_columns(
        docs, lambda texts: [model.probabilities(texts)[:, 1]], "score double"
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(table: pa.Table, config: QualityTrainingConfig) -> np.ndarray:
    """Train the embeddings and output layer one document at a time, and return their product."""
    examples = [
        (buckets.values.to_numpy(), weights.values.to_numpy(), min(label.as_py(), 1))
        for buckets, weights, label in zip(
            table["buckets"], table["shares"], table["label"]
        )
    ]
    rng = np.random.default_rng(0)
    embeddings = np.zeros((config.subwords.buckets, config.dimensions), np.float32)
    output_layer = (
        rng.standard_normal((config.dimensions, 2), np.float32) / config.dimensions**0.5
    )
    deterministic_order = np.argsort(table["draw"].to_numpy())

    for step, example_index in enumerate(rng.choice(deterministic_order, config.steps)):
        buckets, weights, label = examples[example_index]
        active_embeddings = embeddings.take(buckets, axis=0)
        pooled = weights @ active_embeddings
        error = _softmax(pooled @ output_layer)
        error[label] -= 1
        error *= config.learning_rate * (1 - step / config.steps)
        # Normalise each layer's update by the squared norm of its input, so that long texts,
        # whose feature weights are tiny, contribute as much as short ones.
        embeddings[buckets] = active_embeddings - np.outer(
            weights / (weights @ weights), output_layer @ error
        )
        output_layer -= np.outer(pooled / (config.dimensions + pooled @ pooled), error)
    return embeddings @ output_layer
