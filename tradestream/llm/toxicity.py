"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text gets a single score, the weighted sum of its word and stem features. The probability that
its grade exceeds the k-th grade is ``logistic(score - thresholds[k])``, with increasing thresholds.
All grades therefore share the same weights, and the cumulative probabilities are always monotonic.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.llm.frames import labelled_sample, checkpoint_step, with_text_columns
from tradestream.llm.texts import Ragged, distinct_in_rows, hash_words_and_stems
from tradestream.storage import release

# Word roots vary in length, so generate several stems per word and let training select among them.
_STEM_BYTES = (4, 5, 6, 7, 8)
_TYPICAL_WORDS = 300
_STEM_FLAG = np.uint64(1)


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SeverityTrainingConfig:
    """Training settings. At most ``max_rows`` labelled documents are sampled by id hash.

    Features are up to ``max_terms`` terms whose documents have a toxicity rate or mean grade at
    least ``min_evidence`` standard errors above average. ``sparsity`` is the L1 penalty added to
    the summed log-loss.
    """

    max_rows: int = 40_000
    max_terms: int = 4096
    min_evidence: float = 3.0
    sparsity: float = 0.25
    steps: int = 600


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with ``weights`` per term hash and thresholds between ascending ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of exceeding each grade except the highest."""
        rows, columns, values = _extract_features(texts, self.terms)
        scores = np.bincount(rows, values * self.weights[columns], len(texts))
        return _logistic(scores[:, None] - self.thresholds)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    config: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model to the integer ``grade_col`` of ``labels``, joined on ``doc_id``; 0 is non-toxic.

    Null ids and grades are ignored, and an id with several grades uses the highest. If the sample
    has only one grade the model always predicts it, and if it is empty the model predicts 0.
    Weights are non-negative, so benign words cannot offset toxic ones.
    """
    sample = labelled_sample(docs, labels, grade_col, config.max_rows)
    sample, _ = checkpoint_step(sample, "graded")
    terms = _select_informative_terms(sample, config)

    def featurise(texts: pa.Array):
        rows, columns, values = _extract_features(texts, terms)
        sizes = np.bincount(rows, minlength=len(texts))
        return (Ragged.of_sizes(array, sizes).to_lists() for array in (columns, values))

    table = with_text_columns(
        sample, featurise, "columns array<int>, values array<float>"
    )
    table = table.drop("text").toArrow().sort_by("doc_id")
    release(sample)
    grades, levels = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            terms[:0], np.zeros(0), np.append(grades, 0)[:1], np.zeros(0)
        )
    indices = Ragged.of_lists(table["columns"])
    values = Ragged.of_lists(table["values"]).values
    features = _SparseMatrix(indices.rows(), indices.values.astype(np.intp), values)
    # A short screening fit finds the few terms with non-zero weight; the full fit uses only those.
    screening_config = replace(config, steps=config.steps // 6)
    weights, _ = _fit_cumulative_link(features, len(terms), levels, screening_config)
    is_active = weights[features.columns] > 0
    features = _SparseMatrix(*(array[is_active] for array in features))
    weights, thresholds = _fit_cumulative_link(features, len(terms), levels, config)
    return SeverityModel(terms[weights > 0], weights[weights > 0], grades, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic`` (``grade > 0``).

    Null and empty texts have no features and get the model's minimum severity. Rows are processed
    independently, including duplicates. Existing columns are preserved unless they share a name
    with an output column.
    """

    def score_batch(texts: pa.Array):
        exceedance = model.exceedance(texts)
        median = model.grades[(exceedance >= 0.5).sum(axis=1)]
        return model.grades[0] + exceedance @ np.diff(model.grades), median, median > 0

    return with_text_columns(
        docs, score_batch, "severity double, grade int, toxic boolean"
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _terms(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return word hashes and stem hashes, with the lowest bit set only for stems."""
    words, stems = hash_words_and_stems(texts, _STEM_BYTES)
    return (
        Ragged(words.values & ~_STEM_FLAG, words.offsets),
        Ragged(stems.values | _STEM_FLAG, stems.offsets),
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> _SparseMatrix:
    """Compute sublinear term frequencies of ``terms`` for each text.

    Stem features are length-normalised: benign words share stems with toxic ones, so a stem match
    is weaker evidence in a longer text.
    """

    def to_packed_coordinates(hashes: Ragged) -> np.ndarray:
        columns = pc.index_in(hashes.values, pa.array(terms)).fill_null(-1).to_numpy()
        matches = np.flatnonzero(columns >= 0)
        return (np.searchsorted(hashes.offsets, matches, "right") - 1) << 32 | columns[
            matches
        ]

    words, stems = _terms(texts)
    coords, counts = np.unique(
        np.append(to_packed_coordinates(words), to_packed_coordinates(stems)),
        return_counts=True,
    )
    rows = coords >> 32
    columns = coords.astype(np.int32)
    length_penalty = (terms[columns] & _STEM_FLAG) * words.sizes[rows] / _TYPICAL_WORDS
    return _SparseMatrix(
        rows,
        columns,
        ((1 + np.log(counts)) / np.sqrt(1 + length_penalty)).astype(np.float32),
    )


def _select_informative_terms(
    sample: DataFrame, config: SeverityTrainingConfig
) -> np.ndarray:
    def extract_distinct_terms(texts: pa.Array):
        term_groups = map(distinct_in_rows, _terms(texts))
        return [
            Ragged(terms.values.view(np.int64), terms.offsets).to_lists()
            for terms in term_groups
        ]

    metrics = F.col("label"), F.signum("label")
    global_stats = sample.agg(
        *(F.struct(F.avg(metric), F.var_pop(metric)) for metric in metrics)
    ).first()
    z_scores = [
        (
            (F.avg(metric) - mean) * F.sqrt(F.count("*") / variance)
            if variance
            else F.lit(0.0)
        )
        for metric, (mean, variance) in zip(metrics, global_stats)
    ]
    top_terms = (
        with_text_columns(
            sample, extract_distinct_terms, "words array<long>, stems array<long>"
        )
        .select("label", F.explode(F.concat("words", "stems")).alias("term"))
        .groupBy("term")
        .agg(F.greatest(*z_scores).alias("evidence"))
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "term")
        .limit(config.max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)


def _fit_cumulative_link(
    features: _SparseMatrix,
    num_features: int,
    levels: np.ndarray,
    config: SeverityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimising L1-penalised log-loss with projected Adam."""
    (rows, columns, values), num_levels = features, levels.max() + 1
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    parameters = np.append(np.zeros(num_features), np.log(cdf / (1 - cdf)))
    weights = parameters[:num_features]
    thresholds = parameters[num_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    min_gaps = 1e-3 * np.arange(num_levels - 1)

    for step in range(1, config.steps + 1):
        scores = np.bincount(rows, values * weights[columns], len(levels))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower, upper = bounds[levels], bounds[levels + 1]
        prob_below = _logistic(lower - scores)
        prob_above = _logistic(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        weight_grad = np.bincount(
            columns, values * (prob_above - prob_below)[rows], num_features
        )
        lower_grad = np.bincount(levels, prob_below + gap_term, num_levels)[1:]
        neg_upper_grad = np.bincount(levels, prob_above + gap_term, num_levels)[:-1]
        gradient = np.append(weight_grad + config.sparsity, lower_grad - neg_upper_grad)

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            0.2
            * (1 - step / (config.steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        )
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - min_gaps) + min_gaps
    return weights, thresholds
