"""TF-IDF passage vectors and their latent semantic space, computed with a randomised SVD."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradestream.llm.frames import sum_over_texts
from tradestream.llm.texts import (
    Ragged,
    hash_normalized_words,
    concat_ranges,
    find_run_starts,
)

_TERM_BITS = 18
# Term 0 is padding, and column 0 is shared by all out-of-vocabulary terms.
NUM_TERMS = (1 << _TERM_BITS) + 1
_CACHED_BLOCKS = 512


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int32) + 1


class Passages:
    """Texts split into blocks of ``stride`` terms. Passage ``i`` spans blocks ``i`` and ``i + 1``.

    Terms are deduplicated within a block, so a repeated word neither dominates the others nor makes
    a passage similar to every text containing it. Each text ends with an empty block.
    """

    def __init__(self, words: Ragged, stride: int):
        block_counts = -(-words.sizes // stride) + 1
        self.first_blocks = np.cumsum(block_counts) - block_counts
        self.blocks = np.zeros((block_counts.sum(), stride), np.int32)
        flat_indices = concat_ranges(self.first_blocks * stride, words.sizes)
        self.blocks.ravel()[flat_indices] = hashes_to_term_ids(words.values)
        self.blocks.sort(axis=1)
        self.blocks[:, 1:] *= self.blocks[:, 1:] != self.blocks[:, :-1]

    def inverse_lengths(self, vocabulary: "Vocabulary") -> np.ndarray:
        """Return the inverse TF-IDF norm of each passage, or 0 where no passage starts.

        The two blocks' squared norms are computed separately, which can only increase cosine
        similarity. The norm is smoothed with two terms of typical IDF; otherwise a passage of a few
        common words would be similar to every item containing them.
        """
        weights = vocabulary.idf[self.blocks]
        squared_norms = np.einsum("ij,ij->i", weights, weights)
        norms = np.sqrt(
            squared_norms[:-1] + squared_norms[1:] + 2 * vocabulary.typical_idf**2
        )
        return np.divide(
            1, norms, out=np.zeros_like(norms), where=squared_norms[:-1] > 0
        )


@dataclass(frozen=True)
class Vocabulary:
    """The ``idf`` of every term, and a mapping from in-vocabulary terms to TF-IDF ``columns``."""

    idf: np.ndarray
    columns: np.ndarray
    typical_idf: float

    @classmethod
    def of(cls, words: Ragged, idf: np.ndarray) -> "Vocabulary":
        terms = np.unique(hashes_to_term_ids(words.values))
        columns = np.zeros(NUM_TERMS, np.min_scalar_type(len(terms)))
        columns[terms] = np.arange(1, len(terms) + 1)
        return cls(idf, columns, float(np.median(idf[terms])))

    def weights(self) -> np.ndarray:
        """Return the IDF of each matrix column as a column vector."""
        return np.append(np.float32(0), self.idf[self.columns > 0])[:, None]


class TfidfMatrix:
    """A small sparse TF-IDF matrix with a unit-norm row for each non-empty row of ``words``."""

    def __init__(self, words: Ragged, vocabulary: Vocabulary):
        flat_indices, counts = np.unique(
            words.rows() * NUM_TERMS + hashes_to_term_ids(words.values),
            return_counts=True,
        )
        self.count, (self._rows, terms) = len(words), np.divmod(flat_indices, NUM_TERMS)
        self._columns = vocabulary.columns[terms]
        values = counts * vocabulary.idf[terms]
        self._values = values / np.sqrt(np.bincount(self._rows, values**2))[self._rows]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self._product(self._rows, self._columns, matrix)

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        return self._product(self._columns, self._rows, matrix)

    def _product(
        self, outer: np.ndarray, inner: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(outer, self._values * x[inner]) for x in matrix.T], axis=1
        )


def compute_idf(docs: DataFrame, stride: int) -> np.ndarray:
    """Compute the smoothed IDF of each term over the blocks of all documents."""

    def count_terms(totals: np.ndarray, texts: pa.Array) -> None:
        words = hash_normalized_words(texts)
        blocks = Passages(words, stride).blocks
        totals[0] += len(blocks) - len(words)
        totals[1:] += np.bincount(blocks.ravel(), minlength=NUM_TERMS)[1:]

    counts = sum_over_texts(docs, (NUM_TERMS,), count_terms)
    idf = np.log1p((counts[0] + 1) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def project(columns: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the term ``vectors`` of each passage, given each block's indices in ``columns``."""
    block_sums = np.zeros((len(columns), vectors.shape[1]), np.float32)
    for start in range(0, len(columns), _CACHED_BLOCKS):
        for column_ids in columns[start : start + _CACHED_BLOCKS].T:
            block_sums[start : start + _CACHED_BLOCKS] += vectors.take(
                column_ids, axis=0
            )
    return block_sums[:-1] + block_sums[1:]


def latent_basis(
    docs: DataFrame,
    queries: TfidfMatrix,
    vocabulary: Vocabulary,
    stride: int,
    rank: int,
) -> np.ndarray:
    """Return the top right singular vectors of the passages of ``docs`` stacked on ``queries``.

    For that matrix A and a Gaussian matrix G, tasks accumulate A'AG over all passages in one pass,
    and the vectors are recovered from this small sketch (Tropp, Yurtsever, Udell and Cevher, 2017).
    The corpus is scaled to the same total weight as the query passages, so that its common words
    do not dominate the basis.
    """
    weights = vocabulary.weights()
    gaussian = np.random.default_rng(0).standard_normal((len(weights), rank + 8))
    vectors = (gaussian * weights).astype(np.float32)

    def update_sketch(sketch: np.ndarray, texts: pa.Array) -> None:
        passages = Passages(hash_normalized_words(texts), stride)
        columns = vocabulary.columns[passages.blocks]
        scales = passages.inverse_lengths(vocabulary)
        projections = project(columns, vectors) * (scales**2)[:, None]
        block_projections = np.zeros((len(columns), projections.shape[1]), np.float32)
        block_projections[:-1] = projections
        block_projections[1:] += projections
        flat_indices = np.flatnonzero(columns)
        flat_indices = flat_indices[
            np.argsort(columns.ravel()[flat_indices], kind="stable")
        ]
        column_ids = columns.ravel()[flat_indices]
        block_ids = flat_indices // stride
        starts = find_run_starts(column_ids)
        sums = [
            np.add.reduceat(x.take(block_ids), starts)
            for x in block_projections.T.copy()
        ]
        sketch[column_ids[starts]] += np.stack(sums, axis=1)
        sketch[0, 0] += np.count_nonzero(scales)

    corpus_sketch = sum_over_texts(docs, gaussian.shape, update_sketch)
    sketch = corpus_sketch * weights * queries.count / max(corpus_sketch[0, 0], 1)
    sketch += queries.transposed_times(queries.times(gaussian))
    eigenvalues, eigenvectors = np.linalg.eigh(gaussian.T @ sketch)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-5
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]
