"""Executor-side helpers for `near_duplicates`: shingling, MinHash and exact Jaccard comparison."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tradestream.llm.texts import (
    GOLDEN_GAMMA,
    Ragged,
    distinct_in_rows,
    mix64,
    concat_ranges,
    hash_whitespace_tokens,
)

_UNSET = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles.

    If a text has fewer than ``width`` words, its words form a single shingle.
    """
    words = hash_whitespace_tokens(texts, lower_ascii=True)
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    num_words = np.repeat(words.sizes, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = mix64(
            hashes
            + words.values.take(starts + offset, mode="clip") * (offset < num_words)
        )
    return distinct_in_rows(Ragged.of_sizes(hashes, counts))


def compute_set_digests(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit digest of each set as two 64-bit halves."""

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(np.uint64(0), np.cumsum(values))[sets.offsets]).view(
            np.int64
        )

    return sum_per_set(sets.values), sum_per_set(mix64(sets.values))


def random_draws(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's position in ``[rank, num_slots)`` and value, ``rank`` plus a fraction."""
    bits = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
    positions = ((bits >> _HALF_BITS) * np.uint64(num_slots - rank) >> _HALF_BITS).view(
        np.int64
    ) + rank
    return positions, bits & np.uint64(0xFFFFFFFF) | np.uint64(rank << 32)


def super_minhash(sets: Ragged, num_slots: int) -> np.ndarray:
    """Compute SuperMinHash signatures (Ertl, 2017), one row per set.

    Each element permutes the slots and gives the slot of rank j a candidate value of j plus a
    fraction. An element is therefore rarely the minimum in two slots, so estimates have lower
    variance than with independent hashes. A set stops early once all its slots are filled, since
    later ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets), num_slots), _UNSET)
    elements, rows = sets.values, sets.rows()
    for rank in range(num_slots):
        positions, hash_values = random_draws(elements, rank, num_slots)
        slots = positions
        if rank:
            # One Fisher-Yates step. Cells store slot XOR position, so zero means unpermuted.
            slots = permutations[positions, columns] ^ positions
            permutations[positions, columns] = (
                permutations[rank, columns] ^ positions ^ rank
            )
        np.minimum.at(signatures.ravel(), rows * num_slots + slots, hash_values)

        active = np.flatnonzero((signatures.max(axis=1) == _UNSET)[rows])
        if not len(active):
            break
        elements, rows = elements[active], rows[active]
        if rank:
            columns = columns[active]
        else:
            # Large sets are complete by now, so only small ones need permutation state.
            columns = np.arange(len(active))
            permutations = np.zeros(
                (num_slots, len(active)), np.min_scalar_type(num_slots - 1)
            )
            permutations[positions[active], columns] = positions[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + slot_values)
    return keys.view(np.int64)


class UnionFind:
    """Disjoint sets over ``range(count)``, each represented by its smallest member."""

    def __init__(self, count: int):
        self.roots = np.arange(count)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((compressed := self.roots[self.roots]) != self.roots).any():
                self.roots = compressed


def group_similar(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold``.
    """
    sizes, rows = sets.sizes, sets.rows()
    columns = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    # Prune shingles unique to one set, which are in no intersection, and sets that have too
    # many of them to reach the threshold.
    while True:
        is_shared = np.bincount(columns)[columns] > 1
        rows = rows[is_shared]
        columns = columns[is_shared]
        overlap = np.bincount(rows, minlength=len(sets))
        is_candidate = overlap * threshold.denominator >= sizes * threshold.numerator
        if is_candidate[rows].all():
            break
        rows, columns = rows[is_candidate[rows]], columns[is_candidate[rows]]

    components = UnionFind(len(sets))
    candidates = np.flatnonzero(overlap)
    if len(candidates):
        columns = (np.cumsum(np.bincount(columns) > 0) - 1)[columns]
        intersections = _count_intersections(
            np.searchsorted(candidates, rows), columns, len(candidates)
        )
        for i in range(0, len(candidates), 256):
            chunk = candidates[i : i + 256]
            intersection_sizes = intersections[i : i + 256].astype(np.int64)
            union_sizes = sizes[chunk, None] + sizes[candidates] - intersection_sizes
            left, right = np.nonzero(
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            components.unite(chunk[left], candidates[right])
    return components.roots


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows, using size-bounded binary matrix products."""
    intersections = np.zeros((num_rows, num_rows), np.int32)
    num_columns = columns.max() + 1
    block_width = max(1, _MAX_MATRIX_CELLS // num_rows)
    for start in range(0, num_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        matrix = np.zeros((num_rows, min(block_width, num_columns - start)), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        np.add(intersections, matrix @ matrix.T, out=intersections, casting="unsafe")
    return intersections
