"""Executor-side helpers for `repeated_passages`: suffix selection and per-bucket sorting.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer: the position with the
smallest hash among those that leave room for a *core* of `core_length` bytes. The anchor depends
only on the window's bytes, so equal windows have equal anchor offsets. Consecutive windows usually
share an anchor; together they form a *segment*, represented by the suffix at that anchor.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tradestream.llm.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Ragged,
    sliding_uint64,
    hash_slices,
    find_run_starts,
)


def core_length(length: int) -> int:
    """Return the core size. Longer cores prune more suffixes before sorting but add anchors."""
    return -(-3 * length // 8)


def find_anchored_segments(
    texts: Ragged, length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each segment's row index and its ``start``, ``size``, ``lead``, ``echo`` and ``core``.

    ``lead`` is the anchor's offset within the segment, and ``core`` is the hash of its core.
    Periodic text repeats the same segment once per period; only the first is returned, and
    ``echo`` is the number of bytes the repeats extend past its end.
    """
    data = texts.values
    core_size = core_length(length)
    ngrams = sliding_uint64(data) & LOW_BYTE_MASKS[min(core_size, 8)]
    minimizers = _find_minimizer_positions(ngrams, length - core_size + 1)
    run_starts = find_run_starts(minimizers)
    anchors = minimizers[run_starts].astype(np.int64)
    rows = np.searchsorted(texts.offsets, anchors, "right") - 1
    starts = np.maximum(run_starts, texts.offsets[rows])
    ends = np.minimum(
        np.append(run_starts, len(minimizers))[1:] - 1 + length, texts.offsets[rows + 1]
    )
    fits_window = ends - starts >= length
    anchors = anchors[fits_window]
    rows = rows[fits_window]
    starts = starts[fits_window]
    ends = ends[fits_window]

    match_keys = np.stack(
        [rows, anchors - starts, ends - starts, ngrams[anchors].view(np.int64)]
    )
    first_indices = np.flatnonzero(~_equals_previous(data, starts, ends, match_keys))
    last_indices = np.append(first_indices, len(starts))[1:] - 1
    return rows[first_indices], {
        "start": (starts - texts.offsets[rows])[first_indices],
        "size": (ends - starts)[first_indices],
        "lead": (anchors - starts)[first_indices],
        "echo": ends[last_indices] - ends[first_indices],
        "core": hash_slices(
            data, anchors[first_indices], np.full(len(first_indices), core_size)
        ).view(np.int64),
    }


def _find_minimizer_positions(ngrams: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of ``width`` n-grams."""
    minima = (ngrams * GOLDEN_GAMMA) & ~LOW_BYTE_MASKS[4] | np.arange(
        len(ngrams), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _equals_previous(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, match_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the segments whose ``match_keys`` and bytes equal the previous segment's."""
    periods = np.zeros(len(starts), np.int64)
    periods[1:] = np.diff(starts) * (match_keys[:, 1:] == match_keys[:, :-1]).all(
        axis=0
    )
    run_bounds = np.append(find_run_starts(periods), len(starts))
    is_equal = np.zeros(len(starts), bool)
    for run in np.flatnonzero(periods[run_bounds[:-1]]):
        members = slice(run_bounds[run], run_bounds[run + 1])
        period = periods[members][0]
        low = starts[members][0]
        high = ends[members][-1]
        mismatches = low + np.flatnonzero(
            data[low:high] != data[low - period : high - period]
        )
        is_equal[members] = mismatches.searchsorted(
            starts[members]
        ) == mismatches.searchsorted(ends[members])
    return is_equal


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``tokens`` (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot token, and only rows equal to the pivot
    advance to the next token. All unsorted partitions are split at once, each identified by its
    starting rank.
    """
    num_rows, width = tokens.shape
    rank = np.zeros(num_rows, np.int64)
    depth = np.zeros(num_rows, np.int64)
    pivots = np.zeros(num_rows, tokens.dtype)
    active = np.random.default_rng(0).permutation(num_rows)
    while len(active):
        partition = rank[active]
        token = tokens[active, depth[active]]
        pivots[partition] = token
        is_less = token < pivots[partition]
        is_greater = token > pivots[partition]
        num_less = np.bincount(partition[is_less], minlength=num_rows)[partition]
        num_less_equal = np.bincount(partition[~is_greater], minlength=num_rows)[
            partition
        ]
        rank[active] = partition = partition + np.where(
            is_greater, num_less_equal, np.where(is_less, 0, num_less)
        )
        depth[active] += ~(is_less | is_greater)
        active = active[
            (np.bincount(partition)[partition] > 1) & (depth[active] < width)
        ]
    return np.argsort(rank, kind="stable")


class SuffixArray:
    """Sorted slices of ``data``, with the longest common prefix (LCP) length of adjacent slices."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        width = 8 * (sizes.max() // 8 + 1)
        rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            starts
        ]
        rows *= np.arange(width) < sizes[:, None]
        order = multikey_quicksort(rows.view(">u8"))
        rows = rows[order]
        differs = rows[1:] != rows[:-1]
        differs[:, -1] = True
        self._shared = np.append(width, differs.argmax(axis=1))
        self._ranks = np.argsort(order)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return each slice's zero-based dense rank by its first ``prefix_length`` bytes."""
        return np.cumsum(self._shared < prefix_length)[self._ranks]


class AnchorOffsetRanges:
    """Tracks the minimum and maximum anchor offset of the marked windows in each segment."""

    def __init__(self, num_segments: int):
        self.least = np.full(num_segments, np.iinfo(np.int32).max)
        self.most = np.full(num_segments, -1)

    def mark(self, segment_indices: np.ndarray, anchor_offset: int) -> None:
        self.least[segment_indices] = np.minimum(
            self.least[segment_indices], anchor_offset
        )
        self.most[segment_indices] = np.maximum(
            self.most[segment_indices], anchor_offset
        )

    def spans(
        self, anchors: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of segments with marked windows, and each marked span's start and end."""
        marked = np.flatnonzero(self.most >= 0)
        return (
            marked,
            (anchors - self.most)[marked],
            (anchors - self.least + length)[marked],
        )


def compare_bucket(
    segments: Ragged, anchor_offsets: np.ndarray, length: int
) -> tuple[AnchorOffsetRanges, AnchorOffsetRanges]:
    """Find the windows that repeat within a bucket, and those that may repeat in another bucket.

    Two windows are equal if they match forward from the anchor and backward from the end of the
    core, which is checked with two suffix arrays. A duplicate in another bucket sorts beyond this
    bucket's first or last suffix, so that boundary suffix must match too. One representative per
    group of equal windows is enough to find the duplicate.
    """
    core_size = core_length(length)
    data = segments.values
    anchors = segments.offsets[:-1] + anchor_offsets
    suffix_sizes = segments.sizes - anchor_offsets
    forward = SuffixArray(data, anchors, suffix_sizes)
    backward = SuffixArray(
        data[::-1], len(data) - anchors - core_size, anchor_offsets + core_size
    )
    repeated = AnchorOffsetRanges(len(anchor_offsets))
    at_boundary = AnchorOffsetRanges(len(anchor_offsets))
    for offset in range(length - core_size + 1):
        eligible = np.flatnonzero(
            (offset <= anchor_offsets) & (length - offset <= suffix_sizes)
        )
        ranks = forward.classes(length - offset)
        window_keys = (
            ranks[eligible] * len(anchor_offsets)
            + backward.classes(offset + core_size)[eligible]
        )
        _, first_indices, inverse, counts = np.unique(window_keys, True, True, True)
        repeated.mark(eligible[counts[inverse] > 1], offset)
        first_indices = eligible[first_indices]
        at_boundary.mark(
            first_indices[
                (ranks[first_indices] == 0) | (ranks[first_indices] == ranks.max())
            ],
            offset,
        )
    return repeated, at_boundary
