"""Flat array representation of text batches, for vectorised processing without per-word loops."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_WHITESPACE = b"\t\n\v\f\r"
_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())
_WHITESPACE_TO_SPACES = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_NON_ALNUM_TO_SPACES = bytes.maketrans(_NON_ALNUM, b" " * len(_NON_ALNUM))
_LOWER_ASCII = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, column: pa.Array) -> "Ragged":
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build from the elements of a list column. Nulls become empty rows."""
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls.of_sizes(
            pc.list_flatten(column).to_numpy(zero_copy_only=False), sizes
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``sizes[i]``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct_in_rows(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    rows = Ragged(rows.values.copy(), rows.offsets)
    for row in range(len(rows)):
        rows[row].sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    indices = np.flatnonzero(is_first[:-1])
    return Ragged(rows.values[indices], np.searchsorted(indices, rows.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty slice of ``data``."""
    windows = sliding_uint64(data)
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_slices = np.flatnonzero(sizes > 8)
    block_counts = (sizes[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, block_counts)
    offsets = 8 * concat_ranges(1, block_counts)
    blocks = (
        windows[starts[slice_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[slice_ids] - offsets, 8)]
    )
    blocks = mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_slices] += np.add.reduceat(
        blocks, np.cumsum(block_counts) - block_counts
    )
    return hashes


def hash_whitespace_tokens(column: pa.Array, lower_ascii: bool) -> Ragged:
    """Split on ASCII whitespace and hash each token, including its punctuation."""
    table = (
        _WHITESPACE_TO_SPACES.translate(_LOWER_ASCII)
        if lower_ascii
        else _WHITESPACE_TO_SPACES
    )
    texts = _pad_with_spaces(column)
    return _hash_words(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8), texts
    )


def hash_normalized_words(column: pa.Array) -> Ragged:
    """Hash each alphanumeric word, ignoring case."""
    return _hash_words(*_normalize_bytes(column))


def hash_words_and_stems(
    column: pa.Array, stem_lengths: tuple[int, ...]
) -> tuple[Ragged, Ragged]:
    """Return word hashes, as in `hash_normalized_words`, and stem hashes.

    Stems are byte prefixes, one for each of ``stem_lengths`` that does not exceed the word's length.
    """
    data, texts = _normalize_bytes(column)
    starts, sizes = _find_word_bounds(data)
    word_indices, length_indices = np.nonzero(sizes[:, None] >= stem_lengths)
    stems = _hash_runs(
        data, texts, starts[word_indices], np.take(stem_lengths, length_indices)
    )
    return _hash_runs(data, texts, starts, sizes), stems


def _normalize_bytes(column: pa.Array) -> tuple[np.ndarray, Ragged]:
    texts = _pad_with_spaces(pc.utf8_lower(column))
    data = bytearray(texts.values).translate(_NON_ALNUM_TO_SPACES)
    data = np.frombuffer(data, np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC2)
    byte_pairs = data[lead_positions].astype(np.uint16) << 8 | data[lead_positions + 1]
    # Match UTF-8 sequences on their first two bytes: sharp s (which uppercases to SS), Latin-1
    # symbols, and general and CJK punctuation.
    for mask, replacement in (
        (byte_pairs == 0xC39F, b"ss"),
        (byte_pairs < 0xC300, b"  "),
        ((byte_pairs == 0xE280) | (byte_pairs == 0xE380), b"   "),
    ):
        data[lead_positions[mask, None] + np.arange(len(replacement))] = list(
            replacement
        )
    return data, texts


def _pad_with_spaces(column: pa.Array) -> Ragged:
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    return Ragged.of_texts(pc.binary_join_element_wise(empty, column, empty, space))


def _hash_words(data: np.ndarray, texts: Ragged) -> Ragged:
    return _hash_runs(data, texts, *_find_word_bounds(data))


def _find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def _hash_runs(
    data: np.ndarray, texts: Ragged, starts: np.ndarray, sizes: np.ndarray
) -> Ragged:
    return Ragged(
        hash_slices(data, starts, sizes), np.searchsorted(starts, texts.offsets)
    )
