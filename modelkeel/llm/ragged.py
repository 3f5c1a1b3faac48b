"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing within a task."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build a ragged array from values and their row indices, which must be non-decreasing."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
        )

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def regroup(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive ``row_offsets`` into a single row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in np.flatnonzero(self.lengths > 1):
            sorted_rows[row].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_arrow(self) -> pa.Array:
        return to_list_array(self.offsets, pa.array(self.values))

    def to_binary(self) -> pa.Array:
        """Return a zero-copy Arrow binary array containing the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_sums(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(counts)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer. It is bijective, so distinct values never collide."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _INCREMENT % 2**64)
    for shift, multiplier in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_tuples(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each row across the given integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False), seed)
    return hashes


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode rows as zero-based codes, one per distinct row. Columns must contain small non-negative integers."""
    codes, upper_bound = np.int64(0), 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if upper_bound * base >= 2**63:
            codes = pd.factorize(codes)[0]
            upper_bound = len(column)
        codes = codes * base + column
        upper_bound = upper_bound * base
    return pd.factorize(codes)[0]
