"""NumPy-backed ragged arrays for vectorized processing of batches of texts or token lists."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_lengths(values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return Ragged(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @staticmethod
    def from_lists(lists: Sequence[Sequence[int]]) -> "Ragged":
        values = np.fromiter(itertools.chain.from_iterable(lists), np.int32)
        return Ragged.from_lengths(values, np.fromiter(map(len, lists), np.int64))

    @staticmethod
    def from_arrow(array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert an Arrow binary or list array to rows of bytes or list elements. Nulls become empty rows."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if pa.types.is_list(array.type):
            return Ragged.from_lengths(
                array.flatten().to_numpy(zero_copy_only=False), arrow_lengths(array)
            )
        array = array.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return Ragged(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @staticmethod
    def from_ranges(
        values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Build one row from each (start, length) range of `values`."""
        return Ragged.from_lengths(values[concat_ranges(starts, lengths)], lengths)

    @staticmethod
    def stacked(arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, in order."""
        values, lengths = zip(
            *((array.values, array.lengths) for array in arrays), strict=True
        )
        return Ragged.from_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        return Ragged.from_ranges(
            self.values, starts, self.offsets[indices + 1] - starts
        )

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the contents of the `lookup` row at that index."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, an integer array aligned with `values`."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.offsets]
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Return the number of values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def value_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and occurrence count of each distinct (row, value) pair."""
        keys = np.sort(self.row_numbers() << 32 | self.values)
        run_starts = find_run_starts(keys)
        return keys[run_starts] >> 32, np.diff(run_starts, append=len(keys))

    def without(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Return a copy with the given ranges removed. Ranges must be sorted and must not cross row boundaries."""
        segment_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(self.values)
        )
        keep = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        n_removed = np.append(0, np.cumsum(stops - starts))
        return Ragged(
            self.values[keep],
            self.offsets
            - n_removed[np.searchsorted(stops, self.offsets, side="right")],
        )

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> list[memoryview]:
        """Return zero-copy views of the given ranges of `values`."""
        values = self.values.data
        return [
            values[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        ]

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self._narrow_offsets().to_numpy()),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._narrow_offsets(), self.values)

    def _narrow_offsets(self) -> pa.Array:
        return pa.array(self.offsets).cast(pa.int32())


def arrow_lengths(array: pa.Array) -> np.ndarray:
    """Return the length of each list or binary value, or 0 for nulls."""
    lengths = (
        pc.list_value_length(array)
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    )
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(start, start + length)` for each range."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_duplicate_positions(values: np.ndarray) -> np.ndarray:
    """Return the positions of all values that occur more than once, in no particular order."""
    order = np.argsort(values)
    counts = np.diff(find_run_starts(values[order]), append=len(values))
    return order[np.repeat(counts > 1, counts)]


def merge_windows(
    row_ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows, sorted by row ID and start. Return each span's row ID, start and stop."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (row_ids[1:] != row_ids[:-1]) | (
        starts[1:] > starts[:-1] + width
    )
    return (
        row_ids[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + width,
    )
