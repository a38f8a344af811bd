"""NumPy helpers shared by the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign integer codes to the distinct rows of non-negative columns, in sort order.

    Returns a representative row index for each code, and the code of each row.
    """
    key = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 1 << 63:
            key = factorize_rows(key)[1]
        key = key.astype(np.int64) * radix + column
    order = np.argsort(key)
    is_start = run_starts(key[order])
    codes = np.empty(len(key), np.int64)
    codes[order] = np.cumsum(is_start) - 1
    return order[is_start], codes


def equi_join_indices(
    keys: np.ndarray, values: np.ndarray, order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and value indices of all matches. ``order`` is an optional precomputed argsort of ``values``."""
    order = np.argsort(values) if order is None else order
    starts, ends = (
        np.searchsorted(values, keys, side, order) for side in ("left", "right")
    )
    return segment_ids(ends - starts), order[concat_ranges(starts, ends - starts)]


def batch_slices(lengths: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Slice segments into batches with a total length of about ``batch_size``. Oversized segments are never split."""
    boundaries = [
        *np.flatnonzero(
            run_starts(lengths_to_offsets(lengths)[:-1] // batch_size)
        ).tolist(),
        len(lengths),
    ]
    return map(slice, boundaries, boundaries[1:])


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping intervals within each group. Ends are exclusive and must be below 2^32.

    Returns the merged interval ID of each input, followed by the groups, starts and ends of the merged intervals.
    """
    group_offsets = groups.astype(np.int64) << 32
    order = np.argsort(group_offsets + starts)
    sorted_starts = (group_offsets + starts)[order]
    max_ends = np.maximum.accumulate((group_offsets + ends)[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = sorted_starts[1:] >= max_ends[:-1]
    merged_ids = np.empty(len(order), np.int64)
    merged_ids[order] = np.cumsum(is_start) - 1
    return (
        merged_ids,
        sorted_starts[is_start] >> 32,
        sorted_starts[is_start] & 0xFFFFFFFF,
        max_ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array with the given columns as its fields."""
    table = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        table[name] = column
    return table


def to_list_array(lengths: Sequence[int], values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from list lengths and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashTable:
    """An immutable map from unique 64-bit keys to non-negative integers, using vectorised linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int = -1):
        bits = len(keys).bit_length() + 2
        self._shift = 64 - bits
        self._mask = (1 << bits) - 1
        self._missing = missing
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.full(1 << bits, missing, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] == missing
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._shift).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        result = self._values[slots]
        pending = np.flatnonzero(
            (result != self._missing) & (self._keys[slots] != keys)
        )
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            result[pending] = self._values[slots]
            is_collision = (result[pending] != self._missing) & (
                self._keys[slots] != keys[pending]
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result
