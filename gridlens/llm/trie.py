"""An n-gram trie of Elias-Fano sequences (Pibiri and Venturini 2017), searched in batches from a memory-mapped file.

Each level lists the children of all nodes in the previous level, and ``pointers`` holds the offset of each node's
first child. A child is stored as its word id plus a base derived from the last value before its sibling group, which
makes the whole level one increasing sequence. Looking up a word in a context is then a successor search relative to
that context's base.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from gridlens.llm.arrays import lengths_to_offsets, run_starts

# Lookup table of the set bit positions in each byte value.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


def _select_in_words(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given rank in each 64-bit word."""
    positions = np.zeros(len(words), np.uint8)
    ranks = ranks.astype(np.uint8)
    for half_width in (32, 16, 8):
        low_popcount = np.bitwise_count(words & ((1 << half_width) - 1))
        in_upper_half = ranks >= low_popcount
        ranks -= low_popcount * in_upper_half
        shift = in_upper_half * np.uint8(half_width)
        words = words >> shift
        positions = positions + shift
    return positions + _SET_BITS[words.astype(np.uint8), ranks]


class EliasFano(NamedTuple):
    """A non-decreasing sequence, stored as packed low bits and unary-coded high bits with a rank directory."""

    header: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, count = values.astype(np.uint64), len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        indices = np.arange(count, dtype=np.uint64)

        lows = np.zeros(count * width // 64 + 2, np.uint64)
        bit_offsets = indices * width
        low_parts = values & ((1 << width) - 1)
        np.add.at(
            lows, (bit_offsets >> 6).view(np.int64), low_parts << (bit_offsets & 63)
        )
        np.add.at(
            lows,
            (bit_offsets >> 6).view(np.int64) + 1,
            low_parts >> 1 >> (63 - (bit_offsets & 63)),
        )

        unary = np.zeros(((max_value >> width) + count + 2) // 64 * 64 + 64, bool)
        unary[(values >> width) + indices] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        ones_before = lengths_to_offsets(np.bitwise_count(highs))[:-1]
        directory = np.array(
            [ones_before, 64 * np.arange(len(highs)) - ones_before],
            np.min_scalar_type(len(unary)),
        )
        return cls(
            np.array([count, width, max_value], np.int64), lows, highs, *directory
        )

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.header[1])
        word_idx = indices * width >> 6
        shifts = (indices * width & 63).view(np.uint64)
        bits = self.lows[word_idx] >> shifts | self.lows[word_idx + 1] << 1 << (
            63 - shifts
        )
        return (bits & ((1 << width) - 1)).view(np.int64)

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        directory = self.ones_before if bit else self.zeros_before
        word_idx = (
            np.searchsorted(directory, ranks.astype(directory.dtype), "right") - 1
        )
        return 64 * word_idx + _select_in_words(
            self.highs[word_idx] if bit else ~self.highs[word_idx],
            ranks - directory[word_idx],
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, 1) - indices) << self.header[1] | self._low_parts(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        _, width, max_value = self.header.tolist()
        targets = np.minimum(targets, max_value + 1)
        buckets = targets >> width
        target_lows = targets & ((1 << width) - 1)
        prev_buckets = np.maximum(buckets - 1, 0)
        left = np.where(buckets > 0, self._select(prev_buckets, 0) - prev_buckets, 0)
        ends = self._select(buckets, 0) - buckets
        right = ends.copy()
        active = np.flatnonzero(left < ends)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low_parts(mid) < target_lows[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        return left, (left < ends) & (self._low_parts(left) == target_lows)


class TrieLevel(NamedTuple):
    pointers: EliasFano
    words: EliasFano

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child for the given word, or -1 if there is none."""
        is_new_parent = run_starts(parents)
        contexts = np.cumsum(is_new_parent) - 1
        starts = self.pointers.take(parents[is_new_parent])
        ends = self.pointers.take(parents[is_new_parent] + 1)
        bases = np.zeros(len(starts), np.int64)
        bases[starts > 0] = self.words.take(starts[starts > 0] - 1) + 1
        indices, is_match = self.words.successor(bases[contexts] + words)
        return np.where(is_match & (indices < ends[contexts]), indices, -1)


class Trie(NamedTuple):
    """A trie of fixed-length n-grams, with ``values`` arrays aligned to the sorted n-grams."""

    levels: Sequence[TrieLevel]
    values: Mapping[str, np.ndarray]

    @classmethod
    def of(cls, ngrams: np.ndarray, **values: np.ndarray) -> Trie:
        """Build from a matrix whose rows are distinct, sorted n-grams of non-negative word ids."""
        levels = []
        parents = np.zeros(len(ngrams), np.int64)
        is_new_node = np.zeros(len(ngrams), bool)
        for column in ngrams.T:
            is_new_node |= run_starts(column)
            words = column[is_new_node]
            child_counts = np.bincount(parents[is_new_node], minlength=1)
            pointers = lengths_to_offsets(child_counts)
            bases = lengths_to_offsets(words[pointers[1:-1] - 1] + 1)
            levels.append(
                TrieLevel(
                    EliasFano.of(pointers),
                    EliasFano.of(words + np.repeat(bases, child_counts)),
                )
            )
            parents = np.cumsum(is_new_node) - 1
        return cls(levels, values)

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram in ``values``, or -1 if not found. Lookups are fastest on sorted input."""
        nodes = np.zeros(len(ngrams), np.int64)
        is_new_prefix = np.zeros(len(ngrams), bool)
        for level, column in zip(self.levels, ngrams.T, strict=True):
            # Adjacent n-grams with the same prefix share one lookup.
            is_new_prefix |= run_starts(column)
            prefix_nodes = nodes[is_new_prefix]
            words = column[is_new_prefix]
            is_match = prefix_nodes >= 0
            prefix_nodes[is_match] = level.children(
                prefix_nodes[is_match], words[is_match]
            )
            nodes = prefix_nodes[np.cumsum(is_new_prefix) - 1]
        return nodes

    def write(self, uri: str) -> None:
        """Write the trie to an Arrow file atomically, so task retries are safe."""
        arrays = {f"values.{name}": array for name, array in self.values.items()}
        for depth, level in enumerate(self.levels):
            for field, sequence in level._asdict().items():
                arrays |= {
                    f"{depth}.{field}.{name}": array
                    for name, array in sequence._asdict().items()
                }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        file_system, path = _resolve_filesystem(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Memory-map a trie file, or read it into memory if the storage is not locally mounted."""
        file_system, path = _resolve_filesystem(uri)
        batch = pa.ipc.open_file(file_system.open_input_file(path)).get_batch(0)

        def read_arrays(prefix: str) -> dict[str, np.ndarray]:
            names = (name for name in batch.schema.names if name.startswith(prefix))
            return {
                name.removeprefix(prefix): batch[name].values.to_numpy()
                for name in names
            }

        levels = []
        while read_arrays(f"{len(levels)}."):
            levels.append(
                TrieLevel(
                    *(
                        EliasFano(**read_arrays(f"{len(levels)}.{field}."))
                        for field in TrieLevel._fields
                    )
                )
            )
        return cls(levels, read_arrays("values."))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system
    ), path
