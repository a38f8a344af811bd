"""Stores a batch of texts in one contiguous byte array, and computes 64-bit hashes of its words and shingles."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlens.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)

# Approximate amount of text a task processes at a time, which bounds the size of its temporary arrays.
TEXT_BATCH_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, rows: slice) -> Texts:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return a copy with byte ranges removed. Ranges must be sorted, and must not overlap or span texts."""
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return Texts(
            self.data[keep_mask],
            self.offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


class Words(NamedTuple):
    """The hash and byte range of every word in a batch of texts, and the word count per text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def text_batch_slices(
    column: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices that split a text column into batches of about ``batch_bytes`` bytes."""
    return batch_slices(pc.binary_length(column).fill_null(0).to_numpy(), batch_bytes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, ends - starts)
    long_idx = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_idx] - starts[long_idx] - 1) // 8
    positions = np.repeat(starts[long_idx], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_idx] += np.add.reduceat(
        hash_chunks(positions, np.repeat(ends[long_idx], extra_chunks) - positions),
        lengths_to_offsets(extra_chunks)[:-1],
    )
    return hashes


def split_words_by_mask(texts: Texts, word_mask: np.ndarray) -> Words:
    """Tokenize texts into maximal runs of bytes selected by ``word_mask``, lowercasing A-Z before hashing."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    lowercased = texts.data | (
        is_between(texts.data, "A", "Z").view(np.uint8) * np.uint8(32)
    )
    return Words(
        hash_ranges(lowercased, starts, ends),
        starts,
        ends,
        np.diff(np.searchsorted(starts, texts.offsets)),
    )


def split_words(texts: Texts) -> Words:
    """Tokenize texts on ASCII whitespace. Requires at least one text."""

    def tokenize_batch(rows: slice) -> Words:
        batch = texts.part(rows)
        base_offset = texts.offsets[rows.start]
        hashes, starts, ends, counts = split_words_by_mask(batch, ~is_space(batch.data))
        return Words(hashes, starts + base_offset, ends + base_offset, counts)

    return Words(
        *map(
            np.concatenate,
            zip(*map(tokenize_batch, batch_slices(texts.lengths, TEXT_BATCH_BYTES))),
        )
    )


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words in a sequence."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words, and the shingle count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(np.cumsum(words.counts), padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    return (
        ngram_hashes(padded, width)[
            concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
        ],
        counts,
    )
