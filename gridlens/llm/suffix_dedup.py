"""Deduplicates exact substrings of a given length, using a range-partitioned sparse suffix array.

A *window* is a substring of ``length`` bytes within one document. A byte is removed if it lies in a window that also
occurs earlier: in a document with a smaller id, or at a lower offset in the same one (Lee et al. 2022).

1. Each window selects an *anchor* (minimizer): its lowest-hash substring of a third of its length. Equal windows
   select the same anchor, so only the suffixes that start at anchors need sorting, about one in 35. The windows that
   share an anchor form a *segment*. A suffix whose anchor is unique in the corpus cannot match, and is filtered out.
2. The suffixes are range-partitioned on their leading bytes, with boundaries that Spark samples from them.
3. Each partition sorts its suffixes, and the bytes preceding them, with multikey quicksort. Two windows are equal if
   they match far enough forwards and backwards, as given by the longest common prefixes (LCP) of sorted neighbours.
4. The suffixes of one anchor may be split across partitions, and must be if the anchor is frequent. The remaining
   windows of each partition's first and last anchor are therefore compared across partition boundaries.

The result is exact: hashes only select candidates, and every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridlens.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    records,
    run_starts,
    to_struct_array,
)
from gridlens.llm.blocks import BLOCK_BYTES, Block, Blocks
from gridlens.llm.corpus import read_corpus_table
from gridlens.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    get_address,
    filter_by_kind,
    receive,
)
from gridlens.llm.texts import Texts, sliding_uint64, hash_ranges

MIN_REPEAT_BYTES = 100

# A segment, its anchor offset, its first occurrence in a block, and the offsets of its duplicates in that block.
_SUFFIXES_SCHEMA = "segment BINARY, anchor INT, doc_id BIGINT, address INT, start INT, copies ARRAY<INT>"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"

# A byte range to remove from a block, and the message kind that carries these ranges.
_SPAN_DTYPE = np.dtype([("start", "i4"), ("end", "i4")])
_DECIDED = 1

# Anchors are selected in chunks small enough for their offsets to fit in 16 bits.
_CHUNK_SIZE = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 16


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix, using three-way radix quicksort (Bentley and Sedgewick 1997).

    Each iteration splits all unsorted partitions at once into rows less than, equal to and greater than a pivot in the
    partition's current column. Only the equal rows advance to the next column, so a common prefix is read once.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        partition_ids = segment_ids(sizes)
        rows = order[positions]
        values = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        split_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(split_ids, kind="stable")]
        split_sizes = np.bincount(split_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + split_sizes.cumsum(axis=1) - split_sizes).ravel()
        sizes = split_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def _byte_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]


def _sort_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    """Encode byte strings as zero-padded uint64 rows that preserve lexicographic order."""
    width = max_length // 8 * 8 + 8
    return (
        (_byte_rows(data, starts, width) * (np.arange(width) < lengths[:, None]))
        .view(">u8")
        .astype(np.uint64)
    )


def _common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix of each sort key and the previous one."""
    key_bytes = keys.astype(">u8").view(np.uint8)
    differs = key_bytes[1:] != key_bytes[:-1]
    differs[:, -1] = True
    return np.concatenate([[0], differs.argmax(axis=1)])


def _equals_previous_row(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[False], (keys[1:] == keys[:-1]).all(axis=1)])[: len(keys)]


@dataclass(frozen=True)
class _WindowDedupTasks:
    """Executor-side steps for deduplicating windows of ``length`` bytes."""

    length: int
    post: MessageRouter

    @property
    def anchor_bytes(self) -> int:
        return max(self.length // 24, 1) * 8

    @property
    def _window(self) -> np.dtype:
        return np.dtype(
            [
                ("content", "u1", (self.length,)),
                ("doc_id", "i8"),
                ("address", "i4"),
                ("start", "i4"),
            ]
        )

    def _choose_anchors(
        self, data: np.ndarray, chunk_start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the window offsets in a chunk where the anchor changes, and each anchor's offset and fingerprint."""
        words = (
            sliding_uint64(data[chunk_start : chunk_start + _CHUNK_SIZE]) * GOLDEN_GAMMA
        )
        words ^= words >> 32
        hashes = np.zeros(len(words) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += words[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        minimizers = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        n_covered = 1
        n_candidates = self.length - self.anchor_bytes + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        changes = np.flatnonzero(run_starts(minimizers))
        anchors = (minimizers[changes] & 0xFFFF).astype(np.int64)
        return (
            chunk_start + changes,
            chunk_start + anchors,
            hashes[anchors] & ((1 << 48) - 1),
        )

    def segments(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return the start, end, anchor offset and anchor fingerprint of every segment."""
        n_windows = len(texts.data) - self.length + 1
        if n_windows <= 0:
            return *np.empty((3, 0), np.int64), np.empty(0, np.uint64)
        chunk_anchors = (
            self._choose_anchors(texts.data, start)
            for start in range(0, n_windows, _CHUNK_SIZE - self.length + 1)
        )
        changes, anchors, fingerprints = map(np.concatenate, zip(*chunk_anchors))
        bounds = distinct(
            np.concatenate(
                [changes, texts.offsets, texts.offsets - self.length + 1]
            ).clip(0, n_windows)
        )
        within_doc = (
            bounds[:-1] + self.length
            <= texts.offsets[np.searchsorted(texts.offsets, bounds[:-1], "right")]
        )
        starts = bounds[:-1][within_doc]
        ends = bounds[1:][within_doc] + self.length - 1
        anchor_indices = np.searchsorted(changes, starts, "right") - 1
        return starts, ends, anchors[anchor_indices], fingerprints[anchor_indices]

    def fingerprints(self, block: Block) -> np.ndarray:
        return self.segments(block.texts)[-1]

    def suffixes(self, block: Block, fingerprint_counts: pa.Table) -> pa.Table:
        """Return the block's segments whose anchor occurs more than once, combining identical ones into one row."""
        starts, ends, anchors, fingerprints = self.segments(block.texts)
        repeated = np.flatnonzero(
            block.corpus_counts(fingerprints, fingerprint_counts) > 1
        )

        def build_batch(indices: np.ndarray) -> pa.Table:
            sizes = ends[indices] - starts[indices]
            width = 2 * self.length
            content = _byte_rows(block.texts.data, starts[indices], width)[
                np.arange(width) < sizes[:, None]
            ]
            encoded = (
                Texts(content, lengths_to_offsets(sizes)).to_arrow().dictionary_encode()
            )
            codes = encoded.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            is_first = run_starts(codes[order])
            originals = indices[order[is_first]]
            duplicates = indices[order[~is_first]]
            columns = {
                "segment": encoded.dictionary,
                "anchor": (anchors[originals] - starts[originals]).astype(np.int32),
                "doc_id": block.ids[
                    np.searchsorted(block.texts.offsets, starts[originals], "right") - 1
                ],
                "address": np.full(len(originals), block.address, np.int32),
                "start": starts[originals].astype(np.int32),
                "copies": to_list_array(
                    np.bincount(codes) - 1, starts[duplicates].astype(np.int32)
                ),
            }
            return pa.table(columns)

        return pa.concat_tables(
            map(
                build_batch,
                np.array_split(repeated, len(repeated) // _SEGMENTS_PER_BATCH + 1),
            )
        )

    def _removals(
        self, sender: int, addresses: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        _, addresses, starts, ends = merge_intervals(addresses, starts, ends)
        return self.post.send(
            records(_SPAN_DTYPE, starts, ends), addresses, sender, _DECIDED
        )

    def sort_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit removals for one partition's duplicate windows, and the windows to compare across partitions."""
        if not (batches := list(batches)):
            return
        bucket = pa.Table.from_batches(batches).sort_by(
            [(c, "ascending") for c in ("doc_id", "address", "start")]
        )
        anchors, doc_ids, addresses, starts = (
            bucket[c].to_numpy() for c in ("anchor", "doc_id", "address", "start")
        )
        segments = Texts.of(bucket["segment"])
        sender = TaskContext.get().partitionId()
        span_starts, span_ends, (boundary_rows, boundary_starts) = (
            self._repeated_windows(segments, anchors)
        )

        duplicate_rows = np.flatnonzero(span_starts < span_ends)
        copy_starts = pc.list_flatten(bucket["copies"]).to_numpy()
        parent_rows = pc.list_parent_indices(bucket["copies"]).to_numpy()
        yield from self._removals(
            sender,
            np.concatenate([addresses[duplicate_rows], addresses[parent_rows]]),
            np.concatenate(
                [starts[duplicate_rows] + span_starts[duplicate_rows], copy_starts]
            ),
            np.concatenate(
                [
                    starts[duplicate_rows] + span_ends[duplicate_rows],
                    copy_starts + segments.lengths[parent_rows],
                ]
            ),
        ).to_batches()

        for i in range(0, len(boundary_rows), _SEGMENTS_PER_BATCH):
            rows = boundary_rows[i : i + _SEGMENTS_PER_BATCH]
            offsets = boundary_starts[i : i + _SEGMENTS_PER_BATCH]
            positions = segments.offsets[rows] + offsets
            content = _byte_rows(segments.data, positions, self.length)
            windows = records(
                self._window,
                content,
                doc_ids[rows],
                addresses[rows],
                starts[rows] + offsets,
            )
            destinations = (
                hash_ranges(segments.data, positions, positions + self.length)
                % self.post.addresses
            )
            yield from self.post.send(windows, destinations, sender).to_batches()

    def compare_across(self, messages: pa.Table) -> pa.Table:
        """Deduplicate boundary windows across partitions, keeping the earliest occurrence."""
        windows, _ = receive(messages, self._window)
        windows = windows.take(
            np.lexsort([windows["start"], windows["address"], windows["doc_id"]])
        )
        keys = np.pad(windows["content"], [(0, 0), (0, -self.length % 8)]).view(
            np.uint64
        )
        order = multikey_quicksort(
            np.column_stack([keys, np.arange(len(keys), dtype=np.uint64)])
        )
        duplicates = windows.take(order[_equals_previous_row(keys[order])])
        removals = self._removals(
            get_address(messages),
            duplicates["address"],
            duplicates["start"],
            duplicates["start"] + self.length,
        )
        return pa.concat_tables([filter_by_kind(messages, _DECIDED), removals])

    def _repeated_windows(
        self, segments: Texts, anchors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Given segments in corpus order, return the start and end of the span that duplicate windows cover in each.

        Also returns the row and start of each window that is the first occurrence in this partition, but whose anchor
        may continue in an adjacent partition.
        """
        sizes = segments.lengths
        positions = segments.offsets[:-1] + anchors
        max_lookback = self.length - self.anchor_bytes
        forward_keys = _sort_keys(
            segments.data, positions, sizes - anchors, self.length
        )
        backward_keys = _sort_keys(
            segments.data[::-1], len(segments.data) - positions, anchors, max_lookback
        )
        keys = np.column_stack(
            [
                forward_keys,
                backward_keys,
                np.array([anchors, sizes, np.arange(len(sizes))], np.uint64).T,
            ]
        )
        order = multikey_quicksort(keys)

        # A segment identical to the previous one in sort order is a full duplicate.
        is_duplicate = _equals_previous_row(keys[order, :-1])
        span_starts, span_ends = np.zeros((2, len(sizes)), np.int64)
        span_ends[order[is_duplicate]] = sizes[order[is_duplicate]]

        rows = order[~is_duplicate]
        groups = np.cumsum(
            _common_prefix_lengths(forward_keys[rows]) < self.anchor_bytes
        )
        at_boundary = (groups == 1) | (groups == groups[-1])
        is_candidate = at_boundary | (np.bincount(groups)[groups] > 1)
        rows = rows[is_candidate]
        groups = groups[is_candidate]
        at_boundary = at_boundary[is_candidate]
        backward_order = multikey_quicksort(
            np.column_stack([groups.astype(np.uint64), backward_keys[rows]])
        )
        forward_lcp = _common_prefix_lengths(forward_keys[rows])
        backward_lcp = _common_prefix_lengths(backward_keys[rows[backward_order]])

        corpus_order = np.argsort(rows)
        backward_ranks = np.argsort(backward_order)[corpus_order]
        rows = rows[corpus_order]
        at_boundary = at_boundary[corpus_order]
        prefix_lengths = anchors[rows]
        suffix_lengths = (sizes - anchors)[rows]
        boundary_windows = []
        for lookback in range(max_lookback + 1):
            # Compare the windows that start `lookback` bytes before their anchor.
            eligible = np.flatnonzero(
                (prefix_lengths >= lookback)
                & (suffix_lengths >= self.length - lookback)
            )
            content_ids = (
                np.cumsum(forward_lcp < self.length - lookback)[corpus_order[eligible]]
                << 32
            )
            content_ids += np.cumsum(backward_lcp < lookback)[backward_ranks[eligible]]
            originals = np.unique(content_ids, return_index=True)[1]
            duplicate_rows = rows[np.delete(eligible, originals)]
            boundary_rows = rows[eligible[originals][at_boundary[eligible[originals]]]]
            span_starts[duplicate_rows] = anchors[duplicate_rows] - lookback
            span_ends[duplicate_rows] = np.maximum(
                span_ends[duplicate_rows], span_starts[duplicate_rows] + self.length
            )
            boundary_windows.append([boundary_rows, anchors[boundary_rows] - lookback])
        return span_starts, span_ends, np.concatenate(boundary_windows, axis=1)


def _remove_spans(block: Block, removals: pa.Table) -> pa.Table:
    offsets = block.texts.offsets
    spans, _ = receive(removals, _SPAN_DTYPE, _DECIDED)
    rows = np.searchsorted(offsets, spans["start"], "right") - 1
    # Extend each span by one byte so that adjacent spans are merged too.
    _, rows, starts, ends = merge_intervals(rows, spans["start"], spans["end"] + 1)
    spans = to_struct_array(start=starts - offsets[rows], end=ends - 1 - offsets[rows])
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": block.texts.lengths,
            "spans": to_list_array(np.bincount(rows, minlength=len(block.ids)), spans),
            "kept": block.texts.without(starts, ends - 1).to_arrow(),
        }
    )


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate substrings of at least ``length`` bytes, keeping the first occurrence.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans``, and the ``kept`` bytes.

    Offsets are in UTF-8 bytes, so a removal may split a character. A null text is treated as empty, and a text shorter
    than ``length`` is unchanged. Null ids sort last. Rows that share an id are separate documents in a deterministic
    order, so exactly one of a set of duplicate rows keeps its text. Other columns are ignored, and empty input returns
    no rows.
    """
    if not 8 <= length <= 1024:
        raise ValueError("length must be between 8 and 1024 bytes")
    blocks = Blocks(docs, block_bytes)
    tasks = _WindowDedupTasks(length, blocks.post)
    suffixes = blocks.deliver(
        blocks.census(tasks.fingerprints), tasks.suffixes, _SUFFIXES_SCHEMA
    )
    partitioned = suffixes.repartitionByRange(
        blocks.count, expr("substring(segment, anchor + 1)"), "address"
    )
    removals = blocks.post.answer(
        partitioned.mapInArrow(tasks.sort_bucket, MESSAGE_SCHEMA), tasks.compare_across
    )
    return blocks.deliver(removals, _remove_spans, _RESULT_SCHEMA)


def query_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 100-byte substrings that occur earlier in the corpus."""
    return remove_repeats(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
