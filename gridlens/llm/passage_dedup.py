"""Removes near-duplicates of passages in earlier documents, using compact windows (Peng et al. 2023).

Each text is tokenized into a sequence of word shingles. Under one hash function, all passages that share their minimum
shingle have the same min-hash. They form a *compact window*, which is a node of the Cartesian tree over the hashes,
so a text has only about two windows per minimum passage length instead of quadratically many passages.

1. Every window is first paired with the earliest window in the corpus that has the same min-hash. That is one pair
   per window, however many documents share the passage.
2. An interval join finds the positions where windows of enough hash functions overlap and point at the same span of
   an earlier document.
3. That span is fetched, once per block that needs it, and the Jaccard similarity of the two is computed.
4. A passage is *overshadowed* if nearly all its min-hashes occur earlier, so the windows of its duplicates may point
   elsewhere. Unless a fetched span contains it exactly, it is matched by a 64-bit fingerprint of all its shingles.
5. A passage is *contested* if any of its min-hashes occurs earlier, which can hide it from a near-duplicate. Document
   frequencies are computed for the shingles of such passages, and spans with enough shared shingles to contain a
   duplicate form *regions*. A region with remaining text is compared with every distinct earlier region that contains
   one of its *probes*: the rarest remaining shingles of each duplicate that it could contain. A frequent line is
   therefore looked up only where a duplicate could contain nothing rarer.

Every removed passage is verified, and no exact duplicate is missed. Near-duplicate detection is probabilistic: a
passage at the threshold matches its source on 3 of 8 hashes 99.6% of the time. Step 5 has no cap on candidates, so
its runtime is quadratic in the number of distinct regions made of the same frequent lines that duplicate nothing.
Its disk and memory usage are not: query regions that look up the same text are colocated in a comparison partition
(the ``desk`` column), each candidate is streamed through a partition once, and the partitions are processed in batches
whose shuffles are smaller than the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, spark_partition_id, struct

from gridlens.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    factorize_rows,
    equi_join_indices,
    to_list_array,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    concat_ranges,
    records,
    run_starts,
    to_struct_array,
)
from gridlens.llm.blocks import BLOCK_BYTES, NULL_DOC_ID, Block, Blocks
from gridlens.llm.corpus import read_corpus_table
from gridlens.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    get_address,
    gather_replies,
    receive,
)
from gridlens.llm.runtime import materialize
from gridlens.llm.texts import Texts, shingles, split_words
from gridlens.operators.stacking import union_all
from gridlens.sources.scratch import Scratch

_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed_words BIGINT,"
    " passages ARRAY<STRUCT<start: BIGINT, end: BIGINT, source_id: BIGINT, similarity: DOUBLE>>, text STRING"
)

# Positions index a block's shingles. A window's minimum-length passages begin at ``starts`` positions from ``first``.
_WINDOW_DTYPE = np.dtype(
    [
        ("signature", "u8"),
        ("doc_id", "i8"),
        ("first", "i4"),
        ("starts", "i4"),
        ("address", "i4"),
    ]
)
_SPAN_DTYPE = np.dtype([("start", "i4"), ("size", "i4")])
# A span of the block, and the position of its candidate source among the shingles that the block requested.
_CANDIDATE_DTYPE = np.dtype(
    [
        (name, "i8")
        for name in ("start", "end", "source_id", "fetched_start", "fetched_end")
    ]
)
_PASSAGE_DTYPE = np.dtype(
    [("start", "i8"), ("end", "i8"), ("source_id", "i8"), ("similarity", "f8")]
)
_SHINGLE_DTYPE = np.dtype("u8")
# Shingles are counted by their upper 32 bits. A collision inflates a count, which only causes extra comparisons.
_DOC_FREQUENCY_DTYPE = np.dtype([("key", "u4"), ("documents", "u4")])
_FREQUENCY_LEVEL_DTYPE = np.dtype("u1")
_LOOKUP_DTYPE = np.dtype([("shingle", "u8"), ("doc_id", "i8"), ("address", "i4")])
# ``document`` is the start position of the region's document.
_REGION_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("address", "i4"),
        ("start", "i4"),
        ("document", "i4"),
        ("size", "i4"),
    ]
)
# One shingle of a region. ``probe`` is its frequency level if it is a probe, otherwise 0.
_POSITION_DTYPE = np.dtype([("shingle", "u8"), ("is_left", "?"), ("probe", "u1")])

# One row per region. ``content`` holds position records for query regions, and shingles for candidate source regions.
_REGION_SCHEMA = "doc_id BIGINT, address INT, start INT, document INT, content BINARY"
_CORPUS_ORDER = "doc_id", "address", "start"

# Kinds of state messages, which a block sends to itself for a later step.
_FINDINGS, _OVERSHADOWED, _CONTESTED, _PLACES = _KEPT = 1, 2, 3, 4
# Kinds of auxiliary messages, which are sent alongside a step's main messages.
_COUNTS, _HELD = 5, 6

_REGIONS_PER_DESK = 256
_SMALLEST_WAVE_BYTES = 1 << 20

# Keeps rounding errors in similarity bounds from dropping a passage.
_TOLERANCE = 1e-3
_SHINGLES_PER_BATCH = 1 << 14

# Permutes positions to break ties between equal hashes pseudo-randomly, keeping the trees of repetitive text shallow.
_HASH_MULTIPLIER = 0x9E3779B1


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, shortest: int
) -> np.ndarray:
    """Return the start, argmin and end of nodes spanning at least ``shortest`` positions in each text's Cartesian tree.

    The trees of all texts are built together, one level per iteration.
    """
    tiebreakers = np.arange(len(hashes), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    ranks = np.append(hashes & ~np.uint64(0xFFFFFFFF) | tiebreakers, np.uint64(0))
    nodes = [np.empty((0, 3), np.int64)]
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= shortest]):
        min_ranks = np.minimum.reduceat(ranks[: spans[-1, 1] + 1], spans.ravel())[::2]
        pivots = (
            min_ranks.astype(np.uint32) * np.uint32(pow(_HASH_MULTIPLIER, -1, 1 << 32))
        ).astype(np.int64)
        nodes.append(np.column_stack([spans[:, 0], pivots, spans[:, 1]]))
        spans = np.column_stack([spans[:, 0], pivots, pivots + 1, spans[:, 1]]).reshape(
            -1, 2
        )
    return np.concatenate(nodes).T


def _earliest_window_indices(windows: np.ndarray) -> np.ndarray:
    """For each window, return the index of the earliest window with the same signature."""
    group_indices, codes = factorize_rows(np.ascontiguousarray(windows["signature"]))
    shared = np.flatnonzero(np.bincount(codes)[codes] > 1)
    shared = shared[
        np.lexsort(
            [
                *(windows[name][shared] for name in ("first", "address", "doc_id")),
                codes[shared],
            ]
        )
    ]
    earliest = shared[run_starts(codes[shared])]
    group_indices[codes[earliest]] = earliest
    return group_indices[codes]


def _send_earliest_windows(block: Block, windows: np.ndarray) -> pa.Table:
    """Send the block's earliest window for each signature, hash-partitioned by signature."""
    windows = windows.compress(
        _earliest_window_indices(windows) == np.arange(len(windows))
    )
    return block.send(windows, windows["signature"] % block.post.addresses)


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    return records(_SPAN_DTYPE, starts, ends - starts)


def _spans_to_mask(starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[concat_ranges(starts, sizes)] = True
    return mask


def _build_state_messages(block: Block, kept: dict[int, np.ndarray]) -> list[pa.Table]:
    """Build the messages that carry a block's state to a later step, one table per message kind."""
    return [
        block.send(values, np.full(len(values), block.address), kind)
        for kind, values in kept.items()
    ]


def _filter_state_messages(parcels: pa.Table) -> pa.Table:
    return parcels.filter(pc.is_in(parcels["kind"], pa.array(_KEPT)))


def _reply_with_earliest(post: MessageRouter, parcels: pa.Table) -> pa.Table:
    """Reply with the earliest window of each signature to the blocks that sent a later one."""
    windows, senders = receive(parcels, _WINDOW_DTYPE)
    earliest = _earliest_window_indices(windows)
    is_later = earliest != np.arange(len(windows))
    replies = post.send(
        windows.take(earliest[is_later]), senders[is_later], get_address(parcels)
    )
    return pa.concat_tables([replies, _filter_state_messages(parcels)])


def _reply_with_earliest_and_frequency(
    post: MessageRouter, parcels: pa.Table
) -> pa.Table:
    """Reply with the earliest windows and each shingle's frequency level: floor(log2(document frequency))."""
    doc_frequencies, senders = receive(parcels, _DOC_FREQUENCY_DTYPE, _COUNTS)
    _, codes = factorize_rows(np.ascontiguousarray(doc_frequencies["key"]))
    levels = np.log2(np.bincount(codes, doc_frequencies["documents"])).astype(
        _FREQUENCY_LEVEL_DTYPE
    )
    replies = post.send(levels[codes], senders, get_address(parcels), _COUNTS)
    return pa.concat_tables([replies, _reply_with_earliest(post, parcels)])


def _region_rows(
    regions: np.ndarray, content: np.ndarray, **extra_columns: np.ndarray | pa.Array
) -> pa.Table:
    packed = Texts(
        np.ascontiguousarray(content).view(np.uint8),
        lengths_to_offsets(regions["size"]) * content.itemsize,
    )
    location_columns = {
        name: regions[name].copy() for name in (*_CORPUS_ORDER, "document")
    }
    return pa.table({**location_columns, "content": packed.to_arrow(), **extra_columns})


def _build_query_regions(kept: pa.Table) -> pa.Table:
    """Return a block's regions that have probes, each with its most frequent probe (``lead``) and that probe's level."""
    (regions, _), (positions, _) = receive(kept, _REGION_DTYPE, _CONTESTED), receive(
        kept, _POSITION_DTYPE, _PLACES
    )
    probes = positions.compress(positions["probe"] > 0)
    region_ids = segment_ids(regions["size"])[positions["probe"] > 0]
    is_lead = run_starts(region_ids)
    leads = probes.take(
        np.lexsort([probes["shingle"], ~probes["probe"], region_ids])[is_lead]
    )
    selected = region_ids[is_lead]
    content = positions.take(
        concat_ranges(
            lengths_to_offsets(regions["size"])[selected], regions["size"][selected]
        )
    )
    level = leads["probe"].astype(np.int32)
    lead = leads["shingle"].astype(np.int64)
    return _region_rows(regions.take(selected), content, level=level, lead=lead)


def _send_probes(post: MessageRouter, asking: pa.Table) -> pa.Table:
    """Send one lookup per distinct probe in a comparison partition, tagged with the latest document that has it."""
    partition_id = asking["desk"][0].as_py()
    content = Texts.of(asking["content"])
    positions = content.data.view(_POSITION_DTYPE)
    doc_ids = np.repeat(
        asking["doc_id"].to_numpy(), content.lengths // _POSITION_DTYPE.itemsize
    )
    probe_indices = np.flatnonzero(positions["probe"])
    probe_indices = probe_indices[np.argsort(doc_ids[probe_indices])[::-1]]
    keys, latest = np.unique(positions["shingle"][probe_indices], return_index=True)
    return post.send(
        records(_LOOKUP_DTYPE, keys, doc_ids[probe_indices[latest]], partition_id),
        keys % post.addresses,
        partition_id,
    )


def _estimate_probe_bytes(parcels: pa.Table) -> pa.Table:
    """Return an upper bound on the bytes that ``_forward_probes`` would send for each comparison partition."""
    (probes, _), indexed_shingles = receive(parcels, _LOOKUP_DTYPE), np.sort(
        receive(parcels, _LOOKUP_DTYPE, _HELD)[0]["shingle"]
    )
    match_counts = np.searchsorted(
        indexed_shingles, probes["shingle"], "right"
    ) - np.searchsorted(indexed_shingles, probes["shingle"])
    partition_ids, codes = np.unique(probes["address"], return_inverse=True)
    return pa.table(
        {
            "desk": partition_ids,
            "bytes": np.bincount(codes, match_counts).astype(np.int64)
            * _LOOKUP_DTYPE.itemsize,
        }
    )


def _forward_probes(post: MessageRouter, parcels: pa.Table) -> pa.Table:
    """Forward each probe to every block that contains its shingle in a document that may be earlier."""
    (probes, _), (postings, _) = receive(parcels, _LOOKUP_DTYPE), receive(
        parcels, _LOOKUP_DTYPE, _HELD
    )
    probe_indices, posting_indices = equi_join_indices(
        probes["shingle"], postings["shingle"]
    )
    is_eligible = postings["doc_id"][posting_indices] <= probes["doc_id"][probe_indices]
    return post.send(
        probes.take(probe_indices[is_eligible]),
        postings["address"][posting_indices[is_eligible]],
        get_address(parcels),
    )


def _candidate_source_regions(kept: pa.Table, forwarded: pa.Table) -> pa.Table:
    """Return a block's regions that match a probe and may precede its query region, with target partitions in ``desks``."""
    (regions, _), (probes, _) = receive(kept, _REGION_DTYPE, _CONTESTED), receive(
        forwarded, _LOOKUP_DTYPE
    )
    content = receive(kept, _POSITION_DTYPE, _PLACES)[0]["shingle"]
    offsets = lengths_to_offsets(regions["size"])
    keys = probes["shingle"].copy()
    region_ids = segment_ids(regions["size"])
    order = np.argsort(keys)
    pairs = [np.empty(0, np.int64)]
    for batch_start in range(0, len(content), _SHINGLES_PER_BATCH):
        shingle_indices, probe_indices = equi_join_indices(
            content[batch_start : batch_start + _SHINGLES_PER_BATCH], keys, order
        )
        selected = region_ids[batch_start + shingle_indices]
        is_eligible = regions["doc_id"][selected] <= probes["doc_id"][probe_indices]
        pairs.append(
            distinct(
                selected[is_eligible] << 32
                | probes["address"][probe_indices[is_eligible]]
            )
        )
    pairs = distinct(np.concatenate(pairs))
    selected, counts = np.unique(pairs >> 32, return_counts=True)
    content = content[concat_ranges(offsets[selected], regions["size"][selected])]
    return _region_rows(
        regions.take(selected),
        content,
        desks=to_list_array(counts, pairs.astype(np.int32)),
    )


def _resolve_source_windows(
    windows: np.ndarray, rows: np.ndarray, replies: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a block, return the corpus's earliest with its signature and whether it is in another row."""
    all_windows = np.concatenate([windows, receive(replies, _WINDOW_DTYPE)[0]])
    earliest = _earliest_window_indices(all_windows)[: len(windows)]
    return (
        all_windows.take(earliest),
        np.append(rows, -1)[np.minimum(earliest, len(rows))] != rows,
    )


def _window_coverage(windows: np.ndarray) -> np.ndarray:
    """Count the windows that contain the minimum-length passage starting at each position."""
    end_counts = np.bincount(windows["first"] + windows["starts"])
    return np.cumsum(
        np.bincount(windows["first"], minlength=len(end_counts)) - end_counts
    )


def _count_shingle_occurrences(tokens: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each shingle within its run."""
    _, codes = factorize_rows(tokens + run_ids.view(np.uint64) * GOLDEN_GAMMA)
    return np.bincount(codes)[codes]


def _widest_gap(positions: list[int]) -> tuple[int, int]:
    """Return the width of the widest gap between positions and the position after it. Ties go to the middle one."""
    gaps = np.diff(positions)
    widest = np.flatnonzero(gaps == gaps.max())
    return gaps.max(), positions[widest[len(widest) // 2] + 1]


class _MinLengthPassages:
    """Index of all passages of ``size`` shingles in a source, for vectorized comparison with another passage."""

    def __init__(self, source: list[int], size: int):
        self.places = defaultdict(list)
        self._size = size
        min_starts = []
        for position, token in enumerate(source):
            occurrences = self.places[token]
            min_starts.append(occurrences[-1] + 1 if occurrences else 0)
            occurrences.append(position)
        # Position i is the first occurrence of its shingle in the passages that start between ``_since[i]`` and i.
        self._since = np.maximum(min_starts, np.arange(len(source)) - size + 1)
        self._set_sizes = np.cumsum(
            np.bincount(self._since, minlength=len(source))
        ) - np.arange(len(source))

    def _held(
        self, positions: np.ndarray | list[int], starts: np.ndarray
    ) -> np.ndarray:
        """Count the distinct shingles at the sorted ``positions`` that fall within the passage at each start."""
        return np.searchsorted(
            np.sort(self._since[positions]), starts, "right"
        ) - np.searchsorted(positions, starts)

    def similarities(self, passage: tuple[int, ...]) -> np.ndarray:
        """Return Jaccard similarities, in source order, for pairs that contain each other's first and last shingles."""
        shingle_set = set(passage)
        first_positions = np.array(self.places[passage[0]])
        starts = concat_ranges(
            self._since[first_positions],
            first_positions + 1 - self._since[first_positions],
        )
        shared = np.sort(
            [
                position
                for token in self.places.keys() & shingle_set
                for position in self.places[token]
            ]
        )
        for offset in (0, self._size - 1):
            starts = starts[
                shared.take(np.searchsorted(shared, starts + offset), mode="clip")
                == starts + offset
            ]
        starts = starts[self._held(self.places[passage[-1]], starts) > 0]
        intersection_sizes = self._held(shared, starts)
        return intersection_sizes / (
            len(shingle_set) + self._set_sizes[starts] - intersection_sizes
        )


@dataclass(frozen=True)
class PassageSearch:
    """Passages of ``min_words`` or more are removed if ``min_agreeing`` of ``hashes`` min-hashes match an earlier
    passage, and the Jaccard similarity of their shingle sets is at least ``similarity``.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    hashes: int = 8
    min_agreeing: int = 3

    def __post_init__(self):
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.min_agreeing <= self.hashes
        ):
            raise ValueError(
                "A passage must be longer than a shingle, and min_agreeing between 1 and hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def shortest(self) -> int:
        """The minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1

    def _windows(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's windows for all hash functions, and the document row of each."""
        tokens, counts = shingles(split_words(block.texts), self.shingle_words)
        offsets = lengths_to_offsets(counts)

        def build_windows(multiplier: np.uint64) -> tuple[np.ndarray, np.ndarray]:
            hashes = tokens * multiplier
            starts, pivots, ends = compact_windows(hashes, offsets, self.shortest)
            order = np.argsort(pivots)
            starts = starts[order]
            pivots = pivots[order]
            ends = ends[order]
            first = np.maximum(starts, pivots - self.shortest + 1)
            last = np.minimum(pivots, ends - self.shortest)
            rows = np.searchsorted(offsets, pivots, "right") - 1
            return (
                records(
                    _WINDOW_DTYPE,
                    mix64(hashes[pivots]),
                    block.ids[rows],
                    first,
                    last - first + 1,
                    block.address,
                ),
                rows,
            )

        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )
        return tuple(map(np.concatenate, zip(*map(build_windows, multipliers))))

    def _fingerprints(self, tokens: np.ndarray) -> np.ndarray:
        """Fingerprint the minimum-length passage at each position with a rolling sum of its shingle hashes."""
        prefix_sums = np.cumsum(np.insert(tokens, 0, 0))
        return prefix_sums[self.shortest :] - prefix_sums[: -self.shortest]

    def _single_passages(
        self,
        block: Block,
        tokens: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one window per minimum-length passage at ``positions``, and the document row of each."""
        rows = np.searchsorted(offsets, positions, "right") - 1
        return (
            records(
                _WINDOW_DTYPE,
                self._fingerprints(tokens)[positions],
                block.ids[rows],
                positions,
                1,
                block.address,
            ),
            rows,
        )

    def announce(self, block: Block) -> pa.Table:
        return _send_earliest_windows(block, self._windows(block)[0])

    def join_intervals(self, block: Block, replies: pa.Table) -> pa.Table:
        """Find the block's candidate passages and request the source spans that they may duplicate."""
        windows, rows = self._windows(block)
        sources, is_paired = _resolve_source_windows(windows, rows, replies)
        duplicate_coverage = _window_coverage(
            windows.compress(is_paired | (sources["first"] != windows["first"]))
        )
        # When this many windows have an earlier match, too few remain for a duplicate to be matched to this passage.
        overshadowed = _mask_to_spans(
            duplicate_coverage > self.hashes - self.min_agreeing
        )
        queries = windows.compress(is_paired)
        sources = sources.compress(is_paired)
        rows = rows[is_paired]

        def get_bounds(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return side["first"], side["first"] + side["starts"] + self.shortest - 1

        # Cluster the pairs that overlap in both the source and the query document.
        source_clusters = merge_intervals(
            factorize_rows(rows, sources["address"])[1], *get_bounds(sources)
        )[0]
        clusters, _, starts, ends = merge_intervals(
            source_clusters, *get_bounds(queries)
        )
        source_starts = np.full(len(starts), NULL_DOC_ID)
        source_ends = np.zeros(len(starts), np.int64)
        np.minimum.at(source_starts, clusters, get_bounds(sources)[0])
        np.maximum.at(source_ends, clusters, get_bounds(sources)[1])

        # Windows of one hash function never share a start, so those open at a position come from different functions.
        start_keys = (clusters << 32) + queries["first"]
        open_windows = np.searchsorted(np.sort(start_keys), start_keys, "right")
        open_windows -= np.searchsorted(
            np.sort(start_keys + queries["starts"]), start_keys, "right"
        )
        matched = np.flatnonzero(open_windows >= self.min_agreeing)
        matched = matched[factorize_rows(clusters[matched])[0]]
        selected = clusters[matched]
        sources = sources.take(matched)
        source_starts = source_starts[selected]
        source_ends = source_ends[selected]

        request_ids, addresses, request_starts, request_ends = merge_intervals(
            sources["address"], source_starts, source_ends
        )
        shift = (
            lengths_to_offsets(request_ends - request_starts)[:-1] - request_starts
        )[request_ids]
        candidates = records(
            _CANDIDATE_DTYPE,
            starts[selected],
            ends[selected],
            sources["doc_id"],
            source_starts + shift,
            source_ends + shift,
        )
        requests = block.send(
            records(_SPAN_DTYPE, request_starts, request_ends - request_starts),
            addresses,
        )
        state = {
            _FINDINGS: candidates,
            _OVERSHADOWED: overshadowed,
            _CONTESTED: _mask_to_spans(duplicate_coverage > 0),
        }
        return pa.concat_tables([requests, *_build_state_messages(block, state)])

    def serve(self, block: Block, parcels: pa.Table) -> pa.Table:
        """Reply with the requested shingles and pass the block's state messages through."""
        spans, requesters = receive(parcels, _SPAN_DTYPE)
        tokens, _ = shingles(split_words(block.texts), self.shingle_words)
        content = tokens[concat_ranges(spans["start"], spans["size"])]
        return pa.concat_tables(
            [
                block.send(content, np.repeat(requesters, spans["size"])),
                _filter_state_messages(parcels),
            ]
        )

    def verify(
        self, query: list[int], source: list[int]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and similarity of each ``query`` passage that is similar enough to one in ``source``.

        Both are trimmed to the shingles they share. If they are still below the threshold, the one with the widest gap
        between shared shingles is split there, and each part is retried.
        """
        pending = [(0, len(query), 0, len(source))]
        while pending:
            start, end, source_start, source_end = pending.pop()
            shared = set(query[start:end]).intersection(source[source_start:source_end])
            query_hits = [
                position for position in range(start, end) if query[position] in shared
            ]
            source_hits = [
                position
                for position in range(source_start, source_end)
                if source[position] in shared
            ]
            if (
                not shared
                or min(query_hits[-1] - query_hits[0], source_hits[-1] - source_hits[0])
                + 1
                < self.shortest
            ):
                continue
            start, end, source_start, source_end = (
                query_hits[0],
                query_hits[-1] + 1,
                source_hits[0],
                source_hits[-1] + 1,
            )
            similarity = len(shared) / len(
                {*query[start:end], *source[source_start:source_end]}
            )
            if similarity >= self.similarity:
                yield start, end, similarity
                continue
            (gap, split), (source_gap, source_split) = _widest_gap(
                query_hits
            ), _widest_gap(source_hits)
            if gap >= source_gap:
                pending += [
                    (start, split, source_start, source_end),
                    (split, end, source_start, source_end),
                ]
            else:
                pending += [
                    (start, end, source_start, source_split),
                    (start, end, source_split, source_end),
                ]

    def confirm(self, block: Block, parcels: pa.Table) -> pa.Table:
        """Verify the block's candidates. For passages with no exact match in a fetched span, send fingerprints of the
        overshadowed ones and shingle document frequencies of the contested ones."""
        fetched, _ = receive(parcels, _SHINGLE_DTYPE)
        tokens, counts = shingles(split_words(block.texts), self.shingle_words)
        local_fingerprints = self._fingerprints(tokens)
        fetched_fingerprints = self._fingerprints(fetched)
        is_unmatched = np.ones(len(tokens), bool)

        verified = set()
        for start, end, source_id, source_start, source_end in receive(
            parcels, _CANDIDATE_DTYPE, _FINDINGS
        )[0].tolist():
            passages = self.verify(
                tokens[start:end].tolist(), fetched[source_start:source_end].tolist()
            )
            verified.update(
                (start + first, start + last, source_id, similarity)
                for first, last, similarity in passages
            )
            query_slice = slice(start, end - self.shortest + 1)
            source_slice = slice(source_start, source_end - self.shortest + 1)
            lookup = np.sort(fetched_fingerprints[source_slice])
            is_unmatched[query_slice] &= (
                lookup.take(
                    np.searchsorted(lookup, local_fingerprints[query_slice]),
                    mode="clip",
                )
                != local_fingerprints[query_slice]
            )

        state = {_FINDINGS: np.array(sorted(verified), _PASSAGE_DTYPE)}
        for kind in (_OVERSHADOWED, _CONTESTED):
            spans, _ = receive(parcels, _SPAN_DTYPE, kind)
            state[kind] = _mask_to_spans(
                is_unmatched
                & _spans_to_mask(spans["start"], spans["size"], len(tokens))
            )
        unmatched_positions = concat_ranges(
            state[_OVERSHADOWED]["start"], state[_OVERSHADOWED]["size"]
        )
        exact_windows, _ = self._single_passages(
            block, tokens, lengths_to_offsets(counts), unmatched_positions
        )

        positions, _ = self._spanned(state[_CONTESTED])
        unique_indices, codes = factorize_rows(tokens[positions])
        keys = tokens[positions[unique_indices]]
        doc_counts = np.bincount(
            distinct(codes << 32 | segment_ids(counts)[positions]) >> 32
        )
        count_messages = block.send(
            records(_DOC_FREQUENCY_DTYPE, keys >> 32, doc_counts),
            keys % block.post.addresses,
            _COUNTS,
        )
        return pa.concat_tables(
            [
                _send_earliest_windows(block, exact_windows),
                count_messages,
                *_build_state_messages(block, state),
            ]
        )

    def _spanned(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions covered by minimum-length passages starting in ``spans``, and their contiguous run ids."""
        ends = spans["start"] + spans["size"] + self.shortest - 1
        _, _, starts, ends = merge_intervals(np.zeros_like(ends), spans["start"], ends)
        return concat_ranges(starts, ends - starts), segment_ids(ends - starts)

    def _passages(
        self, block: Block, tokens: np.ndarray, offsets: np.ndarray, parcels: pa.Table
    ) -> np.ndarray:
        """Return the verified passages, plus uncovered overshadowed ones with an exact match in an earlier document."""
        verified, _ = receive(parcels, _PASSAGE_DTYPE, _FINDINGS)
        overshadowed, _ = receive(parcels, _SPAN_DTYPE, _OVERSHADOWED)
        positions = concat_ranges(overshadowed["start"], overshadowed["size"])
        max_ends = np.maximum.accumulate(np.insert(verified["end"], 0, 0))
        positions = positions[
            positions + self.shortest
            > max_ends[np.searchsorted(verified["start"], positions, "right")]
        ]
        exact_windows, rows = self._single_passages(block, tokens, offsets, positions)
        sources, is_paired = _resolve_source_windows(exact_windows, rows, parcels)
        positions = positions[is_paired]
        sources = sources.compress(is_paired)

        # Merge overlapping passages that have the same offset from their sources.
        _, alignments = factorize_rows(
            sources["address"], sources["first"] - positions + len(tokens)
        )
        merged, _, starts, ends = merge_intervals(
            alignments, positions, positions + self.shortest
        )
        exact = records(
            _PASSAGE_DTYPE,
            starts,
            ends,
            sources["doc_id"][factorize_rows(merged)[0]],
            1.0,
        )
        return np.sort(np.concatenate([verified, exact]))

    def _dense(
        self,
        tokens: np.ndarray,
        is_shared: np.ndarray,
        occurrences: np.ndarray,
        run_ids: np.ndarray,
        share: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of spans where a passage's fraction of shared shingles could reach ``share``.

        Such a passage lies within one run, and starts and ends with a shared shingle. Similarity is set-based, so all
        ``occurrences`` of an unshared shingle in its run count against it once in total, and consecutive repeats of a
        shared shingle count toward it once.
        """
        gain = 1 - share
        shared = np.flatnonzero(is_shared)
        scores = np.where(is_shared, gain * run_starts(tokens), -share / occurrences)
        # The penalty between runs is large enough that no passage can cross a run boundary.
        prefix_sums = np.cumsum(scores)[shared] - run_ids[shared] * len(run_ids)
        ends = (
            shared[::-1][
                np.searchsorted(
                    np.maximum.accumulate(prefix_sums[::-1]),
                    prefix_sums - gain - _TOLERANCE,
                )
            ]
            + 1
        )
        is_long = ends - shared >= self.shortest
        _, _, starts, ends = merge_intervals(
            run_ids[shared[is_long]], shared[is_long], ends[is_long]
        )
        return starts, ends - starts

    def probe(self, block: Block, parcels: pa.Table) -> pa.Table:
        """Find the block's regions and their probes, and send inverted index postings for their shared shingles."""
        tokens, counts = shingles(split_words(block.texts), self.shingle_words)
        duplicates = self._passages(block, tokens, lengths_to_offsets(counts), parcels)
        doc_ids = np.repeat(block.ids, counts)
        positions, run_ids = self._spanned(receive(parcels, _SPAN_DTYPE, _CONTESTED)[0])
        unique_indices, codes = factorize_rows(tokens[positions])
        levels = gather_replies(
            parcels,
            _FREQUENCY_LEVEL_DTYPE,
            tokens[positions[unique_indices]] % block.post.addresses,
            _COUNTS,
        )[codes]
        occurrences = _count_shingle_occurrences(tokens[positions], run_ids)
        starts, sizes = self._dense(
            codes, levels > 0, occurrences, run_ids, self.similarity
        )
        doc_starts = np.repeat(lengths_to_offsets(counts)[:-1], counts)[
            positions[starts]
        ]
        regions = records(
            _REGION_DTYPE,
            doc_ids[positions[starts]],
            block.address,
            positions[starts],
            doc_starts,
            sizes,
        )

        # Try each level as a duplicate's rarest: its other shingles must be at least as frequent or already removed.
        in_region = concat_ranges(starts, sizes)
        run_ids = segment_ids(sizes)
        positions = positions[in_region]
        codes = codes[in_region]
        levels = levels[in_region]
        occurrences = occurrences[in_region]
        is_removed = _spans_to_mask(
            duplicates["start"], duplicates["end"] - duplicates["start"], len(tokens)
        )[positions]
        is_probe = np.zeros(len(positions), bool)
        for level in distinct(levels[(levels > 0) & ~is_removed]):
            dense_spans = self._dense(
                codes,
                levels >= np.where(is_removed, 1, level),
                occurrences,
                run_ids,
                self.similarity,
            )
            is_probe |= (
                _spans_to_mask(*dense_spans, len(positions))
                & (levels == level)
                & ~is_removed
            )

        keys, earliest = np.unique(tokens[positions[levels > 0]], return_index=True)
        postings = records(
            _LOOKUP_DTYPE, keys, doc_ids[positions[levels > 0][earliest]], block.address
        )
        content = records(
            _POSITION_DTYPE, tokens[positions], ~is_removed, levels * is_probe
        )
        state_messages = _build_state_messages(
            block, {_FINDINGS: duplicates, _CONTESTED: regions, _PLACES: content}
        )
        return pa.concat_tables(
            [block.send(postings, keys % block.post.addresses, _HELD), *state_messages]
        )

    def _compare(
        self, query: list[int], source: list[int], remaining: set[int]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the ``query`` passages that duplicate one in ``source`` and cover any ``remaining`` position.

        ``verify`` may split a duplicate surrounded by shared text, so all pairs of minimum-length passages are tried too.
        """
        for start, end, similarity in self.verify(query, source):
            if not remaining.isdisjoint(range(start, end)):
                remaining = remaining.difference(range(start, end))
                yield start, end, similarity
        if not remaining:
            return
        size = self.shortest
        source_passages = _MinLengthPassages(source, self.shortest)
        unmatched = set()
        source_shingles = source_passages.places.keys()
        for start in range(
            max(min(remaining) - size + 1, 0),
            min(max(remaining), len(query) - size) + 1,
        ):
            end = start + size
            if (
                query[start] not in source_shingles
                or query[end - 1] not in source_shingles
                or remaining.isdisjoint(range(start, end))
            ):
                continue
            if (passage := tuple(query[start:end])) in unmatched:
                continue
            passage_shingles = set(passage)
            if (
                len(source_shingles & passage_shingles) / len(passage_shingles)
                < self.similarity
            ):
                continue
            similarities = source_passages.similarities(passage)
            if len(match_scores := similarities[similarities >= self.similarity]):
                remaining = remaining.difference(range(start, end))
                yield start, end, float(match_scores[0])
            else:
                unmatched.add(passage)

    def _overlaps(
        self,
        query: np.ndarray,
        content: np.ndarray,
        occurrences: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """For each source, return a mask of the ``query`` positions that it shares densely enough for a duplicate.

        If two sets have Jaccard similarity s, at least 2s / (1 + s) of the smaller set's members are shared.
        """
        keys, codes, query_counts = np.unique(
            query, return_inverse=True, return_counts=True
        )
        key_indices = np.searchsorted(keys[:-1], content)
        region_ids = segment_ids(sizes)
        is_match = keys[key_indices] == content
        min_overlap = 2 * self.similarity / (1 + self.similarity)

        def to_query_mask(source_mask: np.ndarray) -> np.ndarray:
            has_key = np.zeros((len(sizes), len(keys)), bool)
            has_key[region_ids[source_mask], key_indices[source_mask]] = True
            return has_key[:, codes].ravel()

        is_shared = to_query_mask(is_match)
        tiled = np.tile(codes, len(sizes))
        query_spans = self._dense(
            tiled,
            is_shared,
            query_counts[tiled],
            np.repeat(np.arange(len(sizes)), len(query)),
            min_overlap,
        )
        source_spans = self._dense(
            content, is_match, occurrences, region_ids, min_overlap
        )
        is_dense = is_shared & _spans_to_mask(*query_spans, len(tiled)) | to_query_mask(
            is_match & _spans_to_mask(*source_spans, len(content))
        )
        return is_dense.reshape(len(sizes), len(query))

    def _repeated(
        self, asking: list[tuple], source_batch: pa.RecordBatch
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the block address and passage of each duplicate of a source region, marking it as removed in place."""
        packed = Texts.of(source_batch["content"])
        content = packed.data.view(_SHINGLE_DTYPE).copy()
        offsets = packed.offsets // _SHINGLE_DTYPE.itemsize
        order = np.argsort(content)
        sizes = np.diff(offsets)
        region_ids = segment_ids(sizes)
        source_keys = list(
            zip(*(source_batch[name].to_pylist() for name in _CORPUS_ORDER))
        )
        occurrences = _count_shingle_occurrences(content, region_ids)

        def find_matches(
            query: np.ndarray, is_remaining: np.ndarray, candidates: np.ndarray
        ) -> Iterator[tuple[int, int, int, float]]:
            for batch in batch_slices(
                sizes[candidates] + len(query), _SHINGLES_PER_BATCH
            ):
                selected = candidates[batch]
                positions = concat_ranges(offsets[selected], sizes[selected])
                overlaps = self._overlaps(
                    query, content[positions], occurrences[positions], sizes[selected]
                )
                for i in np.flatnonzero((overlaps & is_remaining).any(axis=1)):
                    if remaining := set(
                        np.flatnonzero(overlaps[i] & is_remaining).tolist()
                    ):
                        source = content[
                            offsets[selected[i]] : offsets[selected[i] + 1]
                        ]
                        for first, last, similarity in self._compare(
                            query.tolist(), source.tolist(), remaining
                        ):
                            is_remaining[first:last] = False
                            yield first, last, source_keys[selected[i]][0], similarity
                if not is_remaining.any():
                    return

        for doc_id, address, start, doc_start, query, is_remaining, probes in asking:
            if is_remaining.any() and (
                n_earlier := bisect_left(source_keys, (doc_id, address, doc_start))
            ):
                candidates = distinct(
                    region_ids[equi_join_indices(probes, content, order)[1]]
                )
                for first, last, *source in find_matches(
                    query, is_remaining, candidates[candidates < n_earlier]
                ):
                    yield address, (start + first, start + last, *source)

    def compare_at_desk(
        self, post: MessageRouter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer a partition's query regions, which arrive first, and compare them with sources streamed in corpus order."""
        query_regions, duplicates = [], []
        for batch in batches:
            partition_id, query_rows = batch["desk"][0].as_py(), batch.filter(
                pc.invert(batch["is_offered"])
            )
            for *region, content in zip(
                *(
                    query_rows[name].to_pylist()
                    for name in (*_CORPUS_ORDER, "document", "content")
                )
            ):
                positions = np.frombuffer(content, _POSITION_DTYPE)
                query = positions["shingle"].copy()
                query_regions.append(
                    (
                        *region,
                        query,
                        positions["is_left"].copy(),
                        distinct(query[positions["probe"] > 0]),
                    )
                )
            if len(query_rows) < len(batch):
                duplicates += self._repeated(
                    query_regions, batch.slice(len(query_rows))
                )
        if duplicates:
            addresses, passages = zip(*duplicates)
            yield from post.send(
                np.array(list(passages), _PASSAGE_DTYPE),
                np.array(addresses),
                partition_id,
                _FINDINGS,
            ).to_batches()

    def cut(self, block: Block, parcels: pa.Table) -> pa.Table:
        """Remove the block's duplicate passages."""
        words = split_words(block.texts)
        _, counts = shingles(words, self.shingle_words)
        offsets = lengths_to_offsets(counts)
        duplicates = np.sort(receive(parcels, _PASSAGE_DTYPE, _FINDINGS)[0])
        rows = np.searchsorted(offsets, duplicates["start"], "right") - 1
        starts = duplicates["start"] - offsets[rows]
        ends = duplicates["end"] - offsets[rows] + self.shingle_words - 1
        source_ids = pa.array(
            duplicates["source_id"].copy(), mask=duplicates["source_id"] == NULL_DOC_ID
        )
        passages = to_struct_array(
            start=starts,
            end=ends,
            source_id=source_ids,
            similarity=duplicates["similarity"].copy(),
        )
        _, removal_rows, removal_starts, removal_ends = merge_intervals(
            rows, starts, ends
        )
        word_offsets = lengths_to_offsets(words.counts)[removal_rows]
        deduped_texts = block.texts.without(
            words.starts[word_offsets + removal_starts],
            words.ends[word_offsets + removal_ends - 1],
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_words": words.counts,
                "n_removed_words": np.bincount(
                    removal_rows, removal_ends - removal_starts, len(counts)
                ).astype(np.int64),
                "passages": to_list_array(
                    np.bincount(rows, minlength=len(counts)), passages
                ),
                "text": deduped_texts.to_arrow().view(pa.string()),
            }
        )


def _plan_partition_batches(
    sizes_df: DataFrame, batch_bytes: int
) -> list[tuple[int, int]]:
    """Group consecutive partitions into batches of about ``batch_bytes`` and return each one's first and last id."""
    partition_ids, sizes = (
        np.array(sorted(sizes_df.groupBy("desk").sum("bytes").collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    return [
        (int(partition_ids[batch][0]), int(partition_ids[batch][-1]))
        for batch in batch_slices(sizes, batch_bytes)
    ]


def _compare_probed_regions(
    blocks: Blocks, search: PassageSearch, probed_df: DataFrame, scratch: Scratch
) -> Iterator[DataFrame]:
    """Compare query regions with their candidate sources. Yield each batch's duplicates as messages to the blocks."""
    router = blocks.post
    partition_col = col("desk")
    batch_bytes = max(blocks.total_bytes // 2, _SMALLEST_WAVE_BYTES)
    state_df = probed_df.filter(col("kind").isin(_CONTESTED, _PLACES))
    postings_df = probed_df.filter(col("kind") == _HELD)
    queries_df = materialize(
        router.start(
            state_df, _build_query_regions, f"{_REGION_SCHEMA}, level INT, lead BIGINT"
        ),
        scratch,
    )
    n_queries, query_bytes = queries_df.selectExpr(
        "count(*)", "sum(octet_length(content))"
    ).collect()[0]
    if not n_queries:
        return
    partitioned_df = queries_df.repartitionByRange(
        max(n_queries // _REGIONS_PER_DESK, query_bytes // BLOCK_BYTES) + 1,
        desc("level"),
        "lead",
        *_CORPUS_ORDER,
    )
    queries_df = materialize(
        partitioned_df.drop("level", "lead").withColumn("desk", spark_partition_id()),
        scratch,
    )
    probes_df = queries_df.groupBy("desk").applyInArrow(
        lambda regions: _send_probes(router, regions), MESSAGE_SCHEMA
    )
    probes_df = materialize(probes_df, scratch)

    sizes_df = router.answer(
        probes_df.union(postings_df),
        _estimate_probe_bytes,
        schema="desk INT, bytes BIGINT",
    )
    for sender_range in _plan_partition_batches(sizes_df, batch_bytes):
        lookups_df = probes_df.filter(col("sender").between(*sender_range)).union(
            postings_df
        )
        forwarded_df = router.answer(lookups_df, partial(_forward_probes, router))
        sources_df = router.deliver(
            forwarded_df,
            state_df,
            _candidate_source_regions,
            f"{_REGION_SCHEMA}, desks ARRAY<INT>",
        )
        # Deduplicate identical regions: the earliest is routed to every partition that needs any of them.
        earliest = F.min(struct(*_CORPUS_ORDER, "document", "desks")).alias("earliest")
        with Scratch(blocks.spark) as batch_scratch:
            sources_df = materialize(
                sources_df.groupBy("content")
                .agg(earliest)
                .select("earliest.*", "content"),
                batch_scratch,
            )
            sources_df = sources_df.withColumn("desk", explode("desks")).drop("desks")
            regions_df = queries_df.withColumn("is_offered", lit(False)).union(
                sources_df.withColumn("is_offered", lit(True))
            )
            for first, last in _plan_partition_batches(
                sources_df.selectExpr("desk", "octet_length(content) AS bytes"),
                batch_bytes,
            ):
                batch_df = regions_df.filter(
                    partition_col.between(first, last)
                ).repartitionById(last - first + 1, partition_col - first)
                sorted_df = batch_df.sortWithinPartitions("is_offered", *_CORPUS_ORDER)
                yield materialize(
                    sorted_df.mapInArrow(
                        partial(search.compare_at_desk, router), MESSAGE_SCHEMA
                    ),
                    scratch,
                )


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed_words``, ``passages`` and the deduplicated ``text`` per input row.

    A passage is a zero-based, end-exclusive range of words, with the id of the earlier document that it duplicates and
    their similarity. Passages may overlap. Duplicates within one document are kept. Null text is treated as empty, and
    null ids sort last. Rows that share an id are separate documents in a deterministic order, so exactly one of a set
    of duplicate rows keeps its text. Other columns are ignored, and empty input returns no rows.
    """
    blocks = Blocks(docs, block_bytes)
    router = blocks.post
    earliest_df = router.answer(
        blocks.apply(search.announce), partial(_reply_with_earliest, router)
    )
    # Materializing a step frees its upstream shuffles, so the window, source and region shuffles never accumulate.
    with Scratch(blocks.spark) as scratch:
        sources_df = blocks.deliver(
            materialize(blocks.deliver(earliest_df, search.join_intervals), scratch),
            search.serve,
        )
        frequencies_df = router.answer(
            blocks.deliver(sources_df, search.confirm),
            partial(_reply_with_earliest_and_frequency, router),
        )
        probed_df = materialize(blocks.deliver(frequencies_df, search.probe), scratch)
        region_match_dfs = _compare_probed_regions(blocks, search, probed_df, scratch)
        duplicates_df = materialize(
            union_all([probed_df.filter(col("kind") == _FINDINGS), *region_match_dfs])
        )
    return blocks.deliver(duplicates_df, search.cut, _RESULT_SCHEMA)


def query_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing passages of 50 or more words that nearly duplicate an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed_words",
        "CAST(size(passages) AS BIGINT) AS n_passages",
        "passages",
        "text",
    )
