"""A BM25 inverted index that finds every entry above a threshold using block-max WAND (Ding and Suel 2011).

An entry's score is normalised by the score of a query containing all its terms, so it ranges from 0 to 1 and one
threshold works for entries of any length. Blocks are entry ranges shared by all terms. Their maxima can therefore be
summed for a whole batch of queries at once, and cursors visit only the blocks that survive pruning (Dimopoulos,
Nepomnyachiy and Suel 2013).
"""

from __future__ import annotations

import numpy as np

from gridlens.llm.arrays import (
    HashTable,
    factorize_rows,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    concat_ranges,
    run_starts,
)

# Standard BM25 constants for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

BLOCK_ENTRIES = 4

# Upper bounds and scores are summed in different orders; this tolerance stops rounding errors from dropping a hit.
_SCORE_TOLERANCE = 1e-9
_CELLS_PER_BATCH = 1 << 17
_LOW_32_MASK = 0xFFFFFFFF


class Bm25Index:
    """Inverted index built from a flat array of word hashes and the word count of each entry."""

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, block_entries: int = BLOCK_ENTRIES
    ):
        self._size = len(lengths)
        self._block_entries = block_entries
        self._blocks = self._size // block_entries + 1
        unique_indices, terms = factorize_rows(words)
        self._vocabulary = HashTable(
            words[unique_indices], np.arange(len(unique_indices))
        )

        # Store all posting lists in one sorted array so that a single search advances many cursors.
        postings, term_freqs = np.unique(
            terms << 32 | segment_ids(lengths), return_counts=True
        )
        terms = postings >> 32
        entries = postings & _LOW_32_MASK
        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((self._size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = lengths[entries] * self._size / max(len(words), 1)
        weights = (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * relative_lengths))
        )
        self._weights = weights / np.bincount(entries, weights)[entries]
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self._term_maxima = np.maximum.reduceat(
            self._weights, np.flatnonzero(run_starts(terms))
        )

        cells = terms << 32 | entries // block_entries
        is_first = run_starts(cells)
        self._cell_of_posting = np.cumsum(is_first) - 1
        self._cell_blocks = cells[is_first] & _LOW_32_MASK
        self._cell_maxima = np.maximum.reduceat(self._weights, np.flatnonzero(is_first))
        self._cell_offsets = lengths_to_offsets(np.bincount(terms[is_first]))

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word, or -1 if it is out of vocabulary."""
        return self._vocabulary.get(words).astype(np.int64)

    def best_score(
        self, terms: np.ndarray, queries: np.ndarray, start: int, end: int
    ) -> float:
        """Return the best score of any query's distinct terms on entries in ``[start, end)``, with no threshold."""
        starts, ends = (
            np.searchsorted(self._postings, terms << 32 | entry)
            for entry in (start, end)
        )
        postings = concat_ranges(starts, ends - starts)
        _, pair_ids = factorize_rows(
            np.repeat(queries, ends - starts), self._postings[postings] & _LOW_32_MASK
        )
        return float(np.bincount(pair_ids, self._weights[postings]).max(initial=0))

    def _live_blocks(
        self, terms: np.ndarray, lengths: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the sorted, bit-packed (query, block) pairs whose summed block maxima reach ``min_score``."""
        offsets = lengths_to_offsets(lengths)
        cell_counts = np.diff(self._cell_offsets)[terms]
        cells_per_query = np.diff(lengths_to_offsets(cell_counts)[offsets])
        live_blocks = []
        for batch in batch_slices(cells_per_query + self._blocks, _CELLS_PER_BATCH):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            num_queries = batch.stop - batch.start
            cells = concat_ranges(
                self._cell_offsets[terms[term_slice]], cell_counts[term_slice]
            )
            slots = (
                np.repeat(np.arange(num_queries) * self._blocks, cells_per_query[batch])
                + self._cell_blocks[cells]
            )
            bounds = np.bincount(slots, self._cell_maxima[cells])
            queries, blocks = divmod(np.flatnonzero(bounds >= min_score), self._blocks)
            live_blocks.append((batch.start + queries) << 32 | blocks)
        return np.concatenate([*live_blocks, [np.iinfo(np.int64).max]])

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that reaches the threshold. Each query is a segment of distinct terms.

        All queries run block-max WAND in lockstep. No further hits are possible before a query's target entry.
        """
        min_score = threshold - _SCORE_TOLERANCE
        block_size = self._block_entries
        num_queries = len(lengths)
        live_blocks = self._live_blocks(terms, lengths, min_score)
        query_ids = np.arange(num_queries)
        queries, targets, hits = (
            segment_ids(lengths),
            np.zeros(num_queries, np.int64),
            [],
        )
        while len(terms):
            next_live = live_blocks[
                np.searchsorted(live_blocks, query_ids << 32 | targets // block_size)
            ]
            targets = np.where(
                next_live >> 32 == query_ids,
                np.maximum(targets, (next_live & _LOW_32_MASK) * block_size),
                self._size,
            )
            queries, terms = (
                column[targets[queries] < self._size] for column in (queries, terms)
            )
            cursors = np.searchsorted(self._postings, terms << 32 | targets[queries])
            active = np.flatnonzero(self._postings[cursors] >> 32 == terms)
            active = active[
                np.argsort(
                    queries[active] << 32
                    | self._postings[cursors[active]] & _LOW_32_MASK
                )
            ]
            queries, terms, cursors = queries[active], terms[active], cursors[active]
            entries = self._postings[cursors] & _LOW_32_MASK
            maxima = self._term_maxima[terms]

            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            bounds = np.cumsum(maxima)
            bounds -= np.maximum.accumulate((bounds - maxima) * run_starts(queries))
            pivots = np.full(num_queries, self._size)
            np.minimum.at(
                pivots, queries[bounds >= min_score], entries[bounds >= min_score]
            )
            at_pivot = entries == pivots[queries]
            is_ahead = entries > pivots[queries]
            is_behind = (
                np.bincount(queries[~at_pivot & ~is_ahead], minlength=num_queries) > 0
            )

            # Once no cursor is behind the pivot, the block maxima determine whether to score it or skip ahead.
            block_maxima = self._cell_maxima[self._cell_of_posting[cursors[at_pivot]]]
            is_candidate = ~is_behind & (
                np.bincount(queries[at_pivot], block_maxima, num_queries) >= min_score
            )
            should_score = at_pivot & is_candidate[queries]
            scores = np.bincount(
                queries[should_score], self._weights[cursors[should_score]], num_queries
            )
            hits += zip(
                *(
                    column[is_candidate & (scores >= min_score)].tolist()
                    for column in (query_ids, pivots, scores)
                )
            )
            skip_targets = (pivots // block_size + 1) * block_size
            np.minimum.at(skip_targets, queries[is_ahead], entries[is_ahead])
            targets = np.select(
                [is_behind, is_candidate], [pivots, pivots + 1], skip_targets
            )
        return hits
