"""Find training documents that contain benchmark items.

The items are loaded into a broadcast BM25 index. Every passage of every document is a query that retrieves all items
above a threshold. Each candidate is then verified by measuring the word n-gram overlap of its question and answer
with the document. The corpus is read once and never shuffled.

Words are case-insensitive alphanumeric sequences, so matching ignores spacing, punctuation and case. Passages overlap
by half, and items are indexed in pieces of at most half a passage, so a copied piece always falls entirely within one
passage and scores 1. A short quotation may score low on every piece it overlaps, so the items' n-grams of that length
are also indexed, and retrieve their item regardless of its score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    xxhash64,
)

from gridlens.llm.arrays import (
    HashTable,
    distinct,
    factorize_rows,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from gridlens.llm.bm25 import Bm25Index
from gridlens.llm.corpus import read_corpus_table, unique_column_name, text_or_empty
from gridlens.llm.runtime import materialize, ship_package
from gridlens.llm.texts import (
    Texts,
    Words,
    is_between,
    text_batch_slices,
    ngram_hashes,
    split_words_by_mask,
)

# Approximate size of the item text per broadcast index. A larger benchmark needs one corpus pass per index.
INDEX_BYTES = 8 << 20

_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE, overlap: DOUBLE, question_overlap: DOUBLE, answer_overlap: DOUBLE>>"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage of twice ``piece_words`` must reach ``min_score`` on a piece of the item. A word of the item is *matched*
    if it is in an n-gram of ``run_words`` shared with the document; a shorter item must occur in full. The document
    contains the item if ``min_overlap`` of all its words are matched, or ``min_part_overlap`` of its question or answer.
    To exclude common phrases, the match must cover at least ``min_words`` or the whole item. Quoting ``quote_words``
    consecutive words also counts, even if no passage reaches ``min_score``.
    """

    piece_words: int = 24
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    min_part_overlap: float = 0.8
    min_words: int = 10
    quote_words: int = 13


def split_alphanumeric_words(column: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. Common non-ASCII punctuation blocks also act as delimiters."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data.copy()
    in_word = (data > 127) | is_between(data, "a", "z") | is_between(data, "0", "9")
    lead_indices = np.flatnonzero(data[:-1] >= 0xC2)
    prefixes = data[lead_indices].astype(np.int32) << 8 | data[lead_indices + 1]
    # UTF-8 prefixes of Latin-1 symbols, and of general and CJK punctuation.
    for is_delimiter, num_bytes in (
        (prefixes >> 8 == 0xC2, 2),
        (np.isin(prefixes, (0xE280, 0xE281, 0xE380)), 3),
    ):
        in_word.put(
            lead_indices[is_delimiter, None] + np.arange(num_bytes), False, mode="clip"
        )
    # Case-fold sharp s (U+00DF) to "ss", since its uppercase form is "SS".
    data[lead_indices[prefixes == 0xC39F, None] + np.arange(2)] = ord("s")
    return split_words_by_mask(Texts(data, texts.offsets), in_word)


def _quotes(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word n-gram that lies within a single text."""
    counts = np.maximum(words.counts - ngram_size + 1, 0)
    return ngram_hashes(words.hashes, ngram_size)[
        concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
    ], segment_ids(counts)


class _BenchmarkMatcher:
    """Retrieves and verifies benchmark items from a table of ``item_id``, ``question`` and ``answer``."""

    def __init__(self, items: pa.Table, thresholds: ContaminationThresholds):
        self._thresholds = thresholds
        self._ids = items["item_id"].combine_chunks()
        self._question_words = split_alphanumeric_words(items["question"]).counts
        words = split_alphanumeric_words(
            pc.binary_join_element_wise(items["question"], items["answer"], " ")
        )
        self._words = words.hashes
        self._offsets = lengths_to_offsets(words.counts)

        # Index question and answer separately if each is long enough to match alone, so either can be retrieved alone.
        part_lengths = np.column_stack(
            [self._question_words, words.counts - self._question_words]
        )
        is_combined = part_lengths.min(axis=1) < thresholds.min_words
        part_lengths[is_combined] = words.counts[is_combined, None] * [1, 0]
        piece_counts = -(-part_lengths.ravel() // thresholds.piece_words)
        part_ids = segment_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        self._item_of_piece = part_ids // 2
        self._index = Bm25Index(
            words.hashes,
            (part_lengths.ravel()[part_ids] + piece_indices) // piece_counts[part_ids],
        )

        ngrams, ngram_items = _quotes(words, thresholds.quote_words)
        unique_indices, ngram_ids = factorize_rows(ngrams)
        pair_indices, _ = factorize_rows(ngram_ids, ngram_items)
        self._quotes = HashTable(ngrams[unique_indices], np.arange(len(unique_indices)))
        self._quoted_items = ngram_items[pair_indices]
        self._quote_offsets = lengths_to_offsets(np.bincount(ngram_ids[pair_indices]))

    def _quoted(self, words: Words) -> set[tuple[int, int]]:
        """Return the (document, item) pairs that share an n-gram of ``quote_words`` words."""
        ngrams, rows = _quotes(words, self._thresholds.quote_words)
        ngram_ids = self._quotes.get(ngrams)
        rows, ngram_ids = divmod(
            distinct((rows << 32 | ngram_ids)[ngram_ids >= 0]), 1 << 32
        )
        counts = self._quote_offsets[ngram_ids + 1] - self._quote_offsets[ngram_ids]
        items = self._quoted_items[
            concat_ranges(self._quote_offsets[ngram_ids], counts)
        ]
        return set(zip(np.repeat(rows, counts).tolist(), items.tolist()))

    def _retrieve(self, words: Words) -> dict[tuple[int, int], float]:
        """Return the best score of each (document, item) candidate retrieved by a passage or quotation."""
        stride = self._thresholds.piece_words
        passage_counts = np.maximum((words.counts - 1) // stride, 1)
        terms = self._index.terms(words.hashes)
        positions = np.flatnonzero(terms >= 0)
        rows, terms = segment_ids(words.counts)[positions], terms[positions]
        stride_indices = (positions - lengths_to_offsets(words.counts)[rows]) // stride
        first_passages = lengths_to_offsets(passage_counts)[rows]
        # Passages overlap by half, so each stride ends one passage and starts the next.
        overlapping = (
            np.maximum(stride_indices - 1, 0),
            np.minimum(stride_indices, passage_counts[rows] - 1),
        )
        queries = distinct(
            np.concatenate(
                [(first_passages + passages) << 32 | terms for passages in overlapping]
            )
        )
        lengths = np.bincount(queries >> 32)
        row_of_passage = segment_ids(passage_counts)
        best_scores = {}
        for passage, piece, score in self._index.search(
            queries & 0xFFFFFFFF, lengths, self._thresholds.min_score
        ):
            pair = row_of_passage[passage], self._item_of_piece[piece]
            best_scores[pair] = max(score, best_scores.get(pair, 0))
        passage_offsets = lengths_to_offsets(passage_counts)
        for row, item in self._quoted(words) - best_scores.keys():
            doc_queries = queries[
                slice(*np.searchsorted(queries, passage_offsets[row : row + 2] << 32))
            ]
            piece_range = np.searchsorted(self._item_of_piece, [item, item + 1])
            best_scores[row, item] = self._index.best_score(
                doc_queries & 0xFFFFFFFF, doc_queries >> 32, *piece_range
            )
        return best_scores

    def _verify(self, doc_words: np.ndarray, item: int) -> tuple[float, ...] | None:
        """Return the overlap ratios of the item, its question and its answer, or None if it is not a match."""
        thresholds = self._thresholds
        item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
        ngram_size = min(thresholds.run_words, len(item_words))
        is_shared = np.isin(
            ngram_hashes(item_words, ngram_size), ngram_hashes(doc_words, ngram_size)
        )
        is_matched = np.convolve(is_shared, np.ones(ngram_size, bool))
        parts = np.split(is_matched, [self._question_words[item]])
        contains_item = is_matched.sum() >= max(
            thresholds.min_overlap * len(item_words),
            min(thresholds.min_words, len(item_words)),
        )
        contains_part = any(
            part.sum()
            >= max(thresholds.min_part_overlap * len(part), thresholds.min_words)
            for part in parts
        )
        is_quoted = np.isin(
            ngram_hashes(item_words, thresholds.quote_words),
            ngram_hashes(doc_words, thresholds.quote_words),
        )
        if not (contains_item or contains_part or is_quoted.any()):
            return None
        return tuple(part.sum() / max(len(part), 1) for part in (is_matched, *parts))

    def matches(self, texts: pa.Array) -> pa.Array:
        words = split_alphanumeric_words(texts)
        offsets = lengths_to_offsets(words.counts)
        verified = [
            (row, item, round(score, 9), *overlaps)
            for (row, item), score in sorted(self._retrieve(words).items())
            if (
                overlaps := self._verify(
                    words.hashes[offsets[row] : offsets[row + 1]], item
                )
            )
        ]
        rows, items, *metrics = np.array(verified).reshape(-1, 6).T.copy()
        metric_names = ("score", "overlap", "question_overlap", "answer_overlap")
        match_structs = to_struct_array(
            item_id=self._ids.take(items.astype(np.int64)),
            **dict(zip(metric_names, metrics)),
        )
        return to_list_array(
            np.bincount(rows.astype(np.int64), minlength=len(texts)), match_structs
        )


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an answer (its last sentence) and a question (everything before it)."""
    text = regexp_replace(text_or_empty(), r"(?<!\s)\s++\z", "")
    question = regexp_extract(text, r"(?s)\A.*(?:[.?!:]\s|\n)", 0)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _match_benchmark_items(
    items: DataFrame, thresholds: ContaminationThresholds
) -> Column:
    sorted_items = items.toArrow().sort_by(
        [(name, "ascending") for name in items.columns]
    )
    matcher_bc = items.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(sorted_items, thresholds)
    )

    @arrow_udf(_MATCHES_SCHEMA)
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matcher_bc.value.matches(texts[chunk])
                for chunk in text_batch_slices(texts)
            ]
        )

    return benchmark_matches(make_valid_utf8(text_or_empty()))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    *,
    column: str = "matches",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add or replace ``column`` with the ``items`` (``item_id``, ``question``, ``answer``) each document contains.

    A match has the ``item_id``, its best retrieval ``score``, and the ``overlap``, ``question_overlap`` and
    ``answer_overlap``. Rows are processed independently, so ids may be null or duplicated. Null text is treated as
    empty, and documents and items without words never match. Duplicate items are matched only once.
    """
    ship_package(docs.sparkSession)
    items = items.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id",
        "coalesce(question, '') AS question",
        "coalesce(answer, '') AS answer",
    ).distinct()
    total_bytes = (
        items.selectExpr(
            "sum(octet_length(question) + octet_length(answer) + 16)"
        ).collect()[0][0]
        or 0
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    docs = docs.withColumn(column, array().cast(_MATCHES_SCHEMA))
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard
        )
        # Materialize between passes so that an executor holds only one index in memory at a time.
        docs = (materialize(docs) if shard else docs).withColumn(
            column, concat(column, _match_benchmark_items(shard_items, thresholds))
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving all columns unchanged."""
    column = unique_column_name(docs, "matches")
    return (
        find_contamination(docs, items, thresholds, column=column)
        .filter(size(column) == 0)
        .drop(column)
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def query_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    return find_contamination(
        read_corpus_table(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(matches) AS BIGINT) AS n_items",
        "matches",
    )
