"""Byte-level byte-pair encoding (BPE) and decoding, using the ranks from a ``.tiktoken`` file.

A regex splits texts into pieces, and a batch's distinct pieces are bucketed by length into padded matrices. Each
iteration merges the leftmost lowest-ranked pair in every row, compacts the matrix, drops the finished rows, and looks
up each row's two new pairs in a hash table. The token ids match those of ``tiktoken``.

Rows are processed independently and without a shuffle, so document ids may be null or duplicated. Null text is treated
as empty and has no tokens, and invalid UTF-8 is replaced with U+FFFD. Input columns other than ``doc_id`` are dropped,
and an empty table produces no rows.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, octet_length

from gridlens.llm.arrays import (
    HashTable,
    to_list_array,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from gridlens.llm.corpus import read_corpus_table, text_or_empty
from gridlens.llm.runtime import ship_package
from gridlens.llm.texts import Texts

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used with the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum piece length per matrix. Each merge costs one iteration, so longer pieces use a heap-based merge instead.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)

_NO_RANK = np.iinfo(np.int32).max
_BATCH_BYTES = 2 << 20


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << 32 | right.astype(np.uint64)


class Tokenizer:
    """Encodes and decodes whole Arrow columns. A token's id is its rank, and every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = HashTable(_pair_keys(left, right), merged, missing=_NO_RANK)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get(_pair_keys(left, right).ravel()).reshape(left.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. Every row must end with at least one ``_NO_RANK`` pad."""
        merged = np.full(ids.shape, _NO_RANK, np.int32)
        ranks = self._pair_ranks(ids, np.roll(ids, -1, axis=1))
        source_rows = np.arange(len(ids))
        while len(source_rows):
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), positions]
            can_merge = min_ranks != _NO_RANK
            width = ids.shape[1]
            merged[source_rows[~can_merge], :width] = ids[~can_merge]
            keep_mask = can_merge[:, None] & (
                np.arange(width) != positions[:, None] + 1
            )
            source_rows = source_rows[can_merge]
            positions = positions[can_merge]
            min_ranks = min_ranks[can_merge]
            ids = ids[keep_mask].reshape(len(min_ranks), width - 1)
            ranks = ranks[keep_mask].reshape(len(min_ranks), width - 1)
            rows = np.arange(len(min_ranks))
            ids[rows, positions] = min_ranks
            ranks[rows, positions] = self._pair_ranks(
                min_ranks, ids[rows, positions + 1]
            )
            ranks[rows, positions - 1] = self._pair_ranks(
                ids[rows, positions - 1], min_ranks
            )
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges as ``_merge_rows`` to one piece of any length, in O(n log n)."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if (
                start >= 0
                and ends[start] < size
                and (pair := piece[start : ends[ends[start]]]) in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[pair], start, start + len(pair)))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if 0 < (middle := ends[start]) < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(start)
                push_pair(prev_starts[start])
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces, and each piece's offsets into them."""
        data, offsets = Texts.of(pieces)
        ids = np.full(len(data), _NO_RANK, np.int32)
        # A piece that is in the vocabulary becomes a single token, even if no merge sequence produces it.
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[offsets[:-1][piece_ids >= 0]] = piece_ids[piece_ids >= 0]
        lengths = np.where(piece_ids >= 0, 0, np.diff(offsets))
        for prev_width, width in zip((0, *MATRIX_WIDTHS), MATRIX_WIDTHS):
            rows = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            positions = concat_ranges(offsets[rows], lengths[rows])
            valid_mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(valid_mask.shape, _NO_RANK, np.int32)
            matrix[valid_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(lengths > MATRIX_WIDTHS[-1]):
            merged = self._merge_long(pieces[row].as_py())
            ids[offsets[row] : offsets[row] + len(merged)] = merged
        return ids[ids != _NO_RANK], lengths_to_offsets(ids != _NO_RANK)[offsets]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces = [self._pattern.findall(text or "") for text in texts.to_pylist()]
        dict_encoded = (
            pa.array(list(chain.from_iterable(pieces)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids, offsets = self._encode_pieces(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        counts = np.diff(offsets)[codes]
        text_offsets = lengths_to_offsets(counts)[
            lengths_to_offsets([len(text_pieces) for text_pieces in pieces])
        ]
        return to_list_array(
            np.diff(text_offsets), ids[concat_ranges(offsets[codes], counts)]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        joined = pc.binary_join(
            to_list_array(token_ids.value_lengths().fill_null(0).to_numpy(), tokens),
            b"",
        )
        return pc.if_else(token_ids.is_valid(), joined, None)


@cache
def _read_tokenizer(path: Path, pattern: str) -> Tokenizer:
    lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    return Tokenizer(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def load_tokenizer(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a rank file, by default ``RANKS_FILE`` in ``$TOKENIZER_DIR``. Only the driver needs the file."""
    return _read_tokenizer(
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE), pattern
    )


def _apply_tokenizer(
    df: DataFrame,
    tokenizer: Tokenizer,
    func: Callable[[Tokenizer, pa.Array], dict[str, pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to ``content``, batched by ``size``, and return its output columns alongside ``doc_id``."""
    ship_package(df.sparkSession)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                batch["size"].fill_null(0).to_numpy(), _BATCH_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        **func(tokenizer_bc.value, batch["content"][chunk]),
                    }
                )

    return df.mapInArrow(
        process_batches,
        f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {output_schema}",
    )


def _contents(docs: DataFrame) -> DataFrame:
    text = make_valid_utf8(text_or_empty())
    return docs.select(
        "doc_id", text.alias("content"), octet_length(text_or_empty()).alias("size")
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each document's text as ``token_ids``."""
    return _apply_tokenizer(
        _contents(docs),
        tokenizer,
        lambda tok, texts: {"token_ids": tok.encode(texts)},
        "token_ids ARRAY<INT>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the ``decoded`` bytes of each row's ``token_ids``, or null for a null list or one with an unknown id."""
    df = encoded_df.selectExpr(
        "doc_id", "CAST(token_ids AS ARRAY<INT>) AS content", "size(token_ids) AS size"
    )
    return _apply_tokenizer(
        df, tokenizer, lambda tok, ids: {"decoded": tok.decode(ids)}, "decoded BINARY"
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode each document in one pass, returning its ``token_ids`` and ``decoded`` bytes."""

    def encode_and_decode(tok: Tokenizer, texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = tok.encode(texts)
        return {"token_ids": token_ids, "decoded": tok.decode(token_ids)}

    return _apply_tokenizer(
        _contents(docs),
        tokenizer,
        encode_and_decode,
        "token_ids ARRAY<INT>, decoded BINARY",
    )


def query_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of both results."""
    return round_trip(read_corpus_table(spark, data_dir), load_tokenizer()).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
