"""Trains an n-gram language model on a whole corpus, and scores documents with it.

Tokens are the words between ASCII white space, with A to Z in lower case, and one end token per text. A word's own
probability is (count + 1) / (tokens + distinct tokens + 1), and the sum of those logarithms is a text's base score.
Each longer n-gram is smoothed towards the next shorter one with a Dirichlet prior (MacKay and Peto 1995)::

    P(word | context) = (count(context word) + prior * P(word | shorter context)) / (count(context) + prior)

Every n-gram that was seen is kept, so the model grows with the corpus and is never in one place. N-grams are dealt
by their hash over shards, which splits frequent contexts too. A shard is a file with an Elias-Fano trie that holds
each n-gram's probability and back-off weight in one byte each. Order by order, every block of documents sends its
different n-grams to their shards, whose tasks map the trie into memory and answer from it. While training, the same
messages carry the counts from which the task first builds the trie. Words are told apart by a 62-bit hash.

The messages are larger than the tries and grow with the order, so from trigrams on the shards take turns, and one
turn's messages are freed before the next. The blocks' tokens are written once, in buckets, and never shuffled again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridlens.llm.arrays import (
    GOLDEN_GAMMA,
    factorize_rows,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    records,
)
from gridlens.llm.blocks import BLOCK_BYTES, Block, Blocks
from gridlens.llm.corpus import in_fold, read_corpus_table
from gridlens.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    get_address,
    gather_replies,
    compress_array,
    receive,
    decompress_array,
)
from gridlens.llm.runtime import (
    make_folder,
    session_folder,
    materialize,
    materialize_bucketed,
)
from gridlens.llm.texts import split_words
from gridlens.llm.trie import Trie
from gridlens.sources import files
from gridlens.sources.scratch import Scratch

ORDER = 3
PRIOR = 1000.0

# Probabilities are stored as -log10 values, quantised to one byte with this step size.
QUANTISATION_STEP = 0.05

UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS serial, doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT * EXCLUDE (text), unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY serial, doc_id
"""

# One row per block: its documents, their tokens as indices into ``words``, and that vocabulary with training counts.
_TOKENIZED_SCHEMA = (
    "address INT, doc_ids ARRAY<BIGINT>, learned ARRAY<BOOLEAN>, lengths ARRAY<BIGINT>, tokens BINARY,"
    " size INT, words BINARY, word_shards BINARY"
)
_SCORES_SCHEMA = "doc_id BIGINT, learned BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"

_POSITION_DTYPE = np.dtype("u4")
_WORD_DTYPE = np.dtype([("hash", "i8"), ("count", "u4")])
_WORD_ENTRY_DTYPE = np.dtype([("id", "i8"), ("count", "i8")])
_NGRAM_ENTRY_DTYPE = np.dtype([("probability", "u1"), ("backoff", "u1")])

_END_TOKEN = 0
_UNSEEN = 255


def _quantise(log_probs: np.ndarray) -> np.ndarray:
    return np.rint(log_probs / -QUANTISATION_STEP).clip(0, _UNSEEN - 1).astype(np.uint8)


def _ngram_dtype(order: int) -> np.dtype:
    """Return the request dtype: an n-gram, its training count, lower-order probability and context back-off weight."""
    return np.dtype(
        [
            ("words", "i8", (order,)),
            ("count", "u4"),
            ("shorter", "u1"),
            ("backoff", "u1"),
        ]
    )


def _shard_query_round(shards: np.ndarray | int, order: int) -> np.ndarray | int:
    """Return which of the ``order - 1`` lookup rounds queries each shard."""
    return shards % (order - 1)


def _tokenize(shards: int, block: Block) -> pa.Table:
    words = split_words(block.texts)
    hashes = np.insert(
        (words.hashes >> 2).view(np.int64), np.cumsum(words.counts), _END_TOKEN
    )
    is_train = block.rows["learned"].to_numpy()
    unique_idx, codes = factorize_rows(hashes)
    # Give frequent words small indices, which compress well.
    by_count = np.argsort(-np.bincount(codes), kind="stable")
    counts = np.bincount(codes, np.repeat(is_train, words.counts + 1))
    vocabulary = records(_WORD_DTYPE, hashes[unique_idx], counts).take(by_count)
    return pa.table(
        {
            "address": pa.array([block.address], pa.int32()),
            "doc_ids": to_list_array(
                [len(is_train)], block.rows["doc_id"].combine_chunks()
            ),
            "learned": to_list_array([len(is_train)], is_train),
            "lengths": to_list_array([len(is_train)], words.counts + 1),
            "tokens": [
                compress_array(np.argsort(by_count).astype(_POSITION_DTYPE)[codes])
            ],
            "size": pa.array([len(vocabulary)], pa.int32()),
            "words": [compress_array(vocabulary)],
            "word_shards": [
                compress_array((vocabulary["hash"] % shards).astype(_POSITION_DTYPE))
            ],
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """A model's storage location, settings and token counts. ``folder`` is a URI accessible to every executor."""

    folder: str
    order: int
    prior: float
    shards: int
    train_tokens: int = 0
    distinct_tokens: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        settings = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return cls(**{**settings, "folder": make_folder(spark, folder)})

    def score(self, docs: DataFrame, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score documents with the trained model; see ``train_and_score``."""
        return _score_blocks(
            self, Blocks(docs, block_bytes, learned=lit(False)), learns=False
        )[1]

    def shard_file(self, order: int, shard: int) -> str:
        return f"{self.folder}/{order}-grams-{shard:06}.arrow"


class _TokenScoringState:
    """Per-token scoring state for a block, built from the shard replies up to a given n-gram order."""

    def __init__(
        self, model: LanguageModel, block: pa.Table, replies: pa.Table, order: int
    ):
        def decompress_column(name: str, size: int) -> np.ndarray:
            return decompress_array(block[name][0].as_buffer(), size, _POSITION_DTYPE)

        self._shards = model.shards
        self.lengths = block["lengths"][0].values.to_numpy()
        tokens = decompress_column("tokens", self.lengths.sum())
        words = gather_replies(
            replies,
            _WORD_ENTRY_DTYPE,
            decompress_column("word_shards", block["size"][0].as_py()),
            kind=1,
        )
        self._ids = words["id"][tokens]
        self.is_known = (words["count"] > 0)[tokens]
        # Dense ranks preserve the id order but need fewer bits, so more of them pack into one integer.
        self._ranks = factorize_rows(words["id"])[1][tokens]
        self.base = np.log10(
            (words["count"] + 1) / (model.train_tokens + model.distinct_tokens + 1)
        )[tokens]
        self.probabilities = self.base.copy()
        self.backoffs = _quantise(
            np.log10(model.prior / (words["count"] + model.prior))
        )[tokens]
        # The end token of one text doubles as the start-of-text context for the next.
        self._context_lengths = concat_ranges(1, self.lengths)
        self._is_seen = self.is_known
        for ngram_order in range(2, order + 1):
            self._extend(ngram_order, replies)

    def grams(self, order: int, round_idx: int | None = None) -> tuple[np.ndarray, ...]:
        """Find the n-grams that may have been seen in training, optionally restricted to one lookup round.

        Returns each occurrence's end position and code, then a representative position and the shard of each
        distinct n-gram.
        """
        positions = np.flatnonzero(
            self._is_seen
            & np.roll(self._is_seen, 1)
            & (self._context_lengths >= order - 1)
        )
        hashes = np.zeros(len(self._ids), np.uint64)
        for lag in reversed(range(order)):
            hashes += np.roll(self._ids, lag).view(np.uint64)
            hashes *= GOLDEN_GAMMA
        shards = (mix64(hashes[positions]) % self._shards).astype(_POSITION_DTYPE)
        if round_idx is not None:
            selected = np.flatnonzero(_shard_query_round(shards, order) == round_idx)
            positions, shards = positions[selected], shards[selected]
        unique_idx, codes = factorize_rows(
            *(self._ranks[positions - lag] for lag in reversed(range(order)))
        )
        return positions, codes, positions[unique_idx], shards[unique_idx]

    def words(self, positions: np.ndarray, order: int) -> np.ndarray:
        """Return the word ids of the n-grams ending at ``positions``."""
        return self._ids[positions[:, None] - np.arange(order)[::-1]]

    def _extend(self, order: int, replies: pa.Table) -> None:
        positions, codes, _, shards = self.grams(order)
        entries = gather_replies(replies, _NGRAM_ENTRY_DTYPE, shards, kind=order).take(
            codes
        )
        found = entries["probability"] != _UNSEEN
        self.probabilities -= (
            QUANTISATION_STEP
            * np.roll(self.backoffs, 1)
            * (self._context_lengths >= order - 1)
        )
        self.probabilities[positions[found]] = (
            -QUANTISATION_STEP * entries["probability"][found]
        )
        self.backoffs, self._is_seen = np.zeros_like(self.backoffs), np.zeros_like(
            self._is_seen
        )
        self.backoffs[positions], self._is_seen[positions] = entries["backoff"], found


@dataclass(frozen=True)
class _NgramLookupRounds:
    """Lookup requests and replies between blocks and model shards. With ``learns``, shards first build their tries."""

    model: LanguageModel
    post: MessageRouter
    learns: bool

    def ask_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, size, compressed in zip(*batch.columns):
                words = decompress_array(
                    compressed.as_buffer(), size.as_py(), _WORD_DTYPE
                )
                yield from self.post.send(
                    words, words["hash"] % self.model.shards, address.as_py()
                ).to_batches()

    def answer_words(self, messages: pa.Table) -> pa.Table:
        shard = get_address(messages)
        requests, senders = receive(messages, _WORD_DTYPE)
        unique_idx, codes = factorize_rows(requests["hash"])
        words = requests["hash"][unique_idx, None]
        if self.learns:
            counts = np.bincount(codes, requests["count"]).astype(np.int64)
            seen = counts > 0
            # Ids are globally unique without cross-shard coordination, and frequent words get small ids.
            ids = (
                np.argsort(np.argsort(-counts[seen], kind="stable")) * self.model.shards
                + shard
            )
            Trie.of(words[seen], id=ids, count=counts[seen]).write(
                self.model.shard_file(1, shard)
            )
        return self.post.send(
            self._look_up(shard, words, np.zeros(1, _WORD_ENTRY_DTYPE)).take(codes),
            senders,
            shard,
            1,
        )

    def ask_grams(
        self, order: int, round_idx: int, block: pa.Table, replies: pa.Table
    ) -> pa.Table:
        state = _TokenScoringState(self.model, block, replies, order - 1)
        positions, codes, unique_positions, shards = state.grams(order, round_idx)
        words = state.words(unique_positions, order)
        is_train = np.repeat(
            block["learned"][0].values.to_numpy(zero_copy_only=False), state.lengths
        )
        counts = np.bincount(codes, is_train[positions])
        lower_order_probs = _quantise(state.probabilities[unique_positions])
        backoffs = state.backoffs[unique_positions - 1]
        return self.post.send(
            records(_ngram_dtype(order), words, counts, lower_order_probs, backoffs),
            shards,
            get_address(block),
        )

    def answer_grams(self, order: int, round_idx: int, messages: pa.Table) -> pa.Table:
        shard = get_address(messages)
        prior = self.model.prior
        if _shard_query_round(shard, order) != round_idx:
            return messages.slice(0, 0)
        requests, senders = receive(messages, _ngram_dtype(order))
        unique_idx, codes = factorize_rows(*requests["words"].T)
        if self.learns:
            counts = np.bincount(codes, requests["count"])
            seen = requests.take(unique_idx[counts > 0])
            counts = counts[counts > 0]
            smoothed = (
                np.log10(counts / prior + 10 ** (-QUANTISATION_STEP * seen["shorter"]))
                - QUANTISATION_STEP * seen["backoff"]
            )
            values = {"probability": _quantise(smoothed)}
            if order < self.model.order:
                values["backoff"] = _quantise(np.log10(prior / (counts + prior)))
            Trie.of(seen["words"], **values).write(self.model.shard_file(order, shard))
        entries = self._look_up(
            shard,
            requests["words"][unique_idx],
            np.array([(_UNSEEN, 0)], _NGRAM_ENTRY_DTYPE),
        )
        return self.post.send(entries.take(codes), senders, shard, kind=order)

    def _look_up(
        self, shard: int, ngrams: np.ndarray, default: np.ndarray
    ) -> np.ndarray:
        trie = Trie.open(self.model.shard_file(ngrams.shape[1], shard))
        indices = trie.find(ngrams)
        entries = default.repeat(len(ngrams))
        for name, values in trie.values.items():
            entries[name][indices >= 0] = values[indices[indices >= 0]]
        return entries

    def add_up(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        state = _TokenScoringState(self.model, block, replies, self.model.order)
        starts = lengths_to_offsets(state.lengths)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "learned": block["learned"][0].values,
                "n_tokens": state.lengths,
                "n_known": np.add.reduceat(state.is_known, starts, dtype=np.int64),
                "base_score": np.add.reduceat(state.base, starts),
                "score": np.add.reduceat(state.probabilities, starts),
            }
        )


def _with_totals(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    def compute_shard_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts = Trie.open(model.shard_file(1, shard)).values["count"]
                yield pa.record_batch(
                    {"tokens": [int(counts.sum())], "words": [len(counts)]}
                )

    totals = spark.range(model.shards).mapInArrow(
        compute_shard_totals, "tokens BIGINT, words BIGINT"
    )
    n_tokens, vocab_size = totals.groupBy().sum().collect()[0]
    return replace(model, train_tokens=n_tokens, distinct_tokens=vocab_size)


def _score_blocks(
    model: LanguageModel, blocks: Blocks, learns: bool
) -> tuple[LanguageModel, DataFrame]:
    """Run the shard lookups for each n-gram order, then sum the token scores per document."""
    router = replace(blocks.post, addresses=max(blocks.count, model.shards))
    # During training, every shard must write its file even if it receives no requests.
    n_writers = model.shards if learns else 0
    with Scratch(blocks.spark) as scratch:
        rounds = _NgramLookupRounds(model, router, learns)
        with Scratch(blocks.spark) as vocab_scratch:
            tokenized = materialize(
                blocks.apply(partial(_tokenize, model.shards), _TOKENIZED_SCHEMA),
                vocab_scratch,
            )
            requests = tokenized.select("address", "size", "words").mapInArrow(
                rounds.ask_words, MESSAGE_SCHEMA
            )
            replies = materialize(
                router.answer(requests, rounds.answer_words, n_writers), scratch
            )
            tokens = materialize_bucketed(
                tokenized.drop("words"), "address", blocks.partitions, scratch
            )
        if learns:
            rounds = replace(rounds, model=_with_totals(blocks.spark, model))
        for order in range(2, model.order + 1):
            lower_order_replies = replies
            for round_idx in range(order - 1):
                requests = router.deliver(
                    lower_order_replies,
                    tokens,
                    partial(rounds.ask_grams, order, round_idx),
                )
                round_replies = router.answer(
                    requests, partial(rounds.answer_grams, order, round_idx), n_writers
                )
                replies = replies.union(materialize(round_replies, scratch))
        return rounds.model, materialize(
            router.deliver(replies, tokens, rounds.add_up, _SCORES_SCHEMA)
        )


def train_and_score(
    docs: DataFrame,
    train_filter: Column | None = None,
    *,
    order: int = ORDER,
    prior: float = PRIOR,
    folder: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``train_filter`` (all rows by default) and score every row.

    The model is saved to ``folder``, which must not exist yet. If omitted, the model is stored in the shared folder
    until the application ends. The scores have one row per input row, including null and duplicate ids: ``doc_id``,
    ``learned`` (whether the row was used for training), ``n_tokens``, ``n_known``, and the log10 probability under the
    unigram model (``base_score``) and the full model (``score``). Duplicate rows are counted once per occurrence. A
    null or empty text consists of just the end token. Other columns are ignored. With no training rows, every token
    has probability 1. Empty input returns no rows.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    spark = docs.sparkSession
    if folder and files.exists(spark, folder):
        raise FileExistsError(folder)
    blocks = Blocks(
        docs,
        block_bytes,
        learned=lit(True) if train_filter is None else train_filter.eqNullSafe(True),
    )
    uri = make_folder(spark, folder or session_folder(spark, "language-model"))
    model, scores = _score_blocks(
        LanguageModel(uri, order, prior, blocks.count), blocks, learns=True
    )
    if folder:
        files.create_text_atomically(
            spark,
            f"{folder}/model.json",
            json.dumps(asdict(model)),
            f"{folder}/model.draft",
        )
    return model, scores


def query_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    model, scores = train_and_score(read_corpus_table(spark, data_dir), ~in_fold(2, 7))
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )
