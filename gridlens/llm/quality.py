"""Scores document quality from line-level predictions.

A linear-chain conditional random field (CRF) labels each line good or bad, using features of the line and its two
neighbours. A document's score is the length-weighted mean of its lines' forward-backward marginals, i.e. the expected
fraction of the document that is good. Scores depend only on the text, and scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    regexp_count,
    xxhash64,
)

from gridlens.llm.arrays import (
    GOLDEN_GAMMA,
    factorize_rows,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from gridlens.llm.corpus import in_fold, read_corpus_table, text_or_empty
from gridlens.llm.crf import LinearChainCrf
from gridlens.llm.runtime import ship_package
from gridlens.llm.texts import (
    Texts,
    hash_ranges,
    is_between,
    is_space,
    text_batch_slices,
    ngram_hashes,
    split_words_by_mask,
)

# The model is trained on whole labelled documents, sampled until either the document or the line limit is reached.
# The features of a line take 184 bytes.
SAMPLE_DOCUMENTS = 3000
SAMPLE_TOTAL_LINES = 192_000

MIN_QUALITY_SCORE = 0.5

LINE_FEATURES = (
    "log_bytes",
    "capitals",
    "digits",
    "spaces",
    "punctuation",
    "symbols",
    "non_ascii",
    "log_word_bytes",
    "stuttered_words",
    "words_repeated_in_line",
    "phrases_repeated_in_document",
    "line_repeated_in_document",
    "starts_with_capital",
    "ends_a_sentence",
)

# Regularization for the current line's features, the previous and next lines', the first/last flags and the intercept.
# Neighbour features are penalized more heavily, so one bad line doesn't lower the scores of the surrounding paragraphs.
_PENALTIES = np.repeat([0.1, 3.0, 0.1], [len(LINE_FEATURES), 2 * len(LINE_FEATURES), 3])
_WIDTH = len(_PENALTIES)


def _is_any(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _repetition_score(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return ``1 - 1 / count`` for each hash within its group: 0 if unique, approaching 1 as it repeats."""
    _, codes = factorize_rows(hashes + group_ids.view(np.uint64) * GOLDEN_GAMMA)
    return 1 - 1 / np.bincount(codes)[codes]


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's features and size in bytes, and each text's line count (at least one)."""
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    data, text_offsets = Texts.of(terminated_texts)
    lines = Texts(data, np.concatenate([[0], np.flatnonzero(data == 10) + 1]))
    starts = lines.offsets[:-1]
    ends = lines.offsets[1:]
    sizes = lines.lengths
    line_counts = np.diff(np.searchsorted(starts, text_offsets))

    capitals = is_between(data, "A", "Z")
    digits = is_between(data, "0", "9")
    spaces = is_space(data)
    punctuation = _is_any(data, b".,;:?'\"-()")
    non_ascii = data > 127
    symbols = ~(
        is_between(data, "a", "z")
        | capitals
        | digits
        | spaces
        | punctuation
        | non_ascii
    )
    words = split_words_by_mask(lines, ~spaces)
    line_ids = segment_ids(words.counts)
    word_counts = np.maximum(words.counts, 1)
    text_ids = segment_ids(line_counts)
    word_positions = concat_ranges(0, words.counts)
    trigrams = ngram_hashes(np.concatenate([np.zeros(2, np.uint64), words.hashes]), 3)
    last_chars = np.zeros(len(sizes), np.uint8)
    last_chars[line_ids] = data[words.ends - 1]

    def mean_per_byte(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int32) / sizes

    def mean_per_word(
        values: np.ndarray, mask: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(line_ids[mask], values, len(sizes)) / word_counts

    has_trigram = word_positions > 1
    features = {
        "log_bytes": np.log(sizes) - 5,
        "capitals": mean_per_byte(capitals),
        "digits": mean_per_byte(digits),
        "spaces": mean_per_byte(spaces),
        "punctuation": mean_per_byte(punctuation),
        "symbols": mean_per_byte(symbols),
        "non_ascii": mean_per_byte(non_ascii),
        "log_word_bytes": np.log(sizes / word_counts) - 2,
        "stuttered_words": mean_per_word(
            (word_positions > 0) & (words.hashes == np.roll(words.hashes, 1))
        ),
        "words_repeated_in_line": mean_per_word(
            _repetition_score(words.hashes, line_ids)
        ),
        "phrases_repeated_in_document": mean_per_word(
            _repetition_score(trigrams[has_trigram], text_ids[line_ids[has_trigram]]),
            has_trigram,
        ),
        "line_repeated_in_document": _repetition_score(
            hash_ranges(data, starts, ends), text_ids
        ),
        "starts_with_capital": capitals[starts],
        "ends_a_sentence": _is_any(last_chars, b'.?!"'),
    }
    current = np.column_stack([features[name] for name in LINE_FEATURES])
    is_first = concat_ranges(0, line_counts) == 0
    is_last = np.roll(is_first, -1)
    lag = np.roll(current, 1, axis=0) * ~is_first[:, None]
    lead = np.roll(current, -1, axis=0) * ~is_last[:, None]
    return (
        np.column_stack([current, lag, lead, is_first, is_last, np.ones(len(current))]),
        sizes,
        line_counts,
    )


def _training_line_features() -> Column:
    """Return a column with the size and features of every line, flattened into one array per text."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        features, sizes, counts = extract_line_features(texts)
        return to_list_array(
            counts * (_WIDTH + 1),
            np.column_stack([sizes, features]).astype(np.float32).ravel(),
        )

    @arrow_udf("ARRAY<FLOAT>")
    def line_features_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                featurize_batch(texts[batch_slice])
                for batch_slice in text_batch_slices(texts)
            ]
        )

    return line_features_udf(text_or_empty())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    total_lines: int = SAMPLE_TOTAL_LINES,
) -> LinearChainCrf:
    """Train the model on a sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Documents are sampled by a hash of the id, and only their features are collected to the driver. Labels containing
    nulls are ignored, and multiple labels for one id are averaged. With no labels, the model scores every text 0.5.

    Documents are never truncated. To bound memory, sampling stops after the document that reaches ``total_lines``.
    """
    ship_package(docs.sparkSession)
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sampled_docs = docs.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("draw")
    )
    sampled_docs = sampled_docs.join(broadcast(sampled_labels), "doc_id")
    n_lines = regexp_count(text_or_empty(), lit("\n")) + 1
    lengths = (
        sampled_docs.select("draw", n_lines.alias("n_lines"))
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    n_docs = int(
        np.searchsorted(
            lengths_to_offsets(lengths["n_lines"].to_numpy())[:-1], total_lines
        )
    )
    if not n_docs:
        return LinearChainCrf(np.zeros(_WIDTH), 0.0)
    examples = (
        sampled_docs.filter(col("draw") <= lengths["draw"][n_docs - 1].as_py())
        .select("draw", "label", _training_line_features().alias("lines"))
        .orderBy("draw")
        .limit(n_docs)
        .toArrow()
    )
    lines = pc.list_flatten(examples["lines"]).to_numpy().reshape(-1, _WIDTH + 1)
    counts = pc.list_value_length(examples["lines"]).to_numpy() // (_WIDTH + 1)
    return LinearChainCrf.fit(
        lines[:, 1:], lines[:, 0], counts, examples["label"].to_numpy(), _PENALTIES
    )


def _predict_quality(spark: SparkSession, model: LinearChainCrf) -> Column:
    ship_package(spark)

    def score_batch(texts: pa.Array) -> pa.Array:
        features, sizes, counts = extract_line_features(texts)
        line_probs = model.marginals(features, counts)
        scores = np.bincount(segment_ids(counts), sizes * line_probs) / np.bincount(
            segment_ids(counts), sizes
        )
        return to_struct_array(
            score=scores, lines=to_list_array(counts, line_probs.astype(np.float32))
        )

    @arrow_udf("score DOUBLE, lines ARRAY<FLOAT>")
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_batch(texts[batch_slice])
                for batch_slice in text_batch_slices(texts)
            ]
        )

    return quality_udf(text_or_empty())


def score_quality(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add or replace the ``quality`` column: a struct of the document ``score`` and the probabilities of its ``lines``.

    Each row is scored independently over all its lines, so ids may be null or duplicated. A null or empty text is
    scored as one empty line.
    """
    return docs.withColumn("quality", _predict_quality(docs.sparkSession, model))


def filter_by_quality(
    docs: DataFrame, model: LinearChainCrf, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(_predict_quality(docs.sparkSession, model)["score"] >= min_score)


def is_held_out() -> Column:
    return in_fold(1, 3)


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> LinearChainCrf:
    """Train the model on the documents and labels in ``data_dir``, holding out a third for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_corpus_table(spark, data_dir), labels)


def query_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return score_quality(
        read_corpus_table(spark, data_dir), train_corpus_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "quality.score",
        (col("quality.score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
