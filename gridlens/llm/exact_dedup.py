"""Exact deduplication with separate handling of hot keys (heavy hitters), using only DataFrame operations.

A Misra-Gries summary finds candidate hot digests, and an exact count verifies them and selects their survivors. This
small set of survivors is broadcast, so duplicates of a frequent text are resolved map-side instead of being shuffled
to a single task. All other digests are rare and go through a regular shuffle.

Only identical texts are duplicates, with null treated as empty. The row with the largest ``doc_id`` in each group is
kept. Null ids rank lowest, and exactly one row is kept in a tie. An empty table produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
)

from gridlens.llm.corpus import (
    read_corpus_table,
    row_hash,
    unique_column_name,
    text_or_empty,
)
from gridlens.llm.runtime import materialize
from gridlens.sources.scratch import Scratch

# Fraction of all rows above which a text is a hot key. At most 1 / HOT_KEY_SUPPORT survivors are broadcast.
HOT_KEY_SUPPORT = 1e-4

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _text_digest() -> Column:
    """Return the text's SHA-256 as a hex string, because ``freqItems`` doesn't compare binary values by content."""
    return sha2(text_or_empty(), 256)


def _materialize_digests(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return one digest row per document. ``serial`` distinguishes duplicate rows; materializing keeps it stable."""
    digests = docs.select(
        "doc_id",
        _text_digest().alias("digest"),
        monotonically_increasing_id().alias("serial"),
    )
    return materialize(digests, scratch)


def _select_survivors(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max(struct("doc_id", "serial")).alias("winner"),
        count("*").alias("group_size"),
    )


def select_hot_key_survivors(
    digests: DataFrame, support: float = HOT_KEY_SUPPORT
) -> DataFrame:
    """Return the ``winner`` and exact ``group_size`` of each duplicated digest in more than ``support`` of all rows."""
    # freqItems keeps 1 / support Misra-Gries counters per core and merges them. It may return false positives.
    summary = digests.coalesce(
        digests.sparkSession.sparkContext.defaultParallelism
    ).freqItems(["digest"], support)
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    survivors = _select_survivors(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return materialize(
        survivors.filter(col("group_size") > max(1.0, support * digests.count()))
    )


def mark_copies(docs: DataFrame, support: float = HOT_KEY_SUPPORT) -> DataFrame:
    """Flag duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row."""
    digests = _materialize_digests(docs)
    hot_keys = broadcast(select_hot_key_survivors(digests, support))
    rare_df = digests.join(hot_keys, "digest", "left_anti")
    resolved_df = digests.join(hot_keys, "digest").unionByName(
        rare_df.join(_select_survivors(rare_df), "digest")
    )
    return resolved_df.selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial = winner.serial AS kept",
        "digest AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, support: float = HOT_KEY_SUPPORT
) -> DataFrame:
    """Keep one row per distinct text, leaving all columns unchanged."""
    with Scratch(docs.sparkSession) as scratch:
        hot_keys = select_hot_key_survivors(
            _materialize_digests(docs, scratch), support
        )
    digest_col, tiebreak_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "tie", "keep_id", "place")
    )
    survivors = broadcast(
        hot_keys.select(
            col("digest").alias(digest_col), col("winner.doc_id").alias(keep_id_col)
        )
    )
    hashed_df = docs.select(
        "*", _text_digest().alias(digest_col), row_hash().alias(tiebreak_col)
    )
    is_hot_duplicate = (hashed_df[digest_col] == survivors[digest_col]) & ~hashed_df[
        "doc_id"
    ].eqNullSafe(survivors[keep_id_col])
    dedup_window = Window.partitionBy(digest_col).orderBy(
        desc_nulls_last("doc_id"), tiebreak_col
    )
    ranked_df = hashed_df.join(survivors, is_hot_duplicate, "left_anti").withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return ranked_df.filter(col(rank_col) == 1).drop(digest_col, tiebreak_col, rank_col)


def query_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which row in its duplicate group is kept."""
    return mark_copies(read_corpus_table(spark, data_dir))
