"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005), as column expressions.

Each shard is scored from a hash of the record key and the shard id, and the record goes to the highest-scoring shard.
Scores are independent of the other shards, so adding a shard only moves records into it, removing one only moves its
own records, and each shard's expected share of the records is proportional to its weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    crc32,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from gridlens.llm.corpus import (
    read_corpus_table,
    row_hash,
    unique_column_name,
    text_or_empty,
)
from gridlens.llm.runtime import materialize
from gridlens.operators.sizing import with_join_hint

SHARDS = 40

# Number of stripes (sub-partitions) per shard. Row numbers are computed independently within each stripe.
STRIPES = 1024


def equal_weights(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Map ``key`` to one of the shard ids in ``weights``, without a shuffle.

    Keys are hashed as strings, so widening their type doesn't change the assignment. Equal keys share a shard, as do
    all null keys. A shard with zero weight gets no records.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive"
        )
    shards = ", ".join(
        f"struct({shard} AS id, {float(w)!r}D AS weight)"
        for shard, w in weights.items()
        if w
    )

    def score_shard(shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard["id"]), 12) + 0.5
        ) / float(1 << 52)
        return struct(
            (log(uniform) / shard["weight"]).alias("draw"), shard["id"].alias("id")
        )

    return array_max(transform(expr(f"array({shards})"), score_shard))["id"]


def _find_skewed_hashes(hashes: DataFrame, stripes: int) -> DataFrame:
    """Return the hashes with more rows than an average stripe (fewer than ``stripes``), and the stripes each needs."""
    rows_per_stripe = max(math.ceil(hashes.count() / stripes), 1)
    skewed = (
        hashes.groupBy(*hashes.columns).count().filter(col("count") > rows_per_stripe)
    )
    return materialize(skewed.withColumn("count", ceil(col("count") / rows_per_stripe)))


def assign_shards(
    df: DataFrame, key: str, weights: Mapping[int, float], stripes: int = STRIPES
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a gapless zero-based row number within the shard.

    Slots are ordered by a hash of the whole row, which gives a reproducible pseudorandom order and spreads hot keys
    evenly. Duplicate rows get adjacent slots. To avoid numbering a whole shard in one task, rows are numbered per
    stripe and offset by the row count of the preceding stripes. Duplicates that would overflow a stripe are salted
    across dedicated stripes. Empty input returns no rows.
    """
    names = ("order", "lot", "parts", "stripe", "first")
    hash_col, salt_col, splits_col, stripe_col, offset_col = (
        unique_column_name(df, name) for name in names
    )
    total_stripes = len(weights) * stripes
    # The salt distinguishes duplicate rows, and is stable because it is materialized.
    sharded = df.select(
        "*",
        row_hash().alias(hash_col),
        xxhash64(monotonically_increasing_id()).alias(salt_col),
    )
    sharded = materialize(
        sharded.withColumn("shard", rendezvous_shard(col(key), weights))
    )
    skewed = with_join_hint(
        _find_skewed_hashes(sharded.select(hash_col), total_stripes).toDF(
            hash_col, splits_col
        ),
        total_stripes,
    )
    stripe_sql = f"""if({splits_col} IS NULL, struct(0L AS crowd, pmod(`{hash_col}`, {stripes}) AS part),
        struct(`{hash_col}` AS crowd, pmod({salt_col}, {splits_col}) AS part))"""
    sharded = (
        sharded.join(skewed, hash_col, "left")
        .withColumn(stripe_col, expr(stripe_sql))
        .drop(salt_col, splits_col)
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(stripe_col)
    ) - col("count")
    offsets = (
        sharded.groupBy("shard", stripe_col)
        .count()
        .select("shard", stripe_col, preceding_rows.alias(offset_col))
    )
    numbered = sharded.withColumn(
        "slot",
        row_number().over(Window.partitionBy("shard", stripe_col).orderBy(hash_col))
        - 1,
    )
    # Salted stripes are more than half full on average, so salting adds at most 2 * total_stripes stripes.
    with_offsets = numbered.join(
        with_join_hint(offsets, 3 * total_stripes), ["shard", stripe_col]
    )
    return with_offsets.withColumn("slot", col(offset_col) + col("slot")).drop(
        hash_col, stripe_col, offset_col
    )


def query_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 equally weighted shards, and report its shard if one more were added."""
    doc_stats = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(doc_stats, "doc_id", equal_weights(SHARDS)).select(
        *doc_stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(col("doc_id"), equal_weights(SHARDS + 1)).alias("grown_shard"),
    )
