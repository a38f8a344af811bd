"""Join and partitioning strategies based on input size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridlens.functions.expressions import aliased_columns

# Adaptive query execution coalesces partitions up to about this size, so a smaller input leaves cores idle.
MIN_BYTES_PER_CORE = 1 << 20

# This many stored response bytes expand into a few hundred thousand points.
STORED_BYTES_PER_PARTITION = 2 << 20

# A hash table of this many narrow rows takes under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Bytes of string data that count as one additional narrow row.
_TEXT_BYTES_PER_ROW = 64

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20

# Spark's default estimate for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without reading data. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the input is small enough to need repartitioning across cores before expensive per-row work.

    Spark sizes partitions by compressed bytes, so it assigns a megabyte of JSON to a single task even though there
    is ten times as much to parse.
    """
    return (
        estimate_size_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * MIN_BYTES_PER_CORE
    )


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Estimate a partition count for sorting the expanded input that keeps the data per task bounded.

    Spark uses a fixed count and coalesces partitions by compressed bytes, which is a poor proxy for sort memory.
    Returns None, deferring to Spark, if the input is small or its sources have no size statistics.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    stored_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if not STORED_BYTES_PER_PARTITION < stored_bytes < _UNKNOWN_BYTES:
        return None
    return max(
        stored_bytes // STORED_BYTES_PER_PARTITION,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def fits_broadcast(keys: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a materialised table is small enough to broadcast.

    The table is scanned unless it has no string columns and ``row_count`` is given. Spark's automatic broadcast
    decision relies on file size, which is unsafe here because sequences of days or ids compress so well.
    """
    length_exprs = [
        f"coalesce(octet_length(`{column}`), 0)"
        for column, dtype in keys.dtypes
        if dtype == "string"
    ]
    if length_exprs or row_count is None:
        row_count = keys.selectExpr(
            f"sum(1 + ({' + '.join(length_exprs) or 0}) / {_TEXT_BYTES_PER_ROW})"
        ).collect()[0][0]
    return (row_count or 0) <= MAX_BROADCAST_ROWS


def with_join_hint(keys: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if a narrow, materialised table is small, or else a sort-merge join, which can spill."""
    return keys.hint("broadcast" if fits_broadcast(keys, row_count) else "merge")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that definitely do not match ``keys`` and rows that might.

    Each key sets one bit in a fixed-size broadcast Bloom filter.
    """
    keys = keys.select(
        *(keys[column].cast(df.schema[column].dataType) for column in keys.columns)
    )
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, CAST({key_hash} & 63 AS INT))"
    bloom_filter = broadcast(
        keys.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({bit_mask})")
        )
    )
    might_match = expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0")
    return df.join(bloom_filter, might_match, "left_anti"), df.join(
        bloom_filter, might_match, "left_semi"
    )


def semi_join(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return rows matching the materialised ``keys``, shuffling few unmatched rows regardless of the key count."""
    if fits_broadcast(keys, key_count):
        return df.join(broadcast(keys), keys.columns, "left_semi")
    return split_by_bloom_filter(df, keys)[1].join(
        keys.hint("merge"), keys.columns, "left_semi"
    )


def split_anti_join(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Anti-join against the materialised ``keys``, returning the unshuffled majority and the shuffled remainder."""
    if fits_broadcast(keys, key_count):
        return df.join(broadcast(keys), keys.columns, "left_anti"), df.limit(0)
    unmatched, candidates = split_by_bloom_filter(df, keys)
    return unmatched, candidates.join(keys.hint("merge"), keys.columns, "left_anti")


def spread(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys``. If ``partitions`` is None, leave the shuffle to the downstream step that needs it."""
    return df.repartition(partitions, *keys) if partitions else df
