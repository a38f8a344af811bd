"""Group documents into size-bounded blocks that query the rest of the corpus by exchanging messages.

Spark co-groups the replies with the requesting block. Each block pre-aggregates its duplicate keys, so even the most
frequent key reaches its destination only once per block.

A document is identified by its block and its position within it, so ids may be null or duplicated. Block and position
are derived from a hash of id and text, so they are deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    xxhash64,
)

from gridlens.llm.arrays import factorize_rows, records
from gridlens.llm.corpus import text_or_empty
from gridlens.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    get_address,
    gather_replies,
    receive,
)
from gridlens.llm.runtime import materialize, ship_package
from gridlens.llm.texts import Texts
from gridlens.operators.sizing import semi_join, split_anti_join
from gridlens.operators.stacking import union_all

# A task needs about 30 times this much memory. Larger blocks mean fewer shuffles and partitions on a large corpus.
BLOCK_BYTES = 6 << 20

# Sentinel for a null id, which sorts last.
NULL_DOC_ID = np.iinfo(np.int64).max

_MIN_BLOCK_BYTES = 128 << 10
_BYTES_PER_ROW = 64
_BLOCKS_PER_PARTITION = 16
_TEXT_BYTES_PER_MESSAGE = 8 << 10
_KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
_TOTAL_DTYPE = np.dtype("u4")


def document_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


class Block:
    """One block's documents within a task, sorted by ``doc_id`` (nulls last) and then by ``key``."""

    def __init__(self, rows: pa.Table, post: MessageRouter):
        self.rows = rows.take(
            pc.sort_indices(rows, [("doc_id", "ascending"), ("key", "ascending")])
        )
        self.address = get_address(rows)
        self.post = post
        self.ids = self.rows["doc_id"].fill_null(NULL_DOC_ID).to_numpy()
        self.texts = Texts.of(self.rows["text"])

    def send(
        self, values: np.ndarray, addresses: np.ndarray, kind: int = 0
    ) -> pa.Table:
        return self.post.send(values, addresses, self.address, kind)

    def corpus_counts(self, keys: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each key that this block submitted to ``Blocks.census``."""
        unique_indices, codes = factorize_rows(keys)
        return gather_replies(
            replies, _TOTAL_DTYPE, keys[unique_indices] % self.post.addresses
        )[codes]


class Blocks:
    """Documents and their ``extra_columns``, partitioned into ``count`` blocks of at most about ``block_bytes``.

    All steps of a query reuse the single shuffle that builds the blocks. Block addresses increase with ``key``, so
    ordering by id, address and position is equivalent to ordering by id and key, regardless of the block count.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, **extra_columns: Column
    ):
        self.spark = docs.sparkSession
        ship_package(self.spark)
        df = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().alias("text"),
            document_key().alias("key"),
            *(column.alias(name) for name, column in extra_columns.items()),
        )
        key_sizes = df.groupBy("key").agg(
            F.sum(octet_length("text") + _BYTES_PER_ROW).alias("bytes"),
            count("*").alias("repeats"),
        )
        is_hot_key = f"repeats > 1 AND bytes > {block_bytes}"
        self.total_bytes, has_hot_keys = key_sizes.selectExpr(
            "coalesce(sum(bytes), 1)", f"any({is_hot_key})"
        ).collect()[0]
        partition_key = col("key")
        if has_hot_keys:
            # Salt duplicate rows that would overflow their block. Materialize the salts to keep them stable.
            hot_keys = materialize(key_sizes.filter(is_hot_key).select("key"))
            salted_df = semi_join(df, hot_keys).withColumn(
                "lot", xxhash64(monotonically_increasing_id())
            )
            df = union_all([*split_anti_join(df, hot_keys), materialize(salted_df)])
            partition_key = coalesce("lot", "key")

        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        min_blocks = min(
            shuffle_partitions, math.ceil(self.total_bytes / _MIN_BLOCK_BYTES)
        )
        self.count = max(min_blocks, math.ceil(self.total_bytes / block_bytes))
        address = shiftright(
            (shiftright(partition_key, 33) + (1 << 30)) * self.count, 31
        ).cast("int")
        self.partitions = max(shuffle_partitions, self.count // _BLOCKS_PER_PARTITION)
        self._rows = df.withColumn("address", address).repartition(
            self.partitions, "address"
        )
        self.post = MessageRouter(
            self.count, fan_out=max(block_bytes // _TEXT_BYTES_PER_MESSAGE, 8)
        )

    def apply(
        self, func: Callable[[Block], pa.Table], schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        post = self.post
        return post.start(self._rows, lambda rows: func(Block(rows, post)), schema)

    def deliver(
        self,
        parcels: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to every block and its incoming messages, if any."""
        post = self.post
        return post.deliver(
            parcels,
            self._rows,
            lambda rows, messages: func(Block(rows, post), messages),
            schema,
        )

    def census(self, get_keys: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count unsigned keys across blocks. Pass the result to ``deliver`` and read it with ``Block.corpus_counts``."""

        def send_key_counts(block: Block) -> pa.Table:
            keys, counts = np.unique(get_keys(block), return_counts=True)
            keys, addresses = divmod(keys, block.post.addresses)
            return block.send(records(_KEY_COUNT_DTYPE, keys, counts), addresses)

        return self.post.answer(
            self.apply(send_key_counts), partial(_sum_key_counts, self.post)
        )


def _sum_key_counts(post: MessageRouter, parcels: pa.Table) -> pa.Table:
    key_counts, senders = receive(parcels, _KEY_COUNT_DTYPE)
    _, codes = factorize_rows(np.ascontiguousarray(key_counts["key"]))
    totals = np.minimum(
        np.bincount(codes, key_counts["count"]), np.iinfo(_TOTAL_DTYPE).max
    ).astype(_TOTAL_DTYPE)
    return post.send(totals[codes], senders, get_address(parcels))
