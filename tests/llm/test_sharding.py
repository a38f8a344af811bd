import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from gridlens.llm.sharding import (
    assign_shards,
    equal_weights,
    query_sharding,
    rendezvous_shard,
)
from tests.llm.corpora import documents, edge_case_rows, get_executed_plan, collect_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_corpus_query_assigns_shards_and_slots(spark, corpus_dir, corpus_rows):
    result_df = query_sharding(spark, corpus_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in corpus_rows
    ]
    assert collect_rows(result_df, "doc_id", "size", "text_crc32", "law") == expected
    rows = result_df.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(result_df)
    )


def test_shard_sizes_follow_weights_and_resharding_moves_few_records(spark):
    weights = {0: 1.0, 1: 2.0, 5: 5.0, 6: 0.0}
    layouts = (weights, {**weights, 9: 2.0}, {0: 1.0, 5: 5.0})
    assignments = collect_rows(
        spark.range(40_000).select(
            *(rendezvous_shard(col("id"), layout) for layout in layouts)
        )
    )
    assert Counter(row[0] for row in assignments) == pytest.approx(
        {0: 5000, 1: 10_000, 5: 25_000}, rel=0.05
    )
    assert Counter(
        new_shard for shard, new_shard, _ in assignments if new_shard != shard
    ) == pytest.approx({9: 8000}, rel=0.05)
    assert {shard for shard, _, new_shard in assignments if new_shard != shard} == {1}


def test_hot_null_and_duplicate_keys_get_one_shard_and_deterministic_slots(spark):
    rows = [
        (7 if n % 3 else None, f"text {n % 250}") for n in range(600)
    ] + edge_case_rows()
    docs = documents(spark, rows, clashing=True).selectExpr(
        "*", "'theirs' AS slot", "'theirs' AS count"
    )
    sharded_df = assign_shards(docs, "doc_id", equal_weights(3), stripes=16)
    assert sorted(sharded_df.columns) == sorted(
        [*docs.columns, "shard"]
    ) and sharded_df.count() == len(rows)
    assert_contiguous_slots(sharded_df.collect())
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )
    rerun_df = assign_shards(
        docs.repartition(5, "text"), "doc_id", equal_weights(3), stripes=16
    )
    assert collect_rows(rerun_df, "doc_id", "text", "shard", "slot") == collect_rows(
        sharded_df, "doc_id", "text", "shard", "slot"
    )


def test_slot_assignment_for_duplicate_rows_is_spread_across_tasks(spark, uncoalesced):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    sharded_df = assign_shards(
        skewed_df, "doc_id", equal_weights(4), stripes=64
    ).withColumn("task", spark_partition_id())
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    duplicates = [row for row in rows if row.doc_id is None]
    slots = [row.slot for row in duplicates]
    assert (
        len(rows) == 30_000 and max(slots) - min(slots) + 1 == len(duplicates) == 10_000
    )
    assert max(Counter(row.task for row in duplicates).values()) < len(duplicates) / 3


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), "doc_id", equal_weights(4)).isEmpty()
    for weights in ({}, {0: 0.0}, {0: -1.0, 1: 1.0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            rendezvous_shard(col("doc_id"), weights)
