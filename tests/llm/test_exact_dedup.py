import re

import pytest

from gridlens.llm.exact_dedup import (
    EXACT_DEDUP_SQL,
    drop_exact_duplicates,
    select_hot_key_survivors,
    mark_copies,
    query_exact_dedup,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_executed_plan,
    collect_rows,
    run_duckdb_sql,
)

SKEWED_ROWS = [
    (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id // 5}")
    for doc_id in range(600)
]
TIED_ROWS = [
    (900, "hot"),
    (900, "hot"),
    (None, "hot"),
    (5, "tie"),
    (5, "tie"),
    (None, "nameless"),
    (None, "nameless"),
]


def test_corpus_query_matches_reference_sql(spark, corpus_dir, corpus):
    result_df = query_exact_dedup(spark, corpus_dir)
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert collect_rows(result_df) == run_duckdb_sql(corpus, EXACT_DEDUP_SQL)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


@pytest.mark.parametrize("support", [1e-4, 0.1, 0.9])
def test_results_are_independent_of_hot_key_threshold(spark, support):
    docs_df = documents(
        spark, SKEWED_ROWS + TIED_ROWS + edge_case_rows(), clashing=True
    )
    expected = run_duckdb_sql(docs_df, EXACT_DEDUP_SQL)
    assert collect_rows(mark_copies(docs_df, support)) == expected
    deduped_df = drop_exact_duplicates(docs_df, support)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_rows(deduped_df, "doc_id") == [row[:1] for row in expected if row[3]]


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = documents(spark, SKEWED_ROWS).selectExpr(
        "doc_id", "text AS digest", "doc_id AS serial"
    )
    survivors_df = select_hot_key_survivors(digests_df, support=0.1)
    assert collect_rows(survivors_df, "winner.doc_id", "digest", "group_size") == [
        (597, "hot", 200)
    ]


def test_treats_null_as_empty_and_does_not_normalize_text(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (3, " "), (4, "a"), (5, "A")])
    assert collect_rows(mark_copies(docs_df), "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_copies(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
