import itertools
import random
import re

import pytest

from gridlens.llm.jaccard_join import (
    JACCARD_COMPONENTS_SQL,
    drop_near_duplicates,
    near_duplicate_components,
    query_jaccard_join,
)
from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_rows,
    make_shingles,
    run_duckdb_sql,
    words_of,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force(rows, threshold_pct=75, width=5):
    shingle_sets = {
        doc_id: make_shingles(words_of(text), width) for doc_id, text in rows
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if (
            left
            and labels[left_id] != labels[right_id]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def test_corpus_query_matches_reference_sql(spark, corpus_dir, corpus):
    assert collect_rows(query_jaccard_join(spark, corpus_dir)) == run_duckdb_sql(
        corpus, JACCARD_COMPONENTS_SQL
    )


def test_threshold_is_inclusive_and_matches_are_grouped_transitively(spark):
    words = [f"w{i}" for i in range(400)]
    spans = {
        5: (0, 34),
        3: (0, 44),
        8: (0, 57),
        1: (100, 133),
        2: (100, 144),
        6: (200, 203),
        7: (200, 204),
    }
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(words[start:end]))
            for doc_id, (start, end) in spans.items()
        ],
    )
    expected = [
        (1, 29, 1),
        (2, 40, 2),
        (3, 40, 3),
        (5, 30, 3),
        (6, 1, 6),
        (7, 1, 7),
        (8, 53, 3),
    ]
    assert collect_rows(near_duplicate_components(docs_df), *COLUMNS) == expected


@pytest.mark.parametrize(("percent", "vocabulary"), [(50, 60), (75, 15), (100, 6)])
def test_dense_random_sets_match_brute_force(spark, percent, vocabulary):
    rng = random.Random(percent)
    rows = [
        (n, " ".join(map(str, rng.choices(range(vocabulary), k=rng.randint(1, 9)))))
        for n in range(400)
    ]
    result_df = near_duplicate_components(
        documents(spark, rows), percent, 1, block_bytes=5000, group_members=3
    )
    assert collect_rows(result_df, *COLUMNS) == brute_force(rows, percent, 1)


def test_large_cluster_is_split_into_groups_and_merged_by_distributed_connected_components(
    spark,
):
    rows = [
        (n, mutate_text(generate_text("family", 120), n % 170, n % 5))
        for n in range(200)
    ]
    rows += [
        (200 + n, f"{generate_text('common line', 30)} {generate_text(n, n % 20)}")
        for n in range(100)
    ]
    docs_df = documents(spark, rows)
    result_df = near_duplicate_components(
        docs_df, block_bytes=30_000, group_members=16, links_per_task=10
    )
    assert collect_rows(result_df, *COLUMNS) == brute_force(rows)


def test_edge_counts_are_exact(spark):
    rows = [
        (n, mutate_text(generate_text(n % 2, 100), n % 40, n % 4)) for n in range(120)
    ] + edge_case_rows()
    shingle_sets = {doc_id: make_shingles(words_of(text)) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            (
                sum(
                    4 * len(left & right) >= 3 * len(left | right)
                    for right in shingle_sets.values()
                )
                - 1
                if left
                else 0
            ),
        )
        for doc_id, left in sorted(shingle_sets.items())
    ]
    result_df = near_duplicate_components(
        documents(spark, rows), count_links=True, block_bytes=80_000, group_members=5
    )
    assert collect_rows(result_df, "doc_id", "n_links") == expected


def test_handles_edge_case_texts_and_column_name_collisions(spark):
    rows = edge_case_rows() + [
        (1, mutate_text(generate_text("long", 30_000), 1, 500)),
        (2, mutate_text(generate_text("long", 30_000), 2, 1500)),
    ]
    assert collect_rows(
        near_duplicate_components(documents(spark, rows, clashing=True)), *COLUMNS
    ) == brute_force(rows)


def test_keeps_one_row_per_component(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (4, text_a),
        (4, text_a),
        (None, text_a),
        (9, mutate_text(text_a, 1, 1)),
        (None, text_b),
        (None, text_b),
    ]
    docs_df = documents(
        spark, [*rows, (4, "other"), (6, None), (6, None)], clashing=True
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(4, text_a), (4, "other"), (6, None), (6, None), (None, text_b)]
    assert sorted(collect_rows(deduped_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(deduped_df)
    ), "repeated rows must go before the shuffle"


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
