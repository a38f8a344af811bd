"""Tests for benchmark decontamination. The questions and answers are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from gridlens.llm.bm25 import K1, B, Bm25Index
from gridlens.llm.corpus import read_corpus_table
from gridlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    query_decontamination,
    split_questions_and_answers,
)
from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_rows,
)


def items(spark, *rows):
    return spark.createDataFrame(rows, "item_id BIGINT, question STRING, answer STRING")


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.2, 0.55, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(block_entries)
    entries = [(rng.zipf(1.3, rng.integers(1, 25)) % 300).tolist() for _ in range(150)]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    queries = [
        sorted(doc_freq.keys() & (rng.zipf(1.3, rng.integers(0, 90)) % 300).tolist())
        for _ in range(80)
    ]
    lengths = np.array([len(entry) for entry in entries])

    def score_bm25(query, entry):
        length_norm = K1 * (1 - B + B * len(entry) / lengths.mean())
        return sum(
            math.log(1 + (150 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * tf
            * (K1 + 1)
            / (tf + length_norm)
            for word, tf in Counter(entry).items()
            if word in query
        )

    scores = {
        (q, e): score_bm25(query, entry) / score_bm25(entry, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    index = Bm25Index(np.concatenate(entries).astype(np.uint64), lengths, block_entries)
    terms = index.terms(np.concatenate(queries).astype(np.uint64))
    hits = index.search(terms, np.array([len(query) for query in queries]), threshold)
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }
    assert expected and {(q, e): score for q, e, score in hits} == pytest.approx(
        expected
    )


def test_corpus_query_flags_documents_containing_benchmark_items(
    spark, corpus_dir, corpus_rows
):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    benchmark = [
        (row.item_id, normalize(row.text))
        for row in read_corpus_table(spark, corpus_dir, "benchmark").collect()
    ]
    result_df = query_decontamination(spark, corpus_dir)
    actual = collect_rows(
        result_df.selectExpr("doc_id", "contaminated", "sort_array(matches.item_id)")
    )
    for (doc_id, text), row in zip(corpus_rows, actual, strict=True):
        text = normalize(text)
        expected_item_ids = sorted(
            item_id for item_id, item_text in benchmark if item_text in text
        )
        assert row == (doc_id, bool(expected_item_ids), expected_item_ids)
    assert any(row[1] for row in actual) and "Exchange" not in get_executed_plan(
        result_df
    )


def test_detects_reformatted_and_partial_leaks_but_ignores_shared_vocabulary(spark):
    question = generate_text("question", 20) + " straße"
    answer = generate_text("answer", 40)
    long_question = generate_text("long item", 500)
    benchmark_df = items(
        spark,
        (1, question, answer),
        (1, question, answer),
        (2, long_question, "yes"),
        (3, "Rare pair?", None),
    )
    cases = {
        f"{question} {answer}": [(1, 1.0, 1.0)],
        f"“{question.upper()}” —\n{answer.replace(' ', ', ')}": [(1, 1.0, 1.0)],
        question: [(1, 1.0, 0.0)],
        answer: [(1, 0.0, 1.0)],
        f"{question} {mutate_text(answer, 1, 2)}": [
            (1, 1.0, pytest.approx(0.9, abs=0.06))
        ],
        long_question: [(2, 1.0, 0.0)],
        " ".join(long_question.split()[100:150]): [(2, 0.1, 0.0)],
        "rare pair": [(3, 1.0, 0.0)],
        "pair rare": [],
        " ".join(sorted(f"{question} {answer}".split())): [],
        " ".join(answer.split()[:12]): [],
    }
    rows = [
        (n, f"{generate_text(n, 37 * n)} x {snippet} x {generate_text(n + 0.5, 90)}")
        for n, snippet in enumerate(cases)
    ]
    for index_bytes in (10**6, 2000):
        result_df = find_contamination(
            documents(spark, rows), benchmark_df, index_bytes=index_bytes
        )
        actual = [
            matches for _, matches in collect_rows(result_df, "doc_id", "matches")
        ]
        overlaps = [
            [
                (m["item_id"], m["question_overlap"], m["answer_overlap"])
                for m in matches
            ]
            for matches in actual
        ]
        assert overlaps == list(cases.values())


def test_detects_item_at_any_document_offset(spark):
    item = generate_text("item", 64)
    rows = [
        (n, f"{generate_text(n, n)} {item} {generate_text(n + 0.5, n % 3)}")
        for n in range(200)
    ]
    result_df = find_contamination(documents(spark, rows), items(spark, (1, item, "")))
    assert collect_rows(result_df, "doc_id", "matches.score") == [
        (n, [1.0]) for n in range(200)
    ]


@pytest.mark.parametrize("length", [12, 13, 15, 20])
def test_detects_excerpts_of_at_least_13_words_at_any_item_offset(spark, length):
    words = [f"word{n}" for n in range(96)]
    benchmark_df = items(
        spark,
        *((item_id, " ".join(words[:48]), " ".join(words[48:])) for item_id in (1, 2)),
    )
    rows = [
        (
            n,
            f"{generate_text(n, n)} {' '.join(words[n : n + length])} {generate_text(n + 0.5, 30)}",
        )
        for n in range(97 - length)
    ]
    result_df = find_contamination(documents(spark, rows), benchmark_df)
    for start, item_ids, scores in collect_rows(
        result_df, "doc_id", "matches.item_id", "matches.score"
    ):
        max_chunk_overlap = max(
            Counter(pos // 24 for pos in range(start, start + length)).values()
        )
        assert item_ids == ([1, 2] if length >= 13 else [])
        assert scores == pytest.approx([max_chunk_overlap / 24] * len(item_ids))


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two? Three.\n"), (2, "Only this."), (3, None)]
    split_df = split_questions_and_answers(
        spark.createDataFrame(rows, "item_id BIGINT, text STRING")
    )
    assert collect_rows(split_df) == [
        (1, "One. Two? ", "Three."),
        (2, "", "Only this."),
        (3, "", ""),
    ]


def test_drop_contaminated_handles_edge_cases_and_empty_inputs(spark):
    leaked_text = generate_text("leak", 30)
    docs_df = documents(
        spark,
        edge_case_rows() + [(None, leaked_text), (5, leaked_text), (5, leaked_text)],
        clashing=True,
    )
    docs_df = docs_df.selectExpr("*", "'theirs' AS matches")
    clean_df = drop_contaminated(
        docs_df, items(spark, (None, leaked_text, None), (2, None, None), (3, "?!", ""))
    )
    assert clean_df.dtypes == docs_df.dtypes and collect_rows(
        clean_df, "doc_id", "text"
    ) == sorted(edge_case_rows())
    assert drop_contaminated(docs_df, items(spark)).count() == docs_df.count()
    assert (
        drop_contaminated(docs_df, items(spark, (2, None, None))).count()
        == docs_df.count()
    )
    assert drop_contaminated(
        documents(spark, []), items(spark, (1, leaked_text, ""))
    ).isEmpty()
