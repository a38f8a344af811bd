import hashlib
import random

import numpy as np
import pytest

from gridlens.llm.suffix_dedup import (
    multikey_quicksort,
    query_suffix_dedup,
    remove_repeats,
)
from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    collect_rows,
)


def brute_force(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        spans = []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) not in seen:
                seen.add(window)
            elif spans and spans[-1]["end"] >= start:
                spans[-1]["end"] = start + min_length
            else:
                spans.append({"start": start, "end": start + min_length})
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        yield doc_id, len(data), spans, b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def test_multikey_quicksort_sorts_rows():
    keys = np.random.default_rng(1).integers(0, 3, (2000, 7)).astype(
        np.uint64
    ) << np.uint64(62)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())
    assert len(multikey_quicksort(keys[:0])) == 0


def test_corpus_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(corpus_rows, 100)
    ]
    assert collect_rows(query_suffix_dedup(spark, corpus_dir)) == expected


def test_minimum_match_length_boundary(spark):
    shared_text = generate_text(1, 60).encode("ascii", "ignore").decode()
    rows = [
        (1, shared_text),
        (2, f"<{shared_text[:99]}>"),
        (3, f"[{shared_text[50:150]}]"),
    ]
    rows += [(4, shared_text[200:260]), (5, shared_text[260:320])]
    spans = dict(
        collect_rows(remove_repeats(documents(spark, rows)), "doc_id", "spans")
    )
    assert spans == {1: [], 2: [], 3: [{"start": 1, "end": 101}], 4: [], 5: []}


@pytest.mark.parametrize("length", [8, 13, 50, 100])
def test_frequent_passages_are_compared_across_bucket_boundaries(spark, length):
    rng = random.Random(length)
    passages = [generate_text(n, rng.randint(1, 14)) for n in range(6)]
    rows = [
        (n, " ".join(rng.choices(passages, k=rng.randint(0, 9)))) for n in range(200)
    ]
    rows += [
        (200 + n, mutate_text(generate_text("family", 70), n, 2)) for n in range(100)
    ]
    rows += [(300 + n, "".join(rng.choices("ab", [9, 1], k=400))) for n in range(30)]
    result_df = remove_repeats(documents(spark, rows), length, block_bytes=6000)
    assert collect_rows(result_df) == list(brute_force(rows, length))


def test_handles_edge_case_texts_and_conflicting_column_names(spark):
    rows = edge_case_rows() + [(7, generate_text("long", 30_000)[65_000:66_000])]
    assert collect_rows(remove_repeats(documents(spark, rows, clashing=True))) == list(
        brute_force(rows, 100)
    )


def test_only_one_duplicate_retains_text_and_null_ids_sort_last(spark):
    text = generate_text(1, 40)
    result_df = remove_repeats(
        documents(spark, [(None, text), (9, text), (9, text), (None, "short")])
    )
    assert set(collect_rows(result_df, "doc_id", "kept")) == {
        (9, b""),
        (9, text.encode()),
        (None, b""),
        (None, b"short"),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 100))]])
def test_handles_input_without_duplicates(spark, rows):
    assert collect_rows(remove_repeats(documents(spark, rows))) == list(
        brute_force(rows, 100)
    )
