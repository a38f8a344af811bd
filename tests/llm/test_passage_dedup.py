from collections import defaultdict

import numpy as np
import pytest

from gridlens.llm import passage_dedup
from gridlens.llm.passage_dedup import (
    PassageSearch,
    compact_windows,
    query_passage_dedup,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    collect_rows,
    make_shingles,
    words_of,
)
from tests.metering import measure_max_shuffle_bytes


def test_each_eligible_passage_maps_to_one_window_with_its_min_hash():
    hashes = np.random.default_rng(1).integers(0, 9, 90).astype(np.uint64) << np.uint64(
        40
    )
    offsets = np.array([0, 40, 43, 43, 90])
    windows = compact_windows(hashes, offsets, shortest=6).T.tolist()
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + 6, doc_end + 1):
                (centre,) = (
                    centre
                    for left, centre, right in windows
                    if left <= start <= centre < end <= right
                )
                assert hashes[centre] == hashes[start:end].min()


def test_corpus_query_removes_duplicate_passages_and_preserves_other_documents(
    spark, corpus_dir, corpus_rows
):
    results_by_id = {
        row.doc_id: row for row in query_passage_dedup(spark, corpus_dir).collect()
    }
    words_by_id = {doc_id: words_of(text) for doc_id, text in corpus_rows}
    seen_hashes = set()
    duplicate_count = 0
    detected_count = 0
    for doc_id, text in corpus_rows:
        row, words = results_by_id[doc_id], words_by_id[doc_id]
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert row.n_removed_words == len(removed) and (removed or row.text == text)
        for passage in row.passages:
            shingles = make_shingles(words[passage.start : passage.end])
            assert passage.source_id < doc_id and passage.end - passage.start >= 50
            assert (
                len(shingles & make_shingles(words_by_id[passage.source_id]))
                / len(shingles)
                >= passage.similarity
                >= 0.75
            )
        ngram_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        duplicated = {
            start + offset
            for start, h in enumerate(ngram_hashes)
            if h in seen_hashes
            for offset in range(50)
        }
        duplicate_count = duplicate_count + len(duplicated)
        detected_count = detected_count + len(duplicated & removed)
        seen_hashes.update(ngram_hashes)
    assert (
        len(results_by_id) == len(corpus_rows) and detected_count == duplicate_count > 0
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    shared_text = generate_text("shared", 50)
    rows = [
        (
            n,
            f"{generate_text(n, n)} in{n} {shared_text if n % 3 == 1 else generate_text(n + 0.25, 50)} out{n} {generate_text(-n - 0.5, 70)}",
        )
        for n in range(1, 150)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=20_000)
    expected = [
        {"start": n + 1, "end": n + 51, "source_id": 1, "similarity": 1.0}
        for n in range(150)
    ]
    assert collect_rows(result_df, "doc_id", "passages") == [
        (n, [expected[n]] * (n % 3 == 1 and n > 1)) for n, _ in rows
    ]


def test_detects_duplicate_when_its_fragments_precede_the_source_document(spark):
    words = generate_text("whole", 60).split(" ")
    rows = [(1, " ".join(words[:35])), (2, " ".join(words[25:]))]
    rows += [
        (n, f"{generate_text(n, 20)} in{n} {' '.join(words)} out{n}") for n in (3, 4, 5)
    ]
    expected_passages = [{"start": 21, "end": 81, "source_id": 3, "similarity": 1.0}]
    actual = collect_rows(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "passages"
    )
    assert actual == [
        (1, []),
        (2, []),
        (3, []),
        (4, expected_passages),
        (5, expected_passages),
    ]


@pytest.mark.parametrize("block_bytes", [15_000, 1 << 20])
def test_detects_all_exact_duplicates_in_texts_with_shared_lines(spark, block_bytes):
    lines = [generate_text(f"line {n}", 14) for n in range(9)]
    line_indices = np.random.default_rng(2).integers(0, len(lines), (250, 8))
    rows = [
        (n, "\n".join(lines[i] for i in indices))
        for n, indices in enumerate(line_indices)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), block_bytes=block_bytes
    )
    passages = dict(collect_rows(result_df, "doc_id", "passages"))
    seen_ngrams = set()
    affected_doc_count = 0
    for doc_id, text in rows:
        words = words_of(text)
        ngrams = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        duplicated = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(50)
        }
        assert duplicated <= {
            pos
            for passage in passages[doc_id]
            for pos in range(passage["start"], passage["end"])
        }
        for passage in passages[doc_id]:
            shingles = make_shingles(words[passage["start"] : passage["end"]])
            overlap = shingles & make_shingles(words_of(rows[passage["source_id"]][1]))
            assert (
                passage["source_id"] < doc_id
                and len(overlap) / len(shingles) >= passage["similarity"] >= 0.75
            )
        seen_ngrams.update(ngrams)
        affected_doc_count += bool(duplicated)
    assert affected_doc_count > 50


def test_detects_near_duplicate_when_its_halves_precede_the_source_document(spark):
    rows = []
    for n in range(0, 120, 4):
        words = generate_text(f"whole {n}", 80).split(" ")
        near_duplicate = [
            "changed" if pos in (26, 53) else word for pos, word in enumerate(words)
        ]
        for doc_id, passage in enumerate(
            [words[:45], words[35:], words, near_duplicate], n
        ):
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, 30)} in{doc_id} {' '.join(passage)} out{doc_id} {generate_text(doc_id + 0.5, 30)}",
                )
            )
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=20_000)
    assert collect_rows(
        result_df.filter("doc_id % 4 < 3").select("n_removed_words").distinct()
    ) == [(0,)]
    assert (
        collect_rows(result_df.filter("doc_id % 4 = 3"), "n_removed_words")
        == [(80,)] * 30
    )


@pytest.mark.parametrize("block_bytes", [10_000, 1 << 20])
def test_detects_all_brute_force_near_duplicates_in_texts_with_shared_lines(
    spark, block_bytes
):
    lines = [generate_text(f"line {n}", 14) for n in range(12)]
    line_indices = np.random.default_rng(3).integers(0, len(lines), (90, 7))
    texts = [" ".join(lines[i] for i in indices) for indices in line_indices]
    rows = list(
        enumerate(texts + [mutate_text(text, n, 2) for n, text in enumerate(texts)])
    )
    result_df = remove_repeated_passages(
        documents(spark, rows), block_bytes=block_bytes
    )
    passages = dict(collect_rows(result_df, "doc_id", "passages"))
    seen_windows = defaultdict(set)
    affected_doc_count = 0
    for doc_id, text in rows:
        words = words_of(text)
        hashes = [
            hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
        ]
        windows = [
            (hashes[i], hashes[i + 45], frozenset(hashes[i : i + 46]))
            for i in range(len(hashes) - 45)
        ]
        duplicated = {
            pos
            for start, (first, last, current) in enumerate(windows)
            if any(
                source_last in current
                and {first, last} <= source
                and len(current & source) >= 0.75 * len(current | source)
                for shingle_hash in current
                for source_last, source in seen_windows[shingle_hash]
            )
            for pos in range(start, start + 50)
        }
        assert duplicated <= {
            pos
            for passage in passages[doc_id]
            for pos in range(passage["start"], passage["end"])
        }
        for passage in passages[doc_id]:
            shingles = make_shingles(words[passage["start"] : passage["end"]])
            overlap = shingles & make_shingles(words_of(rows[passage["source_id"]][1]))
            assert (
                passage["source_id"] < doc_id
                and len(overlap) / len(shingles) >= passage["similarity"] >= 0.75
            )
        for first, last, current in windows:
            seen_windows[first].add((last, current))
        affected_doc_count += bool(duplicated)
    assert affected_doc_count > 80


def test_batching_limits_shuffle_size_for_shared_lines_without_changing_results(
    spark, monkeypatch
):
    lines = [generate_text(f"line {n}", 14) for n in range(30)]
    line_indices = np.random.default_rng(4).integers(0, len(lines), (500, 7))
    rows = [
        (n, mutate_text(" ".join(lines[i] for i in indices), n, n % 2))
        for n, indices in enumerate(line_indices)
    ]
    results = []

    def run_dedup():
        results.append(
            collect_rows(
                remove_repeated_passages(documents(spark, rows), block_bytes=20_000)
            )
        )

    assert measure_max_shuffle_bytes(spark, run_dedup) < 4 * sum(
        len(text.encode()) for _, text in rows
    )
    monkeypatch.setattr(passage_dedup, "_REGIONS_PER_DESK", 128)
    monkeypatch.setattr(passage_dedup, "_SMALLEST_WAVE_BYTES", 1)
    run_dedup()
    assert results[0] == results[1] and any(removed for _, _, removed, *_ in results[0])


def test_removes_near_duplicates_but_keeps_short_and_dissimilar_passages(spark):
    source_words = generate_text("source", 400).split(" ")

    def replace_every_nth_word(step):
        return " ".join(
            "changed" if pos % step == step - 1 else word
            for pos, word in enumerate(source_words[:200])
        )

    rows = [
        (1, " ".join(source_words)),
        (
            2,
            f"{generate_text(2, 100)} x {replace_every_nth_word(45)} x {generate_text(-2.5, 100)}",
        ),
        (3, f"{generate_text(3, 100)} y {replace_every_nth_word(12)} y"),
        (4, f"{generate_text(4, 100)} z {' '.join(source_words[300:349])} z"),
        (
            5,
            f"{'  '.join(source_words[330:]).lower()} v {generate_text(5, 300)} v {' '.join(source_words[200:260])}",
        ),
        (6, f"{generate_text(6, 80)} {generate_text(6, 80)}"),
    ]
    removed_counts = collect_rows(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed_words"
    )
    assert removed_counts == [(1, 0), (2, 200), (3, 0), (4, 0), (5, 130), (6, 0)]


def test_recall_at_similarity_threshold(spark):
    rows = [(n, generate_text(n, 150)) for n in range(200)]
    rows += [
        (
            200 + n,
            f"{generate_text(-n - 0.5, 60)} {mutate_text(generate_text(n, 80), n, 2)}",
        )
        for n in range(200)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), block_bytes=100_000
    ).filter("n_removed_words >= 50")
    assert {doc_id >= 200 for (doc_id,) in collect_rows(result_df, "doc_id")} == {
        True
    } and result_df.count() >= 198


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text("twice", 60)
    rows = edge_case_rows() + [(9, text), (9, text), (None, text)]
    actual = collect_rows(
        remove_repeated_passages(documents(spark, rows, clashing=True)),
        "doc_id",
        "text",
    )
    assert set(actual) == {
        (doc_id, doc_text or "") for doc_id, doc_text in edge_case_rows()
    } | {(9, text), (9, ""), (None, "")}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        PassageSearch(hashes=2, min_agreeing=3)
