import itertools
import zlib

import numpy as np
import pytest

from gridlens.llm.corpus import read_corpus_table
from gridlens.llm.crf import LinearChainCrf, forward_backward
from gridlens.llm.quality import (
    train_corpus_quality_model,
    is_held_out,
    filter_by_quality,
    query_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_rows,
)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return train_corpus_quality_model(spark, corpus_dir)


@pytest.fixture(scope="module")
def labels(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "labels")


@pytest.mark.parametrize("coupling", [-0.7, 0.0, 1.5])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = np.array([3, 1, 6, 2])
    emissions = np.random.default_rng(1).normal(0, 2, lengths.sum())
    positive_probs, agreement_probs = [], []
    for chain in np.split(emissions, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(itertools.product((0, 1), repeat=len(chain))))
        same_as_next = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(labellings @ chain + coupling * same_as_next.sum(axis=1))
        positive_probs += [*weights @ labellings / weights.sum()]
        agreement_probs += [*weights @ same_as_next / weights.sum(), 0]
    assert np.allclose(
        forward_backward(emissions, coupling, lengths),
        [positive_probs, agreement_probs],
    )


def test_held_out_recall_is_high_for_both_classes(spark, corpus_dir, labels):
    result_df = query_quality(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    rows = result_df.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.94
        )


def test_held_out_labels_do_not_leak_into_training(
    spark, corpus, labels, model, tmp_path
):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        train_corpus_quality_model(spark, str(tmp_path)).weights == model.weights
    ).all()


def test_score_is_length_weighted_mean_of_line_scores(spark, corpus, labels, model):
    good_text = (
        corpus.join(labels, "doc_id")
        .filter("quality = 1 AND length(text) > 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # Synthetic low-quality text.
    spam_text = "\n".join(["BUY!! NOW!! $$$ ### " * 10] * 5)
    texts = [f"{good_text}\n{spam_text}", "\n".join([good_text, *[spam_text] * 20])]
    scored_rows = collect_rows(
        score_quality(documents(spark, list(enumerate(texts))), model),
        "doc_id",
        "quality",
    )
    for text, (_, quality) in zip(texts, scored_rows):
        line_sizes = [len(line.encode()) + 1 for line in text.split("\n")]
        assert quality["score"] == pytest.approx(
            np.average(quality["lines"], weights=line_sizes)
        )
        assert quality["score"] == pytest.approx(len(good_text) / len(text), abs=0.15)
        assert quality["lines"][1] > 0.5 > quality["lines"][-2]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = edge_case_rows() + [(None, text) for _, text in reversed(edge_case_rows())]
    docs = documents(spark, rows, clashing=True).selectExpr("*", "'theirs' AS quality")
    scores = (
        score_quality(docs, model)
        .selectExpr("coalesce(text, '')", "round(quality.score, 9)")
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len(set(scores)) == len({text or "" for _, text in rows})
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == sum(
        score >= 0.5 for _, score in scores
    )


def test_training_samples_whole_documents_until_total_lines_is_reached(
    spark, monkeypatch
):
    monkeypatch.setattr(
        LinearChainCrf,
        "fit",
        lambda features, sizes, lengths, *_: (lengths.tolist(), sizes.sum()),
    )
    text = "\n".join(generate_text(line, 6) for line in range(200))
    docs = documents(spark, [(n, text) for n in range(6)])
    doc_size = len(text.encode()) + 1
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    assert train_quality_model(docs, labels_df) == ([200] * 6, 6 * doc_size)
    assert train_quality_model(docs, labels_df, total_lines=600) == (
        [200] * 3,
        3 * doc_size,
    )
    assert train_quality_model(docs, labels_df, total_lines=10) == ([200], doc_size)


def test_handles_edge_case_labels_and_empty_input(spark):
    docs = documents(
        spark, [(1, generate_text(1, 50)), (1, None), (2, "!!! ###"), (None, "x")]
    )

    def fit_and_score(*label_rows):
        trained_model = train_quality_model(
            docs, spark.createDataFrame(label_rows, "doc_id BIGINT, quality INT")
        )
        assert filter_by_quality(documents(spark, []), trained_model).isEmpty()
        return [
            score
            for _, score in collect_rows(
                score_quality(docs, trained_model), "doc_id", "quality.score"
            )
        ]

    assert fit_and_score((None, 1), (1, None), (7, 0)) == [0.5] * 4
    assert [score > 0.5 for score in fit_and_score((1, 1), (1, 1), (2, 0))[:3]] == [
        True,
        True,
        False,
    ]
