import hashlib

import pytest

import corpus_pipeline
from gridlens.llm.corpus import read_corpus_table
from gridlens.llm.decontamination import query_decontamination
from gridlens.llm.jaccard_join import JACCARD_COMPONENTS_SQL
from gridlens.llm.quality import query_quality
from gridlens.llm.runtime import materialize
from tests.llm.corpora import documents, edge_case_rows, collect_rows, run_duckdb_sql


def test_each_stage_filters_previous_stage_output(spark, corpus_dir, corpus_rows):
    high_quality_ids = {
        row.doc_id
        for row in query_quality(spark, corpus_dir).filter("predicted = 1").collect()
    }
    last_id_by_text = {
        text: doc_id for doc_id, text in corpus_rows if doc_id in high_quality_ids
    }
    deduplicated_df = documents(
        spark, [(doc_id, text) for text, doc_id in last_id_by_text.items()]
    )
    component_ids = {
        component_id
        for _, _, component_id in run_duckdb_sql(
            deduplicated_df, JACCARD_COMPONENTS_SQL
        )
    }
    clean_ids = component_ids - {
        row.doc_id
        for row in query_decontamination(spark, corpus_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        len(corpus_rows)
        > len(high_quality_ids)
        > len(last_id_by_text)
        > len(component_ids)
        > len(clean_ids)
        > 0.6 * len(corpus_rows)
    )
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in corpus_rows
        if doc_id in clean_ids
    ]
    assert (
        collect_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "decoded_sha256")
        == expected
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, corpus_dir, corpus, is_empty
):
    labels = read_corpus_table(spark, corpus_dir, "labels")
    texts = [
        row.text
        for row in corpus.join(labels, "doc_id")
        .filter("quality = 1")
        .orderBy("doc_id")
        .take(6)
    ]
    rows = (
        edge_case_rows()
        + [(None, text) for text in texts[:3] * 2]
        + [(1, text) for text in texts[3:] * 2]
    )
    docs = documents(spark, [] if is_empty else rows, clashing=True)
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
    digests = [
        row.decoded_sha256
        for row in docs.filter("doc_id IS NULL OR doc_id = 1").collect()
    ]
    assert len(digests) == len(set(digests)) and bool(digests) != is_empty
