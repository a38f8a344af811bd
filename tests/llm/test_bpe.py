import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.llm.bpe import (
    RANKS_FILE,
    SPLIT_PATTERN,
    decode,
    encode,
    load_tokenizer,
    query_bpe_round_trip,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_rows,
)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(texts, expected_ids):
    token_ids = load_tokenizer().encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, ids in zip(texts, token_ids.to_pylist())
        if ids != expected_ids(text)
    ] == []
    assert load_tokenizer().decode(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_corpus_query_matches_tiktoken(spark, corpus_dir, corpus_rows, expected_ids):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = ((doc_id, expected_ids(text), text) for doc_id, text in corpus_rows)
    result_df = query_bpe_round_trip(spark, corpus_dir)
    assert collect_rows(result_df) == [
        (i, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for i, ids, text in encoded
    ]
    assert "Exchange" not in get_executed_plan(result_df)


@settings(deadline=None, database=None, max_examples=60)
@given(
    texts=st.lists(
        st.text() | st.text("ael's 0\n\t\x1c\x85 　é", max_size=60), max_size=30
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(texts, expected_ids):
    assert_matches_tiktoken(texts, expected_ids)


def test_encoding_matches_tiktoken_across_pretoken_lengths(expected_ids):
    letters = generate_text(1, 4000).replace(" ", "")
    texts = [
        source[:n]
        for n in (*range(1, 300), 20_000)
        for source in (letters, "a" * n, " " * n, "=-" * n)
    ]
    assert_matches_tiktoken([*texts, "<|endoftext|>"], expected_ids)


def test_edge_case_rows_round_trip_losslessly(spark):
    rows = edge_case_rows() + [(None, "twice"), (None, "twice")]
    decoded_df = decode(
        encode(documents(spark, rows, clashing=True), load_tokenizer()),
        load_tokenizer(),
    )
    assert collect_rows(decoded_df) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark):
    rows = [(1, None), (2, []), (3, [5, 10**6]), (4, [-1]), (5, [None]), (6, [64])]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id BIGINT, token_ids ARRAY<INT>").coalesce(1),
        load_tokenizer(),
    )
    assert collect_rows(decoded_df) == [
        (1, None),
        (2, b""),
        (3, None),
        (4, None),
        (5, None),
        (6, b"a"),
    ]
    assert encode(documents(spark, []), load_tokenizer()).isEmpty()
