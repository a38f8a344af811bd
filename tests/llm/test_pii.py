"""All addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from gridlens.llm.pii import (
    Recognizer,
    find_personal_data,
    mask_personal_data,
    query_personal_data,
)
from tests.llm.corpora import documents, edge_case_rows, get_executed_plan, collect_rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    total = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(text)))
    )
    return 12 <= len(digits(text)) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found(spark, *texts):
    result = collect_rows(
        find_personal_data(documents(spark, list(enumerate(texts)), clashing=True)),
        "doc_id",
        "spans",
    )
    return [[tuple(span.values()) for span in spans] for _, spans in result]


def test_corpus_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    result_df = query_personal_data(spark, corpus_dir)
    for (doc_id, text), row in zip(corpus_rows, collect_rows(result_df), strict=True):
        spans = brute_force(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert [
            span
            for span in row[-1].split(",")
            if span.partition(":")[0] in REFERENCE_RULES
        ] == span_strings
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_adjacent_and_malformed_candidates_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *"a0 .-@+(_\n🙂é",
        "255",
        "256",
        "007",
        "1.2.",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 555 010",
        "000000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)] + [
        t for _, t in edge_case_rows()
    ]
    for text, spans in zip(texts, found(spark, *texts), strict=True):
        assert [
            span[:3] for span in spans if span[0] in REFERENCE_RULES
        ] == brute_force(text), text


def test_handles_long_repetitive_texts_and_many_matches(spark):
    long_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 150_000 + "c",
        "+1" + " " * 300_000,
    ]
    *long_text_spans, ip_spans = found(spark, *long_texts, "é 10.0.0.1," * 30_000)
    assert list(map(len, long_text_spans)) == [0, 0, 0, 1, 0]
    assert [span[:3] for span in ip_spans] == [
        ("ip", 11 * n + 2, 11 * n + 10) for n in range(30_000)
    ]


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32 ok": [("iban", 0, 27, 0.8)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE89370400440532013001": [],
        "4111111111111111": [("card", 0, 16, 0.75)],
        "4111111111111111 is my Visa": [("card", 0, 16, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.55)],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.7)],
        "SSN: 666-45-6789": [],
        "room 123-45-6789": [],
        f"SSN{' ' * 50}123-45-6789": [],
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f2a"': [("secret", 11, 37, 0.65)],
        'monkeys = "0a1b2c3d4e5f6a7b8c9d0e1f2a"': [],
    }
    assert found(spark, *cases) == [
        [pytest.approx(span) for span in spans] for spans in cases.values()
    ]


def test_custom_recognizer(spark):
    badge_recognizer = Recognizer(
        "staff's badge", r"B'\d+", hint="B'", score=0.2, context=("who's (that)",)
    )
    docs = documents(spark, [(1, "B'12"), (2, "Who's (that)? B'12")])
    assert collect_rows(
        find_personal_data(docs, [badge_recognizer]), "doc_id", "spans.start"
    ) == [(1, []), (2, [14])]


def test_masking(spark):
    cases = {
        "🙂 a@b.co, 10.0.0.1 end": "🙂 <EMAIL>, <IP> end",
        "x@1.2.3.4.org and +1 555 010 0199": "<EMAIL> and <PHONE>",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    docs = documents(spark, list(enumerate(cases)), clashing=True)
    assert collect_rows(mask_personal_data(docs), "doc_id", "text") == list(
        enumerate(cases.values())
    )
    assert mask_personal_data(docs).columns == docs.columns


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    conflicting_columns = (
        f"1 AS {name}" for name in ("spans", "found", "i", "matches")
    )
    docs = documents(spark, [(None, "a@b.co")] * 2).selectExpr(
        "*", *conflicting_columns
    )
    assert (
        collect_rows(find_personal_data(docs).selectExpr("doc_id", "size(spans)"))
        == [(None, 1)] * 2
    )
    assert find_personal_data(documents(spark, [])).isEmpty()
