"""Test response validation, flattening and the landing folder. All bodies, including corrupt ones, are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import rpad

from gridlens.ingest.flatten import flatten
from gridlens.operators import sizing
from gridlens.operators.responses import parse_responses
from gridlens.plans.intake import (
    UNREADABLE_LINES,
    Landing,
    scan_landing,
    validate_responses,
)
from gridlens.plans.loading import QUARANTINE
from gridlens.schema import EXCHANGES, GENERATION, PAYLOADS, PRICES
from gridlens.sources.landing import write_landing
from tests.builders import body, border, make_df, point, make_response, series
from tests.compare import collect_sorted

VALID_BODY = body(series("a", point("2024-01-01")))

CASES = {
    "sound": ("demand", VALID_BODY, "ok"),
    "padded": ("demand", f" \n{VALID_BODY}\t", "ok"),
    "empty title, no value": (
        "demand",
        body(series("", {"datetime": "2024-01-01"})),
        "ok",
    ),
    "field of another dataset": (
        "demand",
        body(series("a", point("2024-01-01", percentage="x"))),
        "ok",
    ),
    "bad time outside prices": (
        "demand",
        body(series("a", point("2024-01-01T99:00:00"))),
        "ok",
    ),
    "dataset in other case": ("Demand", VALID_BODY, "unknown_dataset"),
    "null": ("demand", None, "blank_body"),
    "white space": ("demand", " \t\r\n", "blank_body"),
    "html": ("demand", "<html></html>", "bad_json"),
    "cut": ("demand", VALID_BODY[:-1], "bad_json"),
    "trailing text": ("demand", f"{VALID_BODY} x", "bad_json"),
    "two objects": ("demand", f"{VALID_BODY},{VALID_BODY}", "bad_json"),
    "closing brackets": ("demand", VALID_BODY + "]}", "bad_json"),
    "opens another member": ("demand", VALID_BODY + '],"x":[1', "bad_json"),
    "closes early": ("demand", VALID_BODY + '],"closed":true} <html>', "bad_json"),
    "second object closes early": ("demand", VALID_BODY + ",{}]}", "bad_json"),
    "number beyond a double": (
        "demand",
        VALID_BODY.replace("1.0", "-1e999"),
        "bad_json",
    ),
    "deep unknown field": (
        "demand",
        '{"x":' + '[{"y":' * 20_000 + "1" + "}]" * 20_000 + "," + VALID_BODY[1:],
        "ok",
    ),
    "long unknown number": (
        "demand",
        '{"x":' + "1" * 5000 + "," + VALID_BODY[1:],
        "ok",
    ),
    "list": ("demand", f"[{VALID_BODY}]", "bad_json"),
    "json null": ("demand", "null", "bad_json"),
    "single quotes": ("demand", "{'included': []}", "bad_json"),
    "object for a list": ("demand", '{"included": {}}', "bad_json"),
    "text for a number": (
        "demand",
        body(series("a", point("2024-01-01", "1.5"))),
        "bad_json",
    ),
    "not a number": (
        "demand",
        body(series("a", point("2024-01-01", float("nan")))),
        "bad_json",
    ),
    "text for a share": (
        "generation",
        body(series("a", point("2024-01-01", percentage="x"))),
        "bad_json",
    ),
    "endless nesting": ("demand", '{"a":' + "[" * 100_000, "bad_json"),
    "no title": ("demand", body(series(None, point("2024-01-01"))), "bad_point"),
    "no country": (
        "exchanges",
        body(border(None, series("saldo", point("2024-01-01")))),
        "bad_point",
    ),
    "null point": ("demand", body(series("a", None)), "bad_point"),
    "impossible day": (
        "demand",
        body(series("a", point("2024-01-01"), point("2023-02-29"))),
        "bad_point",
    ),
    "impossible time": (
        "prices",
        body(series("a", point("2024-01-01T24:00:00.000+01:00"))),
        "bad_point",
    ),
    "no lists": ("demand", "{}", "empty"),
    "field in other case": (
        "demand",
        VALID_BODY.replace("included", "Included"),
        "empty",
    ),
    "untitled without points": ("demand", body(series(None), None), "empty"),
    "other shape": ("exchanges", VALID_BODY, "empty"),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    payloads = [
        make_response(payload_id, dataset, text)
        for payload_id, (dataset, text, _) in enumerate(CASES.values())
    ]
    validated = collect_sorted(
        parse_responses(make_df(spark, PAYLOADS, payloads)), "payload_id", "verdict"
    )
    return {case: verdict for case, (_, verdict) in zip(CASES, validated)}


@pytest.mark.parametrize("case", CASES)
def test_response_gets_expected_verdict(verdicts, case):
    assert verdicts[case] == CASES[case][2]


def test_rejected_responses_are_quarantined_intact_without_duplicates(spark, store):
    rejected = make_response(2, "demand", VALID_BODY, status=503)
    payloads = make_df(
        spark,
        PAYLOADS,
        [
            make_response(1, "demand", VALID_BODY),
            rejected,
            rejected,
            make_response(3, "demand", "{}"),
        ],
    )
    for _ in range(2):
        validate_responses(payloads, store)
    assert collect_sorted(
        store.snapshot().read(QUARANTINE), "payload_id", "body", "verdict"
    ) == [(2, VALID_BODY, "bad_status")]


@pytest.mark.parametrize("bytes_per_core", [0, 1 << 60])
def test_flatten_deduplicates_payloads_but_keeps_duplicate_points(
    spark, monkeypatch, bytes_per_core
):
    monkeypatch.setattr(sizing, "MIN_BYTES_PER_CORE", bytes_per_core)
    response = make_response(
        1,
        "generation",
        body(series("Eólica", *[point("2024-01-01", 2, percentage=0.5)] * 2)),
    )
    rows = collect_sorted(flatten(make_df(spark, PAYLOADS, [response] * 3), GENERATION))
    assert rows == [(1, 1, date(2024, 1, 1), "Eólica", 2.0, 0.5)] * 2


def test_prices_preserve_local_time_and_raw_offset_substring(spark):
    timestamps = [
        "2024-10-27T02:00:00.000+02:00",
        "2024-10-27T02:00:00.000+01:00",
        "2024-10-27T02:00:00+01:00",
    ]
    payloads = make_df(
        spark,
        PAYLOADS,
        [make_response(1, "prices", body(series("spot", *map(point, timestamps))))],
    )
    assert collect_sorted(
        flatten(payloads, PRICES), "day", "second_of_day", "utc_offset"
    ) == [(date(2024, 10, 27), 7200, offset) for offset in ("+01:00", "+02:00", "00")]


def test_flatten_capitalizes_countries_and_skips_those_without_content(spark):
    text = body(
        border("reino UNIDO", series("saldo", point("2024-01-01", -3))),
        {"attributes": {"title": "Andorra"}},
    )
    df = flatten(
        make_df(spark, PAYLOADS, [make_response(1, "exchanges", text)]), EXCHANGES
    )
    assert collect_sorted(df, "country", "flow", "value_mwh") == [
        ("Reino unido", "saldo", -3.0)
    ]


def test_landing_preserves_values_and_quarantines_unreadable_lines(
    spark, store, tmp_path
):
    texts = [None, "", 'línea\nuno\r\n\\ "dos"   \x00 😀']
    timestamp = datetime(2026, 9, 6, 0, 30, 0, 123456)
    null_status_responses = [
        make_response(n, "", text, status=None, fetched_at=timestamp)
        for n, text in enumerate(texts)
    ]
    payloads = make_df(spark, PAYLOADS, null_status_responses)
    landing = tmp_path / "landing"
    write_landing(payloads, str(landing))
    unreadable = ['{"payload_id": 9, "data', '{"payload_id": 9}', "[]"]
    (landing / "broken.json").write_text("\n\n".join(unreadable))

    assert collect_sorted(Landing(str(landing), store).responses()) == collect_sorted(
        payloads
    )
    assert collect_sorted(
        scan_landing(str(landing), store), "payload_id", "body_bytes"
    ) == [(0, None), (1, 0), (2, 30)]
    assert collect_sorted(store.snapshot().read(UNREADABLE_LINES)) == sorted(
        (line,) for line in unreadable
    )


def test_landing_round_trips_30_mb_body(spark, store, tmp_path):
    payloads = make_df(
        spark, PAYLOADS, [make_response(1, "demand", VALID_BODY)]
    ).withColumn("body", rpad("body", 30_000_000, " "))
    write_landing(payloads, str(tmp_path / "landing"))
    assert collect_sorted(
        parse_responses(Landing(str(tmp_path / "landing"), store).responses()),
        "verdict",
    ) == [("ok",)]
