"""Fuzz tests comparing verdicts for corrupted synthetic response bodies with a strict pure-Python reference parser."""

import json
import random
import re
from collections import Counter
from datetime import date

from gridlens.operators.responses import parse_responses
from gridlens.schema import FACT_NAMES, PAYLOADS
from tests.builders import border, make_df, point, make_response, series
from tests.compare import collect_sorted

REPLACEMENT_VALUES = [
    None,
    True,
    0,
    -1.5,
    "",
    "NaN",
    "2024-01-01",
    [],
    [None],
    [[]],
    [1],
    {},
    [{}],
    {"attributes": None},
]


def of_type(value, *types):
    if value is not None and type(value) not in types:
        raise ValueError(value)
    return value


def get_entries(parent, key):
    return [
        of_type(entry, dict) or {} for entry in of_type(parent.get(key), list) or []
    ]


def get_entries_with_titles(parents, key):
    """Yield (ancestor titles, entry) for each entry listed under ``key`` in each parent's attributes."""
    for titles, parent in parents:
        attributes = of_type(parent.get("attributes"), dict) or {}
        yield from (
            ([*titles, attributes.get("title")], entry)
            for entry in get_entries(attributes, key)
        )


def is_valid_point(dataset, titles, timestamp):
    time_pattern = r".([01]\d|2[0-3]):[0-5]\d:[0-5]\d" if dataset == "prices" else ""
    if (
        None in titles
        or not isinstance(timestamp, str)
        or not re.match(rf"\d{{4}}-\d\d-\d\d{time_pattern}", timestamp, re.DOTALL)
    ):
        return False
    try:
        return bool(date.fromisoformat(timestamp[:10]))
    except ValueError:
        return False


def get_expected_parse_result(dataset, text):
    try:
        document = json.loads(text, parse_constant=of_type)
        if type(document) is not dict:
            return "bad_json", None
        parents = [([], entry) for entry in get_entries(document, "included")]
        points = list(
            get_entries_with_titles(
                (
                    get_entries_with_titles(parents, "content")
                    if dataset == "exchanges"
                    else parents
                ),
                "values",
            )
        )
        for _, entry in points:
            of_type(entry.get("value"), int, float)
            of_type(
                entry.get("percentage") if dataset == "generation" else None, int, float
            )
    except ValueError:
        return "bad_json", None
    if not all(
        is_valid_point(dataset, titles, entry.get("datetime"))
        for titles, entry in points
    ):
        return "bad_point", None
    return ("ok", len(points)) if points else ("empty", None)


def replace_random_node(value, rng):
    """Return a copy of the JSON value with one node, at a random depth, replaced by a value of arbitrary type."""
    if not isinstance(value, (dict, list)) or rng.random() < 0.15:
        return rng.choice(REPLACEMENT_VALUES)
    key = (
        rng.choice(list(value))
        if isinstance(value, dict)
        else rng.randrange(len(value))
    )
    mutated = value.copy()
    mutated[key] = replace_random_node(value[key], rng)
    return mutated


def generate_corrupted_body(dataset, rng):
    two_series = [
        series("a", *[point("2024-02-29T23:59:59.000+01:00", 1.5, percentage=0.2)] * 2)
    ] * 2
    document = {
        "data": {"id": [1]},
        "included": (
            [border("b", *two_series)] if dataset == "exchanges" else two_series
        ),
    }
    if rng.random() < 0.5:
        return json.dumps(replace_random_node(document, rng))
    text = json.dumps(document)
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *'{}[]",:\\ \n09-.eé'])
        + text[position + rng.choice([0, 1, 1, 5]) :]
    )


def test_verdicts_and_point_counts_of_corrupted_bodies_match_reference_parser(spark):
    rng = random.Random(9)
    cases = [
        (dataset, generate_corrupted_body(dataset, rng))
        for dataset in FACT_NAMES
        for _ in range(3000)
    ]
    payloads = make_df(
        spark,
        PAYLOADS,
        [make_response(payload_id, *case) for payload_id, case in enumerate(cases)],
    )
    validated = collect_sorted(
        parse_responses(payloads), "payload_id", "verdict", "point_count"
    )
    for payload_id, *outcome in validated:
        assert tuple(outcome) == get_expected_parse_result(*cases[payload_id]), cases[
            payload_id
        ]
    verdict_counts = Counter(verdict for _, verdict, _ in validated)
    assert all(
        verdict_counts[verdict] > 100
        for verdict in ("ok", "empty", "bad_json", "bad_point")
    )
