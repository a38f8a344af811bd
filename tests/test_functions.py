import random
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.functions.amounts import (
    to_amount,
    as_double,
    exact_sum,
    leader,
    rounded_quotient,
)
from gridlens.functions.dates import (
    epoch_second,
    hours_in_day,
    is_valid_time,
    parse_date,
    time_band,
    time_in_seconds,
    epoch_to_utc_timestamp,
)
from gridlens.functions.expressions import literal, aliased_columns, has_multiple_values
from gridlens.functions.labels import capitalized, matches
from gridlens.functions.numbers import parse_double
from gridlens.functions.python import folded, json_members


def evaluate(spark, expression, values, data_type="STRING"):
    """Evaluate an expression over a column ``x`` containing ``values`` and return the results as a list."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    result = (
        df.selectExpr(expression)
        if isinstance(expression, str)
        else df.select(expression)
    )
    return [value for (value,) in result.collect()]


def assert_maps(spark, expression, cases, data_type="STRING"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def printed(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("1e-18"), ROUND_HALF_UP)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e15, 1e15) | st.integers(-(10**9), 10**9).map(lambda n: n / 1000),
        min_size=20,
    )
)
def test_exact_sum_matches_sum_of_decimal_representations(spark, values):
    with localcontext(prec=60):
        assert evaluate(spark, f"{exact_sum('x')}.exact", values, "DOUBLE") == [
            sum(map(printed, values))
        ]


def test_exact_sum_skips_nulls_and_is_null_without_values(spark):
    assert evaluate(spark, exact_sum("x"), [0.1, None, 0.2], "DOUBLE") == [
        (Decimal("0.3"), 0.0)
    ]
    assert evaluate(spark, exact_sum("x"), [None], "DOUBLE") == [None]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1e20, 0.1, -1e20, 0.2], 0.3),
        ([1e-19, 3e-19], 4e-19),
        ([9e15] * 2000, 1.8e19),
        ([1e308, 1.0], 1e308),
    ],
)
def test_exact_sum_handles_values_outside_decimal_range(spark, values, expected):
    assert evaluate(spark, as_double(exact_sum("x")), values, "DOUBLE") == [
        pytest.approx(expected, rel=1e-15, abs=0)
    ]


@pytest.mark.parametrize(
    ("to_even", "rounding"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_rounded_quotient_avoids_double_rounding(spark, to_even, rounding):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-999, 999)) / 100, Decimal(rng.choice([-8, -2, 2, 3, 40])))
        for _ in range(300)
    ]
    pairs.append((Decimal("1004999999.9"), Decimal(10**9)))
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "a DECIMAL(38, 18), b DECIMAL(38, 18)"
    )
    result = [
        value
        for (value,) in df.selectExpr(
            rounded_quotient("a", "b", to_even=to_even)
        ).collect()
    ]
    assert result == [
        *((a / b).quantize(Decimal("0.01"), rounding) for a, b in pairs),
        None,
    ]


def test_parse_double_accepts_only_finite_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", " 1", "1\n", "", "n/d", None]
    )
    assert_maps(
        spark,
        parse_double("x"),
        {"15": 15.0, "-.5": -0.5, "1.5E+01": 15.0, "+2.": 2.0, **invalid_cases},
    )


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-9",
            "2024-02",
            "0000-01-01",
            "2024-02-29 ",
            "2024-02-29T",
            None,
        ]
    )
    assert_maps(
        spark, parse_date("x"), {"2024-02-29": date(2024, 2, 29), **invalid_cases}
    )


def test_time_parsing_accepts_only_valid_times(spark):
    invalid_cases = dict.fromkeys(
        ["24:00:00", "12:60:00", "12:00:60", "1:00:00", "12:00", ""]
    )
    seconds_expr = f"IF({is_valid_time('x')}, {time_in_seconds('x')}, NULL)"
    assert_maps(
        spark, seconds_expr, {"00:00:00": 0, "23:59:59": 86399, **invalid_cases}
    )


def test_time_bands_end_on_minute_boundary(spark):
    cases = {
        0: "h00_07",
        28740: "h00_07",
        28770: None,
        28800: "h08_09",
        86340: "h22_23",
        86341: None,
        None: None,
    }
    assert_maps(spark, time_band("x"), cases, "INT")


def test_hours_in_day_reflects_dst_on_last_sundays_of_march_and_october(spark):
    cases = {
        date(2024, 3, 31): 23,
        date(2024, 3, 24): 24,
        date(2026, 10, 25): 25,
        date(2026, 9, 27): 24,
    }
    assert_maps(spark, hours_in_day("x"), cases, "DATE")


def test_utc_offset_disambiguates_repeated_dst_hour(spark):
    timestamp_expr = epoch_to_utc_timestamp(
        epoch_second("DATE '2024-10-27'", "7200", "x")
    )
    utc_times = {"+02:00": (0, 0), "+01:00": (1, 0), "-03:30": (5, 30)}
    cases = {
        offset: datetime(2024, 10, 27, *time) for offset, time in utc_times.items()
    }
    assert_maps(spark, timestamp_expr, cases)


def test_labels_match_ignoring_case_only(spark):
    non_matches = dict.fromkeys(
        ["Eolica", "Eólica", "Eólica ", "Eólica\n", "aXb'", ""], False
    )
    assert_maps(
        spark,
        matches("x", "Eólica", "a.b'"),
        {"EÓLICA": True, "A.B'": True, None: None, **non_matches},
    )


def test_only_the_first_letter_is_capitalized(spark):
    assert_maps(
        spark,
        capitalized("x"),
        {"reino UNIDO": "Reino unido", "úRSALO": "Úrsalo", " a": " a", "": ""},
    )


def test_folding_normalizes_accents_case_and_spaces(spark):
    assert_maps(
        spark,
        folded("x"),
        {" Solar  TÉRMICA ": "solar termica", "Eólica": "eolica", "a\tb": "a\tb"},
    )


def test_json_members_are_counted_at_any_depth(spark):
    bodies = ['{"a":[[{"b":1}],{"b":null},2],"a":true}', "[{}]", '{"a":NaN}']
    members, *other_results = evaluate(spark, json_members("x"), bodies)
    assert sorted(members) == [
        ("a", "array", 1),
        ("a", "boolean", 1),
        ("a.b", "null", 1),
        ("a.b", "number", 1),
    ]
    assert other_results == [[], []]


def test_json_members_handles_nesting_beyond_recursion_limit(spark):
    nested_json = (
        '{"a":'
        + "[" * 30_000
        + '{"b":"]\\"{","c":[]},0,{"b":1}'
        + "]" * 30_000
        + ',"d":{}}'
    )
    members, *malformed_results = evaluate(
        spark,
        json_members("x"),
        [
            nested_json,
            nested_json[:-1],
            nested_json + "]",
            nested_json.replace(",0,", ",,"),
        ],
    )
    expected = [
        ("a", "array"),
        ("a.b", "number"),
        ("a.b", "string"),
        ("a.c", "array"),
        ("d", "object"),
    ]
    assert sorted(members) == [(*member, 1) for member in expected]
    assert malformed_results == [[], [], []]


def test_literals_round_trip_including_quotes_and_backslashes(spark):
    values = ["it's a \\ 'label'", date(2024, 2, 29), datetime(2026, 9, 6, 0, 30, 0, 1)]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_leader_ranks_nulls_last_and_breaks_ties_by_label(spark):
    df = spark.createDataFrame(
        [("a", None), ("É", -1.0), ("z", -1.0)], "label STRING, amount DOUBLE"
    )
    assert tuple(
        df.agg(*aliased_columns(top=leader("label", to_amount("amount")))).first().top
    ) == ("z", (-1, 0.0))


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1.0, 1.0], False), ([None, None], False), ([1.0, None], True)],
)
def test_has_multiple_values_treats_null_as_distinct_value(spark, values, expected):
    assert evaluate(spark, has_multiple_values("x"), values, "DOUBLE") == [expected]
