"""Tests for the analysis queries against hand-computed results."""

from datetime import date, datetime

from gridlens.analysis.coupling import coupled_areas
from gridlens.analysis.demand import demand_year_over_year
from gridlens.analysis.generation import leading_source_streaks, renewable_share_rolling
from gridlens.analysis.intraday import daily_peak_valley, negative_price_episodes
from gridlens.analysis.trade import exchange_value
from gridlens.schema import DEMAND, EXCHANGES, GENERATION, PRICES
from tests.builders import make_df
from tests.compare import collect_sorted


def test_rolling_windows_span_calendar_days_not_rows(spark):
    rows = [
        ("2026-01-01", "Eólica", 10.0),
        ("2026-01-30", "Nuclear", 30.0),
        ("2026-01-31", "Nuclear", 60.0),
    ]
    shares = renewable_share_rolling(make_df(spark, GENERATION, rows))
    assert [row[2:] for row in collect_sorted(shares)] == [
        (100.0, 100.0, 100.0, 1),
        (0.0, 25.0, 25.0, 2),
        (0.0, 0.0, 10.0, 3),
    ]


def test_streak_ends_at_missing_day_but_not_year_boundary(spark):
    rows = [(day, "Eólica", 1.0) for day in ("2025-12-31", "2026-01-01", "2026-01-03")]
    streaks = leading_source_streaks(make_df(spark, GENERATION, rows))
    assert collect_sorted(streaks, "first_day", "days") == [
        (date(2025, 12, 31), 2),
        (date(2026, 1, 3), 1),
    ]


def test_leap_day_has_no_previous_year_match(spark):
    mwh_by_day = {
        "2023-02-28": 10.0,
        "2023-03-01": 99.0,
        "2024-02-28": 12.0,
        "2024-02-29": 99.0,
    }
    monthly_df = demand_year_over_year(
        make_df(
            spark, DEMAND, [(day, "Demanda", mwh) for day, mwh in mwh_by_day.items()]
        )
    )
    assert collect_sorted(
        monthly_df.filter("year = 2024"), "days", "matched_days", "pct_of_previous_year"
    ) == [(2, 1, 120.0)]


def test_price_is_forward_filled_for_seven_days_and_never_backfilled(spark):
    prices = make_df(spark, PRICES, [("2026-01-10", 0, "", "spot", 50.0)])
    days = [date(2026, 1, day) for day in (9, 10, 17, 18)]
    exports = make_df(
        spark, EXCHANGES, [(day, "Francia", "Exportación", -2.0) for day in days]
    )
    assert collect_sorted(exchange_value(exports, prices)) == [
        (2026, "Francia", 200.0, 0.0, 200.0, 1, 2)
    ]


def test_equally_priced_windows_tie_despite_floating_point_error(spark):
    rows = [
        ("2026-01-01", hour * 3600, "", "spot", price)
        for hour, price in enumerate([0.3, 0.1, 0.2, 0.7] * 3)
    ]
    assert collect_sorted(
        daily_peak_valley(make_df(spark, PRICES, rows)), "peak_hour", "valley_hour"
    ) == [(0, 0)]


def test_negative_price_episode_spans_dst_transition_and_uses_latest_row(spark):
    points = [
        (1, "+02:00", -1.0),
        (2, "+02:00", 0.0),
        (2, "+01:00", -5.0),
        (3, "+01:00", -9.0),
        (3, "+01:00", 1.0),
    ]
    rows = [
        ("2026-10-25", hour * 3600, offset, "spot", price)
        for hour, offset, price in points
    ]
    assert collect_sorted(negative_price_episodes(make_df(spark, PRICES, rows))) == [
        (
            1,
            "spot",
            datetime(2026, 10, 24, 23),
            datetime(2026, 10, 25, 1),
            3,
            -5.0,
            -2.0,
        )
    ]


def test_area_coupling_is_transitive_only_within_a_year(spark):
    areas_by_day = {
        "2025-01-01": [3, 2],
        "2025-01-02": [2, 1],
        "2025-01-03": [4],
        "2026-01-01": [3, 4],
    }
    rows = [
        {
            "area_id": area,
            **dict(
                zip(PRICES.data_columns, (day, hour * 3600, "+01:00", "spot", hour))
            ),
        }
        for day, areas in areas_by_day.items()
        for area in areas
        for hour in [*range(24), *range(area)]
    ]
    assert collect_sorted(coupled_areas(make_df(spark, PRICES, rows))) == [
        (2025, 1, 1, 3, 1),
        (2025, 2, 1, 3, 2),
        (2025, 3, 1, 3, 1),
        (2025, 4, 4, 1, 0),
        (2026, 3, 3, 2, 1),
        (2026, 4, 3, 2, 1),
    ]
