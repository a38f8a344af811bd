"""Test that reports include measures far outside the decimal range without failing."""

from datetime import date

import pytest

from gridlens.analysis.generation import energy_mix_by_year, renewable_share_rolling
from gridlens.catalog import ready_made_queries
from gridlens.plans.routine import daily_run
from gridlens.plans.runs import run_concurrently
from gridlens.quality.outliers import price_outliers
from gridlens.schema import FACT_TABLES, GENERATION, PAYLOADS, PRICES
from tests.builders import (
    RUN_TIME,
    body,
    seed_store,
    make_df,
    point,
    make_response,
    series,
)
from tests.compare import collect_sorted
from tests.messy_data import write_data_folder

QUERIES_WITH_EXACT_SUMS = """
    area_annual_breakdown generation_headlines price_headlines peak_valley_headlines exchange_headlines results_page
    report_restatement generation_total_check exchange_balance_check price_outliers energy_mix_by_year
    renewable_share_rolling leading_source_streaks emission_intensity partner_ranking renewable_price_effect
""".split()


def test_queries_with_exact_sums_handle_extreme_values(spark, messy, tmp_path):
    extremes = [1e20, -3e25, 1e-19, 9.9e15, 1e150, 5e-324]
    tables = dict(messy)
    for table in FACT_TABLES:
        indexed_rows = enumerate(messy[table.name])
        tables[table.name] = [
            row if i % 7 else {**row, table.measure: extremes[i % 6]}
            for i, row in indexed_rows
        ]
    data_dir = str(write_data_folder(tmp_path, tables))
    queries = ready_made_queries()
    assert all(
        run_concurrently(
            spark,
            (
                lambda query=queries[name]: query(spark, data_dir).collect()
                for name in QUERIES_WITH_EXACT_SUMS
            ),
        )
    )


def test_rolling_share_stays_exact_after_extreme_daily_value(spark):
    rows = [
        ("2026-01-01", "Nuclear", 1e20),
        ("2026-03-01", "Eólica", 0.1),
        ("2026-03-01", "Nuclear", 0.3),
    ]
    shares = collect_sorted(
        renewable_share_rolling(make_df(spark, GENERATION, rows)),
        "day",
        "pct_30_days",
        "pct_365_days",
    )
    assert shares[1] == (date(2026, 3, 1), 25.0, 1e-19)


@pytest.mark.parametrize("max_rows_in_memory", [0, 100])
def test_detects_price_outliers_at_any_scale(spark, max_rows_in_memory):
    scales = {"huge": 2.0**70, "plain": 1.0, "tiny": 2.0**-70}
    rows = [
        ("2026-01-01", 0, "", name, n * scale)
        for name, scale in scales.items()
        for n in [*[1, 2, 3] * 8, 2**70]
    ]
    outliers = price_outliers(
        make_df(spark, PRICES, rows), max_rows_in_memory=max_rows_in_memory
    )
    expected = [
        (name, 2**70 * scale, 2 * scale, scale) for name, scale in scales.items()
    ]
    assert (
        collect_sorted(outliers, "series", "price_eur_mwh", "median_price", "spread")
        == expected
    )


def test_daily_run_publishes_after_loading_extreme_value(spark, store, output):
    seed_store(store)
    response_body = body(series("Eólica", point("2026-11-02", 1e20)))
    payloads = make_df(
        spark,
        PAYLOADS,
        [
            make_response(1, "generation", response_body),
            make_response(2, "prices", response_body),
        ],
    )
    cells = daily_run(payloads, store, output, RUN_TIME)
    assert collect_sorted(
        cells.filter("column_name = 'total_generation'"), "number_value"
    ) == [(1e20,)]
