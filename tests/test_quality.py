"""Test data quality checks at their thresholds and the resulting repairs."""

from datetime import date

from gridlens.ingest.requests import pending_ranges
from gridlens.plans.editing import apply_audited_updates
from gridlens.plans.reload import replace_observed_range
from gridlens.plans.runs import read_snapshot_facts
from gridlens.quality.completeness import (
    missing_day_ranges,
    check_price_day_completeness,
)
from gridlens.quality.consistency import (
    exchange_balance_check,
    generation_total_check,
    label_variants,
)
from gridlens.quality.outliers import price_outliers
from gridlens.quality.repairs import label_corrections, build_refetch_plan
from gridlens.schema import (
    EXCHANGES,
    FACT_TABLES,
    GENERATION,
    PAYLOADS,
    PRICES,
    ROW_UPDATES,
)
from tests.builders import (
    RUN_TIME,
    body,
    border,
    make_facts,
    seed_store,
    make_df,
    point,
    make_response,
    series,
)
from tests.compare import collect_sorted


def test_gap_counts_only_overlapping_requests(spark):
    facts = make_facts(
        spark, demand=[{"day": f"2026-10-{day}"} for day in (10, 14, 15)]
    )
    bounds = [(10, 10), (10, 11), (13, 20), (14, 20), (13, 11), (14, 11)]
    windows = [(f"2026-10-{first}", f"2026-10-{last}") for first, last in bounds]
    payloads = make_df(
        spark,
        PAYLOADS,
        [make_response(n, "demand", None, window) for n, window in enumerate(windows)],
    )
    assert collect_sorted(missing_day_ranges(facts, payloads)) == [
        ("demand", 1, date(2026, 10, 11), date(2026, 10, 13), 3, 3)
    ]


def test_dst_end_day_requires_25_hours(spark):
    hours = [
        ("2026-10-25", hour * 3600, "+02:00" if hour < 3 else "+01:00", "spot", 1.0)
        for hour in range(24)
    ]
    assert collect_sorted(
        check_price_day_completeness(make_df(spark, PRICES, hours)),
        "points",
        "expected_points",
    ) == [(24, 25)]
    assert check_price_day_completeness(
        make_df(spark, PRICES, [*hours, ("2026-10-25", 7200, "+01:00", "spot", 1.0)])
    ).isEmpty()


def test_generation_total_exactly_at_tolerance_passes(spark):
    details = {
        "2026-01-01": (100.1, 0.995),
        "2026-01-02": (100.100001, 1.0),
        "2026-01-03": (100.0, 0.994999),
    }
    rows = [(day, "Eólica", *values) for day, values in details.items()]
    rows += [(day, "Generación total", 100.0, 1.0) for day in details]
    findings = collect_sorted(
        generation_total_check(make_df(spark, GENERATION, rows)), "day", "finding"
    )
    assert findings == [(date(2026, 1, 2), "sum_off"), (date(2026, 1, 3), "shares_off")]


def test_exchange_balance_exactly_at_tolerance_passes(spark):
    rows = [
        ("2026-01-01", country, flow, value)
        for country, balance in [("at", 0.6), ("beyond", 0.599)]
        for flow, value in [
            ("Exportación", -1.1),
            ("Importación", 2.2),
            ("saldo", balance),
        ]
    ]
    assert collect_sorted(
        exchange_balance_check(make_df(spark, EXCHANGES, rows)), "country"
    ) == [("beyond",)]


def test_price_exactly_eight_spreads_from_median_is_not_an_outlier(spark):
    prices = [50.2] * 10 + [50.3] * 3 + [50.4] * 10 + [51.1, 49.5, 51.11, 49.49]
    df = make_df(
        spark, PRICES, [("2026-01-01", 0, "", "spot", price) for price in prices]
    )
    for max_rows_in_memory in (0, 100):
        outliers = price_outliers(df, max_rows_in_memory=max_rows_in_memory)
        assert collect_sorted(outliers, "price_eur_mwh", "median_price", "spread") == [
            (49.49, 50.3, 0.1),
            (51.11, 50.3, 0.1),
        ]


def test_refetch_plan_merges_adjacent_days_within_window_and_excludes_today(spark):
    loads = [
        ("09-28", "09-28", 1.0),
        ("10-02", "10-03", None),
        ("10-03", "10-04", 1.0),
        ("11-03", "11-03", 1.0),
    ]
    rows = [
        {
            "day": f"2026-{day}",
            "loaded_at": f"2026-{load_day}T06:00",
            "price_eur_mwh": price,
        }
        for day, load_day, price in loads
    ]
    plan = build_refetch_plan(make_facts(spark, prices=rows), RUN_TIME.date())
    assert collect_sorted(
        plan,
        "start_text",
        "end_text",
        "missing_days",
        "provisional_days",
        "incomplete_days",
    ) == [
        ("2026-09-28T00:00", "2026-09-30T23:59", 2, 1, 0),
        ("2026-10-01T00:00", "2026-10-02T23:59", 1, 0, 1),
        ("2026-10-04T00:00", "2026-10-31T23:59", 28, 0, 0),
        ("2026-11-01T00:00", "2026-11-02T23:59", 2, 0, 0),
    ]


def test_refetch_plan_covers_stale_tables_and_incomplete_days_and_is_empty_after_reload(
    spark, store
):
    current_day = "2026-11-02"
    stale_day = "2026-10-30"
    rows = {
        "generation": [(current_day, "Eólica", 1.0)],
        "demand": [(stale_day, "Demanda", 1.0)],
        "exchanges": [(stale_day, "Francia", "saldo", 1.0)],
        "prices": [
            (current_day, hour * 3600, "+01:00", "spot", 1.0) for hour in range(23)
        ],
    }
    facts = read_snapshot_facts(seed_store(store, **rows))
    plan = build_refetch_plan(facts, RUN_TIME.date()).collect()
    assert sorted(
        (r.dataset, str(r.window_start), r.skipped_days, r.incomplete_days)
        for r in plan
    ) == [
        ("demand", "2026-10-31", 3, 0),
        *(
            ("emissions", f"{year}-01-01", 366 if year % 4 == 0 else 365, 0)
            for year in range(2014, 2026)
        ),
        ("emissions", "2026-01-01", 306, 0),
        ("exchanges", "2026-10-31", 3, 0),
        ("prices", current_day, 0, 1),
    ]
    pending = pending_ranges(make_df(spark, PAYLOADS), facts, RUN_TIME.date()).collect()
    assert sum(row.skipped_days for row in plan) == sum(
        row.skipped_days for row in pending
    )

    def make_refetch_response(payload_id, request):
        days = map(
            date.fromordinal,
            range(request.window_start.toordinal(), request.window_end.toordinal() + 1),
        )
        hours = range(24 if request.dataset == "prices" else 1)
        entry = series(
            "spot",
            *(
                point(f"{day}T{hour:02}:00:00.000+01:00")
                for day in days
                for hour in hours
            ),
        )
        return make_response(
            payload_id,
            request.dataset,
            body(border("a", entry) if request.dataset == "exchanges" else entry),
        )

    responses = make_df(
        spark,
        PAYLOADS,
        [make_refetch_response(*request) for request in enumerate(plan)],
    )
    for table in FACT_TABLES[1:]:
        replace_observed_range(responses, store, table, RUN_TIME)
    assert build_refetch_plan(
        read_snapshot_facts(store.snapshot()), RUN_TIME.date()
    ).isEmpty()


def test_label_corrections_remove_all_variants(spark, store):
    labels = [
        ("Úrsalo", "saldo"),
        ("Úrsalo", "saldo"),
        ("ursalo ", "SALDO"),
        (None, "Saldo"),
    ]
    facts = read_snapshot_facts(
        seed_store(
            store,
            exchanges=[("2026-01-01", country, flow, 1.0) for country, flow in labels],
        )
    )
    apply_audited_updates(
        label_corrections(facts, make_df(spark, ROW_UPDATES), RUN_TIME), store, RUN_TIME
    )
    corrected = read_snapshot_facts(store.snapshot())
    assert collect_sorted(corrected[EXCHANGES], "country", "flow") == [
        ("Úrsalo", "saldo")
    ] * 3 + [(None, "saldo")]
    assert label_variants(corrected).isEmpty()
