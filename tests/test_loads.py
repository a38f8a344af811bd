import random
from datetime import date, timedelta

import pytest

from gridlens.ingest.requests import backfill_request_plan, pending_ranges
from gridlens.operators import sizing
from gridlens.plans.backfill import backfill
from gridlens.plans.daily import daily_load, resume_load
from gridlens.plans.loading import LOAD_LOG, QUARANTINE
from gridlens.plans.publish import COVERAGE
from gridlens.plans.reload import (
    append_with_ids,
    replace_calendar_range,
    replace_observed_range,
    upsert_on_natural_key,
)
from gridlens.plans.runs import Run
from gridlens.schema import DEMAND, EMISSIONS, GENERATION, PAYLOADS, PRICES
from tests.builders import (
    RUN_TIME,
    make_daily_response,
    make_facts,
    seed_store,
    make_df,
    make_response,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.interruptions import stopping_after_commit, stopping_at_write_of


def old(*days):
    return [(day, "old", 0.0) for day in days]


def read_days_and_values(store, table):
    return [
        (str(day), value)
        for day, value in collect_sorted(
            store.snapshot().read(table), "day", table.measure
        )
    ]


def test_replace_observed_range_overwrites_full_range_and_drops_empty_partition(
    spark, store
):
    before = seed_store(
        store,
        demand=old(
            "2023-12-31", "2024-01-30", "2024-01-31", "2024-02-15", "2024-03-02", None
        ),
    )
    payloads = make_df(
        spark,
        PAYLOADS,
        [make_daily_response(7, "demand", "2024-01-31", "2024-03-01", "2024-03-01")],
    )
    replace_observed_range(payloads, store, DEMAND, RUN_TIME)

    after = store.snapshot()
    assert collect_sorted(after.read(DEMAND), "id", "payload_id", "loaded_at") == [
        *((retained_id, None, None) for retained_id in (1, 2, 5, 6)),
        *((inserted_id, 7, RUN_TIME) for inserted_id in (7, 8, 9)),
    ]
    assert after.periods(DEMAND) == {0, 202312, 202401, 202403}
    assert after.folders(DEMAND, [0, 202312]) == before.folders(DEMAND, [0, 202312])
    assert after.folders(DEMAND, [202403])[0] == before.folders(DEMAND, [202403])[0]


@pytest.mark.parametrize("by_calendar", [False, True], ids=["observed", "calendar"])
def test_batch_replace_matches_sequential_replace(
    spark, store, monkeypatch, uncoalesced, by_calendar
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(6)

    def random_date_near_year_boundary(year):
        return date(year, 1, 1) + timedelta(rng.choice([0, 365]) + rng.randint(-20, 20))

    rows = [
        (
            rng.randint(1, 3),
            random_date_near_year_boundary(rng.randint(2020, 2024)),
            0.0,
        )
        for _ in range(300)
    ]
    seed_store(
        store,
        demand=[
            {"area_id": area, "day": day, "value_mwh": value}
            for area, day, value in rows
        ],
    )
    fetches = []
    for payload_id in range(1, 16):
        year = rng.randint(2020, 2024)
        days = [random_date_near_year_boundary(year) for _ in range(rng.randint(1, 4))]
        fetches.append(
            (
                RUN_TIME - timedelta(hours=rng.randint(0, 3)),
                payload_id,
                rng.randint(1, 3),
                year,
                days,
            )
        )
    payloads = [
        make_daily_response(
            response_id,
            "demand",
            *days,
            window=(f"{year}-01-01", f"{year}-12-31"),
            area_id=area,
            fetched_at=fetched_at,
        )
        for fetched_at, response_id, area, year, days in fetches
    ]

    ordered_fetches = sorted(fetches)
    if by_calendar:
        ordered_fetches = sorted(
            {fetch[2:4]: fetch for fetch in ordered_fetches}.values(),
            key=lambda fetch: fetch[3],
        )
    for _, payload_id, area, year, days in ordered_fetches:
        first_day, last_day = (
            (date(year, 1, 1), date(year, 12, 31))
            if by_calendar
            else (min(days), max(days))
        )
        rows = [
            row
            for row in rows
            if not (row[0] == area and first_day <= row[1] <= last_day)
        ]
        rows += [(area, day, float(payload_id)) for day in days]

    replace_range = replace_calendar_range if by_calendar else replace_observed_range
    result = replace_range(make_df(spark, PAYLOADS, payloads), store, DEMAND, RUN_TIME)
    assert_same_rows(collect_sorted(result, "area_id", "day", "value_mwh"), rows)
    assert store.snapshot().read(DEMAND).select("id").distinct().count() == len(rows)


def test_ids_start_at_one_and_are_never_reused(spark, store):
    seed_store(store)
    payloads = make_df(
        spark, PAYLOADS, [make_daily_response(1, "demand", "2024-01-02", "2024-01-01")]
    )
    assert collect_sorted(
        append_with_ids(payloads, store, DEMAND, RUN_TIME), "id", "day"
    ) == [
        (1, date(2024, 1, 2)),
        (2, date(2024, 1, 1)),
    ]
    replace_observed_range(payloads, store, DEMAND, RUN_TIME)
    assert collect_sorted(store.snapshot().read(DEMAND), "id") == [(3,), (4,)]


def test_upsert_is_idempotent(spark, store):
    seed_store(
        store,
        emissions=[
            ("2024-01-01", "new", 5.0),
            ("2024-01-01", "new", 1.0),
            ("2024-01-01", None, 5.0),
        ],
    )
    payloads = make_df(
        spark,
        PAYLOADS,
        [make_daily_response(1, "emissions", "2024-01-01", "2024-02-01")],
    )
    first_result = upsert_on_natural_key(payloads, store, EMISSIONS, RUN_TIME)
    assert collect_sorted(first_result, "kept_id", "old_value", "action") == [
        (1, 5.0, "updated"),
        (2, None, "unchanged"),
        (3, None, "unchanged"),
        (None, None, "inserted"),
    ]
    second_result = upsert_on_natural_key(payloads, store, EMISSIONS, RUN_TIME)
    assert collect_sorted(second_result, "kept_id", "action") == [
        (row_id, "unchanged") for row_id in (1, 2, 3, 4)
    ]


@pytest.fixture
def pending(spark, store):
    """Seed generation through November 1 and demand through October 30; return payloads including a failed emissions request."""
    seed_store(store, generation=old("2026-11-01"), demand=old("2026-10-30"))
    payloads = [
        make_daily_response(1, "prices", "2026-11-02"),
        make_daily_response(2, "emissions", "2026-11-02", status=503),
        make_daily_response(3, "generation", "2026-11-02"),
        make_daily_response(4, "demand", "2026-10-31"),
        make_daily_response(5, "demand", "2026-11-03"),
        make_daily_response(6, "demand", "2026-11-02", "2026-11-03"),
        make_response(7, "generation", "{}", ("2026-11-03", "2026-11-03")),
    ]
    return make_df(spark, PAYLOADS, payloads)


def test_failed_response_stops_area_load_and_is_logged(store, pending, caplog):
    summary = daily_load(pending, store, RUN_TIME)
    assert collect_sorted(
        summary, "table_name", "row_count", "new_rows", "stopped_at"
    ) == [
        ("demand", 3, 2, 2),
        ("generation", 2, 1, 2),
    ]
    assert dict(
        collect_sorted(store.snapshot().read(LOAD_LOG), "payload_id", "outcome")
    ) == {
        1: "not_reached",
        2: "stopped",
        3: "applied",
        5: "applied",
        6: "applied",
        7: "empty",
    }
    assert collect_sorted(store.snapshot().read(GENERATION), "id") == [(1,), (2,)]
    assert collect_sorted(store.snapshot().read(DEMAND), "id") == [(1,), (3,), (4,)]
    assert "verdict bad_status had the outcome stopped" in caplog.text


def test_rejects_run_time_earlier_than_last_run(store, pending):
    Run(store, "daily_load", RUN_TIME).commit("load", [])
    with pytest.raises(ValueError, match="already run"):
        daily_load(pending, store, RUN_TIME - timedelta(days=1))


def test_lookback_loads_days_before_watermark(store, pending):
    daily_load(pending, store, RUN_TIME, lookback_days=2)
    assert ("2026-10-31", 4.0) in read_days_and_values(store, DEMAND)


def test_resume_load_recovers_skipped_days_and_finishes_remaining_tables_on_restart(
    store, pending
):
    with stopping_at_write_of("prices"):
        resume_load(pending, store, RUN_TIME)
    committed_folders = store.snapshot().folders(DEMAND)
    assert read_days_and_values(store, PRICES) == []

    summary = resume_load(pending, store, RUN_TIME)
    assert store.snapshot().folders(DEMAND) == committed_folders
    assert [
        (name, str(day), *counts)
        for name, _, day, *counts, _ in collect_sorted(summary)
    ] == [
        ("demand", "2026-10-31", 3, 0, 3, 4),
        ("emissions", "2014-01-01", 0, 1, 0, 0),
        ("generation", "2026-11-02", 1, 0, 1, 2),
        ("prices", "2014-01-01", 1, 0, 1, 1),
    ]
    assert collect_sorted(
        store.snapshot().read(QUARANTINE), "payload_id", "verdict"
    ) == [(2, "bad_status")]


def test_backfill_skips_failed_windows_and_is_idempotent_on_restart(spark, store):
    seed_store(
        store,
        demand=old(
            "2022-05-05", "2023-05-05", "2024-05-05", "2024-06-06", "2025-05-05"
        ),
    )

    def make_year_window(year):
        return f"{year}-01-01", f"{year}-12-31"

    payloads = [
        make_daily_response(1, "demand", "2022-01-01", window=make_year_window(2022)),
        make_daily_response(
            2, "demand", "2023-01-01", window=make_year_window(2023), status=500
        ),
        make_daily_response(
            3, "demand", "2024-01-02", "2023-12-31", window=make_year_window(2024)
        ),
        make_response(4, "demand", "{}", make_year_window(2025)),
    ]
    with stopping_after_commit():
        backfill(make_df(spark, PAYLOADS, payloads), store, RUN_TIME, first_year=2023)
    report = backfill(
        make_df(spark, PAYLOADS, payloads), store, RUN_TIME, first_year=2023
    )

    assert collect_sorted(
        report, "window_start", "outcome", "rows_loaded", "rows_before", "rows_after"
    ) == [
        (date(2023, 1, 1), "failed", 0, 1, 2),
        (date(2024, 1, 1), "loaded", 2, 2, 1),
        (date(2025, 1, 1), "empty", 0, 1, 1),
    ]
    assert (
        store.snapshot()
        .read(COVERAGE)
        .filter("table_name = 'demand'")
        .first()
        .row_count
        == 5
    )


def test_pending_ranges_cover_full_history_for_empty_table_and_omit_up_to_date_table(
    spark,
):
    facts = make_facts(spark, generation=old("2026-11-03"), demand=old("2026-10-31"))
    ranges = {
        row.table_name: row
        for row in pending_ranges(
            make_df(spark, PAYLOADS), facts, RUN_TIME.date()
        ).collect()
    }
    assert "generation" not in ranges
    assert ranges["prices"].start_text == "2014-01-01T00:00"
    assert (ranges["demand"].days, ranges["demand"].skipped_days) == (3, 3)


def test_last_backfill_window_is_not_truncated(spark):
    plan = backfill_request_plan(
        make_df(spark, PAYLOADS),
        make_facts(spark, demand=old(None)),
        date(2024, 2, 10),
        2024,
    )
    assert collect_sorted(
        plan.filter("dataset IN ('demand', 'prices')"),
        "dataset",
        "end_text",
        "due_days",
    ) == [
        ("demand", "2024-12-31T23:59", 41),
        ("prices", "2024-01-31T23:59", 31),
        ("prices", "2024-02-29T23:59", 10),
    ]
