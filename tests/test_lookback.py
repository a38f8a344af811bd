"""Tests for the daily load with a lookback window that reloads existing days. All rows and responses are synthetic."""

import pytest

from gridlens.plans.daily import load_with_lookback
from gridlens.plans.loading import LOAD_LOG
from gridlens.schema import PAYLOADS
from tests.builders import RUN_TIME, make_daily_response, seed_store, make_df
from tests.compare import collect_sorted
from tests.interruptions import stopping_after_commit


def test_failed_refresh_is_skipped_and_only_failure_on_new_days_stops_area_load(
    spark, store
):
    seed_store(
        store,
        generation=[
            (day, "old", 100.0)
            for day in ("2026-10-25", "2026-10-26", "2026-10-27", "2026-11-01")
        ],
    )
    responses = [
        make_daily_response(1, "generation", "2026-10-25"),
        make_daily_response(2, "generation", "2026-11-01", "2026-11-03", status=503),
        make_daily_response(3, "generation", "2026-10-26"),
        make_daily_response(4, "generation", "2026-11-02", status=503),
        make_daily_response(5, "generation", "2026-10-27"),
        make_daily_response(6, "generation", "2026-10-27", area_id=2),
        make_daily_response(7, "generation", "2026-10-28", area_id=2, status=503),
    ]
    payloads = make_df(spark, PAYLOADS, responses)
    with stopping_after_commit():
        load_with_lookback(payloads, store, RUN_TIME)
    summary = load_with_lookback(payloads, store, RUN_TIME)
    assert collect_sorted(
        summary,
        "area_id",
        "row_count",
        "new_rows",
        "removed_rows",
        "value_sum",
        "stopped_at",
    ) == [
        (1, 4, 1, 1, 303.0, 4),
        (2, 1, 1, 0, 6.0, 7),
    ]
    assert dict(
        collect_sorted(store.snapshot().read(LOAD_LOG), "payload_id", "outcome")
    ) == {
        2: "skipped",
        3: "applied",
        4: "stopped",
        5: "not_reached",
        6: "applied",
        7: "stopped",
    }


def test_rejects_negative_lookback(spark, store):
    seed_store(store)
    with pytest.raises(ValueError, match="leave days out"):
        load_with_lookback(make_df(spark, PAYLOADS), store, RUN_TIME, lookback_days=-1)
