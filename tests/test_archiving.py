"""Tests for splitting responses into retained and archived sets. All responses are synthetic."""

from datetime import date
from functools import partial

import pytest
from gridlens.operators import sizing
from gridlens.plans.archiving import (
    ARCHIVED_PAYLOADS,
    RETAINED_PAYLOADS,
    archive_responses,
)
from gridlens.schema import PAYLOADS
from gridlens.sources.folders import read_table
from gridlens.sources.store import Store
from tests.builders import make_daily_response, make_df, make_response
from tests.compare import collect_sorted
from tests.interruptions import stopping_after_commit, stopping_at_write_of

RESPONSES = [
    make_daily_response(1, "demand", "2024-01-01", "2024-01-03"),
    make_daily_response(2, "demand", "2024-01-01"),
    make_daily_response(3, "demand", "2024-01-01", "2024-01-01"),
    make_daily_response(4, "demand", "2024-01-03"),
    make_daily_response(5, "demand", "2024-01-02", fetched_at="2026-01-01T00:00"),
    make_daily_response(6, "demand", "2024-01-02", status=503),
    make_response(7, "demand", "{}"),
    make_daily_response(8, "demand", "2024-01-02", area_id=2),
]
EXPECTED_STATES = [
    (1, "live", 1, 0),
    (2, "superseded", 0, 0),
    (3, "live", 1, 2),
    (4, "live", 1, 1),
    (5, "superseded", 0, 0),
    (6, "rejected", 0, 0),
    (7, "empty", 0, 0),
    (8, "live", 1, 1),
]


@pytest.fixture
def kept(spark, tmp_path):
    return Store(spark, str(tmp_path / "kept"))


@pytest.fixture
def archive(spark, tmp_path):
    return Store(spark, str(tmp_path / "archive"))


@pytest.fixture
def split(spark, kept, archive):
    def archive_and_collect_states(rows):
        return collect_sorted(
            archive_responses(make_df(spark, PAYLOADS, rows), kept, archive).drop(
                "dataset", "area_id"
            )
        )

    return archive_and_collect_states


@pytest.mark.parametrize("is_large", [False, True])
def test_each_response_is_written_intact_exactly_once(
    spark, split, kept, archive, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(sizing, "MIN_BYTES_PER_CORE", 0)
    assert split(RESPONSES + RESPONSES[:2]) == EXPECTED_STATES
    retained_df = read_table(spark, kept.root, PAYLOADS)
    assert collect_sorted(retained_df, "payload_id") == [(1,), (3,), (4,), (8,)]
    combined_df = retained_df.union(archive.snapshot().read(ARCHIVED_PAYLOADS))
    assert collect_sorted(combined_df, *PAYLOADS.columns) == collect_sorted(
        make_df(spark, PAYLOADS, RESPONSES)
    )


def test_counts_days_in_arbitrarily_long_date_ranges(split):
    long_range_response = make_daily_response(
        1, "demand", "1969-12-30", "2024-02-29", "9999-12-31"
    )
    leap_year_response = make_daily_response(2, "demand", "2024-01-01", "2024-12-31")
    total_days = (date(9999, 12, 31) - date(1969, 12, 30)).days + 1
    assert split([long_range_response, leap_year_response]) == [
        (1, "live", total_days - 366, 2),
        (2, "live", 366, 2),
    ]


def test_incremental_runs_need_only_new_responses(split):
    assert split(RESPONSES[:2]) == [(1, "live", 2, 1), (2, "live", 1, 1)]
    assert split(RESPONSES[2:]) == EXPECTED_STATES
    assert split([]) == EXPECTED_STATES


@pytest.mark.parametrize(
    "stopping",
    [partial(stopping_at_write_of, ARCHIVED_PAYLOADS.name), stopping_after_commit],
)
def test_restart_does_not_lose_or_duplicate_responses(split, kept, stopping):
    split(RESPONSES[:2])
    with stopping():
        split(RESPONSES[2:])
    assert collect_sorted(kept.snapshot().read(RETAINED_PAYLOADS), "payload_id") == [
        (1,),
        (2,),
    ]
    assert split(RESPONSES[2:]) == EXPECTED_STATES
