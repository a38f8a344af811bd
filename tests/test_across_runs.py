"""Tests for multiple runs and job types sharing a store, and for how much data incremental runs read and write."""

from datetime import date, datetime, timedelta

import pytest

from gridlens.operators import sizing
from gridlens.operators.replacement import get_last_overwrite_per_day
from gridlens.plans.backfill import backfill
from gridlens.plans.daily import daily_load, resume_load
from gridlens.plans.editing import REFUSED_EDITS, apply_audited_updates
from gridlens.plans.intake import Landing
from gridlens.plans.reload import append_with_ids, replace_observed_range
from gridlens.plans.upkeep import build_price_summary, deduplicate, update_price_summary
from gridlens.quality.repairs import query_label_corrections
from gridlens.schema import AUDIT_LOG, DEMAND, PAYLOADS, PRICES, ROW_UPDATES
from gridlens.sources.folders import read_table, stream_table
from gridlens.sources.landing import write_landing
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Snapshot
from gridlens.streaming.incidents import FETCH_INCIDENTS, stream_fetch_incidents
from gridlens.streaming.load import stream_load
from gridlens.streaming.summaries import BAND_PRICES, stream_band_prices
from tests.builders import (
    RUN_TIME,
    make_daily_response,
    edit,
    seed_store,
    make_df,
    make_response,
    write_parquet_file,
)
from tests.compare import collect_sorted
from tests.metering import count_shuffled_rows

YEAR_RANGE = ("2026-01-01", "2026-12-31")


@pytest.fixture
def arriving(spark, tmp_path):
    """Provide a function that writes rows to a new Parquet file and returns a stream over all the table's files."""

    def append_and_stream(table, *rows):
        folder = tmp_path / "arrivals" / f"{table.name}.parquet"
        write_parquet_file(
            folder / f"{len(list(folder.glob('*')))}.parquet", table, rows
        )
        return stream_table(spark, str(folder.parent), table)

    return append_and_stream


def reload_demand(payloads, store, run_time):
    return replace_observed_range(payloads, store, DEMAND, run_time)


@pytest.mark.parametrize(
    ("load", "window"),
    [(reload_demand, None), (resume_load, None), (backfill, YEAR_RANGE)],
)
def test_stale_streamed_response_does_not_overwrite_batch_load(
    spark, store, arriving, load, window
):
    seed_store(store)
    load(
        make_df(
            spark,
            PAYLOADS,
            [make_daily_response(2, "demand", "2026-01-01", window=window)],
        ),
        store,
        RUN_TIME,
    )
    stale_response = make_daily_response(
        1, "demand", "2025-12-31", "2026-01-01", fetched_at="2026-01-02T05:00"
    )
    stream_load(arriving(PAYLOADS, stale_response), store)
    rows = collect_sorted(store.snapshot().read(DEMAND), "day", "payload_id")
    assert rows == [(date(2025, 12, 31), 1), (date(2026, 1, 1), 2)]


def test_append_is_idempotent(spark, store):
    seed_store(store)
    payloads = make_df(
        spark, PAYLOADS, [make_daily_response(1, "demand", "2026-01-01")]
    )
    first_result, second_result = (
        collect_sorted(append_with_ids(payloads, store, DEMAND, RUN_TIME))
        for _ in range(2)
    )
    assert first_result == second_result and store.snapshot().read(DEMAND).count() == 1


def test_rejects_stale_edit_and_reused_update_id(spark, store):
    seed_store(store, demand=[("2026-01-01", "Demanda", 0.0)] * 2)
    newer_edit = edit(1, DEMAND, 1, "2026-01-01", "Demanda", 2.0, minute=30)
    apply_audited_updates(make_df(spark, ROW_UPDATES, [newer_edit]), store, RUN_TIME)
    late_edits = [
        newer_edit,
        edit(2, DEMAND, 1, "2026-01-01", "Demanda", 1.0),
        edit(1, DEMAND, 2, "2026-01-01", "Demanda", 9.0),
    ]
    for days in (1, 2):
        assert apply_audited_updates(
            make_df(spark, ROW_UPDATES, late_edits), store, RUN_TIME + timedelta(days)
        ).isEmpty()
    snapshot = store.snapshot()
    assert collect_sorted(snapshot.read(DEMAND), "id", "value_mwh") == [
        (1, 2.0),
        (2, 0.0),
    ]
    assert collect_sorted(snapshot.read(REFUSED_EDITS), "update_id", "reason") == [
        (1, "id_in_use"),
        (2, "superseded"),
    ]
    assert snapshot.read(AUDIT_LOG).count() == 1


def test_label_correction_ids_start_after_applied_update_ids(spark, store):
    seed_store(
        store,
        demand=[
            ("2026-01-01", label, 1.0) for label in ("Demanda", "Demanda", "demanda ")
        ],
    )
    apply_audited_updates(
        make_df(spark, ROW_UPDATES, [edit(1, DEMAND, 1, "2026-01-01", "Demanda", 2.0)]),
        store,
        RUN_TIME,
    )
    corrections = query_label_corrections(spark, store.root)
    assert collect_sorted(corrections, "update_id", "row_id") == [(2, 3)]
    apply_audited_updates(corrections, store, RUN_TIME + timedelta(1))
    assert set(collect_sorted(store.snapshot().read(DEMAND), "series")) == {
        ("Demanda",)
    }


def test_table_without_edits_is_not_read(spark, store, monkeypatch):
    seed_store(
        store,
        demand=[("2026-01-01", "Demanda", 0.0)],
        prices=[("2026-01-01", 0, "", "spot", 1.0)],
    )
    read_paths = []
    original_folders = Snapshot.folders
    monkeypatch.setattr(
        Snapshot,
        "folders",
        lambda *args: read_paths.extend(original_folders(*args))
        or original_folders(*args),
    )
    apply_audited_updates(
        make_df(spark, ROW_UPDATES, [edit(1, DEMAND, 1, "2026-01-01", "Demanda", 2.0)]),
        store,
        RUN_TIME,
    )
    assert any("/demand/" in path for path in read_paths) and not any(
        "/prices/" in path for path in read_paths
    )


def test_daily_load_does_not_materialize_old_response_bodies(
    spark, store, tmp_path, monkeypatch
):
    seed_store(store, generation=[("2026-11-01", "Eólica", 1.0)])
    responses = [
        make_daily_response(1, "generation", "2026-10-01"),
        make_daily_response(2, "generation", "2026-11-02"),
    ]
    write_landing(
        make_df(spark, PAYLOADS, responses).coalesce(1), str(tmp_path / "landing")
    )
    materialized_ids = set()
    original_table = Scratch.table

    def spy_on_table(scratch, rows, **options):
        written_df = original_table(scratch, rows, **options)
        materialized_ids.update(
            collect_sorted(written_df, "payload_id") if "body" in rows.columns else []
        )
        return written_df

    monkeypatch.setattr(Scratch, "table", spy_on_table)
    assert collect_sorted(
        daily_load(Landing(str(tmp_path / "landing"), store), store, RUN_TIME),
        "new_rows",
    ) == [(1,)]
    assert materialized_ids == {(2,)}


def test_far_future_date_adds_few_overwrite_rows_and_partitions(
    spark, store, arriving, tmp_path
):
    overwrite_range = ("demand", 1, date(2026, 11, 21), date.max, 1)
    overwrites_df = spark.createDataFrame(
        [overwrite_range], ["dataset", "area_id", "clear_from", "clear_to", "turn"]
    )
    assert (
        get_last_overwrite_per_day(overwrites_df, [202610, 202611, 999912]).count()
        == 10 + 31
    )
    seed_store(
        store, demand=[("2026-10-31", "kept", 0.0), ("2031-05-05", "cleared", 0.0)]
    )
    summary = stream_load(
        arriving(
            PAYLOADS, make_daily_response(1, "demand", "2026-11-01", "9999-12-31")
        ),
        store,
    )
    assert collect_sorted(summary, "month") == [(202610,), (202611,), (999912,)]
    assert len(list((tmp_path / "store").rglob("period=*"))) < 10


def test_new_price_rewrites_only_its_band_summary_partition(output, arriving):
    stream_band_prices(
        arriving(PRICES, *((f"2026-0{n}-01", 0, "", "spot", 1.0) for n in (1, 2, 3))),
        output,
    )
    initial_folders = set(output.snapshot().folders(BAND_PRICES))
    stream_band_prices(arriving(PRICES, ("2026-02-02", 0, "", "spot", 1.0)), output)
    assert [
        folder[-6:]
        for folder in set(output.snapshot().folders(BAND_PRICES)) - initial_folders
    ] == ["202602"]


def test_late_failure_merges_incidents_without_rewriting_unrelated_partitions(
    output, arriving
):
    def make_failure(payload_id, fetched_at, dataset="demand", status=503):
        return make_response(
            payload_id, dataset, None, status=status, fetched_at=fetched_at
        )

    replayed_failure = make_failure(2, "2026-03-31T23:40")
    isolated_failures = [
        make_failure(1, "2026-01-05T10:00"),
        replayed_failure,
        make_failure(3, "2026-04-01T00:40"),
        make_failure(4, "2026-04-01T01:10:01"),
    ]
    assert (
        stream_fetch_incidents(
            arriving(PAYLOADS, *isolated_failures, make_failure(5, "2026-09-09T09:00")),
            output,
        ).count()
        == 5
    )
    unrelated_folders = output.snapshot().folders(FETCH_INCIDENTS, [202601, 202609])
    ok_response = make_response(7, "demand", "{}", fetched_at="2026-04-01T00:55")
    late_stream = arriving(
        PAYLOADS,
        make_failure(6, "2026-04-01T00:10", "prices", None),
        replayed_failure,
        ok_response,
    )
    assert collect_sorted(stream_fetch_incidents(late_stream, output))[1:3] == [
        (1, datetime(2026, 3, 31, 23, 40), datetime(2026, 4, 1, 0, 40), 3, 2, 1),
        (1, datetime(2026, 4, 1, 1, 10, 1), datetime(2026, 4, 1, 1, 10, 1), 1, 1, 0),
    ]
    assert (
        output.snapshot().folders(FETCH_INCIDENTS, [202601, 202609])
        == unrelated_folders
    )


def test_price_maintenance_shuffle_is_bounded_with_broadcast_disabled(
    spark, output, data_root, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    prices, updates = (
        read_table(spark, str(data_root / "sf0.01"), table)
        for table in (PRICES, ROW_UPDATES)
    )
    build_price_summary(prices, output)
    assert (
        count_shuffled_rows(
            spark, lambda: update_price_summary(prices, updates, output)
        )
        < 0.2 * prices.count()
    )
    assert (
        0.9
        < count_shuffled_rows(spark, lambda: deduplicate(PRICES, prices, output))
        / prices.count()
        < 1.1
    )
