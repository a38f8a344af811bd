"""Test that streaming results match a single batch over all rows, regardless of arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from gridlens.catalog import get_query_sql
from gridlens.plans.intake import UNREADABLE_LINES
from gridlens.plans.setup import setup_store
from gridlens.schema import (
    DEMAND,
    FACT_TABLES,
    GENERATION,
    PAYLOADS,
    PRICES,
    ROW_UPDATES,
)
from gridlens.sources.folders import stream_table
from gridlens.sources.landing import stream_landing, write_landing
from gridlens.streaming.edits import stream_row_updates
from gridlens.streaming.incidents import stream_fetch_incidents
from gridlens.streaming.load import stream_load
from gridlens.streaming.summaries import (
    stream_band_prices,
    stream_coverage,
    stream_latest_prices,
    stream_supply_demand,
)
from tests.builders import (
    RUN_TIME,
    body,
    seed_store,
    make_df,
    point,
    make_response,
    series,
    write_parquet_file,
)
from tests.compare import assert_same_rows, run_sql, collect_sorted
from tests.interruptions import stopping_after_commit


def stream_coverage_of(*streams_and_output):
    *streams, output = streams_and_output
    return stream_coverage(dict(zip(FACT_TABLES, streams)), output)


# Job name -> (job function, streaming source tables, whether it modifies fact tables).
JOBS = {
    "stream_load": (stream_load, [PAYLOADS], True),
    "stream_row_updates": (stream_row_updates, [ROW_UPDATES], True),
    "stream_coverage": (stream_coverage_of, FACT_TABLES, False),
    "stream_band_prices": (stream_band_prices, [PRICES], False),
    "stream_latest_prices": (stream_latest_prices, [PRICES], False),
    "stream_supply_demand": (stream_supply_demand, [GENERATION, DEMAND], False),
    "stream_fetch_incidents": (stream_fetch_incidents, [PAYLOADS], False),
}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_micro_batches_with_replay_match_batch_result(
    spark, store, tmp_path, messy, messy_dir, name
):
    job, tables, modifies_facts = JOBS[name]
    if modifies_facts:
        setup_store(store, str(messy_dir), FACT_TABLES)
    source_dir = tmp_path / "arrivals"
    shuffled = {
        table: random.Random(7).sample(messy[table.name], len(messy[table.name]))
        for table in tables
    }

    def write_batch(batch_index):
        for table, rows in shuffled.items():
            write_parquet_file(
                source_dir / f"{table.name}.parquet" / f"{batch_index}.parquet",
                table,
                rows[batch_index::3],
            )

    def run_job():
        return job(
            *(
                stream_table(spark, str(source_dir), table, files_per_batch=1)
                for table in tables
            ),
            store,
        )

    write_batch(0)
    write_batch(1)
    with stopping_after_commit():
        run_job()
    write_batch(2)
    assert_same_rows(
        collect_sorted(run_job()), run_sql(get_query_sql(name), messy_dir)[1]
    )

    version = store.snapshot().version
    run_job()
    assert store.snapshot().version == version


def test_late_response_does_not_restore_day_cleared_by_newer_response(
    spark, store, tmp_path
):
    seed_store(store)
    landing = tmp_path / "landing"

    def land_and_load(payload_id, *days):
        text = body(series("Demanda", *(point(f"2026-11-0{day}") for day in days)))
        write_landing(
            make_df(spark, PAYLOADS, [make_response(payload_id, "demand", text)]),
            str(landing),
        )
        # Simulate a truncated JSON line.
        (landing / f"cut-{payload_id}.json").write_text('{"payload_id": ')
        stream_load(stream_landing(spark, str(landing)), store, clock=lambda: RUN_TIME)

    land_and_load(2, 1, 3)
    land_and_load(1, 2, 3, 4)
    rows = collect_sorted(
        store.snapshot().read(DEMAND), "day", "payload_id", "id", "loaded_at"
    )
    assert [(day.day, *rest) for day, *rest in rows] == [
        (1, 2, 1, RUN_TIME),
        (3, 2, 2, RUN_TIME),
        (4, 1, 5, RUN_TIME),
    ]
    assert store.snapshot().read(UNREADABLE_LINES).count() == 1
    assert store.snapshot().marks["stream_load"]["query"] is not None


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, store, messy_dir
):
    store.snapshot().commit(
        [], {"band_prices": {"query": "an earlier one", "batch": 0}}
    )
    with pytest.raises(StreamingQueryException, match="was lost"):
        stream_band_prices(stream_table(spark, str(messy_dir), PRICES), store)


def test_missing_stream_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), PRICES)
