"""Incrementally loads the fact tables from the stream of landed responses."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF
from gridlens.functions.dates import month_number
from gridlens.operators.replacement import observed_steps
from gridlens.operators.stacking import summarise_facts
from gridlens.plans.intake import stage_unreadable
from gridlens.plans.loading import RangeLoad, parse_and_materialize, stage_quarantine
from gridlens.plans.runs import run_concurrently, latest, read_snapshot_facts
from gridlens.plans.setup import create_working_copy
from gridlens.schema import FACT_TABLES, PAYLOADS
from gridlens.sources.folders import stream_table
from gridlens.sources.landing import filter_readable_responses
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Change, Snapshot, Store
from gridlens.streaming.sink import run_stream


def _stage_batch(
    clock: Callable[[], datetime], base: Snapshot, batch: DataFrame, scratch: Scratch
) -> list[Change]:
    is_from_landing = "unreadable_line" in batch.columns
    responses = parse_and_materialize(
        filter_readable_responses(batch) if is_from_landing else batch, scratch
    )
    steps = observed_steps(responses)
    fact_changes, *quarantine_changes = run_concurrently(
        base.spark,
        [
            lambda: RangeLoad(
                base, responses, steps, clock(), scratch, newest_wins=True
            ).stage_all(),
            partial(stage_quarantine, base, responses),
            *([partial(stage_unreadable, base, batch)] if is_from_landing else []),
        ],
    )
    return [*fact_changes, *quarantine_changes]


def stream_load(
    responses: DataFrame,
    store: Store,
    *,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> DataFrame:
    """Load responses as they arrive, and summarise the tables per area and month.

    The result is equivalent to each valid response overwriting its observed date range in fetch order, regardless
    of arrival order or duplicates. A response never overwrites a newer one, even one loaded by a batch job.
    Rejected responses are quarantined, and unreadable lines from ``stream_landing`` are stored separately.
    ``clock`` supplies the load timestamps.
    """
    latest(store)
    snapshot = run_stream(
        "stream_load", responses, store, partial(_stage_batch, clock), every=every
    )
    return summarise_facts(
        read_snapshot_facts(snapshot),
        "area_id",
        f"{month_number('day')} AS month",
        row_count="count(*)",
        new_rows="count(payload_id)",
        value_sum="sum(measure)",
    )


def query_stream_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream all landed responses into a copy of the fact tables."""
    store = create_working_copy(spark, data_dir, *FACT_TABLES)
    return stream_load(
        stream_table(spark, data_dir, PAYLOADS), store, clock=lambda: as_of
    )
