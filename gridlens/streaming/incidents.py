"""Groups failed requests into incidents as responses arrive, to show when the feed was unavailable."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns
from gridlens.operators.responses import HAS_BAD_STATUS, HAS_BLANK_BODY
from gridlens.operators.spells import sessionize
from gridlens.operators.stacking import union_all
from gridlens.plans.publish import create_output_store
from gridlens.schema import PAYLOADS, Table
from gridlens.sources.folders import stream_table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Change, Snapshot, Store
from gridlens.streaming.sink import run_stream

FAILED_REQUESTS = Table(
    name="failed_requests",
    columns={
        name: PAYLOADS.columns[name]
        for name in ("payload_id", "dataset", "area_id", "status", "fetched_at")
    },
    dated_by="fetched_at",
    sorted_by=("area_id",),
)

FETCH_INCIDENTS = Table(
    name="fetch_incidents",
    columns={
        "area_id": "BIGINT",
        "first_at": "TIMESTAMP_NTZ",
        "last_at": "TIMESTAMP_NTZ",
        "failures": "BIGINT",
        "datasets": "INT",
        "unanswered": "BIGINT",
        "names": "ARRAY<STRING>",
    },
    dated_by="last_at",
    sorted_by=("area_id",),
)

INCIDENT_GAP = timedelta(minutes=30)


def fetch_incidents(
    failures: DataFrame, max_gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Sessionize failed requests into incidents per area, with at most ``max_gap`` between consecutive failures."""
    failures_per_timestamp = failures.groupBy("area_id", "fetched_at").agg(
        *aliased_columns(
            failures="count(*)",
            names="sort_array(collect_set(dataset))",
            unanswered="count_if(status IS NULL)",
        )
    )
    totals = {
        "failures": "sum(failures)",
        "names": "sort_array(array_distinct(flatten(collect_set(names))))",
        "unanswered": "sum(unanswered)",
    }
    return sessionize(
        failures_per_timestamp,
        keys=["area_id"],
        stamp="fetched_at",
        max_gap=max_gap,
        totals=totals,
    ).selectExpr(
        "area_id",
        "first_at",
        "last_at",
        "failures",
        "size(names) AS datasets",
        "unanswered",
        "names",
    )


def _stage_batch(
    max_gap: timedelta, base: Snapshot, failures: DataFrame, scratch: Scratch
) -> list[Change]:
    """Stage new failures and recompute each area's incidents within ``max_gap`` of their time range.

    Existing incidents must be recomputed because a late-arriving failure can merge two of them.
    """
    failures = scratch.table(failures.distinct())
    (min_fetched_at,) = failures.selectExpr("min(fetched_at)").collect()[0]
    if min_fetched_at is None:
        return []
    gap = f"INTERVAL '{max_gap.total_seconds():f}' SECOND"
    affected_ranges = failures.groupBy("area_id").agg(
        *aliased_columns(
            since=f"min(fetched_at) - {gap}", until=f"max(fetched_at) + {gap}"
        )
    )
    since = max(min_fetched_at, datetime.min + max_gap) - max_gap
    recent_incidents = base.read(
        FETCH_INCIDENTS, base.periods_since(FETCH_INCIDENTS, since)
    )
    reopened_incidents = scratch.table(
        recent_incidents.join(affected_ranges, "area_id").filter(
            "last_at >= since AND first_at <= until"
        )
    )

    # An area's reopened incidents are consecutive, so every stored failure in their overall range belongs to them.
    start_at, end_at = reopened_incidents.selectExpr(
        "min(first_at)", "max(last_at)"
    ).collect()[0]
    reopened_ranges = reopened_incidents.groupBy("area_id").agg(
        *aliased_columns(first_at="min(first_at)", last_at="max(last_at)")
    )
    months = range(
        base.period_of(FAILED_REQUESTS, start_at),
        base.period_of(FAILED_REQUESTS, end_at) + 1,
    )
    existing_failures = (
        base.read(FAILED_REQUESTS, months)
        .join(reopened_ranges, "area_id")
        .filter("fetched_at BETWEEN first_at AND last_at")
    )
    new_failures = failures.join(existing_failures, "payload_id", "left_anti")
    periods = base.periods_of(FETCH_INCIDENTS, reopened_incidents)
    unchanged_incidents = base.read(FETCH_INCIDENTS, periods).join(
        reopened_incidents, ["area_id", "first_at"], "left_anti"
    )
    incidents = unchanged_incidents.unionByName(
        fetch_incidents(union_all([existing_failures, new_failures]), max_gap)
    )
    return [
        base.stage(FAILED_REQUESTS, new_failures),
        base.stage(FETCH_INCIDENTS, incidents, replaces=periods),
    ]


def stream_fetch_incidents(
    responses: DataFrame,
    output: Store,
    *,
    max_gap: timedelta = INCIDENT_GAP,
    every: str | None = None,
) -> DataFrame:
    """Maintain the incidents table from a response stream. A non-200 status or a blank body counts as a failure."""
    failures = responses.filter(f"{HAS_BAD_STATUS} OR {HAS_BLANK_BODY}").select(
        *FAILED_REQUESTS.columns
    )
    snapshot = run_stream(
        FETCH_INCIDENTS.name,
        failures,
        output,
        partial(_stage_batch, max_gap),
        every=every,
    )
    return snapshot.read(FETCH_INCIDENTS).drop("names")


def query_stream_fetch_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed outages per area from the response stream."""
    return stream_fetch_incidents(
        stream_table(spark, data_dir, PAYLOADS), create_output_store(spark)
    )
