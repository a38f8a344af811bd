"""Backfills history by calendar window: monthly for prices, yearly for the other tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF, HISTORY_START
from gridlens.functions.expressions import aliased_columns
from gridlens.ingest.requests import WINDOW_KEY, summarise_windows
from gridlens.operators.replacement import filter_calendar_requests, calendar_steps
from gridlens.plans.loading import (
    RangeLoad,
    read_load_log,
    parse_and_materialize,
    stage_load_log,
    stage_quarantine,
)
from gridlens.plans.publish import stage_coverage
from gridlens.plans.runs import Run, run_concurrently, read_snapshot_facts
from gridlens.plans.setup import create_working_copy
from gridlens.schema import FACT_TABLES, PAYLOADS
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Store


def _load_windows(run: Run, requests: DataFrame, scratch: Scratch) -> None:
    responses = parse_and_materialize(requests, scratch)
    steps = calendar_steps(responses)
    outcome_expr = """CASE
        WHEN is_last THEN 'applied'
        WHEN verdict = 'ok' THEN 'superseded'
        WHEN verdict = 'empty' THEN 'empty'
        ELSE 'skipped' END"""
    outcomes = responses.join(
        steps.selectExpr("payload_id", "true AS is_last"), "payload_id", "left"
    ).selectExpr("*", f"{outcome_expr} AS outcome")
    fact_changes, *audit_changes = run_concurrently(
        scratch.spark,
        [
            lambda: RangeLoad(
                run.before, responses, steps, run.run_time, scratch
            ).stage_all(),
            lambda: stage_load_log(run, outcomes),
            lambda: stage_quarantine(run.before, responses),
        ],
    )
    run.commit("load", [*fact_changes, *audit_changes])


def backfill(
    payloads: DataFrame,
    store: Store,
    run_time: datetime,
    *,
    first_year: int = HISTORY_START.year,
) -> DataFrame:
    """Reload each calendar window since ``first_year`` from its latest valid response, and summarise each window.

    A valid response overwrites its whole window. A window with only empty or rejected responses keeps its rows;
    rejected responses are quarantined with their verdict. All five tables are updated in a single commit, after which
    their coverage is written to the store. Idempotent for a given ``run_time``.
    """
    run = Run(store, "backfill", run_time)
    if "load" not in run.done:
        with Scratch(store.spark) as scratch:
            _load_windows(
                run,
                filter_calendar_requests(
                    payloads, date(first_year, 1, 1), run_time.date()
                ),
                scratch,
            )
    if "coverage" not in run.done:
        run.commit(
            "coverage",
            [stage_coverage(run.current, read_snapshot_facts(run.current), run_time)],
        )

    applied_filter = "FILTER (WHERE outcome = 'applied')"
    return (
        read_load_log(run)
        .groupBy(*WINDOW_KEY)
        .agg(
            *aliased_columns(
                attempts="count(*)",
                outcome="CASE WHEN any(verdict = 'ok') THEN 'loaded' WHEN any(verdict = 'empty') THEN 'empty'"
                " ELSE 'failed' END",
                payload_id=f"max(payload_id) {applied_filter}",
                rows_loaded=f"coalesce(max(point_count) {applied_filter}, 0)",
            )
        )
        .join(
            summarise_windows(read_snapshot_facts(run.before), rows_before="count(*)"),
            list(WINDOW_KEY),
            "left",
        )
        .join(
            summarise_windows(read_snapshot_facts(run.current), rows_after="count(*)"),
            list(WINDOW_KEY),
            "left",
        )
        .fillna(0, ["rows_before", "rows_after"])
    )


def query_historical_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill a copy of the fact tables by calendar window, and report what each window loaded."""
    return backfill(
        read_table(spark, data_dir, PAYLOADS),
        create_working_copy(spark, data_dir, *FACT_TABLES),
        as_of,
    )
