"""Incremental loads that continue from each area's last stored day (its watermark).

``daily_load`` is strict. One watermark per area, its last generation day, drives all five tables, and the first
rejected response stops the area. ``load_with_lookback`` also reloads the most recent stored days, which the feed may
have since revised. ``resume_load`` is the recovery path: each table resumes from its own watermark and rejected
responses are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF
from gridlens.functions.expressions import literal, literals, aliased_columns
from gridlens.ingest.requests import resume_day
from gridlens.operators.replacement import observed_steps
from gridlens.operators.responses import FETCH_ORDER, IS_REJECTED
from gridlens.operators.sizing import semi_join
from gridlens.operators.stacking import summarise_facts
from gridlens.plans.intake import Landing
from gridlens.plans.loading import (
    RangeLoad,
    read_load_log,
    parse_and_materialize,
    stage_load_log,
    stage_quarantine,
)
from gridlens.plans.runs import Run, run_concurrently, read_snapshot_facts
from gridlens.plans.setup import create_working_copy
from gridlens.schema import FACT_NAMES, FACT_TABLES, GENERATION, PAYLOADS, FactTable
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Store

# Default number of stored days that ``load_with_lookback`` reloads.
LOOKBACK_DAYS = 7


def _select_due_responses(
    payloads: DataFrame | Landing,
    watermarks: DataFrame,
    today: date,
    lookback_days: int,
) -> DataFrame:
    """Select the responses between the ``last_day`` watermark (per area, or per table and area) and today.

    ``reopens`` flags responses that request an already stored day. Only envelopes are joined here, to avoid shuffling
    response bodies by area.
    """
    if lookback_days < 0:
        raise ValueError(f"a look back of {lookback_days} days would leave days out")
    start_day_expr = resume_day(f"date_sub(last_day, {lookback_days})")
    return (
        (payloads.envelopes if isinstance(payloads, Landing) else payloads)
        .filter(f"dataset IN ({literals(FACT_NAMES)})")
        .filter(f"greatest(window_start, window_end) <= {literal(today)}")
        .selectExpr(
            *FETCH_ORDER,
            "dataset AS table_name",
            "area_id",
            "window_start",
            "window_end",
        )
        .distinct()
        .join(watermarks, watermarks.drop("last_day").columns, "left")
        .filter(f"least(window_start, window_end) >= {start_day_expr}")
        .selectExpr(
            *FETCH_ORDER,
            "table_name",
            f"{start_day_expr} AS resume_day",
            "window_start <= last_day AS reopens",
        )
    )


def _parse_due(
    payloads: DataFrame | Landing, due: DataFrame, scratch: Scratch
) -> DataFrame:
    """Parse the due responses. A lower bound on ``fetched_at`` lets the scan skip older response bodies."""
    if isinstance(payloads, Landing):
        return parse_and_materialize(
            payloads.pick(due.select("payload_id"), scratch), scratch
        )
    min_fetched_at, due_count = due.selectExpr("min(fetched_at)", "count(*)").collect()[
        0
    ]
    recent_payloads = payloads.filter(
        f"fetched_at >= {literal(min_fetched_at)}" if min_fetched_at else "false"
    )
    return parse_and_materialize(
        semi_join(recent_payloads, due.select("payload_id"), due_count), scratch
    )


def _summarise_tables(run: Run) -> DataFrame:
    """Summarise each table's current rows per area. Rows with ids above the table's last pre-run id count as new."""
    last_id_cases = " ".join(
        f"WHEN '{table.name}' THEN {run.before.last_id(table)}" for table in FACT_TABLES
    )
    return summarise_facts(
        read_snapshot_facts(run.current),
        "area_id",
        row_count="count(*)",
        first_day="min(day)",
        last_day="max(day)",
        new_rows=f"count_if(id > CASE table_name {last_id_cases} END)",
        value_sum="sum(measure)",
    )


def _assign_load_outcomes(responses: DataFrame) -> DataFrame:
    """Add an ``outcome`` column, processing each area's responses in order and stopping at the first rejection.

    A rejected response that ``reopens`` stored days is only skipped, so a failed refresh doesn't block new days.
    """
    sort_key = f"struct(array_position(array({literals(FACT_NAMES)}), dataset), {', '.join(FETCH_ORDER)})"
    fatal_responses = responses.filter(f"{IS_REJECTED} AND reopens IS NOT TRUE")
    first_failures = fatal_responses.groupBy("area_id").agg(
        *aliased_columns(stop=f"min({sort_key})")
    )
    outcome_expr = f"""CASE
        WHEN {sort_key} > stop THEN 'not_reached'
        WHEN {sort_key} = stop THEN 'stopped'
        WHEN {IS_REJECTED} THEN 'skipped'
        WHEN verdict = 'empty' THEN 'empty'
        ELSE 'applied' END"""
    return responses.join(first_failures, "area_id", "left").selectExpr(
        "*", f"{outcome_expr} AS outcome"
    )


def load_pending_days(
    payloads: DataFrame | Landing,
    store: Store,
    run_time: datetime,
    *,
    lookback_days: int = 0,
) -> Run:
    """Run the load step of ``daily_load`` without summarising the store afterwards."""
    run = Run(store, "daily_load", run_time)
    if "load" in run.done:
        return run
    with Scratch(store.spark) as scratch:
        watermarks = (
            run.before.read(GENERATION)
            .groupBy("area_id")
            .agg(*aliased_columns(last_day="max(day)"))
        )
        due = scratch.table(
            _select_due_responses(payloads, watermarks, run_time.date(), lookback_days)
        )
        responses = _parse_due(payloads, due, scratch)
        verdicts = responses.drop("points", "body").join(due, list(FETCH_ORDER))
        outcomes = scratch.table(_assign_load_outcomes(verdicts).hint("rebalance"))
        steps = observed_steps(outcomes.filter("outcome = 'applied'"))
        fact_changes, *audit_changes = run_concurrently(
            store.spark,
            [
                lambda: RangeLoad(
                    run.before, responses, steps, run_time, scratch
                ).stage_all(),
                lambda: stage_load_log(run, outcomes),
                lambda: stage_quarantine(run.before, responses),
            ],
        )
        run.commit("load", [*fact_changes, *audit_changes])
    return run


def _with_stopped_at(run: Run, summary: DataFrame) -> DataFrame:
    first_failures = (
        read_load_log(run)
        .filter("outcome = 'stopped'")
        .selectExpr("area_id", "payload_id AS stopped_at")
    )
    return summary.join(first_failures, "area_id", "left").select(
        *summary.columns, "stopped_at"
    )


def daily_load(
    payloads: DataFrame | Landing,
    store: Store,
    run_time: datetime,
    *,
    lookback_days: int = 0,
) -> DataFrame:
    """Load each area's pending days into all five tables in one commit, and summarise the tables per area.

    An area's responses are applied by dataset and then in fetch order, each overwriting the date range its points
    cover. The first rejected response stops that area and is reported in ``stopped_at``; earlier responses are still
    applied. Every due response is recorded in the store's load log. See ``load_with_lookback`` for how
    ``lookback_days`` reloads stored days. Idempotent for a given ``run_time``.
    """
    run = load_pending_days(payloads, store, run_time, lookback_days=lookback_days)
    return _with_stopped_at(run, _summarise_tables(run))


def load_with_lookback(
    payloads: DataFrame | Landing,
    store: Store,
    run_time: datetime,
    *,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run ``daily_load`` with a lookback over each area's latest stored days to refresh provisional and revised data.

    The lookback also applies to areas that are up to date. A stored day keeps its rows unless a valid response covers
    it, and a rejected response that starts on a stored day is logged as skipped without stopping the load. The summary
    also has ``removed_rows``: the number of existing rows that were replaced, whether or not their values changed.
    """
    run = load_pending_days(payloads, store, run_time, lookback_days=lookback_days)
    previous_counts = summarise_facts(
        read_snapshot_facts(run.before), "area_id", earlier_rows="count(*)"
    )
    removed_rows_expr = (
        "coalesce(earlier_rows, 0) + new_rows - row_count AS removed_rows"
    )
    summary = _summarise_tables(run).join(
        previous_counts, ["table_name", "area_id"], "left"
    )
    return _with_stopped_at(
        run,
        summary.selectExpr(
            "* EXCEPT (earlier_rows, value_sum)", removed_rows_expr, "value_sum"
        ),
    )


def _resume(
    run: Run,
    payloads: DataFrame | Landing,
    tables: Sequence[FactTable],
    lookback_days: int,
    scratch: Scratch,
) -> None:
    watermarks = summarise_facts(
        read_snapshot_facts(run.before), "area_id", last_day="max(day)"
    )
    due = scratch.table(
        _select_due_responses(payloads, watermarks, run.run_time.date(), lookback_days)
    )
    responses = _parse_due(
        payloads,
        due.filter(f"table_name IN ({literals(table.name for table in tables)})"),
        scratch,
    )

    def commit_audit_records() -> None:
        if "records" not in run.done:
            outcome_expr = "CASE verdict WHEN 'ok' THEN 'applied' WHEN 'empty' THEN 'empty' ELSE 'skipped' END"
            outcomes = responses.join(due, list(FETCH_ORDER)).selectExpr(
                "*", f"{outcome_expr} AS outcome"
            )
            run.commit(
                "records",
                [
                    stage_load_log(run, outcomes),
                    stage_quarantine(run.current, responses),
                ],
            )

    # Commit the load log and quarantine before any fact table, while responses for all five are still available.
    range_load, _ = run_concurrently(
        scratch.spark,
        [
            lambda: RangeLoad(
                run.current, responses, observed_steps(responses), run.run_time, scratch
            ),
            commit_audit_records,
        ],
    )

    def load_table(table: FactTable) -> None:
        run.commit(table.name, range_load.stage_all([table]))

    run_concurrently(scratch.spark, (partial(load_table, table) for table in tables))


def resume_load(
    payloads: DataFrame | Landing,
    store: Store,
    run_time: datetime,
    *,
    lookback_days: int = 0,
) -> DataFrame:
    """Load each table from its own per-area watermark, and report every table and area that had responses due.

    Rejected responses are quarantined without stopping the load. Each table is committed separately, so a restart
    with the same ``run_time`` loads only the unfinished tables and reports the same metrics.
    """
    run = Run(store, "resume_load", run_time)
    if pending_tables := [table for table in FACT_TABLES if table.name not in run.done]:
        with Scratch(store.spark) as scratch:
            _resume(run, payloads, pending_tables, lookback_days, scratch)
    return (
        read_load_log(run)
        .groupBy(*aliased_columns(table_name="dataset"), "area_id", "resume_day")
        .agg(
            *aliased_columns(
                applied="count_if(outcome = 'applied')",
                rejected=f"count_if({IS_REJECTED})",
            )
        )
        .join(_summarise_tables(run), ["table_name", "area_id"], "left")
        .select(
            "table_name",
            "area_id",
            "resume_day",
            "applied",
            "rejected",
            "new_rows",
            "row_count",
            "last_day",
        )
        .fillna(0, ["new_rows", "row_count"])
    )


def query_daily_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load each area's pending days into a copy of the fact tables, stopping an area at a rejected response."""
    return daily_load(
        read_table(spark, data_dir, PAYLOADS),
        create_working_copy(spark, data_dir, *FACT_TABLES),
        as_of,
    )


def query_daily_load_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily load on a working copy with a one-week lookback to refresh provisional and revised days."""
    return load_with_lookback(
        read_table(spark, data_dir, PAYLOADS),
        create_working_copy(spark, data_dir, *FACT_TABLES),
        as_of,
    )


def query_daily_load_resume(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resume loading each table from its own watermark, on a copy of the fact tables."""
    return resume_load(
        read_table(spark, data_dir, PAYLOADS),
        create_working_copy(spark, data_dir, *FACT_TABLES),
        as_of,
    )
