"""Plans feed requests: date ranges for the daily incremental load, and windows for a full backfill."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF, HISTORY_START
from gridlens.functions.dates import request_bounds, window_end
from gridlens.functions.expressions import literal, aliased_columns
from gridlens.operators.replacement import filter_calendar_requests
from gridlens.operators.stacking import summarise_facts, union_all
from gridlens.schema import (
    FACT_NAMES,
    FACT_TABLES,
    GENERATION,
    PAYLOADS,
    Facts,
    FactTable,
)
from gridlens.sources.folders import read_facts, read_table

WINDOW_KEY = ("dataset", "area_id", "window_start")


def resume_day(last_day: str, history_start: date = HISTORY_START) -> str:
    """Return the day after the last stored day, or ``history_start`` if nothing is stored."""
    return f"coalesce(date_add({last_day}, 1), {literal(history_start)})"


def summarise_windows(
    facts: Facts, where: str = "true", **aggregates: str
) -> DataFrame:
    """Aggregate fact rows by dataset, area and calendar request window."""
    by_table = summarise_facts(
        facts, "area_id", "window_start", where=where, **aggregates
    )
    return by_table.withColumnRenamed("table_name", "dataset")


def pending_ranges(
    payloads: DataFrame, facts: Facts, today: date, history_start: date = HISTORY_START
) -> DataFrame:
    """Return the date range left to load, through ``today``, for each table and known area that is not up to date.

    Each range starts after the last stored day. ``skipped_days`` counts the days that precede the area's pending
    generation range. A load driven only by the generation high-water mark never requests them.
    """
    last_days = (
        union_all(
            [
                summarise_facts(facts, "area_id", day="max(day)"),
                payloads.select("area_id"),
            ]
        )
        .groupBy("area_id")
        .agg(
            *aliased_columns(
                **{
                    name: f"max(day) FILTER (WHERE table_name = '{name}')"
                    for name in FACT_NAMES
                }
            )
        )
    )
    end_day = literal(today)
    return (
        last_days.selectExpr(
            "*", f"{resume_day(GENERATION.name, history_start)} AS shared_start"
        )
        .unpivot(
            ["area_id", "shared_start"], list(FACT_NAMES), "table_name", "last_day"
        )
        .selectExpr("*", f"{resume_day('last_day', history_start)} AS start_day")
        .filter(f"start_day <= {end_day}")
        .select(
            "table_name",
            "area_id",
            "last_day",
            "start_day",
            *aliased_columns(
                days=f"datediff({end_day}, start_day) + 1",
                **request_bounds("start_day", end_day),
                skipped_days=f"greatest(datediff(least(shared_start, date_add({end_day}, 1)), start_day), 0)",
            ),
        )
    )


def _windows(table: FactTable, first_year: int, today: date) -> str:
    """Build an array of the table's calendar windows from ``first_year`` through the one containing ``today``."""
    elapsed_months = (today.year - first_year) * 12 + today.month - 1
    start = f"add_months(make_date({first_year}, 1, 1), n)"
    bounds = f"{start} AS window_start, {window_end(start, table.window)} AS window_end"
    step = 12 if table.window == "year" else 1
    return f"transform(sequence(0, {elapsed_months}, {step}), n -> struct('{table.name}' AS dataset, {bounds}))"


def backfill_request_plan(
    payloads: DataFrame, facts: Facts, today: date, first_year: int = HISTORY_START.year
) -> DataFrame:
    """List the requests of a full backfill for each known area, with expected days, stored days and attempt counts.

    The last window is not clipped to ``today``.
    """
    if first_year > today.year:
        raise ValueError(f"the first year {first_year} lies after {today}")
    areas = union_all(
        df.select("area_id") for df in [payloads, *facts.values()]
    ).distinct()
    stored_days = summarise_windows(
        facts,
        where=f"day <= {literal(today)}",
        stored_days="CAST(count(DISTINCT day) AS INT)",
    )
    attempts = (
        filter_calendar_requests(payloads, date(first_year, 1, 1), today)
        .groupBy(*WINDOW_KEY)
        .agg(*aliased_columns(attempts="count(DISTINCT payload_id)"))
    )
    windows = ", ".join(_windows(table, first_year, today) for table in FACT_TABLES)
    due_days = f"datediff(least(window_end, {literal(today)}), window_start) + 1"
    return (
        areas.selectExpr("area_id", f"inline(concat({windows}))")
        .select(
            *WINDOW_KEY,
            "window_end",
            *aliased_columns(
                **request_bounds("window_start", "window_end"), due_days=due_days
            ),
        )
        .join(stored_days, list(WINDOW_KEY), "left")
        .join(attempts, list(WINDOW_KEY), "left")
        .fillna(0, ["stored_days", "attempts"])
    )


def query_pending_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the date range left to load for each table and area."""
    return pending_ranges(
        read_table(spark, data_dir, PAYLOADS), read_facts(spark, data_dir), as_of.date()
    )


def query_backfill_request_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List every calendar window of a full backfill, with its current coverage."""
    return backfill_request_plan(
        read_table(spark, data_dir, PAYLOADS), read_facts(spark, data_dir), as_of.date()
    )
