"""Completeness and timeliness checks: date gaps, incomplete price days and late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import (
    HAS_VALID_TIME,
    QUARTER_HOUR,
    hours_in_day,
    parse_utc_offset,
)
from gridlens.functions.expressions import aliased_columns, over, all_not_null
from gridlens.operators.stacking import summarise_facts, union_all
from gridlens.schema import PAYLOADS, PRICES, Facts
from gridlens.sources.folders import read_facts, read_table

# A day counts as late if its load lag exceeds this many days.
LATE_AFTER_DAYS = 7

# Timeline event types, in their sort order within a day.
_REQUEST_ENDS, _DAY_STORED, _REQUEST_BEGINS = range(3)


def missing_day_ranges(facts: Facts, payloads: DataFrame) -> DataFrame:
    """Return the date gaps per table and area, with the number of successful requests overlapping each.

    To avoid a range join, gaps and requests share one timeline per table and area, bounded in size by the calendar.
    A gap's overlap count is the requests that began before its end minus those that ended before its start.
    """
    stored_days = summarise_facts(facts, "area_id", "day", where="day IS NOT NULL")
    requests = (
        payloads.filter("status = 200")
        .groupBy(
            *aliased_columns(table_name="dataset"),
            "area_id",
            "window_start",
            "window_end",
        )
        .agg(*aliased_columns(requests="count(DISTINCT payload_id)"))
    )
    bounds_expr = f"stack(2, window_start, {_REQUEST_BEGINS}, greatest(window_start, window_end), {_REQUEST_ENDS})"
    events = union_all(
        [
            stored_days.selectExpr("*", f"{_DAY_STORED} AS event"),
            requests.selectExpr("*", f"{bounds_expr} AS (day, event)"),
        ]
    )
    event_window = over(["table_name", "area_id"], ["day", "event"])
    day_window = over(["table_name", "area_id"], ["day"])
    # A request with swapped bounds overlaps a gap only if it lies wholly inside, with no stored day between them.
    is_countable = "(window_start <= window_end OR last_stored < window_end)"
    return (
        events.selectExpr(
            "*",
            f"max(IF(event = {_DAY_STORED}, day, NULL)) {day_window} AS last_stored",
        )
        .select(
            "*",
            *aliased_columns(
                begun=f"sum(IF(event = {_REQUEST_BEGINS} AND {is_countable}, requests, 0)) {event_window}",
                ended=f"sum(IF(event = {_REQUEST_ENDS} AND {is_countable}, requests, 0)) {event_window}",
            ),
        )
        .filter(f"event = {_DAY_STORED}")
        .select(
            "table_name",
            "area_id",
            *aliased_columns(
                gap_start=f"date_add(lag(day) {event_window}, 1)",
                gap_end="date_sub(day, 1)",
                days=f"datediff(day, lag(day) {event_window}) - 1",
                payloads_overlapping=f"begun - lag(ended) {event_window}",
            ),
        )
        .filter("days > 0")
    )


def check_price_day_completeness(prices: DataFrame) -> DataFrame:
    """Return days on which a price series has an unexpected point count, or duplicate or invalid rows.

    A valid point has a price and a well-formed UTC offset and falls on a quarter-hour. Each day's points are
    aggregated into four bitmaps, one per quarter of the hour, so a day is shuffled as one row per offset.
    """
    is_valid_point = f"price_eur_mwh IS NOT NULL AND {HAS_VALID_TIME} AND second_of_day % {QUARTER_HOUR} = 0"
    quarter_columns = [f"quarter_{n}" for n in range(4)]
    bitmap_aggs = {
        column: f"bit_or(IF(second_of_day % 3600 = {n * QUARTER_HOUR}, hour_bit, 0))"
        for n, column in enumerate(quarter_columns)
    }

    def count_points(bitmaps: list[str]) -> str:
        count_expr = " + ".join(f"bit_count({bitmap})" for bitmap in bitmaps)
        return f"sum(IF({parse_utc_offset('utc_offset')} IS NULL, 0, {count_expr}))"

    return (
        prices.filter(all_not_null("series", "day"))
        .selectExpr(
            "*",
            f"IF({is_valid_point}, shiftleft(1, CAST(second_of_day DIV 3600 AS INT)), 0) AS hour_bit",
        )
        .groupBy("area_id", "series", "day", "utc_offset")
        .agg(*aliased_columns(row_count="count(*)", **bitmap_aggs))
        .groupBy("area_id", "series", "day")
        .agg(
            *aliased_columns(
                step_seconds=f"IF({count_points(quarter_columns[1:])} > 0, {QUARTER_HOUR}, 3600)",
                points=f"CAST({count_points(quarter_columns)} AS INT)",
                row_count="sum(row_count)",
            )
        )
        .selectExpr(
            "* EXCEPT (row_count)",
            f"CAST({hours_in_day('day')} * 3600 DIV step_seconds AS INT) AS expected_points",
            "row_count - points AS surplus_rows",
        )
        .filter("points <> expected_points OR surplus_rows > 0")
    )


def load_lag(facts: Facts, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Summarise the lag in days between each date and its latest load, per table, area and year.

    A day is provisional if it was loaded before it ended and never refreshed.
    """
    lag_expr = "datediff(CAST(max(loaded_at) AS DATE), day)"
    return (
        summarise_facts(
            facts,
            "area_id",
            "day",
            where=all_not_null("day", "loaded_at"),
            lag=lag_expr,
        )
        .groupBy("table_name", "area_id", *aliased_columns(year="year(day)"))
        .agg(
            *aliased_columns(
                days="CAST(count(*) AS INT)",
                provisional_days="CAST(count_if(lag <= 0) AS INT)",
                late_days=f"CAST(count_if(lag > {late_after_days}) AS INT)",
                median_lag_days="median(lag)",
                max_lag_days="max(lag)",
            )
        )
    )


def query_missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's date gaps, with the number of landed payloads that might fill them."""
    return missing_day_ranges(
        read_facts(spark, data_dir), read_table(spark, data_dir, PAYLOADS)
    )


def query_price_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price days with missing or surplus points."""
    return check_price_day_completeness(read_table(spark, data_dir, PRICES))


def query_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load lag statistics and the number of days that are still provisional."""
    return load_lag(read_facts(spark, data_dir))
