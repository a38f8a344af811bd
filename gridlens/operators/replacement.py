"""Applies a sequence of date range overwrites (delete, then insert) as a single batch.

Applied sequentially, each response would delete its area's rows from ``clear_from`` through ``clear_to`` and then
insert its points. The result depends only on which response overwrote each day last, so ranges are expanded to days
and aggregated to find the last overwrite per day. A stored row is kept if no response overwrites its day, and a point
is kept if no later response does. Responses are ordered by ``turn``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridlens.functions.dates import is_calendar_window, month_number
from gridlens.functions.expressions import literal, aliased_columns, over
from gridlens.operators.responses import FETCH_ORDER
from gridlens.schema import FACT_TABLES, FactTable

_STEP_COLUMNS = (
    "dataset",
    "area_id",
    "payload_id",
    "fetched_at",
    "point_count",
    "months",
)
_FETCH_ORDER_KEY = f"struct({', '.join(FETCH_ORDER)})"


def observed_steps(responses: DataFrame) -> DataFrame:
    """Build one overwrite step per ok response, covering its first through last observed day, in fetch order."""
    return responses.filter("feeds IS NOT NULL").select(
        *_STEP_COLUMNS,
        *aliased_columns(
            clear_from="first_day", clear_to="last_day", turn=_FETCH_ORDER_KEY
        ),
    )


def calendar_steps(responses: DataFrame) -> DataFrame:
    """Build one overwrite step per window from its latest ok response, to be applied oldest window first.

    Each step overwrites the entire window, even if the response covers only part of it.
    """
    return (
        responses.filter("feeds IS NOT NULL")
        .groupBy("dataset", "area_id", "window_start", "window_end")
        .agg(
            *aliased_columns(
                last=f"max_by(struct(payload_id, fetched_at, point_count, months), {_FETCH_ORDER_KEY})"
            )
        )
        .select("*", "last.*")
        .select(
            *_STEP_COLUMNS,
            *aliased_columns(
                clear_from="window_start", clear_to="window_end", turn="window_start"
            ),
        )
    )


def filter_calendar_requests(
    payloads: DataFrame,
    first_day: date,
    last_day: date,
    tables: Sequence[FactTable] = FACT_TABLES,
) -> DataFrame:
    """Keep responses whose request spans exactly one calendar window of their table and starts in the date range."""
    is_full_window = " OR ".join(
        f"(dataset = '{table.name}' AND {is_calendar_window('window_start', 'window_end', table.window)})"
        for table in tables
    )
    return payloads.filter(
        f"window_start BETWEEN {literal(first_day)} AND {literal(last_day)} AND ({is_full_window})"
    )


def get_last_overwrite_per_day(steps: DataFrame, months: Collection[int]) -> DataFrame:
    """Return the last overwrite (``last_turn``) per dataset, area and day within ``months``, given as yyyyMM.

    Only months that contain rows or points need expanding, so a range extending far beyond them adds no cost.
    """
    months_array = f"CAST(array({', '.join(map(str, sorted(months)))}) AS ARRAY<INT>)"
    months_in_range = f"filter({months_array}, m -> m >= {month_number('clear_from')} AND m <= {month_number('clear_to')})"
    month_start = "make_date(CAST(month DIV 100 AS INT), month % 100, 1)"
    days = f"sequence(unix_date(greatest({month_start}, clear_from)), unix_date(least(last_day({month_start}), clear_to)))"
    return (
        steps.selectExpr(
            "dataset",
            "area_id",
            "clear_from",
            "clear_to",
            "turn",
            f"explode({months_in_range}) AS month",
        )
        .selectExpr("*", f"explode({days}) AS n")
        .groupBy("dataset", "area_id", *aliased_columns(day="date_from_unix_date(n)"))
        .agg(*aliased_columns(last_turn="max(turn)"))
    )


def compute_live_coverage(steps: DataFrame, points: DataFrame) -> DataFrame:
    """Count the days each response was the last to overwrite (``owned_days``) and its ``live_points`` on those days.

    Fully superseded responses are omitted. ``points`` has a ``payload_id`` and a ``day`` per point. Ranges are split
    into 64-day bitmasks, and among identical masks only the latest can own any days. This bounds each window
    partition at 2,080 rows, regardless of how many responses an area has.
    """
    first_day = "unix_date(clear_from)"
    last_day = "unix_date(clear_to)"
    start_mask = f"shiftleft(-1L, greatest({first_day} - block * 64, 0))"
    end_mask = f"shiftrightunsigned(-1L, greatest(block * 64 + 63 - {last_day}, 0))"
    block_keys = ["dataset", "area_id", "block"]
    later_steps_window = over(
        block_keys,
        ["last.turn DESC"],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    owned_masks = (
        steps.selectExpr(
            "*",
            f"explode(sequence(shiftright({first_day}, 6), shiftright({last_day}, 6))) AS block",
        )
        .groupBy(*block_keys, *aliased_columns(spanned=f"{start_mask} & {end_mask}"))
        .agg(*aliased_columns(last="max(struct(turn, payload_id))"))
        .selectExpr(
            "last.payload_id",
            "block",
            f"spanned & ~coalesce(bit_or(spanned) {later_steps_window}, 0) AS owned",
        )
        .filter("owned <> 0")
    )
    point_counts = (
        points.groupBy(
            "payload_id",
            *aliased_columns(
                block="shiftright(unix_date(day), 6)", bit="unix_date(day) & 63"
            ),
        )
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("payload_id", "block")
        .agg(*aliased_columns(days="collect_list(struct(bit, n))"))
    )
    live_point_count = (
        "aggregate(days, 0L, (total, day) -> total + day.n * getbit(owned, day.bit))"
    )
    return (
        owned_masks.join(point_counts, ["payload_id", "block"], "left")
        .groupBy("payload_id")
        .agg(
            *aliased_columns(
                owned_days="CAST(sum(bit_count(owned)) AS INT)",
                live_points=f"coalesce(sum({live_point_count}), 0)",
            )
        )
    )


def filter_live_points(points: DataFrame, last_overwrites: DataFrame) -> DataFrame:
    """Keep the points of one table that no later step overwrites. Each point must include its step's columns.

    A point outside its own step's range is kept if its day has no overwrite. A point inside the range requires a
    match, so callers can exclude a day by omitting it from ``last_overwrites``.
    """
    return points.join(last_overwrites, ["area_id", "day"], "left").filter(
        "coalesce(turn >= last_turn, day NOT BETWEEN clear_from AND clear_to)"
    )
