"""Gap-based sessionization for time series of any length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from gridlens.functions.expressions import aliased_columns, over


def session_block_expr(stamp: str, max_gap: timedelta) -> str:
    """Return SQL that buckets timestamps into whole-day blocks longer than ``max_gap``.

    A session cannot skip a block, and only blocks containing a member row affect sessions.
    """
    return f"floor(unix_date(CAST({stamp} AS DATE)) / {max_gap.days + 1})"


def sessionize(
    points: DataFrame,
    *,
    keys: Sequence[str],
    stamp: str,
    max_gap: timedelta,
    totals: Mapping[str, str],
    member: str = "true",
) -> DataFrame:
    """Return one row per session: a maximal run of consecutive ``member`` points at most ``max_gap`` apart.

    ``stamp`` must be unique within each ``keys`` group. A point that fails the ``member`` predicate ends a session.
    The result has the keys, ``first_at``, ``last_at`` and the ``totals``, which map each column to the aggregate
    expression that merges it.

    Partial sessions are first computed within each block from ``session_block_expr``. Only those that include a
    block's first or last point, at most two per block, are then shuffled to a single task to be merged.
    """
    gap_interval = f"INTERVAL '{max_gap.total_seconds():f}' SECOND"
    block_window = over([*keys, "_block"], [stamp])
    partial_sessions = (
        points.selectExpr(
            "*",
            f"{session_block_expr(stamp, max_gap)} AS _block",
            f"{member} AS _member",
        )
        .select(
            "*",
            *aliased_columns(
                _continues=f"lag(_member) {block_window} AND {stamp} <= lag({stamp}) {block_window} + {gap_interval}",
                _opens=f"lag({stamp}) {block_window} IS NULL",
                _closes=f"lead({stamp}) {block_window} IS NULL",
            ),
        )
        .filter("_member")
        .selectExpr("*", f"max(IF(_continues, NULL, {stamp})) {block_window} AS _first")
        .groupBy(*keys, "_block", "_first")
        .agg(
            *aliased_columns(
                _last=f"max({stamp})",
                _opens="bool_or(_opens)",
                _closes="bool_or(_closes)",
                **totals,
            )
        )
    )

    merge_window = over([*keys, "_inside"], ["_first"])
    return (
        partial_sessions.selectExpr(
            "*", "IF(_opens OR _closes, NULL, _block) AS _inside"
        )
        .selectExpr(
            "*",
            f"_opens AND lag(_closes) {merge_window} AND _first <= lag(_last) {merge_window} + {gap_interval} AS _joins",
        )
        .selectExpr("*", f"max(IF(_joins, NULL, _first)) {merge_window} AS first_at")
        .groupBy(*keys, "_inside", "first_at")
        .agg(*aliased_columns(last_at="max(_last)", **totals))
        .drop("_inside")
    )
