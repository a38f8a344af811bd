"""Splits each area's price history into regimes by change point detection, which shows when price shocks occurred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns, over
from gridlens.operators.sequences import PRECEDING_ROWS_FRAME
from gridlens.operators.series import daily_spot_prices
from gridlens.schema import PRICES
from gridlens.sources.folders import read_table

# Gains within this relative tolerance differ only by floating-point noise and are treated as ties.
_TIE_TOLERANCE = 1e-12


def _apply_best_split(daily_df: DataFrame, min_days: int, min_gain: float) -> DataFrame:
    """Apply each area's highest-gain split. ``segment`` holds the segment's start date, or null for the first segment.

    Splitting n days after the first k, whose deviations from the segment mean sum to s, reduces the squared error by
    s^2 n / (k (n - k)). Running sums can therefore score all candidate splits at once.
    """
    segment_window = over(["area_id", "segment"])
    preceding_window = over(["area_id", "segment"], ["day"], PRECEDING_ROWS_FRAME)
    area_window = over(["area_id"])
    return (
        daily_df.select(
            "*",
            *aliased_columns(
                n=f"count(*) {segment_window}",
                excess=f"price - avg(price) {segment_window}",
            ),
        )
        .select(
            "*",
            *aliased_columns(
                k=f"count(*) {preceding_window}", s=f"sum(excess) {preceding_window}"
            ),
        )
        .selectExpr(
            "*",
            f"IF(least(k, n - k) >= {min_days}, s * s * n / (k * (n - k)), NULL) AS gain",
        )
        .selectExpr(
            "*",
            f"gain > {min_gain}D AND gain >= max(gain) {area_window} * (1 - {_TIE_TOLERANCE}) AS is_best",
        )
        .selectExpr(
            "*", f"min(IF(is_best, struct(day, segment), NULL)) {area_window} AS cut"
        )
        .selectExpr("*", "day >= cut.day AND segment <=> cut.segment AS is_cut_off")
        .selectExpr(
            "area_id", "day", "price", "IF(is_cut_off, cut.day, segment) AS segment"
        )
    )


def detect_price_regimes(
    prices: DataFrame, *, max_cuts: int = 4, min_days: int = 14, min_gain: float = 1.0
) -> DataFrame:
    """Run binary segmentation on each area's daily spot prices and return one row per regime, numbered in time order.

    Each of the ``max_cuts`` iterations applies the split that most reduces the squared error, the earliest on a tie.
    A split must leave at least ``min_days`` days on each side and reduce the error by more than ``min_gain``.
    """
    # Repartition by area once, so the windows in all iterations share a single shuffle.
    daily_df = (
        daily_spot_prices(prices)
        .repartition("area_id")
        .selectExpr("*", "CAST(NULL AS DATE) AS segment")
    )
    for _ in range(max_cuts):
        daily_df = _apply_best_split(daily_df, min_days, min_gain)
    return (
        daily_df.groupBy("area_id", "segment")
        .agg(
            *aliased_columns(
                first_day="min(day)",
                last_day="max(day)",
                days="CAST(count(*) AS INT)",
                avg_price="avg(price)",
            )
        )
        .selectExpr("*", f"row_number() {over(['area_id'], ['first_day'])} AS regime")
        .select("area_id", "regime", "first_day", "last_day", "days", "avg_price")
    )


def query_price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's price regimes: periods with distinct price levels."""
    return detect_price_regimes(read_table(spark, data_dir, PRICES))
