"""Intraday price analysis: hourly resampling, daily profiles, tariff-spot spreads and non-positive price episodes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import (
    HAS_VALID_TIME,
    LOCAL_HOUR,
    QUARTER_HOUR,
    TARIFF_BANDS,
    TimeBand,
    time_band,
    epoch_to_utc_timestamp,
)
from gridlens.functions.expressions import evaluate_once, aliased_columns, all_not_null
from gridlens.functions.labels import IS_SPOT, IS_TARIFF
from gridlens.operators.quantiles import exact_quantiles, interpolated
from gridlens.operators.series import (
    hourly_curves,
    keep_latest_per_instant,
    timestamp_prices,
)
from gridlens.operators.sizing import with_join_hint
from gridlens.operators.spells import session_block_expr, sessionize
from gridlens.schema import PRICES
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import materialize

PROFILE_PERCENTILES = (10, 50, 90)


def hourly_prices_utc(prices: DataFrame) -> DataFrame:
    """Resample prices to an hourly UTC grid, so that series and areas are comparable across DST transitions.

    Rows with the same timestamp are deduplicated by keeping the highest id. Rows on quarter-hour boundaries are
    deduplicated within the hourly aggregation, so only the rare off-grid rows are shuffled twice.
    """
    timestamped = timestamp_prices(prices)
    is_off_grid = f"instant % {QUARTER_HOUR} <> 0"
    quarter_hour_prices = [
        f"max_by(price, id) FILTER (WHERE second = {second})"
        for second in range(0, 3600, QUARTER_HOUR)
    ]

    def partial_agg_exprs(agg_func: str) -> list[str]:
        return [f"{agg_func}(price) FILTER (WHERE {is_off_grid})", *quarter_hour_prices]

    count_expr = " + ".join(
        [
            f"count_if({is_off_grid})",
            *(f"CAST({price} IS NOT NULL AS INT)" for price in quarter_hour_prices),
        ]
    )
    sum_expr = " + ".join(
        f"coalesce({partial_sum}, 0)" for partial_sum in partial_agg_exprs("sum")
    )
    return (
        timestamped.filter(f"NOT {is_off_grid}")
        .unionByName(keep_latest_per_instant(timestamped.filter(is_off_grid)))
        .selectExpr("*", "pmod(instant, 3600) AS second")
        .groupBy(
            "area_id",
            "series",
            *aliased_columns(hour_utc=epoch_to_utc_timestamp("(instant - second)")),
        )
        .agg(
            *aliased_columns(
                points=f"CAST({count_expr} AS INT)",
                avg_price=f"({sum_expr}) / ({count_expr})",
                min_price=f"least({', '.join(partial_agg_exprs('min'))})",
                max_price=f"greatest({', '.join(partial_agg_exprs('max'))})",
            )
        )
    )


def tariff_spot_spread(
    prices: DataFrame, bands: Sequence[TimeBand] = TARIFF_BANDS
) -> DataFrame:
    """Compute the regulated tariff's spread over spot per area, year and time band, for hours with both prices.

    Each series is averaged per hour first, so four quarter-hours have the same weight as one hourly point.
    """
    return (
        prices.filter(
            f"{all_not_null('day', 'utc_offset', 'price_eur_mwh')} AND {HAS_VALID_TIME} AND ({IS_SPOT} OR {IS_TARIFF})"
        )
        .selectExpr("*", f"{IS_SPOT} AS is_spot")
        .groupBy("area_id", "day", *aliased_columns(hour=LOCAL_HOUR), "utc_offset")
        .agg(
            *aliased_columns(
                tariff="avg(IF(is_spot, NULL, price_eur_mwh))",
                spot="avg(IF(is_spot, price_eur_mwh, NULL))",
            )
        )
        .filter(all_not_null("tariff", "spot"))
        .groupBy(
            "area_id",
            *aliased_columns(year="year(day)", band=time_band("hour * 3600", bands)),
        )
        .agg(
            *aliased_columns(
                hours="count(*)",
                avg_tariff="avg(tariff)",
                avg_spot="avg(spot)",
                avg_spread="avg(tariff - spot)",
                min_spread="min(tariff - spot)",
                max_spread="max(tariff - spot)",
            )
        )
    )


def price_profile(
    prices: DataFrame, percentiles: Sequence[int] = PROFILE_PERCENTILES
) -> DataFrame:
    """Compute the exact distribution of all prices by year, quarter, weekend flag and local hour.

    There are few groups and each grows with the data, so the percentiles are selected without sorting a group.
    """
    group_exprs = {
        "year": "year(day)",
        "quarter": "quarter(day)",
        "weekend": "weekday(day) >= 5",
        "hour": LOCAL_HOUR,
    }
    quantiles = {
        f"p{percentile}": Fraction(percentile, 100) for percentile in percentiles
    }
    valid_prices = prices.filter(
        f"{all_not_null('day', 'price_eur_mwh')} AND {HAS_VALID_TIME}"
    ).select(*aliased_columns(**group_exprs), "price_eur_mwh")
    return exact_quantiles(
        valid_prices,
        keys=list(group_exprs),
        value="price_eur_mwh",
        quantiles=quantiles,
        sums={
            "price_sum": "price_eur_mwh",
            "not_positive": "IF(price_eur_mwh <= 0, 1, 0)",
        },
    ).select(
        *group_exprs,
        "points",
        *aliased_columns(
            avg_price="price_sum / points",
            **{name: interpolated(name) for name in quantiles},
            pct_not_positive="100 * not_positive / points",
        ),
    )


def daily_peak_valley(prices: DataFrame, *, window_hours: int = 4) -> DataFrame:
    """Find the ``window_hours`` consecutive hours with the highest and lowest average price per area, series and day.

    Averages are compared at six decimals, so that floating-point noise doesn't break ties. Ties go to the earliest window.
    """
    window_avg_expr = f"({' + '.join(f'curve[start + {offset}]' for offset in range(window_hours))}) / {window_hours}"
    return (
        hourly_curves(
            prices.filter(all_not_null("day", "series")), "area_id", "series", "day"
        )
        .selectExpr(
            "*",
            f"transform(sequence(0, {24 - window_hours}), start -> {window_avg_expr}) AS windows",
        )
        .select(
            "*", evaluate_once(levels="transform(windows, price -> round(price, 6))")
        )
        .filter("array_max(levels) IS NOT NULL")
        .selectExpr(
            "area_id",
            "series",
            "day",
            "CAST(array_position(levels, array_max(levels)) - 1 AS INT) AS peak_hour",
            "windows[peak_hour] AS peak_price",
            "CAST(array_position(levels, array_min(levels)) - 1 AS INT) AS valley_hour",
            "windows[valley_hour] AS valley_price",
        )
    )


def negative_price_episodes(
    prices: DataFrame, *, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find contiguous episodes of prices at or below zero per series. Episodes can span midnight and DST transitions.

    Non-positive prices are rare, so the input is pre-filtered to the days that contain one before sorting.
    """
    timestamped = timestamp_prices(prices).selectExpr(
        "*",
        f"{session_block_expr(epoch_to_utc_timestamp('instant'), max_gap)} AS block",
    )
    candidate_blocks = materialize(
        timestamped.filter("price <= 0").select("area_id", "series", "block").distinct()
    )
    points = keep_latest_per_instant(
        timestamped.join(
            with_join_hint(candidate_blocks), candidate_blocks.columns, "left_semi"
        )
    ).select(
        "area_id",
        "series",
        *aliased_columns(
            utc=epoch_to_utc_timestamp("instant"),
            points="1",
            min_price="price",
            price_sum="price",
        ),
    )
    return sessionize(
        points,
        keys=["area_id", "series"],
        stamp="utc",
        max_gap=max_gap,
        member="min_price <= 0",
        totals={
            "points": "sum(points)",
            "min_price": "min(min_price)",
            "price_sum": "sum(price_sum)",
        },
    ).select(
        "area_id",
        "series",
        *aliased_columns(
            first_utc="first_at",
            last_utc="last_at",
            points="CAST(points AS INT)",
            min_price="min_price",
            avg_price="price_sum / points",
        ),
    )


def query_hourly_prices_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and quarter-hourly prices resampled to an hourly UTC grid."""
    return hourly_prices_utc(read_table(spark, data_dir, PRICES))


def query_tariff_spot_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread between the regulated tariff and the spot price, per area, year and time band."""
    return tariff_spot_spread(read_table(spark, data_dir, PRICES))


def query_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact price distribution by year, quarter, weekend flag and hour."""
    return price_profile(read_table(spark, data_dir, PRICES))


def query_daily_peak_valley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's highest- and lowest-priced four-hour windows."""
    return daily_peak_valley(read_table(spark, data_dir, PRICES))


def query_negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous episodes of prices at or below zero."""
    return negative_price_episodes(read_table(spark, data_dir, PRICES))
