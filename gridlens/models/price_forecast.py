"""Forecasts the next day's hourly spot prices.

The baseline (``usual``) is each hour's mean price over the previous two weeks. A single model for all areas and hours
adjusts it using yesterday's deviation from the baseline and the day of the week. Deviations are normalized by the
area's recent price level, so that a year of high prices doesn't outweigh the others.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF
from gridlens.functions.expressions import evaluate_once, literal, aliased_columns, over
from gridlens.functions.numbers import array_sum
from gridlens.models.linear import (
    Parameters,
    clip_expr,
    fit_linear,
    linear_score,
    load_model,
    save_model,
)
from gridlens.operators.series import hourly_curves, spot_prices
from gridlens.plans.publish import create_output_store
from gridlens.schema import PRICES
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import materialize
from gridlens.sources.store import Store

MODEL_NAME = "price_model"

# How far the hourly baseline is below the daily baseline. Large for hours when solar output depresses prices.
_DIP_EXPR = clip_expr("(usual_day - usual) / scale", 2)
_HOURLY_PRICE_LAG = f"IF(age = 1, {clip_expr('(last_price - usual) / scale', 1)}, 0)"
_DAILY_PRICE_LAG = (
    f"IF(age = 1, {clip_expr('(last_day_price - usual_day) / scale', 1)}, 0)"
)

_FEATURES = {
    "hour_yesterday": _HOURLY_PRICE_LAG,
    "day_yesterday": _DAILY_PRICE_LAG,
    "dip": _DIP_EXPR,
    "hour_yesterday_in_dip": f"{_HOURLY_PRICE_LAG} * greatest({_DIP_EXPR}, 0)",
    "day_yesterday_in_dip": f"{_DAILY_PRICE_LAG} * {_DIP_EXPR}",
    **{f"weekday_{n}": f"weekday(day) = {n}" for n in range(1, 7)},
    "weekend_in_dip": f"IF(weekday(day) >= 5, {_DIP_EXPR}, 0)",
    "after_weekend_in_dip": f"IF(weekday(day) IN (6, 0), {_DIP_EXPR}, 0)",
}
_LABEL = "(actual_price - usual) / scale"

# Deviations from the baseline beyond the recent price level are spikes: excluded from training, clipped in forecasts.
_MAX_REAL_CHANGE = 1


def _array_mean(array_expr: str) -> str:
    return f"({array_sum(f'array_compact({array_expr})')} / size(array_compact({array_expr})))"


def build_price_features(prices: DataFrame) -> DataFrame:
    """Return each area's daily spot price ``curve`` with lag and rolling features.

    Each day is one row of 24 hourly prices, which keeps the window input small. Prices used in the features of later
    days are capped at three times their own day's mean absolute price, to limit the influence of spikes.
    """
    area_window = over(["area_id"], ["day"])
    two_week_window = over(
        ["area_id"], ["day"], "RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING"
    )
    return (
        hourly_curves(spot_prices(prices), "area_id", "day")
        .select(
            "*",
            evaluate_once(
                cap=f"3 * {_array_mean('transform(curve, price -> abs(price))')}"
            ),
        )
        .selectExpr(
            "*",
            "transform(curve, price -> IF(abs(price) > cap, sign(price) * cap, price)) AS capped",
        )
        .selectExpr("*", f"{_array_mean('capped')} AS day_price")
        .select(
            "area_id",
            "day",
            "curve",
            "day_price",
            *aliased_columns(
                age=f"datediff(day, lag(day) {area_window})",
                last_curve=f"lag(capped) {area_window}",
                last_day_price=f"lag(day_price) {area_window}",
                usual_curve=f"array({', '.join(f'avg(capped[{hour}]) {two_week_window}' for hour in range(24))})",
                usual_day=f"avg(day_price) {two_week_window}",
                scale=f"greatest(avg(abs(day_price)) {two_week_window}, 1)",
            ),
        )
    )


def _explode_hours(features_df: DataFrame) -> DataFrame:
    return (
        features_df.selectExpr("*", "posexplode(curve) AS (hour, actual_price)")
        .filter("actual_price IS NOT NULL")
        .selectExpr("*", "usual_curve[hour] AS usual", "last_curve[hour] AS last_price")
    )


def fit_price_model(features_df: DataFrame, cutoff_date: date) -> Parameters:
    """Fit the model on the output of ``build_price_features``, using only the days before ``cutoff_date``."""
    history_df = features_df.filter(f"day < {literal(cutoff_date)}")
    (mean_price,) = history_df.selectExpr("coalesce(avg(day_price), 0)").collect()[0]
    train_df = _explode_hours(history_df).filter(f"abs({_LABEL}) < {_MAX_REAL_CHANGE}")
    return {"default_price": mean_price, **fit_linear(train_df, _FEATURES, _LABEL)}


def forecast_prices(
    features_df: DataFrame, model: Parameters, start_date: date
) -> DataFrame:
    """Return actual and forecast prices per local hour for ``build_price_features`` rows from ``start_date`` onward.

    After a two-week gap, the forecast falls back to the last known price, or to the training mean if there is none.
    """
    change = clip_expr(linear_score(model, _FEATURES), _MAX_REAL_CHANGE)
    forecast = f"coalesce(usual + scale * {change}, last_price, last_day_price, {model['default_price']!r}D)"
    return _explode_hours(
        features_df.filter(f"day >= {literal(start_date)}")
    ).selectExpr(
        "area_id", "day", "hour", "actual_price", f"{forecast} AS forecast_price"
    )


def backtest_prices(prices: DataFrame, output: Store, split: date) -> DataFrame:
    """Fit on the days before ``split``, save the model, and forecast the remaining days with the saved model."""
    features_df = materialize(build_price_features(prices))
    save_model(fit_price_model(features_df, split), output, MODEL_NAME)
    return forecast_prices(features_df, load_model(output, MODEL_NAME), split)


def query_price_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return day-ahead hourly spot price forecasts for the current year, from a model trained on earlier years."""
    return backtest_prices(
        read_table(spark, data_dir, PRICES),
        create_output_store(spark),
        date(as_of.year, 1, 1),
    )
