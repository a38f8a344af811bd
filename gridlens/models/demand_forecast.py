"""Forecasts each area's demand one day ahead.

A single model covers all areas, because it works on log demand relative to each area's recent level. It learns
weekly seasonality, the persistence of recent deviations from that level, and annual seasonal drift.
"""

from __future__ import annotations

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF
from gridlens.functions.expressions import literal, aliased_columns, over
from gridlens.functions.labels import IS_REAL_DEMAND
from gridlens.models.linear import (
    Parameters,
    clip_expr,
    fit_linear,
    linear_score,
    load_model,
    save_model,
)
from gridlens.plans.publish import create_output_store
from gridlens.schema import DEMAND
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Store

MODEL_NAME = "demand_model"

# Changes in log demand beyond this (a factor of 1.6) are treated as data entry errors and excluded from training.
_MAX_REAL_CHANGE = 0.5

_AREA_WINDOW = over(["area_id"], ["day"])
_LAST_WEEK_WINDOW = over(
    ["area_id"], ["day"], "ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING"
)


def _seasonal_delta(trig_fn: str, cycles_per_year: int) -> str:
    current, baseline = (
        f"{trig_fn}({day} * {cycles_per_year} * 2 * pi() / 365.25)"
        for day in ("unix_date(day)", "level_day")
    )
    return f"coalesce({current} - {baseline}, 0)"


_FEATURES = {
    "yesterday": f"IF(age = 1, {clip_expr('last - level', 0.1)}, 0)",
    "last_known": f"IF(age BETWEEN 2 AND 7, {clip_expr('last - level', 0.1)}, 0)",
    "day_before": f"IF(age = 1, {clip_expr('second_last - level', 0.1)}, 0)",
    **{
        f"season_{trig_fn}_{n}": _seasonal_delta(trig_fn, n)
        for trig_fn in ("sin", "cos")
        for n in (1, 2)
    },
}


def daily_demand(demand: DataFrame) -> DataFrame:
    """Return ``actual_mwh`` per area and day, taken from the positive actual demand record with the highest id."""
    return (
        demand.filter(f"day IS NOT NULL AND value_mwh > 0 AND {IS_REAL_DEMAND}")
        .groupBy("area_id", "day")
        .agg(*aliased_columns(actual_mwh="max_by(value_mwh, id)"))
    )


def _fit_weekly_seasonality(daily_df: DataFrame) -> dict[str, float]:
    """Estimate the mean log demand, and weekday effects as the cumulative sum of mean day-over-day log differences."""
    log_diff = f"IF(datediff(day, lag(day) {_AREA_WINDOW}) = 1, ln(actual_mwh) - ln(lag(actual_mwh) {_AREA_WINDOW}), NULL)"
    mean_diff_exprs = (
        f"avg(step) FILTER (WHERE weekday(day) = {n} AND abs(step) < {_MAX_REAL_CHANGE})"
        for n in range(7)
    )
    means = (
        daily_df.selectExpr("*", f"{log_diff} AS step")
        .selectExpr("avg(ln(actual_mwh))", *mean_diff_exprs)
        .collect()[0]
    )
    level, *diffs = (mean or 0.0 for mean in means)
    effects = list(accumulate(diff - sum(diffs) / 7 for diff in diffs))
    return {
        "default_level": level,
        **{
            f"weekday_{n}": effect - sum(effects) / 7
            for n, effect in enumerate(effects)
        },
    }


def _with_lag_features(daily_df: DataFrame, model: Parameters) -> DataFrame:
    """Add lag and rolling features per area, with weekly seasonality removed. All windows exclude the current day."""
    effects = ", ".join(f"{model[f'weekday_{n}']!r}D" for n in range(7))
    return (
        daily_df.selectExpr("*", f"array({effects})[weekday(day)] AS weekly")
        .selectExpr("*", "ln(actual_mwh) - weekly AS adjusted")
        .select(
            "*",
            *aliased_columns(
                level=f"percentile(adjusted, 0.5) {_LAST_WEEK_WINDOW}",
                level_day=f"percentile(unix_date(day), 0.5) {_LAST_WEEK_WINDOW}",
                age=f"datediff(day, lag(day) {_AREA_WINDOW})",
                last=f"lag(adjusted) {_AREA_WINDOW}",
                second_last=f"lag(adjusted, 2) {_AREA_WINDOW}",
            ),
        )
    )


def fit_demand_model(demand: DataFrame, cutoff_date: date) -> Parameters:
    """Fit the demand model using only the days before ``cutoff_date``."""
    daily_df = daily_demand(demand.filter(f"day < {literal(cutoff_date)}"))
    weekly_params = _fit_weekly_seasonality(daily_df)
    with Scratch(demand.sparkSession) as scratch:
        train_df = scratch.table(
            _with_lag_features(daily_df, weekly_params).filter(
                f"abs(adjusted - level) < {_MAX_REAL_CHANGE}"
            )
        )
        return {**weekly_params, **fit_linear(train_df, _FEATURES, "adjusted - level")}


def forecast_demand(
    demand: DataFrame, model: Parameters, start_date: date
) -> DataFrame:
    """Return actual and forecast demand per area and day, from ``start_date`` onward.

    An area with no history falls back to the mean level of the training data. The predicted change is clipped
    to the range allowed in training.
    """
    level = f"coalesce(level, {model['default_level']!r}D)"
    change = clip_expr(linear_score(model, _FEATURES), _MAX_REAL_CHANGE)
    return (
        _with_lag_features(daily_demand(demand), model)
        .filter(f"day >= {literal(start_date)}")
        .selectExpr(
            "area_id",
            "day",
            "actual_mwh",
            f"exp({level} + weekly + {change}) AS forecast_mwh",
        )
    )


def backtest_demand(demand: DataFrame, output: Store, split: date) -> DataFrame:
    """Fit on the days before ``split``, save the model, and forecast the remaining days with the saved model."""
    save_model(fit_demand_model(demand, split), output, MODEL_NAME)
    return forecast_demand(demand, load_model(output, MODEL_NAME), split)


def query_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return day-ahead demand forecasts for the current year, from a model trained on earlier years."""
    return backtest_demand(
        read_table(spark, data_dir, DEMAND),
        create_output_store(spark),
        date(as_of.year, 1, 1),
    )
