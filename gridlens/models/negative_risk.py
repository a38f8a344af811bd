"""Predicts the daily probability that the spot price falls to zero or below.

The model is a logistic regression on the day's generation mix, calendar features and recent minimum prices.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF
from gridlens.functions.expressions import literal, aliased_columns, over
from gridlens.functions.labels import IS_RENEWABLE, SOLAR_SOURCES, WIND_SOURCE, matches
from gridlens.functions.numbers import signed_log
from gridlens.models.linear import (
    Parameters,
    clip_expr,
    fit_linear,
    linear_score,
    load_model,
    save_model,
)
from gridlens.operators.series import filter_source_generation, spot_prices
from gridlens.plans.publish import create_output_store
from gridlens.schema import GENERATION, PRICES
from gridlens.sources.folders import read_tables
from gridlens.sources.scratch import materialize
from gridlens.sources.store import Store

MODEL_NAME = "negative_price_model"

_FEATURES = {
    "renewable_share": clip_expr("renewable_share", 1),
    "solar_share": clip_expr("solar_share", 1),
    "renewable_surplus": clip_expr("renewable_share - recent_share", 0.3),
    "wind_surplus": clip_expr("wind - recent_wind", 1),
    "wind_rise": f"IF(recent_wind IS NULL, 0, {clip_expr('wind - last_wind', 1)})",
    "no_generation": "renewable_share IS NULL",
    "weekend": "weekday(day) >= 5",
    "season_sin": "sin(2 * pi() * dayofyear(day) / 365.25)",
    "season_cos": "cos(2 * pi() * dayofyear(day) / 365.25)",
    "recent_frequency": "coalesce(recent_frequency, 0)",
    "recent_floor": "coalesce(recent_floor, 0)",
    "last_floor": "IF(recent_floor IS NULL, 0, last_floor)",
    "no_recent_prices": "recent_floor IS NULL",
}


def build_risk_features(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the ``happened`` label, generation mix, and lag and rolling features per area and day with spot prices.

    A day's ``floor`` is its minimum price divided by its mean absolute price, so it is comparable across price levels.
    """
    mix_df = (
        filter_source_generation(generation)
        .groupBy("area_id", "day")
        .agg(
            *aliased_columns(
                renewable_share=f"try_divide(sum(IF({IS_RENEWABLE}, value_mwh, 0)), sum(value_mwh))",
                solar_share=f"try_divide(sum(IF({matches('source', *SOLAR_SOURCES)}, value_mwh, 0)), sum(value_mwh))",
                wind=signed_log(
                    f"sum(value_mwh) FILTER (WHERE {matches('source', WIND_SOURCE)})"
                ),
            )
        )
    )
    floor_expr = clip_expr("try_divide(min(price_eur_mwh), avg(abs(price_eur_mwh)))", 1)
    area_window = over(["area_id"], ["day"])
    two_week_window = over(
        ["area_id"], ["day"], "RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING"
    )
    return (
        spot_prices(prices)
        .groupBy("area_id", "day")
        .agg(*aliased_columns(happened="min(price_eur_mwh) <= 0", floor=floor_expr))
        .join(mix_df, ["area_id", "day"], "left")
        .select(
            "*",
            *aliased_columns(
                recent_share=f"avg(renewable_share) {two_week_window}",
                recent_wind=f"avg(wind) {two_week_window}",
                recent_frequency=f"avg(CAST(happened AS INT)) {two_week_window}",
                recent_floor=f"avg(floor) {two_week_window}",
                last_wind=f"lag(wind) {area_window}",
                last_floor=f"lag(floor) {area_window}",
            ),
        )
        .drop("floor")
    )


def fit_risk_model(features_df: DataFrame, cutoff_date: date) -> Parameters:
    """Fit the model on the output of ``build_risk_features``, using only the days before ``cutoff_date``."""
    return fit_linear(
        features_df.filter(f"day < {literal(cutoff_date)}"),
        _FEATURES,
        "happened",
        family="binomial",
    )


def score_risk(
    features_df: DataFrame, model: Parameters, start_date: date
) -> DataFrame:
    """Return the outcome and predicted probability for ``build_risk_features`` rows from ``start_date`` onward."""
    return features_df.filter(f"day >= {literal(start_date)}").selectExpr(
        "area_id",
        "day",
        "happened",
        f"1 / (1 + exp(-{linear_score(model, _FEATURES)})) AS probability",
    )


def backtest_risk(
    generation: DataFrame, prices: DataFrame, output: Store, split: date
) -> DataFrame:
    """Fit on the days before ``split``, save the model, and score the remaining days with the saved model."""
    features_df = materialize(build_risk_features(generation, prices))
    save_model(fit_risk_model(features_df, split), output, MODEL_NAME)
    return score_risk(features_df, load_model(output, MODEL_NAME), split)


def query_negative_price_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily probability of a spot price <= 0 for the current year, from a model trained on earlier years."""
    return backtest_risk(
        *read_tables(spark, data_dir, GENERATION, PRICES),
        create_output_store(spark),
        date(as_of.year, 1, 1),
    )
