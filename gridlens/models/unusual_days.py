"""Ranks each area's days by a multivariate anomaly score.

Each signal is detrended with a centred four-week rolling median, adjusted for the area's weekly seasonality and
converted to a robust z-score. A day's score combines its z-scores while accounting for correlations between the
signals, so high emissions on a windy day stand out even when neither value is extreme on its own.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns, over
from gridlens.functions.numbers import signed_log
from gridlens.operators.series import daily_system_facts
from gridlens.schema import Facts
from gridlens.sources.folders import read_facts

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Amounts are compared on a signed log scale, which supports zero and negative values.
SIGNALS = {
    "generation": signed_log("generation_mwh"),
    "renewable_share": "try_divide(renewable_mwh, generation_mwh)",
    "demand": signed_log("demand_mwh"),
    "emissions": signed_log("emissions"),
    "net_import": "net_import_mwh",
    "price": signed_log("avg_price / 10"),
    "price_range": signed_log("(max_price - min_price) / 10"),
}

_SCORES_SCHEMA = "area_id BIGINT, day DATE, signals INT, score DOUBLE, main_signal STRING, main_departure DOUBLE, reason STRING"

# Reasons a day has no score, ordered from least to most data available for a signal.
UNSCORED_REASONS = ("no_values", "short_history", "no_variation")

# Minimum number of days for a rolling or weekday median. With fewer, fall back to the area's overall baseline.
_MIN_NEIGHBOURS = 5

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _compute_robust_z_scores(daily_facts: DataFrame, min_days: int) -> DataFrame:
    """Return each signal's robust z-score as ``departure``, per area and day.

    Where the z-score is null, ``reason`` is an index into ``UNSCORED_REASONS``.
    """
    signal_keys = ["area_id", "signal"]
    signal_window = over(signal_keys)
    weekday_window = over([*signal_keys, "weekday(day)"])
    rolling_window = over(
        signal_keys, ["day"], "RANGE BETWEEN 14 PRECEDING AND 14 FOLLOWING"
    )
    baseline = f"""IF(count(value) {rolling_window} >= {_MIN_NEIGHBOURS},
        percentile(value, 0.5) {rolling_window}, percentile(value, 0.5) {signal_window})"""
    weekday_effect = f"IF(count(excess) {weekday_window} >= {_MIN_NEIGHBOURS}, percentile(excess, 0.5) {weekday_window}, 0)"
    # The MAD is zero when more than half of the residuals are zero, so fall back to the mean absolute deviation.
    scale = f"coalesce(nullif(percentile(abs(rest), 0.5) {signal_window}, 0), avg(abs(rest)) {signal_window})"
    reason = f"CASE WHEN value IS NULL THEN 0 WHEN days < {min_days} THEN 1 WHEN typical <= 1e-9 THEN 2 END"
    z_score = f"IF(reason IS NULL, rest / ({_MAD_TO_SIGMA} * typical), NULL)"
    return (
        daily_facts.select("area_id", "day", *aliased_columns(**SIGNALS))
        .unpivot(["area_id", "day"], list(SIGNALS), "signal", "value")
        # Partition by area so that all windows and the scoring share one shuffle.
        .repartition("area_id")
        .selectExpr("*", f"value - {baseline} AS excess")
        .selectExpr("*", f"excess - {weekday_effect} AS rest")
        .selectExpr("*", f"{scale} AS typical", f"count(value) {signal_window} AS days")
        .select(
            "area_id",
            "day",
            "signal",
            *aliased_columns(reason=reason, departure=z_score),
        )
    )


def _estimate_correlations(z_scores: np.ndarray) -> np.ndarray:
    """Estimate the correlation matrix, with clipping to limit outlier influence and shrinkage to keep it invertible."""
    clipped = np.nan_to_num(np.clip(z_scores, -3, 3))
    clipped /= np.linalg.norm(clipped, axis=0).clip(1e-300)
    shrinkage = max(0.05, clipped.shape[1] / sum(clipped.shape))
    return (1 - shrinkage) * clipped.T @ clipped + shrinkage * np.eye(clipped.shape[1])


def _calibrate_scores(scores: np.ndarray) -> np.ndarray:
    """Shift and scale scores so their median and upper quartile are at most those of a standard normal distribution."""
    median, upper_quartile = np.nanquantile(scores, [0.5, 0.75])
    return (scores - max(median, 0)) / max(_MAD_TO_SIGMA * (upper_quartile - median), 1)


def _score_area(rows: pd.DataFrame) -> pd.DataFrame:
    """Score one area's days by Mahalanobis distance over each day's available signals.

    The group size is bounded by the number of calendar days.
    """
    pivoted = rows.pivot(index="day", columns="signal", values="departure").dropna(
        axis="columns", how="all"
    )
    z_scores = pivoted.to_numpy(float)
    scores, main_z_scores = np.full((2, len(pivoted)), np.nan)
    main_signals = np.full(len(pivoted), None)
    if z_scores.size:
        correlations = _estimate_correlations(z_scores)
        patterns, pattern_idx_by_day = np.unique(
            ~np.isnan(z_scores), axis=0, return_inverse=True
        )
        for pattern_idx in np.flatnonzero(patterns.any(axis=1)):
            day_mask = pattern_idx_by_day == pattern_idx
            signal_mask = patterns[pattern_idx]
            observed = z_scores[np.ix_(day_mask, signal_mask)]
            precision = np.linalg.inv(correlations[np.ix_(signal_mask, signal_mask)])
            weighted = observed @ precision
            main_idx = np.abs(weighted / np.sqrt(precision.diagonal())).argmax(axis=1)
            # The Wilson-Hilferty transform makes squared distances over different numbers of signals comparable.
            variance = 2 / (9 * signal_mask.sum())
            scores[day_mask] = (
                np.cbrt((weighted * observed).mean(axis=1)) - 1 + variance
            ) / np.sqrt(variance)
            main_signals[day_mask], main_z_scores[day_mask] = (
                pivoted.columns[signal_mask][main_idx],
                observed[np.arange(len(observed)), main_idx],
            )
        scores = _calibrate_scores(scores)
    reasons = rows.groupby("day")["reason"].max().map(dict(enumerate(UNSCORED_REASONS)))
    columns = {
        "area_id": rows["area_id"].iloc[0],
        "day": pivoted.index,
        "signals": (~np.isnan(z_scores)).sum(axis=1),
        "score": scores,
        "main_signal": main_signals,
        "main_departure": main_z_scores,
        "reason": np.where(np.isnan(scores), reasons[pivoted.index], None),
    }
    return pd.DataFrame(columns)


def score_unusual_days(
    facts: Facts, *, min_days: int = 5, threshold: float = 4.0
) -> DataFrame:
    """Score every day and assign its ``rank`` within its area, most anomalous first.

    ``score`` is scaled like a standard normal variable over an area's ordinary days, but is not a probability: bad
    rows and spikes give it a long tail. ``unusual`` flags scores above ``threshold``. ``main_signal`` is the signal
    least explained by the others, and ``main_departure`` is its signed z-score. A signal is used only if the area has
    values for it on at least ``min_days`` days. Days without a usable signal rank last, with a null score and one of
    ``UNSCORED_REASONS``.
    """
    scores = (
        _compute_robust_z_scores(daily_system_facts(facts), min_days)
        .groupBy("area_id")
        .applyInPandas(_score_area, _SCORES_SCHEMA)
    )
    return scores.selectExpr(
        "area_id",
        "day",
        f"row_number() {over(['area_id'], ['round(score, 9) DESC', 'day'])} AS rank",
        "score",
        f"coalesce(score > {threshold}, false) AS unusual",
        "signals",
        "main_signal",
        "main_departure",
        "reason",
    )


def query_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's days, ranked by multivariate anomaly score."""
    return score_unusual_days(read_facts(spark, data_dir))
