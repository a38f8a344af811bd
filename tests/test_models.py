"""Test models against brute-force reference implementations and on held-out days."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from gridlens.models.demand_forecast import backtest_demand
from gridlens.models.negative_risk import backtest_risk
from gridlens.models.price_forecast import backtest_prices
from gridlens.models.regimes import detect_price_regimes
from gridlens.models.seasonal_effects import estimate_seasonal_effects
from gridlens.models.shapes import MEAN_SHAPES, cluster_price_shapes
from gridlens.models.unusual_days import score_unusual_days
from gridlens.schema import DEMAND, GENERATION, PRICES
from gridlens.sources.folders import read_facts, read_table, read_tables
from tests.builders import make_facts, make_df
from tests.compare import assert_same_rows, collect_sorted

SPLIT_DATE = date(2026, 1, 1)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir):
    return data_root / "sf0.01" if request.param == "sample" else messy_dir


def load_spot_prices(data_dir, timed=True):
    pdf = pd.read_parquet(data_dir / "prices.parquet").dropna(
        subset=["day", "price_eur_mwh"]
    )
    pdf = pdf[
        (pdf.series.str.lower() == "spot")
        & (pdf.second_of_day.between(0, 86399) | (not timed))
    ]
    return pdf.assign(price=pdf.price_eur_mwh, hour=pdf.second_of_day // 3600)


def test_seasonal_effects_match_ten_backfitting_iterations(spark, data_dir):
    pdf = load_spot_prices(data_dir)
    days = pd.to_datetime(pdf.day).dt
    calendar = {"year": days.year, "month": days.month, "weekday": days.weekday + 1}
    levels = {"area": pdf.area_id, **calendar, "hour": pdf.hour}
    effects = pd.DataFrame(0.0, index=pdf.index, columns=list(levels))
    for _ in range(10):
        for factor, level in levels.items():
            residuals = (
                pdf.price - pdf.price.mean() - effects.drop(columns=factor).sum(axis=1)
            )
            effects[factor] = residuals.groupby(level).transform("mean")
    expected = [
        (
            factor,
            int(value),
            len(level_effects),
            pdf.price.mean() + level_effects.iloc[0],
        )
        for factor, level in levels.items()
        for value, level_effects in effects[factor].groupby(level)
    ]
    assert_same_rows(
        collect_sorted(
            estimate_seasonal_effects(read_table(spark, str(data_dir), PRICES))
        ),
        expected,
    )


def find_exact_change_points(prices, min_days):
    """Return segment boundaries found by binary segmentation with exact rational arithmetic."""
    sums, squares = (
        list(accumulate((Fraction(price) ** power for price in prices), initial=0))
        for power in (1, 2)
    )

    def squared_error(start, end):
        return (
            squares[end]
            - squares[start]
            - (sums[end] - sums[start]) ** 2 / (end - start)
        )

    boundaries = [0, len(prices)]
    for _ in range(4):
        candidates = [
            (
                squared_error(start, end)
                - squared_error(start, split)
                - squared_error(split, end),
                -split,
            )
            for start, end in zip(boundaries, boundaries[1:])
            for split in range(start + min_days, end - min_days + 1)
        ]
        if candidates and max(candidates)[0] > 1:
            boundaries = sorted([*boundaries, -max(candidates)[1]])
    return boundaries


@pytest.mark.parametrize("min_days", [2, 14])
def test_regimes_match_exhaustive_search(spark, data_dir, min_days):
    expected = []
    for area, area_pdf in load_spot_prices(data_dir, timed=False).groupby("area_id"):
        daily = area_pdf.groupby("day").price.mean()
        boundaries = find_exact_change_points(daily.tolist(), min_days)
        for regime_id, regime in enumerate(
            (daily.iloc[start:end] for start, end in zip(boundaries, boundaries[1:])),
            start=1,
        ):
            expected.append(
                (
                    int(area),
                    regime_id,
                    regime.index[0],
                    regime.index[-1],
                    len(regime),
                    regime.mean(),
                )
            )
    assert_same_rows(
        collect_sorted(
            detect_price_regimes(
                read_table(spark, str(data_dir), PRICES), min_days=min_days
            )
        ),
        expected,
    )


def test_change_point_tie_selects_earlier_split(spark):
    levels = [10.1] * 14 + [70.3] * 14 + [10.1] * 14
    prices = make_df(
        spark,
        PRICES,
        [
            (SPLIT_DATE + timedelta(n), 0, "", "spot", level)
            for n, level in enumerate(levels)
        ],
    )
    assert collect_sorted(
        detect_price_regimes(prices, max_cuts=1), "regime", "days"
    ) == [(1, 14), (2, 28)]


def test_price_shapes_converge_to_six_compact_clusters(spark, output, data_root):
    data_dir = data_root / "sf0.01"
    curves = (
        load_spot_prices(data_dir)
        .pivot_table(index=["area_id", "day"], columns="hour", values="price")
        .dropna()
    )
    curves = curves[curves.max(axis=1) - curves.min(axis=1) >= 0.001]
    shapes = curves.sub(curves.mean(axis=1), axis=0).div(
        curves.std(axis=1, ddof=0), axis=0
    )

    result = cluster_price_shapes(
        read_table(spark, str(data_dir), PRICES), output
    ).toPandas()
    assert len(result) == len(shapes)
    result = result.set_index(["area_id", "day"]).loc[shapes.index]
    centroids = shapes.groupby(result.cluster).mean().to_numpy()
    distances = ((shapes.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        [shape for *_, shape in collect_sorted(output.snapshot().read(MEAN_SHAPES))],
        centroids,
    )
    assert sorted(set(result.cluster)) == list(range(6))
    assert np.allclose(
        result.distance, distances[np.arange(len(shapes)), result.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.97
    assert result.distance.sum() <= ((shapes - shapes.mean()) ** 2).to_numpy().sum() / 2


def join_lagged_values(result, history, lag_days):
    """Join each row to its ``history`` value from ``lag_days`` days earlier, dropping unmatched rows."""
    lagged = history.rename("earlier").reset_index()
    return result.merge(lagged.assign(day=lagged.day + timedelta(lag_days)))


def test_demand_forecast_beats_previous_week_baseline(spark, output, data_root):
    data_dir = data_root / "sf0.01"
    pdf = pd.read_parquet(data_dir / "demand.parquet").sort_values("id")
    pdf = pdf[(pdf.series.str.lower() == "demanda") & (pdf.value_mwh > 0)]
    daily = pdf.groupby(["area_id", "day"]).value_mwh.last()
    result = backtest_demand(
        read_table(spark, str(data_dir), DEMAND), output, SPLIT_DATE
    ).toPandas()
    assert len(result) == sum(day >= SPLIT_DATE for _, day in daily.index)
    scored = join_lagged_values(result, daily, 7)
    errors = (
        scored[["forecast_mwh", "earlier"]]
        .div(scored.actual_mwh, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.forecast_mwh < 0.75 * errors.earlier


def test_price_forecast_beats_previous_day_baseline(spark, output, data_root):
    data_dir = data_root / "sf0.01"
    hourly = load_spot_prices(data_dir).groupby(["area_id", "day", "hour"]).price.mean()
    result = backtest_prices(
        read_table(spark, str(data_dir), PRICES), output, SPLIT_DATE
    ).toPandas()
    assert len(result) == sum(day >= SPLIT_DATE for _, day, _ in hourly.index)
    scored = join_lagged_values(result, hourly, 1)
    errors = (
        scored[["forecast_price", "earlier"]]
        .sub(scored.actual_price, axis=0)
        .abs()
        .mean()
    )
    assert errors.forecast_price < 0.9 * errors.earlier


def test_risky_days_get_higher_probabilities(spark, output, data_root):
    result = backtest_risk(
        *read_tables(spark, str(data_root / "sf0.1"), GENERATION, PRICES),
        output,
        SPLIT_DATE,
    ).toPandas()
    positives = result.happened.sum()
    negatives = (~result.happened).sum()
    area_under_curve = (
        result.probability.rank()[result.happened].mean() - (positives + 1) / 2
    ) / negatives
    assert result.probability.between(0, 1).all()
    assert area_under_curve > 0.8


@pytest.mark.parametrize("model", ["demand", "prices", "risk"])
def test_forecasts_do_not_leak_same_day_or_future_data(spark, output, data_root, model):
    demand, generation, prices = read_tables(
        spark, str(data_root / "sf0.01"), DEMAND, GENERATION, PRICES
    )
    table, df = (DEMAND, demand) if model == "demand" else (PRICES, prices)
    backtest = {
        "demand": backtest_demand,
        "prices": backtest_prices,
        "risk": lambda *args: backtest_risk(generation, *args),
    }[model]

    def collect_forecasts(source_df):
        result = backtest(source_df, output, SPLIT_DATE)
        return collect_sorted(
            result.where("day <= '2026-10-20'").drop(result.columns[-2])
        )

    perturbed_expr = f"IF(day >= '2026-10-20', {table.measure} * 3 + 50, {table.measure}) AS {table.measure}"
    df = df.where(f"{table.measure} > 0 OR {table is PRICES}")
    assert_same_rows(
        collect_forecasts(df.selectExpr(f"* EXCEPT ({table.measure})", perturbed_expr)),
        collect_forecasts(df),
    )


def test_forecasts_are_produced_without_training_data(spark, output):
    tables = make_facts(
        spark,
        demand=[("2026-05-05", "Demanda", 9.0)],
        prices=[("2026-05-05", 0, "", "spot", -1.0)],
    )
    assert backtest_demand(tables[DEMAND], output, SPLIT_DATE).first().forecast_mwh > 0
    assert (
        backtest_prices(tables[PRICES], output, SPLIT_DATE).first().forecast_price == 0
    )
    assert (
        backtest_risk(tables[GENERATION], tables[PRICES], output, SPLIT_DATE)
        .first()
        .probability
        == 0.5
    )


def test_forecasts_stay_finite_on_messy_rows(spark, output, messy_dir):
    demand, generation, prices = read_tables(
        spark, str(messy_dir), DEMAND, GENERATION, PRICES
    )
    assert (
        backtest_demand(demand, output, SPLIT_DATE)
        .toPandas()
        .forecast_mwh.between(1e-9, 1e9)
        .all()
    )
    assert np.isfinite(
        backtest_prices(prices, output, SPLIT_DATE).toPandas().forecast_price
    ).all()
    assert (
        backtest_risk(generation, prices, output, SPLIT_DATE)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


def test_data_entry_error_and_correlation_anomaly_rank_most_unusual(spark):
    rng = random.Random(8)
    generation, demand, emissions = [], [], []
    for n in range(200):
        day = SPLIT_DATE + timedelta(n)
        activity = rng.gauss(0, 0.05)
        # Day 120 is a multivariate outlier: generation is high and emissions are low, but each is within its normal range.
        generation_delta, emissions_delta = (
            (0.08, -0.08) if n == 120 else (activity, activity + rng.gauss(0, 0.003))
        )
        generation.append((day, "Carbón", 1000 * (1 + generation_delta)))
        emissions.append((day, "Carbón", 900 * (1 + emissions_delta)))
        if n % 9:
            baseline = rng.gauss(800, 20) * (0.7 if day.weekday() == 6 else 1)
            demand.append((day, "Demanda", baseline * 10 if n == 50 else baseline))
    tables = make_facts(
        spark, generation=generation, demand=demand, emissions=emissions
    )
    ranked = score_unusual_days(tables).orderBy("rank").collect()
    assert len(ranked) == 200
    assert [(row.day - SPLIT_DATE).days for row in ranked if row.unusual] == [50, 120]
    assert ranked[0].main_signal == "demand" and ranked[0].main_departure > 0


def test_scores_stay_finite_with_extreme_negative_value(spark):
    demand = [
        (SPLIT_DATE + timedelta(n), "Demanda", -4e9 if n == 20 else 800.0 + n % 5)
        for n in range(40)
    ]
    scores = (
        score_unusual_days(make_facts(spark, demand=demand))
        .toPandas()
        .set_index("rank")
    )
    assert np.isfinite(scores.score).all()
    assert scores.day[1] == SPLIT_DATE + timedelta(20) and scores.main_departure[1] < 0


def test_every_area_day_has_a_score_or_reason_code(spark):
    sparse = [
        {
            "day": SPLIT_DATE + timedelta(40 * n),
            "value_mwh": 8000.0 if n == 3 else 800.0 + n,
        }
        for n in range(8)
    ]
    constant = [
        {"area_id": 2, "day": SPLIT_DATE + timedelta(n), "value_mwh": 5.0}
        for n in range(6)
    ]
    edge_cases = [
        {"day": SPLIT_DATE + timedelta(1)},
        {"area_id": 3, "day": SPLIT_DATE, "value_mwh": 1.0},
    ]
    ranked = score_unusual_days(
        make_facts(
            spark,
            demand=[
                {**row, "series": "Demanda"} for row in sparse + constant + edge_cases
            ],
        )
    )
    assert collect_sorted(ranked.where("unusual"), "area_id", "day", "rank") == [
        (1, SPLIT_DATE + timedelta(120), 1)
    ]
    assert collect_sorted(
        ranked.groupBy("area_id", ranked.score.isNull(), "reason").count()
    ) == [
        (1, False, None, 8),
        (1, True, "no_values", 1),
        (2, True, "no_variation", 6),
        (3, True, "short_history", 1),
    ]


def test_scoring_includes_every_day_of_sparse_histories(spark, data_root):
    tables = read_facts(spark, str(data_root / "sf0.001"))
    days = {
        day
        for df in tables.values()
        for day in collect_sorted(df.where("day IS NOT NULL"), "area_id", "day")
    }
    assert collect_sorted(score_unusual_days(tables), "area_id", "day") == sorted(days)
