"""Separates the effects of area, year, month, weekday and hour on spot prices by backfitting.

Backfitting sets each factor's effects, in turn, to the mean residual of the other factors. Implemented naively, ten
sweeps over five factors would scan the prices fifty times. Because every update is linear in counts and sums, the
prices are instead aggregated once into cells (one per combination of levels), and the sweeps run on cross-tabulations.

Area is the only factor whose cardinality grows with the data, so it is never collected to the driver. An area's
effect is (S - N^T c) / n, where n is its row count, S the sum of its deviations from the mean, N its row counts per
calendar level and c the calendar effects. The area effects therefore contribute b - Gc to the calendar levels, where
b = sum(N S / n) and G = sum(N N^T / n). Spark computes these sums over areas, and their size depends only on the
number of calendar levels.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gridlens.functions.dates import HAS_VALID_TIME, LOCAL_HOUR
from gridlens.functions.expressions import aliased_columns
from gridlens.functions.numbers import array_sum
from gridlens.operators.series import spot_prices
from gridlens.schema import PRICES
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import materialize

# Calendar factors in update order. Each sweep updates the area effects first.
CALENDAR_FACTORS = {
    "year": "year(day)",
    "month": "month(day)",
    "weekday": "weekday(day) + 1",
    "hour": LOCAL_HOUR,
}

Level = tuple[str, int]


def _cross_tabulate(cells_df: DataFrame) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Return the calendar levels, their co-occurrence matrix (row counts on the diagonal) and their price sums."""
    grouping_sets = [
        list(factors)
        for size in (1, 2)
        for factors in combinations(CALENDAR_FACTORS, size)
    ]
    totals_df = cells_df.groupingSets(grouping_sets, *CALENDAR_FACTORS).agg(
        *aliased_columns(points="sum(points)", total="sum(total)")
    )
    rows_by_levels = {
        tuple((f, row[f]) for f in CALENDAR_FACTORS if row[f] is not None): row
        for row in totals_df.collect()
    }
    levels = sorted(key[0] for key in rows_by_levels if len(key) == 1)
    level_idx = {level: i for i, level in enumerate(levels)}
    crosstab = np.zeros((len(levels), len(levels)))
    for key, row in rows_by_levels.items():
        crosstab[level_idx[key[0]], level_idx[key[-1]]] = crosstab[
            level_idx[key[-1]], level_idx[key[0]]
        ] = row.points
    return (
        levels,
        crosstab,
        np.array([rows_by_levels[(level,)].total for level in levels]),
    )


def _area_profiles(cells_df: DataFrame, levels: list[Level]) -> DataFrame:
    """Return each area's row count (``points``), price sum (``total``) and row ``counts`` per calendar level."""
    count_exprs = ", ".join(
        f"sum(IF({factor} = {level}, points, 0D))" for factor, level in levels
    )
    return cells_df.groupBy("area_id").agg(
        *aliased_columns(
            points="sum(points)", total="sum(total)", counts=f"array({count_exprs})"
        )
    )


def _sum_over_areas(
    profiles_df: DataFrame, mean: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the vector b and the matrix G defined in the module docstring."""
    level_sums_df = (
        profiles_df.selectExpr("*", "posexplode(counts) AS (slot, n)")
        .groupBy("slot")
        .agg(
            *aliased_columns(b=f"sum(n * (total / points - {mean!r}D))"),
            Summarizer.sum(array_to_vector(col("counts")), expr("n / points")).alias(
                "g"
            ),
        )
    )
    rows = sorted(level_sums_df.collect(), key=lambda row: row.slot)
    return np.array([row.b for row in rows]), np.array(
        [row.g.toArray() for row in rows]
    )


def estimate_seasonal_effects(prices: DataFrame, *, sweeps: int = 10) -> DataFrame:
    """Return the row count and adjusted mean spot price per factor and level, with all other factors at their average."""
    cells_df = materialize(
        spot_prices(prices)
        .filter(HAS_VALID_TIME)
        .groupBy("area_id", *aliased_columns(**CALENDAR_FACTORS))
        .agg(*aliased_columns(points="count(*)", total="sum(price_eur_mwh)"))
    )
    levels, crosstab, totals = _cross_tabulate(cells_df)
    if not levels:
        return cells_df.selectExpr(
            "'area' AS factor", "area_id AS level", "points", "total AS adjusted_price"
        )

    counts = crosstab.diagonal()
    mean = float(totals.sum() / counts.sum())
    profiles_df = materialize(_area_profiles(cells_df, levels))
    b, g = _sum_over_areas(profiles_df, mean)

    effects = prev_effects = np.zeros(len(levels))
    for _ in range(sweeps):
        prev_effects = effects.copy()
        residual_sums = totals - mean * counts - (b - g @ prev_effects)
        for factor in CALENDAR_FACTORS:
            mask = np.array([name == factor for name, _ in levels])
            effects[mask] = (
                residual_sums[mask] - crosstab[np.ix_(mask, ~mask)] @ effects[~mask]
            ) / counts[mask]

    calendar_effects = (
        f"array({', '.join(f'{effect!r}D' for effect in prev_effects.tolist())})"
    )
    calendar_total = array_sum(
        f"zip_with(counts, {calendar_effects}, (n, effect) -> n * effect)"
    )
    area_prices_df = profiles_df.selectExpr(
        "'area' AS factor",
        "area_id AS level",
        "points",
        f"(total - {calendar_total}) / points AS adjusted_price",
    )
    calendar_rows_sql = ", ".join(
        f"('{factor}', {level}L, {int(n)}L, {mean + effect!r}D)"
        for (factor, level), n, effect in zip(levels, counts, effects.tolist())
    )
    return area_prices_df.union(prices.sparkSession.sql(f"VALUES {calendar_rows_sql}"))


def query_price_seasonal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the separate effects of area, year, month, weekday and hour on spot prices."""
    return estimate_seasonal_effects(read_table(spark, data_dir, PRICES))
