"""Regresses the daily spot price on the renewable share of generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.amounts import as_double
from gridlens.functions.expressions import aliased_columns
from gridlens.functions.numbers import percent
from gridlens.operators.series import daily_spot_prices, aggregate_generation
from gridlens.schema import GENERATION, PRICES
from gridlens.sources.folders import read_tables

# A share or price whose range within a year is below this is constant up to floating-point noise.
_MIN_SPAN = 1e-6


def renewable_price_effect(
    generation: DataFrame, prices: DataFrame, *, min_days: int = 5
) -> DataFrame:
    """Fit a least-squares regression of the daily price on the renewable percentage, per area and year.

    Slope, intercept and R-squared are null with fewer than ``min_days`` days, or if the share or price is constant.
    """
    renewable_mwh = as_double("renewable_mwh")
    total_mwh = as_double("generation_mwh")
    daily_df = aggregate_generation(generation, "area_id", "day").filter(
        f"{total_mwh} > 0"
    )
    slope = "try_divide(covariance, share_variance)"
    return (
        daily_df.selectExpr(
            "area_id", "day", f"{percent(renewable_mwh, total_mwh)} AS share"
        )
        .join(daily_spot_prices(prices), ["area_id", "day"])
        .groupBy("area_id", *aliased_columns(year="year(day)"))
        .agg(
            *aliased_columns(
                days="CAST(count(*) AS INT)",
                span="least(max(share) - min(share), max(price) - min(price))",
                mean_share="avg(share)",
                mean_price="avg(price)",
                share_variance="var_pop(share)",
                price_variance="var_pop(price)",
                covariance="covar_pop(share, price)",
            )
        )
        .selectExpr(
            "area_id",
            "year",
            "days",
            f"IF(days >= {min_days} AND span >= {_MIN_SPAN}, {slope}, NULL) AS slope",
            "mean_price - slope * mean_share AS intercept",
            "try_divide(slope * covariance, price_variance) AS r_squared",
        )
    )


def query_renewable_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression of the spot price on the renewable share, per area and year."""
    return renewable_price_effect(*read_tables(spark, data_dir, GENERATION, PRICES))
