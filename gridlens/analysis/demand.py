"""Demand trends and accuracy of the published demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns, over, all_not_null
from gridlens.functions.labels import IS_FORECAST_DEMAND, IS_REAL_DEMAND
from gridlens.functions.numbers import percent
from gridlens.schema import DEMAND
from gridlens.sources.folders import read_table


def demand_year_over_year(demand: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date demand per area, with a year-over-year comparison for each month.

    Only days present in both years are compared, so that a partial month doesn't look like a drop in demand.
    """
    # With dates encoded as yyyyMMdd integers, the same day of the previous year is exactly 10,000 less.
    previous_year_window = over(
        ["area_id"], ["day_number"], "RANGE BETWEEN 10000 PRECEDING AND 10000 PRECEDING"
    )
    return (
        demand.filter(f"{all_not_null('day', 'value_mwh')} AND {IS_REAL_DEMAND}")
        .groupBy("area_id", "day")
        .agg(
            *aliased_columns(
                mwh="sum(value_mwh)",
                day_number="year(day) * 10000 + month(day) * 100 + dayofmonth(day)",
            )
        )
        .selectExpr("*", f"max(mwh) {previous_year_window} AS earlier_mwh")
        .groupBy("area_id", *aliased_columns(year="year(day)", month="month(day)"))
        .agg(
            *aliased_columns(
                days="CAST(count(*) AS INT)",
                mwh="sum(mwh)",
                matched_days="CAST(count(earlier_mwh) AS INT)",
                pct_of_previous_year=percent(
                    "sum(mwh) FILTER (WHERE earlier_mwh IS NOT NULL)",
                    "sum(earlier_mwh)",
                ),
            )
        )
        .selectExpr(
            "* EXCEPT (matched_days, pct_of_previous_year)",
            f"sum(mwh) {over(['area_id', 'year'], ['month'])} AS ytd_mwh",
            "matched_days",
            "pct_of_previous_year",
        )
    )


def demand_forecast_error(demand: DataFrame) -> DataFrame:
    """Compute the published forecast's error metrics per area and year, over days with a forecast and positive demand.

    Duplicate rows for a day are resolved by keeping the highest id.
    """
    return (
        demand.filter(all_not_null("day", "value_mwh"))
        .groupBy("area_id", "day")
        .agg(
            *aliased_columns(
                actual=f"max_by(value_mwh, id) FILTER (WHERE {IS_REAL_DEMAND})",
                forecast=f"max_by(value_mwh, id) FILTER (WHERE {IS_FORECAST_DEMAND})",
            )
        )
        .filter("actual > 0 AND forecast IS NOT NULL")
        .groupBy("area_id", *aliased_columns(year="year(day)"))
        .agg(
            *aliased_columns(
                days="CAST(count(*) AS INT)",
                mae_mwh="avg(abs(forecast - actual))",
                rmse_mwh="sqrt(avg(pow(forecast - actual, 2)))",
                mape_pct="avg(100 * abs(forecast - actual) / actual)",
                forecast_pct_of_real=percent("sum(forecast)", "sum(actual)"),
            )
        )
    )


def query_demand_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand per area, compared with the matching days of the previous year."""
    return demand_year_over_year(read_table(spark, data_dir, DEMAND))


def query_demand_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published demand forecast with actual demand, per area and year."""
    return demand_forecast_error(read_table(spark, data_dir, DEMAND))
