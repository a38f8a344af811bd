"""Generation mix trends and emission intensity.

Window functions in this module run over pre-aggregated rows: days per area, or sources per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.amounts import (
    as_double,
    amount_sort_key,
    exact_sum,
    leader,
    subtract_amounts,
    coalesce_zero,
    total,
)
from gridlens.functions.expressions import aliased_columns, over, all_not_null
from gridlens.functions.labels import IS_RENEWABLE, TOTAL_GENERATION, matches
from gridlens.functions.numbers import percent
from gridlens.operators.series import aggregate_generation, filter_source_generation
from gridlens.schema import EMISSIONS, GENERATION
from gridlens.sources.folders import read_table, read_tables


def energy_mix_by_year(generation: DataFrame) -> DataFrame:
    """Compute each source's yearly output, share, overall rank and renewable rank (0 for non-renewables)."""
    output_order = [amount_sort_key("mwh", "-"), "source"]
    previous_year_window = over(
        ["source"], ["year"], "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        filter_source_generation(generation)
        .groupBy(*aliased_columns(year="year(day)"), "source")
        .agg(*aliased_columns(renewable=IS_RENEWABLE, mwh=exact_sum("value_mwh")))
        .select("*", *aliased_columns(year_mwh=total("mwh", over(["year"]))))
        .select(
            "year",
            "source",
            "renewable",
            *aliased_columns(
                mwh=as_double("mwh"),
                pct_of_year=percent(as_double("mwh"), as_double("year_mwh")),
                previous_mwh=f"max({as_double('mwh')}) {previous_year_window}",
                source_rank=f"row_number() {over(['year'], output_order)}",
                renewable_rank=f"IF(renewable, row_number() {over(['year'], ['renewable DESC', *output_order])}, 0)",
            ),
        )
    )


def renewable_share_rolling(generation: DataFrame) -> DataFrame:
    """Compute each area's renewable share per day and over the trailing 30 and 365 calendar days.

    A sliding frame would be summed again in full for every day. Because the sums are exact, each rolling sum can
    instead be computed as the difference of two running totals.
    """

    def cumulative_window(days_back: int) -> str:
        return over(
            ["area_id"],
            ["day"],
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days_back} PRECEDING",
        )

    def rolling_share_expr(days: int) -> str:
        return percent(
            *(
                as_double(
                    subtract_amounts(f"{name}_0", coalesce_zero(f"{name}_{days}"))
                )
                for name in amount_columns
            )
        )

    amount_columns = ("renewable_mwh", "generation_mwh")
    running_totals = {
        f"{name}_{days}": total(name, cumulative_window(days))
        for name in amount_columns
        for days in (0, 30, 365)
    }
    shares = aliased_columns(
        pct_day=percent(*map(as_double, amount_columns)),
        pct_30_days=rolling_share_expr(30),
        pct_365_days=rolling_share_expr(365),
        days_in_365=f"CAST(count(*) {cumulative_window(0)} - count(*) {cumulative_window(365)} AS INT)",
    )
    return (
        aggregate_generation(generation, "area_id", "day")
        .select("*", *aliased_columns(**running_totals))
        .select("area_id", "day", *shares)
    )


def leading_source_streaks(generation: DataFrame) -> DataFrame:
    """Find streaks of consecutive days with the same top source per area, with that source's output per streak."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = f"date_sub(day, row_number() {over(['area_id', 'source'], ['day'])})"
    return (
        filter_source_generation(generation)
        .groupBy("area_id", "day", "source")
        .agg(*aliased_columns(mwh=exact_sum("value_mwh")))
        .groupBy("area_id", "day")
        .agg(*aliased_columns(top=leader("source", "mwh")))
        .select(
            "area_id", "day", *aliased_columns(source="top.label", mwh="top.amount")
        )
        .selectExpr("*", f"{streak_key} AS streak")
        .groupBy("area_id", "source", "streak")
        .agg(
            *aliased_columns(
                first_day="min(day)",
                last_day="max(day)",
                days="CAST(count(*) AS INT)",
                mwh=total("mwh"),
            )
        )
        .selectExpr(
            "area_id",
            "first_day",
            "last_day",
            "days",
            "source",
            f"{as_double('mwh')} AS mwh",
        )
    )


def generation_rollup(generation: DataFrame) -> DataFrame:
    """Roll up output and distinct days over all 18 grouping sets of (area), (year, month) and (renewable, source).

    Rolled-up dimensions are null. Each month's days are stored as a bitmask, which merges exactly across areas and
    sources, and day counts are additive across months. The rollup therefore expands monthly aggregates, not fact rows.
    """
    area_levels = [[], ["area_id"]]
    source_levels = [[], ["renewable"], ["renewable", "source"]]
    time_levels = [[], ["year"], ["year", "month"]]
    dimensions = ["area_id", "year", "month", "renewable", "source"]
    return (
        filter_source_generation(generation)
        .groupBy(
            "area_id", *aliased_columns(year="year(day)", month="month(day)"), "source"
        )
        .agg(
            *aliased_columns(
                renewable=IS_RENEWABLE,
                mwh="sum(value_mwh)",
                day_bits="bit_or(shiftleft(1L, dayofmonth(day)))",
            )
        )
        .groupingSets(
            [
                ["year", "month", *area_keys, *source_keys]
                for area_keys in area_levels
                for source_keys in source_levels
            ],
            *dimensions,
        )
        .agg(*aliased_columns(mwh="sum(mwh)", days="bit_count(bit_or(day_bits))"))
        .groupingSets(
            [
                ["area_id", "renewable", "source", *time_keys]
                for time_keys in time_levels
            ],
            *dimensions,
        )
        .agg(*aliased_columns(mwh="sum(mwh)", days="CAST(sum(days) AS INT)"))
    )


def emission_intensity(generation: DataFrame, emissions: DataFrame) -> DataFrame:
    """Compute emissions per generated MWh for each area and year, with the top-emitting series.

    Only days present in both tables are included, so that missing data in either doesn't distort the ratio.
    """
    daily_emissions = (
        emissions.filter(
            f"{all_not_null('day', 'value')} AND NOT {matches('series', TOTAL_GENERATION)}"
        )
        .groupBy("area_id", "day", "series")
        .agg(*aliased_columns(emitted=exact_sum("value")))
    )
    # The join fans out daily generation to every series, so sum only the first row to avoid double counting.
    generation_sum_expr = total("generation_mwh", "FILTER (WHERE is_first)")
    return (
        daily_emissions.join(
            aggregate_generation(generation, "area_id", "day"), ["area_id", "day"]
        )
        .selectExpr(
            "*", f"row_number() {over(['area_id', 'day'], ['series'])} = 1 AS is_first"
        )
        .groupBy("area_id", *aliased_columns(year="year(day)"), "series")
        .agg(
            *aliased_columns(
                emitted=total("emitted"),
                days="count_if(is_first)",
                mwh=generation_sum_expr,
            )
        )
        .groupBy("area_id", "year")
        .agg(
            *aliased_columns(
                days="CAST(sum(days) AS INT)",
                generation_mwh=as_double(total("mwh")),
                emissions=as_double(total("emitted")),
                top=leader("series", "emitted"),
            )
        )
        .selectExpr(
            "* EXCEPT (top)",
            "try_divide(emissions, generation_mwh) AS intensity",
            "top.label AS top_emitter",
            f"{as_double('top.amount')} AS top_emitter_emissions",
        )
    )


def query_energy_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's yearly output, share and rank."""
    return energy_mix_by_year(read_table(spark, data_dir, GENERATION))


def query_renewable_share_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily, 30-day and 365-day renewable share."""
    return renewable_share_rolling(read_table(spark, data_dir, GENERATION))


def query_leading_source_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive days with the same top generation source per area."""
    return leading_source_streaks(read_table(spark, data_dir, GENERATION))


def query_generation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation subtotals by area, period and source type, for drill-downs."""
    return generation_rollup(read_table(spark, data_dir, GENERATION))


def query_emission_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emissions per generated MWh for each area and year."""
    return emission_intensity(*read_tables(spark, data_dir, GENERATION, EMISSIONS))
