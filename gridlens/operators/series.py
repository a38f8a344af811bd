"""Fact table aggregations shared by many analyses.

Partial aggregation combines the rows of a skewed area, day or instant before the shuffle. An area's daily series is
bounded by the number of calendar days, so it is safe to apply a per-area window afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from gridlens.functions.amounts import exact_sum, total
from gridlens.functions.dates import HAS_VALID_TIME, LOCAL_HOUR, epoch_second
from gridlens.functions.expressions import aliased_columns, all_not_null
from gridlens.functions.labels import (
    IS_BALANCE,
    IS_EXPORT,
    IS_IMPORT,
    IS_REAL_DEMAND,
    IS_RENEWABLE,
    IS_SOURCE,
    IS_SPOT,
)
from gridlens.functions.numbers import percent
from gridlens.operators.stacking import union_all
from gridlens.schema import DEMAND, EMISSIONS, EXCHANGES, GENERATION, PRICES, Facts

FLOW_COLUMNS = {
    "export_mwh": IS_EXPORT,
    "import_mwh": IS_IMPORT,
    "balance_mwh": IS_BALANCE,
}

# Row-level expressions that each table contributes to the aggregates per area and day.
_CONTRIBUTIONS = {
    GENERATION: {
        "generation_mwh": f"IF({IS_SOURCE}, value_mwh, NULL)",
        "renewable_mwh": f"IF({IS_SOURCE}, value_mwh * CAST({IS_RENEWABLE} AS INT), NULL)",
    },
    DEMAND: {"demand_mwh": f"IF({IS_REAL_DEMAND}, value_mwh, NULL)"},
    EMISSIONS: {"emissions": "value"},
    EXCHANGES: {"net_import_mwh": f"IF({IS_BALANCE}, value_mwh, NULL)"},
    PRICES: {"price": "price_eur_mwh"},
}


def filter_source_generation(generation: DataFrame) -> DataFrame:
    """Keep per-source generation rows with a non-null day and value, excluding the feed's total rows."""
    return generation.filter(f"{all_not_null('day', 'value_mwh')} AND {IS_SOURCE}")


def aggregate_generation(
    generation: DataFrame, *keys: str | Column, **aggregates: str
) -> DataFrame:
    """Sum per-source rows into ``generation_mwh`` and ``renewable_mwh`` amounts per group, plus any ``aggregates``."""
    return (
        filter_source_generation(generation)
        .selectExpr("*", f"IF({IS_RENEWABLE}, value_mwh, 0) AS renewed")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                generation_mwh=exact_sum("value_mwh"),
                renewable_mwh=exact_sum("renewed"),
                **aggregates,
            )
        )
    )


def aggregate_flows(exchanges: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``export_mwh``, ``import_mwh`` and ``balance_mwh`` amounts per group; a flow without values is null.

    The balance is the sum of the feed's own balance rows and is never derived from the other two flows. Rows are
    pre-aggregated by raw flow label, so that labels are matched once per group rather than once per row.
    """
    return (
        exchanges.groupBy(*keys, "flow")
        .agg(*aliased_columns(mwh=exact_sum("value_mwh")))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                **{
                    column: total("mwh", f"FILTER (WHERE {predicate})")
                    for column, predicate in FLOW_COLUMNS.items()
                }
            )
        )
    )


def spot_prices(prices: DataFrame) -> DataFrame:
    """Return the spot market rows with a non-null day and price."""
    return prices.filter(f"{all_not_null('day', 'price_eur_mwh')} AND {IS_SPOT}")


def daily_spot_prices(prices: DataFrame) -> DataFrame:
    """Return the mean spot ``price`` per area and day."""
    return (
        spot_prices(prices)
        .groupBy("area_id", "day")
        .agg(*aliased_columns(price="avg(price_eur_mwh)"))
    )


def hourly_curves(prices: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``curve`` of mean prices for the 24 local hours, with null for hours without prices.

    Quarter-hour prices and both occurrences of the repeated hour at the end of DST are averaged into their local hour.
    """
    hourly_averages = ", ".join(
        f"avg(price_eur_mwh) FILTER (WHERE hour = {hour})" for hour in range(24)
    )
    return (
        prices.filter(f"price_eur_mwh IS NOT NULL AND {HAS_VALID_TIME}")
        .selectExpr(*keys, f"{LOCAL_HOUR} AS hour", "price_eur_mwh")
        .groupBy(*keys)
        .agg(*aliased_columns(curve=f"array({hourly_averages})"))
    )


def timestamp_prices(prices: DataFrame) -> DataFrame:
    """Return the ``id``, ``price`` and ``instant`` (UTC epoch seconds) of price rows with a valid timestamp."""
    instant = epoch_second("day", "second_of_day", "utc_offset")
    return (
        prices.filter(HAS_VALID_TIME)
        .selectExpr(
            "area_id", "series", f"{instant} AS instant", "id", "price_eur_mwh AS price"
        )
        .filter(all_not_null("series", "instant", "price"))
    )


def keep_latest_per_instant(timestamped_prices: DataFrame) -> DataFrame:
    """Deduplicate the output of ``timestamp_prices`` by area, series and instant, keeping the highest id."""
    return timestamped_prices.groupBy("area_id", "series", "instant").agg(
        *aliased_columns(id="max(id)", price="max_by(price, id)")
    )


def daily_system_facts(facts: Facts) -> DataFrame:
    """Return generation, demand, emissions, trade and price metrics for each area and day found in any table.

    The tables are unioned and aggregated once, which takes one shuffle instead of four full outer joins.
    """
    sums = {
        name: f"sum({name})"
        for columns in _CONTRIBUTIONS.values()
        for name in columns
        if name != "price"
    }
    supply = "generation_mwh + coalesce(net_import_mwh, 0)"
    return (
        union_all(
            facts[table].select("area_id", "day", *aliased_columns(**metric_exprs))
            for table, metric_exprs in _CONTRIBUTIONS.items()
        )
        .filter("day IS NOT NULL")
        .groupBy("area_id", "day")
        .agg(
            *aliased_columns(
                **sums,
                avg_price="avg(price)",
                min_price="min(price)",
                max_price="max(price)",
            )
        )
        .select(
            "*", *aliased_columns(pct_demand_of_supply=percent("demand_mwh", supply))
        )
    )
