"""Cross-border trade volumes and valuation of energy at spot prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.amounts import as_double, amount_sort_key, coalesce_zero, total
from gridlens.functions.expressions import aliased_columns, over, all_not_null
from gridlens.functions.labels import IS_EXPORT, IS_IMPORT
from gridlens.functions.numbers import percent
from gridlens.operators.series import (
    FLOW_COLUMNS,
    daily_spot_prices,
    aggregate_flows,
    filter_source_generation,
)
from gridlens.schema import EXCHANGES, GENERATION, PRICES
from gridlens.sources.folders import read_table, read_tables


def partner_ranking(exchanges: DataFrame) -> DataFrame:
    """Rank trade partners per year by exports (which are negative) and by imports, with their cumulative balance."""
    valid_exchanges = exchanges.filter(all_not_null("day", "country")).selectExpr(
        "*", "year(day) AS year"
    )
    export_order = [amount_sort_key("export_mwh"), "country"]
    import_order = [amount_sort_key("import_mwh", "-"), "country"]
    return (
        aggregate_flows(valid_exchanges, "year", "country")
        .select(
            "year",
            "country",
            *aliased_columns(**{flow: coalesce_zero(flow) for flow in FLOW_COLUMNS}),
        )
        .select(
            "year",
            "country",
            *aliased_columns(
                **{flow: as_double(flow) for flow in FLOW_COLUMNS},
                export_rank=f"row_number() {over(['year'], export_order)}",
                import_rank=f"row_number() {over(['year'], import_order)}",
                so_far=total("balance_mwh", over(["country"], ["year"])),
            ),
        )
        .selectExpr(
            "* EXCEPT (so_far)", f"{as_double('so_far')} AS cumulative_balance_mwh"
        )
    )


def capture_prices(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each source's yearly revenue per MWh at its area's daily spot prices, compared with the market average."""
    year_window = over(["year"])
    return (
        filter_source_generation(generation)
        .groupBy("area_id", "day", "source")
        .agg(*aliased_columns(mwh="sum(value_mwh)"))
        .join(daily_spot_prices(prices), ["area_id", "day"], "left")
        .groupBy(*aliased_columns(year="year(day)"), "source")
        .agg(
            *aliased_columns(
                priced_mwh="sum(IF(price IS NULL, 0, mwh))",
                unpriced_mwh="sum(IF(price IS NULL, mwh, 0))",
                value_eur="coalesce(sum(mwh * price), 0)",
            )
        )
        .selectExpr("*", "try_divide(value_eur, priced_mwh) AS capture_price")
        .selectExpr(
            "*",
            f"try_divide(sum(value_eur) {year_window}, sum(priced_mwh) {year_window}) AS market_price",
        )
        .selectExpr(
            "* EXCEPT (market_price)",
            f"{percent('capture_price', 'market_price')} AS pct_of_market",
        )
    )


def _forward_fill_prices(daily_prices: DataFrame, max_age_days: int) -> DataFrame:
    """Forward-fill daily prices and record their ``age`` in days, so that an as-of join becomes an equi-join."""
    days_to_next = f"datediff(lead(day) {over(['area_id'], ['day'])}, day)"
    return (
        daily_prices.selectExpr(
            "*", f"least({days_to_next} - 1, {max_age_days}) AS last_age"
        )
        .selectExpr("*", "explode(sequence(0, last_age)) AS age")
        .selectExpr("area_id", "date_add(day, age) AS day", "price", "age")
    )


def exchange_value(
    exchanges: DataFrame, prices: DataFrame, *, max_age_days: int = 7
) -> DataFrame:
    """Compute the EUR value of exports and imports per year and country, at the area's latest daily spot price.

    Prices older than ``max_age_days`` or dated after the exchange are never used.
    """
    return (
        exchanges.filter(
            f"{all_not_null('day', 'country', 'value_mwh')} AND ({IS_EXPORT} OR {IS_IMPORT})"
        )
        .groupBy("area_id", "day", "country")
        .agg(
            *aliased_columns(
                sent=f"sum(IF({IS_EXPORT}, -value_mwh, 0))",
                received=f"sum(IF({IS_EXPORT}, 0, value_mwh))",
                row_count="count(*)",
            )
        )
        .join(
            _forward_fill_prices(daily_spot_prices(prices), max_age_days),
            ["area_id", "day"],
            "left",
        )
        .groupBy(*aliased_columns(year="year(day)"), "country")
        .agg(
            *aliased_columns(
                export_eur="coalesce(sum(sent * price), 0)",
                import_eur="coalesce(sum(received * price), 0)",
                net_eur="coalesce(sum(sent * price) - sum(received * price), 0)",
                carried_rows="sum(IF(age > 0, row_count, 0))",
                unpriced_rows="sum(IF(price IS NULL, row_count, 0))",
            )
        )
    )


def query_partner_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade partners ranked per year, with their cumulative balance."""
    return partner_ranking(read_table(spark, data_dir, EXCHANGES))


def query_capture_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's capture price, based on daily spot prices."""
    return capture_prices(*read_tables(spark, data_dir, GENERATION, PRICES))


def query_exchange_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade balance in EUR per country and year."""
    return exchange_value(*read_tables(spark, data_dir, EXCHANGES, PRICES))
