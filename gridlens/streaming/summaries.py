"""Streaming aggregations of the fact tables. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import time_band, epoch_to_utc_timestamp
from gridlens.functions.expressions import aliased_columns, over, all_not_null
from gridlens.functions.labels import IS_REAL_DEMAND
from gridlens.functions.numbers import percent
from gridlens.operators.series import (
    keep_latest_per_instant,
    filter_source_generation,
    timestamp_prices,
)
from gridlens.operators.stacking import union_facts, union_all
from gridlens.plans.publish import create_output_store
from gridlens.quality.completeness import LATE_AFTER_DAYS
from gridlens.schema import DEMAND, FACT_TABLES, GENERATION, PRICES, Facts, Table
from gridlens.sources.folders import stream_table
from gridlens.sources.store import Store
from gridlens.streaming.sink import maintain_summary, run_stream

BAND_PRICES = Table(
    name="band_prices",
    columns={
        "area_id": "BIGINT",
        "day": "DATE",
        "band": "STRING",
        "points": "BIGINT",
        "avg_price": "DOUBLE",
        "min_price": "DOUBLE",
        "max_price": "DOUBLE",
        "price_sum": "DOUBLE",
    },
    dated_by="day",
    sorted_by=("area_id", "day"),
)

LATEST_PRICES = Table(
    name="latest_prices",
    columns={
        "area_id": "BIGINT",
        "series": "STRING",
        "latest_utc": "TIMESTAMP_NTZ",
        "latest_id": "BIGINT",
        "latest_price": "DOUBLE",
        "previous_utc": "TIMESTAMP_NTZ",
        "previous_id": "BIGINT",
        "previous_price": "DOUBLE",
    },
)

SUPPLY_DEMAND = Table(
    name="supply_demand",
    columns={
        "area_id": "BIGINT",
        "day": "DATE",
        "generation_mwh": "DOUBLE",
        "demand_mwh": "DOUBLE",
        "pct_consumption": "DOUBLE",
        "state": "STRING",
    },
    dated_by="day",
    sorted_by=("area_id", "day"),
)


def stream_coverage(
    facts: Facts, output: Store, *, every: str | None = None
) -> DataFrame:
    """Maintain the row count, date range and backfilled row count per table and load date.

    There are at most five groups per calendar day, so the state is small enough for a native streaming aggregation.
    """
    totals = (
        union_facts(facts)
        .selectExpr("table_name", "day", "CAST(loaded_at AS DATE) AS load_date")
        .groupBy("table_name", "load_date")
        .agg(
            *aliased_columns(
                rows_loaded="count(*)",
                first_day="min(day)",
                last_day="max(day)",
                backfilled_rows=f"count_if(datediff(load_date, day) > {LATE_AFTER_DAYS})",
            )
        )
    )
    table = Table.like("load_coverage", totals)
    return run_stream(
        table.name,
        totals,
        output,
        lambda base, batch, _: [base.stage_replacement(table, batch.repartition(1))],
        every=every,
        output_mode="complete",
    ).read(table)


def _merge_bands(rows: DataFrame) -> DataFrame:
    return rows.groupBy("area_id", "day", "band").agg(
        *aliased_columns(
            points="sum(points)",
            avg_price="sum(price_sum) / sum(points)",
            min_price="min(min_price)",
            max_price="max(max_price)",
            price_sum="sum(price_sum)",
        )
    )


def stream_band_prices(
    prices: DataFrame, output: Store, *, every: str | None = None
) -> DataFrame:
    """Maintain the count, mean, minimum and maximum of prices per area, day and time band."""
    price = "price_eur_mwh"
    partial_aggregates = prices.select(
        "area_id",
        "day",
        *aliased_columns(
            band=time_band("second_of_day"),
            points="1L",
            min_price=price,
            max_price=price,
            price_sum=price,
        ),
    ).filter(all_not_null("day", "band", "price_sum"))
    return maintain_summary(
        BAND_PRICES, partial_aggregates, output, _merge_bands, _merge_bands, every=every
    ).drop("price_sum")


def _get_latest_two_prices(points: DataFrame) -> DataFrame:
    """Return the prices at the two latest timestamps for each area and series.

    Spark applies the first rank filter within each task, which discards nearly all rows before the shuffle. That
    window is salted to avoid skew, because ``dense_rank`` keeps every duplicate of a timestamp.
    """
    series_key = ["area_id", "series"]
    newest_first = ["instant DESC"]
    ranked = points.selectExpr(
        "*",
        f"dense_rank() {over([*series_key, 'pmod(hash(id), 32)'], newest_first)} AS rank",
    )
    pivot_exprs = {
        f"{prefix}_{suffix}": f"max({column}) FILTER (WHERE rank = {rank})"
        for rank, prefix in enumerate(("latest", "previous"), start=1)
        for suffix, column in {"utc": "instant", "id": "id", "price": "price"}.items()
    }
    return (
        keep_latest_per_instant(ranked.filter("rank <= 2"))
        .selectExpr("*", f"row_number() {over(series_key, newest_first)} AS rank")
        .groupBy(*series_key)
        .agg(*aliased_columns(**pivot_exprs))
    )


def _merge_latest(rows: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, latest_utc, latest_id, latest_price, previous_utc, previous_id, previous_price)"
    return _get_latest_two_prices(
        rows.selectExpr(
            "area_id", "series", f"{unpivot_expr} AS (instant, id, price)"
        ).filter(all_not_null("instant"))
    )


def stream_latest_prices(
    prices: DataFrame, output: Store, *, every: str | None = None
) -> DataFrame:
    """Maintain the latest and previous price per area and series. Late rows older than both have no effect."""
    points = timestamp_prices(prices).selectExpr(
        "* EXCEPT (instant)", f"{epoch_to_utc_timestamp('instant')} AS instant"
    )
    return maintain_summary(
        LATEST_PRICES,
        points,
        output,
        _get_latest_two_prices,
        _merge_latest,
        every=every,
    ).drop("previous_id")


def _merge_supply_demand(rows: DataFrame) -> DataFrame:
    state = "IF(demand_mwh IS NULL, 'no_demand', IF(generation_mwh IS NULL, 'no_generation', 'paired'))"
    return (
        rows.groupBy("area_id", "day")
        .agg(
            *aliased_columns(
                generation_mwh="sum(generation_mwh)", demand_mwh="sum(demand_mwh)"
            )
        )
        .select(
            "*",
            *aliased_columns(
                pct_consumption=percent("demand_mwh", "generation_mwh"), state=state
            ),
        )
    )


def stream_supply_demand(
    generation: DataFrame, demand: DataFrame, output: Store, *, every: str | None = None
) -> DataFrame:
    """Maintain daily generation and demand totals per area, flagging days where either is still missing.

    The streams are unioned and aggregated, because a stream-stream outer join would need a watermark and so drop
    late rows.
    """
    combined_stream = union_all(
        [
            filter_source_generation(generation).selectExpr(
                "area_id", "day", "value_mwh AS generation_mwh"
            ),
            demand.filter(
                f"{all_not_null('day', 'value_mwh')} AND {IS_REAL_DEMAND}"
            ).selectExpr("area_id", "day", "value_mwh AS demand_mwh"),
        ]
    )
    return maintain_summary(
        SUPPLY_DEMAND,
        combined_stream,
        output,
        _merge_supply_demand,
        _merge_supply_demand,
        every=every,
    )


def query_stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts per table and load date from the fact table streams."""
    return stream_coverage(
        {table: stream_table(spark, data_dir, table) for table in FACT_TABLES},
        create_output_store(spark),
    )


def query_stream_band_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price statistics per time band from the price stream."""
    return stream_band_prices(
        stream_table(spark, data_dir, PRICES), create_output_store(spark)
    )


def query_stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two latest prices of each series from the price stream."""
    return stream_latest_prices(
        stream_table(spark, data_dir, PRICES), create_output_store(spark)
    )


def query_stream_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily generation and demand totals from their streams."""
    generation, demand = (
        stream_table(spark, data_dir, table) for table in (GENERATION, DEMAND)
    )
    return stream_supply_demand(generation, demand, create_output_store(spark))
