"""Price table maintenance: deduplication and incremental updates of the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import month_number
from gridlens.functions.expressions import (
    aliased_columns,
    all_not_null,
    has_multiple_values,
)
from gridlens.operators.edits import get_latest_images
from gridlens.operators.sizing import (
    with_join_hint,
    semi_join,
    split_anti_join,
    split_by_bloom_filter,
)
from gridlens.operators.stacking import union_all
from gridlens.plans.publish import create_output_store, publish
from gridlens.schema import PRICES, ROW_UPDATES, FactTable, Table
from gridlens.sources.folders import read_table, read_tables
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Store

PRICE_SUMMARY = Table(
    name="price_summary",
    columns={
        "area_id": "BIGINT",
        "month": "INT",
        "points": "BIGINT",
        "avg_price": "DOUBLE",
        "min_price": "DOUBLE",
        "max_price": "DOUBLE",
        "touched": "BOOLEAN",
    },
)

_GROUP_KEYS = ["area_id", "month"]


def deduplicate(table: FactTable, df: DataFrame, output: Store) -> DataFrame:
    """Keep the row with the highest id per natural key. Rows with a null key column are always kept.

    Writes ``<table>_cleaned`` and ``<table>_dropped`` to ``output`` and returns the persisted cleaned table, with
    each row's number of ``copies`` and whether their measures were ``conflicting``. Only keys are shuffled to find
    duplicates, and only candidate rows are joined. The rest keep their order, which preserves file compression.
    """
    key_columns = ["area_id", *table.key]
    df = df.select(*(column for column in table.columns if column in df.columns))
    with Scratch(output.spark) as scratch:
        duplicate_keys = scratch.table(
            df.filter(all_not_null(*table.key))
            .groupBy(*key_columns)
            .agg(
                *aliased_columns(
                    kept_id="max(id)",
                    copies="count(*)",
                    conflicting=has_multiple_values(table.measure),
                )
            )
            .filter("copies > 1")
        )
        unique_df, candidates_df = split_by_bloom_filter(
            df, duplicate_keys.select(*key_columns)
        )
        flagged_df = scratch.table(
            candidates_df.join(with_join_hint(duplicate_keys), key_columns, "left")
        )
        deduped_df = union_all(
            [unique_df, flagged_df.filter("kept_id IS NULL OR id = kept_id")]
        )
        results = {
            "cleaned": deduped_df.fillna({"copies": 1, "conflicting": False}).select(
                *df.columns, "copies", "conflicting"
            ),
            "dropped": flagged_df.filter("id <> kept_id").select(
                *df.columns, "kept_id"
            ),
        }
        snapshot = publish(
            output,
            {
                Table.like(f"{table.name}_{suffix}", result): result
                for suffix, result in results.items()
            },
        )
    return snapshot.read(f"{table.name}_cleaned")


def _select_monthly_prices(prices: DataFrame) -> DataFrame:
    dated_prices = prices.filter("day IS NOT NULL")
    return dated_prices.selectExpr(
        "id", "area_id", f"{month_number('day')} AS month", "price_eur_mwh"
    )


def _summarise_prices(monthly_prices: DataFrame, touched: bool) -> DataFrame:
    return (
        monthly_prices.filter("price_eur_mwh IS NOT NULL")
        .groupBy(*_GROUP_KEYS)
        .agg(
            *aliased_columns(
                points="count(*)",
                avg_price="avg(price_eur_mwh)",
                min_price="min(price_eur_mwh)",
                max_price="max(price_eur_mwh)",
                touched=str(touched),
            )
        )
    )


def _month_filter(months: set[int]) -> str:
    """Build a filter for the given months (yyyyMM), with one date range per year for Parquet predicate pushdown."""

    def build_range_filter(year: int) -> str:
        months_in_year = [month % 100 for month in months if month // 100 == year]
        return f"day BETWEEN make_date({year}, {min(months_in_year)}, 1) AND last_day(make_date({year}, {max(months_in_year)}, 1))"

    range_filter = " OR ".join(
        map(build_range_filter, sorted({month // 100 for month in months}))
    )
    return (
        f"({range_filter}) AND {month_number('day')} IN ({', '.join(map(str, months))})"
        if months
        else "false"
    )


def build_price_summary(prices: DataFrame, output: Store) -> DataFrame:
    """Rebuild and write the full summary: price count, mean, minimum and maximum per area and month."""
    return publish(
        output,
        {
            PRICE_SUMMARY: _summarise_prices(
                _select_monthly_prices(prices), touched=False
            )
        },
    ).read(PRICE_SUMMARY)


def update_price_summary(
    prices: DataFrame, updates: DataFrame, output: Store
) -> DataFrame:
    """Incrementally apply ``updates`` to the summary of ``prices`` and return the persisted result.

    An edit can remove a month's minimum or maximum, which a running aggregate cannot retract. Groups that an edited
    row leaves or enters are therefore recomputed and marked ``touched``; the rest are carried over. Prices are not
    shuffled: edited rows are filtered by id map-side, and affected months are scanned by date and aggregated map-side.
    """
    snapshot = output.snapshot()
    latest_edits = get_latest_images(
        updates.filter(f"table_name = '{PRICES.name}'")
    ).selectExpr("row_id AS id", "image")
    with Scratch(output.spark) as scratch:
        latest_edits = scratch.table(latest_edits)
        ids = latest_edits.select("id")
        min_id, max_id, id_count = ids.selectExpr(
            "coalesce(min(id), 0)", "coalesce(max(id), 0)", "count(*)"
        ).collect()[0]
        existing_df = semi_join(
            prices.filter(f"id BETWEEN {min_id} AND {max_id}"), ids, id_count
        )
        edited_df = scratch.table(
            existing_df.join(latest_edits, "id").selectExpr(
                "id", "area_id", "day AS old_day", "image.*"
            )
        )
        months_expr = (
            f"explode(array({month_number('old_day')}, {month_number('day')})) AS month"
        )
        affected_groups = scratch.table(
            edited_df.selectExpr("area_id", months_expr)
            .filter("month IS NOT NULL")
            .distinct()
        )

        candidates_df = prices.filter(
            _month_filter(
                {
                    month
                    for (month,) in affected_groups.select("month").distinct().collect()
                }
            )
        )
        updated_prices = union_all(
            [
                *split_anti_join(_select_monthly_prices(candidates_df), ids, id_count),
                _select_monthly_prices(edited_df),
            ]
        )
        recomputed_df = _summarise_prices(updated_prices, touched=True).join(
            affected_groups, _GROUP_KEYS, "left_semi"
        )
        unchanged_df = snapshot.read(PRICE_SUMMARY).join(
            affected_groups, _GROUP_KEYS, "left_anti"
        )
        summary = unchanged_df.selectExpr(
            "* EXCEPT (touched)", "false AS touched"
        ).unionByName(recomputed_df)
        return snapshot.commit(
            [snapshot.stage_replacement(PRICE_SUMMARY, summary)]
        ).read(PRICE_SUMMARY)


def query_deduplicate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices deduplicated by natural key."""
    return deduplicate(
        PRICES, read_table(spark, data_dir, PRICES), create_output_store(spark)
    ).drop("loaded_at", "payload_id")


def query_price_summary_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly price summary, then incrementally apply the pending edits."""
    prices, updates = read_tables(spark, data_dir, PRICES, ROW_UPDATES)
    output = create_output_store(spark)
    build_price_summary(prices, output)
    return update_price_summary(prices, updates, output)
