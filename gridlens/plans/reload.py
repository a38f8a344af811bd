"""Four strategies for loading responses into one fact table, and a preview of what a reload would change."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF, HISTORY_START
from gridlens.functions.dates import window_start
from gridlens.functions.expressions import literal, aliased_columns
from gridlens.operators.replacement import (
    filter_calendar_requests,
    calendar_steps,
    observed_steps,
)
from gridlens.operators.responses import (
    FETCH_ORDER,
    to_fact_rows,
    parse_valid_responses,
)
from gridlens.operators.sequences import with_offsets
from gridlens.operators.sizing import with_join_hint
from gridlens.operators.stacking import union_all
from gridlens.plans.loading import NumberedPoints, RangeLoad
from gridlens.plans.rewriting import Deletion, stage_rewrite
from gridlens.plans.runs import Run, latest
from gridlens.plans.setup import create_working_copy
from gridlens.schema import (
    EMISSIONS,
    EXCHANGES,
    GENERATION,
    PAYLOADS,
    PRICES,
    FactTable,
)
from gridlens.sources.folders import read_table, read_tables
from gridlens.sources.scratch import Scratch, materialize
from gridlens.sources.store import Store


def _replace_ranges(
    payloads: DataFrame,
    store: Store,
    table: FactTable,
    run_time: datetime,
    build_steps: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    base = latest(store)
    with Scratch(store.spark) as scratch:
        responses = scratch.table(parse_valid_responses(payloads, table))
        committed = base.commit(
            RangeLoad(
                base, responses, build_steps(responses), run_time, scratch
            ).stage_all([table])
        )
    is_new = f"id > {base.last_id(table)}"
    return committed.read(table).select(
        *aliased_columns(
            kept_id=f"IF({is_new}, NULL, id)",
            payload_id=f"IF({is_new}, payload_id, NULL)",
        ),
        "area_id",
        *table.data_columns,
    )


def replace_observed_range(
    payloads: DataFrame, store: Store, table: FactTable, run_time: datetime
) -> DataFrame:
    """Apply valid responses in fetch order, each overwriting its area's rows from its first to its last day.

    Days in that range without points are cleared too. Returns the resulting table, in which retained rows have a
    ``kept_id`` and inserted rows a ``payload_id``.
    """
    return _replace_ranges(payloads, store, table, run_time, observed_steps)


def replace_calendar_range(
    payloads: DataFrame,
    store: Store,
    table: FactTable,
    run_time: datetime,
    *,
    first_year: int = HISTORY_START.year,
) -> DataFrame:
    """Overwrite each whole calendar window with its latest valid response, even if that covers only part of it.

    Returns the resulting table with the same schema as ``replace_observed_range``.
    """
    requests = filter_calendar_requests(
        payloads, date(first_year, 1, 1), run_time.date(), [table]
    )
    return _replace_ranges(requests, store, table, run_time, calendar_steps)


def append_with_ids(
    payloads: DataFrame, store: Store, table: FactTable, run_time: datetime
) -> DataFrame:
    """Append every point without deleting or merging, and return the appended rows from the committed table.

    Ids continue from the current maximum without gaps, by fetch order, then by position in the body. Rerunning
    with the same run time appends nothing.
    """
    run = Run(store, f"append_{table.name}", run_time)
    last_id = run.before.last_id(table)
    if "append" not in run.done:
        with Scratch(store.spark) as scratch:
            responses = scratch.table(parse_valid_responses(payloads, table))
            points = NumberedPoints(responses, observed_steps(responses), scratch)
            inserts = points.rows(table, last_id, run_time)
            run.commit(
                "append",
                [
                    run.before.stage(
                        table, inserts, last_id=last_id + points.count(table)
                    )
                ],
            )
    return (
        run.current.read(table)
        .filter(f"id > {last_id} AND loaded_at = {literal(run_time)}")
        .drop("payload_id")
    )


def upsert_on_natural_key(
    payloads: DataFrame, store: Store, table: FactTable, run_time: datetime
) -> DataFrame:
    """Upsert the latest fetched point for each natural key. Updated rows keep their ids.

    Nothing is deleted. Returns the resulting table with each row's ``action`` and, if its measure was updated, its
    ``old_value``.
    """
    base = latest(store)
    last_id = base.last_id(table)
    natural_key = ["area_id", *table.key]
    value_columns = [column for column in table.data_columns if column not in table.key]
    with Scratch(store.spark) as scratch:
        latest_point_expr = f"max_by(struct(payload_id, {', '.join(value_columns)}), struct({', '.join(FETCH_ORDER)}, position))"
        points = to_fact_rows(
            parse_valid_responses(payloads, table), table, "area_id", *FETCH_ORDER
        )
        batch = scratch.table(
            points.groupBy(*natural_key).agg(*aliased_columns(point=latest_point_expr))
        )
        stored = base.read(table, base.periods_of(table, batch))

        has_changes = " OR ".join(
            f"NOT ({column} <=> point.{column})" for column in value_columns
        )
        updates = materialize(
            stored.join(with_join_hint(batch), natural_key).filter(has_changes)
        )
        deletion = Deletion(
            updates.select("id"), updates.count(), base.periods_of(table, updates)
        )

        unmatched = scratch.table(
            batch.join(stored.select(*natural_key).distinct(), natural_key, "left_anti")
        )
        inserts = with_offsets(unmatched, scratch, order=natural_key).select(
            "*",
            *aliased_columns(id=f"{last_id} + offset + 1", loaded_at=literal(run_time)),
        )
        upserts = union_all([updates, inserts]).select(
            "id", *natural_key, "loaded_at", "point.*"
        )
        change = stage_rewrite(
            base, table, deletion, upserts, last_id + unmatched.count()
        )

    old_values = updates.select(
        "id", *aliased_columns(old=f"struct({table.measure} AS value)")
    )
    is_updated = f"old IS NOT NULL AND NOT (old.value <=> {table.measure})"
    return (
        base.commit([change])
        .read(table)
        .join(old_values, "id", "left")
        .select(
            *aliased_columns(kept_id=f"IF(id > {last_id}, NULL, id)"),
            "area_id",
            *table.data_columns,
            *aliased_columns(
                old_value=f"IF({is_updated}, old.value, NULL)",
                action=f"IF(id > {last_id}, 'inserted', IF({is_updated}, 'updated', 'unchanged'))",
            ),
        )
    )


def reload_changes(prices: DataFrame, payloads: DataFrame) -> DataFrame:
    """Preview the price points that a backfill would add, remove or change, since reloads leave no audit trail.

    Each month is compared with its latest valid response, if any. Both sides are unioned and aggregated once by
    natural key, which also deduplicates them, keeping the stored row with the highest id and the last fetched point.
    """
    responses = materialize(
        parse_valid_responses(
            filter_calendar_requests(payloads, date.min, date.max, [PRICES]), PRICES
        )
    )
    months = materialize(
        calendar_steps(responses).selectExpr(
            "payload_id", "area_id", "clear_from AS month"
        )
    )
    month_expr = window_start("day", PRICES.window)
    fetched = to_fact_rows(
        responses.join(months, "payload_id", "left_semi"),
        PRICES,
        "area_id",
        "window_start",
    )
    stored = prices.selectExpr("*", f"{month_expr} AS month").join(
        months, ["area_id", "month"], "left_semi"
    )
    natural_key = ["area_id", *PRICES.key]
    change_expr = """CASE
        WHEN stored_id IS NULL THEN 'added'
        WHEN last_position IS NULL THEN 'removed'
        WHEN NOT (old_price <=> new_price) THEN 'changed' END"""
    return (
        union_all([stored, fetched.filter(f"{month_expr} = window_start")])
        .groupBy(*natural_key)
        .agg(
            *aliased_columns(
                stored_id="max(id)",
                old_price="max_by(price_eur_mwh, id)",
                last_position="max(position)",
                new_price="max_by(price_eur_mwh, position)",
            )
        )
        .select(
            *natural_key,
            *aliased_columns(change=change_expr),
            "stored_id",
            "old_price",
            "new_price",
        )
        .filter("change IS NOT NULL")
    )


def _prepare_working_copy(
    spark: SparkSession, data_dir: str, table: FactTable
) -> tuple[DataFrame, Store, FactTable]:
    return (
        read_table(spark, data_dir, PAYLOADS),
        create_working_copy(spark, data_dir, table),
        table,
    )


def query_replace_observed_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reload a copy of the prices from overlapping responses, and return the resulting table."""
    return replace_observed_range(
        *_prepare_working_copy(spark, data_dir, PRICES), as_of
    )


def query_replace_calendar_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reload whole years of a copy of the generation table, and return the resulting table."""
    return replace_calendar_range(
        *_prepare_working_copy(spark, data_dir, GENERATION), as_of
    )


def query_append_with_ids(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append all fetched exchanges to a copy of their table, and return the appended rows."""
    return append_with_ids(*_prepare_working_copy(spark, data_dir, EXCHANGES), as_of)


def query_upsert_on_natural_key(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert fetched emissions into a copy of their table, and return the resulting table."""
    return upsert_on_natural_key(
        *_prepare_working_copy(spark, data_dir, EMISSIONS), as_of
    )


def query_reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the price points that a backfill would add, remove or change."""
    return reload_changes(*read_tables(spark, data_dir, PRICES, PAYLOADS))
