"""Publishes curated fact tables for consumers that need normalised labels and one row per key.

The store keeps rows as received from the feed. The curated tables exclude invalid and duplicate rows, which are
written to ``<table>_quarantine`` alongside them, so the two together account for every source row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import month_number
from gridlens.functions.expressions import aliased_columns, all_not_null
from gridlens.operators.sizing import with_join_hint, split_by_bloom_filter
from gridlens.operators.stacking import union_all
from gridlens.plans.publish import create_output_store
from gridlens.plans.runs import run_concurrently
from gridlens.quality.consistency import label_columns, normalise_fact_labels
from gridlens.schema import Facts, FactTable, Table
from gridlens.sources.folders import read_facts
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Change, Snapshot, Store

# Validation rules for key columns other than days and labels.
KEY_FORMATS = {
    "second_of_day": "second_of_day BETWEEN 0 AND 86399",
    "utc_offset": r"utc_offset RLIKE r'\A[+-][0-9]{2}:[0-9]{2}\z'",
}


def quarantine_table_name(table: FactTable) -> str:
    return f"{table.name}_quarantine"


def _validation_error_expr(table: FactTable) -> str:
    """Return a SQL expression for the row-level validation error, which is null for valid rows."""
    format_checks = [
        KEY_FORMATS[column] for column in table.key if column in KEY_FORMATS
    ]
    label_checks = [f"trim({column}) <> ''" for column in label_columns(table)]
    has_valid_key = " AND ".join(
        [all_not_null(*table.key), *label_checks, *format_checks]
    )
    return f"CASE WHEN NOT ({has_valid_key}) THEN 'bad_key' WHEN {table.measure} IS NULL THEN 'no_measure' END"


def _find_suspect_keys(rows: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return every key with duplicate rows or a ``fault``, possibly with a few false positives.

    Keys that differ only by day are aggregated into 64-day bitmaps with one bit per day. A day whose bit cancels out
    under XOR has duplicates. If one extra row for each such day doesn't account for the row count, every day seen in
    the bitmap is flagged.
    """
    non_day_columns = [column for column in key_columns if column != "day"]
    day_bit = "shiftleft(1L, coalesce(unix_date(day) & 63, 0))"
    bitmaps = rows.groupBy(
        *non_day_columns, *aliased_columns(span="shiftright(unix_date(day), 6)")
    ).agg(
        *aliased_columns(
            n="count(*)",
            seen=f"bit_or({day_bit})",
            odd=f"bit_xor({day_bit})",
            faulty=f"bit_or(nvl2(fault, {day_bit}, 0L))",
        )
    )
    suspect_mask = (
        "IF(n = bit_count(seen) + bit_count(seen ^ odd), (seen ^ odd) | faulty, seen)"
    )
    return (
        bitmaps.selectExpr("*", f"{suspect_mask} AS doubtful")
        .filter("doubtful <> 0")
        .selectExpr(
            *non_day_columns, "span", "doubtful", "explode(sequence(0, 63)) AS nth"
        )
        .filter("bit_get(doubtful, nth) = 1")
        .selectExpr(
            *(
                (
                    "date_from_unix_date(span * 64 + nth) AS day"
                    if column == "day"
                    else column
                )
                for column in key_columns
            )
        )
    )


def _stage_curated_table(
    base: Snapshot, table: FactTable, rows: DataFrame, scratch: Scratch
) -> list[Change]:
    """Stage the curated and quarantine tables from rows whose labels are already normalised.

    Only rows that may have a suspect key go through deduplication. The rest are written directly from the scan.
    """
    key_columns = ["area_id", *table.key]
    output_columns = [
        *(column for column in table.columns if column in rows.columns),
        "respelled",
    ]
    rows = rows.selectExpr("*", f"{_validation_error_expr(table)} AS fault")
    valid_rows, suspect_rows = split_by_bloom_filter(
        rows, scratch.table(_find_suspect_keys(rows, key_columns))
    )
    suspect_rows = scratch.table(suspect_rows)
    flagged_keys = scratch.table(
        suspect_rows.groupBy(*key_columns)
        .agg(
            *aliased_columns(
                kept_id="max(IF(fault IS NULL, id, NULL))",
                is_contested="count(*) > 1 OR count(fault) > 0",
            )
        )
        .filter("is_contested")
        .drop("is_contested")
    )
    outcome_expr = "coalesce(fault, IF(id < kept_id, 'superseded', 'kept')) AS outcome"
    classified_rows = suspect_rows.join(
        with_join_hint(flagged_keys), key_columns, "left"
    ).selectExpr("*", outcome_expr)
    original_columns = (
        f"given_{column} AS {column}" if column in label_columns(table) else column
        for column in output_columns
    )
    output_tables = {
        table.name: union_all(
            [valid_rows, classified_rows.filter("outcome = 'kept'")]
        ).select(*output_columns),
        quarantine_table_name(table): classified_rows.filter(
            "outcome <> 'kept'"
        ).selectExpr(*original_columns, "outcome", "kept_id"),
    }
    return [
        base.stage_replacement(Table.like(name, df), df)
        for name, df in output_tables.items()
    ]


def _count_rows_by_outcome(snapshot: Snapshot, table: FactTable) -> DataFrame:
    curated_rows = snapshot.read(table.name).selectExpr("*", "'kept' AS outcome")
    return union_all(
        df.groupBy(
            *aliased_columns(
                table_name=f"'{table.name}'",
                area_id="area_id",
                month=month_number("day"),
            ),
            "outcome",
        ).agg(
            *aliased_columns(
                row_count="count(*)",
                respelled_rows="count_if(respelled)",
                min_id="min(id)",
                max_id="max(id)",
                value_sum=f"sum({table.measure})",
            )
        )
        for df in (curated_rows, snapshot.read(quarantine_table_name(table)))
    )


def curate(facts: Facts, output: Store) -> DataFrame:
    """Overwrite the curated tables in one commit, and count the written rows by table, area, month and outcome.

    Labels are normalised first, and ``respelled`` flags the rows that changed. Rows are then quarantined with their
    original labels under the first rule that matches: ``bad_key`` if any part of the natural key is null, blank or
    malformed, ``no_measure`` if the measure is null, or ``superseded`` if a valid row with a higher id has the same
    key. ``kept_id`` identifies the row retained for that key, if any. Measures are never modified, and curation is
    idempotent. Reports and analyses can read the output like any other store.
    """
    base = output.snapshot()
    if any(
        table.name in base.tables and "respelled" not in base.layout(table).columns
        for table in facts
    ):
        raise ValueError(
            f"{output.root} holds fact tables that are no curated copies; choose another output folder"
        )
    with Scratch(output.spark) as scratch:
        tasks = (
            partial(_stage_curated_table, base, *item, scratch)
            for item in normalise_fact_labels(facts, scratch).items()
        )
        snapshot = base.commit(
            change
            for changes in run_concurrently(output.spark, tasks)
            for change in changes
        )
    return union_all(_count_rows_by_outcome(snapshot, table) for table in facts)


def query_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish curated fact tables, and report the counts of retained and quarantined rows."""
    return curate(read_facts(spark, data_dir), create_output_store(spark))
