"""Previews of manual edits that have not been applied yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.amounts import as_double, coalesce_zero, add_amounts
from gridlens.functions.expressions import aliased_columns
from gridlens.functions.numbers import percent
from gridlens.operators.edits import (
    ROW_KEY,
    diff_row_images,
    get_latest_images,
    filter_facts_by_row_key,
    get_stored_images,
)
from gridlens.operators.series import aggregate_generation
from gridlens.schema import GENERATION, ROW_UPDATES, Facts
from gridlens.sources.folders import read_facts, read_table, read_tables


def _join_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumnRenamed("image", "before").join(
        after.selectExpr(*ROW_KEY, "image AS after"), list(ROW_KEY)
    )


def diff_versions(before: Facts, after: Facts) -> DataFrame:
    """Return the cells that differ between two versions of the fact tables, ignoring IDs found in only one."""
    return diff_row_images(
        _join_versions(get_stored_images(before), get_stored_images(after)), *ROW_KEY
    )


def column_changes(facts: Facts, updates: DataFrame) -> DataFrame:
    """Diff each stored row against its latest edit, per cell; ``hidden`` flags changes the audit would miss."""
    return diff_row_images(
        _join_versions(
            get_stored_images(filter_facts_by_row_key(facts, updates)),
            get_latest_images(updates),
        ),
        *ROW_KEY,
    )


def report_restatement(generation: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute total generation and renewable share before and after the edits, per affected area and year.

    Restated figures are the stored totals minus the old values plus the new values of the edited rows. The sums are
    exact, so this matches a full recomputation without materialising the edited table.
    """
    latest_edits = get_latest_images(
        updates.filter(f"table_name = '{GENERATION.name}'")
    )
    deltas = _join_versions(
        get_stored_images({GENERATION: generation}), latest_edits
    ).selectExpr(
        "area_id",
        "row_id",
        "stack(2, before.day, before.source, -before.value_mwh, after.day, after.source, after.value_mwh)"
        " AS (day, source, value_mwh)",
    )
    group_keys = ["area_id", *aliased_columns(year="year(day)")]
    yearly_deltas = aggregate_generation(
        deltas, *group_keys, rows_touched="count(DISTINCT row_id)"
    ).withColumnsRenamed(
        {"generation_mwh": "total_change", "renewable_mwh": "renewable_change"}
    )
    total = coalesce_zero("generation_mwh")
    renewable = coalesce_zero("renewable_mwh")
    total_after = as_double(add_amounts(total, "total_change"))
    return yearly_deltas.join(
        aggregate_generation(generation, *group_keys), ["area_id", "year"], "left"
    ).select(
        "area_id",
        "year",
        "rows_touched",
        *aliased_columns(
            total_mwh_before=as_double(total),
            total_mwh_after=total_after,
            pct_renewable_before=percent(as_double(renewable), as_double(total)),
            pct_renewable_after=percent(
                as_double(add_amounts(renewable, "renewable_change")), total_after
            ),
        ),
    )


def query_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell changed by the pending edits, including changes that the audit rules miss."""
    return column_changes(
        read_facts(spark, data_dir), read_table(spark, data_dir, ROW_UPDATES)
    )


def query_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the pending edits would restate each area's yearly generation and renewable share."""
    return report_restatement(*read_tables(spark, data_dir, GENERATION, ROW_UPDATES))
