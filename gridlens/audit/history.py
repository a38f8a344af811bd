"""Audit log queries: point-in-time snapshots, cell version history, audit trail checks and edit activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import month_number, parse_date
from gridlens.functions.expressions import literal, aliased_columns
from gridlens.functions.numbers import parse_double
from gridlens.operators.edits import (
    ROW_KEY,
    has_column,
    has_column_type,
    filter_facts_by_row_key,
    get_stored_images,
)
from gridlens.operators.sequences import with_neighbours
from gridlens.schema import AUDIT_LOG, DATA_COLUMNS, GENERATION, Facts, FactTable
from gridlens.sources.folders import read_facts, read_table, read_tables

CELL_KEY = (*ROW_KEY, "column_name")


def _parse_logged_value(text_expr: str, data_type: str) -> str:
    """Build an expression that parses logged text as ``data_type``, yielding null if it cannot be parsed."""
    if data_type == "STRING":
        return text_expr
    return (
        parse_date(text_expr)
        if data_type == "DATE"
        else f"try_cast({parse_double(text_expr)} AS {data_type})"
    )


def _with_adjacent_entries(audit_log: DataFrame, *value_columns: str) -> DataFrame:
    """Add the previous and next entry for the same cell. Ids are unique, so a block holds at most 16,384 entries."""
    return with_neighbours(
        audit_log,
        keys=CELL_KEY,
        order=["audit_id"],
        block="shiftright(audit_id, 14)",
        carry=value_columns,
    )


def table_as_of(
    table: FactTable, df: DataFrame, audit_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the rows loaded by ``as_of`` with later logged edits reverted; ``restored_cells`` counts reverted cells.

    Loads are not logged, so rows that have since been deleted are not restored.
    """
    first_edits = {
        f"undone_{column}": f"min_by(struct(old_value), audit_id) FILTER (WHERE column_name = '{column}')"
        for column in table.data_columns
    }
    prior_values = (
        audit_log.filter(
            f"table_name = '{table.name}' AND logged_at > {literal(as_of)}"
        )
        .groupBy(*aliased_columns(id="row_id"))
        .agg(*aliased_columns(**first_edits))
    )
    restored_columns = {
        c: f"IF(undone_{c} IS NULL, {c}, {_parse_logged_value(f'undone_{c}.old_value', DATA_COLUMNS[c])})"
        for c in table.data_columns
    }
    restored_count_expr = " + ".join(
        f"CAST({edit} IS NOT NULL AS INT)" for edit in first_edits
    )
    return (
        df.filter(f"loaded_at <= {literal(as_of)}")
        .join(prior_values, "id", "left")
        .select(
            "id",
            "area_id",
            *aliased_columns(**restored_columns, restored_cells=restored_count_expr),
        )
    )


def cell_history(audit_log: DataFrame) -> DataFrame:
    """Return numbered versions of each edited cell with their validity intervals. Version 0 is the original value."""
    return (
        _with_adjacent_entries(audit_log, "logged_at")
        .selectExpr(
            "*",
            "explode(IF(previous IS NULL, array(true, false), array(false))) AS is_original",
        )
        .select(
            *CELL_KEY,
            *aliased_columns(
                version="IF(is_original, 0, CAST(position AS INT))",
                audit_id="IF(is_original, NULL, audit_id)",
                value_text="IF(is_original, old_value, new_value)",
                valid_from="IF(is_original, NULL, logged_at)",
                valid_to="IF(is_original, logged_at, next.logged_at)",
                is_current="NOT is_original AND next IS NULL",
            ),
        )
    )


def audit_trail_check(audit_log: DataFrame, facts: Facts) -> DataFrame:
    """Find log entries that indicate an unlogged change, returning one row per entry and finding.

    ``broken_chain``: the entry's old value differs from the previous entry's new value. For a cell's latest entry,
    ``row_gone``: its row no longer exists, and ``stale``: the stored value differs from the logged one. Values are
    compared using their column's data type.
    """
    entries = audit_log.filter(
        " OR ".join(f"(column_name = '{c}' AND {has_column(c)})" for c in DATA_COLUMNS)
    )

    def parse_for_comparison(text_expr: str, data_type: str) -> str:
        return _parse_logged_value(
            text_expr, "DOUBLE" if data_type == "INT" else data_type
        )

    matches_previous = " ".join(
        f"WHEN {has_column_type(data_type)} THEN {parse_for_comparison('old_value', data_type)} <=> {parse_for_comparison('previous.new_value', data_type)}"
        for data_type in dict.fromkeys(DATA_COLUMNS.values())
    )
    broken_chain_entries = (
        _with_adjacent_entries(entries, "new_value")
        .filter(f"previous IS NOT NULL AND NOT CASE {matches_previous} END")
        .selectExpr("audit_id", "'broken_chain' AS finding", *CELL_KEY)
    )

    matches_stored = " ".join(
        f"WHEN '{column}' THEN image.{column} <=> {parse_for_comparison('last.new_value', data_type)}"
        for column, data_type in DATA_COLUMNS.items()
    )
    outdated_entries = (
        entries.groupBy(*CELL_KEY)
        .agg(*aliased_columns(last="max(struct(audit_id, new_value))"))
        .join(
            get_stored_images(filter_facts_by_row_key(facts, audit_log)),
            list(ROW_KEY),
            "left",
        )
        .filter(f"image IS NULL OR NOT CASE column_name {matches_stored} END")
        .selectExpr(
            "last.audit_id",
            "IF(image IS NULL, 'row_gone', 'stale') AS finding",
            *CELL_KEY,
        )
    )
    return broken_chain_entries.unionByName(outdated_entries)


def audit_activity(audit_log: DataFrame) -> DataFrame:
    """Summarise edits per column and month logged: edit counts, affected rows and, for measures, absolute change."""
    abs_change_expr = f"IF({has_column_type('DOUBLE')}, abs({parse_double('new_value')} - {parse_double('old_value')}), NULL)"
    return (
        audit_log.selectExpr("*", f"{abs_change_expr} AS change")
        .groupBy(
            "table_name",
            "column_name",
            *aliased_columns(month=month_number("logged_at")),
            "row_id",
        )
        .agg(
            *aliased_columns(
                entries="count(*)",
                fills="count_if(old_value IS NULL AND new_value IS NOT NULL)",
                clears="count_if(old_value IS NOT NULL AND new_value IS NULL)",
                measured="count(change)",
                change_sum="sum(change)",
                change_max="max(change)",
            )
        )
        .groupBy("table_name", "column_name", "month")
        .agg(
            *aliased_columns(
                changes="sum(entries)",
                rows_changed="count(*)",
                max_changes_per_row="max(entries)",
                filled="sum(fills)",
                cleared="sum(clears)",
                mean_abs_change="try_divide(sum(change_sum), sum(measured))",
                max_abs_change="max(change_max)",
            )
        )
    )


def query_generation_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the generation table."""
    return table_as_of(
        GENERATION, *read_tables(spark, data_dir, GENERATION, AUDIT_LOG), as_of
    )


def query_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every edited cell."""
    return cell_history(read_table(spark, data_dir, AUDIT_LOG))


def query_audit_trail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log entries that are orphaned or inconsistent with the previous entry or the stored value."""
    return audit_trail_check(
        read_table(spark, data_dir, AUDIT_LOG), read_facts(spark, data_dir)
    )


def query_audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly edit counts and change magnitudes per column."""
    return audit_activity(read_table(spark, data_dir, AUDIT_LOG))
