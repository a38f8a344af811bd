"""Computes cell-level diffs between versions of fact rows.

A row *image* is a struct of the data columns of all fact tables, with nulls for columns that the row's table lacks.
This gives fact rows and manual edits a common schema, so a single join covers every table and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlens.functions.expressions import literals, aliased_columns
from gridlens.operators.stacking import union_all
from gridlens.schema import DATA_COLUMNS, FACT_TABLES, Facts, FactTable

# The order in which manual edits are applied.
EDIT_ORDER = ("issued_at", "update_id")
EDIT_ORDER_KEY = f"struct({', '.join(EDIT_ORDER)})"

ROW_KEY = ("table_name", "row_id")

# The audit rules don't track changes to a price's time columns.
UNAUDITED_COLUMNS = ("second_of_day", "utc_offset")


def has_column(column: str) -> str:
    """Return a SQL predicate that is true where ``table_name`` is a fact table with the given data column."""
    return f"table_name IN ({literals(table.name for table in FACT_TABLES if column in table.data_columns)})"


def has_column_type(*data_types: str) -> str:
    """Return a SQL predicate that is true where ``column_name`` is a data column of one of the given types."""
    return f"column_name IN ({literals(column for column, data_type in DATA_COLUMNS.items() if data_type in data_types)})"


def filter_facts_by_row_key(facts: Facts, row_keys: DataFrame) -> Facts:
    """Keep the fact rows whose ``table_name`` and ``row_id`` are in ``row_keys``, with a semi join per table scan."""

    def get_row_ids(table: FactTable) -> DataFrame:
        return (
            row_keys.filter(f"table_name = '{table.name}'")
            .selectExpr("row_id AS id")
            .distinct()
        )

    return {
        table: df.join(get_row_ids(table), "id", "left_semi")
        for table, df in facts.items()
    }


def get_stored_images(facts: Facts) -> DataFrame:
    """Return fact rows as ``table_name``, ``row_id`` and ``image``, plus their non-editable columns."""

    def build_images(table: FactTable, df: DataFrame) -> DataFrame:
        fields = (
            c if c in table.data_columns else f"CAST(NULL AS {data_type}) AS {c}"
            for c, data_type in DATA_COLUMNS.items()
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            "id AS row_id",
            f"struct({', '.join(fields)}) AS image",
            f"* EXCEPT (id, {', '.join(table.data_columns)})",
        )

    return union_all(build_images(table, df) for table, df in facts.items())


def build_edit_images(updates: DataFrame) -> DataFrame:
    """Return each manual edit with the row ``image`` it produces."""
    fields = ", ".join(
        f"IF({has_column(column)}, {column}, NULL) AS {column}"
        for column in DATA_COLUMNS
    )
    return updates.selectExpr(*ROW_KEY, *EDIT_ORDER, f"struct({fields}) AS image")


def get_latest_images(updates: DataFrame) -> DataFrame:
    """Return the ``image`` from each row's latest edit, with that edit's ordering key as ``turn``."""
    aggregates = aliased_columns(
        turn=f"max({EDIT_ORDER_KEY})", image=f"max_by(image, {EDIT_ORDER_KEY})"
    )
    return build_edit_images(updates).groupBy(*ROW_KEY).agg(*aggregates)


def _is_unaudited_change(column: str, old: str, new: str) -> str:
    """Return a SQL predicate for changes the audit rules miss: they treat null as -1 or '' and ignore label case."""
    if column in UNAUDITED_COLUMNS:
        return "true"
    if DATA_COLUMNS[column] == "STRING":
        return f"lower(coalesce({old}, '')) = lower(coalesce({new}, ''))"
    if DATA_COLUMNS[column] == "DOUBLE":
        return f"coalesce({old}, -1) = coalesce({new}, -1)"
    return "false"


def _cell_change(column: str) -> str:
    old, new = f"before.{column}", f"after.{column}"
    is_text = DATA_COLUMNS[column] in ("STRING", "DATE")
    old_text, new_text, old_number, new_number = (
        (old, new, "NULL", "NULL") if is_text else ("NULL", "NULL", old, new)
    )
    return f"""IF({old} <=> {new}, NULL, struct(
        '{column}' AS column_name,
        CAST({old_text} AS STRING) AS old_text,
        CAST({new_text} AS STRING) AS new_text,
        CAST({old_number} AS DOUBLE) AS old_number,
        CAST({new_number} AS DOUBLE) AS new_number,
        {_is_unaudited_change(column, old, new)} AS hidden))"""


def diff_row_images(versions: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per changed cell between the ``before`` and ``after`` images, using exact, null-safe comparison.

    Strings and dates are returned in ``old_text`` and ``new_text``, numbers in ``old_number`` and ``new_number``.
    ``hidden`` flags changes that the audit rules don't log.
    """
    change_exprs = ", ".join(_cell_change(column) for column in DATA_COLUMNS)
    return versions.selectExpr(
        *passthrough_columns, f"inline(array_compact(array({change_exprs})))"
    )
