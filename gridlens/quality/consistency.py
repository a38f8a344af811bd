"""Consistency checks: mismatched totals and balances, label variants and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.amounts import (
    as_double,
    exact_sum,
    holds,
    coalesce_zero,
    round_amount,
)
from gridlens.functions.expressions import (
    aliased_columns,
    over,
    all_not_null,
    has_multiple_values,
)
from gridlens.functions.labels import IS_SOURCE
from gridlens.functions.python import folded
from gridlens.operators.series import FLOW_COLUMNS
from gridlens.operators.sizing import with_join_hint
from gridlens.operators.stacking import union_all
from gridlens.schema import EXCHANGES, GENERATION, Facts, FactTable
from gridlens.sources.folders import read_facts, read_table
from gridlens.sources.scratch import Scratch

LABEL_COLUMNS = ("source", "series", "country", "flow")


def _cast_to_doubles(*columns: str) -> list[str]:
    return [f"{as_double(column)} AS {column}" for column in columns]


def generation_total_check(
    generation: DataFrame,
    *,
    sum_tolerance: float = 0.001,
    share_tolerance: float = 0.005,
) -> DataFrame:
    """Return days on which an area's sources don't sum to a single reported total, or their shares don't sum to 1."""
    has_total_mismatch = holds(
        lambda actual, expected: f"abs({actual} - {expected}) > abs({expected}) * {sum_tolerance}BD",
        "detail_mwh",
        "stated_mwh",
    )
    has_share_mismatch = holds(
        lambda share_sum: f"abs({share_sum} - 1) > {share_tolerance}BD", "share_sum"
    )
    finding_expr = f"""CASE
        WHEN detail_mwh.exact IS NULL THEN 'no_detail'
        WHEN total_rows = 0 THEN 'no_total'
        WHEN total_rows > 1 THEN 'several_totals'
        WHEN {has_total_mismatch} THEN 'sum_off'
        WHEN share_sum.exact IS NULL OR {has_share_mismatch} THEN 'shares_off' END"""
    sums = {"detail_mwh": "detail", "stated_mwh": "stated", "share_sum": "detail_share"}
    return (
        generation.filter(all_not_null("day", "source", "value_mwh"))
        .selectExpr("*", f"{IS_SOURCE} AS is_detail")
        .select(
            "area_id",
            "day",
            *aliased_columns(
                detail="IF(is_detail, value_mwh, NULL)",
                stated="IF(is_detail, NULL, value_mwh)",
                detail_share="IF(is_detail, share, NULL)",
            ),
        )
        .groupBy("area_id", "day")
        .agg(
            *aliased_columns(
                total_rows="count(stated)",
                **{name: exact_sum(column) for name, column in sums.items()},
            )
        )
        .select(
            "area_id",
            "day",
            "total_rows",
            *aliased_columns(**{name: round_amount(name, 6) for name in sums}),
        )
        .selectExpr(
            "area_id", "day", f"{finding_expr} AS finding", *_cast_to_doubles(*sums)
        )
        .filter("finding IS NOT NULL")
    )


def exchange_balance_check(
    exchanges: DataFrame, *, tolerance_mwh: float = 0.5
) -> DataFrame:
    """Return country-days with a wrongly signed flow, or a balance that is missing or isn't exports plus imports."""
    has_balance_mismatch = holds(
        lambda exports, imports, balance: f"abs({exports} + {imports} - {balance}) > {tolerance_mwh}BD",
        *FLOW_COLUMNS,
    )
    finding_expr = f"""CASE
        WHEN {as_double("export_mwh")} > 0 OR {as_double("import_mwh")} < 0 THEN 'wrong_sign'
        WHEN balance_mwh IS NULL THEN 'no_balance'
        WHEN {has_balance_mismatch} THEN 'balance_off' END"""
    keys = ("area_id", "day", "country")
    return (
        exchanges.filter(all_not_null("day", "country", "value_mwh"))
        .select(
            *keys,
            *aliased_columns(
                **{
                    column: f"IF({condition}, value_mwh, NULL)"
                    for column, condition in FLOW_COLUMNS.items()
                }
            ),
        )
        .groupBy(*keys)
        .agg(*aliased_columns(**{column: exact_sum(column) for column in FLOW_COLUMNS}))
        .filter(f"coalesce({', '.join(FLOW_COLUMNS)}) IS NOT NULL")
        .select(
            *keys,
            "balance_mwh",
            *aliased_columns(
                export_mwh=coalesce_zero("export_mwh"),
                import_mwh=coalesce_zero("import_mwh"),
            ),
        )
        .selectExpr(
            *keys, f"{finding_expr} AS finding", *_cast_to_doubles(*FLOW_COLUMNS)
        )
        .filter("finding IS NOT NULL")
    )


def label_columns(table: FactTable) -> list[str]:
    return [column for column in LABEL_COLUMNS if column in table.data_columns]


def label_variants(facts: Facts) -> DataFrame:
    """Return labels within a column that differ only in case, accents or spaces, with their most frequent spelling.

    Labels are aggregated first, so only distinct spellings are normalised.
    """
    labels = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS label",
        )
        for table, df in facts.items()
        for column in label_columns(table)
    )
    partition_keys = ["table_name", "column_name", "folded"]
    return (
        labels.filter("label IS NOT NULL")
        .groupBy("table_name", "column_name", "label")
        .agg(*aliased_columns(row_count="count(*)"))
        .select(
            "table_name",
            "column_name",
            "label",
            folded("label").alias("folded"),
            "row_count",
        )
        .selectExpr(
            "*",
            f"first(label) {over(partition_keys, ['row_count DESC', 'label'])} AS usual_label",
            f"count(*) {over(partition_keys)} AS spellings",
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def normalise_fact_labels(facts: Facts, scratch: Scratch) -> Facts:
    """Return the fact tables with every label replaced by its most frequent spelling.

    ``respelled`` flags the changed rows, and ``given_<column>`` holds the original label.
    """
    label_mapping = with_join_hint(
        scratch.table(label_variants(facts).filter("label <> usual_label"))
    )

    def apply_label_mapping(table: FactTable, df: DataFrame) -> DataFrame:
        columns = label_columns(table)
        other_columns = [
            column
            for column in table.columns
            if column in df.columns and column not in columns
        ]
        for column in columns:
            lookup_df = label_mapping.filter(
                f"table_name = '{table.name}' AND column_name = '{column}'"
            )
            df = df.join(
                lookup_df.selectExpr(
                    f"label AS {column}", f"usual_label AS usual_{column}"
                ),
                column,
                "left",
            )
        return df.selectExpr(
            *other_columns,
            *(f"coalesce(usual_{column}, {column}) AS {column}" for column in columns),
            *(f"{column} AS given_{column}" for column in columns),
            " OR ".join(f"usual_{column} IS NOT NULL" for column in columns)
            + " AS respelled",
        )

    return {table: apply_label_mapping(table, df) for table, df in facts.items()}


def _summarise_key_health(table: FactTable, df: DataFrame) -> DataFrame:
    has_complete_key = all_not_null(*table.key)
    return (
        df.groupBy("area_id", *table.key)
        .agg(
            *aliased_columns(
                copies="count(*)",
                measured=f"count({table.measure})",
                conflicting=has_multiple_values(table.measure),
            )
        )
        .groupBy(*aliased_columns(table_name=f"'{table.name}'"), "area_id")
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                null_key_rows=f"sum(IF({has_complete_key}, 0, copies))",
                null_measure_rows="sum(copies - measured)",
                distinct_keys=f"count_if({has_complete_key})",
                repeated_keys=f"count_if({has_complete_key} AND copies > 1)",
                conflicting_keys=f"count_if({has_complete_key} AND conflicting)",
            )
        )
    )


def table_health(facts: Facts) -> DataFrame:
    """Count rows with a null key or measure, and duplicate or conflicting natural keys, per table and area."""
    return union_all(_summarise_key_health(table, df) for table, df in facts.items())


def query_generation_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose generation by source does not reconcile with the published total or shares."""
    return generation_total_check(read_table(spark, data_dir, GENERATION))


def query_exchange_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose stored trade balance is missing or incorrect."""
    return exchange_balance_check(read_table(spark, data_dir, EXCHANGES))


def query_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that have multiple spellings, along with the most frequent one."""
    return label_variants(read_facts(spark, data_dir))


def query_table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete rows and duplicate or conflicting natural keys in every fact table."""
    return table_health(read_facts(spark, data_dir))
