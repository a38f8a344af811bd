"""Unions multiple tables so that a single query plan can process all of them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridlens.functions.dates import window_start
from gridlens.functions.expressions import aliased_columns
from gridlens.schema import Facts, FactTable


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_common_columns(table: FactTable, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "id",
        "area_id",
        "day",
        f"{window_start('day', table.window)} AS window_start",
        f"{table.label} AS label",
        f"{table.measure} AS measure",
        "loaded_at",
        (
            "payload_id"
            if "payload_id" in df.columns
            else "CAST(NULL AS BIGINT) AS payload_id"
        ),
    )


def union_facts(facts: Facts) -> DataFrame:
    """Union the fact tables on their common columns.

    Adds ``table_name``, ``label``, ``measure`` and the ``window_start`` of the request that covers each row.
    """
    return union_all(_select_common_columns(table, df) for table, df in facts.items())


def summarise_facts(
    facts: Facts, *keys: str, where: str = "true", **aggregates: str
) -> DataFrame:
    """Aggregate the columns of ``union_facts`` by ``table_name`` and ``keys``.

    Returns the distinct groups if no aggregates are given. Each table is aggregated before the union. Unioning first
    would put the scan and the aggregate in separate codegen stages, which takes about 50% longer.
    """

    def summarise(df: DataFrame) -> DataFrame:
        if not aggregates:
            return df.selectExpr("table_name", *keys).distinct()
        return df.groupBy("table_name", *map(expr, keys)).agg(
            *aliased_columns(**aggregates)
        )

    return union_all(
        summarise(_select_common_columns(table, df).filter(where))
        for table, df in facts.items()
    )
