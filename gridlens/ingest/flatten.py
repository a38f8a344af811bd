"""Flattens valid responses into typed rows, one per point.

Points are not deduplicated or filtered: duplicates, overlapping responses and points outside the requested window
are all kept. Empty or rejected responses produce no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.responses import to_fact_rows, parse_valid_responses
from gridlens.schema import (
    DEMAND,
    EMISSIONS,
    EXCHANGES,
    GENERATION,
    PAYLOADS,
    PRICES,
    FactTable,
)
from gridlens.sources.folders import read_table


def flatten(payloads: DataFrame, table: FactTable) -> DataFrame:
    """Return ``payload_id``, ``area_id`` and the table's data columns for every point in its dataset."""
    return to_fact_rows(
        parse_valid_responses(payloads, table), table, "payload_id", "area_id"
    ).drop("position")


def flatten_demand_emissions(payloads: DataFrame) -> DataFrame:
    """Flatten demand and emissions in one pass, since they share a schema; ``dataset`` distinguishes them."""
    responses = parse_valid_responses(payloads, DEMAND, EMISSIONS)
    return to_fact_rows(responses, EMISSIONS, "dataset", "payload_id", "area_id").drop(
        "position"
    )


def query_flatten_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten generation responses to one row per source and day."""
    return flatten(read_table(spark, data_dir, PAYLOADS), GENERATION)


def query_flatten_demand_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten demand and emissions responses to one row per series and day."""
    return flatten_demand_emissions(read_table(spark, data_dir, PAYLOADS))


def query_flatten_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten price responses, preserving the local date, local time and UTC offset."""
    return flatten(read_table(spark, data_dir, PAYLOADS), PRICES)


def query_flatten_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten exchange responses to one row per country, flow and day."""
    return flatten(read_table(spark, data_dir, PAYLOADS), EXCHANGES)
