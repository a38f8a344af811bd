"""Detects schema drift and revised values in the feed, which has no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from gridlens.functions.dates import epoch_minute
from gridlens.functions.expressions import aliased_columns, over
from gridlens.functions.python import json_members
from gridlens.operators.responses import (
    FETCH_ORDER,
    POINT_KEY,
    deduplicate_payloads,
    explode_points,
    parse_valid_responses,
)
from gridlens.operators.sequences import with_neighbours
from gridlens.operators.sizing import spread, estimate_sort_partitions
from gridlens.schema import FACT_TABLES, PAYLOADS, PRICES
from gridlens.sources.folders import read_table


def payload_field_drift(payloads: DataFrame) -> DataFrame:
    """Profile each JSON path and type per dataset: occurrence count, response count, and first and last seen times.

    Includes every HTTP 200 response whose body is a single JSON object, regardless of dataset or schema.
    """
    return (
        deduplicate_payloads(payloads.filter("status = 200 AND body IS NOT NULL"))
        .select("dataset", "fetched_at", inline(json_members("body")))
        .groupBy("dataset", "path", "json_type")
        .agg(
            *aliased_columns(
                occurrences="sum(n)",
                payloads="count(*)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
            )
        )
    )


def payload_revisions(payloads: DataFrame) -> DataFrame:
    """Count refetched and revised points per dataset and area, with the magnitude and delay of the revisions.

    ``max_delay_days`` is the lookback a load needs to capture every revision. Points within a response are
    deduplicated by natural key, keeping the last.
    """
    time_exprs = {
        c: f"IF(dataset = '{PRICES.name}', {POINT_KEY[c]}, NULL)"
        for c in ("second_of_day", "utc_offset")
    }
    key_exprs = {**POINT_KEY, **time_exprs, "title": "point.title"}
    key_columns = ["dataset", "area_id", *key_exprs]
    points = explode_points(
        parse_valid_responses(payloads, *FACT_TABLES),
        "dataset",
        "area_id",
        *FETCH_ORDER,
    )
    points = points.select(
        "*",
        *aliased_columns(
            **key_exprs, value="point.value", minute=epoch_minute("fetched_at")
        ),
    ).drop("point")
    num_partitions = estimate_sort_partitions(payloads)
    response_key = f"struct({', '.join(FETCH_ORDER)})"
    is_last = f"NOT (lead({response_key}) {over([*key_columns, 'minute'], [*FETCH_ORDER, 'position'])} <=> {response_key})"
    # Deduplication and the previous/next lookup within each minute share a single shuffle and sort.
    versions = spread(points, num_partitions, *key_columns, "minute").selectExpr(
        "*", f"{is_last} AS is_last"
    )
    versions = versions.filter("is_last").drop("is_last", "position")
    linked_versions = with_neighbours(
        versions,
        keys=key_columns,
        order=FETCH_ORDER,
        block="minute",
        carry=["value"],
        partitions=num_partitions,
    )
    is_revision = "previous IS NOT NULL AND NOT (previous.value <=> value)"
    # Each key is counted at its first version, so only revised keys need a separate group.
    return (
        linked_versions.groupBy(
            "dataset",
            "area_id",
            *aliased_columns(
                revised_key=f"IF({is_revision}, struct({', '.join(key_exprs)}), NULL)"
            ),
        )
        .agg(
            *aliased_columns(
                firsts="count_if(previous IS NULL)",
                refetched="count_if(previous IS NULL AND next IS NOT NULL)",
                revisions=f"count_if({is_revision})",
                change="sum(abs(value - previous.value))",
                delay=f"max(datediff(CAST(fetched_at AS DATE), day)) FILTER (WHERE {is_revision})",
            )
        )
        .groupBy("dataset", "area_id")
        .agg(
            *aliased_columns(
                key_count="sum(firsts)",
                refetched_keys="sum(refetched)",
                revised_keys="count_if(revisions > 0)",
                revisions="sum(revisions)",
                abs_change_sum="coalesce(sum(change), 0)",
                max_delay_days="max(delay)",
            )
        )
    )


def query_payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field and type observed in the feed."""
    return payload_field_drift(read_table(spark, data_dir, PAYLOADS))


def query_payload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, magnitude and delay of value revisions in the feed."""
    return payload_revisions(read_table(spark, data_dir, PAYLOADS))
