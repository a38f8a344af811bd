"""Detects coupled areas, which form a single market that pooled price reports count multiple times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns, all_not_null
from gridlens.operators.components import connected_components
from gridlens.operators.series import spot_prices
from gridlens.schema import PRICES
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import Scratch

# Hours in the shortest complete day (the spring DST transition).
MIN_CURVE_POINTS = 23


def _daily_curve_fingerprints(prices: DataFrame, min_points: int) -> DataFrame:
    """Fingerprint each area's daily spot curve, skipping incomplete days and days with a constant price.

    The fingerprint consists of the distinct point count and two independent, order-insensitive 64-bit hashes of
    the points. Its size is fixed regardless of the number of points per day.
    """
    point_columns = "second_of_day, utc_offset, price_eur_mwh"
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, {point_columns})) AS hash_{seed}" for seed in (1, 2)
    )
    return (
        spot_prices(prices)
        .filter(all_not_null("second_of_day", "utc_offset"))
        .select("area_id", "day", "second_of_day", "utc_offset", "price_eur_mwh")
        .distinct()
        .groupBy("area_id", "day")
        .agg(
            *aliased_columns(
                curve=f"struct(count(*) AS points, {hash_exprs})",
                flat="min(price_eur_mwh) = max(price_eur_mwh)",
            )
        )
        .filter(f"curve.points >= {min_points} AND NOT flat")
        .drop("flat")
    )


def coupled_areas(
    prices: DataFrame, *, min_points: int = MIN_CURVE_POINTS
) -> DataFrame:
    """Group areas per year into connected components, linking those that share a daily spot curve.

    The group id is the smallest area id. Areas with the same curve are linked to the smallest of them in a star
    rather than pairwise, so a curve shared by n areas produces n links.
    """
    scratch = Scratch(prices.sparkSession)
    curves = scratch.table(_daily_curve_fingerprints(prices, min_points))
    shared_curves = (
        curves.groupBy("day", "curve")
        .agg(*aliased_columns(hub="min(area_id)", areas="count(*)"))
        .filter("areas > 1")
    )
    links = scratch.table(
        curves.join(shared_curves, ["day", "curve"], "left")
        .groupBy(*aliased_columns(year="year(day)", node="area_id", neighbour="hub"))
        .agg(*aliased_columns(shared_days="count(hub)"))
    )
    edges = links.filter("node <> neighbour").drop("shared_days")
    members = (
        links.groupBy("year", "node")
        .agg(*aliased_columns(shared_days="CAST(sum(shared_days) AS INT)"))
        .join(
            connected_components(edges, scratch, keys=["year"]),
            ["year", "node"],
            "left",
        )
        .selectExpr(
            "year",
            "node AS area_id",
            "coalesce(component, node) AS component",
            "shared_days",
        )
    )
    groups = members.groupBy("year", "component").agg(
        *aliased_columns(group_id="min(area_id)", group_size="count(*)")
    )
    area_groups = members.join(groups, ["year", "component"])
    return area_groups.select(
        "year", "area_id", "group_id", "group_size", "shared_days"
    )


def query_coupled_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of areas that shared a spot price curve, per year."""
    return coupled_areas(read_table(spark, data_dir, PRICES))
