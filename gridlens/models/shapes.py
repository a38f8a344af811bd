"""Clusters daily spot price curves into typical shapes, to show how the hourly pattern changes over time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from gridlens.functions.expressions import evaluate_once, aliased_columns
from gridlens.functions.numbers import array_sum
from gridlens.operators.series import hourly_curves, spot_prices
from gridlens.plans.publish import create_output_store, publish
from gridlens.schema import PRICES, Table
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import materialize
from gridlens.sources.store import Store

MEAN_SHAPES = Table(
    name="price_shapes",
    columns={"cluster": "INT", "days": "BIGINT", "mean_shape": "ARRAY<DOUBLE>"},
)

_MAX_STARTS = 3


def build_daily_shapes(prices: DataFrame, *, min_span: float = 0.001) -> DataFrame:
    """Return the standardised 24-hour ``shape`` per area and day, excluding incomplete and flat curves."""
    return (
        hourly_curves(spot_prices(prices), "area_id", "day")
        .filter(
            f"forall(curve, price -> price IS NOT NULL) AND array_max(curve) - array_min(curve) >= {min_span}D"
        )
        .select("*", evaluate_once(mean=f"{array_sum('curve')} / 24"))
        .select(
            "*",
            evaluate_once(
                spread=f"sqrt({array_sum('transform(curve, price -> pow(price - mean, 2))')} / 24)"
            ),
        )
        .selectExpr(
            "area_id",
            "day",
            "transform(curve, price -> (price - mean) / spread) AS shape",
        )
    )


def _assign_clusters(shapes: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means and add a ``cluster`` column, retrying with a new seed if any cluster is empty."""
    vectors = shapes.withColumn("features", array_to_vector(col("shape")))
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            maxIter=100,
            tol=0.01,
            predictionCol="cluster",
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    return model.transform(vectors)


def cluster_price_shapes(
    prices: DataFrame, output: Store, *, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the daily shapes with k-means and write the centroids to the ``price_shapes`` output table.

    Returns each day's ``cluster`` and its squared ``distance`` from the centroid.
    """
    shapes = materialize(build_daily_shapes(prices))
    assignments = (
        shapes.selectExpr("*", "0 AS cluster")
        if shapes.isEmpty()
        else _assign_clusters(shapes, clusters, seed)
    )

    mean_shape = f"array({', '.join(f'avg(shape[{hour}])' for hour in range(24))})"
    centroids = assignments.groupBy("cluster").agg(
        *aliased_columns(days="count(*)", mean_shape=mean_shape)
    )
    published_centroids = publish(output, {MEAN_SHAPES: centroids}).read(MEAN_SHAPES)
    squared_distance = array_sum(
        "zip_with(shape, mean_shape, (own, mean) -> pow(own - mean, 2))"
    )
    return assignments.join(broadcast(published_centroids), "cluster").selectExpr(
        "area_id", "day", "cluster", f"{squared_distance} AS distance"
    )


def query_price_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each daily spot price curve to one of six shape clusters."""
    return cluster_price_shapes(
        read_table(spark, data_dir, PRICES), create_output_store(spark)
    )
