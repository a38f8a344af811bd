"""Spark session configuration for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let AQE split partitions skewed by area or day, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loading ICU case mappings stalls every executor for seconds, and the JVM's mappings give the same results.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Listing monthly partitions on the driver is faster than running a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording a call site for every column expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("gridlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
