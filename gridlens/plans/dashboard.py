"""Dashboard tables: a wide daily fact table and HyperLogLog (HLL) sketches of day coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns
from gridlens.operators.series import daily_system_facts
from gridlens.operators.stacking import summarise_facts
from gridlens.plans.publish import create_output_store, publish_table
from gridlens.schema import Facts, Table
from gridlens.sources.folders import read_facts
from gridlens.sources.store import Store

COVERAGE_SKETCHES = Table(
    name="coverage_sketches",
    columns={
        "table_name": "STRING",
        "year": "INT",
        "row_count": "BIGINT",
        "sketch": "BINARY",
    },
)

# 2^14 buckets give a standard error of 0.8% in about 8 kB.
_SKETCH_BITS = 14


def refresh_daily_system_facts(facts: Facts, output: Store) -> DataFrame:
    """Overwrite ``daily_system_facts`` and return the table read back from the store."""
    layout = {"dated_by": "day", "grain": "year", "sorted_by": ("area_id", "day")}
    return publish_table(
        output, "daily_system_facts", daily_system_facts(facts), **layout
    )


def extend_coverage_sketches(new_facts: Facts, output: Store) -> DataFrame:
    """Merge newly loaded rows into the stored sketches of area-days per table and year, and return the sketches."""
    new_sketches = summarise_facts(
        new_facts,
        "year(day) AS year",
        where="day IS NOT NULL",
        row_count="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(area_id, day), {_SKETCH_BITS})",
    )
    base = output.snapshot()
    merged_sketches = (
        base.read(COVERAGE_SKETCHES)
        .unionByName(new_sketches)
        .groupBy("table_name", "year")
        .agg(
            *aliased_columns(row_count="sum(row_count)", sketch="hll_union_agg(sketch)")
        )
    )
    return base.commit(
        [base.stage_replacement(COVERAGE_SKETCHES, merged_sketches)]
    ).read(COVERAGE_SKETCHES)


def estimate_covered_days(sketches: DataFrame) -> DataFrame:
    """Estimate distinct area-days per table (or ``all``) and year (or null) from the sketches alone.

    An unmerged sketch's estimate depends on insertion order. Each sketch is therefore unioned with itself, so the
    estimate depends only on the set of area-days.
    """
    return (
        sketches.cube("table_name", "year")
        .agg(
            *aliased_columns(row_count="sum(row_count)", sketch="hll_union_agg(sketch)")
        )
        .selectExpr(
            "* EXCEPT (sketch)",
            "hll_sketch_estimate(hll_union(sketch, sketch)) AS area_days",
        )
        .fillna("all", ["table_name"])
    )


def query_daily_system_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of generation, demand, emissions, trade and prices per area and day."""
    return refresh_daily_system_facts(
        read_facts(spark, data_dir), create_output_store(spark)
    )


def query_approx_covered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches of area-days per table and year, and estimate every rollup from them."""
    return estimate_covered_days(
        extend_coverage_sketches(
            read_facts(spark, data_dir), create_output_store(spark)
        )
    )
