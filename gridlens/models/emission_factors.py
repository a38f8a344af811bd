"""Imputes emissions for days that have generation but no reported emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns, over, all_not_null
from gridlens.operators.stacking import union_facts
from gridlens.schema import EMISSIONS, GENERATION, FactTable
from gridlens.sources.folders import read_tables


def _latest_measure(table: FactTable) -> str:
    return f"max_by(measure, id) FILTER (WHERE table_name = '{table.name}')"


def emissions_gap_fill(
    generation: DataFrame, emissions: DataFrame, *, min_training_days: int = 5
) -> DataFrame:
    """Impute missing emissions per area, day and source as generation times the source's emission factor in that area.

    The factor is the exact median of emissions per MWh over the days that have both values, so it is robust to data
    entry errors. A source has one value per day, so the median's input is bounded by the number of calendar days.
    """
    source_window = over(["area_id", "source"])
    return (
        union_facts({GENERATION: generation, EMISSIONS: emissions})
        .filter(all_not_null("day", "label", "measure"))
        .groupBy("area_id", "day", *aliased_columns(source="label"))
        .agg(
            *aliased_columns(
                generation_mwh=_latest_measure(GENERATION),
                reported=_latest_measure(EMISSIONS),
            )
        )
        .filter("generation_mwh > 0")
        .select(
            "*",
            *aliased_columns(
                factor=f"percentile(reported / generation_mwh, 0.5) {source_window}",
                training_days=f"CAST(count(reported) {source_window} AS INT)",
            ),
        )
        .filter(f"reported IS NULL AND training_days >= {min_training_days}")
        .selectExpr(
            "* EXCEPT (reported)", "factor * generation_mwh AS estimated_emissions"
        )
    )


def query_emissions_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated emissions for generation with no reported emissions."""
    return emissions_gap_fill(*read_tables(spark, data_dir, GENERATION, EMISSIONS))
