"""The end-to-end daily pipeline, from landed responses to published results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF
from gridlens.plans.daily import load_pending_days
from gridlens.plans.intake import Landing
from gridlens.plans.publish import (
    COVERAGE,
    RESULTS,
    create_output_store,
    read_published_cells,
    refresh_all,
)
from gridlens.plans.runs import read_snapshot_facts
from gridlens.plans.setup import create_working_copy
from gridlens.schema import FACT_TABLES, PAYLOADS
from gridlens.sources.folders import read_table
from gridlens.sources.store import Store


def daily_run(
    payloads: DataFrame | Landing,
    store: Store,
    output: Store,
    run_time: datetime,
    *,
    lookback_days: int = 0,
) -> DataFrame:
    """Run the daily load, then publish coverage, reports and headlines atomically; return the published cells.

    All results are computed from the same post-load snapshot of the store. A restart with the same run time
    skips a completed load, so it publishes the same results.
    """
    facts = read_snapshot_facts(
        load_pending_days(
            payloads, store, run_time, lookback_days=lookback_days
        ).current
    )
    return read_published_cells(
        refresh_all(facts, output, run_time), (COVERAGE, *RESULTS)
    )


def query_daily_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the pending days into a copy of the fact tables, then publish coverage, reports and headlines."""
    store = create_working_copy(spark, data_dir, *FACT_TABLES)
    return daily_run(
        read_table(spark, data_dir, PAYLOADS), store, create_output_store(spark), as_of
    )
