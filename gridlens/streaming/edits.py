"""Merges a stream of manual edits into the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns
from gridlens.operators.edits import EDIT_ORDER_KEY, ROW_KEY, filter_facts_by_row_key
from gridlens.operators.stacking import union_facts
from gridlens.plans.editing import EDIT_LEDGER, EditBatch
from gridlens.plans.runs import latest, read_snapshot_facts
from gridlens.plans.setup import create_working_copy
from gridlens.schema import FACT_TABLES, ROW_UPDATES
from gridlens.sources.folders import stream_table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Change, Snapshot, Store
from gridlens.streaming.sink import run_stream


def _summarise_edits_per_row(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter("matched")
        .groupBy(*ROW_KEY)
        .agg(*aliased_columns(updates="count(*)", newest=f"max({EDIT_ORDER_KEY})"))
    )


def _stage_batch(base: Snapshot, updates: DataFrame, scratch: Scratch) -> list[Change]:
    return EditBatch(base, updates, scratch).stage()


def stream_row_updates(
    updates: DataFrame, store: Store, *, every: str | None = None
) -> DataFrame:
    """Apply the latest edit to each row, tolerating out-of-order and duplicate edits, and return the edited rows.

    Edits that match no row are written to ``unmatched_edits``, and those that arrive too late to ``refused_edits``.
    No audit log entries are written; use ``apply_audited_updates`` if they are needed.
    """
    latest(store)
    snapshot = run_stream(
        "stream_row_updates", updates, store, _stage_batch, every=every
    )
    ledger = snapshot.read(EDIT_LEDGER)
    edited_rows = union_facts(
        filter_facts_by_row_key(read_snapshot_facts(snapshot), ledger)
    ).withColumnRenamed("id", "row_id")
    return (
        _summarise_edits_per_row(ledger)
        .join(edited_rows, list(ROW_KEY))
        .selectExpr(
            *ROW_KEY,
            "updates",
            "newest.update_id AS last_update_id",
            "day",
            "label",
            "measure",
        )
    )


def query_stream_row_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending edits into a copy of the fact tables."""
    return stream_row_updates(
        stream_table(spark, data_dir, ROW_UPDATES),
        create_working_copy(spark, data_dir, *FACT_TABLES),
    )
