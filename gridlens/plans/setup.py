"""Creates a store and imports existing data into it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import month_number
from gridlens.functions.expressions import aliased_columns
from gridlens.operators.stacking import summarise_facts, union_all
from gridlens.plans.runs import run_concurrently, read_snapshot_facts
from gridlens.schema import AUDIT_LOG, FACT_TABLES, Grain, Table
from gridlens.sources.folders import read_tables
from gridlens.sources.scratch import new_folder
from gridlens.sources.store import Change, Snapshot, Store

STORE_TABLES = (*FACT_TABLES, AUDIT_LOG)


def create_tables(store: Store, tables: Sequence[Table] = STORE_TABLES) -> Snapshot:
    """Create any missing tables as empty tables. Existing tables keep their rows and partition grain."""
    snapshot = store.snapshot()
    changes = [Change(table) for table in tables if table.name not in snapshot.tables]
    return snapshot.commit(changes) if changes else snapshot


def _validate_and_get_max_ids(
    base: Snapshot, rows: Mapping[Table, DataFrame]
) -> dict[str, int]:
    """Return each table's maximum id across existing and new rows. Raise if any id is null or duplicated.

    Ids are aggregated into 64-bit bitmaps, so dense ranges shuffle only one row per 64 ids.
    """
    ids = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"CAST({table.id_column} AS BIGINT) AS id"
        )
        for table in rows
        for df in (
            [rows[table], base.read(table)] if base.periods(table) else [rows[table]]
        )
    )
    id_stats = (
        ids.groupBy("table_name", *aliased_columns(block="shiftright(id, 6)"))
        .agg(
            *aliased_columns(
                n="count(*)",
                seen="bit_or(shiftleft(1L, CAST(id & 63 AS INT)))",
                highest="max(id)",
            )
        )
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                faulty="sum(n - coalesce(bit_count(seen), 0))", highest="max(highest)"
            )
        )
        .collect()
    )
    if invalid_counts := {row.table_name: row.faulty for row in id_stats if row.faulty}:
        raise ValueError(f"rows with a null or repeated id: {invalid_counts}")
    return {row.table_name: row.highest for row in id_stats}


def import_rows(base: Snapshot, rows: Mapping[Table, DataFrame]) -> Snapshot:
    """Append rows that bring their own ids, by column name. A null or repeated id refuses the whole import."""
    if not rows:
        return base
    for table, df in rows.items():
        if unknown_columns := set(df.columns) - set(table.columns):
            raise ValueError(f"{table.name} has no columns {sorted(unknown_columns)}")
    write_steps = (partial(base.stage, table, df) for table, df in rows.items())
    *changes, max_ids = run_concurrently(
        base.spark, [*write_steps, partial(_validate_and_get_max_ids, base, rows)]
    )
    return base.commit(
        replace(change, last_id=max_ids.get(change.table.name)) for change in changes
    )


def setup_store(
    store: Store,
    data_dir: str | None = None,
    tables: Sequence[Table] = STORE_TABLES,
    grain: Grain = "month",
) -> Snapshot:
    """Create the tables and, if ``data_dir`` is given, import its rows.

    New tables are partitioned by ``grain``, the smallest unit a load rewrites. Yearly partitions suit small stores.
    """
    snapshot = create_tables(store, [replace(table, grain=grain) for table in tables])
    if data_dir is None:
        return snapshot
    return import_rows(
        snapshot, dict(zip(tables, read_tables(store.spark, data_dir, *tables)))
    )


def create_working_copy(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Copy the given tables into a new store in the shared folder, for trial runs of a job."""
    return setup_store(Store(spark, new_folder(spark, "store")), data_dir, tables).store


def summarise_store(snapshot: Snapshot) -> DataFrame:
    """Return the row count, id range and measure sum per table and month, to reconcile a store with its source."""
    fact_summary = summarise_facts(
        read_snapshot_facts(snapshot),
        f"{month_number('day')} AS month",
        row_count="count(*)",
        min_id="min(id)",
        max_id="max(id)",
        value_sum="sum(measure)",
    )
    audit_summary = (
        snapshot.read(AUDIT_LOG)
        .groupBy(
            *aliased_columns(
                table_name=f"'{AUDIT_LOG.name}'", month=month_number("logged_at")
            )
        )
        .agg(
            *aliased_columns(
                row_count="count(*)", min_id="min(audit_id)", max_id="max(audit_id)"
            )
        )
    )
    return union_all([fact_summary, audit_summary])


def query_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all six tables from a data folder into a new store, then read it back and summarise it."""
    return summarise_store(
        create_working_copy(spark, data_dir, *STORE_TABLES).snapshot()
    )
