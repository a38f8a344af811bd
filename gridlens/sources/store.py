"""A versioned store of Parquet tables with atomic multi-table commits.

Spark's partition overwrite is atomic neither across partitions nor across tables, and it cannot empty a
partition. Existing files are therefore immutable. Jobs write changed partitions (periods) to new directories,
and then commit one small version file that lists the directories making up each table::

    <root>/prices/<write>/period=202611/part-*.parquet
    <root>/_versions/0000000042.json

If a job stops before committing, its writes are never visible to readers. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date
from functools import lru_cache, partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.dates import month_number
from gridlens.schema import Table
from gridlens.sources import files


class ConcurrentCommitError(RuntimeError):
    """Another job committed after this one read the store. The job is safe to retry."""


@dataclass(frozen=True)
class Change:
    """A staged, uncommitted write to one table: a directory per period, and the periods to overwrite.

    ``table`` is the layout used for the write, and ``last_id`` is the highest id it assigned.
    """

    table: Table
    folders: Mapping[int, str] = field(default_factory=dict)
    replaces: Collection[int] = ()
    last_id: int | None = None


class Store:
    """The versioned tables under ``root``. All reads and commits go through a ``Snapshot``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Data directories are immutable, so cache the reads to avoid repeated file listings.
        self.read_folders = lru_cache(32)(partial(_read, spark))

    def version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010}.json"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, by default the latest. Version 0 is the store before its first commit."""
        if version is None:
            names = files.list_names(self.spark, f"{self.root}/_versions")
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        if version == 0:
            return Snapshot(self, 0, tables={}, marks={})
        return Snapshot(
            self,
            version,
            **json.loads(files.read_text(self.spark, self.version_file(version))),
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a store. ``marks`` holds each job's progress marker, committed atomically with its data."""

    store: Store
    version: int
    tables: Mapping[str, Mapping[str, Any]]
    marks: Mapping[str, Any]

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def _entry(self, table: Table | str) -> Mapping[str, Any]:
        if not isinstance(table, str):
            return self.tables.get(table.name) or _new_entry(table)
        if table not in self.tables:
            raise LookupError(
                f"{self.store.root} has no table {table}, only {sorted(self.tables)}"
            )
        return self.tables[table]

    def layout(self, table: Table | str) -> Table:
        """Return the stored table definition, whose partition grain may differ from the declared one."""
        return Table(**self._entry(table)["layout"])

    def periods(self, table: Table | str) -> set[int]:
        """Return the table's non-empty periods."""
        return {int(period) for period in self._entry(table)["periods"]}

    def months(self, table: Table) -> set[int]:
        """Return the months, as yyyyMM, covered by the non-empty periods."""
        periods = self.periods(table) - {0}
        if self.layout(table).grain == "year":
            return {year * 100 + month for year in periods for month in range(1, 13)}
        return periods

    def period_of(self, table: Table, day: date | None) -> int:
        if day is None:
            return 0
        return (
            day.year
            if self.layout(table).grain == "year"
            else day.year * 100 + day.month
        )

    def periods_since(self, table: Table, day: date | None) -> set[int]:
        """Return the non-empty periods at or after the one containing ``day``."""
        start_period = self.period_of(table, day)
        return {period for period in self.periods(table) if period >= start_period}

    def periods_of(self, table: Table, df: DataFrame) -> set[int]:
        """Return the periods of ``table`` that ``df`` touches. Calendar periods are few enough to collect."""
        return {
            period
            for (period,) in df.selectExpr(_period_expr(self.layout(table)))
            .distinct()
            .collect()
        }

    def last_id(self, table: Table) -> int:
        """Return the highest id ever generated for or loaded into the table, or 0."""
        return self._entry(table)["last_id"] or 0

    def folders(
        self, table: Table | str, periods: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's Parquet directories, optionally limited to ``periods``."""
        return [
            f"{self.store.root}/{folder}"
            for period, folders in self._entry(table)["periods"].items()
            if periods is None or int(period) in periods
            for folder in folders
        ]

    def read(
        self, table: Table | str, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to ``periods``. A declared table that was never written is empty."""
        return self.store.read_folders(
            self.layout(table).ddl, *self.folders(table, periods)
        )

    def stage(
        self,
        table: Table,
        df: DataFrame | None = None,
        *,
        unshuffled: DataFrame | None = None,
        replaces: Collection[int] = (),
        last_id: int | None = None,
    ) -> Change:
        """Write rows to a new directory, matching columns by name and filling missing ones with null.

        On commit, the rows are appended to the table and existing rows in the ``replaces`` periods are removed.
        ``df`` is first repartitioned by period. ``unshuffled`` is not, so each of its tasks writes a file for
        every period it contains.
        """
        table = replace(table, grain=self.layout(table).grain)
        dfs = [] if unshuffled is None else [_with_period(table, unshuffled)]
        if df is not None:
            # Rebalancing coalesces small periods into one task and splits a large one across many.
            typed_df = _with_period(table, df)
            dfs.append(
                typed_df.hint("rebalance", "period") if table.dated_by else typed_df
            )
        combined_df = reduce(DataFrame.unionByName, dfs)

        folder = f"{table.name}/{uuid.uuid4().hex}"
        if table.dated_by is None:
            combined_df.drop("period").write.parquet(f"{self.store.root}/{folder}")
            return Change(table, {0: folder}, replaces, last_id)
        sorted_df = combined_df.sortWithinPartitions("period", *table.sorted_by)
        sorted_df.write.parquet(f"{self.store.root}/{folder}", partitionBy="period")
        names = files.list_names(self.spark, f"{self.store.root}/{folder}")
        period_folders = {
            int(name.partition("=")[2]): f"{folder}/{name}"
            for name in names
            if name.startswith("period=")
        }
        return Change(table, period_folders, replaces, last_id)

    def stage_replacement(self, table: Table, df: DataFrame) -> Change:
        """Stage ``df`` as a full overwrite of the table."""
        return self.stage(table, df, replaces=self.periods(table))

    def staged_rows(self, change: Change) -> DataFrame:
        """Read the rows written by a change, whether or not it has been committed."""
        folders = [f"{self.store.root}/{folder}" for folder in change.folders.values()]
        return self.store.read_folders(change.table.ddl, *folders)

    def commit(
        self, changes: Iterable[Change], marks: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Atomically commit staged changes and progress markers as the next version."""
        tables = dict(self.tables)
        for change in changes:
            tables[change.table.name] = _apply_change(
                tables.get(change.table.name, _new_entry(change.table)), change
            )
        state = {"tables": tables, "marks": {**self.marks, **(marks or {})}}
        path = self.store.version_file(self.version + 1)
        try:
            files.create_text_atomically(
                self.spark,
                path,
                json.dumps(state),
                draft_path=f"{path}.{uuid.uuid4().hex}.draft",
            )
        except FileExistsError:
            raise ConcurrentCommitError(
                f"{self.store.root} has moved on from version {self.version}"
            ) from None
        return Snapshot(self.store, self.version + 1, **state)


def _read(spark: SparkSession, ddl: str, *folders: str) -> DataFrame:
    if folders:
        return spark.read.schema(ddl).parquet(*folders)
    # The optimiser recognises this as an empty relation and prunes the joins and unions that use it.
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{ddl}>) AS nothing) WHERE false"
    )


def _period_expr(table: Table) -> str:
    """Return the SQL expression for a row's period: yyyyMM or yyyy, and 0 for a row without a date."""
    if table.dated_by is None:
        return "0"
    period = (
        f"year({table.dated_by})"
        if table.grain == "year"
        else month_number(table.dated_by)
    )
    return f"coalesce({period}, 0)"


def _with_period(table: Table, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the table's schema and add the ``period`` partition column."""
    input_columns = {column: f"`{column}`" for column in df.columns}
    casts = (
        f"CAST({input_columns.get(column, 'NULL')} AS {dtype}) AS `{column}`"
        for column, dtype in table.columns.items()
    )
    return df.selectExpr(*casts).selectExpr("*", f"{_period_expr(table)} AS period")


def _new_entry(table: Table) -> dict[str, Any]:
    """Build the version file entry for an empty table."""
    layout = {
        attribute.name: getattr(table, attribute.name) for attribute in fields(Table)
    }
    return {"layout": layout, "periods": {}, "last_id": None}


def _apply_change(entry: Mapping[str, Any], change: Change) -> dict[str, Any]:
    periods = {
        period: folders
        for period, folders in entry["periods"].items()
        if int(period) not in change.replaces
    }
    for period, folder in change.folders.items():
        periods[str(period)] = [*periods.get(str(period), []), folder]
    last_id = max(
        (n for n in (entry["last_id"], change.last_id) if n is not None), default=None
    )
    return {
        **(_new_entry(change.table) if change.folders else entry),
        "periods": periods,
        "last_id": last_id,
    }
