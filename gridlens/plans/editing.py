"""Applies manual edits to the fact tables of a store, and logs every changed cell.

An edit overwrites all data columns of one row. The store keeps a ledger of processed edits, so redelivery is
idempotent, both within a run and across runs, and a late-arriving edit never overwrites a newer edit of the
same row.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from gridlens.defaults import AS_OF
from gridlens.functions.dates import epoch_minute
from gridlens.functions.expressions import literal, literals, aliased_columns
from gridlens.operators.edits import (
    EDIT_ORDER,
    EDIT_ORDER_KEY,
    ROW_KEY,
    diff_row_images,
    build_edit_images,
    get_latest_images,
    has_column_type,
    get_stored_images,
)
from gridlens.operators.sequences import with_neighbours, with_offsets
from gridlens.operators.sizing import semi_join
from gridlens.operators.stacking import union_all
from gridlens.plans.rewriting import Deletion, stage_rewrite
from gridlens.plans.runs import run_concurrently, latest
from gridlens.plans.setup import STORE_TABLES, create_working_copy
from gridlens.schema import (
    AUDIT_LOG,
    DATA_COLUMNS,
    FACT_NAMES,
    FACT_TABLES,
    ROW_UPDATES,
    FactTable,
    Table,
)
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Change, Snapshot, Store

# Every processed edit, and whether it matched a row.
EDIT_LEDGER = Table(
    name="edit_ledger",
    columns={
        **{column: ROW_UPDATES.columns[column] for column in (*ROW_KEY, *EDIT_ORDER)},
        "matched": "BOOLEAN",
    },
    dated_by="issued_at",
    sorted_by=("update_id",),
)

# Edits that matched no row, stored in full for manual review.
UNMATCHED_EDITS = Table(
    name="unmatched_edits", columns=ROW_UPDATES.columns, dated_by="issued_at"
)

# Edits rejected because a newer one was already applied (superseded) or another edit has the same id (id_in_use).
REFUSED_EDITS = Table(
    name="refused_edits",
    columns={**ROW_UPDATES.columns, "reason": "STRING"},
    dated_by="issued_at",
)

# Maps each audit entry to the edit that produced it.
AUDIT_ORIGINS = Table(
    name="audit_origins",
    columns={"audit_id": "BIGINT", "update_id": "BIGINT", "logged_at": "TIMESTAMP_NTZ"},
    dated_by="logged_at",
)


def _between_expr(column: str, lower_bound: int | None, upper_bound: int | None) -> str:
    return f"{column} BETWEEN {literal(lower_bound)} AND {literal(upper_bound)}"


class EditBatch:
    """A batch's pending edits (``due``) and the stored rows that the batch refers to (``targets``).

    An edit is pending if it has not been processed, its row exists, and no newer edit of that row has been applied.
    The batch's min/max bounds are pushed down to every scan, and tables without edits are not read.
    """

    def __init__(self, base: Snapshot, updates: DataFrame, scratch: Scratch):
        self._base = base
        self._scratch = scratch
        edits = scratch.table(updates.dropDuplicates([*ROW_KEY, *EDIT_ORDER]))
        bound_exprs = {
            f"{agg}_{name}": f"{agg}({name})"
            for agg in ("min", "max")
            for name in ("row_id", *EDIT_ORDER)
        }
        group_columns = aliased_columns(
            table_name=f"IF(table_name IN ({literals(FACT_NAMES)}), table_name, '')"
        )
        stats = (
            edits.rollup(*group_columns)
            .agg(*aliased_columns(edits="count(*)", **bound_exprs))
            .collect()
        )
        stats = {row.table_name: row for row in stats}

        def read_target_rows(table: FactTable) -> DataFrame:
            if not (table_stats := stats.get(table.name)):
                return base.read(table, ())
            ids = edits.filter(f"table_name = '{table.name}'").selectExpr(
                "row_id AS id"
            )
            return semi_join(
                base.read(table).filter(
                    _between_expr("id", table_stats.min_row_id, table_stats.max_row_id)
                ),
                ids,
                table_stats.edits,
            )

        target_dfs = run_concurrently(
            base.spark, (partial(read_target_rows, table) for table in FACT_TABLES)
        )
        self.targets = scratch.table(
            get_stored_images(dict(zip(FACT_TABLES, target_dfs))).hint("rebalance")
        )
        self._judged = scratch.table(self._judge(edits, stats.get(None)))
        self.due = self._judged.filter("matched AND reason IS NULL")

    def _judge(self, edits: DataFrame, batch_stats: Row | None) -> DataFrame:
        """Return the unprocessed edits with a ``matched`` flag and a rejection ``reason``, if any."""
        edit_key = [*ROW_KEY, *EDIT_ORDER]
        id_filter = (
            _between_expr(
                "update_id", batch_stats.min_update_id, batch_stats.max_update_id
            )
            if batch_stats
            else "false"
        )
        ledger = self._base.read(EDIT_LEDGER)
        processed = (
            union_all([ledger, self._base.read(REFUSED_EDITS)])
            .filter(id_filter)
            .select(*edit_key)
        )
        # When edits share an id, prefer the one already in the ledger, then the earliest issued.
        id_owners = (
            union_all([ledger.filter(id_filter), edits])
            .groupBy("update_id")
            .agg(
                *aliased_columns(
                    holder=f"min(struct(matched IS NULL, struct(issued_at, {', '.join(ROW_KEY)}) AS edit)).edit"
                )
            )
        )
        min_issued_at = batch_stats.min_issued_at if batch_stats else None
        latest_applied = (
            self._base.read(
                EDIT_LEDGER, self._base.periods_since(EDIT_LEDGER, min_issued_at)
            )
            .filter(f"matched AND issued_at >= {literal(min_issued_at)}")
            .groupBy(*ROW_KEY)
            .agg(*aliased_columns(newest=f"max({EDIT_ORDER_KEY})"))
        )
        reason_expr = f"""CASE
            WHEN holder <> struct(issued_at, {", ".join(ROW_KEY)}) THEN 'id_in_use'
            WHEN newest > {EDIT_ORDER_KEY} THEN 'superseded' END"""
        return (
            edits.join(processed, edit_key, "left_anti")
            .join(id_owners, "update_id")
            .join(
                self.targets.selectExpr(*ROW_KEY, "true AS found"),
                list(ROW_KEY),
                "left",
            )
            .join(latest_applied, list(ROW_KEY), "left")
            .select(
                *ROW_UPDATES.columns,
                *aliased_columns(matched="found IS NOT NULL", reason=reason_expr),
            )
        )

    def stage(self) -> list[Change]:
        """Stage the ledger, the unmatched and rejected edits, and the latest pending edit of each fact row."""
        fact_changes, *tracking_changes = run_concurrently(
            self._base.spark,
            [
                partial(self._stage_rows, get_latest_images(self.due)),
                partial(
                    self._base.stage,
                    EDIT_LEDGER,
                    self._judged.filter("NOT (reason <=> 'id_in_use')"),
                ),
                partial(
                    self._base.stage,
                    UNMATCHED_EDITS,
                    self._judged.filter("NOT matched AND reason IS NULL"),
                ),
                partial(
                    self._base.stage,
                    REFUSED_EDITS,
                    self._judged.filter("reason IS NOT NULL"),
                ),
            ],
        )
        return [*fact_changes, *tracking_changes]

    def _stage_rows(self, images: DataFrame) -> list[Change]:
        """Rewrite only the source partitions of edited rows. A row that moves is appended to its new partition."""
        edited = self._scratch.table(
            self.targets.withColumnRenamed("image", "before").join(
                images, list(ROW_KEY)
            )
        )
        month_counts = (
            edited.groupBy(
                "table_name", *aliased_columns(month="trunc(before.day, 'month')")
            )
            .count()
            .collect()
        )

        def stage_table(table: FactTable) -> Change:
            counts = {
                month: count
                for name, month, count in month_counts
                if name == table.name
            }
            if not counts:
                return Change(table)
            updated_rows = edited.filter(f"table_name = '{table.name}'").selectExpr(
                "row_id AS id", "image.*", "*"
            )
            periods = {self._base.period_of(table, month) for month in counts}
            return stage_rewrite(
                self._base,
                table,
                Deletion(updated_rows.select("id"), sum(counts.values()), periods),
                updated_rows,
            )

        return run_concurrently(
            self._base.spark, (partial(stage_table, table) for table in FACT_TABLES)
        )


def _compute_audit_changes(batch: EditBatch, strict: bool) -> DataFrame:
    """Return the cells each edit changes, compared with the previous edit of the row or else the stored row."""
    # A stored row has a null issued_at, so it sorts before its edits and falls into a separate block.
    versions = union_all(
        [build_edit_images(batch.due), batch.targets.select(*ROW_KEY, "image")]
    )
    block_expr = f"struct({epoch_minute('issued_at')})"
    with_previous = with_neighbours(
        versions, keys=ROW_KEY, order=EDIT_ORDER, block=block_expr, carry=["image"]
    )
    image_pairs = with_previous.filter("update_id IS NOT NULL").selectExpr(
        "*", "previous.image AS before", "image AS after"
    )
    return (
        diff_row_images(image_pairs, *ROW_KEY, *EDIT_ORDER)
        .filter("true" if strict else "NOT hidden")
        .select(
            *ROW_KEY,
            *EDIT_ORDER,
            "column_name",
            *aliased_columns(
                column_order=f"array_position(array({literals(DATA_COLUMNS)}), column_name)",
                old_value="coalesce(old_text, CAST(old_number AS STRING))",
                new_value="coalesce(new_text, CAST(new_number AS STRING))",
            ),
        )
    )


def _stage_audit(
    base: Snapshot, changed_cells: DataFrame, run_time: datetime, scratch: Scratch
) -> list[Change]:
    last_id = base.last_id(AUDIT_LOG)
    numbered = with_offsets(changed_cells, scratch, order=[*EDIT_ORDER, "column_order"])
    audit_columns = aliased_columns(
        audit_id=f"{last_id} + offset + 1", logged_at=literal(run_time)
    )
    entries = scratch.table(numbered.select("*", *audit_columns))
    return run_concurrently(
        base.spark,
        [
            lambda: base.stage(AUDIT_LOG, entries, last_id=last_id + entries.count()),
            lambda: base.stage(AUDIT_ORIGINS, entries),
        ],
    )


def _read_audit_entries(snapshot: Snapshot, run_time: datetime) -> DataFrame:
    run_filter = f"logged_at = {literal(run_time)}"
    origins = snapshot.read(
        AUDIT_ORIGINS, [snapshot.period_of(AUDIT_ORIGINS, run_time)]
    ).filter(run_filter)
    is_numeric = has_column_type("DOUBLE", "INT")
    return (
        snapshot.read(AUDIT_LOG, [snapshot.period_of(AUDIT_LOG, run_time)])
        .filter(run_filter)
        .join(origins, "audit_id")
        .select(
            "update_id",
            "column_name",
            *ROW_KEY,
            *aliased_columns(
                old_text=f"IF({is_numeric}, NULL, old_value)",
                new_text=f"IF({is_numeric}, NULL, new_value)",
                old_number=f"IF({is_numeric}, try_cast(old_value AS DOUBLE), NULL)",
                new_number=f"IF({is_numeric}, try_cast(new_value AS DOUBLE), NULL)",
            ),
        )
    )


def apply_audited_updates(
    updates: DataFrame, store: Store, run_time: datetime, *, strict: bool = False
) -> DataFrame:
    """Apply edits in issue order, append their changed cells to the audit log, and return those entries.

    Rows keep their id, area and load timestamp. Changes that the audit rules ignore are applied, but only logged if
    ``strict`` is set. The tables and the log are committed atomically, so a restart neither loses nor duplicates an
    entry. An edit that is older than one applied in an earlier run, or that reuses an id, goes to ``refused_edits``.
    """
    base = latest(store)
    with Scratch(store.spark) as scratch:
        batch = EditBatch(base, updates, scratch)
        edit_changes, audit_changes = run_concurrently(
            store.spark,
            [
                batch.stage,
                lambda: _stage_audit(
                    base, _compute_audit_changes(batch, strict), run_time, scratch
                ),
            ],
        )
    return _read_audit_entries(base.commit([*edit_changes, *audit_changes]), run_time)


def query_audited_update(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply the pending edits to a copy of the fact tables, and log every changed cell."""
    return apply_audited_updates(
        read_table(spark, data_dir, ROW_UPDATES),
        create_working_copy(spark, data_dir, *STORE_TABLES),
        as_of,
    )
