"""Commits streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from gridlens.schema import Table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Change, Snapshot, Store

StageBatch = Callable[[Snapshot, DataFrame, Scratch], Iterable[Change]]
Transform = Callable[[DataFrame], DataFrame]


def run_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    stage_batch: StageBatch,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> Snapshot:
    """Process all available data and return the latest snapshot.

    If ``every`` is set to a trigger interval, such as "5 minutes", run until stopped.

    Each batch's changes are committed atomically with its batch id, so a committed batch is skipped if Spark
    replays it after a restart. The checkpoint is located inside the store to keep the two consistent.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        base = store.snapshot()
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_commit = base.marks.get(name, {"query": query_id, "batch": -1})
        if last_commit["query"] != query_id:
            raise RuntimeError(
                f"the checkpoint of {name} was lost, so its batch numbers no longer match the store's"
            )
        if batch_id > last_commit["batch"]:
            with Scratch(store.spark) as scratch:
                base.commit(
                    stage_batch(base, batch, scratch),
                    {name: {"query": query_id, "batch": batch_id}},
                )
        elif output_mode != "append":
            # A streaming aggregation only saves its state when the batch is evaluated, so force a no-op write.
            batch.write.format("noop").mode("append").save()

    (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
        .awaitTermination()
    )
    return store.snapshot()


def maintain_summary(
    table: Table,
    stream: DataFrame,
    store: Store,
    summarise: Transform,
    merge: Transform,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain a summary table from a stream, and return its contents.

    ``summarise`` aggregates a batch to the table's schema. ``merge`` combines rows with the same key and must be
    order-independent. Only the periods affected by a batch are read and rewritten.
    """

    def stage_batch(base: Snapshot, batch: DataFrame, scratch: Scratch) -> list[Change]:
        if not base.periods(table):
            return [base.stage(table, summarise(batch))]
        batch_summary = scratch.table(summarise(batch))
        periods = base.periods_of(table, batch_summary)
        return [
            base.stage(
                table,
                merge(base.read(table, periods).unionByName(batch_summary)),
                replaces=periods,
            )
        ]

    return run_stream(table.name, stream, store, stage_batch, every=every).read(table)
