"""Compaction and retention for a store, where every load adds folders and no job removes them."""

from __future__ import annotations

from functools import partial

from gridlens.plans.runs import run_concurrently, latest
from gridlens.schema import Table
from gridlens.sources.files import list_names
from gridlens.sources.store import Change, Snapshot, Store


def compact(store: Store) -> Snapshot:
    """Compact each table partition that spans several folders into one folder, without changing any rows."""
    base = latest(store)

    def stage_compaction(table: Table) -> Change:
        fragmented = {
            period
            for period in base.periods(table)
            if len(base.folders(table, [period])) > 1
        }
        return (
            base.stage(table, base.read(table, fragmented), replaces=fragmented)
            if fragmented
            else Change(table)
        )

    return base.commit(
        run_concurrently(
            store.spark,
            (partial(stage_compaction, base.layout(name)) for name in base.tables),
        )
    )


def list_unreferenced_folders(store: Store, *, keep_versions: int = 30) -> list[str]:
    """List the data folders, left by rewrites or failed runs, that none of the last ``keep_versions`` versions uses.

    Deletion is left to the platform's retention job. Call this only while no job is writing, since folders staged
    by a running job are not yet referenced by any version.
    """
    if keep_versions < 1:
        raise ValueError("the latest version must be kept")
    current = latest(store)
    # A restarted run reads the version it started from, so retain that version regardless of age.
    restart_versions = {
        checkpoint["started_from"]
        for checkpoint in current.marks.values()
        if "started_from" in checkpoint
    }
    retained_versions = {
        *range(max(current.version - keep_versions, 0) + 1, current.version + 1),
        *restart_versions,
    }
    referenced = {
        folder
        for snapshot in map(store.snapshot, retained_versions)
        for name in snapshot.tables
        for folder in snapshot.folders(name)
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

    candidates = []
    for name in current.tables:
        for write_dir in (
            f"{store.root}/{name}/{entry}"
            for entry in list_names(store.spark, f"{store.root}/{name}")
        ):
            if write_dir in referenced_parents:
                partitions = (
                    entry
                    for entry in list_names(store.spark, write_dir)
                    if entry.startswith("period=")
                )
                candidates.extend(
                    f"{write_dir}/{partition}" for partition in partitions
                )
            else:
                candidates.append(write_dir)
    return sorted(set(candidates) - referenced)
