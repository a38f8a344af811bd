"""Deletes and inserts rows in a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from gridlens.operators.sizing import split_anti_join
from gridlens.operators.stacking import union_all
from gridlens.schema import Table
from gridlens.sources.store import Change, Snapshot


class Deletion(NamedTuple):
    """The distinct ``keys`` to delete, their ``key_count``, and the partitions (``periods``) with matching rows."""

    keys: DataFrame
    key_count: int
    periods: set[int]


def stage_rewrite(
    base: Snapshot,
    table: Table,
    deletion: Deletion,
    inserts: DataFrame,
    last_id: int | None = None,
) -> Change:
    """Stage a rewrite of the partitions with deleted rows, and append ``inserts`` to the partitions they belong to.

    Nearly all retained rows are copied to the new files without a shuffle.
    """
    unshuffled, shuffled = split_anti_join(
        base.read(table, deletion.periods), deletion.keys, deletion.key_count
    )
    rows_to_shuffle = union_all([shuffled, inserts])
    return base.stage(
        table,
        rows_to_shuffle,
        unshuffled=unshuffled,
        replaces=deletion.periods,
        last_id=last_id,
    )
